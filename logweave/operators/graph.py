"""Graph operators on DataFrames: connected components and weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.joins import reliable_checkpoint


def _normalize(e: DataFrame) -> DataFrame:
    return (
        e.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )


def _signature(e: DataFrame):
    h = F.xxhash64("u", "v")
    row = e.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(h).alias("x"),
        F.sum(F.pmod(h, F.lit(1 << 31))).alias("s"),
    ).first()
    return (row["n"], row["x"], row["s"])


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (undirected).
    Uses the alternating large-star / small-star contraction, which needs a
    number of rounds logarithmic in the component size, however long its chains.
    Each round is checkpointed to the shared checkpoint folder.  Returns
    ``node, component`` for every node of ``nodes`` and of ``edges``.
    """
    e = _normalize(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    e = reliable_checkpoint(e)
    sig = _signature(e)
    while True:
        # Large star: every neighbour above x links to the smallest node around x.
        adj = _both_ways(e)
        low = adj.groupBy("x").agg(F.min("y").alias("m")).withColumn("m", F.least("x", "m"))
        large = adj.filter(F.col("y") > F.col("x")).join(low, "x").select(
            F.col("y").alias("a"), F.col("m").alias("b")
        )
        e = _normalize(large)
        # Small star: x and its smaller neighbours link to the smallest of them.
        adj = _both_ways(e).filter(F.col("y") < F.col("x"))
        m = adj.groupBy("x").agg(F.min("y").alias("m"))
        small = adj.join(m, "x").select(F.col("y").alias("a"), F.col("m").alias("b")).unionByName(
            m.select(F.col("x").alias("a"), F.col("m").alias("b"))
        )
        e = reliable_checkpoint(_normalize(small))
        new_sig = _signature(e)
        if new_sig == sig:
            break
        sig = new_sig
    # Converged: each component is a star around its smallest node.
    labels = e.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("component"))
    all_nodes = (
        nodes.select("node")
        .unionByName(edges.select(F.col("src").alias("node")))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )
    return all_nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def pagerank(links: DataFrame, damping: float = 0.85, iterations: int = 20) -> DataFrame:
    """Weighted PageRank over ``links(src, dst, weight)``.

    Pages are all ``src`` and ``dst`` values.  Ranks start at 1/N; a page with no
    out-links spreads its rank evenly over all pages.  Each iteration's ranks
    are checkpointed, so the plan (and the dangling-mass sum) never grows with
    the iteration count.  Returns ``page, rank``; no rows without links.
    """
    pages = (
        links.select(F.col("src").alias("page"))
        .unionByName(links.select(F.col("dst").alias("page")))
        .distinct()
    )
    out_w = links.groupBy("src").agg(F.sum("weight").alias("_out"))
    pages = pages.join(out_w.select(F.col("src").alias("page"), F.lit(True).alias("_has_out")), "page", "left")
    pages = reliable_checkpoint(pages.select("page", F.coalesce("_has_out", F.lit(False)).alias("_has_out")))
    n = pages.count()
    if not n:
        return pages.select("page", F.lit(0.0).alias("rank"))
    edges = links.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("_out")).alias("p")
    )
    edges = reliable_checkpoint(edges)
    ranks = reliable_checkpoint(pages.withColumn("rank", F.lit(1.0 / n)))
    for _ in range(iterations):
        dangling = ranks.filter(~F.col("_has_out")).agg(F.sum("rank")).first()[0] or 0.0
        contrib = (
            edges.join(ranks.select(F.col("page").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("page"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        ranks = reliable_checkpoint(
            pages.join(contrib, "page", "left").select(
                "page",
                "_has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
            )
        )
    return ranks.select("page", "rank")
