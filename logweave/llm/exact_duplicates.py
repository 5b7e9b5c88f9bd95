"""Exact duplicates: rows grouped by a 128-bit content hash and compared byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import stored, texts_of


def _content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = _content_hash,
) -> DataFrame:
    """For every document, which document of its group of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.
    ``keep`` is ``"smallest"`` or ``"largest"`` (id).  Only hashes leave the scan; the
    texts of hashes that occur more than once are grouped by their bytes, with copies
    combined before the shuffle, so neither a hash collision nor a large group of copies
    matters.

    A null text counts as empty, and empty texts are equal to each other.  Rows that
    repeat an id and a text are one document: each is marked as kept if its id is.  A
    row without an id joins its group, but is kept only where the whole group lacks ids.
    An empty table gives no rows; other columns are ignored.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = texts_of(docs, id_col, text_col).withColumn("hash", content_hash(F.col("text")))
    hashes = stored(rows.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")), "hashes")
    repeated = stored(
        hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash"), "repeated"
    )

    def by_bytes(some_hashes: DataFrame) -> DataFrame:
        return (
            rows.join(some_hashes, "hash", "left_semi")
            .groupBy("hash", "text")
            .agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        )

    groups = stored(
        by_bytes(repeated)
        .groupBy("hash")
        .agg(
            F.count(F.lit(1)).alias("texts"),
            F.max("keep_id").alias("keep_id"),
            F.max("group_size").alias("group_size"),
        ),
        "groups",
    )
    out = hashes.join(groups, "hash", "left").filter("texts is null or texts = 1")
    collided = groups.filter("texts > 1").select("hash")
    if not collided.isEmpty():
        own = (
            rows.join(collided, "hash", "left_semi")
            .withColumn("text_sha256", F.sha2("text", 256))
            .join(by_bytes(collided), ["hash", "text"])
        )
        out = out.unionByName(own, allowMissingColumns=True)
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return out.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
