"""Per-visitor ordered work: hit numbers, gaps, first hits, member backfill, sessions.

A visitor's hits must be seen in time order, but one visitor (an uptime probe, a
shared kiosk) can hold a large share of all rows, so a window partitioned by
visitor alone would put that share into a single task.  The pass below works on
time chunks instead:

1. an aggregation with a map-side combine sums up each ``(visitor, time chunk)``;
2. a window per visitor over these summaries gives what each chunk needs from the
   chunks before it;
3. the hits are joined with the summaries on ``(visitor, chunk)`` and windowed on the
   same key, so they are shuffled once.

Hits without a visitor are spread over ``null_buckets`` partitions and get NULL
results.  Ties in time are broken by ``(log_file, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.fields import unknown_key_salt
from logweave.operators.joins import reliable_checkpoint

DEFAULT_CHUNK_MS = 600_000
SESSION_GAP_MS = 1_800_000
ORDER = ["log_ms", "log_file", "line_no"]


def visitor_pass(
    hits: DataFrame,
    visitor: str = "visitor_id",
    member: str | None = None,
    gap_ms: int | None = None,
    path: str | None = None,
    chunk_ms: int = DEFAULT_CHUNK_MS,
    null_buckets: int = 1024,
) -> DataFrame:
    """Add ordered per-visitor columns to ``hits`` (which need ``log_ms``, ``log_file``, ``line_no``).

    Always added: ``hit_no`` (1-based place in the visitor's order) and
    ``prev_ms`` (time of the visitor's previous hit).  With ``member``:
    ``visitor_member``, the member id of the visitor's earliest hit that has
    one.  With ``gap_ms``: ``session_start`` and ``session_no`` (sessions split
    where the gap exceeds ``gap_ms``).  With ``path``: ``prev_path``.  All are
    NULL for hits without a visitor.
    """
    v = F.col(visitor)
    if gap_ms is not None:
        # Hits of one chunk are then never further apart than the gap.
        chunk_ms = min(chunk_ms, max(gap_ms, 1))
    df = hits.withColumn("_vk", v).withColumn(
        "_chunk",
        F.when(v.isNotNull(), F.floor(F.col("log_ms") / F.lit(chunk_ms))).otherwise(
            -1 - unknown_key_salt(v, null_buckets)
        ),
    )
    # The hits feed both the summaries and the join; materialise them once in the
    # shared checkpoint folder.
    df = reliable_checkpoint(df)

    order = F.struct(*ORDER)
    totals = [F.count(F.lit(1)).alias("_hits"), F.min("log_ms").alias("_first_ms"), F.max("log_ms").alias("_last_ms")]
    if member:
        totals.append(F.min_by(F.struct(member), F.when(F.col(member).isNotNull(), order)).alias("_first_member"))
    if path:
        totals.append(F.max_by(F.struct(path), order).alias("_last_path"))
    by_chunk = Window.partitionBy("_vk").orderBy("_chunk")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summary = df.filter(v.isNotNull()).groupBy("_vk", "_chunk").agg(*totals)
    summary = summary.withColumn("_before_ms", F.lag("_last_ms").over(by_chunk))
    needed = [F.coalesce(F.sum("_hits").over(before), F.lit(0)).alias("_hits_before"), "_before_ms"]
    if member:
        needed.append(F.first("_first_member", ignorenulls=True).over(whole)[member].alias("_member"))
    if gap_ms is not None:
        starts = F.col("_before_ms").isNull() | (F.col("_first_ms") - F.col("_before_ms") > F.lit(gap_ms))
        summary = summary.withColumn("_starts", starts)
        needed += ["_starts", F.sum(F.col("_starts").cast("int")).over(by_chunk).alias("_session_no")]
    if path:
        needed.append(F.lag("_last_path").over(by_chunk)[path].alias("_before_path"))
    df = df.join(summary.select("_vk", "_chunk", *needed), ["_vk", "_chunk"], "left")

    w = Window.partitionBy("_vk", "_chunk").orderBy(*ORDER)
    known = F.col("_vk").isNotNull()
    df = df.withColumn("_place", F.row_number().over(w))
    first = F.col("_place") == 1
    new = {
        "hit_no": (F.col("_hits_before") + F.col("_place")).cast("bigint"),
        "prev_ms": F.when(first, F.col("_before_ms")).otherwise(F.lag("log_ms").over(w)),
    }
    if member:
        new["visitor_member"] = F.col("_member")
    if gap_ms is not None:
        new["session_start"] = first & F.col("_starts")
        new["session_no"] = F.col("_session_no").cast("int")
    if path:
        new["prev_path"] = F.when(first, F.col("_before_path")).otherwise(F.lag(path).over(w))
    return df.select(*hits.columns, *(F.when(known, column).alias(name) for name, column in new.items()))


def tag_first_access(hits: DataFrame, visitor: str = "visitor_id", **kw) -> DataFrame:
    """``first_access`` 1 on each visitor's earliest hit, 0 on every other hit (NULL visitor: 0)."""
    out = visitor_pass(hits, visitor=visitor, **kw)
    return out.withColumn(
        "first_access", F.coalesce((F.col("hit_no") == 1).cast("int"), F.lit(0))
    ).drop("hit_no", "prev_ms")


def backfill_member_id(
    hits: DataFrame, visitor: str = "visitor_id", member: str = "member_id", **kw
) -> DataFrame:
    """Fill a NULL member id from the visitor's earliest hit that has one, earlier or later.

    A known id never changes and hits without a visitor are left alone.  Adds
    ``filled`` (true when the member id was filled).
    """
    out = visitor_pass(hits, visitor=visitor, member=member, **kw)
    filled = F.col(member).isNull() & F.col("visitor_member").isNotNull()
    return (
        out.withColumn("filled", F.coalesce(filled, F.lit(False)))
        .withColumn(member, F.coalesce(F.col(member), F.col("visitor_member")))
        .drop("hit_no", "prev_ms", "visitor_member")
    )


def sessionize(hits: DataFrame, visitor: str = "visitor_id", gap_ms: int = SESSION_GAP_MS, path: str | None = None, **kw) -> DataFrame:
    """Split each visitor's hits into sessions: a new one starts after a gap above ``gap_ms``.

    Adds ``hit_no``, ``prev_ms``, ``session_start`` and ``session_no`` (from 1),
    and ``prev_path`` when ``path`` is given.
    """
    return visitor_pass(hits, visitor=visitor, gap_ms=gap_ms, path=path, **kw)
