"""Shared first steps of the hit and request queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import first_hop, log_ms
from logweave.sources.hits import parse_hits
from logweave.sources.requests import parse_requests
from logweave.sources.tables import (
    blocklist,
    read_blocked_addresses,
    read_hit_lines,
    read_request_lines,
)


def load_hits(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Distinct typed hits of ``<base>/hit_lines`` with the named hit columns."""
    return parse_hits(read_hit_lines(spark, base), columns)


def with_log_ms(hits: DataFrame, tz: str = "UTC", column: str = "log_time") -> DataFrame:
    return hits.withColumn("log_ms", log_ms(F.col(column), tz))


def with_client_ip(hits: DataFrame, column: str = "remote_ip") -> DataFrame:
    return hits.withColumn("client_ip", first_hop(F.col(column)))


def timed_hits(
    spark: SparkSession, base: str, columns: list[str], tz: str = "UTC"
) -> DataFrame:
    """Hits with a known ``log_ms`` (``log_time`` is loaded and replaced by ``log_ms``).

    The time is derived before de-duplication so that only ``log_ms`` is shuffled.
    """
    lines = read_hit_lines(spark, base)
    cols = [c for c in columns if c != "log_ms"]
    hits = parse_hits(lines, [*cols, "log_time"], dedupe=False)
    hits = hits.withColumn("log_ms", log_ms(F.col("log_time"), tz)).filter(
        F.col("log_ms").isNotNull()
    )
    keep = [c for c in cols if c != "log_time"]
    if "log_time" in columns:
        keep.append("log_time")
    return hits.select("log_file", "line_no", *keep, "log_ms").distinct()


def load_requests(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return parse_requests(read_request_lines(spark, base), columns)


def app_blocklist(spark: SparkSession, base: str) -> DataFrame:
    return blocklist(read_blocked_addresses(spark, base), "app")


def web_blocklist(spark: SparkSession, base: str) -> DataFrame:
    return blocklist(read_blocked_addresses(spark, base), "web")
