"""Fixed schemas and readers for the raw tables.

Raw tables are read with a declared schema, never an inferred one, so that a
malformed file fails loudly instead of changing column types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import trim_ws

LINES_SCHEMA = "log_file string, line_no bigint, received_at timestamp, value string"
IP_RANGES_SCHEMA = (
    "range_id bigint, ip_start bigint, ip_end bigint, country string, province string, city string"
)
BLOCKED_SCHEMA = "address string, list_name string, note string, added_at timestamp"

SCHEMAS = {
    "hit_lines": LINES_SCHEMA,
    "request_lines": LINES_SCHEMA,
    "ip_ranges": IP_RANGES_SCHEMA,
    "blocked_addresses": BLOCKED_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread a line table whose scan has fewer splits than the cluster has cores.

    Parsing text is the costly step, and a large file written as a single
    row group scans as one task.  Such a scan is hash-partitioned by
    ``(log_file, line_no)``, which is also the partitioning the later
    de-duplication needs, so that shuffle is taken once, before parsing, and the
    de-duplication adds none.  Scans that already have enough splits (every
    large input) are left as they are.
    """
    try:
        cores = lines.sparkSession.sparkContext.defaultParallelism
        splits = lines.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the scan as it is.
        return lines
    if splits >= cores:
        return lines
    return lines.repartition(cores, "log_file", "line_no")


def read_hit_lines(spark: SparkSession, base: str) -> DataFrame:
    return spread_lines(read_table(spark, base, "hit_lines"))


def read_request_lines(spark: SparkSession, base: str) -> DataFrame:
    return spread_lines(read_table(spark, base, "request_lines"))


def read_ip_ranges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ip_ranges")


def read_blocked_addresses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "blocked_addresses")


def blocklist(blocked: DataFrame, list_name: str) -> DataFrame:
    """Distinct trimmed addresses of one list ('app' for tracker hits, 'web' for web-server hosts)."""
    return (
        blocked.filter(F.col("list_name") == F.lit(list_name))
        .select(trim_ws("address").alias("address"))
        .filter(F.col("address").isNotNull())
        .distinct()
    )
