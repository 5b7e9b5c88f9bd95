"""Loading raw line tables into typed tables, with quarantine for bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.plans.sql_fragments import CLF, REQUESTS, with_ctes
from logweave.sources.hits import HIT_COLUMNS, LINE_KEY, invalid_hit_lines, parse_hits
from logweave.sources.json_lines import hits_as_json_lines, round_trip_mismatches, write_text_lines
from logweave.sources.log_files import read_log_lines
from logweave.sources.requests import REQUEST_COLUMNS, parse_requests, rejected_lines
from logweave.sources.tables import read_hit_lines, read_request_lines

HITS_TABLE_COLUMNS = ["log_file", "line_no", "received_at", *HIT_COLUMNS, "extras"]


def ingest_hit_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed hits table: one row per collector line holding one JSON object."""
    return parse_hits(read_hit_lines(spark, base)).select(*HITS_TABLE_COLUMNS)


def ingest_request_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed requests table: one row per line starting with a Common Log Format record."""
    return parse_requests(read_request_lines(spark, base), REQUEST_COLUMNS)


def run_ingest_hit_lines(spark: SparkSession, base: str, hits_dir: str, quarantine_dir: str) -> dict:
    """Write the hits table and the quarantine (``log_file, line_no, received_at, value,
    reason``) as Parquet; both folders must be new."""
    lines = read_hit_lines(spark, base)
    ingest_hit_lines(spark, base).write.mode("errorifexists").parquet(hits_dir)
    invalid_hit_lines(lines).write.mode("errorifexists").parquet(quarantine_dir)
    return {"hits": hits_dir, "quarantine": quarantine_dir}


def run_ingest_request_lines(
    spark: SparkSession, base: str, requests_dir: str, quarantine_dir: str
) -> dict:
    """Write the requests table and the quarantined lines as Parquet; both folders must be new."""
    lines = read_request_lines(spark, base)
    parse_requests(lines, REQUEST_COLUMNS).write.mode("errorifexists").parquet(requests_dir)
    rejected_lines(lines).write.mode("errorifexists").parquet(quarantine_dir)
    return {"requests": requests_dir, "quarantine": quarantine_dir}


def write_cleaned_json(spark: SparkSession, base: str) -> DataFrame:
    """The JSON line written for each hit: string values, "-" for unknown, extras kept."""
    return hits_as_json_lines(parse_hits(read_hit_lines(spark, base)))


def run_write_cleaned_json(spark: SparkSession, base: str, out_dir: str) -> int:
    """Write every hit as a JSON line into the new folder ``out_dir`` (failing if it
    exists), read the folder back and return the number of hits that do not
    round-trip exactly (0 when the write is faithful)."""
    hits = parse_hits(read_hit_lines(spark, base))
    write_text_lines(hits_as_json_lines(hits).select("line"), out_dir)
    return round_trip_mismatches(hits, read_log_lines(spark, out_dir)).count()


def hit_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Tracker lines that are not one JSON object, once per collector line, with the reason."""
    return invalid_hit_lines(read_hit_lines(spark, base))


# DuckDB statements over the raw tables (registered as views under their names) that
# state what the queries above return; the tests compare each query with its statement.
HIT_QUARANTINE_SQL = (
    r"""
WITH raw AS (SELECT DISTINCT log_file, line_no, received_at, value FROM hit_lines),
t AS (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t FROM raw)
SELECT log_file, line_no, received_at, value,
       CASE WHEN t = '' THEN 'empty' WHEN starts_with(value, '""" + "﻿" + r"""') THEN 'byte_order_mark'
            WHEN starts_with(t, '[') THEN 'json_array' WHEN NOT starts_with(t, '{') THEN 'not_json'
            ELSE 'malformed_json' END AS reason
FROM t
WHERE NOT (starts_with(t, '{') AND ends_with(t, '}') AND CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END)
"""
)

INGEST_REQUEST_LINES_SQL = (
    with_ctes(REQUESTS).replace(
            "regexp_extract(value, '" + CLF + "', 4) AS server_time,",
            "regexp_extract(value, '" + CLF + "', 2) AS client_id, regexp_extract(value, '" + CLF
            + "', 3) AS user_id, regexp_extract(value, '" + CLF + "', 4) AS server_time, regexp_extract(value, '"
            + CLF + "', 5) AS method, regexp_extract(value, '" + CLF + "', 7) AS protocol,",
        )
        + """SELECT log_file, line_no, host, client_id, user_id, server_time, method, endpoint, protocol,
                  response_code, content_size, try_strptime(server_time, '%d/%b/%Y:%H:%M:%S %z') AS request_ts
           FROM req"""
)
