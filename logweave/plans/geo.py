"""Geography queries: range-table checks and hits placed on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import first_hop, log_ms
from logweave.operators import geography as geo
from logweave.operators.visitors import visitor_pass
from logweave.plans.common import load_hits
from logweave.plans.sql_fragments import HITS, ipv4_sql, with_ctes
from logweave.sources.hits import LINE_KEY
from logweave.sources.tables import read_ip_ranges

UNMATCHED_REASONS = ["no_address", "not_ipv4", "no_range"]


def _geo_hits(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    hits = load_hits(spark, base, ["remote_ip", *columns])
    hits = hits.withColumn("client_ip", first_hop(F.col("remote_ip")))
    return geo.add_geography(hits, read_ip_ranges(spark, base))


def add_geography(spark: SparkSession, base: str) -> DataFrame:
    """Country, province and city of each hit's first-hop IPv4 address (NULL when unknown)."""
    return _geo_hits(spark, base, []).select(
        *LINE_KEY, "client_ip", "range_id", "country", "province", "city"
    )


def normalize_city_names(spark: SparkSession, base: str) -> DataFrame:
    """Range city names without one trailing 市; provinces untouched."""
    r = read_ip_ranges(spark, base)
    return r.select(
        "range_id", "province", F.col("city").alias("city_raw"), geo.strip_city_suffix("city").alias("city")
    )


def ip_range_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Every pair of overlapping IPv4 ranges, which would duplicate hits in a naive range join."""
    return geo.range_overlaps(read_ip_ranges(spark, base))


def unmatched_geography(spark: SparkSession, base: str) -> DataFrame:
    """Hits without geography by reason: no address, not IPv4, or no covering range."""
    g = _geo_hits(spark, base, [])
    reason = geo.unmatched_reason(F.col("client_ip"), F.col("range_id").isNotNull())
    counts = (
        g.select(reason.alias("reason"), "client_ip")
        .filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("client_ip").alias("addresses"))
    )
    reasons = spark.createDataFrame([(r,) for r in UNMATCHED_REASONS], "reason string")
    return reasons.join(counts, "reason", "left").select(
        "reason",
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("addresses", F.lit(0)).cast("bigint").alias("addresses"),
    )


def geo_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Hits and distinct visitors per country, province and city of the client address."""
    g = _geo_hits(spark, base, ["visitor_id"])
    return g.groupBy("country", "province", "city").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("visitor_id").alias("visitors")
    )


def account_country_jumps(spark: SparkSession, base: str, within_ms: int = 3_600_000) -> DataFrame:
    """Hits of members whose previous hit came from another country within an hour, a sign
    of a shared or stolen account."""
    hits = _geo_hits(spark, base, ["member_id", "log_time"]).withColumn("log_ms", log_ms("log_time"))
    hits = hits.filter("member_id is not null and log_ms is not null and country is not null")
    hits = visitor_pass(hits.select(*LINE_KEY, "member_id", "log_ms", "country"), visitor="member_id", path="country")
    gap = F.col("log_ms") - F.col("prev_ms")
    return hits.filter((F.col("country") != F.col("prev_path")) & (gap <= within_ms)).select(
        *LINE_KEY, "member_id", "log_ms", "country", F.col("prev_path").alias("previous_country"), gap.alias("gap_ms")
    )


# DuckDB statements over the raw tables (registered as views under their names) that
# state what the queries above return; the tests compare each query with its statement.
ADD_GEOGRAPHY_SQL = (
    with_ctes(HITS)
    + f""", g AS (SELECT log_file, line_no, client_ip, {ipv4_sql('client_ip')} AS n FROM timed),
       m AS (SELECT g.log_file, g.line_no, arg_max(x.range_id, (x.ip_start, -x.range_id)) AS range_id
             FROM g JOIN ip_ranges x ON x.ip_start <= g.n AND g.n <= x.ip_end GROUP BY ALL)
       SELECT g.log_file, g.line_no, g.client_ip, m.range_id, x.country, x.province,
              CASE WHEN ends_with(x.city, '市') THEN substr(x.city, 1, length(x.city) - 1) ELSE x.city END AS city
       FROM g LEFT JOIN m USING (log_file, line_no) LEFT JOIN ip_ranges x ON x.range_id = m.range_id"""
)

GEO_TRAFFIC_SQL = (
    with_ctes(HITS)
        + f""", g AS (SELECT log_file, line_no, visitor_id, {ipv4_sql('client_ip')} AS n FROM timed),
           m AS (SELECT g.log_file, g.line_no, arg_max(x.range_id, (x.ip_start, -x.range_id)) AS range_id
                 FROM g JOIN ip_ranges x ON x.ip_start <= g.n AND g.n <= x.ip_end GROUP BY ALL)
           SELECT x.country, x.province,
                  CASE WHEN ends_with(x.city, '市') THEN substr(x.city, 1, length(x.city) - 1) ELSE x.city END AS city,
                  count(*) AS hits, count(DISTINCT g.visitor_id) AS visitors
           FROM g LEFT JOIN m USING (log_file, line_no) LEFT JOIN ip_ranges x ON x.range_id = m.range_id
           GROUP BY 1, 2, 3"""
)

IP_RANGE_OVERLAPS_SQL = (
    """SELECT a.range_id AS range_id_a, b.range_id AS range_id_b,
       greatest(a.ip_start, b.ip_start) AS overlap_start, least(a.ip_end, b.ip_end) AS overlap_end,
       least(a.ip_end, b.ip_end) - greatest(a.ip_start, b.ip_start) + 1 AS addresses
       FROM ip_ranges a JOIN ip_ranges b ON a.range_id < b.range_id
        AND a.ip_start <= a.ip_end AND b.ip_start <= b.ip_end
        AND a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end"""
)

NORMALIZE_CITY_NAMES_SQL = (
    """SELECT range_id, province, city AS city_raw,
       CASE WHEN ends_with(city, '市') THEN substr(city, 1, length(city) - 1) ELSE city END AS city FROM ip_ranges"""
)

UNMATCHED_GEOGRAPHY_SQL = (
    with_ctes(HITS)
    + f""", g AS (SELECT client_ip, {ipv4_sql('client_ip')} AS n FROM timed),
       r AS (SELECT CASE WHEN client_ip IS NULL THEN 'no_address' WHEN n IS NULL THEN 'not_ipv4'
                         WHEN NOT EXISTS (SELECT 1 FROM ip_ranges x WHERE x.ip_start <= g.n AND g.n <= x.ip_end)
                         THEN 'no_range' END AS reason, client_ip FROM g),
       reasons(reason) AS (VALUES ('no_address'), ('not_ipv4'), ('no_range'))
       SELECT reasons.reason, count(r.reason) AS hits, count(DISTINCT r.client_ip) AS addresses
       FROM reasons LEFT JOIN r USING (reason) GROUP BY reasons.reason"""
)

ACCOUNT_COUNTRY_JUMPS_SQL = (
    with_ctes(HITS)
    + f""", g AS (SELECT log_file, line_no, member_id, log_ms, {ipv4_sql('client_ip')} AS n FROM timed),
       m AS (SELECT g.log_file, g.line_no, g.member_id, g.log_ms, arg_max(x.country, (x.ip_start, -x.range_id)) AS country
             FROM g JOIN ip_ranges x ON x.ip_start <= g.n AND g.n <= x.ip_end
             WHERE member_id IS NOT NULL AND log_ms IS NOT NULL GROUP BY ALL),
       p AS (SELECT *, lag(country) OVER w AS previous_country, log_ms - lag(log_ms) OVER w AS gap_ms
             FROM m WINDOW w AS (PARTITION BY member_id ORDER BY log_ms, log_file, line_no))
       SELECT * FROM p WHERE country <> previous_country AND gap_ms <= 3600000"""
)
