"""Traffic reports over tracker hits: hours, days, devices, referers, pages and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.columns import (
    first_hop,
    referer_host,
    trim_ws,
    url_path,
    utc_day,
    utc_hour,
)
from logweave.operators.joins import bounded_broadcast
from logweave.plans.common import app_blocklist, load_hits, timed_hits
from logweave.plans.sql_fragments import BLOCKED, HITS, with_ctes
from logweave.sources.hits import LINE_KEY
from logweave.sources.tables import read_hit_lines


def hourly_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Hits, distinct visitors, anonymous hits and distinct members per UTC hour."""
    hits = timed_hits(spark, base, ["visitor_id", "member_id"])
    return (
        hits.groupBy(utc_hour("log_ms").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct("visitor_id").alias("visitors"),
            F.count(F.when(F.col("visitor_id").isNull(), 1)).alias("anonymous_hits"),
            F.count_distinct("member_id").alias("members"),
        )
    )


def daily_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct visitors, members and client addresses per UTC day."""
    hits = timed_hits(spark, base, ["visitor_id", "member_id", "remote_ip"])
    return hits.groupBy(utc_day("log_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.count_distinct("member_id").alias("members"),
        F.count_distinct(first_hop(F.col("remote_ip"))).alias("client_ips"),
    )


def approx_daily_unique_visitors(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct visitors and client addresses per UTC day from mergeable HLL sketches.

    Sketches are built map-side and merged, so no distinct value is shuffled;
    with ``lg_config_k=14`` the relative standard error is about 0.8%, and small
    sets are counted exactly (the sketch keeps a list until it fills).
    """
    hits = timed_hits(spark, base, ["visitor_id", "remote_ip"])
    return hits.groupBy(utc_day("log_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", lg_config_k)).cast("double").alias("visitors"),
        F.hll_sketch_estimate(F.hll_sketch_agg(first_hop(F.col("remote_ip")), lg_config_k))
        .cast("double")
        .alias("client_ips"),
    )


def hourly_traffic_anomalies(spark: SparkSession, base: str, z_limit: float = 3.0) -> DataFrame:
    """UTC hours whose hit count is more than ``z_limit`` standard deviations from the
    mean of the same hour of day."""
    hits = timed_hits(spark, base, [])
    hour_of_day = F.floor(F.pmod("log_ms", F.lit(86_400_000)) / F.lit(3_600_000))
    hourly = hits.groupBy(utc_hour("log_ms").alias("hour"), hour_of_day.alias("_hod")).agg(
        F.count(F.lit(1)).alias("hits")
    )
    # At most one row per day for each of the 24 hours of the day.
    w = Window.partitionBy("_hod")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = hourly.withColumn("mean", F.avg("hits").over(whole)).withColumn(
        "std", F.stddev_pop("hits").over(whole)
    )
    z = F.when(F.col("std") != 0, (F.col("hits") - F.col("mean")) / F.col("std"))
    return out.withColumn("z", z).withColumn(
        "anomaly", F.coalesce(F.abs(F.col("z")) > F.lit(z_limit), F.lit(False))
    ).drop("_hod")


def device_mix(spark: SparkSession, base: str) -> DataFrame:
    """Hits and distinct visitors per operating system, device maker and network type."""
    hits = load_hits(spark, base, ["os", "manufacturer", "network_type", "visitor_id"])
    return hits.groupBy("os", "manufacturer", "network_type").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("visitor_id").alias("visitors")
    )


def referer_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Hits and distinct visitors per referring host name (lower-cased)."""
    hits = load_hits(spark, base, ["referer", "visitor_id"])
    return (
        hits.withColumn("referer_host", referer_host(F.col("referer")))
        .filter(F.col("referer_host").isNotNull())
        .groupBy("referer_host")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("visitor_id").alias("visitors"))
    )


def app_version_adoption(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and app version: distinct visitors and their share of the day's
    visitors with a known version."""
    hits = timed_hits(spark, base, ["visitor_id", "app_version"]).filter(
        F.col("visitor_id").isNotNull() & F.col("app_version").isNotNull()
    )
    hits = hits.withColumn("day", utc_day("log_ms"))
    per_version = hits.groupBy("day", "app_version").agg(
        F.count_distinct("visitor_id").alias("visitors")
    )
    per_day = hits.groupBy("day").agg(F.count_distinct("visitor_id").alias("_day_visitors"))
    return per_version.join(per_day, "day").select(
        "day", "app_version", "visitors", (F.col("visitors") / F.col("_day_visitors")).alias("share")
    )


def error_rate_by_endpoint(spark: SparkSession, base: str) -> DataFrame:
    """Per app page path: hits, client/server errors (status 400 or above) and error rate."""
    hits = load_hits(spark, base, ["uri", "status"]).filter(F.col("uri").isNotNull())
    err = F.coalesce(F.col("status").try_cast("int") >= 400, F.lit(False))
    return (
        hits.groupBy(url_path(F.col("uri")).alias("path"))
        .agg(F.count(F.lit(1)).alias("hits"), F.count(F.when(err, 1)).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("hits"))
    )


def _response_times(spark: SparkSession, base: str) -> DataFrame:
    hits = load_hits(spark, base, ["uri", "response_time"])
    rt = F.col("response_time").try_cast("double")
    finite = rt.isNotNull() & ~F.isnan(rt) & (F.abs(rt) != F.lit(float("inf")))
    numeric = F.col("response_time").rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    return hits.filter(F.col("uri").isNotNull() & numeric & finite).select(
        url_path(F.col("uri")).alias("path"), rt.alias("rt")
    )


def response_time_stats_exact(spark: SparkSession, base: str) -> DataFrame:
    """Per page path: count, mean, nearest-rank median and 95th percentile, and maximum
    response time in seconds.

    ``percentile_disc`` keeps a value-to-count map per group and merges it across
    partitions, so a busy path is combined map-side rather than sorted in one task.
    """
    rts = _response_times(spark, base)
    return rts.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rt").alias("mean_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY rt)").alias("p50_s"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY rt)").alias("p95_s"),
        F.max("rt").alias("max_s"),
    )


def approx_response_time_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Per page path: approximate 50th, 95th and 99th percentile response times.

    ``percentile_approx`` builds mergeable quantile summaries; its rank error is
    at most n / ``accuracy``.
    """
    rts = _response_times(spark, base)
    q = F.percentile_approx("rt", [0.5, 0.95, 0.99], accuracy)
    return (
        rts.groupBy("path")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "path",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )


def abnormal_ip_days(spark: SparkSession, base: str, threshold: int = 10_000) -> DataFrame:
    """Client addresses with at least ``threshold`` hits on one UTC day, the rule behind the
    hand-kept blocklist, flagged when already blocked."""
    hits = timed_hits(spark, base, ["remote_ip", "visitor_id"])
    hits = hits.withColumn("client_ip", first_hop(F.col("remote_ip"))).filter(
        F.col("client_ip").isNotNull()
    )
    days = (
        hits.groupBy("client_ip", utc_day("log_ms").alias("day"))
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("visitor_id").alias("visitors"))
        .filter(F.col("hits") >= threshold)
    )
    blocked = bounded_broadcast(app_blocklist(spark, base).withColumn("blocked", F.lit(True)))
    return days.join(blocked, days["client_ip"] == blocked["address"], "left").select(
        "client_ip", "day", "hits", "visitors", F.coalesce("blocked", F.lit(False)).alias("blocked")
    )


# Lateness buckets: name and exclusive upper bound in milliseconds (None: no bound).
LATENESS_BUCKETS = [
    ("future", 0),
    ("under_1h", 3_600_000),
    ("1h_to_6h", 21_600_000),
    ("6h_to_24h", 86_400_000),
    ("over_24h", None),
]


def lateness_report(spark: SparkSession, base: str) -> DataFrame:
    """How late hits reach the collector (file load time minus event time), in buckets."""
    hits = timed_hits(spark, base, ["received_at"])
    late = F.unix_millis("received_at") - F.col("log_ms")
    bucket = None
    for name, bound in LATENESS_BUCKETS:
        if bound is None:
            bucket = bucket.otherwise(F.lit(name))
        elif bucket is None:
            bucket = F.when(late < bound, F.lit(name))
        else:
            bucket = bucket.when(late < bound, F.lit(name))
    counts = hits.select(bucket.alias("bucket"), late.alias("lateness")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("hits"), F.max("lateness").alias("max_lateness_ms")
    )
    total = counts.agg(F.sum("hits")).scalar()
    names = spark.createDataFrame([(n,) for n, _ in LATENESS_BUCKETS], "bucket string")
    return names.join(counts, "bucket", "left").select(
        "bucket",
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        (F.coalesce("hits", F.lit(0)) / total).alias("share"),
        "max_lateness_ms",
    )


def duplicate_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Per collector file: rows, distinct lines, rows loaded twice, and lines whose
    non-blank text repeats a line that comes earlier in (file, line) order."""
    raw = read_hit_lines(spark, base).select(*LINE_KEY, "value")
    per_file = raw.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("line_no").alias("lines")
    )
    lines = raw.distinct().filter(trim_ws("value") != "")
    # One row per (text, file): how many of the file's lines carry the text.  The
    # first occurrence of a text is in its smallest file; all others repeat it.
    per_text_file = lines.groupBy("value", "log_file").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("value").orderBy("log_file")
    repeats = per_text_file.withColumn(
        "repeats", F.when(F.row_number().over(w) == 1, F.col("n") - 1).otherwise(F.col("n"))
    ).groupBy("log_file").agg(F.sum("repeats").alias("repeated_text"))
    return per_file.join(repeats, "log_file", "left").select(
        "log_file",
        "rows",
        "lines",
        (F.col("rows") - F.col("lines")).alias("reloaded_rows"),
        F.coalesce("repeated_text", F.lit(0)).cast("bigint").alias("repeated_text"),
    )


def dedupe_redelivered_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per collector line with the number of times it was loaded.

    Copies are identical rows, so the whole row is the grouping key: a hash
    aggregate with a map-side combine, no sort.
    """
    raw = read_hit_lines(spark, base)
    return raw.groupBy(*LINE_KEY, "received_at", "value").agg(F.count(F.lit(1)).alias("copies"))


def run_dedupe_redelivered_lines(spark: SparkSession, base: str, out_dir: str) -> str:
    """Write the de-duplicated collector lines as a Parquet table in the new folder
    ``out_dir`` (failing if it exists)."""
    dedupe_redelivered_lines(spark, base).write.mode("errorifexists").parquet(out_dir)
    return out_dir


def visitor_sample(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every hit of a repeatable ~``fraction`` sample of visitors.

    Whether a visitor is in depends only on a hash of its id and ``seed``, so
    reruns, other inputs and other partitionings choose the same visitors, and
    no shuffle is needed beyond de-duplication.
    """
    hits = load_hits(spark, base, ["visitor_id"]).filter(F.col("visitor_id").isNotNull())
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.col("visitor_id"), F.lit(seed)), F.lit(scale))
    return hits.filter(u < F.lit(int(fraction * scale))).select(*LINE_KEY, "visitor_id")


# DuckDB statements over the raw tables (registered as views under their names) that
# state what the queries above return; the tests compare each query with its statement.
ABNORMAL_IP_DAYS_SQL = (
    with_ctes(HITS, BLOCKED)
    + """SELECT client_ip, CAST(epoch_ms(log_ms) AS DATE) AS day, count(*) AS hits,
              count(DISTINCT visitor_id) AS visitors, client_ip IN (SELECT address FROM app_block) AS blocked
       FROM timed WHERE log_ms IS NOT NULL AND client_ip IS NOT NULL
       GROUP BY 1, 2 HAVING count(*) >= 10000"""
)

APP_VERSION_ADOPTION_SQL = (
    with_ctes(HITS)
    + """, v AS (SELECT CAST(epoch_ms(log_ms) AS DATE) AS day, app_version, visitor_id FROM timed
                 WHERE log_ms IS NOT NULL AND visitor_id IS NOT NULL AND app_version IS NOT NULL)
       SELECT day, app_version, count(DISTINCT visitor_id) AS visitors,
              count(DISTINCT visitor_id) / any_value(t.n) AS share
       FROM v JOIN (SELECT day, count(DISTINCT visitor_id) AS n FROM v GROUP BY day) t USING (day)
       GROUP BY day, app_version"""
)

DAILY_UNIQUE_VISITORS_SQL = (
    with_ctes(HITS)
    + """SELECT CAST(epoch_ms(log_ms) AS DATE) AS day, count(*) AS hits, count(DISTINCT visitor_id) AS visitors,
              count(DISTINCT member_id) AS members, count(DISTINCT client_ip) AS client_ips
       FROM timed WHERE log_ms IS NOT NULL GROUP BY 1"""
)

DEDUPE_REDELIVERED_LINES_SQL = (
    """SELECT log_file, line_no, any_value(received_at) AS received_at,
       any_value(value) AS value, count(*) AS copies FROM hit_lines GROUP BY log_file, line_no"""
)

DEVICE_MIX_SQL = (
    with_ctes(HITS)
    + """SELECT os, manufacturer, network_type, count(*) AS hits, count(DISTINCT visitor_id) AS visitors
       FROM hits GROUP BY ALL"""
)

DUPLICATE_LINE_REPORT_SQL = (
    r"""WITH d AS (SELECT DISTINCT log_file, line_no, value FROM hit_lines),
             f AS (SELECT log_file, count(*) AS rows, count(DISTINCT line_no) AS lines FROM hit_lines GROUP BY 1),
             r AS (SELECT log_file, row_number() OVER (PARTITION BY value ORDER BY log_file, line_no) > 1 AS rep
                   FROM d WHERE regexp_replace(value, '^\s+|\s+$', '', 'g') <> '')
           SELECT f.log_file, f.rows, f.lines, f.rows - f.lines AS reloaded_rows,
                  (SELECT count(*) FROM r WHERE r.log_file = f.log_file AND rep) AS repeated_text
           FROM f"""
)

ERROR_RATE_BY_ENDPOINT_SQL = (
    with_ctes(HITS)
    + """SELECT split_part(uri, '?', 1) AS path, count(*) AS hits,
              count(*) FILTER (WHERE TRY_CAST(status AS INTEGER) >= 400) AS errors,
              count(*) FILTER (WHERE TRY_CAST(status AS INTEGER) >= 400) / count(*) AS error_rate
       FROM hits WHERE uri IS NOT NULL GROUP BY 1"""
)

HOURLY_TRAFFIC_SQL = (
    with_ctes(HITS)
    + """SELECT epoch_ms(log_ms - log_ms % 3600000) AS hour, count(*) AS hits,
              count(DISTINCT visitor_id) AS visitors, count(*) FILTER (WHERE visitor_id IS NULL) AS anonymous_hits,
              count(DISTINCT member_id) AS members
       FROM timed WHERE log_ms IS NOT NULL GROUP BY 1"""
)

HOURLY_TRAFFIC_ANOMALIES_SQL = (
    with_ctes(HITS)
        + """, h AS (SELECT log_ms - log_ms % 3600000 AS hms, count(*) AS hits FROM timed
                     WHERE log_ms IS NOT NULL GROUP BY 1),
           s AS (SELECT hms, hits, avg(hits) OVER d AS mean, stddev_pop(hits) OVER d AS std FROM h
                 WINDOW d AS (PARTITION BY (hms % 86400000) // 3600000))
           SELECT epoch_ms(hms) AS hour, hits, mean, std,
                  CASE WHEN std <> 0 THEN (hits - mean) / std END AS z,
                  coalesce(abs(CASE WHEN std <> 0 THEN (hits - mean) / std END) > 3, false) AS anomaly FROM s"""
)

LATENESS_REPORT_SQL = (
    with_ctes(HITS)
    + """, b(bucket, lo, hi) AS (VALUES ('future', NULL, 0), ('under_1h', 0, 3600000),
            ('1h_to_6h', 3600000, 21600000), ('6h_to_24h', 21600000, 86400000), ('over_24h', 86400000, NULL)),
       l AS (SELECT epoch_ms(received_at) - log_ms AS late FROM timed WHERE log_ms IS NOT NULL)
       SELECT b.bucket, count(l.late) AS hits, count(l.late) / (SELECT count(*) FROM l) AS share,
              max(l.late) AS max_lateness_ms
       FROM b LEFT JOIN l ON (b.lo IS NULL OR l.late >= b.lo) AND (b.hi IS NULL OR l.late < b.hi)
       GROUP BY b.bucket"""
)

REFERER_HOSTS_SQL = (
    with_ctes(HITS)
    + r"""SELECT referer_host, count(*) AS hits, count(DISTINCT visitor_id) AS visitors FROM (
         SELECT lower(regexp_extract(substr(referer, strpos(referer, '://') + 3), '^([^/?#:]*)', 1)) AS referer_host,
                visitor_id FROM hits WHERE strpos(referer, '://') > 0)
       GROUP BY ALL"""
)

RESPONSE_TIME_STATS_EXACT_SQL = (
    with_ctes(HITS)
        + r""", r AS (SELECT split_part(uri, '?', 1) AS path, TRY_CAST(response_time AS DOUBLE) AS rt FROM hits
                   WHERE uri IS NOT NULL
                     AND regexp_full_match(response_time, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')),
              o AS (SELECT path, rt, row_number() OVER (PARTITION BY path ORDER BY rt) AS k,
                           count(*) OVER (PARTITION BY path) AS n FROM r WHERE isfinite(rt))
           SELECT path, any_value(n) AS n, avg(rt) AS mean_s,
                  min(rt) FILTER (WHERE k >= ceil(0.5 * n)) AS p50_s,
                  min(rt) FILTER (WHERE k >= ceil(0.95 * n)) AS p95_s, max(rt) AS max_s
           FROM o GROUP BY path"""
)
