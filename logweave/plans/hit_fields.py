"""Per-hit derivations and filters of the cleaning job, each as a stand-alone query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import clock_hour_label, first_hop, log_ms, trim_ws
from logweave.operators import filters
from logweave.operators.joins import bounded_broadcast, reliable_checkpoint
from logweave.operators.ranking import global_position
from logweave.plans.common import app_blocklist, load_hits, timed_hits
from logweave.plans.sql_fragments import BLOCKED, HITS, with_ctes
from logweave.sources.hits import LINE_KEY, with_attrs
from logweave.sources.tables import read_hit_lines


def add_client_ip(spark: SparkSession, base: str) -> DataFrame:
    """First hop of each hit's address chain (``"a, b"`` -> ``"a"``), untrimmed."""
    hits = load_hits(spark, base, ["remote_ip"])
    return hits.select(*LINE_KEY, "remote_ip", first_hop(F.col("remote_ip")).alias("client_ip"))


def add_log_hour(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Wall-clock hour label (``yyyy-MM-dd HH`` in ``tz``) of each hit, the repair grouping."""
    hits = load_hits(spark, base, ["log_time"])
    ms = log_ms(F.col("log_time"), tz)
    return hits.select(*LINE_KEY, ms.alias("log_ms")).withColumn(
        "log_hour", clock_hour_label("log_ms", tz)
    )


def normalize_log_time(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Epoch milliseconds of each hit's time text; NULL when the text is not a time."""
    hits = load_hits(spark, base, ["log_time"])
    return hits.select(*LINE_KEY, "log_time", log_ms(F.col("log_time"), tz).alias("log_ms"))


def drop_unknown_time(spark: SparkSession, base: str) -> DataFrame:
    """Hits whose time field is present and known (its validity is not checked)."""
    return filters.drop_unknown_time(load_hits(spark, base, ["log_time"]))


def drop_static_assets(
    spark: SparkSession, base: str, suffixes=filters.ASSET_SUFFIXES
) -> DataFrame:
    """Hits that are not static assets (lower-cased URI ending in an asset suffix)."""
    return filters.drop_static_assets(load_hits(spark, base, ["uri"]), suffixes)


def drop_static_assets_as_written(spark: SparkSession, base: str) -> DataFrame:
    """The legacy job's reversed asset filter (drops URIs such as ``js``)."""
    return filters.drop_static_assets(load_hits(spark, base, ["uri"]), as_written=True)


def drop_blocked_ips(spark: SparkSession, base: str) -> DataFrame:
    """Hits whose whole raw address is not on the app blocklist; NULL addresses kept."""
    hits = load_hits(spark, base, ["remote_ip"])
    return filters.drop_blocked_ips(hits, app_blocklist(spark, base))


def json_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Each JSON-object line as a map of its top-level keys to text, with its key count."""
    lines = read_hit_lines(spark, base).select(*LINE_KEY, "value").distinct()
    parsed = with_attrs(lines).filter(F.col("attrs").isNotNull())
    return parsed.select(*LINE_KEY, "attrs", F.size("attrs").cast("int").alias("keys"))


def sort_by_client_time(spark: SparkSession, base: str) -> DataFrame:
    """Position of every timed hit in the global order (client address, time, file, line)."""
    hits = timed_hits(spark, base, ["remote_ip"])
    hits = hits.select(*LINE_KEY, first_hop(F.col("remote_ip")).alias("client_ip"), "log_ms")
    order = [
        F.col("client_ip").asc_nulls_first(),
        F.col("log_ms").asc(),
        F.col("log_file").asc(),
        F.col("line_no").asc(),
    ]
    return global_position(hits, order, "position").select(
        *LINE_KEY, "client_ip", "log_ms", "position"
    )


def key_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Hits per raw address and per visitor id, ranked largest first, to expose hot keys."""
    hits = load_hits(spark, base, ["remote_ip", "visitor_id"])
    keyed = hits.select(
        F.explode(
            F.array(
                F.struct(F.lit("remoteIP").alias("key_name"), F.col("remote_ip").alias("key_value")),
                F.struct(F.lit("unique").alias("key_name"), F.col("visitor_id").alias("key_value")),
            )
        ).alias("k")
    ).select("k.*")
    counts = reliable_checkpoint(keyed.groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("hits")))
    # Every hit is counted once under each of the two key names.
    total = counts.agg(F.sum("hits") / 2).scalar()
    ranked = global_position(
        counts,
        [F.col("key_name").asc(), F.col("hits").desc(), F.col("key_value").asc_nulls_last()],
        "rank",
        within="key_name",
    )
    return ranked.select(
        "key_name", "key_value", "hits", (F.col("hits") / total).alias("share"), "rank"
    )


def static_asset_share(spark: SparkSession, base: str) -> DataFrame:
    """Hits per static-asset suffix, as the asset filter would drop them, and their share."""
    hits = load_hits(spark, base, ["uri"])
    low = F.lower("uri")
    suffix = F.lit(None).cast("string")
    for s in reversed(filters.ASSET_SUFFIXES):
        suffix = F.when(low.endswith(s), F.lit(s)).otherwise(suffix)
    all_counts = hits.select(suffix.alias("suffix")).groupBy("suffix").agg(
        F.count(F.lit(1)).alias("hits")
    )
    total = all_counts.agg(F.sum("hits")).scalar()
    counts = all_counts.filter(F.col("suffix").isNotNull())
    suffixes = spark.createDataFrame([(s,) for s in filters.ASSET_SUFFIXES], "suffix string")
    return (
        suffixes.join(counts, "suffix", "left")
        .select("suffix", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))
        .withColumn("share", F.col("hits") / total)
    )


def blocked_traffic_report(spark: SparkSession, base: str) -> DataFrame:
    """Per blocked app address: hits the exact filter drops, and hits that slip through as
    the first hop of a chain, with the latest time of either."""
    hits = load_hits(spark, base, ["remote_ip", "log_time"])
    chain_head = F.when(
        F.col("remote_ip").contains(","), trim_ws(F.substring_index("remote_ip", ",", 1))
    )
    keyed = hits.select(
        F.explode(
            F.array(
                F.struct(F.lit("dropped").alias("kind"), F.col("remote_ip").alias("key")),
                F.struct(F.lit("chained").alias("kind"), chain_head.alias("key")),
            )
        ).alias("k"),
        log_ms(F.col("log_time")).alias("log_ms"),
    ).select("k.kind", "k.key", "log_ms")
    addresses = app_blocklist(spark, base)
    matched = keyed.join(bounded_broadcast(addresses), keyed["key"] == addresses["address"])
    agg = matched.groupBy("address").agg(
        F.count(F.when(F.col("kind") == "dropped", 1)).alias("dropped_hits"),
        F.count(F.when(F.col("kind") == "chained", 1)).alias("chained_hits"),
        F.max("log_ms").alias("last_ms"),
    )
    return addresses.join(agg, "address", "left").select(
        "address",
        F.coalesce("dropped_hits", F.lit(0)).cast("bigint").alias("dropped_hits"),
        F.coalesce("chained_hits", F.lit(0)).cast("bigint").alias("chained_hits"),
        "last_ms",
    )


# DuckDB statements over the raw tables (registered as views under their names) that
# state what the queries above return; the tests compare each query with its statement.
ADD_CLIENT_IP_SQL = (
    with_ctes(HITS) + "SELECT log_file, line_no, remote_ip, client_ip FROM timed"
)

ADD_LOG_HOUR_SQL = (
    with_ctes(HITS)
    + "SELECT log_file, line_no, log_ms, strftime(epoch_ms(log_ms), '%Y-%m-%d %H') AS log_hour FROM timed"
)

BLOCKED_TRAFFIC_REPORT_SQL = (
    with_ctes(HITS, BLOCKED)
    + r"""SELECT a.address,
              count(*) FILTER (WHERE t.remote_ip = a.address) AS dropped_hits,
              count(*) FILTER (WHERE t.remote_ip <> a.address) AS chained_hits,
              max(t.log_ms) AS last_ms
       FROM app_block a LEFT JOIN timed t
         ON t.remote_ip = a.address
         OR (strpos(t.remote_ip, ',') > 0
             AND regexp_replace(split_part(t.remote_ip, ',', 1), '^\s+|\s+$', '', 'g') = a.address)
       GROUP BY a.address"""
)

DROP_BLOCKED_IPS_SQL = (
    with_ctes(HITS, BLOCKED)
    + """SELECT log_file, line_no, remote_ip FROM hits
       WHERE remote_ip IS NULL OR remote_ip NOT IN (SELECT address FROM app_block)"""
)

DROP_STATIC_ASSETS_SQL = (
    with_ctes(HITS)
    + r"""SELECT log_file, line_no, uri FROM hits
       WHERE uri IS NULL OR NOT regexp_matches(lower(uri), '(\.jpg|\.png|\.gif|\.js|\.css|\.json|\.ttf)$')"""
)

DROP_STATIC_ASSETS_AS_WRITTEN_SQL = (
    with_ctes(HITS)
    + """SELECT log_file, line_no, uri FROM hits
       WHERE uri IS NULL OR NOT (ends_with('.jpg', lower(uri)) OR ends_with('.png', lower(uri))
          OR ends_with('.gif', lower(uri)) OR ends_with('.js', lower(uri)) OR ends_with('.css', lower(uri))
          OR ends_with('.json', lower(uri)) OR ends_with('.ttf', lower(uri)))"""
)

DROP_UNKNOWN_TIME_SQL = (
    with_ctes(HITS) + "SELECT log_file, line_no, log_time FROM hits WHERE log_time IS NOT NULL"
)

KEY_FREQUENCIES_SQL = (
    with_ctes(HITS)
        + """, k AS (SELECT 'remoteIP' AS key_name, remote_ip AS key_value FROM hits
                     UNION ALL SELECT 'unique', visitor_id FROM hits),
           c AS (SELECT key_name, key_value, count(*) AS hits FROM k GROUP BY ALL)
           SELECT key_name, key_value, hits, hits / (SELECT count(*) FROM hits) AS share,
                  row_number() OVER (PARTITION BY key_name ORDER BY hits DESC, key_value ASC NULLS LAST) AS rank
           FROM c"""
)

NORMALIZE_LOG_TIME_SQL = (
    with_ctes(HITS) + "SELECT log_file, line_no, log_time, log_ms FROM timed"
)

SORT_BY_CLIENT_TIME_SQL = (
    with_ctes(HITS)
        + """SELECT log_file, line_no, client_ip, log_ms,
                  row_number() OVER (ORDER BY client_ip ASC NULLS FIRST, log_ms, log_file, line_no) AS position
           FROM timed WHERE log_ms IS NOT NULL"""
)

STATIC_ASSET_SHARE_SQL = (
    with_ctes(HITS)
    + """, s(suffix) AS (VALUES ('.jpg'), ('.png'), ('.gif'), ('.js'), ('.css'), ('.json'), ('.ttf'))
       SELECT s.suffix, count(h.line_no) AS hits, count(h.line_no) / (SELECT count(*) FROM hits) AS share
       FROM s LEFT JOIN hits h ON ends_with(lower(h.uri), s.suffix) GROUP BY s.suffix"""
)
