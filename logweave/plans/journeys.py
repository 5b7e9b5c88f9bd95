"""What brings visitors to the shop, what they search for, and what they view together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.columns import log_ms, referer_host, url_path, utc_day
from logweave.operators.joins import bounded_broadcast, reliable_checkpoint
from logweave.operators.nearest import with_nearest
from logweave.plans.common import load_hits, timed_hits
from logweave.plans.sql_fragments import HITS, with_ctes

SHOP_HOST = "m.shop.example"
ORDER_PATH = "/order/confirm"
SEARCH_PATH = "/search"
ITEM_PREFIX = "/shop/item/"
CHUNK_MS = 600_000
#: Items of one visitor whose pairs are counted by one task.
BLOCK_ITEMS = 1000


def order_sources(spark: SparkSession, base: str, shop_host: str = SHOP_HOST) -> DataFrame:
    """Orders per UTC day and the outside site that last brought their visitors to the shop."""
    hits = timed_hits(spark, base, ["visitor_id", "uri", "referer"]).filter("visitor_id is not null")
    host = referer_host("referer")
    visits = hits.filter((host != "") & (host != shop_host)).select(
        "visitor_id", "log_ms", F.lit(0).alias("is_order"), "log_file", "line_no", host.alias("source")
    )
    orders = hits.filter(url_path("uri") == ORDER_PATH).select("visitor_id", "log_ms").distinct()
    orders = orders.selectExpr(
        "visitor_id", "log_ms", "1 as is_order", "'' as log_file", "0L as line_no", "cast(null as string) as source"
    )
    rows = reliable_checkpoint(visits.unionByName(orders).withColumn("chunk", F.floor(F.col("log_ms") / CHUNK_MS)))
    order = ["log_ms", "is_order", "log_file", "line_no"]
    credited = with_nearest(rows, ["visitor_id"], "chunk", order, F.col("source"), "brought_by").filter("is_order = 1")
    return credited.groupBy(utc_day("log_ms").alias("day"), F.coalesce("brought_by", F.lit("(direct)")).alias("source")).agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("visitor_id").alias("visitors")
    )


def search_phrase(uri: Column) -> Column:
    """Phrase of the first ``q=`` parameter of a search URI; NULL if there is none.

    A plus sign is a space and ``%XX`` a byte of UTF-8.  If the bytes are not valid UTF-8,
    the text counts as written.  Letter case and white space are evened out.
    """
    query = F.substring(uri, F.instr(uri, "?") + 1, 1 << 30)
    asked = F.get(F.filter(F.split(query, "&"), lambda part: part.startswith("q=")), 0)
    written = F.when((url_path(uri) == SEARCH_PATH) & uri.contains("?"), F.substring(asked, 3, 1 << 30))
    decoded = F.url_decode(F.regexp_replace(written, "%(?![0-9A-Fa-f]{2})", "%25"))
    # The decoder puts U+FFFD for what is not UTF-8; the text may also hold that letter itself.
    unknown = F.regexp_count(decoded, F.lit("�"))
    own = F.regexp_count(written, F.lit("�|(?i:%EF%BF%BD)"))
    even = F.lower(F.when(unknown > own, written).otherwise(decoded))
    return F.nullif(F.trim(F.regexp_replace(even, r"\s+", " ")), F.lit(""))


def search_phrases(spark: SparkSession, base: str, within_ms: int = 1_800_000) -> DataFrame:
    """Searches per phrase, their visitors, and how many led to an item view soon after."""
    hits = load_hits(spark, base, ["visitor_id", "log_time", "uri"])
    hits = hits.select("visitor_id", log_ms("log_time").alias("log_ms"), "uri", search_phrase(F.col("uri")).alias("phrase"))
    is_view = F.coalesce(F.col("uri").startswith(ITEM_PREFIX), F.lit(False))
    rows = hits.filter(is_view | F.col("phrase").isNotNull()).select(
        "visitor_id", "log_ms", "phrase", is_view.alias("is_view"), F.floor(F.col("log_ms") / CHUNK_MS).alias("chunk")
    )
    rows = reliable_checkpoint(rows)
    followed = F.col("visitor_id").isNotNull() & F.col("log_ms").isNotNull()
    # At the same instant a view sorts before a search, so it does not follow it.
    view_ms = F.when(F.col("is_view"), F.col("log_ms"))
    known = rows.filter(followed).withColumn("is_search", ~F.col("is_view"))
    known = with_nearest(known, ["visitor_id"], "chunk", ["log_ms", "is_search"], view_ms, "next_view", later=True)
    led = F.col("next_view") - F.col("log_ms") <= within_ms
    searches = known.select("phrase", "visitor_id", led.alias("led")).unionByName(
        rows.filter(~followed).select("phrase", "visitor_id", F.lit(False).alias("led"))
    )
    return searches.filter("phrase is not null").groupBy("phrase").agg(
        F.count(F.lit(1)).alias("searches"),
        F.countDistinct("visitor_id").alias("visitors"),
        F.count_if(F.coalesce("led", F.lit(False))).alias("led_to_item"),
    )


def shared_members(sets: DataFrame, group: str, item: str, block: int = BLOCK_ITEMS) -> DataFrame:
    """``item, other, shared``: in how many groups each pair of different items occurs together.

    ``sets`` has distinct rows of ``group`` and ``item``.  The items of a large group are dealt
    into blocks of about ``block``, and each block is paired with the whole group on its own, so
    no task meets all pairs of one group; pairs are added up before they are shuffled.
    """
    sizes = sets.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    sets = reliable_checkpoint(sets.join(sizes, group))
    own = sets.select(group, F.pmod(F.xxhash64(item), "blocks").cast("int").alias("block"), F.col(item).alias("item"))
    others = sets.select(group, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col(item).alias("other"))
    pairs = own.join(others, [group, "block"]).filter(F.col("item") < F.col("other"))
    counts = reliable_checkpoint(pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("shared")))
    return counts.unionByName(counts.select(F.col("other").alias("item"), F.col("item").alias("other"), "shared"))


def related_items(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every shop item, the ``k`` other items that most of its visitors also viewed."""
    path = url_path("uri")
    item = F.when(path.startswith(ITEM_PREFIX), F.substring(path, len(ITEM_PREFIX) + 1, 1 << 30))
    views = load_hits(spark, base, ["visitor_id", "uri"]).select("visitor_id", item.alias("item"))
    views = reliable_checkpoint(views.filter("visitor_id is not null and item <> ''").distinct())
    best = Window.partitionBy("item").orderBy(F.desc("shared"), "other")
    related = shared_members(views, "visitor_id", "item").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    visitors = views.groupBy("item").agg(F.count(F.lit(1)).alias("item_visitors"))
    return related.join(bounded_broadcast(visitors), "item").select(
        "item", "rank", F.col("other").alias("related_item"), F.col("shared").alias("shared_visitors"), "item_visitors"
    )


# DuckDB statements over the raw tables (registered as views under their names) that
# state what the queries above return; the tests compare each query with its statement.
ORDER_SOURCES_SQL = (
    with_ctes(HITS)
    + r"""
, h AS (SELECT *, split_part(uri, '?', 1) AS path,
               CASE WHEN strpos(referer, '://') > 0
                    THEN lower(regexp_extract(substr(referer, strpos(referer, '://') + 3), '^[^/?#:]*')) END AS site
        FROM timed WHERE visitor_id IS NOT NULL AND log_ms IS NOT NULL),
  o AS (SELECT DISTINCT visitor_id, log_ms FROM h WHERE path = '/order/confirm'),
  s AS (SELECT o.visitor_id, o.log_ms, arg_max(h.site, (h.log_ms, h.log_file, h.line_no)) AS site
        FROM o LEFT JOIN h ON h.visitor_id = o.visitor_id AND h.log_ms <= o.log_ms
                          AND h.site <> '' AND h.site <> 'm.shop.example' GROUP BY ALL)
SELECT CAST(epoch_ms(log_ms) AS DATE) AS day, coalesce(site, '(direct)') AS source,
       count(*) AS orders, count(DISTINCT visitor_id) AS visitors FROM s GROUP BY ALL"""
)

# Without percent-decoding, which DuckDB cannot do safely.
SEARCH_PHRASES_SQL = (
    with_ctes(HITS)
    + r"""
, q AS (SELECT log_file, line_no, visitor_id, log_ms,
               list_filter(string_split(substr(uri, strpos(uri, '?') + 1), '&'), lambda p: starts_with(p, 'q='))[1] AS part
        FROM timed WHERE split_part(uri, '?', 1) = '/search' AND contains(uri, '?')),
  p AS (SELECT *, trim(regexp_replace(lower(replace(substr(part, 3), '+', ' ')), '\s+', ' ', 'g')) AS phrase FROM q),
  s AS (SELECT p.*, EXISTS (SELECT 1 FROM timed v WHERE v.visitor_id = p.visitor_id AND starts_with(v.uri, '/shop/item/')
                              AND v.log_ms BETWEEN p.log_ms + 1 AND p.log_ms + 1800000) AS led
        FROM p WHERE phrase <> '')
SELECT phrase, count(*) AS searches, count(DISTINCT visitor_id) AS visitors, count(*) FILTER (WHERE led) AS led_to_item
FROM s GROUP BY phrase"""
)

RELATED_ITEMS_SQL = (
    with_ctes(HITS)
    + r"""
, v AS (SELECT DISTINCT visitor_id, substr(split_part(uri, '?', 1), 12) AS item FROM hits
        WHERE visitor_id IS NOT NULL AND starts_with(split_part(uri, '?', 1), '/shop/item/')
          AND length(split_part(uri, '?', 1)) > 11),
  n AS (SELECT item, count(*) AS item_visitors FROM v GROUP BY item),
  p AS (SELECT a.item, b.item AS related_item, count(*) AS shared_visitors
        FROM v a JOIN v b ON a.visitor_id = b.visitor_id AND a.item <> b.item GROUP BY ALL)
SELECT item, CAST(row_number() OVER (PARTITION BY item ORDER BY shared_visitors DESC, related_item) AS INTEGER) AS rank,
       related_item, shared_visitors, item_visitors
FROM p JOIN n USING (item) QUALIFY rank <= 10"""
)
