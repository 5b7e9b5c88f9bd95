"""Visitor-level queries: first hits, member backfill, timelines, sessions, identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.columns import url_path, utc_day
from logweave.operators import visitors as vis
from logweave.operators.graph import connected_components
from logweave.operators.joins import reliable_checkpoint
from logweave.plans.common import load_hits, timed_hits
from logweave.plans.sql_fragments import HITS, SESSIONS, with_ctes
from logweave.sources.hits import LINE_KEY


def tag_first_access(spark: SparkSession, base: str) -> DataFrame:
    """1 on each visitor's earliest hit (time, then file and line), 0 on every other hit."""
    hits = timed_hits(spark, base, ["visitor_id"])
    return vis.tag_first_access(hits).select(*LINE_KEY, "visitor_id", "log_ms", "first_access")


def backfill_member_ids(spark: SparkSession, base: str) -> DataFrame:
    """Unknown member ids filled from the visitor's earliest hit that has one."""
    hits = timed_hits(spark, base, ["visitor_id", "member_id"])
    return vis.backfill_member_id(hits).select(*LINE_KEY, "visitor_id", "member_id", "filled")


def member_activity_daily(spark: SparkSession, base: str) -> DataFrame:
    """Members active per UTC day, their hits, and how many of these have their member id only
    from another hit of the same visitor."""
    hits = vis.backfill_member_id(timed_hits(spark, base, ["visitor_id", "member_id"]))
    return hits.filter("member_id is not null").groupBy(utc_day("log_ms").alias("day")).agg(
        F.countDistinct("member_id").alias("members"),
        F.count(F.lit(1)).alias("hits"),
        F.count_if("filled").alias("backfilled_hits"),
    )


def visitor_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Each visitor's hits numbered in time order, with the gap since the previous hit."""
    hits = timed_hits(spark, base, ["visitor_id"])
    out = vis.visitor_pass(hits)
    return out.select(
        *LINE_KEY,
        "visitor_id",
        "log_ms",
        "hit_no",
        (F.col("log_ms") - F.col("prev_ms")).alias("gap_ms"),
    )


def _sessions(spark: SparkSession, base: str, with_path: bool = False) -> DataFrame:
    cols = ["visitor_id", "uri"] if with_path else ["visitor_id"]
    hits = timed_hits(spark, base, cols).filter(F.col("visitor_id").isNotNull())
    if with_path:
        hits = hits.withColumn("path", F.coalesce(url_path(F.col("uri")), F.lit("(none)")))
    return vis.sessionize(hits, path="path" if with_path else None)


def sessionize_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Session number of each hit; a session ends after more than 30 minutes of inactivity."""
    return _sessions(spark, base).select(*LINE_KEY, "visitor_id", "log_ms", "session_no")


def _session_table(spark: SparkSession, base: str) -> DataFrame:
    s = _sessions(spark, base, with_path=True)
    order = F.struct("log_ms", "log_file", "line_no")
    return s.groupBy("visitor_id", "session_no").agg(
        F.min("log_ms").alias("start_ms"),
        F.max("log_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("hits"),
        F.min_by("path", order).alias("first_path"),
        F.max_by("path", order).alias("last_path"),
    )


def session_stats(spark: SparkSession, base: str) -> DataFrame:
    """One row per visitor session: start, end, duration, hit count and bounce flag."""
    t = _session_table(spark, base)
    return t.select(
        "visitor_id",
        "session_no",
        "start_ms",
        "end_ms",
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        "hits",
        (F.col("hits") == 1).alias("bounce"),
    )


def landing_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pages where sessions begin, with session counts, bounces and bounce rate."""
    t = _session_table(spark, base)
    return (
        t.groupBy(F.col("first_path").alias("path"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("hits") == 1, 1)).alias("bounces"))
        .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
    )


def exit_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pages where sessions end, with their share of all sessions."""
    t = _session_table(spark, base)
    per_path = t.groupBy(F.col("last_path").alias("path")).agg(F.count(F.lit(1)).alias("sessions"))
    total = per_path.agg(F.sum("sessions")).scalar()
    return per_path.withColumn("share", F.col("sessions") / total)


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Counts of moves from one page to the next within sessions (repeats included)."""
    s = _sessions(spark, base, with_path=True)
    moves = s.filter(~F.col("session_start") & F.col("prev_path").isNotNull())
    return moves.groupBy(F.col("prev_path").alias("from_path"), F.col("path").alias("to_path")).agg(
        F.count(F.lit(1)).alias("moves")
    )


def new_vs_returning_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: visitors first seen that day, and visitors first seen on an earlier day."""
    hits = timed_hits(spark, base, ["visitor_id"]).filter(F.col("visitor_id").isNotNull())
    days = hits.groupBy("visitor_id", utc_day("log_ms").alias("day")).agg(F.lit(1).alias("_x"))
    # A visitor has at most one row per day, so this window is small per visitor.
    first = F.min("day").over(Window.partitionBy("visitor_id"))
    days = days.withColumn("_first", first)
    return days.groupBy("day").agg(
        F.count(F.when(F.col("day") == F.col("_first"), 1)).alias("new_visitors"),
        F.count(F.when(F.col("day") > F.col("_first"), 1)).alias("returning_visitors"),
    )


def visitor_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Per cohort (visitors whose first hit falls on a UTC day) and day offset: how many
    of the cohort were active that many days later, and their share of the cohort."""
    hits = timed_hits(spark, base, ["visitor_id"]).filter(F.col("visitor_id").isNotNull())
    days = hits.groupBy("visitor_id", utc_day("log_ms").alias("day")).agg(F.lit(1).alias("_x"))
    # At most one row per visitor and day, so the per-visitor window stays small.
    days = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("visitor_id")))
    active = days.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("visitors")
    )
    sizes = active.filter(F.col("day_offset") == 0).select("cohort_day", F.col("visitors").alias("cohort_size"))
    return active.join(sizes, "cohort_day").select(
        "cohort_day",
        "day_offset",
        "visitors",
        "cohort_size",
        (F.col("visitors") / F.col("cohort_size")).alias("share"),
    )


# Funnel steps of the shop: URI path prefixes of an item view, a cart call and an order confirmation.
FUNNEL_STEPS = ("/shop/item", "/api/cart", "/order/confirm")


def funnel_conversion(spark: SparkSession, base: str, steps=FUNNEL_STEPS) -> DataFrame:
    """Per UTC day of session start: sessions, and sessions reaching each funnel step
    after the previous one (a hit whose path starts with the step's prefix, at or
    after the first hit of the previous step within the same session)."""
    # The sessionized hits feed every step; materialise them once.
    s = reliable_checkpoint(_sessions(spark, base, with_path=True).select("visitor_id", "session_no", "log_ms", "path"))
    key = ["visitor_id", "session_no"]
    sessions = s.groupBy(*key).agg(F.min("log_ms").alias("start_ms"))
    reached = sessions
    prev = None
    for i, prefix in enumerate(steps, start=1):
        hits = s.filter(F.col("path").startswith(prefix)).select(*key, "log_ms")
        if prev is not None:
            hits = hits.join(reached.select(*key, prev), key).filter(F.col("log_ms") >= F.col(prev))
        step = hits.groupBy(*key).agg(F.min("log_ms").alias(f"_t{i}"))
        reached = reached.join(step, key, "left")
        prev = f"_t{i}"
    counts = [F.count(F.col(f"_t{i}")).alias(f"step{i}_sessions") for i in range(1, len(steps) + 1)]
    return reached.groupBy(utc_day("start_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), *counts
    )


def visitor_member_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Visitors seen with two or more member ids, the case member backfill must decide."""
    hits = timed_hits(spark, base, ["visitor_id", "member_id"]).filter(
        F.col("visitor_id").isNotNull() & F.col("member_id").isNotNull()
    )
    order = F.struct("log_ms", "log_file", "line_no")
    pairs = hits.groupBy("visitor_id", "member_id").agg(F.min(order).alias("_first"))
    per_visitor = pairs.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.sort_array(F.collect_list("member_id")).alias("members"),
        F.min_by("member_id", "_first").alias("first_member"),
    )
    return per_visitor.filter(F.col("member_count") >= 2)


def member_cross_device(spark: SparkSession, base: str) -> DataFrame:
    """Members seen under two or more visitor ids (several devices or browsers)."""
    hits = load_hits(spark, base, ["visitor_id", "member_id", "os"]).filter(
        F.col("visitor_id").isNotNull() & F.col("member_id").isNotNull()
    )
    return (
        hits.groupBy("member_id")
        .agg(
            F.count_distinct("visitor_id").alias("visitor_count"),
            F.count_distinct("os").alias("os_count"),
            F.count(F.lit(1)).alias("hits"),
        )
        .filter(F.col("visitor_count") >= 2)
    )


def identity_graph_components(spark: SparkSession, base: str) -> DataFrame:
    """One person per connected group of visitor ids linked through shared member ids."""
    hits = load_hits(spark, base, ["visitor_id", "member_id"]).filter(F.col("visitor_id").isNotNull())
    nodes_v = hits.select(F.concat(F.lit("v"), "visitor_id").alias("node")).distinct()
    edges = (
        hits.filter(F.col("member_id").isNotNull())
        .select(
            F.concat(F.lit("v"), "visitor_id").alias("src"),
            F.concat(F.lit("m"), "member_id").alias("dst"),
        )
        .distinct()
    )
    comp = connected_components(nodes_v, edges)
    kind = F.substring("node", 1, 1)
    ident = F.expr("substring(node, 2)")
    per = comp.groupBy("component").agg(
        F.min(F.when(kind == "v", ident)).alias("person_id"),
        F.count(F.when(kind == "v", 1)).alias("visitors"),
        F.count(F.when(kind == "m", 1)).alias("members"),
    )
    return (
        comp.filter(kind == "v")
        .join(per, "component")
        .select(ident.alias("visitor_id"), "person_id", "visitors", "members")
    )


# DuckDB statements over the raw tables (registered as views under their names) that
# state what the queries above return; the tests compare each query with its statement.
BACKFILL_MEMBER_IDS_SQL = (
    with_ctes(HITS)
    + """, known AS (SELECT visitor_id, arg_min(member_id, (log_ms, log_file, line_no)) AS m
                     FROM timed WHERE log_ms IS NOT NULL AND visitor_id IS NOT NULL AND member_id IS NOT NULL
                     GROUP BY visitor_id)
       SELECT t.log_file, t.line_no, t.visitor_id, coalesce(t.member_id, k.m) AS member_id,
              (t.member_id IS NULL AND k.m IS NOT NULL) AS filled
       FROM timed t LEFT JOIN known k ON k.visitor_id = t.visitor_id WHERE t.log_ms IS NOT NULL"""
)

EXIT_PAGES_SQL = (
    with_ctes(HITS)
        + SESSIONS
        + """SELECT last_path AS path, count(*) AS sessions, count(*) / (SELECT count(*) FROM st) AS share
           FROM st GROUP BY 1"""
)

IDENTITY_GRAPH_COMPONENTS_SQL = (
    with_ctes(HITS).replace("WITH ", "WITH RECURSIVE ", 1)
        + """, e AS (SELECT DISTINCT 'v' || visitor_id AS a, 'm' || member_id AS b FROM hits
                     WHERE visitor_id IS NOT NULL AND member_id IS NOT NULL),
           u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
           nodes AS (SELECT DISTINCT 'v' || visitor_id AS node FROM hits WHERE visitor_id IS NOT NULL
                     UNION SELECT b FROM e),
           reach(node, other) AS (
             SELECT node, node FROM nodes
             UNION
             SELECT reach.node, u.b FROM reach JOIN u ON u.a = reach.other),
           comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node),
           per AS (SELECT component, min(substr(node, 2)) FILTER (WHERE node LIKE 'v%') AS person_id,
                          count(*) FILTER (WHERE node LIKE 'v%') AS visitors,
                          count(*) FILTER (WHERE node LIKE 'm%') AS members FROM comp GROUP BY component)
           SELECT substr(node, 2) AS visitor_id, person_id, visitors, members
           FROM comp JOIN per USING (component) WHERE node LIKE 'v%'"""
)

LANDING_PAGES_SQL = (
    with_ctes(HITS)
        + SESSIONS
        + """SELECT first_path AS path, count(*) AS sessions, count(*) FILTER (WHERE hits = 1) AS bounces,
                  count(*) FILTER (WHERE hits = 1) / count(*) AS bounce_rate FROM st GROUP BY 1"""
)

MEMBER_CROSS_DEVICE_SQL = (
    with_ctes(HITS)
    + """SELECT member_id, count(DISTINCT visitor_id) AS visitor_count, count(DISTINCT os) AS os_count,
              count(*) AS hits
       FROM hits WHERE visitor_id IS NOT NULL AND member_id IS NOT NULL
       GROUP BY member_id HAVING count(DISTINCT visitor_id) >= 2"""
)

NEW_VS_RETURNING_DAILY_SQL = (
    with_ctes(HITS)
    + """, d AS (SELECT DISTINCT visitor_id, CAST(epoch_ms(log_ms) AS DATE) AS day FROM timed
                 WHERE log_ms IS NOT NULL AND visitor_id IS NOT NULL),
       f AS (SELECT visitor_id, min(day) AS first_day FROM d GROUP BY visitor_id)
       SELECT d.day, count(*) FILTER (WHERE d.day = f.first_day) AS new_visitors,
              count(*) FILTER (WHERE d.day > f.first_day) AS returning_visitors
       FROM d JOIN f USING (visitor_id) GROUP BY d.day"""
)

PAGE_TRANSITIONS_SQL = (
    with_ctes(HITS)
        + SESSIONS
        + """SELECT from_path, to_path, count(*) AS moves FROM (
             SELECT lag(path) OVER w AS from_path, path AS to_path,
                    lag(session_no) OVER w AS prev_session, session_no
             FROM sn WINDOW w AS (PARTITION BY visitor_id ORDER BY log_ms, log_file, line_no))
           WHERE prev_session = session_no GROUP BY ALL"""
)

SESSION_STATS_SQL = (
    with_ctes(HITS)
        + SESSIONS
        + """SELECT visitor_id, CAST(session_no AS INTEGER) AS session_no, start_ms, end_ms,
                  end_ms - start_ms AS duration_ms, hits, hits = 1 AS bounce FROM st"""
)

SESSIONIZE_VISITORS_SQL = (
    with_ctes(HITS)
    + """, g AS (SELECT log_file, line_no, visitor_id, log_ms,
                  CASE WHEN lag(log_ms) OVER w IS NULL OR log_ms - lag(log_ms) OVER w > 1800000 THEN 1 ELSE 0 END AS s
                FROM timed WHERE log_ms IS NOT NULL AND visitor_id IS NOT NULL
                WINDOW w AS (PARTITION BY visitor_id ORDER BY log_ms, log_file, line_no))
       SELECT log_file, line_no, visitor_id, log_ms,
              CAST(sum(s) OVER (PARTITION BY visitor_id ORDER BY log_ms, log_file, line_no) AS INTEGER) AS session_no
       FROM g"""
)

TAG_FIRST_ACCESS_SQL = (
    with_ctes(HITS)
    + """, firsts AS (SELECT visitor_id, arg_min((log_file, line_no), (log_ms, log_file, line_no)) AS k
                      FROM timed WHERE log_ms IS NOT NULL AND visitor_id IS NOT NULL GROUP BY visitor_id)
       SELECT t.log_file, t.line_no, t.visitor_id, t.log_ms,
              CASE WHEN f.k IS NOT NULL THEN 1 ELSE 0 END AS first_access
       FROM timed t LEFT JOIN firsts f ON f.visitor_id = t.visitor_id AND f.k = (t.log_file, t.line_no)
       WHERE t.log_ms IS NOT NULL"""
)

VISITOR_MEMBER_CONFLICTS_SQL = (
    with_ctes(HITS)
        + """SELECT visitor_id, count(DISTINCT member_id) AS member_count,
                  list_sort(list(DISTINCT member_id)) AS members,
                  arg_min(member_id, (log_ms, log_file, line_no)) AS first_member
           FROM timed WHERE log_ms IS NOT NULL AND visitor_id IS NOT NULL AND member_id IS NOT NULL
           GROUP BY visitor_id HAVING count(DISTINCT member_id) >= 2"""
)

VISITOR_TIMELINE_SQL = (
    with_ctes(HITS)
    + """SELECT log_file, line_no, visitor_id, log_ms,
              CASE WHEN visitor_id IS NOT NULL THEN row_number() OVER w END AS hit_no,
              CASE WHEN visitor_id IS NOT NULL THEN log_ms - lag(log_ms) OVER w END AS gap_ms
       FROM timed WHERE log_ms IS NOT NULL
       WINDOW w AS (PARTITION BY visitor_id ORDER BY log_ms, log_file, line_no)"""
)

VISITOR_RETENTION_COHORTS_SQL = (
    with_ctes(HITS)
    + """, d AS (SELECT DISTINCT visitor_id, CAST(epoch_ms(log_ms) AS DATE) AS day FROM timed
                 WHERE log_ms IS NOT NULL AND visitor_id IS NOT NULL),
       c AS (SELECT visitor_id, day, min(day) OVER (PARTITION BY visitor_id) AS cohort_day FROM d),
       a AS (SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_offset, count(*) AS visitors
             FROM c GROUP BY ALL)
       SELECT a.cohort_day, a.day_offset, a.visitors, s.visitors AS cohort_size, a.visitors / s.visitors AS share
       FROM a JOIN a s ON s.cohort_day = a.cohort_day AND s.day_offset = 0"""
)

FUNNEL_CONVERSION_SQL = (
    with_ctes(HITS)
    + SESSIONS
    + """, s1 AS (SELECT visitor_id, session_no, min(log_ms) AS t1 FROM sn
                  WHERE starts_with(path, '/shop/item') GROUP BY ALL),
       s2 AS (SELECT sn.visitor_id, sn.session_no, min(sn.log_ms) AS t2 FROM sn JOIN s1 USING (visitor_id, session_no)
              WHERE starts_with(sn.path, '/api/cart') AND sn.log_ms >= s1.t1 GROUP BY ALL),
       s3 AS (SELECT sn.visitor_id, sn.session_no, min(sn.log_ms) AS t3 FROM sn JOIN s2 USING (visitor_id, session_no)
              WHERE starts_with(sn.path, '/order/confirm') AND sn.log_ms >= s2.t2 GROUP BY ALL)
       SELECT CAST(epoch_ms(st.start_ms) AS DATE) AS day, count(*) AS sessions, count(s1.t1) AS step1_sessions,
              count(s2.t2) AS step2_sessions, count(s3.t3) AS step3_sessions
       FROM st LEFT JOIN s1 USING (visitor_id, session_no) LEFT JOIN s2 USING (visitor_id, session_no)
            LEFT JOIN s3 USING (visitor_id, session_no) GROUP BY 1"""
)

MEMBER_ACTIVITY_DAILY_SQL = (
    with_ctes(HITS)
    + """, f AS (SELECT visitor_id, arg_min(member_id, (log_ms, log_file, line_no)) AS first_member FROM timed
                 WHERE log_ms IS NOT NULL AND visitor_id IS NOT NULL AND member_id IS NOT NULL GROUP BY visitor_id),
       m AS (SELECT log_ms, member_id AS own, coalesce(member_id, first_member) AS member
             FROM timed LEFT JOIN f USING (visitor_id) WHERE log_ms IS NOT NULL)
       SELECT CAST(epoch_ms(log_ms) AS DATE) AS day, count(DISTINCT member) AS members, count(*) AS hits,
              count(*) FILTER (WHERE own IS NULL) AS backfilled_hits
       FROM m WHERE member IS NOT NULL GROUP BY 1"""
)
