"""Building blocks of the DuckDB statements that state what queries return.

Each statement runs over the raw tables registered as views under their own
names (``hit_lines``, ``request_lines``, ``ip_ranges``, ``blocked_addresses``).
They are written independently of the Spark plans: plain joins, aggregates and
windows in another engine, so a shared mistake is unlikely.
"""

from __future__ import annotations


def log_ms_sql(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,15}}') THEN CAST({t} AS BIGINT) "
        f"ELSE epoch_ms(try_strptime(split_part({t}, ' ', 1), '%d/%b/%Y:%H:%M:%S')) END"
    )


def unknown_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IN ('', '-') THEN NULL ELSE {expr} END"


def first_hop_sql(ip: str) -> str:
    return f"CASE WHEN split_part({ip}, ',', 1) = '-' THEN NULL ELSE split_part({ip}, ',', 1) END"


def ipv4_sql(ip: str) -> str:
    parts = [f"CAST(split_part({ip}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    ok = " AND ".join(f"{p} <= 255" for p in parts)
    return (
        f"CASE WHEN regexp_full_match({ip}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}') "
        f"THEN CASE WHEN {ok} THEN {parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]} END END"
    )

KEYS = [
    ("unique", "visitor_id"),
    ("userid", "member_id"),
    ("remoteIP", "remote_ip"),
    ("logTime", "log_time"),
    ("uri", "uri"),
    ("status", "status"),
    ("responseTime", "response_time"),
    ("referer", "referer"),
    ("os", "os"),
    ("manufacturer", "manufacturer"),
    ("networkType", "network_type"),
    ("appVersion", "app_version"),
    ("userSession", "user_session"),
]

HIT_FIELDS = ",\n  ".join(
    unknown_sql(f"json_extract_string(t, '$.\"{k}\"')") + f" AS {c}" for k, c in KEYS
)

HITS = rf"""
raw AS (SELECT DISTINCT log_file, line_no, received_at, value FROM hit_lines),
trimmed AS (SELECT log_file, line_no, received_at,
                   regexp_replace(value, '^\s+|\s+$', '', 'g') AS t FROM raw),
obj AS (SELECT * FROM trimmed
        WHERE starts_with(t, '{{') AND ends_with(t, '}}')
          AND CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END),
hits AS (SELECT log_file, line_no, received_at,
  {HIT_FIELDS}
  FROM obj),
timed AS (SELECT *, {log_ms_sql('log_time')} AS log_ms, {first_hop_sql('remote_ip')} AS client_ip FROM hits)
"""

CLF = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)'

REQUESTS = f"""
rl AS (SELECT DISTINCT log_file, line_no, value FROM request_lines),
req AS (SELECT log_file, line_no,
    regexp_extract(value, '{CLF}', 1) AS host,
    regexp_extract(value, '{CLF}', 4) AS server_time,
    regexp_extract(value, '{CLF}', 6) AS endpoint,
    CAST(regexp_extract(value, '{CLF}', 8) AS INTEGER) AS response_code,
    TRY_CAST(regexp_extract(value, '{CLF}', 9) AS BIGINT) AS content_size
  FROM rl WHERE regexp_matches(value, '{CLF}')),
reqt AS (SELECT *, epoch_ms(try_strptime(server_time, '%d/%b/%Y:%H:%M:%S %z')) AS req_ms FROM req)
"""

BLOCKED = r"""
app_block AS (SELECT DISTINCT regexp_replace(address, '^\s+|\s+$', '', 'g') AS address
              FROM blocked_addresses WHERE list_name = 'app'),
web_block AS (SELECT DISTINCT lower(regexp_replace(address, '^\s+|\s+$', '', 'g')) AS address
              FROM blocked_addresses WHERE list_name = 'web')
"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"

SESSIONS = """
, sg AS (SELECT log_file, line_no, visitor_id, log_ms, coalesce(split_part(uri, '?', 1), '(none)') AS path,
           CASE WHEN lag(log_ms) OVER w IS NULL OR log_ms - lag(log_ms) OVER w > 1800000 THEN 1 ELSE 0 END AS s
         FROM timed WHERE log_ms IS NOT NULL AND visitor_id IS NOT NULL
         WINDOW w AS (PARTITION BY visitor_id ORDER BY log_ms, log_file, line_no)),
  sn AS (SELECT *, sum(s) OVER (PARTITION BY visitor_id ORDER BY log_ms, log_file, line_no) AS session_no FROM sg),
  st AS (SELECT visitor_id, session_no, min(log_ms) AS start_ms, max(log_ms) AS end_ms, count(*) AS hits,
                arg_min(path, (log_ms, log_file, line_no)) AS first_path,
                arg_max(path, (log_ms, log_file, line_no)) AS last_path
         FROM sn GROUP BY ALL)
"""

CLEANED = rf"""
, kept AS (SELECT * FROM timed
           WHERE log_time IS NOT NULL
             AND (uri IS NULL OR NOT regexp_matches(lower(uri), '(\.jpg|\.png|\.gif|\.js|\.css|\.json|\.ttf)$'))
             AND (remote_ip IS NULL OR remote_ip NOT IN (SELECT address FROM app_block))
             AND log_ms IS NOT NULL),
  t AS (SELECT *, strftime(epoch_ms(log_ms), '%Y-%m-%d %H') AS log_hour,
               CASE WHEN visitor_id IS NULL THEN 0 ELSE 1 END AS ident FROM kept),
  d AS (SELECT a.log_file, a.line_no,
               arg_min(b.visitor_id, (b.log_ms, b.ident, b.log_file, b.line_no)) AS donor_visitor
        FROM t a JOIN t b ON a.visitor_id IS NULL AND b.visitor_id IS NOT NULL
          AND a.client_ip = b.client_ip AND a.log_hour = b.log_hour
          AND (b.log_ms, b.ident, b.log_file, b.line_no) > (a.log_ms, a.ident, a.log_file, a.line_no)
        GROUP BY ALL),
  r AS (SELECT t.*, coalesce(t.visitor_id, d.donor_visitor) AS v, d.donor_visitor IS NOT NULL AS repaired
        FROM t LEFT JOIN d USING (log_file, line_no)),
  fm AS (SELECT v, arg_min((log_file, line_no), (log_ms, log_file, line_no)) AS fk,
                arg_min(member_id, (log_ms, log_file, line_no)) FILTER (WHERE member_id IS NOT NULL) AS m
         FROM r WHERE v IS NOT NULL GROUP BY v),
  c AS (SELECT r.log_file, r.line_no, r.log_ms, r.client_ip, r.v AS visitor_id,
               coalesce(r.member_id, fm.m) AS member_id, r.repaired,
               CASE WHEN fm.fk = (r.log_file, r.line_no) THEN 1 ELSE 0 END AS first_access,
               {ipv4_sql('r.client_ip')} AS n
        FROM r LEFT JOIN fm ON fm.v = r.v),
  gm AS (SELECT c.log_file, c.line_no, arg_max(x.range_id, (x.ip_start, -x.range_id)) AS range_id
         FROM c JOIN ip_ranges x ON x.ip_start <= c.n AND c.n <= x.ip_end GROUP BY ALL)
"""
