"""Tracker hits: raw JSON lines to a typed, de-duplicated hits table.

A line is a hit when its text, trimmed of white space, is one JSON object.
The 24 keys the trackers write become nullable text columns (snake_case, with
``unique`` -> ``visitor_id``, ``userid`` -> ``member_id`` and ``remoteORlbIP`` ->
``remote_or_lb_ip``); ``"-"``, ``""``, JSON null and an absent key all mean NULL.
Other keys are kept in ``extras``.

The collector sometimes loads a file chunk twice, producing identical rows with
the same ``(log_file, line_no)``.  Those copies are collapsed; a client retry (the
same text under a new line number) stays a separate hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.columns import trim_ws, unknown_to_null

# The 24 keys of a tracker hit, in the order the trackers write them, paired with
# their column names in the hits table.
KNOWN_KEYS = [
    ("manufacturer", "manufacturer"),
    ("model", "model"),
    ("screenWidth", "screen_width"),
    ("screenHeight", "screen_height"),
    ("networkType", "network_type"),
    ("appkey", "appkey"),
    ("os", "os"),
    ("osVersion", "os_version"),
    ("appVersion", "app_version"),
    ("unique", "visitor_id"),
    ("subsiteId", "subsite_id"),
    ("language", "language"),
    ("channel", "channel"),
    ("userid", "member_id"),
    ("userSession", "user_session"),
    ("remoteORlbIP", "remote_or_lb_ip"),
    ("remoteIP", "remote_ip"),
    ("logTime", "log_time"),
    ("uri", "uri"),
    ("status", "status"),
    ("responseBytes", "response_bytes"),
    ("responseTime", "response_time"),
    ("referer", "referer"),
    ("userAgent", "user_agent"),
]
WIRE_NAMES = [k for k, _ in KNOWN_KEYS]
HIT_COLUMNS = [c for _, c in KNOWN_KEYS]
LINE_KEY = ["log_file", "line_no"]
# All 24 fields take half the time when one expression looks up their keys; a few fields are
# faster with a lookup each.
MOST_LOOKUPS = 8

# JSON reader options: standard JSON only (no single quotes, NaN or comments).
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}


# Follows each line in the parsed array.  A line that closes the array itself hides it.
END_OF_LINE = '{" end of line ":""}'

# Spark's parser turns numbers with a fraction or exponent, and -0, into doubles.
INEXACT_NUMBER = r"[:\[,]\s*(?:-0|-?[0-9]+[.eE])"
NUMBER = r"(?<![0-9A-Za-z.+-])(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,\]}])"


def _needs_exact_numbers(value: Column) -> Column:
    """Whether a line holds numbers that need :func:`_numbers_as_text`.

    JSON text holds no control characters, so a line with one is left for the parser to
    reject, and an escaped one that could be taken for a mark keeps the parser's numbers.
    """
    return value.rlike(INEXACT_NUMBER) & ~value.rlike(r"[\x01-\x03]|\\u000[1-3]")


def _numbers_as_text(value: Column) -> Column:
    """A JSON line with every number outside strings as a string that begins with U+0003.

    With escaped backslashes and quotes out of the way, every second part between quotes
    lies outside strings.
    """
    plain = F.replace(F.replace(value, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    marked = F.transform(
        F.split(plain, '"'),
        lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, NUMBER, r'"\\u0003$1"')).otherwise(part),
    )
    whole = F.array_join(marked, '"')
    return F.replace(F.replace(whole, F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def _marks_removed(text: Column) -> Column:
    """Marked numbers as they were written, in a value itself and inside nested JSON text."""
    return F.regexp_replace(F.regexp_replace(text, r"^\x03", ""), r'"\\u0003([^"]*)"', "$1")


def _json_object_list(value: Column, marked: Column) -> Column:
    """The line parsed as the elements of a JSON array of objects.

    The line is wrapped in brackets, followed by an object that marks its end, and
    parsed as ``array<map<string,string>>``:
    surrounding white space is skipped by the parser, and anything that is not
    exactly one object (two objects, text after the object, a bare string or
    number, an array, a byte-order mark, an empty line) fails or gives other
    than two elements.  One parse, with no copy of the trimmed text.
    """
    line = F.when(marked, _numbers_as_text(value)).otherwise(value)
    return F.from_json(
        F.concat(F.lit("["), line, F.lit(f",{END_OF_LINE}]")), "array<map<string,string>>", JSON_OPTIONS
    )


def _single_object(objects: Column, marked: Column) -> Column:
    """The line's map from :func:`_json_object_list` if it holds exactly one object, else NULL."""
    ended = F.map_contains_key(F.try_element_at(objects, F.lit(2)), " end of line ")
    only = F.when((F.size(objects) == 2) & ended, F.element_at(objects, 1))
    return F.when(marked, F.transform_values(only, lambda _k, v: _marks_removed(v))).otherwise(only)


def json_object_map(value: Column | str) -> Column:
    """Map of a line's top-level keys to their values as text, or NULL if the
    trimmed line is not a single JSON object.

    Strings give their content, numbers and booleans their text as written, objects and
    arrays compact JSON text, and JSON null a NULL value.
    """
    v = F.col(value) if isinstance(value, str) else value
    marked = _needs_exact_numbers(v)
    return _single_object(_json_object_list(v, marked), marked)


def _field(m: Column, key: Column) -> Column:
    return unknown_to_null(F.try_element_at(m, key))


def with_attrs(lines: DataFrame) -> DataFrame:
    """Add ``attrs`` (the key-to-text map, NULL for a line that is not one JSON object).

    The map is produced by a one-element ``explode`` so that the optimizer cannot
    copy the JSON parse into later filters: every line is parsed exactly once.
    """
    # The search for numbers has its own step, so that it runs once and not per use.
    lines = lines.withColumn("_marked", _needs_exact_numbers(F.col("value")))
    objects = F.struct(_json_object_list(F.col("value"), F.col("_marked")).alias("_objects"))
    parsed = lines.select(*lines.columns, F.inline(F.array(objects)))
    return parsed.withColumn("attrs", _single_object(F.col("_objects"), F.col("_marked"))).drop("_objects", "_marked")


def hits_from_attrs(
    df: DataFrame, keep: list[str] | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Turn a frame with ``attrs`` into typed hit columns plus ``extras``.

    ``keep`` names the frame's own columns to carry; ``columns`` the hit columns
    to extract (default: the 24 known ones and ``extras``).
    """
    keep = keep if keep is not None else [c for c in df.columns if c not in ("value", "attrs")]
    wanted = set(columns) if columns is not None else {*HIT_COLUMNS, "extras"}
    m = F.col("attrs")
    fields = [(key, name) for key, name in KNOWN_KEYS if name in wanted]
    if len(fields) > MOST_LOOKUPS:
        keys = F.array(*[F.lit(key) for key, _ in fields])
        # Looked up first and compared after, or each comparison would repeat the lookup.
        texts = F.transform(keys, lambda key: F.try_element_at(m, key))
        parts = [F.transform(texts, unknown_to_null).alias("_fields")]
        columns = [F.col("_fields")[i].alias(name) for i, (_, name) in enumerate(fields)]
    else:
        parts = [_field(m, F.lit(key)).alias(name) for key, name in fields]
        columns = [name for _, name in fields]
    if "extras" in wanted:
        parts.append(F.map_filter(m, lambda k, _v: ~k.isin(WIRE_NAMES)).alias("extras"))
        columns.append("extras")
    if not parts:
        return df.select(*keep)
    # A one-row ``inline`` materialises every field once: later filters on a
    # field read the column instead of repeating its map lookup.
    return df.select(*keep, F.inline(F.array(F.struct(*parts)))).select(*keep, *columns)


def parse_hits(
    lines: DataFrame, columns: list[str] | None = None, dedupe: bool = True
) -> DataFrame:
    """Typed hits from raw tracker lines (``log_file, line_no, received_at, value``).

    Lines that are not one JSON object are left out (see :func:`invalid_hit_lines`).
    ``columns`` names the hit columns to keep besides ``log_file`` and ``line_no``
    (default: ``received_at``, the 24 known keys and ``extras``).

    With ``dedupe`` the copies of re-loaded chunks are collapsed to one row per
    ``(log_file, line_no)``.  Copies are identical rows, so a plain ``distinct``
    over the kept columns is exact; it plans as a hash aggregate with a map-side
    combine.  Parsing runs before that shuffle, so only the kept typed columns
    cross the network.  A map column cannot be a grouping key, so when
    ``extras`` is kept the raw lines are de-duplicated before parsing instead.
    """
    if columns is None:
        columns = ["received_at", *HIT_COLUMNS, "extras"]
    if dedupe and "extras" in columns:
        lines = lines.select("log_file", "line_no", "received_at", "value").distinct()
    parsed = with_attrs(lines).filter(F.col("attrs").isNotNull())
    hit_cols = [c for c in columns if c in HIT_COLUMNS or c == "extras"]
    hits = hits_from_attrs(parsed, columns=hit_cols).select(*LINE_KEY, *columns)
    return hits.distinct() if dedupe and "extras" not in columns else hits


def invalid_hit_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one JSON object, once per ``(log_file, line_no)``, with a reason."""
    t = trim_ws("value")
    reason = (
        F.when(t == F.lit(""), F.lit("empty"))
        .when(F.col("value").startswith("﻿"), F.lit("byte_order_mark"))
        .when(t.startswith("["), F.lit("json_array"))
        .when(~t.startswith("{"), F.lit("not_json"))
        .otherwise(F.lit("malformed_json"))
    )
    return (
        with_attrs(lines)
        .filter(F.col("attrs").isNull())
        .select("log_file", "line_no", "received_at", "value", reason.alias("reason"))
        .distinct()
    )
