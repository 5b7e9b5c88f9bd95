"""Row filters of the cleaning job and the report job."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.joins import bounded_broadcast

# URI suffixes of static assets (images, scripts, styles, data, fonts).
ASSET_SUFFIXES = (".jpg", ".png", ".gif", ".js", ".css", ".json", ".ttf")


def drop_unknown_time(hits: DataFrame, column: str = "log_time") -> DataFrame:
    """Keep hits whose time field is known (not NULL); validity is not checked here."""
    return hits.filter(F.col(column).isNotNull())


def asset_suffix_match(uri: Column, suffixes=ASSET_SUFFIXES) -> Column:
    """True when the lower-cased URI ends with one of the suffixes (query string not removed).

    Suffixes of the form ``.ext`` are tested with one set lookup of the text
    after the URI's last dot; other suffixes with ``endswith``.
    """
    low = F.lower(uri)
    simple = [s[1:] for s in suffixes if re.fullmatch(r"\.[^.]+", s)]
    others = [s for s in suffixes if not re.fullmatch(r"\.[^.]+", s)]
    # A leading NUL keeps a URI without any dot from matching a bare extension.
    cond = F.substring_index(F.concat(F.lit("\u0000"), low), ".", -1).isin(simple) if simple else F.lit(False)
    for s in others:
        cond = cond | low.endswith(s)
    return cond


def asset_suffix_match_as_written(uri: Column, suffixes=ASSET_SUFFIXES) -> Column:
    """The legacy job's reversed test: a suffix ends with the lower-cased URI, that is
    the URI is one of the suffixes' non-empty tails."""
    tails = sorted({s[i:] for s in suffixes for i in range(len(s))})
    return F.lower(uri).isin(tails)


def drop_static_assets(
    hits: DataFrame, suffixes=ASSET_SUFFIXES, as_written: bool = False, column: str = "uri"
) -> DataFrame:
    """Drop hits on static assets; a NULL URI is kept.

    ``as_written`` reproduces the legacy job's reversed suffix test, which drops
    only URIs such as ``js`` that are themselves the end of an asset suffix.
    """
    uri = F.col(column)
    match = (asset_suffix_match_as_written if as_written else asset_suffix_match)(uri, suffixes)
    return hits.filter(uri.isNull() | ~match)


def drop_blocked_ips(hits: DataFrame, blocked: DataFrame, column: str = "remote_ip") -> DataFrame:
    """Drop hits whose whole address equals a blocked address; NULL addresses are kept.

    ``blocked`` has one column ``address``.  The whole chain is compared, so
    ``"blocked, proxy"`` passes; pass ``column='client_ip'`` for the stricter
    first-hop test.  A left anti join against the size-checked broadcast list
    keeps the hits' partitioning and never shuffles them.
    """
    # A broadcast by a number takes about 1 MB, one by a text at least 64 MB, in every micro-batch of a stream.
    side = blocked.groupBy(F.xxhash64("address").alias("_hash")).agg(F.collect_set("address").alias("_blocked"))
    same = (F.xxhash64(column) == F.col("_hash")) & F.array_contains("_blocked", F.col(column))
    return hits.join(bounded_broadcast(side), same, "left_anti")


def exclude_blocked_hosts(requests: DataFrame, blocked: DataFrame, column: str = "host") -> DataFrame:
    """Remove requests whose host equals a blocked address, ignoring case."""
    side = bounded_broadcast(
        blocked.select(F.lower("address").alias("_blocked")).distinct()
    )
    return requests.join(side, F.lower(F.col(column)) == F.col("_blocked"), "left_anti")
