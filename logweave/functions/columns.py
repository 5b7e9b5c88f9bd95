"""Column expressions for the log rules.

All of them are built from Spark SQL built-in functions, so they stay inside
whole-stage code generation.  None of them depends on the session time zone:
times are epoch milliseconds and zone conversions name their zone explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Clock text written by the trackers, e.g. 30/Jul/2015:05:00:50 (English month names).
CLOCK_TEXT_FORMAT = "dd/MMM/yyyy:HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space as regular expressions define it: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def unknown_to_null(c: Column | str) -> Column:
    """The trackers write "-" (or nothing) for an unknown value; turn both into NULL."""
    c = _col(c)
    return F.when(~c.isin("", "-"), c)


def log_ms(log_time: Column | str, tz: str = "UTC") -> Column:
    """Epoch milliseconds of a tracker time.

    1 to 15 ASCII digits are epoch milliseconds as they stand (10-digit seconds
    therefore land in 1970).  Anything else is cut at its first space and read as
    ``dd/MMM/yyyy:HH:mm:ss`` wall-clock time in ``tz``; a trailing offset is
    ignored.  Impossible dates and other text give NULL.
    """
    t = _col(log_time)
    clock = F.concat(F.substring_index(t, " ", 1), F.lit(" " + tz))
    parsed = F.unix_millis(F.try_to_timestamp(clock, F.lit(CLOCK_TEXT_FORMAT + " VV")))
    return F.when(t.rlike(r"^[0-9]{1,15}\z"), t.cast("bigint")).otherwise(parsed)


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """Start of the UTC hour holding an epoch-millisecond value, as a timestamp."""
    ms = _col(ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def utc_minute(ms: Column | str) -> Column:
    """Start of the UTC minute holding an epoch-millisecond value, as a timestamp."""
    ms = _col(ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(60_000)))


def clock_hour_label(ms: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock hour of an epoch-millisecond value in ``tz``, as ``yyyy-MM-dd HH``."""
    ntz = F.convert_timezone(
        F.current_timezone(), F.lit(tz), F.timestamp_millis(_col(ms)).cast("timestamp_ntz")
    )
    return F.date_format(ntz, "yyyy-MM-dd HH")


def first_hop(remote_ip: Column | str) -> Column:
    """First element of an address chain ("a, b" -> "a"), untrimmed; "-" becomes NULL."""
    hop = F.substring_index(_col(remote_ip), ",", 1)
    return F.when(hop != F.lit("-"), hop)


_OCTET = r"([0-9]{1,3})"
_IPV4 = r"^" + r"\.".join([_OCTET] * 4) + r"\z"


def ipv4_number(ip: Column | str) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for exactly four dot-separated decimals 0-255, else NULL."""
    ip = _col(ip)
    parts = [F.regexp_extract(ip, _IPV4, i).cast("bigint") for i in range(1, 5)]
    valid = ip.rlike(_IPV4)
    for p in parts:
        valid = valid & (p <= 255)
    number = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(valid, number)


def url_path(uri: Column | str) -> Column:
    """A URI up to, not including, its first '?'."""
    return F.substring_index(_col(uri), "?", 1)


def referer_host(referer: Column | str) -> Column:
    """Lower-cased host of a referer URL: the text after the first '://' up to '/', '?', '#' or ':'."""
    r = _col(referer)
    after = F.substring(r, F.instr(r, "://") + 3, 1 << 30)
    host = F.regexp_extract(after, r"^([^/?#:]*)", 1)
    return F.when(F.instr(r, "://") > 0, F.lower(host))
