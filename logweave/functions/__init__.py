"""Column expressions shared by every job (time, address, URL and text rules)."""

from logweave.functions.columns import (
    clock_hour_label,
    first_hop,
    ipv4_number,
    log_ms,
    referer_host,
    trim_ws,
    unknown_to_null,
    url_path,
    utc_day,
    utc_hour,
    utc_minute,
)
