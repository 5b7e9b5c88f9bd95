"""Builders of small raw tables for tests."""

import datetime as dt
import json

from logweave.sources.tables import LINES_SCHEMA

T0 = dt.datetime(2024, 3, 4, 0, 0, tzinfo=dt.timezone.utc)


def ms(hh: int, mm: int, day: int = 4) -> int:
    return int(dt.datetime(2024, 3, day, hh, mm, tzinfo=dt.timezone.utc).timestamp() * 1000)


def hit(**fields) -> str:
    """A tracker line (made up for the test) with the given keys; unknown keys are "-"."""
    base = {
        "unique": "-",
        "userid": "-",
        "userSession": "-",
        "remoteIP": "-",
        "logTime": "-",
        "uri": "/home",
    }
    base.update(fields)
    return json.dumps(base)


def lines(spark, values, log_file="n1/20240304-10.log", received_at=None):
    rows = [(log_file, i + 1, received_at or T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def sorted_rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def by_line(df, col):
    return [r[col] for r in df.orderBy("line_no").select(col).collect()]


