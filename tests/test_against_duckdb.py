"""Each query with a DuckDB statement (a ``<QUERY>_SQL`` constant beside it) returns
exactly the statement's rows, on the sf0.01 tables and on the odd tables."""

import os

import pytest

from logweave.plans import  traffic
from logweave.testing import diff, duckdb_frame, rows_of, spark_rows


def test_abnormal_days_with_a_low_threshold(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    df = traffic.abnormal_ip_days(spark, base, threshold=40)
    a = spark_rows(df, df.columns)
    b = rows_of(duckdb_frame(traffic.ABNORMAL_IP_DAYS_SQL.replace("10000", "40"), base), df.columns)
    assert a and a == b, diff(a, b)
