"""One-pass frequent items with a bounded count error.

Each partition counts its own values (a pandas ``value_counts`` over Arrow
batches) and emits only those above ``epsilon`` of its rows; the per-partition
reports are then summed.  A value missing from a partition's report had at
most ``epsilon`` times that partition's rows there, so every merged count is low
by at most ``epsilon`` times all rows, and any value above that share overall is
reported by some partition.  At most 1/epsilon entries per partition are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, column: str, epsilon: float = 0.001) -> DataFrame:
    """``(column, hits)`` estimates for every value above ``epsilon`` of some partition."""

    def summarize(batches):
        import pandas as pd

        counts = None
        for b in batches:
            vc = b[column].value_counts(dropna=False)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        if counts is None:
            return
        total = counts.sum()
        keep = counts[counts > epsilon * total]
        yield pd.DataFrame({column: keep.index.astype(object), "hits": keep.values.astype("int64")})

    schema = f"{column} string, hits bigint"
    local = df.select(column).mapInPandas(summarize, schema)
    return local.groupBy(column).agg(F.sum("hits").alias("hits"))
