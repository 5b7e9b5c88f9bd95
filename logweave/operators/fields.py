"""Field edits on typed hits, and salting of unknown grouping keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_fields(hits: DataFrame, values: dict[str, str | Column], add_missing: bool = False) -> DataFrame:
    """Overwrite hit fields with texts or column expressions.

    A known field (a column of ``hits``) is overwritten where it holds a value;
    with ``add_missing`` it is also set where it is unknown (NULL).  Any other
    key is set in ``extras`` where that key exists, or added with
    ``add_missing``; each key stands there once, and one set to NULL is removed.
    Texts are literal: ``$`` and ``\\`` have no special meaning.
    """
    new = {key: value if isinstance(value, Column) else F.lit(value) for key, value in values.items()}
    known = {key: F.when(F.col(key).isNotNull() | F.lit(add_missing), new[key]) for key in new if key in hits.columns}
    others = [key for key in new if key not in known]
    if others and "extras" in hits.columns:
        extras = F.col("extras")
        entries = F.create_map(*(part for key in others for part in (F.lit(key), new[key].cast("string"))))
        wanted = F.map_filter(entries, lambda k, v: v.isNotNull() & (F.lit(add_missing) | F.map_contains_key(extras, k)))
        known["extras"] = F.map_concat(F.map_filter(extras, lambda k, _v: ~k.isin(others)), wanted)
    return hits.withColumns(known)


def salt_unknown_keys(df: DataFrame, key: str, buckets: int = 10_000, name: str = "salt") -> DataFrame:
    """Add ``name``: 0 for rows with a known ``key``, and a stable bucket in
    ``[0, buckets)`` for rows whose key is NULL.

    Grouping or windowing by ``(key, salt)`` then spreads the unknown key, which
    would otherwise be one huge group, over ``buckets`` tasks.  The bucket is a
    hash of the line, so results do not depend on file splits or reruns.
    """
    return df.withColumn(name, unknown_key_salt(F.col(key), buckets))


def unknown_key_salt(key: Column, buckets: int) -> Column:
    return F.when(key.isNull(), F.pmod(F.xxhash64("log_file", "line_no"), F.lit(buckets))).otherwise(F.lit(0))
