"""Incremental loads: upsert tracker files into a hits table and a visitor-to-member map.

Both tables are Parquet folders partitioned by bucket.  A collector file gets its bucket with
its first load and keeps it: the files that a load brings for the first time go to buckets of
their own, so that load reads and rewrites nothing that is there already.  Only a file that
arrives again has its bucket read, merged with the new rows and written as a new version
(readers take each bucket's latest version; nothing is overwritten or deleted).  The merge is
a pure function of the old rows and the new rows, and the map's part of a bucket is summed up
from the merged hits of that bucket.  So applying loads in any order, applying one twice, or
stopping in the middle of one and applying it again gives the same tables as loading
everything at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import log_ms
from logweave.operators.joins import bounded_broadcast, checkpoint_dir, reliable_checkpoint
from logweave.sources.hits import LINE_KEY, hits_from_attrs, invalid_hit_lines, with_attrs
from logweave.sources.versioned import exists, latest_folders, next_version, write_version

HIT_TABLE_SCHEMA = (
    "log_file string, line_no bigint, loaded_at timestamp, visitor_id string, member_id string, "
    "remote_ip string, uri string, log_time string, log_ms bigint"
)
HIT_FIELDS = ["visitor_id", "member_id", "remote_ip", "uri", "log_time"]
MANIFEST_SCHEMA = "log_file string, received_at timestamp"
SIGHTINGS_SCHEMA = (
    "visitor_id string, member_id string, first_ms bigint, first_file string, first_line bigint, "
    "last_ms bigint, hits bigint"
)


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Append-only folders (manifest, quarantine)."""
    if not exists(spark, path):
        return spark.createDataFrame([], f"{schema}, bucket int")
    return spark.read.schema(f"{schema}, bucket int").parquet(path)


def _latest(spark: SparkSession, path: str, schema: str, buckets: set[int] | None = None) -> DataFrame | None:
    """Rows of each bucket's latest version, of the named buckets only if given; None without any."""
    folders = latest_folders(spark, path, "bucket")
    wanted = [folder for bucket, folder in folders.items() if buckets is None or int(bucket) in buckets]
    if not wanted:
        return None
    full = f"{schema}, version bigint, attempt string, bucket int"
    return spark.read.schema(full).option("basePath", path).parquet(*wanted).drop("version", "attempt")


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    rows = _latest(spark, path, schema)
    return spark.createDataFrame([], schema) if rows is None else rows.drop("bucket")


def _write_buckets(df: DataFrame, path: str) -> None:
    write_version(df, path, next_version(df.sparkSession, path), ("bucket",))


class HitTableLoader:
    """Upsert loads of raw tracker lines into a hits table keyed by ``(log_file, line_no)``.

    Folders under ``root``: ``hits`` (the table), ``sightings`` (hits per visitor and
    member), ``quarantine`` (lines that are not one JSON object, once each), ``places`` (the
    bucket of each file) and ``manifest`` (files applied, by ``log_file`` and ``received_at``).
    Places are written first, so a file never gets a second bucket, and the manifest last, so a
    load that was stopped is applied again as a whole.  The new files of a load are spread over
    ``buckets`` buckets.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self.hits_dir = os.path.join(root, "hits")
        self.sightings_dir = os.path.join(root, "sightings")
        self.manifest_dir = os.path.join(root, "manifest")
        self.quarantine_dir = os.path.join(root, "quarantine")
        self.places_dir = os.path.join(root, "places")
        checkpoint_dir(spark)

    def table(self) -> DataFrame:
        return _table(self.spark, self.hits_dir, HIT_TABLE_SCHEMA)

    def visitor_members(self) -> DataFrame:
        """Per visitor: the member of its earliest hit with one, the number of members, first
        and last sighting, and hits."""
        order = F.struct("first_ms", "first_file", "first_line", "member_id")
        seen = _table(self.spark, self.sightings_dir, SIGHTINGS_SCHEMA)
        visitors = seen.groupBy("visitor_id").agg(
            F.min(F.when(F.col("member_id").isNotNull(), order)).alias("earliest"),
            F.count_distinct("member_id").alias("member_ids"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("hits").alias("hits"),
        )
        return visitors.select(
            "visitor_id", F.col("earliest.member_id").alias("member_id"), "member_ids", "first_ms", "last_ms", "hits"
        )

    def quarantine(self) -> DataFrame:
        """Quarantined lines, once each (a load retried after a crash may have written twice)."""
        q = "log_file string, line_no bigint, value string, reason string"
        return _read(self.spark, self.quarantine_dir, q).drop("bucket").distinct()

    def manifest(self) -> DataFrame:
        return _read(self.spark, self.manifest_dir, MANIFEST_SCHEMA).drop("bucket")

    def _placed(self, files: DataFrame) -> DataFrame:
        """``files`` with their ``bucket``; those never seen before get one behind all others."""
        # Files in the manifest without a place are in the bucket of their hash.
        loaded = self.manifest().select("log_file", _bucket("log_file", self.buckets).alias("bucket"))
        known = _read(self.spark, self.places_dir, "log_file string").unionByName(loaded)
        known = known.groupBy("log_file").agg(F.max("bucket").alias("_known"))
        behind = self.buckets * next_version(self.spark, self.hits_dir)
        new = F.lit(behind) + _bucket("log_file", self.buckets)
        placed = files.join(known, "log_file", "left").withColumn("bucket", F.coalesce("_known", new))
        placed = reliable_checkpoint(placed)
        first = placed.filter(F.col("_known").isNull()).select("log_file", "bucket").distinct()
        first.write.mode("append").parquet(self.places_dir)
        return placed.drop("_known")

    def load(self, lines: DataFrame) -> None:
        """Apply raw lines of one or more loads; files applied before are skipped."""
        file = ["log_file", "received_at"]
        todo = lines.select(*file).distinct().join(bounded_broadcast(self.manifest()), file, "left_anti")
        todo = self._placed(todo)
        touched = {r["bucket"] for r in todo.select("bucket").distinct().collect()}
        if not touched:
            return
        # Parsed once; only lines that are not hits keep their text.
        parsed = with_attrs(lines.join(bounded_broadcast(todo), file)).withColumn("valid", F.col("attrs").isNotNull())
        parsed = parsed.withColumn("value", F.when(~F.col("valid"), F.col("value")))
        key = [*LINE_KEY, "bucket", "valid", "value"]
        rows = hits_from_attrs(parsed, [*key, "received_at"], HIT_FIELDS)
        rows = rows.groupBy(*key, *HIT_FIELDS).agg(F.min("received_at").alias("loaded_at"))
        rows = reliable_checkpoint(rows.withColumn("log_ms", log_ms(F.col("log_time"))))
        hits = rows.filter("valid").drop("valid", "value")
        old = _latest(self.spark, self.hits_dir, HIT_TABLE_SCHEMA, touched)
        if old is not None:
            hits = old.unionByName(hits).groupBy(*LINE_KEY, *HIT_FIELDS, "log_ms", "bucket")
            hits = reliable_checkpoint(hits.agg(F.min("loaded_at").alias("loaded_at")))
        _write_buckets(hits, self.hits_dir)
        _write_buckets(_sightings(hits), self.sightings_dir)
        rejected = rows.filter("NOT valid").select(*LINE_KEY, F.col("loaded_at").alias("received_at"), "value")
        bad = invalid_hit_lines(rejected).drop("received_at").withColumn("bucket", _bucket("log_file", self.buckets))
        bad.write.mode("append").partitionBy("bucket").parquet(self.quarantine_dir)
        todo.withColumn("bucket", F.lit(0)).write.mode("append").partitionBy("bucket").parquet(self.manifest_dir)


def _sightings(hits: DataFrame) -> DataFrame:
    """Hits of each bucket summed up by visitor and member."""
    known = hits.filter(F.col("visitor_id").isNotNull() & F.col("log_ms").isNotNull())
    summed = known.groupBy("bucket", "visitor_id", "member_id").agg(
        F.min(F.struct("log_ms", *LINE_KEY)).alias("first"),
        F.max("log_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("hits"),
    )
    return summed.select(
        "visitor_id",
        "member_id",
        F.col("first.log_ms").alias("first_ms"),
        F.col("first.log_file").alias("first_file"),
        F.col("first.line_no").alias("first_line"),
        "last_ms",
        "hits",
        "bucket",
    )
