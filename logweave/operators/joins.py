"""Join helpers: size-checked broadcast and lineage cutting."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension side is broadcast only when it has at most this many rows (narrow
# dimension rows of under 100 bytes keep a broadcast under about 100 MB); above
# that the join falls back to a shuffle join (with AQE's skew-join splitting).
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a row count proves it small.

    The count runs one job over the (small) dimension.  Counting stops being
    exact work as soon as the limit is passed: ``limit(max_rows + 1)`` bounds it.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages by checkpointing into this folder so that a lost
    executor never forces a recomputation from the raw logs.  On a cluster the
    setting must name a shared file system.  Only a single-machine session
    (``local`` master) without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        d = tempfile.mkdtemp(prefix="logweave-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for an intermediate table."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
