"""Publish a finished output folder exactly once.

A job writes into a fresh staging folder of its own.  When the write has
finished, a completion marker is written inside the staging folder, which is then
renamed to the final name.  Readers use only a folder with the marker, so
they never see partial output; a restart after a stop finds either the marked
folder (nothing to do) or no final folder (run again into a new staging folder).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from logweave.sources.versioned import exists, file_system

MARKER = "_PUBLISHED"


def staging_folder(out_dir: str) -> str:
    """A fresh folder beside ``out_dir`` for one attempt."""
    return f"{out_dir}.attempt-{uuid.uuid4().hex}"


def unfinished(spark: SparkSession, out_dir: str) -> list[str]:
    """Folders of attempts at ``out_dir`` that were never published."""
    fs, pattern = file_system(spark, f"{out_dir}.attempt-*")
    return sorted(found.getPath().toString() for found in fs.globStatus(pattern) or ())


def is_published(spark: SparkSession, out_dir: str) -> bool:
    return exists(spark, f"{out_dir}/{MARKER}")


def publish(spark: SparkSession, staging: str, out_dir: str) -> None:
    """Mark the finished ``staging`` folder complete and rename it to ``out_dir``."""
    fs, src = file_system(spark, staging)
    _, dst = file_system(spark, out_dir)
    if fs.exists(dst):
        raise FileExistsError(f"{out_dir} exists and is not a published output of this job")
    _, marker = file_system(spark, f"{staging}/{MARKER}")
    fs.create(marker, True).close()
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {out_dir}")
