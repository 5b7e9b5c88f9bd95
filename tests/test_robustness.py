"""Writes stopped half-way neither double nor lose rows; malformed texts are no numbers and no objects."""

import os
import shutil

from logweave.functions.columns import ipv4_number, log_ms
from logweave.operators.graph import connected_components, pagerank
from logweave.sources import publish
from logweave.sources.hits import json_object_map


def leave_unfinished(folder):
    """A second attempt whose files were written but never committed (made up for the test)."""
    done = next(n for n in os.listdir(folder) if n.startswith("attempt="))
    shutil.copytree(f"{folder}/{done}", f"{folder}/attempt=unfinished", ignore=shutil.ignore_patterns("_SUCCESS", "._SUCCESS.crc"))


def test_a_published_folder_is_complete_as_soon_as_it_exists(spark, tmp_path):
    staging, out = str(tmp_path / "staging"), str(tmp_path / "out")
    spark.range(3).write.parquet(staging)
    # A stop between the marker and the rename leaves a marked staging folder.
    open(f"{staging}/{publish.MARKER}", "w").close()
    publish.publish(spark, staging, out)
    assert publish.is_published(spark, out) and spark.read.parquet(out).count() == 3


def test_a_final_line_break_is_not_ignored(spark):
    rows = spark.createDataFrame([("1709510400000", "1.2.3.4"), ("1709510400000\n", "1.2.3.4\n")], "t string, ip string")
    assert [tuple(r) for r in rows.select(log_ms("t"), ipv4_number("ip")).collect()] == [(1709510400000, 16909060), (None, None)]


def test_text_after_an_object_is_rejected(spark):
    # Made-up lines; only the first two hold exactly one object.
    lines = ['{"a":"1"}', ' {"a":{"b":[1]}} ', '{"a":"1"}] junk', '{"a":"1"},{}] junk', '{"a":"1"},{"b":"2"}', '{"a":"1"} x', "", "[]", "{}]"]
    rows = spark.createDataFrame(list(enumerate(lines)), "i int, value string")
    assert [r[0] for r in rows.filter(json_object_map("value").isNotNull()).orderBy("i").collect()] == [0, 1]


def test_graphs_without_links(spark):
    assert pagerank(spark.createDataFrame([], "src string, dst string, weight double")).count() == 0
    assert connected_components(spark.range(2).toDF("node"), spark.createDataFrame([], "src bigint, dst bigint")).count() == 2
