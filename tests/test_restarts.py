"""Loads and streams that are stopped half-way end as one clean run does (lines made up for the tests)."""

import datetime as dt
from pathlib import Path

import pytest

from logweave.plans import incremental
from logweave.plans.incremental import HitTableLoader
from tests.helpers import T0, hit, lines, ms


class Stopped(Exception):
    pass


@pytest.fixture
def loads(spark):
    """Three files of different loads; the second repeats nothing, the third comes late."""
    def file(n, day, *hits):
        return lines(spark, list(hits), f"n1/2024030{n}-10.log", T0 + dt.timedelta(days=day))

    return [
        file(4, 0, hit(unique="a", logTime=str(ms(10, 0))), hit(unique="a", userid="M2", logTime=str(ms(10, 50))), "broken"),
        file(5, 1, hit(unique="a", userid="M3", logTime=str(ms(11, 0))), hit(unique="b", logTime=str(ms(11, 5)))),
        file(6, 2, hit(unique="a", userid="M1", logTime=str(ms(9, 0))), hit(unique="b", logTime=str(ms(15, 0, 5)))),
    ]


def tables(loader):
    return [sorted(map(repr, df.collect())) for df in (loader.table(), loader.visitor_members(), loader.quarantine(), loader.manifest())]


@pytest.mark.parametrize("call", [1, 2])
def test_a_stopped_load_is_applied_again_as_a_whole(spark, monkeypatch, tmp_path, loads, call):
    clean = HitTableLoader(spark, str(tmp_path / "clean"), buckets=2)
    for load in loads:
        clean.load(load)
    members = {r["visitor_id"]: tuple(r)[1:] for r in clean.visitor_members().collect()}
    assert members == {"a": ("M1", 3, ms(9, 0), ms(11, 0), 4), "b": (None, 0, ms(11, 5), ms(15, 0, 5), 2)}

    stopped = HitTableLoader(spark, str(tmp_path / "stopped"), buckets=2)
    stopped.load(loads[2])
    with monkeypatch.context() as patch:
        real, calls = incremental._write_buckets, []

        def write(df, path):
            calls.append(path)
            if len(calls) == call:
                raise Stopped
            real(df, path)

        patch.setattr(incremental, "_write_buckets", write)
        with pytest.raises(Stopped):
            stopped.load(loads[0])
    for load in (loads[0], loads[1], loads[1]):
        stopped.load(load)
    assert tables(stopped) == tables(clean)


def test_a_load_of_new_files_leaves_earlier_files_alone(spark, tmp_path, loads):
    loader = HitTableLoader(spark, str(tmp_path / "table"), buckets=1)
    late = lines(spark, [hit(unique="a"), hit(unique="c")], "n1/20240304-10.log", T0 + dt.timedelta(days=3))
    late = late.withColumn("line_no", late.line_no + 3)

    def written():
        newest = max(Path(loader.hits_dir).glob("version=*"))
        return spark.read.parquet(str(newest)).count()

    counts = []
    for load in (*loads, late, late):
        loader.load(load)
        counts.append(written())
    # The late lines are merged with the two hits of their file; their second load changes nothing.
    assert counts == [2, 2, 2, 4, 4]
    assert loader.table().count() == 8 and len(list(Path(loader.hits_dir).glob("version=*"))) == 4
