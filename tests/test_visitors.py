"""Per-visitor ordering: numbering, first hits, member backfill and sessions."""

import random

import pytest

from logweave.operators.visitors import backfill_member_id, sessionize, tag_first_access, visitor_pass

SCHEMA = "log_file string, line_no bigint, log_ms bigint, visitor_id string, member_id string"


def random_hits(spark, n=800, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        v = rnd.choice(["probe"] * 5 + ["a", "b", "c", None])
        m = rnd.choice([None, None, None, "m1", "m2"]) if v else None
        t = 1_700_000_000_000 + rnd.randrange(0, 6 * 3_600_000)
        rows.append((rnd.choice(["f1", "f2"]), i, t, v, m))
    # Ties in time are broken by (log_file, line_no).
    rows.append(("f0", 10_000, rows[0][2], rows[0][3], None))
    return spark.createDataFrame(rows, SCHEMA), rows


def brute(rows, gap=1_800_000):
    out = {}
    per = {}
    for r in rows:
        if r[3] is not None:
            per.setdefault(r[3], []).append(r)
    for v, rs in per.items():
        rs.sort(key=lambda r: (r[2], r[0], r[1]))
        member = next((r[4] for r in rs if r[4] is not None), None)
        session = 0
        for i, r in enumerate(rs):
            if i == 0 or r[2] - rs[i - 1][2] > gap:
                session += 1
            out[(r[0], r[1])] = (i + 1, None if i == 0 else rs[i - 1][2], member, session)
    return out


@pytest.mark.parametrize("chunk_ms", [60_000, 600_000, 86_400_000])
def test_visitor_pass_matches_brute_force(spark, chunk_ms):
    df, rows = random_hits(spark)
    want = brute(rows)
    got = visitor_pass(df, member="member_id", gap_ms=1_800_000, chunk_ms=chunk_ms).collect()
    assert len(got) == len(rows)
    for r in got:
        key = (r["log_file"], r["line_no"])
        if r["visitor_id"] is None:
            assert (r["hit_no"], r["prev_ms"], r["session_no"]) == (None, None, None)
        else:
            assert (r["hit_no"], r["prev_ms"], r["visitor_member"], r["session_no"]) == want[key]


def test_first_access_and_backfill_laws(spark):
    df, rows = random_hits(spark, seed=11)
    tagged = tag_first_access(df)
    firsts = tagged.filter("first_access = 1").groupBy("visitor_id").count().collect()
    assert all(r["count"] == 1 for r in firsts)
    assert {r["visitor_id"] for r in firsts} == {r[3] for r in rows if r[3]}
    assert tagged.filter("visitor_id IS NULL AND first_access <> 0").count() == 0
    filled = backfill_member_id(df)
    assert filled.count() == len(rows)
    orig = {(r[0], r[1]): r[4] for r in rows}
    for r in filled.collect():
        if orig[(r["log_file"], r["line_no"])] is not None:
            assert r["member_id"] == orig[(r["log_file"], r["line_no"])] and not r["filled"]
        if r["visitor_id"] is None:
            assert r["member_id"] is None


def test_exact_gap_stays_in_session(spark):
    rows = [("f", 1, 0, "v", None), ("f", 2, 1_800_000, "v", None), ("f", 3, 3_600_001, "v", None)]
    s = sessionize(spark.createDataFrame(rows, SCHEMA)).orderBy("line_no").collect()
    assert [r["session_no"] for r in s] == [1, 1, 2]
