"""Queries without an exact statement, checked against exact answers or their stated laws."""

import os

from pyspark.sql import functions as F

from logweave.operators.graph import connected_components, pagerank
from logweave.operators.heavy_hitters import frequent_items
from logweave.plans import ingest, traffic


def test_visitor_sample_law(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    s = traffic.visitor_sample(spark, base, fraction=0.3, seed=9)
    hits = ingest.ingest_hit_lines(spark, base).filter("visitor_id IS NOT NULL")
    chosen = {r[0] for r in s.select("visitor_id").distinct().collect()}
    total = hits.select("visitor_id").distinct().count()
    assert abs(len(chosen) - 0.3 * total) <= 4 * (0.3 * total) ** 0.5 + 1
    whole = hits.filter(F.col("visitor_id").isin(list(chosen))).count()
    assert whole == s.count()
    again = {r[0] for r in traffic.visitor_sample(spark, base, fraction=0.3, seed=9).select("visitor_id").distinct().collect()}
    assert again == chosen


def test_approx_distinct_within_bounds(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    approx = {r["day"]: r for r in traffic.approx_daily_unique_visitors(spark, base).collect()}
    exact = {r["day"]: r for r in traffic.daily_unique_visitors(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for d, e in exact.items():
        for col in ("visitors", "client_ips"):
            want, got = e[col], approx[d][col]
            assert (got == want) if want <= 100 else abs(got - want) <= 0.05 * want


def test_approx_quantiles_rank_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    q = traffic.approx_response_time_quantiles(spark, base).collect()
    exact = traffic.response_time_stats_exact(spark, base)
    n_by_path = {r["path"]: r["n"] for r in exact.collect()}
    assert {r["path"] for r in q} == set(n_by_path)
    rts = traffic._response_times(spark, base).groupBy("path").agg(F.sort_array(F.collect_list("rt")).alias("v"))
    values = {r["path"]: r["v"] for r in rts.collect()}
    for r in q:
        v, n = values[r["path"]], r["n"]
        for qq, got in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - qq * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bound(spark):
    rows = [("hot",)] * 500 + [(f"e{i % 50}",) for i in range(2000)] + [(f"rare{i}",) for i in range(300)]
    df = spark.createDataFrame(rows, "endpoint string").repartition(7)
    est = {r["endpoint"]: r["hits"] for r in frequent_items(df, "endpoint", 0.01).collect()}
    true = {}
    for (e,) in rows:
        true[e] = true.get(e, 0) + 1
    n = len(rows)
    for e, c in est.items():
        assert true[e] - 0.01 * n <= c <= true[e]
    assert "hot" in est


def test_components_on_a_long_chain(spark):
    # A made-up chain v0 - m0 - v1 - m1 - ... plus a separate pair.
    edges = [(f"v{i:03d}", f"m{i:03d}") for i in range(60)] + [(f"v{i + 1:03d}", f"m{i:03d}") for i in range(60)]
    edges += [("vz", "mz")]
    e = spark.createDataFrame(edges, "src string, dst string")
    nodes = spark.createDataFrame([("vlonely",)], "node string")
    comp = {r["node"]: r["component"] for r in connected_components(nodes, e).collect()}
    assert {comp[f"v{i:03d}"] for i in range(61)} == {"m000"}
    assert comp["vz"] == "mz" and comp["vlonely"] == "vlonely"


def test_pagerank_matches_power_iteration(spark):
    links = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("c", "d", 1.0)]
    df = spark.createDataFrame(links, "src string, dst string, weight double")
    got = {r["page"]: r["rank"] for r in pagerank(df, iterations=20).collect()}
    pages = ["a", "b", "c", "d"]
    out = {}
    for s, d, w in links:
        out.setdefault(s, {})[d] = out.get(s, {}).get(d, 0) + w
    r = {p: 0.25 for p in pages}
    for _ in range(20):
        dangling = sum(r[p] for p in pages if p not in out)
        nr = {p: 0.15 / 4 + 0.85 * dangling / 4 for p in pages}
        for s, ds in out.items():
            tot = sum(ds.values())
            for d, w in ds.items():
                nr[d] += 0.85 * r[s] * w / tot
        r = nr
    for p in pages:
        assert abs(got[p] - r[p]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_clean_json_round_trip(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path / "json")
    assert ingest.run_write_cleaned_json(spark, base, out) == 0
    try:
        ingest.run_write_cleaned_json(spark, base, out)
        raise AssertionError("an existing folder must not be overwritten")
    except Exception as e:
        assert "already exists" in str(e) or "PATH_ALREADY_EXISTS" in str(e)


def _auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _text(v):
    import json

    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def test_attributes_and_hits_against_python_json(spark, data_dir):
    import json

    from logweave.plans import hit_fields
    from logweave.sources.hits import KNOWN_KEYS
    from logweave.sources.tables import read_hit_lines

    base = os.path.join(data_dir, "odd")
    raw = {(r[0], r[1]): r[2] for r in read_hit_lines(spark, base).select("log_file", "line_no", "value").collect()}
    want = {}
    for key, value in raw.items():
        t = value.strip(" \t\n\x0b\f\r")
        try:
            obj = json.loads(t) if t.startswith("{") else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            want[key] = {k: _text(v) for k, v in obj.items()}
    attrs = {(r[0], r[1]): r[2] for r in hit_fields.json_attributes(spark, base).select("log_file", "line_no", "attrs").collect()}
    assert attrs.keys() == want.keys()
    for key, m in want.items():
        got = attrs[key]
        for k, v in m.items():
            if isinstance(json.loads(raw[key].strip())[k], float):
                assert float(got[k]) == float(v)
            else:
                assert got[k] == v, (key, k)
    hits = {(r["log_file"], r["line_no"]): r for r in ingest.ingest_hit_lines(spark, base).collect()}
    assert hits.keys() == want.keys()
    for key, m in want.items():
        for wire, col in KNOWN_KEYS:
            v = m.get(wire)
            assert hits[key][col] == (None if v in (None, "", "-") else v)
        extras = {k: v for k, v in m.items() if k not in dict(KNOWN_KEYS)}
        assert hits[key]["extras"] == extras


def test_dedupe_table_written_once(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "lines")
    traffic.run_dedupe_redelivered_lines(spark, base, out)
    written = spark.read.parquet(out)
    assert written.count() == written.select("log_file", "line_no").distinct().count()
    assert written.agg(F.sum("copies")).first()[0] == spark.read.parquet(os.path.join(base, "hit_lines.parquet")).count()
