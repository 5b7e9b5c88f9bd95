"""What the joins of streams send to the tasks in every micro-batch (rows made up for the tests)."""

from logweave.operators.filters import drop_blocked_ips

BY_NUMBER = "HashedRelationBroadcastMode(List(input[0, bigint"


def plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_blocked_addresses_are_broadcast_by_number(spark, capsys):
    hits = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1, 10.0.0.2",), ("10.0.0.2",), (None,)], "remote_ip string")
    blocked = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1",), (None,)], "address string")
    kept = drop_blocked_ips(hits, blocked)
    assert BY_NUMBER in plan(kept, capsys)
    assert [r[0] for r in kept.collect()] == ["10.0.0.1, 10.0.0.2", "10.0.0.2", None]
