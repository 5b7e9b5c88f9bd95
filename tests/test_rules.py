"""Column rules: time, addresses, URLs, asset suffixes, CLF lines, city names."""

import pytest
from pyspark.sql import functions as F

from logweave.functions.columns import clock_hour_label, first_hop, ipv4_number, log_ms, referer_host
from logweave.operators.filters import drop_static_assets
from logweave.sources.hits import HIT_COLUMNS, hits_from_attrs, parse_hits, with_attrs
from tests.helpers import lines


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,tz,expected",
    [
        ("30/Jul/2015:05:00:50 +0800", "UTC", 1438232450000),
        ("30/Jul/2015:05:00:50", "Asia/Shanghai", 1438203650000),
        ("1503180816000", "UTC", 1503180816000),
        ("1498873127", "UTC", 1498873127),
        ("32/Jul/2015:05:00:50", "UTC", None),
        ("31/Feb/2024:10:00:00 +0800", "UTC", None),
        ("NaN", "UTC", None),
        ("1234567890123456", "UTC", None),
    ],
)
def test_log_ms(spark, text, tz, expected):
    assert one(spark, lambda c: log_ms(c, tz), text) == expected


def test_clock_hour_does_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert one(spark, lambda c: clock_hour_label(c), 1503180816000, "bigint") == "2017-08-19 22"
        assert one(spark, lambda c: clock_hour_label(c), 1498873127, "bigint") == "1970-01-18 08"
        assert one(spark, lambda c: log_ms(c), "30/Jul/2015:05:00:50 +0800") == 1438232450000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "chain,expected",
    [("10.0.0.1, 192.0.2.1", "10.0.0.1"), ("10.0.0.1,192.0.2.1", "10.0.0.1"), ("-", None), (" 10.0.0.1", " 10.0.0.1"), (None, None)],
)
def test_first_hop(spark, chain, expected):
    assert one(spark, first_hop, chain) == expected


@pytest.mark.parametrize(
    "ip,expected",
    [
        ("10.1.255.255", 10 * 2**24 + 1 * 2**16 + 255 * 256 + 255),
        ("0.0.0.0", 0),
        ("255.255.255.255", 2**32 - 1),
        ("256.1.1.1", None),
        ("2001:db8::1", None),
        ("host.example", None),
        ("10.0.0.1 ", None),
        ("10.0.0", None),
    ],
)
def test_ipv4_number(spark, ip, expected):
    assert one(spark, ipv4_number, ip) == expected


@pytest.mark.parametrize(
    "ref,expected",
    [
        ("https://M.Shop.Example/shop/item/1?x=1", "m.shop.example"),
        ("http://search.example:8080/s", "search.example"),
        ("https://a.example", "a.example"),
        ("android-app://com.x", "com.x"),
        ("not a url", None),
    ],
)
def test_referer_host(spark, ref, expected):
    assert one(spark, referer_host, ref) == expected


def test_asset_filters(spark):
    uris = ["/a.jpg", "/img/p/1.JPG", "/static/js/vendor.js?v=3", "js", "JS", ".js", "g", "/app.js", None, "/home"]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(uris)], "line_no int, uri string")
    kept = {r["line_no"] for r in drop_static_assets(df).collect()}
    assert kept == {2, 3, 4, 6, 8, 9}
    kept_as_written = {r["line_no"] for r in drop_static_assets(df, as_written=True).collect()}
    assert kept_as_written == {0, 1, 2, 7, 8, 9}


PREFIX = "192.0.2.5 - bob [01/Jan/2024:10:00:00 -0800] "


def test_json_lines(spark):
    # Lines made up for the test: a byte-order mark, an array, a cut-off object, a number value.
    values = [
        '{"unique":"v1","status":200,"ext":{"a":[1, 2]},"coupon":null,"uri":"-"}',
        "﻿{\"unique\":\"v2\"}",
        '[{"unique":"v3"}]',
        '{"unique":"v4"',
        "   ",
        '  {"unique": "v5", "userAgent": "a \\"quoted\\" \\\\ agent"}  ',
    ]
    hits = parse_hits(lines(spark, values)).orderBy("line_no").collect()
    assert [h["visitor_id"] for h in hits] == ["v1", "v5"]
    first = hits[0]
    assert first["status"] == "200" and first["uri"] is None
    assert first["extras"] == {"ext": '{"a":[1,2]}', "coupon": None}
    assert hits[1]["user_agent"] == 'a "quoted" \\ agent'


def test_set_fields(spark):
    from logweave.operators.fields import salt_unknown_keys, set_fields

    hits = spark.createDataFrame(
        [(1, 2, "1", {"abBucket": "x"}), (2, 3, None, {})],
        "log_file int, line_no int, first_access string, extras map<string,string>",
    )
    out = set_fields(hits, {"first_access": "0", "abBucket": "$1\\\\"}).orderBy("log_file").collect()
    assert [r["first_access"] for r in out] == ["0", None]
    assert [r["extras"] for r in out] == [{"abBucket": "$1\\\\"}, {}]
    out = set_fields(hits, {"first_access": "1", "k": "v"}, add_missing=True).orderBy("log_file").collect()
    assert [r["first_access"] for r in out] == ["1", "1"]
    assert out[1]["extras"] == {"k": "v"}
    salted = salt_unknown_keys(hits, "first_access", 16).collect()
    assert all((r["salt"] == 0) == (r["first_access"] is not None) for r in salted)


def test_one_object_per_line(spark):
    # Made-up lines: two objects on one line, text after the object, an array of objects.
    values = ['{"unique":"a"}{"unique":"b"}', '{"unique":"a"} }', '{"unique":"a"},{"unique":"b"}', '{"unique":"ok"}']
    hits = parse_hits(lines(spark, values)).collect()
    assert [h["visitor_id"] for h in hits] == ["ok"]


def test_fields_are_the_same_however_many_are_taken(spark):
    # Lines made up for the test.
    values = ['{"unique":"a","userid":"-","status":200,"os":"","x":"1"}', '{"responseTime":0.50,"uri":"/p","os":null}', "no hit"]
    rows = spark.createDataFrame([("f", n, v) for n, v in enumerate(values)], "log_file string, line_no bigint, value string")
    parsed = with_attrs(rows)
    many = {r["line_no"]: r for r in hits_from_attrs(parsed, columns=[*HIT_COLUMNS, "extras"]).collect()}
    for some in (HIT_COLUMNS[:8], HIT_COLUMNS[8:16], HIT_COLUMNS[16:]):
        few = hits_from_attrs(parsed, columns=some).collect()
        assert len(few) == 3 and all(r[name] == many[r["line_no"]][name] for r in few for name in some)
    assert [many[0][c] for c in ("visitor_id", "member_id", "status", "os", "extras")] == ["a", None, "200", None, {"x": "1"}]
    assert (many[1]["response_time"], many[1]["uri"], many[2]["uri"]) == ("0.50", "/p", None)
