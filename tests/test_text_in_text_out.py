"""Number text, field overwrites and repeated cleaning of written logs, on lines made up for the tests."""

import json
import os

import pytest
from logweave.sources.hits import json_object_map
from logweave.testing import diff
from tests.helpers import lines

NUMBERS = {
    '{"a":1.50,"b":1e5,"c":-0,"d":0.10E+02 , "e":12}': {"a": "1.50", "b": "1e5", "c": "-0", "d": "0.10E+02", "e": "12"},
    '{"a":{"x":1.50,"y":[1.0,"2.0",-3e-1]},"b":"1.50"}': {"a": '{"x":1.50,"y":[1.0,"2.0",-3e-1]}', "b": "1.50"},
    r'{"a":1.50,"b":"say \"1.50\", \\","c":"\\\\,2.50,"}': {"a": "1.50", "b": 'say "1.50", \\', "c": "\\\\,2.50,"},
    '{"a":1.50,"b":true,"c":null,"ü":"é"}': {"a": "1.50", "b": "true", "c": None, "ü": "é"},
    '{"a":"1.5","b":[",1.5"]}': {"a": "1.5", "b": '[",1.5"]'},
    '{"a":1.50,12.5:1}': None,
    '{"a":01.50}': None,
    '{"a":1.}': None,
    '{"a":1.50}{"b":1.50}': None,
    '{"a":1.50,"b":"\x02"}': None,
}


def test_numbers_keep_their_text(spark):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(NUMBERS)], "i int, value string")
    found = frame.select("i", json_object_map("value").alias("m")).orderBy("i").collect()
    assert [r["m"] for r in found] == list(NUMBERS.values())


@pytest.fixture
def tables(spark):
    ranges = spark.createDataFrame(
        [(1, 16777216, 16777471, "Testland", None, "Sample市")],
        "range_id bigint, ip_start bigint, ip_end bigint, country string, province string, city string",
    )
    return ranges, spark.createDataFrame([], "address string")
