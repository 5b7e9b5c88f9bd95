"""As-of joins, pair counts and search phrases, on small rows made up for the tests."""

import random
from collections import Counter
from itertools import permutations
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F
from logweave.plans.journeys import search_phrase, shared_members

PHRASES = {
    "/search?q=Running+Shoes": "running shoes",
    "/search?page=2&q=%E4%BF%9D%E6%B8%A9%E6%9D%AF&q=other": "保温杯",
    "/search?q=" + quote_plus(" Grüner \t TEE & 50% "): "grüner tee & 50%",
    "/search?q=100%+wool%zz": "100% wool%zz",
    "/search?q=caf%E9+a": "caf%e9+a",
    "/search?q=%C3": "%c3",
    "/search?q=%EF%BF%BD�": "��",
    "/search?q=a=b?c": "a=b?c",
    "/search?q=": None,
    "/search?q=+%20": None,
    "/search?xq=a": None,
    "/search": None,
    "/searches?q=a": None,
    None: None,
}


def test_search_phrases_are_decoded_safely(spark):
    frame = spark.createDataFrame([(i, uri) for i, uri in enumerate(PHRASES)], "i int, uri string")
    found = [r["p"] for r in frame.select("i", search_phrase(F.col("uri")).alias("p")).orderBy("i").collect()]
    assert found == list(PHRASES.values())


@pytest.mark.parametrize("block", [1000, 7])
def test_pairs_with_a_visitor_who_saw_most_items(spark, block):
    rng = random.Random(2)
    seen = {"all": set(range(60)), **{f"v{i}": set(rng.sample(range(70), 5)) for i in range(40)}, "one": {3}}
    rows = [(v, f"item{i}") for v, items in seen.items() for i in items]
    found = shared_members(spark.createDataFrame(rows, "visitor string, thing string"), "visitor", "thing", block).collect()
    expected = Counter((f"item{a}", f"item{b}") for items in seen.values() for a, b in permutations(items, 2))
    assert {(r["item"], r["other"]): r["shared"] for r in found} == expected and len(found) == len(expected)
