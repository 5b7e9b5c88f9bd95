"""Exact and near duplicates against brute force, on small rows made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from logweave.llm.exact_duplicates import exact_duplicates
from logweave.llm.near_duplicates import close_fingerprints, near_duplicates, simhash

ODD = [(1, "a b c"), (2, "a b c"), (3, None), (4, ""), (5, "A b c"), (6, "a b c "), (7, "x " * 30_000), (8, "x " * 30_000), (9, "é"), (9, "é")]


def frame(spark, rows):
    extra = F.lit("an extra column").alias("hash"), F.lit(1).alias("keep_id")
    return spark.createDataFrame(rows, "doc_id long, text string").select("*", *extra)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("hash_bits", [128, 1])
def test_exact_duplicates_equal_brute_force_even_when_hashes_collide(spark, keep, hash_bits):
    weak = {} if hash_bits == 128 else {"content_hash": lambda text: F.length(text) % 2}
    groups = defaultdict(list)
    for i, text in ODD:
        groups[text or ""].append(i)
    best = min if keep == "smallest" else max
    expected = sorted(
        (i, best(groups[t or ""]), len(groups[t or ""]), i == best(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in ODD
    )
    assert sorted(map(tuple, exact_duplicates(frame(spark, ODD), keep=keep, **weak).collect())) == expected


def test_missing_ids_and_empty_tables(spark):
    rows = exact_duplicates(frame(spark, [(None, "a"), (1, "a"), (None, "b")])).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in rows) == [
        (0, 0, 1, True), (0, 1, 2, False), (1, 1, 2, True)
    ]
    assert exact_duplicates(frame(spark, [])).count() == 0
    assert near_duplicates(frame(spark, [])).count() == 0


def slow_simhash(text, size):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_bits():
    for text in ("", "One", "one TWO", "a b c", "a\tB\nc d  É f", "to be or not to be or not"):
        assert simhash(text, 3) == slow_simhash(text, 3)


def test_fingerprints_use_the_same_hash_as_spark(spark):
    value = spark.range(1).select(F.xxhash64(F.lit("a b é"))).first()[0]
    assert simhash("A b é", 3) == value % (1 << 64)


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_close_fingerprints_are_exactly_the_close_pairs(spark, bits):
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints) * 5:
        for _ in range(rng.randint(1, 4)):
            p ^= 1 << rng.randrange(64)
        prints.add(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    found = close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), bits).collect()
    expected = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) % (1 << 64)).bit_count() <= bits}
    assert {frozenset(r) for r in found} == expected


def test_the_highest_bit_counts_like_any_other(spark):
    near = [0, *((1 << 63 | 1 << b) - (1 << 64) for b in range(63))]
    found = close_fingerprints(spark.createDataFrame([(p,) for p in (*near, -(1 << 61))], "fingerprint long"), 2).collect()
    links = {frozenset(r) for r in found}
    assert {frozenset((0, p)) for p in near[1:]} <= links
    assert frozenset((0, -(1 << 61))) not in links


def test_near_duplicates_group_over_steps(spark):
    rng = random.Random(5)
    words = [f"w{rng.randrange(5000)}" for _ in range(400)]
    rows = [(10, " ".join(words)), *ODD]
    for i in range(11, 40):
        words[rng.randrange(400)] = f"w{rng.randrange(5000)}"
        rows.append((i, " ".join(words)))
    prints = [(i, slow_simhash(t or "", 3)) for i, t in rows]
    expected = {}
    for i, _ in prints:
        reach, todo = {i}, [p for j, p in prints if j == i]
        while todo:
            p = todo.pop()
            new = [(j, q) for j, q in prints if j not in reach and (p ^ q).bit_count() <= 2]
            reach |= {j for j, _ in new}
            todo += [q for _, q in new]
        expected[i] = min(reach)
    got = near_duplicates(frame(spark, rows)).collect()
    assert sorted((r["doc_id"], int(r["fingerprint"], 16), r["component_id"]) for r in got) == sorted(
        (i, p, expected[i]) for i, p in prints
    )
