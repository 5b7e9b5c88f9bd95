"""Phrase mining against brute force, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm import collocations as mining


def brute_force(rows, min_count, top):
    counts = defaultdict(Counter)
    total = Counter()
    for lang, text in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < min_count:
                continue
            score, k = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase)))
            inside = (
                100 * b >= 80 * a and any(other[i : i + len(phrase)] == phrase for i in range(len(other) - len(phrase) + 1))
                for other, b in f.items()
                if len(other) > len(phrase) and b >= min_count
            )
            if not any(inside):
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def found(spark, rows, **options):
    extra = F.lit("an extra column").alias("phrase"), F.lit(1).alias("n")
    docs = spark.createDataFrame(rows, "lang string, text string").select("*", *extra)
    return sorted(map(tuple, mining.collocations(docs, **options).collect()))


@pytest.fixture
def texts():
    rng = random.Random(2)
    common = ["New York City", "to be or not", "naïve É", "a a a a a", "the the"]
    rows = []
    for _ in range(300):
        parts = [rng.choice([rng.choice(common), f"w{int(rng.paretovariate(0.7)) % 40}"]) for _ in range(30)]
        rows.append((rng.choice(["en", "de", None]), "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for p in parts)))
    return [*rows, ("en", None), ("en", ""), (None, " .. "), ("fr", "one word"), ("en", "x " * 30_000), ("und", "New York"), *rows[:3]]


@pytest.mark.parametrize("block", [mining.BLOCK, 2_000])
def test_phrases_equal_brute_force(spark, monkeypatch, texts, block):
    monkeypatch.setattr(mining, "BLOCK", block)
    for options in ({"min_count": 5, "top": 40}, {"min_count": 30, "top": 2000}):
        assert found(spark, texts, **options) == brute_force(texts, **options)


def test_empty_tables_and_rare_phrases(spark):
    assert found(spark, []) == []
    assert found(spark, [("en", "only once")]) == []


@pytest.mark.parametrize("tile", [3, 1024])
def test_pairs_in_tiles(monkeypatch, tile):
    monkeypatch.setattr(mining, "TILE", tile)
    rng = np.random.default_rng(4)
    left, right = (rng.geometric(0.1, 5000) - 1 for _ in range(2))
    lefts, rights, counts, pair = mining.pair_counts(left, right)
    assert dict(zip(zip(lefts.tolist(), rights.tolist()), counts.tolist())) == Counter(zip(left.tolist(), right.tolist()))
    assert (lefts[pair] == left).all() and (rights[pair] == right).all() and len(set(zip(lefts, rights))) == len(lefts)


def test_scores_are_exact_beyond_64_bits(spark):
    a, parts = 7_000_000_000_000_003, 14_000_000_000_000_009
    score = spark.sql(f"select cast({a}L as decimal(20, 0)) * 2000000 div {parts}L").first()[0]
    assert score == 2_000_000 * a // parts
