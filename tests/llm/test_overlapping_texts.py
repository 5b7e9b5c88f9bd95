"""Groups of overlapping texts against brute force, on small rows made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm import overlapping_texts as overlap
from logweave.llm.words import BLOCK, split_words


def words_of(text):
    for c in "\t\n\v\f\r":
        text = text.replace(c, " ")
    return ["".join(x.lower() if x.isascii() else x for x in w) for w in text.split(" ") if w]


def shingles(text, size=5):
    words = words_of(text or "")
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, percent=85):
    sets = [shingles(t) for _, t in rows]
    component = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for (i, _), a in zip(rows, sets):
            for (j, _), b in zip(rows, sets):
                if a and b and component[i] < component[j] and 100 * len(a & b) >= percent * len(a | b):
                    component[j], changed = component[i], True
    return sorted((i, len(s), component[i], component[i] == i) for (i, _), s in zip(rows, sets))


def found(spark, rows):
    extra = F.lit("an extra column").alias("bands"), F.lit(1).alias("component_id")
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", *extra)
    return sorted(map(tuple, overlap.overlapping_texts(docs).collect()))


def edited_copies(rng, first_id, n_words, copies, edits):
    words = [f"w{rng.randrange(3000)}" for _ in range(n_words)]
    rows = [(first_id, " ".join(words))]
    for i in range(copies):
        own = list(words)
        for _ in range(rng.randint(0, edits)):
            own[rng.randrange(n_words)] = f"x{rng.randrange(3000)}"
        rows.append((first_id + 1 + i, " ".join(own)))
    return rows


@pytest.mark.parametrize("tile", [overlap.TILE, 3])
def test_groups_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(overlap, "TILE", tile)
    rng = random.Random(3)
    rows = [
        *edited_copies(rng, 100, 150, 40, 4),
        *edited_copies(rng, 200, 300, 10, 3),
        *edited_copies(rng, 300, 12, 8, 1),
        (1, None), (2, ""), (3, " \t\n"), (4, "Two words"), (5, "two\tWORDS "), (6, "two  words more"), (7, "É é"), (8, "é é"),
        (9, "again " * 40_000), (10, "again again again again again"), (11, "z" * 100_000),
    ]
    rng.shuffle(rows)
    assert found(spark, rows) == brute_force(rows)


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = "one two three four five six"
    assert found(spark, [(3, text), (3, text)]) == [(3, 2, 3, True)] * 2
    docs = spark.createDataFrame([(None, text), (7, text), (None, "other words")], "doc_id long, text string")
    rows = {tuple(r) for r in overlap.overlapping_texts(docs).collect()}
    assert rows == {(None, 2, 7, False), (7, 2, 7, True), (None, 1, None, True)}
    assert found(spark, []) == []


def test_shared_values_of_signatures_estimate_the_similarity():
    rng = np.random.default_rng(1)
    common, left, right = (rng.integers(0, 1 << 64, n, dtype=np.uint64) for n in (900, 50, 50))
    equal = 0
    for _ in range(200):
        flip = rng.integers(0, 1 << 64, dtype=np.uint64)
        bands = overlap.min_max_bands([np.concatenate([common, left]) ^ flip, np.concatenate([common, right]) ^ flip])
        equal += int((bands[0] == bands[1]).sum())
    # A band of six values is shared with probability 0.9 ** 6 = 0.53.
    assert 0.50 < equal / (200 * 24) < 0.56


def test_words_do_not_depend_on_blocks():
    texts = ["a B  c", "", "ünï\tcode B", "x" * (BLOCK + 5) + " b", ("word " * BLOCK)[: BLOCK + 3]]
    words = split_words([t.encode() for t in texts])
    own = [words_of(t) for t in texts]
    assert np.diff(words.firsts).tolist() == [len(w) for w in own]
    flat = [w for ws in own for w in ws]
    assert [words.data[s:e].decode() for s, e in zip(words.starts[:6], words.ends[:6])] == ["a", "B", "c", "ünï", "code", "B"]
    by_word = {}
    assert all(by_word.setdefault(w, h) == h for w, h in zip(flat, words.hashes.tolist()))
    assert len(set(by_word.values())) == len(by_word)
