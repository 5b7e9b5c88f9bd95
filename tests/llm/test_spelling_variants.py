"""Spelling variants against brute force, on small rows made up for the tests."""

import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from logweave.llm import spelling_variants as spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts, times=5):
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if one_edit(word, w)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= times * n else None
    out = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        out.append((word, form, root, n, len(near[word]), counts[form] if form else None))
    return sorted(out, key=str)


def found(spark, counts):
    extra = F.lit("an extra column").alias("x"), F.lit(1).alias("length")
    words = spark.createDataFrame(list(counts.items()), "word string, n long").select("*", *extra)
    return sorted(map(tuple, spelling.spelling_variants(words).collect()), key=str)


def test_variants_equal_brute_force(spark):
    rng = random.Random(8)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(6, 11)))
        for n in (100_000, 9_000, 700, 50, 5):
            counts[word] = max(counts[word], n)
            at, letter = rng.randrange(len(word)), rng.choice("abéz")
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
    counts |= {"aaaaaa": 6, "aaaaaaa": 5, "ö" * 6: 50, "ö" * 7: 5, "alone-word": 9}
    assert found(spark, counts) == brute_force(counts)


def test_a_long_chain_of_forms_is_followed_to_its_end(spark):
    words = ["a" * 20 + "b" * i for i in range(12)]
    counts = {w: 5 ** (14 - i) for i, w in enumerate(words)}
    assert {row[2] for row in found(spark, counts)} == {words[0]}


def test_empty_tables_and_missing_words(spark):
    assert found(spark, {}) == []
    assert found(spark, {None: 9, "single": 7}) == [("single", None, "single", 7, 0, None)]


def test_counts_and_misprints_equal_brute_force(spark):
    rng = random.Random(9)
    words = ["Straße", "straSse", "ÉCOLES", "écoles", "don't", "x×y÷zäö", "wordsΩwords", "short", *(f"{'letter' * i}s" for i in range(1, 9))]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(1, 60)))) for i in range(300)]
    rows += [(None, "nobody nobody"), (400, None), (401, ""), (402, "verylong" * 20_000), (403, "repeated row"), (403, "repeated row")]
    for every, least in ((199, 2), (3, 1)):
        expected = Counter()
        for i, text in rows:
            for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                run = "".join(c.lower() if c.isascii() else c for c in run)
                h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
                if h % every == 0:
                    run = "".join(c for at, c in enumerate(run) if at != h % len(run))
                expected[run] += 1
        expected = {w: n for w, n in expected.items() if len(w) >= 6 and n >= least}
        docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("an extra column"))
        got = {r["word"]: r["n"] for r in spelling.word_counts(docs, min_count=least, misprint_every=every).collect()}
        assert got == expected
