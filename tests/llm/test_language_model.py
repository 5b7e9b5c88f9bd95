"""Document probabilities against direct sums, on small rows made up for the tests."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.llm import queries
from logweave.llm.language_model import add_expected_pieces, document_probabilities, piece_finder, spelling_log10
from logweave.llm.tables import corpus_table, held_out


def segmentations(text, logs, byte):
    if not text:
        return 1.0
    total = sum(math.exp(logs[text[:n]]) * segmentations(text[n:], logs, byte) for n in range(1, len(text) + 1) if text[:n] in logs)
    if text[0] not in logs:
        total += math.exp(byte * len(text[0].encode())) * segmentations(text[1:], logs, byte)
    return total


def test_spelling_sums_over_all_segmentations():
    logs = {p: math.log(0.02 * len(p)) for p in ("▁", "▁a", "a", "b", "ab", "ba", "aba", "bb")}
    finder = piece_finder(logs)
    for word in ("a", "abba", "ababab", "aéb", "ccc", ""):
        assert spelling_log10(word, finder, -6.0) == pytest.approx(math.log10(segmentations("▁" + word, logs, -6.0)))
    assert math.isfinite(spelling_log10("q" * 20_000, finder, -6.0))

    totals = defaultdict(float)
    add_expected_pieces(totals, "abba", finder, -6.0)
    assert sum(n * len(p) for p, n in totals.items()) == pytest.approx(5)


def test_base_scores_equal_direct_sums(spark):
    rows = [(1, "A b a"), (2, "b\tc"), (3, None), (4, "new a é"), (4, "new a é"), (5, ""), (None, "b x"), (6, "w " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit(1))
    learn = {1, 2, 3, 6}
    tokens = [[*(t or "").lower().split(), None] for _, t in rows]
    counts = Counter(w for (i, _), ws in zip(rows, tokens, strict=True) if i in learn for w in ws)
    n, v = counts.total(), len(counts)
    expected = sorted(
        (i or 0, len(ws), sum(counts[w] > 0 for w in ws), n, round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws), 6))
        for (i, _), ws in zip(rows, tokens, strict=True)
    )
    got = document_probabilities(docs, F.col("doc_id").isin(*learn)).collect()
    assert sorted((r[0] or 0, *r[1:4], round(r["base_score"], 6)) for r in got) == expected
    assert all(r["score"] < 0 for r in got)
    assert document_probabilities(docs.limit(0), F.lit(True)).count() == 0
    assert document_probabilities(docs, F.lit(False)).filter("n_known = 0 and score < 0").count() == len(rows)


def test_counts_make_held_out_documents_more_probable_than_spellings_alone(spark, data_dir):
    # The base score is no yardstick: it gives all unseen words together one place, and so no probability of a text.
    folder = os.path.join(data_dir, "sf0.01")
    score = queries.language_model_scores(spark, folder).filter("held_out").agg(F.sum("score")).first()[0]
    docs = corpus_table(spark, folder, "documents").filter(held_out("doc_id", 10))
    assert score > 0.8 * document_probabilities(docs, F.lit(False)).agg(F.sum("score")).first()[0]
