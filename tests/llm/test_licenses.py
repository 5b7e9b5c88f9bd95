"""Licence notices against a search of every place, on small rows made up for the tests."""

import random

from pyspark.sql import functions as F

from logweave.llm.licenses import MORE_PHRASES, PHRASES, TEMPLATES, LicenseAutomaton, license_spans, words_of


def test_matching_statistics_and_phrases_equal_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        some = [" ".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(4)]
        phrases, templates = {t: t.upper() for t in some[:2]}, {"x": some[2], "y": some[3]}
        automaton = LicenseAutomaton(phrases, templates)
        text = words_of(" ".join(rng.choices("abcd", k=40)))
        known = {tuple(w[i:j]) for w in map(words_of, some) for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
        longest = {e: max((e - s for s in range(e) if tuple(text[s:e]) in known), default=0) for e in range(1, 41)}
        assert {e: n for e, n, _ in automaton.runs(text)} == {e: n for e, n in longest.items() if n}
        places = sorted((s.phrase, s.first) for s in automaton.spans(text) if s.phrase)
        assert places == sorted(
            (p, i) for p in phrases for i in range(40) if text[i : i + len(words_of(p))] == words_of(p)
        )


def test_templates_survive_edits_and_partial_quotes_do_not_count():
    automaton = LicenseAutomaton(PHRASES | MORE_PHRASES, TEMPLATES)
    mit = TEMPLATES["mit"].split()
    edited = ["Intro", *mit[:20], "and", "friends", *mit[21:50], "#", *mit[50:]]
    found = automaton.spans(words_of(" ".join(edited)))
    assert [(s.label, s.first) for s in found] == [("mit", 1)] and 0.9 < found[0].share <= 1
    assert automaton.spans(words_of(" ".join(mit[:20]))) == []
    twice = automaton.spans(words_of(" ".join([*mit, *["other"] * 40, *mit])))
    assert [s.first for s in twice] == [0, len(words_of(TEMPLATES["mit"])) + 40]


def test_documents_with_odd_rows(spark):
    rows = [(1, "Released under the MIT License. Under-the/MIT license!"), (2, None), (3, ""), (None, "CC BY-NC é"), (1, "x " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("notices", F.lit(1))
    got = [(r["doc_id"], r["n_words"], [(n["label"], n["first"]) for n in r["notices"]]) for r in license_spans(docs).collect()]
    assert got == [(1, 9, [("mit", 1), ("mit", 5)]), (2, 0, []), (3, 0, []), (None, 4, [("cc-by-nc", 0)]), (1, 50_000, [])]
    assert license_spans(docs.limit(0)).count() == 0
