"""Toxicity scores, repeated passages and packing, on small rows made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from logweave.llm import packing, queries
from logweave.llm.repeated_passages import remove_repeated_passages
from logweave.llm.tables import corpus_table
from logweave.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score


def test_matching_folds_disguises_and_respects_exceptions():
    matcher = ToxicityModel({"idiot": 2.0, "trash": 1.5, "tras": 1.0}).matcher()
    found = [matcher.matches(t) for t in ("You 1D10T!", "yоu idiоts", "a trash can", "trash", "videoidiot", "")]
    assert found == [[(4, 2.0)], [(4, 2.0)], [], [(0, 1.5)], [], []]


def test_toxicity_is_learned_from_labels(spark):
    rng = random.Random(1)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(200):
        words = rng.choices(plain, k=rng.randint(5, 200))
        if i % 4 == 0:
            words[::9] = rng.choices(["vilething", "badperson"], k=len(words[::9]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None), (902, "V1LETHING badperson word1", None), (None, "x", None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").filter("doc_id < 150 or doc_id > 800"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity_score(model, docs["text"])).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows)
    assert scores[902] >= 0.5 > scores[900] == scores[901]


def test_copies_of_one_long_text_do_not_crowd_out_the_lexicon(spark):
    rng = random.Random(6)
    insults, plain, long = ([("".join(rng.choices("bcdfghklmnpr", k=9))) for _ in range(n)] for n in (10, 300, 2000))
    rows = [(" ".join([*rng.choices(plain, k=40), *([insults[i % 10]] if i < 80 else [])]), int(i < 80)) for i in range(400)]
    rows += [(" ".join(long), 1)] * 60
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    found = fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).weights
    assert len(found) <= 10 and all(any(i.startswith(t) for t in found) for i in insults)


def test_a_term_needs_as_many_texts_in_a_small_table(spark):
    rows = [("vilething one", 1), ("vilething two", 1), ("vilething badperson", 1), ("badperson", 1), *((f"plain {i}", 0) for i in range(30))]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    assert [t[:4] for t in fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).weights] == ["vile"]


def test_words_that_begin_like_insults_are_harmless(spark):
    # The insults are made-up labels for the test.
    rng = random.Random(8)
    plain, insults = [f"word{i}" for i in range(200)], ["pathetic", "worthless", "moron", "zug"]
    rows = [(" ".join([*rng.choices(plain, k=30), *([insults[i % 4]] if i < 60 else [])]), int(i < 60)) for i in range(400)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert set(model.weights) == set(insults)
    texts = ["The path is closed.", "Ein Wort.", "Flights to Morocco.", "Zugang zum Bahnhof", "You z-u-g", "You ZUG!", "Two m0rons", "zug " * 100_000, "x" * 10**6]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, score int")
    scores = rows.select(toxicity_score(model, rows["text"])).collect()
    assert [r[0] >= 0.5 for r in scores] == [False] * 5 + [True] * 3 + [False]


def slow_matches(weights, text):
    """Every term looked up at every place."""
    found = {}
    for at in range(len(text)):
        for term, weight in weights.items():
            after = text[at + len(term) : at + len(term) + 1]
            if text.startswith(term, at) and not (at and text[at - 1].isalnum()) and (len(term) >= 5 or not after.isalnum()):
                found[at] = max(weight, found.get(at, 0))
    return found


def test_matches_equal_a_search_of_every_place():
    rng = random.Random(9)
    for _ in range(200):
        weights = {"".join(rng.choices("ab", k=rng.randint(1, 7))): rng.random() for _ in range(8)}
        text = "".join(rng.choices("aabb .", k=80))
        assert dict(ToxicityModel(weights, exceptions=()).matcher().matches(text)) == slow_matches(weights, text)


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity_score(model, docs["text"])).first()[0] < 0.5
    assert docs.limit(0).select(toxicity_score(model, docs["text"])).count() == 0


def test_held_out_documents_are_scored_well(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scored = queries.toxicity_scores(spark, folder).join(corpus_table(spark, folder, "labels"), "doc_id").filter("held_out")
    rows = scored.select("predicted", "toxic").collect()
    hits = sum(r[0] == r[1] == 1 for r in rows)
    assert hits / sum(r[0] for r in rows) > 0.9 and hits / sum(r[1] for r in rows) > 0.85


def sentences(rng, n):
    return " ".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(9)).capitalize() + "." for _ in range(n))


def test_pasted_passages_go_and_the_first_stays(spark):
    rng = random.Random(2)
    passage, own = sentences(rng, 8), [sentences(rng, 6) for _ in range(4)]
    short = "Stock phrase that occurs in many texts."
    rows = [
        (1, f"{own[0]} {passage}\n{own[1]}"),
        (2, f"{own[2]} unfinished words {passage} and on"),
        (3, f"{passage.upper()}\n{short}"),
        (4, f"{own[3]} {short}"),
        (5, f"{short}\n{own[3][:50]}"),
        (6, None),
        (7, ""),
        (None, passage),
    ]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, digest string")
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    assert len(got) == len(rows) and all(r["digest"] == "kept" for r in got.values())
    assert got[2]["text"] == f"{own[2]} unfinished words  and on"
    for i in (1, 4, 5, 6, 7, None):
        assert got[i]["text"] == dict(rows)[i] and got[i]["removed"] == []
    for i, text in rows:
        rest, at = "", 0
        for start, end in got[i]["removed"]:
            rest, at = rest + text[at:start], end
        assert text is None or rest + text[at:] == got[i]["text"]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_texts_without_repeats_are_not_shuffled(spark):
    passage = sentences(random.Random(4), 5)
    ids = random.Random(5).sample(range(1000), 60)
    rows = [(i, f"own {i}") for i in ids] + [(1000, passage), (1001, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = [(r["doc_id"], r["text"]) for r in remove_repeated_passages(docs).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    # A shuffle would sort them by the hash of their id.
    assert got == [*rows[:-1], (1001, "")]


def test_repeats_within_one_document(spark):
    passage = sentences(random.Random(3), 5)
    docs = spark.createDataFrame([(1, f"{passage}\n{passage}")], "doc_id long, text string")
    assert remove_repeated_passages(docs).first()["text"] == f"{passage}\n"


def test_repeated_lists_of_short_lines_go_as_a_whole(spark):
    rng = random.Random(7)
    names = "\n".join(" ".join("".join(rng.choices("aeioklmnrst", k=7)).capitalize() for _ in range(2)) for _ in range(20))
    rows = [(1, f"Guests\n{names}\nSee you there"), (2, f"One more\nline before\n{names}\nNothing else"), (3, names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()}
    assert got == {1: rows[0][1], 2: "One more\nline before\n\nNothing else", 3: ""}


def test_short_parts_that_differ_stay(spark):
    one, two = (sentences(random.Random(i), 4) for i in (8, 9))
    docs = spark.createDataFrame([(1, f"{one}\nPrice 5\n{two}"), (2, f"{one}\nPrice 7\n{two}")], "doc_id long, text string")
    assert {r["text"] for r in remove_repeated_passages(docs).collect()} == {f"{one}\nPrice 5\n{two}", "\nPrice 7\n"}


def fewest(sizes, capacity):
    """Fewest sequences, by trying every choice for the largest piece."""
    best = len(sizes)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= sizes[i]}.values():
            place(i + 1, [*rooms[:k], rooms[k] - sizes[i], *rooms[k + 1 :]])
        place(i + 1, [*rooms, capacity - sizes[i]])

    place(0, [])
    return best


def test_dominating_sets_keep_the_optimum():
    rng = random.Random(4)
    for _ in range(150):
        capacity = rng.choice([10, 17, 30])
        sizes = sorted((rng.randint(2, capacity) for _ in range(rng.randint(1, 9))), reverse=True)
        best, left = fewest(sizes, capacity), Counter(sizes)
        for item in sorted(left, reverse=True):
            found = packing.dominating_set(left, sorted(+left), item, capacity)
            if found:
                rest = sorted((left - Counter(found)).elements(), reverse=True)
                assert sum(found) <= capacity and fewest(rest, capacity) + 1 == best
        plan = packing.plan_sequences(left, capacity)
        packed = Counter()
        for times, pattern in plan:
            assert sum(n * k for n, k in pattern) <= capacity
            for n, k in pattern:
                packed[n] += times * k
        assert packed == left and best <= sum(t for t, _ in plan) <= best + 1


def test_packed_documents(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "a", "Ünïcode 漢字 🙂 don't  stop\n\n", "word " * 5000, "x" * 3000, "<|endoftext|>", "one  <|endoftext|> two", "a" + " " * 1_100_000 + "b", *["same"] * 50, *(f"text {i} " * i for i in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, capacity=64).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    at, sequences = Counter(), {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == at[r["doc_id"]]
        assert r["length"] == 64 or r["piece"] == 0
        at[r["doc_id"]] += r["length"]
        own = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == packing.ids_crc32(packing.pd.Series([np.array(own)]))[0]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert at == {i: len(x) for i, x in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_pieces_longer_than_a_sequence_are_an_error(spark):
    pieces = spark.createDataFrame([(1, 0, 5)], "doc_id long, piece int, length long")
    with pytest.raises(ValueError, match="holds 4"):
        packing.pack_pieces(pieces, 4)
