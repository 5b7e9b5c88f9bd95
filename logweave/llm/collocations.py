"""Phrases whose words occur together more often than apart, mined per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.key_filter import key_filter, may_hold
from logweave.llm.tables import stored
from logweave.llm.words import blocks_of_texts, split_words

BREAKS = b".,;:!?\n\v\f\r"
LONGEST = 4
TILE = 1024
BLOCK = 1 << 23


def pair_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of two columns of small ids, their counts, and the pair of every row.

    Ids are ranks by frequency, so most rows fall into few tiles of ``TILE`` by ``TILE``
    ids.  A tile with more rows than an eighth of its cells is counted in a table with one
    cell for each pair; the rows of all other tiles are sorted and counted by runs.
    """
    tile = (left // TILE) * (int(right.max(initial=0)) // TILE + 1) + right // TILE
    dense = np.bincount(tile) * 8 > TILE * TILE if len(tile) else np.zeros(0, dtype=bool)
    in_dense = dense[tile]
    lefts, rights, counts = [], [], []
    pair = np.zeros(len(left), dtype=np.int64)
    known = 0
    for t in np.flatnonzero(dense):
        rows = np.flatnonzero(tile == t)
        cell = (left[rows] % TILE) * TILE + right[rows] % TILE
        table = np.bincount(cell, minlength=TILE * TILE)
        used = np.flatnonzero(table)
        place = np.cumsum(table > 0) - 1 + known
        pair[rows] = place[cell]
        lefts.append(used // TILE + left[rows[0]] // TILE * TILE)
        rights.append(used % TILE + right[rows[0]] // TILE * TILE)
        counts.append(table[used])
        known += len(used)
    rows = np.flatnonzero(~in_dense)
    width = int(right.max(initial=0)) + 1
    keys, inverse, n = np.unique(left[rows] * width + right[rows], return_inverse=True, return_counts=True)
    pair[rows] = inverse + known
    return (
        np.concatenate([*lefts, keys // width]),
        np.concatenate([*rights, keys % width]),
        np.concatenate([*counts, n]),
        pair,
    )


def _ranked(ids: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept ids replaced by ranks of falling frequency, others by -1; and the old id of each rank."""
    often = np.bincount(ids[ids >= 0], minlength=len(kept)) * kept
    order = np.argsort(-often, kind="stable")[: np.count_nonzero(often)]
    rank = np.full(len(kept) + 1, -1)  # the last is for ids of -1
    rank[order] = np.arange(len(order))
    return rank[ids], order


def _frequent(table: np.ndarray, lang: str, phrases: pa.Array) -> np.ndarray:
    """Which phrases may be in ``table``, a filter of ``xxhash64(lang, phrase)``."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    hashes = (xxhash.xxh64_intdigest(p, seed) for p in phrases.to_pylist())
    return may_hold(table, np.fromiter(hashes, dtype=np.uint64, count=len(phrases)))


def phrase_counts(lang: str, texts: list[bytes], frequent: list[np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """Phrases of ``len(frequent) + 1`` words in some texts of a language, and their counts.

    ``frequent`` has a filter for each shorter length.  A phrase is left out if one of its
    parts is not frequent, for then it cannot be either.  Words are numbered by falling
    frequency and paired; the frequent pairs are numbered anew and paired with the word
    that follows, and so on.
    """
    words = split_words([text.lower() for text in texts], BREAKS + b" \t")
    hashes, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    places = zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)
    spelling = pa.array([words.data[s:e] for s, e in places], pa.binary())
    if not frequent:
        return spelling, np.bincount(word, minlength=len(hashes))
    codes = np.frombuffer(words.data, dtype=np.uint8)
    breaks = np.flatnonzero(np.isin(codes, np.frombuffer(BREAKS, dtype=np.uint8)))
    # Both numbers never fall, so their sum stays the same only within a piece of one text.
    piece = np.searchsorted(breaks, words.starts) + np.repeat(np.arange(len(texts)), np.diff(words.firsts))
    word, order = _ranked(word, _frequent(frequent[0], lang, spelling))
    spelling = spelling.take(pa.array(order))
    unit, phrases = word, spelling
    for length in range(2, len(frequent) + 2):
        # A unit at i and one at i + 1 are the phrase without its last and without its first word.
        whole = (unit[:-1] >= 0) & (unit[1:] >= 0)
        if length == 2:
            whole &= piece[1:] == piece[:-1]
        at = np.flatnonzero(whole)
        left, right, counts, pair = pair_counts(unit[at], word[at + length - 1])
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(left)), spelling.take(pa.array(right)), b" ")
        if length <= len(frequent):
            longer = np.full(len(unit), -1)
            longer[at] = pair
            unit, order = _ranked(longer, _frequent(frequent[length - 1], lang, phrases))
            phrases = phrases.take(pa.array(order))
    return phrases, counts


def _counted(docs: DataFrame, frequent: list[Broadcast]) -> DataFrame:
    """``lang, phrase, n`` for the phrases with one word more than ``frequent`` has filters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [f.value for f in frequent]
        for batch, texts in blocks_of_texts(batches, 1, BLOCK):
            langs = batch.column(0).to_pylist()
            for lang in sorted(set(langs)):
                own = [text for text, of in zip(texts, langs, strict=True) if of == lang]
                phrases, counts = phrase_counts(lang, own, tables)
                columns = [pa.repeat(pa.scalar(lang), len(phrases)), phrases.cast(pa.string()), pa.array(counts.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def collocations(
    docs: DataFrame,
    min_count: int = 30,
    top: int = 2000,
    covered_percent: int = 80,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Phrases of 2 to 4 words that hold together best, per language.

    Words lie between spaces and tabs, A-Z are lower-cased, and a phrase never crosses
    punctuation (``.,;:!?``) or a line end.  A phrase with ``min_count`` occurrences or more
    is cut in two where that gives the lowest score, ``2,000,000 * a / (l + r)`` rounded
    down, with ``a``, ``l`` and ``r`` the occurrences of the phrase and its two parts.  A
    phrase is dropped if a longer one with ``covered_percent`` of its occurrences holds it.

    Returns each language's first ``top`` phrases by score, occurrences and text:
    ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts all words of the language.

    Each length takes one pass over the texts, in which the phrases that a shorter pass
    found too rare are left out by a filter of fixed size.  A null language is ``und``; a
    null or empty text has no words; repeated rows count each time.  An empty table gives
    no rows; other columns are ignored.
    """
    rows = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    words = stored(_counted(rows, []), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    by_length = [words.filter(F.col("n") >= min_count)]
    frequent: list[Broadcast] = []
    for length in range(2, LONGEST + 1):
        frequent.append(key_filter(by_length[-1].select(F.xxhash64("lang", "phrase").alias("key")), "key"))
        by_length.append(stored(_counted(rows, frequent).filter(F.col("n") >= min_count), f"phrases-of-{length}"))

    phrases = by_length[1]
    for longer in by_length[2:]:
        phrases = phrases.unionByName(longer)
    known = by_length[0].unionByName(phrases)
    candidates = phrases.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(begin: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", begin, length), " ")

    size = F.size("words")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("first"), part(F.col("cut") + 1, size - F.col("cut")).alias("rest")
    )
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    )
    # Of the longer phrases around one, those with one word more occur most.
    around = (
        candidates.filter(size > 2)
        .select("lang", F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    covered = F.expr(f"100 * cast(longer as decimal(20, 0)) >= {covered_percent} * cast(a as decimal(20, 0))")
    kept = scored.join(around, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
