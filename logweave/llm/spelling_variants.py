"""Spelling variants: words one edit apart, led back to their most frequent form."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import stored
from logweave.llm.words import blocks_of_texts

#: Letters A-Z, a-z and U+00C0 to U+00FF in UTF-8.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\xBF])+")


def counted_words(ids: list[str], texts: list[bytes], misprint_every: int, min_length: int) -> Counter[str]:
    """Words of some documents with their counts; one in ``misprint_every`` loses a letter.

    The CRC-32 of ``<id>:<word>`` says which word of which document loses which letter, so
    a misprint does not depend on how the documents are split.
    """
    counts: Counter[str] = Counter()
    for doc_id, text in zip(ids, texts, strict=True):
        begun = zlib.crc32(f"{doc_id}:".encode())
        for word, n in Counter(LETTERS.findall(text.lower())).items():
            if len(word) < min_length:
                continue
            letters = word.decode()
            if misprint_every and (at := zlib.crc32(word, begun)) % misprint_every == 0:
                at %= len(letters)
                letters = letters[:at] + letters[at + 1 :]
            if len(letters) >= min_length:
                counts[letters] += n
    return counts


def word_counts(
    docs: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    misprint_every: int = 199,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``word, n`` for the words of at least ``min_length`` letters and ``min_count`` occurrences."""
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks_of_texts(batches, 1, 1 << 23):
            found = counted_words(batch.column(0).to_pylist(), texts, misprint_every, min_length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"]
            )

    counted = rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.filter(F.col("n") >= min_count)


def one_edit_apart(words: DataFrame) -> DataFrame:
    """Pairs of distinct words that differ in one inserted, deleted or replaced letter, each once.

    ``words`` has ``word, n``; the result has ``x, x_n, y, y_n`` with ``x`` no longer than
    ``y``.  ``x`` is cut into two chunks, its halves.  One edit touches only one of them, so
    ``y`` holds the other: the first half in its place, or the second half in its place or
    one letter later.  ``y`` therefore offers its grams at these positions, for words of its
    own length and of one letter less, and every match is verified on the whole words.
    """
    length = F.length("word")
    half = F.floor(length / 2).cast("int")
    chunks = words.select(
        F.col("word").alias("x"),
        F.col("n").alias("x_n"),
        length.alias("length"),
        F.posexplode(F.array(F.substring("word", F.lit(1), half), F.substring("word", half + 1, length))).alias("part", "gram"),
    )
    shorter = F.floor((length - 1) / 2).cast("int")
    grams = words.select(
        F.col("word").alias("y"),
        F.col("n").alias("y_n"),
        F.inline(
            F.array(
                *(
                    F.struct((length - less).alias("length"), F.lit(part).alias("part"), gram.alias("gram"))
                    for less, cut in ((0, half), (1, shorter))
                    for part, gram in enumerate((F.substring("word", F.lit(1), cut), F.substring("word", cut + 1 + less, length)))
                )
            )
        ),
    )
    first_half = F.expr("left(x, length(x) div 2) = left(y, length(x) div 2)")
    return (
        chunks.join(grams, ["length", "part", "gram"])
        .filter((F.length("x") < F.length("y")) | (F.col("x") < F.col("y")))
        .filter((F.col("part") == 0) | ~first_half)  # a letter put in between leaves both halves whole
        .filter(F.levenshtein("x", "y", 1) == 1)
        .select("x", "x_n", "y", "y_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where ``word, form`` leads from each word, followed to the end.

    Every round doubles the steps taken, so a chain of ``n`` forms takes about ``log2(n)`` rounds.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(ahead, "root", "left_semi").isEmpty():
            return reached
        reached = stored(
            reached.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "forms"
        )


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """For every word of ``word, n``, the form that it is most likely a variant of.

    A word's form is the most frequent word one edit away (of equal ones the first in
    code-point order), if it occurs at least ``times`` as often; its root is where the forms
    lead in the end.  Returns ``word, form, root, n, n_near, form_n``: ``n_near`` counts all
    words one edit away; a word without a form has null in ``form`` and ``form_n``, and
    itself as its root.

    Words are expected once each; null words are left out.  An empty table gives no rows.
    """
    words = stored(words.filter("word is not null").select("word", "n"), "words")
    pairs = stored(one_edit_apart(words), "near-words")
    both_ways = pairs.select(F.col("x").alias("word"), F.col("y").alias("near"), F.col("y_n").alias("near_n")).unionByName(
        pairs.select(F.col("y").alias("word"), F.col("x").alias("near"), F.col("x_n").alias("near_n"))
    )
    best = both_ways.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    )
    found = F.col("best.near_n") >= times * F.col("n")
    rows = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(found, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(found, F.col("best.near_n")).alias("form_n"),
        ),
        "variants",
    )
    roots = last_forms(rows.filter("form is not null"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
