"""Passages that repeat across documents, found by hashing sentence-like parts of lines."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.key_filter import key_filter, may_have_key, may_hold
from logweave.llm.tables import stored, texts_of

# A part ends at a line break, after a sentence's end, and before a capitalised word, because
# passages are also pasted into the middle of a line.
BREAK = re.compile(r"\n+|(?<=[.!?…。])\s+|\s+(?=[A-ZÀ-ÖØ-Þ](?![A-ZÀ-ÖØ-Þ]))")


def units_of(text: str, min_words: int) -> Iterator[tuple[int, int, int, int, int, bool]]:
    """``start, end, first_word, end_word, digest, again`` of each unit, in order.

    A unit is a part with at least ``min_words`` words, or a shorter part joined with as
    many of the parts after it, or before it, as it takes to reach them.  So units overlap,
    and all words of a passage lie in units that do not depend on the text around it.
    ``start`` and ``end`` count characters, ``first_word`` and ``end_word`` words.  The
    digest ignores case and the kind of white space; ``again`` marks units that the text
    holds before this one.
    """
    words, parts, start = [], [], 0
    breaks = [m.span() for m in BREAK.finditer(text)]
    for end, after in [*breaks, (len(text), len(text))]:
        if own := text[start:end].lower().split():
            parts.append((start, end, len(words), len(words) + len(own)))
            words += own
        start = after
    units = set()
    for i, (_, _, first, last) in enumerate(parts):
        after = before = i
        while parts[after][3] - first < min_words and after + 1 < len(parts):
            after += 1
        while last - parts[before][2] < min_words and before:
            before -= 1
        units |= {(i, after), (before, i)}
    seen = {}
    for i, k in sorted(units):
        (start, _, first, _), (_, end, _, last) = parts[i], parts[k]
        if last - first >= min_words:
            digest = xxhash.xxh64_intdigest(" ".join(words[first:last]))
            yield start, end, first, last, digest - (1 << 64) if digest >> 63 else digest, seen.setdefault(digest, last) <= first


def passage_units(
    docs: DataFrame, min_words: int, id_col: str = "doc_id", text_col: str = "text", among: Broadcast | None = None
) -> DataFrame:
    """One row per unit of each document: ``doc_id`` and the columns of :func:`units_of`.

    With a key filter in ``among``, only units whose digest it may hold.
    """
    rows = texts_of(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                owner, columns = [], ([], [], [], [], [], [])
                for i, text in enumerate(some.column(1).to_pylist()):
                    for unit in units_of(text, min_words):
                        owner.append(i)
                        for column, value in zip(columns, unit, strict=True):
                            column.append(value)
                types = (pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.bool_())
                units = pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(owner, pa.int32())), *map(pa.array, columns, types)],
                    ["doc_id", "start", "end", "first_word", "end_word", "digest", "again"],
                )
                if among is not None:
                    digests = np.array(columns[4], dtype=np.int64).view(np.uint64)
                    units = units.filter(pa.array(may_hold(among.value, digests)))
                yield units

    return rows.mapInArrow(
        cut, f"doc_id {id_type}, start int, end int, first_word int, end_word int, digest long, again boolean"
    )


def repeated_passages(
    docs: DataFrame, min_passage_words: int = 30, min_part_words: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Spans of each document that an earlier document (by id), or the same one, holds already.

    Returns ``doc_id, removed``, one row per document with such spans; ``removed`` is an
    array of ``start, end`` in characters of the original text, in order.  A span is a
    run of neighbouring parts that all occur earlier, with at least ``min_passage_words``
    words in all; shorter repeats, as of stock phrases, stay.  Parts under
    ``min_part_words`` words are compared together with their neighbours.

    Texts are cut twice: first for the digests alone, then for the places of the units
    that repeat, so that most units never leave their task with more than a digest.
    """
    first = passage_units(docs, min_part_words, id_col, text_col).groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    first = stored(first.filter("n > 1").select("digest", "first_id"), "repeated-units")
    repeated = passage_units(docs, min_part_words, id_col, text_col, key_filter(first, "digest"))
    later = repeated.join(first, "digest").filter("again or doc_id > first_id")
    in_order = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        later.withColumn("opens", F.when(F.col("first_word") <= reached, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("end_word") - F.min("first_word")).alias("words"))
        .filter(F.col("words") >= min_passage_words)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def remove_repeated_passages(
    docs: DataFrame, min_passage_words: int = 30, min_part_words: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without passages that an earlier document holds, and what was removed.

    Every row and column stays; the text loses the spans of :func:`repeated_passages`,
    and a new last column ``removed`` holds their ``start, end`` in the original text
    (empty where nothing was removed).  Null and empty texts are returned as they are.
    Rows without an id are never changed.  Rows that share an id count as one document
    whose passages are removed where any of them repeats an earlier one, so ids should be
    unique.  An existing column ``removed`` is replaced.
    """
    spans = stored(repeated_passages(docs, min_passage_words, min_part_words, id_col, text_col), "spans")
    spans = spans.withColumnsRenamed({"doc_id": "_spans_of", "removed": "_removed"})
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    # Only texts that may lose something are shuffled to their spans.
    changes = may_have_key(spans.select(F.xxhash64("_spans_of").alias("key")), "key")
    changed = docs.filter(changes(F.xxhash64(id_col)))
    unchanged = docs.filter(~changes(F.xxhash64(id_col))).withColumn("removed", nothing)
    joined = changed.join(spans, changed[id_col] == spans["_spans_of"], "left")
    whole = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"))
    rest = F.struct(F.length(text_col).alias("start"), F.length(text_col).alias("end"))
    edges = F.concat(F.array(whole), F.col("_removed"), F.array(rest))
    kept = F.transform(
        F.sequence(F.lit(1), F.size(edges) - 1),
        lambda i: F.substring(
            F.col(text_col), F.element_at(edges, i)["end"] + 1, F.element_at(edges, i + 1)["start"] - F.element_at(edges, i)["end"]
        ),
    )
    text = F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(F.array_join(kept, ""))
    cut = joined.withColumns({text_col: text, "removed": F.coalesce("_removed", nothing)}).drop("_spans_of", "_removed")
    return unchanged.unionByName(cut)
