"""Packing tokenised documents into sequences of a fixed length.

Only the number of pieces of each length matters for the plan, so the plan is made from
a histogram with at most one entry per length, and pieces look up their place in it.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm.tables import stored, texts_of

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A text may hold this mark between documents; it is one token, whose id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"

Pattern = tuple[tuple[int, int], ...]


@lru_cache(maxsize=2)
def byte_bpe(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE whose merge ranks are in ``ranks_file`` (base64 piece and rank per line)."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=2)
def _tokenizer(ranks_file: str) -> Tokenizer:
    """The same tokenizer from the JSON file beside ``ranks_file``, for another library."""
    return Tokenizer.from_file(f"{os.path.splitext(ranks_file)[0]}.json")


def token_ids(ranks_file: str, text: str) -> list[int]:
    """Ids of any text.  Splitting about a million spaces in a row is too much for the faster library."""
    try:
        return byte_bpe(ranks_file).encode(text, allowed_special="all")
    except ValueError:
        return _tokenizer(ranks_file).encode(text, add_special_tokens=False).ids


def token_pieces(
    docs: DataFrame, capacity: int, end_id: int, ranks_file: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenised documents, each ending in ``end_id``, cut into pieces of ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``.  Only the first piece of a document can
    be shorter than ``capacity``.  ``ranks_file`` is a path on the executors; without it,
    ``byte_bpe_50k.tiktoken`` in their ``TOKENIZER_DIR`` is used.  The same tokenizer's JSON
    file must lie beside it.
    """
    rows = texts_of(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                owner, piece, start, ids = [], [], [], []
                for i, text in enumerate(some.column(1).to_pylist()):
                    tokens = np.array([*token_ids(ranks, text), end_id], dtype=np.int32)
                    first = (len(tokens) - 1) % capacity + 1
                    bounds = [0, *range(first, len(tokens) + 1, capacity)]
                    for k in range(len(bounds) - 1):
                        owner.append(i)
                        piece.append(k)
                        start.append(bounds[k])
                        ids.append(tokens[bounds[k] : bounds[k + 1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0).take(pa.array(owner, pa.int32())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(map(len, ids), pa.int64()),
                        pa.array(ids, pa.list_(pa.int32())),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return rows.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids array<int>")


def ids_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of each row's ids as little-endian unsigned 32-bit numbers."""
    return ids.map(lambda x: zlib.crc32(np.asarray(x, dtype="<u4").tobytes()))


def dominating_set(left: Counter, lengths: list[int], item: int, capacity: int) -> tuple[int, ...] | None:
    """A set with ``item`` that is at least as good as any other set holding it, if one is known.

    A set dominates another if the other's items, in groups, fit into the places of its
    own.  ``lengths`` lists the lengths in ``left``, ascending.  The tests: nothing else
    fits; one item fills the rest exactly; at most one more item fits, or at most two do
    and the best single item or the best pair covers all choices.
    """
    room = capacity - item
    others = [n for n in lengths[: bisect_right(lengths, room)] if left[n] > (n == item)]
    if not others:
        return (item,)
    largest = others[-1]
    if largest == room:
        return (item, largest)
    smallest: list[int] = []
    for n in others[:3]:
        smallest += [n] * min(3, left[n] - (n == item))
    if len(smallest) < 2 or smallest[0] + smallest[1] > room:
        return (item, largest)
    if len(smallest) >= 3 and sum(smallest[:3]) <= room:
        return None
    pairs = []
    for big in others:
        under = [n for n in others[: bisect_right(others, min(big, room - big))] if n != big or left[n] - (n == item) > 1]
        if under:
            pairs.append((big, under[-1]))
    if largest >= max(map(sum, pairs)):
        return (item, largest)
    big, small = max(pairs)
    if big == largest and small >= max(s for _, s in pairs):
        return (item, big, small)
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, Pattern]]:
    """Pack ``counts[length]`` pieces of each length into few sequences of ``capacity``.

    Returns patterns with the number of sequences filled by each: a pattern lists
    ``(length, how many)``.  First, sets that dominate all alternatives are fixed for
    good, longest pieces first, until no such set is found; the rest is packed by best
    fit, longest first.  Equal pieces are handled together, so the work depends on the
    number of distinct lengths and not on the number of pieces.
    """
    left = Counter({n: c for n, c in counts.items() if c > 0})
    lengths, plan = sorted(left), []
    reduced = True
    while reduced:
        reduced = False
        for item in lengths[::-1]:
            while left[item] and (found := dominating_set(left, lengths, item, capacity)):
                need = Counter(found)
                times = min(left[n] // k for n, k in need.items())
                for n, k in need.items():
                    left[n] -= k * times
                    if not left[n]:
                        lengths.remove(n)
                plan.append((times, tuple(need.items())))
                reduced = True
    open_: dict[int, list[tuple[int, Pattern]]] = {}

    def put(room: int, times: int, pattern: Pattern) -> None:
        if times:
            open_.setdefault(room, []).append((times, pattern))

    for n in reversed(lengths):
        todo = left[n]
        while todo:
            room = min((r for r in open_ if r >= n), default=capacity)
            times, pattern = open_[room].pop() if room in open_ else (todo, ())
            if room in open_ and not open_[room]:
                del open_[room]
            each = min(room // n, todo)
            filled = min(times, todo // each)
            put(room - each * n, filled, (*pattern, (n, each)))
            if pattern:
                put(room, times - filled, pattern)
            todo -= filled * each
    return plan + [x for some in open_.values() for x in some]


def places(plan: list[tuple[int, Pattern]]) -> pd.DataFrame:
    """Where the pieces of each length go, by their rank among the pieces of that length.

    Pieces of ``length`` with ranks from ``first_rank`` fill ``each`` places of one
    sequence after another, from ``sequence`` and, in it, from ``offset`` on.
    """
    rows, used, sequence = [], Counter(), 0
    for times, pattern in plan:
        offset = 0
        for length, each in pattern:
            rows.append((length, used[length], each, sequence, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    columns = ["length", "first_rank", "each", "sequence", "offset"]
    return pd.DataFrame(rows, columns=columns, dtype="int64").sort_values(["length", "first_rank"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id, piece, length``, and any others).

    Every piece lies in one sequence, and sequences are filled without gaps from 0 on.
    Pieces longer than ``capacity`` are an error.  Pieces of one length are ranked in
    parts, so that a length which many pieces share never meets in one task.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = stored(pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    # One row per length, of which there are at most ``capacity``.
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if max(counts, default=0) > capacity:
        raise ValueError(f"a piece has {max(counts)} tokens; a sequence holds {capacity}")
    table = places(plan_sequences(counts, capacity))
    keys = (table["length"].to_numpy() << 44) + table["first_rank"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = table.iloc[np.searchsorted(keys, (length.to_numpy() << 44) + rank.to_numpy(), side="right") - 1]
        place_in = rank.to_numpy() - row["first_rank"].to_numpy()
        each = row["each"].to_numpy()
        return pd.DataFrame(
            {
                "sequence_id": row["sequence"].to_numpy() + place_in // each,
                "offset": row["offset"].to_numpy() + place_in % each * length.to_numpy(),
            }
        )

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    in_part = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("_rank", F.row_number().over(in_part) - 1).join(starts, ["length", "_part"])
    placed = ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
    columns = [c for c in pieces.columns if c not in ("_part", "sequence_id", "offset")]
    return placed.select(*columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    ranks_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Documents are cut only where they are longer than a sequence.  The ids
    themselves are not kept; :func:`token_pieces` gives them again.  A null or empty text
    is its end token alone; rows that repeat an id are packed once each; an empty table
    gives no rows.
    """
    crc = F.pandas_udf(ids_crc32, "long")
    pieces = token_pieces(docs, capacity, end_id, ranks_file, id_col, text_col)
    return pack_pieces(stored(pieces.withColumn("ids_crc32", crc("ids")).drop("ids"), "pieces"), capacity)
