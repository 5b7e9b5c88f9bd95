"""Near duplicates by SimHash fingerprints and an inverted index of their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import stored, texts_of
from logweave.operators.graph import connected_components

SEED = 42
BLOCK = 1 << 16


def simhash(text: str, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is set if over half of the shingles' hashes have it.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((digest(s, SEED) for s in shingles), dtype=">u8", count=len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        part = hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every document."""
    rows = texts_of(docs, id_col, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _close_pairs(shared: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within runs of equal ``shared`` values that differ in at most ``max_bits`` bits."""
    ends = np.append(np.flatnonzero(np.any(shared[1:] != shared[:-1], axis=1)) + 1, len(prints))
    end_of = np.repeat(ends, np.diff(ends, prepend=0))
    left, right = [], []
    at, step = np.arange(len(prints)), 1
    while len(at := at[at + step < end_of[at]]):
        # Of a signed number, the bits of its absolute value would be counted.
        close = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= max_bits]
        left.append(prints[close])
        right.append(prints[close + step])
        step += 1
    none = np.zeros(0, dtype=prints.dtype)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``src, dst`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has distinct values in ``fingerprint``.  Bits that differ touch at most
    ``max_bits`` of the eight bytes, so a close pair shares at least ``8 - max_bits``
    bytes in place.  The index has one posting list for each choice of that many
    positions and their byte values: two fingerprints meet in a list exactly when they
    reach the guaranteed count, and only then are their bits compared.  The members of a
    list differ in ``max_bits`` bytes only, which bounds its length (65,536 for two).
    """
    masks = []
    for free in combinations(range(8), max_bits):
        mask = 0xFFFFFFFFFFFFFFFF
        for position in free:
            mask &= ~(0xFF << (8 * position))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*(F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(masks)))
    postings = (
        prints.select("fingerprint", F.inline(keys))
        .repartition("positions", "bytes")
        .sortWithinPartitions("positions", "bytes")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 3), dtype=np.int64)
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (1, 2, 0)]
            rows = np.concatenate([rest, np.stack(columns, axis=1)])
            same_as_last = np.all(rows[:, :2] == rows[-1, :2], axis=1)
            cut = int(np.argmax(same_as_last))
            rest = rows[cut:]
            if cut:
                yield _links(rows[:cut])
        if len(rest):
            yield _links(rest)

    def _links(rows: np.ndarray) -> pa.RecordBatch:
        pairs = _close_pairs(rows[:, :2], rows[:, 2], max_bits)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["src", "dst"])

    return postings.mapInArrow(verify, "src long, dst long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id, fingerprint, component_id``, one row per input row: the fingerprint
    as 16 hexadecimal digits and the smallest id reachable over such steps.  Copies are
    combined into one fingerprint before the search, so they never form pairs.

    A null or empty text has fingerprint zero and is linked like any other.  Rows that
    repeat an id count once each; a null id never becomes a component id unless its whole
    component lacks ids.  An empty table gives no rows; other columns are ignored.
    """
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = stored(close_fingerprints(prints, max_bits).distinct(), "links")
    linked = connected_components(links.select(F.col("src").alias("node")), links)
    linked = stored(linked.join(prints, linked["node"] == prints["fingerprint"]).select("fingerprint", "component", "first_id"), "linked")
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("lowest_id"))
    labels = linked.join(lowest, "component").select("fingerprint", "lowest_id")
    labels = prints.join(labels, "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest_id", "first_id").alias("component_id")
    )
    return rows.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
