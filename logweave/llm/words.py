"""Words of many texts at once, as hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = b" \t\n\v\f\r"
BLOCK = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(BLOCK, FACTOR, dtype=np.uint64))
_INVERSES = np.cumprod(np.full(BLOCK, pow(FACTOR, -1, 1 << 64), dtype=np.uint64))
_LETTERS = np.random.default_rng(20).integers(1, 1 << 64, 256, dtype=np.uint64)
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z count as a-z


class Words(NamedTuple):
    """Words in text order: 64-bit hashes, places in ``data``, and the first word of each text."""

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  # one more than there are texts


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def split_words(texts: list[bytes], separators: bytes = SPACE) -> Words:
    """Words between ``separators``; A-Z hash as their small letters.

    A word's hash is a sum over its bytes, so it is read off running sums over whole
    blocks; only words longer than a block are hashed one by one.
    """
    data = b"".join(x for text in texts for x in (text, b" "))
    codes = np.frombuffer(data, dtype=np.uint8)
    apart = np.zeros(256, dtype=bool)
    apart[list(separators + b" ")] = True
    found: list[tuple[np.ndarray, ...]] = []
    at = 0
    while at < len(codes):
        block = codes[at : at + BLOCK]
        gaps = apart[block]
        if not gaps[-1]:
            last = len(block) - int(np.argmax(gaps[::-1])) if gaps.any() else 0
            if not last:
                end = at + BLOCK
                while not apart[codes[end]]:
                    end += 1
                digest = xxhash.xxh64_intdigest(data[at:end].lower())
                found.append((np.array([digest], dtype=np.uint64), np.array([at]), np.array([end])))
                at = end
                continue
            block, gaps = block[:last], gaps[:last]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_LETTERS[block] * _POWERS[: len(block)], out=sums[1:])
        edges = np.flatnonzero(np.diff(gaps, prepend=True))
        starts, ends = edges[::2], edges[1::2]
        found.append((mixed((sums[ends] - sums[starts]) * _INVERSES[starts]), starts + at, ends + at))
        at += len(block)
    none = (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(none, *found, strict=True))
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Words(data, hashes, starts, ends, np.searchsorted(starts, begins))


def blocks_of_texts(
    batches: Iterator[pa.RecordBatch], column: int, size: int = 1 << 21
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of the batches with about ``size`` bytes of text each (one text at least), and their texts as UTF-8."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = done = 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(at, stop - at), texts.slice(at, stop - at).to_pylist()
            at, done = stop, int(ends[stop - 1])
