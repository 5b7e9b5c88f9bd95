"""Near duplicates by the share of common word shingles, found by min-max hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.key_filter import key_filter, may_hold
from logweave.llm.tables import stored, texts_of
from logweave.llm.words import FACTOR, blocks_of_texts, mixed, split_words
from logweave.operators.graph import connected_components

PERMUTATIONS = 72
BAND_ROWS = 6
TILE = 1024
COLUMNS = 4096
_RANDOM = np.random.default_rng(11).integers(0, 1 << 64, (2, PERMUTATIONS), dtype=np.uint64)


def _combined(values: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(values[0]), dtype=np.uint64)
    for value in values:
        total = total * np.uint64(FACTOR) + value
    return mixed(total)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words.

    Words lie between ASCII white space and A-Z are lower-cased.  A text with fewer words
    is one run; a text without words has none.
    """
    words = split_words(texts)
    count = len(words.hashes) - size + 1
    runs = _combined([words.hashes[i : i + count] for i in range(size)]) if count > 0 else words.hashes[:0]
    sets = []
    for first, end in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist(), strict=True):
        if end - first >= size:
            found = np.sort(runs[first : end - size + 1])
            found = found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            found = _combined([words.hashes[i : i + 1] for i in range(first, end)]) if end > first else runs[:0]
        sets.append(found)
    return sets


def min_max_bands(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys for each non-empty set.

    Every permutation gives two values that two sets share with a probability of their
    Jaccard similarity: the smallest and the largest.  They go to different bands, so that
    the values of one band are independent.
    """
    items = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least, most = [], []
    for flip, factor in _RANDOM.T:
        values = (items ^ flip) * (factor | np.uint64(1))
        least.append(np.minimum.reduceat(values, starts))
        most.append(np.maximum.reduceat(values, starts))
    values = least + most
    bands = [_combined([*values[i : i + BAND_ROWS], np.full(len(sets), i, dtype=np.uint64)]) for i in range(0, len(values), BAND_ROWS)]
    return np.stack(bands, axis=1)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, row_key, set_key, n_shingles, bands`` of every document."""
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks_of_texts(batches, 2):
            sets = shingle_sets(texts, size)
            full = [s for s in sets if len(s)]
            keys = iter(min_max_bands(full).view(np.int64) if full else ())
            columns = [
                batch.column(0),
                batch.column(1),
                pa.array([xxhash.xxh3_128_digest(s.data) if len(s) else None for s in sets], pa.binary()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "set_key", "n_shingles", "bands"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"doc_id {id_type}, row_key long, set_key binary, n_shingles long, bands array<long>")


def _candidates(sets: DataFrame) -> DataFrame:
    """``tile, first_id, row_key``: sets that share a band meet in a tile of bounded size.

    Buckets with the same members count once.  The members of a crowded bucket are dealt
    into blocks, and each pair of blocks is a tile.
    """
    members = sets.select("first_id", "row_key", F.explode("bands").alias("bucket"))
    member = F.xxhash64("first_id")
    buckets = (
        members.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(member).alias("x"), F.min(member).alias("low"), F.max(member).alias("high"))
        .filter("n > 1")
        .groupBy("n", "x", "low", "high")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("n") / TILE).cast("int").alias("blocks"))
    )
    own = F.pmod(member, F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != own) | (F.col("blocks") == 1))
    return (
        members.join(buckets, "bucket")
        .withColumn("other", F.explode(others))
        .select(F.xxhash64("bucket", F.least("other", own), F.greatest("other", own)).alias("tile"), "first_id", "row_key")
    )


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of the sets, by products of their membership tables."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    items = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    column = np.cumsum(np.concatenate([[False], items[1:] != items[:-1]]))
    often = np.bincount(column) > 1
    keep = often[column]
    owner, column = owner[keep], (np.cumsum(often) - 1)[column[keep]]
    total = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for begin in range(0, int(often.sum()), COLUMNS):
        low, high = np.searchsorted(column, [begin, begin + COLUMNS])
        table = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        table[owner[low:high], column[low:high] - begin] = 1
        total += (table @ table.T).astype(np.int64)
    return total


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set, the first set that it reaches by steps of at least ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    both = _shared(sets)
    link = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    group = np.full(len(sets), -1)
    for first in range(len(sets)):
        if group[first] < 0:
            reached = np.array([first])
            while len(reached):
                group[reached] = first
                reached = np.flatnonzero(link[reached].any(axis=0) & (group < 0))
    return group


def _confirmed(docs: DataFrame, tiles: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``src, dst`` that join the documents of every tile as their full sets do."""
    wanted = key_filter(tiles, "row_key")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            yield batch.filter(pa.array(may_hold(wanted.value, keys.view(np.uint64))))

    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text").mapInArrow(choose, "row_key long, text string")
    rows = tiles.join(texts, "row_key").select("tile", "first_id", "text").repartition("tile").sortWithinPartitions("tile")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, sets = None, [], []
        for batch, some in blocks_of_texts(batches, 2):
            found = shingle_sets(some, size)
            for key, first_id, items in zip(batch.column(0).to_pylist(), batch.column(1), found, strict=True):
                if key != tile:
                    yield from links(ids, sets)
                    tile, ids, sets = key, [], []
                ids.append(first_id)
                sets.append(items)
        yield from links(ids, sets)

    def links(ids: list[pa.Scalar], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(ids) > 1:
            group = linked_groups(sets, percent)
            joined = np.flatnonzero(group != np.arange(len(ids)))
            all_ids = pa.array([i.as_py() for i in ids], ids[0].type)
            if len(joined):
                yield pa.RecordBatch.from_arrays([all_ids.take(pa.array(group[joined])), all_ids.take(pa.array(joined))], ["src", "dst"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(confirm, f"src {id_type}, dst {id_type}")


def overlapping_texts(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 85,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents linked by steps of at least ``percent`` similarity.

    The similarity of two documents is the share of common ones among all their distinct
    runs of ``shingle_words`` words (Jaccard).  Candidates share one of 24 bands of six
    min-max values, which a pair at 85 percent misses once in 80,000 times; every link is
    then confirmed on the full sets.  Documents with equal sets are compared as one.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row: the number
    of distinct runs, the smallest id that such steps reach, and whether it is the row's own.

    A text with fewer words is one run.  A null, empty or blank text has no runs, is linked
    with nothing and stays.  Rows that repeat an id are one document with several texts: what
    one of them is linked with, all are.  A row without an id belongs to a group only
    through an equal set, and stays only if it has none.  An empty table gives no rows;
    other columns are ignored.
    """
    texts = texts_of(docs, id_col, text_col)
    rows = stored(_signatures(texts, shingle_words), "signatures")
    sets = stored(
        rows.filter("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.min_by("row_key", "doc_id").alias("row_key"), F.first("bands").alias("bands")),
        "shingle-sets",
    )
    tiles = stored(_candidates(sets.filter("first_id is not null")), "tiles")
    links = stored(_confirmed(texts, tiles, shingle_words, percent).distinct(), "links")
    groups = connected_components(links.select(F.col("src").alias("node")), links)
    labels = sets.join(groups, sets["first_id"] == groups["node"], "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
