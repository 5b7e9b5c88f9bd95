"""Exact search for the vectors with the highest inner products, by distances to pivots.

Every vector is keyed by its nearest pivot and its distance to it.  Sorted by that key,
vectors form blocks, each a ring around a pivot with known inner and outer radius.  The
triangle inequality bounds how close a query can be to anything in a ring, and so its
inner product; rings that cannot reach a query's current k-th score are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.tables import stored

SLOTS = 16
LOWEST = np.iinfo(np.int64).min
BLOCK = "pivot int, low double, high double, norm double, ids binary, floors binary, vectors binary"


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of integers, with zeros after vectors that are shorter than the rest."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims), dtype=np.int64)
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows, in 64-bit integers."""
    a, b = left.astype(float), right.astype(float)
    largest = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0)
    # Below 2^53, sums of products are exact in floating point, which is much faster.
    return (a @ b.T).astype(np.int64) if largest < 2**53 else left.astype(np.int64) @ right.astype(np.int64).T


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    a = rows.astype(float)
    squares = (a**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * a @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _reachable(norms, distance, low, high, norm, floors) -> np.ndarray:
    """Whether a ring can hold an inner product of at least ``floors``; ``norms`` and ``norm`` are squared."""
    gap = np.maximum(0, np.maximum(distance - high, low - distance))
    scale = norms + norm
    return (scale - gap**2) / 2 + 1e-6 * (1 + scale) >= floors


def choose_pivots(sample: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Centres of the sample by k-means, started from evenly spread rows."""
    pivots = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)].astype(float)
    for _ in range(rounds):
        nearest = _distances(sample, pivots).argmin(axis=1)
        for i in np.unique(nearest):
            pivots[i] = sample[nearest == i].mean(axis=0)
    return pivots


def _blocks(keyed: DataFrame, dims: int, size: int) -> DataFrame:
    """Neighbouring rows of one pivot (``pivot, distance, id, floor, vector``) packed into rings."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, distance, ids, floors = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            starts = np.flatnonzero(np.append(True, pivot[1:] != pivot[:-1])) if len(pivot) else []
            for first, end in zip(starts, [*starts[1:], len(pivot)], strict=True):
                for at in range(first, end, size):
                    part = slice(at, min(end, at + size))
                    vectors = _matrix(batch.column(4).slice(at, part.stop - at), dims)
                    small = next(t for t in ("<i2", "<i4", "<i8") if t == "<i8" or np.abs(vectors).max() <= np.iinfo(t).max)
                    norm = (vectors.astype(float) ** 2).sum(axis=1).max()
                    row = [pivot[at], distance[part].min(), distance[part].max(), norm]
                    row += [ids[part].tobytes(), floors[part].tobytes(), vectors.astype(small).tobytes()]
                    types = [pa.int32(), *[pa.float64()] * 3, *[pa.binary()] * 3]
                    names = ["pivot", "low", "high", "norm", "ids", "floors", "vectors"]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

    in_order = keyed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
    return in_order.mapInArrow(pack, BLOCK)


def _unpack(ids: bytes, floors: bytes, vectors: bytes, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = np.frombuffer(ids, dtype=np.int64)
    width = len(vectors) // (len(keys) * dims)
    return keys, np.frombuffer(floors, dtype=np.int64), np.frombuffer(vectors, dtype=f"<i{width}").reshape(-1, dims)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` of each query among rows ``query, id, score``: highest scores, then smallest ids."""
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    first = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - first < k]


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    pivots: int = 64,
    sample_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    Both tables hold integer ids and arrays of integers.  Returns ``query_id, rank, vec_id,
    score``, ranks from 1; equal scores go to the smaller id.  A vector is no candidate for
    a query with its own id.  Pivots and the first bounds come from ``sample_rows`` vectors
    chosen by a hash of their ids; every vector is indexed and every result is exact.

    Rows with a null id, a null vector or a null component take no part.  Shorter vectors
    count as padded with zeros.  Repeated candidate rows each take a place; repeated query
    rows are answered once, and different query rows with one id are answered together.  Empty tables give no rows; other columns are ignored.
    """

    def whole(rows: DataFrame) -> DataFrame:
        usable = F.col(id_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull())
        return rows.filter(usable).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))

    spark, rows, asked = vectors.sparkSession, whole(vectors), whole(queries).distinct()
    dims = max(1, *(df.agg(F.max(F.size("vector"))).first()[0] or 0 for df in (rows, asked)))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample_ids = sample["id"].to_numpy()
    sampled = _matrix(sample["vector"].combine_chunks(), dims)
    centres = choose_pivots(sampled, pivots)
    keyed_schema = "pivot int, distance double, id long, floor long, vector array<long>"
    names = ["pivot", "distance", "id", "floor", "vector"]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _distances(_matrix(batch.column(1), dims), centres)
            closest = distances.argmin(axis=1).astype(np.int32)
            columns = [closest, distances[np.arange(len(batch)), closest], batch.column(0), np.zeros(len(batch), np.int64), batch.column(1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    rings = stored(_blocks(rows.mapInArrow(nearest, keyed_schema), dims, 4096), "rings")
    # One row per pivot.
    extents = rings.groupBy("pivot").agg(F.min("low"), F.max("high"), F.max("norm")).collect()

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                some = batch.slice(at, 1024)
                own = _matrix(some.column(1), dims)
                scores = _products(own, sampled)
                scores[some.column(0).to_numpy()[:, None] == sample_ids] = LOWEST
                floors = np.partition(scores, -k, axis=1)[:, -k] if len(sampled) >= k else np.full(len(own), LOWEST)
                norms, distances = (own.astype(float) ** 2).sum(axis=1), _distances(own, centres)
                for pivot, low, high, norm in extents:
                    go = np.flatnonzero(_reachable(norms, distances[:, pivot], low, high, norm, floors))
                    columns = [np.full(len(go), pivot, np.int32), distances[go, pivot], some.column(0).take(pa.array(go)), floors[go], some.column(1).take(pa.array(go))]
                    yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    packs = _blocks(asked.mapInArrow(visits, keyed_schema), dims, 512).select("pivot", *(F.col(c).alias(f"q_{c}") for c in ("ids", "floors", "vectors")))
    # Rings of one pivot go to several tasks, and its queries to each of them.
    packs = packs.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
    dealt = rings.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(SLOTS)).cast("int"))
    meetings = dealt.join(stored(packs, "queries"), ["pivot", "slot"]).select("pivot", "low", "high", "norm", "ids", "floors", "vectors", "q_ids", "q_floors", "q_vectors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # By packed queries: rows ``place in the pack, id, score``.
        best: dict[tuple[bytes, bytes], np.ndarray] = {}

        def given_out() -> Iterator[pa.RecordBatch]:
            for (ids, _), found in best.items():
                columns = np.frombuffer(ids, dtype=np.int64)[found[:, 0]], found[:, 1], found[:, 2]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])
            best.clear()

        for batch in batches:
            for i in range(len(batch)):
                pivot, low, high, norm, *packed = (c[i].as_py() for c in batch.columns)
                ids, _, ring = _unpack(*packed[:3], dims)
                asking, floors, own = _unpack(*packed[3:], dims)
                key = packed[3], packed[5]
                held = best.get(key, np.zeros((0, 3), np.int64))
                counts = np.bincount(held[:, 0], minlength=len(own))
                full = np.flatnonzero(counts == k)
                floors = floors.copy()
                floors[full] = np.maximum(floors[full], held[np.cumsum(counts)[full] - 1, 2])
                norms = (own.astype(float) ** 2).sum(axis=1)
                go = np.flatnonzero(_reachable(norms, _distances(own, centres[pivot : pivot + 1])[:, 0], low, high, norm, floors))
                if not len(go):
                    continue
                scores = _products(own[go], ring)
                scores[asking[go][:, None] == ids] = LOWEST
                least = np.maximum(floors[go], np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else LOWEST)
                at, of = np.nonzero((scores >= least[:, None]) & (scores > LOWEST))
                best[key] = _best(np.concatenate([held, np.stack([go[at], ids[of], scores[at, of]], axis=1)]), k)
                if len(best) > 256:
                    yield from given_out()
        yield from given_out()

    found = meetings.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
