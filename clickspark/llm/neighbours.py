"""Nearest neighbours by inner product, with shifted space-filling curves.

Vectors are projected to a few dimensions and put in the order of a Hilbert
curve, once for each of several shifts of the grid. Spark range-partitions the
curves by key; each query is compared with the vectors in the key windows
around its own, and the best of all curves are merged and reranked.

That finds close neighbours. How good the rest are is settled by the curve's
own blocks: each has a centre and a radius, and only a block that could hold
something better than a query's current last place is compared with it. So the
result is exact, and blocks are skipped as far as the data have structure.

Vectors that are null, zero or of another length than most, or that hold a null
or non-finite component, take no part. Equal scores go to the smaller id. With
fewer candidates than places, all of them are returned. Of rows with the same
id only the one with the largest vector counts, components compared in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickspark.llm.storage import stored

CURVES = 4
PROJECTED = 6
BITS = 8
#: Vectors in a key window; a query meets its own window and the two beside it.
WINDOW_ROWS = 256
#: Vectors in a block with one centre and radius.
BLOCK_ROWS = 2048
#: Queries that executors hold at a time. More are answered in turns.
QUERY_ROWS = 20_000
#: Below any score: the last place of a query that still has room.
LOWEST = -1e300
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates, by Skilling's transform."""
    x = cells.T.astype(np.int64).copy()
    top = 1 << bits - 1
    q = top
    while q > 1:
        for i in range(len(x)):
            swapped = np.where(x[i] & q, 0, (x[0] ^ x[i]) & q - 1)
            x[0] = np.where(x[i] & q, x[0] ^ q - 1, x[0] ^ swapped)
            if i:
                x[i] ^= swapped
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip = np.where(x[-1] & q, flip ^ q - 1, flip)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def matrix(column: pa.Array) -> np.ndarray:
    return column.values.to_numpy(zero_copy_only=False)[
        column.offsets[0].as_py():column.offsets[-1].as_py()].reshape(len(column), -1).astype(np.float64)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the rows that take part."""
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    good = vectors.where(F.col("vec_id").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    lengths = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head()
    return good.where(F.size("vector") == (lengths.n if lengths else 0)).groupBy("vec_id").agg(F.max("vector").alias("vector"))


def build_curves(vectors: DataFrame, curves: int = CURVES, seed: int = 5) -> DataFrame:
    """Every vector once per curve, in the order of the curve's keys: ``curve, key, vec_id, vector``."""
    def place(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            values = matrix(batch["vector"])
            rng = np.random.default_rng(seed)
            flat = values / np.linalg.norm(values, axis=1)[:, None] @ rng.standard_normal((values.shape[1], PROJECTED))
            for curve in range(curves):
                # Most values lie within -3 to 3; a shift moves the borders between cells.
                cells = np.clip((flat + 4 + rng.random(PROJECTED)) / 9 * (1 << BITS), 0, (1 << BITS) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), curve, np.int32)), pa.array(hilbert_keys(cells)), batch["vec_id"], batch["vector"]],
                    ["curve", "key", "vec_id", "vector"])

    placed = vectors.mapInArrow(place, "curve int, key long, vec_id long, vector array<double>")
    return stored(placed.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id"), "curves")


def best(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
         least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of some vectors for each query: query ids, vector ids, scores."""
    rough = queries @ values.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    last = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), LOWEST)
    last = last if least is None else np.maximum(last, least)
    # Products of a matrix differ in their last digits; equal vectors must not.
    row, column = np.nonzero(rough >= (last - 1e-9 * (1 + np.abs(last)))[:, None])
    scores = np.concatenate([np.zeros(0), *((queries[row[i:i + 50_000]] * values[column[i:i + 50_000]]).sum(axis=1)
                                            for i in range(0, len(row), 50_000))])
    return cut(query_ids[row], ids[column], scores, k)


def cut(query: np.ndarray, found: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` rows of each query, best first, smaller ids before larger ones."""
    by = np.lexsort((found, -scores, query))
    query, found, scores = query[by], found[by], scores[by]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], found[keep], scores[keep]


def _rows(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])


def _pieces(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def top_rows(found: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of all rows found for each query."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_windows(curves: DataFrame, every: int, k: int) -> DataFrame:
    """What each query finds in the key windows around it, on all curves. Queries are the ids divisible by ``every``."""
    def search(batches):
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def answer(middle: int) -> pa.RecordBatch:
            ids, values = held[middle]
            asked = ids % every == 0
            near = held[max(0, middle - 1):middle + 2]
            return _rows(best(np.concatenate([x for x, _ in near]), np.concatenate([y for _, y in near]), ids[asked], values[asked], k))

        for piece in _pieces(batches, WINDOW_ROWS):
            held.append((piece["vec_id"].to_numpy(), matrix(piece["vector"])))
            if len(held) > 1:
                yield answer(len(held) - 2)
                held = held[-2:]
        if held:
            yield answer(len(held) - 1)

    return top_rows(curves.select("vec_id", "vector").mapInArrow(search, FOUND), k)


def nearest(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest of all other vectors for each whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id, score``.
    """
    spark = vectors.sparkSession
    curves = build_curves(usable(vectors))
    near = stored(search_windows(curves, every, k), "near-vectors")
    last = near.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("last"))
    blocks = curves.where("curve = 0").select("vec_id", "vector")
    asked = blocks.where(F.col("vec_id") % every == 0).join(last, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "vector", "last")
    total = asked.count()
    found = near.select("query_id", "vec_id", "score")
    turns = -(-total // QUERY_ROWS)
    for turn in range(turns):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn).toArrow().combine_chunks()
        if not part.num_rows:
            continue
        ids = part["vec_id"].to_numpy()
        queries = matrix(part["vector"].combine_chunks())
        least = np.nan_to_num(part["last"].to_numpy().astype(np.float64), nan=LOWEST)
        shared = spark.sparkContext.broadcast((ids, queries, np.linalg.norm(queries, axis=1), least))

        def complete(batches, shared=shared):
            ids, queries, lengths, least = shared.value
            kept = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
            for piece in _pieces(batches, BLOCK_ROWS):
                values = matrix(piece["vector"])
                centre = values.mean(axis=0)
                radius = np.linalg.norm(values - centre, axis=1).max()
                open_ = np.flatnonzero(queries @ centre + lengths * radius >= least - 1e-9 * (1 + np.abs(least)))
                if len(open_):
                    new = best(piece["vec_id"].to_numpy(), values, ids[open_], queries[open_], k, least[open_])
                    kept = cut(*(np.concatenate(x) for x in zip(kept, new)), k)
            yield _rows(kept)

        found = found.unionAll(blocks.mapInArrow(complete, FOUND))
    return top_rows(found, k)
