"""Exact search for the vectors with the highest inner products.

Queries are cut into blocks and all vectors into shards. One task multiplies a
block with a shard (a tile), keeps each query's best of that shard, and the
short lists of all shards are merged as a tree. A tile has a fixed size, so
memory does not grow with the table; only the number of tiles does.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a query block and of a shard.
BLOCK_ROWS = 4096
SHARD_ROWS = 8192
#: Queries multiplied at a time inside a tile.
PRODUCT_ROWS = 256
#: Lists merged into one at each level of the tree.
FAN_IN = 16
#: Whole numbers up to this size are exact in double precision.
EXACT = 2**53
LARGEST = 2**63 - 1


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    x = vector.cast("array<double>")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.coalesce(F.forall(x, finite), F.lit(False))


def _matrix(table: pa.Table, scale: int) -> np.ndarray:
    """Rows of whole numbers ``floor(scale * x)``; Python integers where doubles would overflow."""
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    with np.errstate(over="ignore"):
        scaled = np.floor(scale * flat)
    if not np.isfinite(scaled).all():
        scaled = np.array([math.floor(scale * Fraction(x)) for x in flat], object)
    return scaled.reshape(table.num_rows, -1) if len(flat) else np.zeros((table.num_rows, 0))


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products without rounding, in doubles where these hold them exactly, and cut to 64 bits."""
    largest = lambda m: abs(m).max() if m.size else 0
    if largest(queries) * largest(vectors) * queries.shape[1] < EXACT:
        return queries.astype(np.float64) @ vectors.astype(np.float64).T
    whole = lambda m: np.array([int(x) for x in m.ravel()], object).reshape(m.shape)
    return np.clip(whole(queries) @ whole(vectors).T, -LARGEST, LARGEST)


def best_of_tile(queries: pa.Table, vectors: pa.Table, k: int, scale: int) -> pa.Table:
    """Each query's ``k`` best of one shard as rows (query, id, score); of equal scores the smaller id wins."""
    vectors = vectors.sort_by("id")  # so that ties are in order
    ids, asking = vectors.column("id").to_numpy(), queries.column("id").to_numpy()
    right, left = _matrix(vectors, scale), _matrix(queries, scale)
    found: list[tuple[np.ndarray, ...]] = []
    for at in range(0, len(asking), PRODUCT_ROWS):
        names = asking[at : at + PRODUCT_ROWS]
        scores = _products(left[at : at + PRODUCT_ROWS], right)
        own = names[:, None] == ids[None, :]
        scores[own] = -math.inf
        least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else np.full((len(names), 1), -math.inf)
        above, level = scores > least, scores == least
        keep = (above | (level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)))) & ~own
        row, column = np.nonzero(keep)
        found.append((names[row], ids[column], scores[row, column].astype(np.int64)))
    columns = [np.concatenate(parts) for parts in zip(*found, strict=True)]
    return pa.table({"query": columns[0], "id": columns[1], "score": columns[2]})


def top_k(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    scale: int = 64,
    block_rows: int = BLOCK_ROWS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """For every row where ``is_query`` holds, its ``k`` best among all rows but those of its own id.

    The score is the inner product of the components ``floor(scale * x)``,
    exact whole numbers (cut to 64 bits). Returns ``query_id``, ``rank`` from 1,
    ``id_col`` and ``score``; of equal scores the smaller id comes first; a query
    has fewer rows if there are fewer vectors. Vectors that are null or hold a
    null or non-finite component take no part; vectors of different lengths are
    never compared. Ids are whole numbers; a repeated row is listed as often as it
    occurs, but asks once. Of rows that share an id, the smallest vector asks.
    """
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-asking // block_rows))
    part = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    width = F.size("vector").alias("width")
    asking_rows = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    left = asking_rows.select("id", "vector", width, part(blocks, 1).alias("block"), every(shards).alias("shard"))
    right = rows.select("id", "vector", width, part(shards, 2).alias("shard"), every(blocks).alias("block"))

    def tile(queries: pa.Table, others: pa.Table) -> pa.Table:
        if not queries.num_rows or not others.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64()), "shard": pa.array([], pa.int32())})
        best = best_of_tile(queries, others, k, scale)
        shard = others.column("shard")[0].as_py()
        return best.append_column("shard", pa.array(np.full(best.num_rows, shard, np.int32)))

    key = ["width", "block", "shard"]
    tiles = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(tile, "query bigint, id bigint, score bigint, shard int")

    # A list holds the best first: by falling score, then id.
    merged = lambda lists: F.slice(F.array_sort(lists), 1, k)
    lists = tiles.groupBy("query", "shard").agg(merged(F.collect_list(F.struct((-F.col("score")).alias("behind"), "id"))).alias("best"))
    while shards > 1:
        lists = lists.groupBy("query", F.floor(F.col("shard") / FAN_IN).alias("shard")).agg(merged(F.flatten(F.collect_list("best"))).alias("best"))
        shards = -(-shards // FAN_IN)
    ranked = lists.select("query", F.posexplode("best").alias("place", "hit"))
    return ranked.select(
        F.col("query").alias("query_id"), (F.col("place") + 1).alias("rank"), F.col("hit.id").alias(id_col), (-F.col("hit.behind")).alias("score")
    )
