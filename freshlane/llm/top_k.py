"""Exact top-k search over vectors by inner product.

Queries are dealt to blocks and candidates to shards, both bounded in bytes. Every task
multiplies a block with a shard tile by tile, keeps the best k of each tile and folds them
into one list a query. The lists of all shards are then merged in a tree: first within
groups of shards, then across them.

Components are scaled and rounded down to integers, so scores are exact and ties
are real; they go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Queries and candidates of one matrix product.
QUERY_TILE, CANDIDATE_TILE = 1024, 8192
# Below every score but safe to negate: a vector is not its own neighbour.
NOBODY = -(2**63 - 1)
# Components of a shard or block, eight bytes each.
SHARD_NUMBERS = 4 << 20
GROUPS = 16


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: float) -> DataFrame:
    """Ids and integer vectors; those that are null, empty or hold a null or non-finite component are left out."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col(id_column).isNotNull() & finite & (F.size(vector) > 0)).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x * scale).cast("double")).alias("vector"),
    )


def best_of_tile(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row and their ids; columns are in order of id, so ties go to the left."""
    if scores.shape[1] > k:
        limit = np.partition(scores, -k, axis=1)[:, -k, None]
        above, equal = scores > limit, scores == limit
        chosen = above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(1, keepdims=True))
        columns = np.nonzero(chosen)[1].reshape(len(scores), k)
        return np.take_along_axis(scores, columns, 1), ids[columns]
    return scores, np.broadcast_to(ids, scores.shape)


def fold(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """One top list of each row from two."""
    scores, ids = (np.concatenate(pair, axis=1) for pair in zip(left, right))
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows as exact integers: in doubles where they are exact, else in 64-bit integers."""
    bound = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    return (left @ right.T).astype(np.int64) if bound < 2**53 else left.astype(np.int64) @ right.astype(np.int64).T


def search_shard(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best k candidates of a shard for every query of a block."""

    def matrix(rows: pa.Table, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        part = rows.slice(low, high - low).combine_chunks()
        return part.column("vec_id").to_numpy(), part.column("vector").combine_chunks().flatten().to_numpy().reshape(part.num_rows, -1)

    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        parts = []
        for low in range(0, queries.num_rows if candidates.num_rows else 0, QUERY_TILE):
            own, asked = matrix(queries, low, low + QUERY_TILE)
            top = None
            for start in range(0, candidates.num_rows, CANDIDATE_TILE):
                ids, vectors = matrix(candidates, start, start + CANDIDATE_TILE)
                scores = products(asked, vectors)
                scores[own[:, None] == ids] = NOBODY
                found = best_of_tile(scores, ids, k)
                top = fold(top, found, k) if top else found
            scores, found = top
            real = scores != NOBODY
            query = np.nonzero(real)[0]
            keys = queries.column("key").slice(low, QUERY_TILE).to_numpy()
            parts.append(pa.table({"query_id": own[query], "key": keys[query], "vec_id": found[real], "score": scores[real]}))
        if not parts:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "key", "vec_id", "score", "shard")})
        lists = pa.concat_tables(parts)
        shard = candidates.column("shard")[0].as_py()
        return lists.append_column("shard", pa.array(np.full(lists.num_rows, shard, np.int64)))

    return run


def top_k(
    vectors: DataFrame, is_query: str, k: int = 20, scale: float = 64.0,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The k best other vectors of every query: query_id, rank from 1, vec_id, score.

    ``is_query`` is a condition on ``vec_id``. Vectors are compared with those of their own
    length. A repeated id is one query, with a list of its own, for each distinct vector,
    and never finds itself.
    """
    vectors = whole_vectors(vectors, id_column, vector_column, scale).withColumn("length", F.size("vector"))

    def parts(count: Column) -> Column:
        return F.ceil(count * F.col("length") / SHARD_NUMBERS)

    # One short row for each length that occurs.
    sizes = vectors.groupBy("length").agg(
        parts(F.count("*")).alias("shards"), parts(F.count_if(F.expr(is_query))).alias("blocks")
    ).where("blocks > 0")
    placed = vectors.join(F.broadcast(sizes), "length")
    candidates = placed.withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    )
    queries = placed.where(is_query).distinct().withColumns(
        {"key": F.xxhash64("vector"), "block": F.pmod(F.xxhash64("vec_id"), "blocks")}
    ).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    tile = ["length", "shard", "block"]
    # Columns of their own, since both sides come from one table.
    asked = queries.select(*(F.col(name).alias(name) for name in (*tile, "vec_id", "key", "vector")))
    lists = (
        candidates.select(*tile, "vec_id", "vector").groupBy(*tile)
        .cogroup(asked.groupBy(*tile))
        .applyInArrow(search_shard(k), "query_id long, key long, vec_id long, score long, shard long")
    ).withColumn("branch", F.col("shard") % GROUPS)
    order = F.desc("score"), F.asc("vec_id")
    within = Window.partitionBy("query_id", "key", "branch").orderBy(*order)
    across = Window.partitionBy("query_id", "key").orderBy(*order)
    merged = lists.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= k)
    return (
        merged.withColumn("rank", F.row_number().over(across)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
