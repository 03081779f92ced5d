"""Approximate nearest neighbours from stable projections and kd-trees.

Distances in a random Gaussian projection follow the true distances by a
chi-square law. Each block of vectors holds a kd-tree over its projections;
a query verifies true scores leaf by leaf in the order of projected distance,
and stops once the law makes a nearer vector in the rest unlikely enough.
"""

from __future__ import annotations

from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from khata.llm.tables import saved

DIMS = 12
CONFIDENCE = 0.95
BLOCK = 8192
LEAF = 256


def chi_square_bound(dims: int, confidence: float) -> float:
    """Value that a chi-square variable of ``dims`` (even) degrees stays under with this probability."""

    def below(x: float) -> float:
        term = total = 1.0
        for i in range(1, dims // 2):
            term *= x / 2 / i
            total += term
        return 1 - exp(-x / 2) * total

    low, high = 0.0, 1.0
    while below(high) < confidence:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < confidence else (low, middle)
    return high


def kd_leaves(points: np.ndarray, size: int = LEAF) -> list[np.ndarray]:
    """Row numbers per leaf: the widest dimension is halved at its median until a leaf holds ``size`` rows."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 dims: int = DIMS, confidence: float = CONFIDENCE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query id, id, inner product`` of each query's k best rows in one block, its own id left out."""
    # With one more coordinate all rows lie on a sphere, and there the largest
    # inner product is the smallest distance.
    norms = (vectors**2).sum(axis=1)
    radius = np.sqrt(norms.max())
    lengths = np.sqrt((queries**2).sum(axis=1))
    shape = (vectors.shape[1] + 1, dims)
    plane = np.random.default_rng(7).standard_normal(shape)
    flat = vectors @ plane[:-1] + np.sqrt(np.maximum(radius**2 - norms, 0))[:, None] * plane[-1]
    aims = (queries * (radius / lengths)[:, None]) @ plane[:-1]
    leaves = [np.sort(rows) for rows in kd_leaves(flat)]
    low = np.array([flat[rows].min(axis=0) for rows in leaves])
    high = np.array([flat[rows].max(axis=0) for rows in leaves])
    held = [(ids[rows], np.ascontiguousarray(vectors[rows])) for rows in leaves]
    bound = chi_square_bound(dims, confidence)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for own, query, length, aim in zip(query_ids, queries, lengths, aims):
        gaps = (np.maximum(np.maximum(low - aim, aim - high), 0) ** 2).sum(axis=1)
        best_ids, best = np.empty(0, ids.dtype), np.empty(0)
        for leaf in np.argsort(gaps):
            if len(best) >= k and gaps[leaf] > bound * 2 * radius * max(radius - best.min() / length, 0):
                break
            names, rows = held[leaf]
            # Summed row by row in one order, so equal vectors get equal scores.
            scores = (rows * query).sum(axis=1)
            keep = names != own
            if len(best) >= k:
                keep &= scores >= best.min()
            if keep.any():
                best_ids, best = np.r_[best_ids, names[keep]], np.r_[best, scores[keep]]
                order = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[order], best[order]
        found.append((best_ids, best))
    sizes = [len(b) for _, b in found]
    return np.repeat(query_ids, sizes), np.concatenate([i for i, _ in found]), np.concatenate([s for _, s in found])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding", block: int = BLOCK) -> DataFrame:
    """``query_id, rank, <id>, score``: each query row's k rows of largest inner product, its own left out.

    Ranks start at 1; ties go to the smaller id. Every row is indexed. Rows with
    a null id, and vectors that are null, zero, of another length than most, or
    that hold null or non-finite components, take no part. With at most k other
    rows, all are returned. ``is_query`` picks the queries, which visit every
    block; a true neighbour is missed with probability under 1 - CONFIDENCE.
    """
    value = F.col(vector_col)
    sound = vectors.select(F.col(id_col).cast("long").alias("id"), value.alias("v"), is_query.alias("q")).where(
        F.col("id").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("v", lambda x: x != 0))
    usual = sound.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    sound = saved(sound.where(F.size("v") == usual["n"]), "vectors")
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    same = Window.partitionBy("v").orderBy("id")
    index = sound.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    queries = sound.where("q")
    blocks = max(1, -(-usual["count"] // block))
    parts = max(1, -(-queries.count() // block))
    index = index.select("id", "v", F.pmod(F.hash("id"), F.lit(blocks)).alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    queries = queries.select("id", "v", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                             F.pmod(F.hash("id"), F.lit(parts)).alias("part"))
    result = T.StructType().add("query_id", "long").add(id_col, "long").add("score", "double")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = ([], [], [])
        if len(left) and len(right):
            columns = search_block(left["id"].to_numpy(), _matrix(left["v"]), right["id"].to_numpy(), _matrix(right["v"]), k)
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=result.names)

    found = index.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInArrow(search, result)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", id_col, "score")
