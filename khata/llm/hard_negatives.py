"""Mines hard negatives: rows of another label that score nearly as high as an anchor's positives.

Rows lie in buckets of similar length, the longest first, and each bucket holds
a sorted list per coordinate. A score that a row must reach sets the widest
angle it may have to the anchor, and that angle the range of values it may have
in each coordinate. The ranges of the anchor's largest coordinates are cut out
of the sorted lists; only rows in all of them get an exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from khata.llm.tables import saved

BLOCK = 8192
BUCKET = 1024
FOCUS = 3
#: Squared lengths up to this keep every inner product within a long.
MOST_LENGTH = 2.0**62
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


class LengthBucket:
    """Rows of similar length with one sorted list per coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths[0]
        directions = (vectors / np.maximum(lengths, 1)[:, None]).T
        self.order = np.argsort(directions, axis=1)
        self.values = np.take_along_axis(directions, self.order, axis=1)

    def candidates(self, direction: np.ndarray, cosine: float) -> np.ndarray:
        """Rows that may have at least this cosine to ``direction``."""
        if cosine <= 0:
            return np.arange(len(self.ids))
        angle, hits = np.arccos(min(cosine, 1)), np.zeros(len(self.ids), np.int8)
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        for f in focus:
            own = np.arccos(np.clip(direction[f], -1, 1))
            low, high = np.cos(min(own + angle, np.pi)) - 1e-9, np.cos(max(own - angle, 0)) + 1e-9
            start, end = np.searchsorted(self.values[f], [low, high])
            hits[self.order[f, start:end]] += 1
        return np.flatnonzero(hits == len(focus))


def length_buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[LengthBucket]:
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    return [LengthBucket(ids[rows], labels[rows], vectors[rows], lengths[rows])
            for rows in np.split(order, range(BUCKET, len(order), BUCKET))]


def best_in_ranges(buckets: list[LengthBucket], own: int, label: int, vector: np.ndarray, same_label: bool,
                   ranges: list[tuple[int, int] | tuple[float, float]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``ids, scores`` of the k best rows whose score lies in each range, by score, then id."""
    length = np.sqrt((vector.astype(np.float64) ** 2).sum())
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ranges)
    for bucket in buckets:
        needed = min(max(low, scores[-1]) if len(scores) == k else low for (low, _), (_, scores) in zip(ranges, best))
        reach = length * bucket.longest
        if needed > 0 and needed > reach * (1 + 1e-9):
            break
        rows = bucket.candidates(vector / max(length, 1), needed / reach - 1e-9 if needed > 0 else 0)
        rows = rows[((bucket.labels[rows] == label) == same_label) & (bucket.ids[rows] != own)]
        scores = (bucket.vectors[rows] @ vector).astype(np.int64)
        for i, (low, high) in enumerate(ranges):
            fit = (scores >= low) & (scores <= high)
            if fit.any():
                ids, values = np.r_[best[i][0], bucket.ids[rows[fit]]], np.r_[best[i][1], scores[fit]]
                order = np.lexsort((ids, -values))[:k]
                best[i] = ids[order], values[order]
    yield from best


def _search(index: DataFrame, anchors: DataFrame, blocks: int, parts: int, k: int, percent: tuple[int, int] | None = None) -> DataFrame:
    """The k best rows per anchor and block, each block of rows against each part of the anchors.

    With ``percent``, rows of other labels whose score lies in that range of each
    of the anchor's positives; without, rows of the anchor's label.
    """
    rows = index.select("*", F.pmod(F.hash("id"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    seekers = anchors.select("*", F.pmod(F.hash("anchor_id"), F.lit(parts)).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(rows: pd.DataFrame, seekers: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(seekers):
            vectors, aims = np.stack(rows["v"]), np.stack(seekers["aim"])
            if float(np.abs(vectors).max()) * float(np.abs(aims).max()) * vectors.shape[1] < 2.0**53:
                vectors, aims = vectors.astype(np.float64), aims.astype(np.float64)  # just as exact, and faster
            buckets = length_buckets(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors)
            for own, label, aim, positives in zip(seekers["anchor_id"], seekers["anchor_label"], aims, seekers["positives"]):
                scores = [int(p["score"]) for p in positives] if percent else []
                ranges = [(-(-s * percent[0] // 100), s * percent[1] // 100) for s in scores] or [(-np.inf, np.inf)]
                ids = [p["id"] for p in positives] if percent else [None]
                for positive, score, (found, values) in zip(ids, scores or [None], best_in_ranges(buckets, own, label, aim, not percent, ranges, k)):
                    out.append(pd.DataFrame({"anchor_id": own, "positive_id": positive, "positive_score": score, "id": found, "score": values}))
        return pd.concat(out) if out else pd.DataFrame({c: [] for c in ("anchor_id", "positive_id", "positive_score", "id", "score")})

    return rows.groupBy("block", "part").cogroup(seekers.groupBy("block", "part")).applyInPandas(search, FOUND)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of the vectors times ``scale``, rounded down to
    whole numbers. An anchor's positives are the ``positives`` other rows of its
    label with the highest scores. For each of them the ``negatives`` highest
    rows of other labels are returned whose score is ``low`` to ``high`` percent
    of the positive's. Ties go to the smaller id; fewer rows come back where
    fewer exist, and none for a positive with a negative score.

    Rows without id or label take no part, nor do vectors that are null, of
    another length than most, too long for whole-number scores, or that hold
    null or non-finite components. Of rows with one id, the one with the
    smallest label, then vector, counts. Other columns are ignored.
    """
    spark, value = vectors.sparkSession, F.col("v")
    sound = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("v"), is_anchor.alias("anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & value.isNotNull()
        & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    sound = sound.withColumn("v", F.transform(value, lambda x: F.floor(x * scale))).where(
        F.aggregate(value, F.lit(0.0), lambda total, x: total + x.cast("double") * x) < MOST_LENGTH)
    sound = sound.groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("row")).select("id", "row.*")
    sound = saved(sound, "labelled-vectors")
    usual = sound.groupBy(F.size("v").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).orderBy(
        F.desc("rows"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    sound = sound.where(F.size("v") == usual["n"])
    blocks, parts = -(-usual["rows"] // BLOCK), max(1, -(-usual["anchors"] // BLOCK))
    index = sound.drop("anchor")
    anchors = sound.where("anchor").select(F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("v").alias("aim"))

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = _search(index, anchors.withColumn("positives", F.lit(None)), blocks, parts, positives)
    found = found.withColumn("rank", F.row_number().over(best)).where((F.col("rank") <= positives) & (F.col("score") >= 0))
    found = saved(found.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")), "positives")

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    found = _search(index, anchors.join(found, "anchor_id"), blocks, parts, negatives, (low, high))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
