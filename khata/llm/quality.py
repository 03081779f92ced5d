"""Quality classifier: naive Bayes log-count ratios under a linear support vector machine.

A text's features are the byte n-grams it holds, each once, scaled by the log
ratio of their counts in good and bad texts. A hinge-loss model is fitted on them
by dual coordinate descent. Counts cover all labelled rows; the descent, which is
sequential, takes a sample of bounded size.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khata.llm.tables import saved

GRAM_BYTES = 4
BUCKET_BITS = 18
FIT_ROWS = 10_000
KEEP_SCORE = 0.3


#: Texts in which over this share of neighbouring words are equal hold a gram of their own, one per step.
REPEAT_SHARES = (0.02, 0.05, 0.1, 0.2, 0.4, 0.7)
_last_seen = np.zeros(1 << BUCKET_BITS, np.int32)


def grams(text: bytes) -> np.ndarray:
    """Buckets of the n-grams that a text holds, each bucket once.

    These are its byte 4-grams, case kept, and word pairs of one word twice,
    which count by their share of all pairs. Texts under 4 bytes hold none.
    """
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) < GRAM_BYTES:
        return np.empty(0, np.int64)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    buckets = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    words = text.split()
    share = sum(map(eq, words, words[1:])) / max(len(words) - 1, 1)
    buckets = np.r_[buckets, np.arange(bisect_left(REPEAT_SHARES, share), dtype=np.uint32)].astype(np.int64)
    places = np.arange(len(buckets), dtype=np.int32)
    _last_seen[buckets] = places
    return buckets[_last_seen[buckets] == places]


def log_ratios(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Log of the smoothed share of each gram among good texts over its share among bad texts."""
    p, q = good + 1.0, bad + 1.0
    return np.log((p / p.sum()) / (q / q.sum()))


def descend(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of the L2-regularised hinge-loss model by dual coordinate descent; the last one is the bias.

    Each text's scaled grams have length 1.
    """
    weights = np.zeros(len(ratios) + 1)
    values = [ratios[r] / max(np.linalg.norm(ratios[r]), 1e-9) for r in rows]
    signs = np.where(labels > 0, 1.0, -1.0)
    duals = np.zeros(len(rows))
    order = np.random.default_rng(11)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            x, y = values[i], signs[i]
            slope = y * (x @ weights[rows[i]] + weights[-1]) - 1
            new = min(max(duals[i] - slope / (1 + (len(x) > 0)), 0), cost)
            if new != duals[i]:
                weights[rows[i]] += (new - duals[i]) * y * x
                weights[-1] += (new - duals[i]) * y
                duals[i] = new
    return weights


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        fit_rows: int = FIT_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """``ratios, weights`` learnt from rows with label 1 (good) or 0 (bad); other labels are ignored.

    All rows count for the ratios. The descent sees about ``fit_rows`` rows at
    most, picked by a hash of the id. With no rows of a class, all scores are equal.
    """
    rows = saved(labelled.where(F.col(label_col).isin(0, 1)).select(
        F.xxhash64(id_col).alias("at"), F.encode(F.coalesce(text_col, F.lit("")), "utf-8").alias("text"),
        F.col(label_col).cast("int").alias("good")), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for text, good in zip(batch.column(1), batch.column(2)):
                sums[good.as_py(), grams(text.as_py())] += 1
        there = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (there, *sums[:, there])], ["gram", "bad", "good"])

    # One row per bucket at most reaches the driver.
    counts = rows.mapInArrow(count, "gram long, bad long, good long").groupBy("gram").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    sums = np.zeros((2, 1 << BUCKET_BITS))
    sums[:, counts["gram"].to_numpy()] = counts["bad"].to_numpy(), counts["good"].to_numpy()
    ratios = log_ratios(sums[1], sums[0])

    total = rows.count()
    sample = rows.where(F.pmod("at", F.lit(1 << 20)) < int((1 << 20) * min(1, fit_rows / max(total, 1))))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [(at.as_py(), good.as_py(), grams(text.as_py()).astype(np.int32))
               for batch in batches for at, text, good in zip(*batch.columns)]
        own.sort(key=lambda r: r[:2])
        weights = descend([r[2] for r in own], np.array([r[1] for r in own]), ratios) if own else np.zeros(len(ratios) + 1)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    learnt = sample.repartition(1).mapInArrow(learn, "weights binary").first()
    return ratios, np.frombuffer(learnt["weights"]) if learnt else np.zeros(len(ratios) + 1)


def score_texts(texts: pa.Array, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How likely each text is good, from 0 to 1. Null and very short texts score by the bias alone."""
    ratios, weights = model
    margins = []
    for text in texts.cast(pa.binary()):
        own = grams(text.as_py() or b"")
        scaled = ratios[own]
        margins.append(weights[-1] + scaled @ weights[own] / max(np.linalg.norm(scaled), 1e-9))
    return 1 / (1 + np.exp(-3 * np.array(margins, float)))


def scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id>, score`` per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score_texts(batch.column(1), model))], [id_col, "score"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, f"{id_col} long, score double")


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> tuple[np.ndarray, np.ndarray]:
    """Fit on the labelled documents that are not held out."""
    texts = docs.where(~held_out(id_col)).select(id_col, text_col)
    marks = labels.where(~held_out(id_col) & F.col(label_col).isNotNull()).select(id_col, label_col)
    # Labels grow with the corpus, so the plan never counts on broadcasting them.
    return fit(texts.join(marks.hint("merge"), id_col), id_col, text_col, label_col)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per document; predicted is 1 from a score of 0.3 on."""
    return scores(docs, train(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score 0.3 or more, with all their columns."""
    model, at = train(docs, labels, text_col=text_col), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch.column(at), model) >= KEEP_SCORE))

    return docs.mapInArrow(run, docs.schema)
