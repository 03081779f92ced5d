"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from khata.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def made_up_rows():
    make = np.random.default_rng(11)
    vectors = (make.standard_normal((6, 12))[make.integers(0, 6, 700)] + make.standard_normal((700, 12)) * 0.4) * make.uniform(0.1, 3, (700, 1))
    vectors[50:80] = vectors[3]  # ties
    vectors[90] = 0
    return [(i, [float(np.float32(x)) for x in v], int(label), "clash") for i, (v, label) in enumerate(zip(vectors, make.integers(0, 3, 700)))]


def expected(rows):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    out = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            out += [(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block, bucket", [(8192, 1024), (150, 40)])
def test_negatives_match_brute_force(spark, monkeypatch, block, bucket):
    monkeypatch.setattr(mining, "BLOCK", block)
    monkeypatch.setattr(mining, "BUCKET", bucket)
    rows = made_up_rows()
    odd = [(1000, None, 1, ""), (1010, rows[0][1], None, ""), (1020, [1.0, None] + [0.0] * 10, 1, ""), (1030, [float("nan")] * 12, 1, ""),
           (1040, [float("inf")] * 12, 1, ""), (1050, [1.0], 1, ""), (1060, [3e38] * 12, 1, ""), (None, rows[0][1], 1, ""), rows[0], rows[20]]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    found = sorted(tuple(r) for r in mining.hard_negatives(df, F.col("vec_id") % 10 == 0).collect())
    assert found == expected(rows)


def test_large_components_keep_exact_scores(spark):
    rows = [(0, [2.0**22, 1.0], 0, ""), (1, [2.0**22, 1.0], 0, ""), (2, [2.0**21 + 1, 3.0], 1, ""), (3, [2.0**21, 3.0], 1, "")]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r.negative_id, r.negative_score) for r in found] == [(2, 2**30 * (2**29 + 256) + 3 * 2**16), (3, 2**59 + 3 * 2**16)]


def test_fewer_rows_and_none(spark):
    rows = [(0, [1.0, 0.0], 0, ""), (1, [-1.0, 0.0], 0, ""), (2, [0.9, 0.0], 1, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert mining.hard_negatives(df, F.lit(True)).count() == 0
    assert mining.hard_negatives(df.limit(0), F.lit(True)).count() == 0
