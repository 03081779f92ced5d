"""Small DataFrame helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*aggregates: DataFrame) -> DataFrame:
    """The columns of several one-row aggregates side by side, as one row.

    The rows are stacked (each fills only its own columns) and folded by one
    more aggregate, so no join is needed to put them together.
    """
    stacked = aggregates[0]
    for a in aggregates[1:]:
        stacked = stacked.unionByName(a, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for a in aggregates for c in a.columns])
