"""Shards along a Hilbert curve over several metadata columns.

Each column is cut into quantiles, the curve visits the resulting cells so that
neighbours on it are neighbours in every column, and runs of equal row count
become shards. A shard then spans a small range of every column at once, so a
filter on any of them skips most shard files. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from khata.llm.tables import numbered, saved
from khata.operators.running import running_totals

BITS = 5


def curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """Tables of the Hilbert curve as a state machine: digit and next state by ``state * 2^dims + corner``.

    A state is an entry corner and a direction of the sub-cube; the curve runs
    through each sub-cube's corners in Gray-code order, turned to that state.
    """
    size, mask = 1 << dims, (1 << dims) - 1

    def turn(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & mask

    def trailing_ones(x: int) -> int:
        return (~x & (x + 1)).bit_length() - 1

    rank = {i ^ (i >> 1): i for i in range(size)}
    entry = [0 if i == 0 else (lambda j: j ^ (j >> 1))(2 * ((i - 1) // 2)) for i in range(size)]
    along = [0 if i == 0 else trailing_ones(i - 1 if i % 2 == 0 else i) % dims for i in range(size)]
    states, digits, following = {(0, 0): 0}, [], []
    for corner, way in (queue := [(0, 0)]):
        for x in range(size):
            i = rank[turn(x ^ corner, -(way + 1))]
            nxt = (corner ^ turn(entry[i], way + 1), (way + along[i] + 1) % dims)
            if nxt not in states:
                states[nxt] = len(states)
                queue.append(nxt)
            digits.append(i)
            following.append(states[nxt])
    return digits, following


def curve_index(cells: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of the cell with these coordinates, each below ``2^bits``."""
    dims = len(cells)
    digits, following = (F.array(*map(F.lit, t)) for t in curve_steps(dims))
    corners = F.array(*[
        sum((F.shiftright(c, b).bitwiseAND(1) * (1 << j) for j, c in enumerate(cells)), F.lit(0))
        for b in reversed(range(bits))])
    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).alias("state"))

    def step(at: Column, corner: Column) -> Column:
        entry = at["state"] * (1 << dims) + corner
        return F.struct((at["place"] * (1 << dims) + F.get(digits, entry)).alias("place"),
                        F.get(following, entry).alias("state"))

    return F.aggregate(corners, start, step)["place"]


def _cuts(rows: DataFrame, name: str, parts: int) -> list:
    """Values that cut a column into ``parts`` parts of about equal row count; text counts by its whole value."""
    if isinstance(rows.schema[name].dataType, T.NumericType):
        steps = [i / parts for i in range(1, parts)]
        return rows.select(F.percentile_approx(F.col(name).cast("double"), steps, 2000)).first()[0] or []
    # One row per different value, however often it occurs; at most parts - 1 values come back.
    value = F.col(name).cast("string").alias("value")
    values = saved(rows.select(F.lit(0).alias("all"), value).where("value IS NOT NULL").groupBy("all", "value").count(), "values")
    total = values.agg(F.sum("count")).first()[0] or 0
    ranked = running_totals(values, "all", [F.col("value")], "count")
    found = ranked.agg(*[F.min(F.when(F.col("total_to_date") * parts >= i * total, F.col("value"))) for i in range(1, parts)]).first()
    return [cut for cut in found if cut is not None]


def curve_shards(rows: DataFrame, columns: list[str], shards: int, ties: str = "doc_id", bits: int = BITS) -> DataFrame:
    """``rows`` with ``curve_cell``, ``shard`` (from 0) and ``slot`` (from 0 in each shard).

    Shard sizes differ by at most one row. Nulls fall into a column's first
    cell; rows of one cell are ordered by ``ties``. Input columns named like a
    result column are replaced. An empty table gives an empty result.
    """
    names = [f"__c{i}" for i in range(len(columns))]
    cuts = [_cuts(rows, c, 1 << bits) for c in columns]
    # One projection after the other, so that each cell is worked out once per row.
    cells = rows.withColumns({
        n: sum((F.coalesce(F.col(c) > cut, F.lit(False)).cast("int") for cut in own), F.lit(0)) for n, c, own in zip(names, columns, cuts)})
    curved = cells.withColumn("curve_cell", curve_index([F.col(n) for n in names], bits)).drop(*names)
    placed = numbered(curved, [F.col("curve_cell"), F.col(ties)], "__at")
    total = placed.count()
    shard = F.expr(f"(__at * {shards}) div {max(total, 1)}")
    # The first place of shard s is the smallest whole number not under s * total / shards.
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("__at") - first).drop("__at")


def write_shards(rows: DataFrame, path: str) -> None:
    """One folder per shard, rows in curve order, so file statistics prune on every curve column.

    Rows of ``curve_shards`` lie in runs of that order already and are not moved again;
    a large shard is written by several tasks.
    """
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
