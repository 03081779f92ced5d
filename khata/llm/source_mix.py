"""Interleave sources by target weights with Pfair scheduling.

Rows of a source form blocks. With weight w, block i of a source may start at
place floor(i / w) and is due by place ceil((i + 1) / w); always taking the
released block with the earliest deadline keeps every source within one block
of its share at every place. Weights are whole numbers, so the order repeats
after their sum: one cycle is scheduled, and every row finds its place from it
with built-in functions.
"""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from khata.llm.tables import numbered, partition_count

BLOCK_ROWS = 16
#: Places in a cycle, and the least number of places per source.
CYCLE, PLACES_PER_SOURCE = 10_000, 8


def cycle_order(shares: list[int]) -> list[int]:
    """Which source has each place of a cycle in which source s holds ``shares[s]`` places."""
    total = sum(shares)
    releases = {0: [(-(-total // n), s, 0) for s, n in enumerate(shares) if n]}
    ready: list[tuple[int, int, int]] = []
    order = []
    for at in range(total):
        for block in releases.pop(at, ()):
            heappush(ready, block)
        _, s, i = heappop(ready)
        order.append(s)
        if i + 1 < (n := shares[s]):
            release, due = (i + 1) * total // n, -(-(i + 2) * total // n)
            releases.setdefault(max(release, at + 1), []).append((due, s, i + 1))
    return order


def plan_cycles(blocks: list[int], shares: list[int]) -> list[tuple[int, int, list[int]]]:
    """Cycles that use up all blocks: (first place, repeats, share of each source in one cycle).

    While every source can fill its share, the cycle repeats. The source that
    runs short gives what it has left in one shorter cycle with the same weights;
    then the others go on with theirs, so there are at most two entries per source.
    """
    left, at, plan = list(blocks), 0, []
    while any(left):
        shares = [n if have else 0 for n, have in zip(shares, left)]
        repeats = min(have // n for n, have in zip(shares, left) if n)
        counts = shares
        if not repeats:
            have_least, of = min(((have, n) for n, have in zip(shares, left) if n), key=lambda x: x[0] / x[1])
            repeats, counts = 1, [min(have, max(1, round(n * have_least / of))) if n else 0 for n, have in zip(shares, left)]
        plan.append((at, repeats, counts))
        at += repeats * sum(counts)
        left = [have - repeats * n for have, n in zip(left, counts)]
    return plan


def tempered(counts: dict, power: float = 0.7) -> dict:
    """Target weights between the sources' natural shares (power 1) and equal shares (power 0)."""
    return {s: n**power for s, n in counts.items()}


def mix_sources(rows: DataFrame, weights: dict | None = None, source: str = "source", order: str = "doc_id",
                block_rows: int = BLOCK_ROWS, cycle: int = CYCLE) -> DataFrame:
    """``rows`` with ``mix_block`` and ``mix_position``: the order that meets the target weights.

    Every row stays. ``weights`` maps sources to positive weights; sources it
    leaves out take the smallest weight in it, and with no weights at all each
    source weighs its row count to the power 0.7. A null source is a source of
    its own. When a source runs out, the others share its places by their
    weights. Within a source, rows follow a hash of ``order``, so a block is no
    run of neighbours; a source's last block may be short. Columns named like a
    result column are replaced. Whole weights that sum up to ``cycle`` at most are
    kept exactly, others are rounded to places in a cycle of that length, or longer
    where there are many sources. Driver memory grows with sources, never with rows.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(source).count().collect()}
    names = sorted(counts, key=lambda s: (s is None, str(s)))
    if not names:
        return rows.withColumns({"mix_block": F.lit(0).cast("long"), "mix_position": F.lit(0).cast("long")})
    weights = weights or tempered(counts)
    least = min(weights.values())
    target = [weights.get(s, least) for s in names]
    total = sum(target)
    cycle = max(cycle, PLACES_PER_SOURCE * len(names))
    whole = total <= cycle and all(w == int(w) for w in target)
    shares = [int(w) if whole else max(1, round(cycle * w / total)) for w in target]
    blocks = [-(-counts[s] // block_rows) for s in names]

    # The rows that short last blocks lack: all before a phase, and each one within it.
    table, used, lacking = [], [0] * len(names), 0
    for first, repeats, per_cycle in plan_cycles(blocks, shares):
        places: list[list[int]] = [[] for _ in names]
        for at, s in enumerate(cycle_order(per_cycle)):
            places[s].append(at)
        length, phase, short = sum(per_cycle), [], []
        for s, n in enumerate(per_cycle):
            if n:
                phase.append((s, used[s], used[s] + repeats * n, first, length, n, places[s]))
                used[s] += repeats * n
                if used[s] == blocks[s] and counts[names[s]] % block_rows:
                    short.append((first + (repeats - 1) * length + places[s][-1], block_rows - counts[names[s]] % block_rows))
        table += [(*entry, lacking, short) for entry in phase]
        lacking += sum(n for _, n in short)
    spark = rows.sparkSession
    plan = spark.createDataFrame(
        table, "__s int, __from long, __to long, __first long, __cycle long, __n long, __places array<int>, "
               "__lacking long, __short array<struct<at: long, n: long>>")

    starts = accumulate((counts[s] for s in names), initial=0)
    known = spark.createDataFrame([(i, s, at) for (i, s), at in zip(enumerate(names), starts)], StructType([
        StructField("__s", IntegerType()), StructField("__source", rows.schema[source].dataType), StructField("__base", LongType())]))
    # One row per source.
    named = rows.join(F.broadcast(known), F.col(source).eqNullSafe(F.col("__source"))).drop("__source")
    ranked = numbered(named, [F.col("__s"), F.xxhash64(order), F.col(order)], "__row").withColumn(
        "__row", F.col("__row") - F.col("__base")).withColumn("__block", F.expr(f"__row div {block_rows}"))
    # The plan has at most two entries per source and phase, whatever the number of rows.
    timed = ranked.join(F.broadcast(plan), "__s").where("__block >= __from and __block < __to")
    step = F.col("__block") - F.col("__from")
    timed = timed.withColumn("__place", F.col("__first") + F.floor(step / F.col("__n")) * F.col("__cycle") + F.get(
        "__places", (step % F.col("__n")).cast("int")))
    earlier = F.expr("aggregate(filter(__short, b -> b.at < __place), __lacking, (rows, b) -> rows + b.n)")
    return timed.withColumns({
        "mix_block": F.col("__place").cast("long"),
        "mix_position": (F.col("__place") * block_rows + F.col("__row") % block_rows - earlier).cast("long"),
    }).drop(*[c for c in timed.columns if c.startswith("__")])


def in_mixed_order(docs: DataFrame, weights: dict | None = None, with_position: bool = False) -> DataFrame:
    """``docs`` sorted by their place in the mix over all partitions, with their own columns.

    Written files follow that order, so reading them in turn meets the target weights.
    ``with_position`` adds the place as ``mix_position``, for steps that move rows.
    """
    mixed = mix_sources(docs, weights).repartitionByRange(partition_count(docs.sparkSession), "mix_position")
    own = [c for c in docs.columns if c != "mix_position"] + ["mix_position"] if with_position else docs.columns
    return mixed.sortWithinPartitions("mix_position").select(own)
