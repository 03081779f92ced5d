"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from khata.sources.sinks import staged


def running_totals(rows: DataFrame, group: str, order: list[Column], amount: str) -> DataFrame:
    """``rows`` with ``line_no`` (from 1) and ``total_to_date`` of ``amount``, counted in ``order`` within each group.

    ``order`` must leave no ties. A group may hold most of the rows: they are
    dealt into sorted ranges of about equal size, each range is summed by
    itself, and it starts from the totals of the group's earlier ranges.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = staged(rows.repartitionByRange(ranges, F.col(group), *order).withColumn("range", F.spark_partition_id()))
    sums = dealt.groupBy("range", group).agg(F.sum(amount).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("range", group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
                         F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"))
    within = Window.partitionBy("range", group).orderBy(*order)
    so_far = F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return dealt.join(starts, ["range", group]).select(
        *rows.columns, (F.col("_rows_before") + F.row_number().over(within)).alias("line_no"),
        (F.col("_sum_before") + so_far).alias("total_to_date"))
