"""Helpers shared by the corpus jobs: written intermediate tables and row positions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from khata.session import working_dir


def saved(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a table in the shared working folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    Each call takes a new folder; the folder's owner clears it after the job.
    """
    path = f"{working_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Give every row its place (from 0) in the order of ``order``, with no single-task sort.

    Rows are range-partitioned and sorted; a row's place is its place inside its
    partition plus the sizes of the partitions before it. Ties may fall either way.
    The sorted rows are written once, so that both steps see the same partitions.
    """
    ranged = df.repartitionByRange(partition_count(df.sparkSession), *order).sortWithinPartitions(*order)
    placed = saved(ranged.withColumn("__place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("__place", 33).cast("int")
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    # One row per partition, whatever the number of rows.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    return (
        placed.withColumn("__part", part)
        .join(F.broadcast(starts), "__part")
        .withColumn(out, F.col("__start") + F.col("__place").bitwiseAND((1 << 33) - 1))
        .drop("__part", "__start", "__place")
    )


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")
