"""Readers for landed tables.

Every landed table is one Parquet dataset per entity under a base folder
(``<base>/<name>.parquet``). Reading through here keeps the column pruning and
predicate pushdown of the Parquet scan: callers select and filter lazily.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_TABLES = (
    "vouchers",
    "ledgers",
    "ledger_groups",
    "stock_groups",
    "stock_items",
    "opening_bills",
    "postal_codes",
    "closing_stock",
    "raw_exports",
    "fetch_log",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``base``."""
    return spark.read.parquet(table_path(base, name))


def source_order(df: DataFrame) -> Column:
    """A row's place in the landed files: file path, then row (or block and id).

    Use it on a DataFrame read straight from files, in a projection, so that
    "first in table order" means the same rows on every run.
    """
    try:
        df.select(F.col("_metadata.row_index")).schema
        return F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    except Exception:
        return F.struct(
            F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id()
        )


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrived in fewer partitions than the cluster has cores.

    A landed file with a single row group is read by one task; the per-row
    typing that follows is CPU-heavy, so it pays to deal the rows round-robin
    over the cores first. A scan of many files already has enough partitions
    and is returned unchanged, so on a large cluster this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
