"""Table writers: tables kept by month, tables replaced as a whole, logs and CSV.

Large tables are Parquet datasets partitioned by ``month``. A merge reads and
writes only the months it touches, through Spark's partition overwrite; the files
of other months stay as they are. Small tables are replaced as a whole. Every
merge gives the same table when it is run again, so a job that died half-way is
mended by its next run. Paths must be on storage that every executor reaches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from khata.session import working_dir

#: False in the one row that stands for an otherwise empty month, so that its partition is overwritten too.
PRESENT = "row_present"


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where no such path exists; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_current(spark: SparkSession, path: str, empty: DataFrame | None = None,
                 span: tuple[date, date] | None = None) -> DataFrame | None:
    """The rows of a written table (``empty`` when there is none yet).

    With ``span``, only the months from the first to the last date are read; the
    table must then be one kept by month.
    """
    stored = read_if_written(spark, path)
    if stored is None:
        return empty
    if span:
        stored = stored.where(F.col("month").between(*[F.lit(d.replace(day=1)) for d in span]))
    return stored.where(PRESENT).drop("month", PRESENT) if PRESENT in stored.columns else stored


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder among the job's working files and read it back."""
    path = f"{working_dir(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a table as a whole; ``df`` may be made of the table's present rows."""
    staged(df).write.mode("overwrite").parquet(path)


def months_of(df: DataFrame) -> set[date | None]:
    """The months of the rows: one value a month, however many rows."""
    return {row["month"] for row in df.select("month").distinct().collect()}


def months_between(start: date, end: date) -> set[date]:
    """First days of the months from ``start`` to ``end``."""
    numbers = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return {date(n // 12, n % 12 + 1, 1) for n in numbers}


def merge_months(batch: DataFrame, path: str, keys: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame],
                 touched: Iterable[date] = (), months: Iterable[date | None] | None = None) -> None:
    """Merge ``batch`` into a table kept by month.

    Touched are the months of the batch, the months where the table holds one of
    ``keys`` (found by reading only the key column), and ``touched``.
    ``combine(stored, batch)`` gets the stored rows of those months and returns
    what they hold from now on. So a row whose date moves to another month leaves
    its old one. ``month`` is a date in both, null for rows without a date.
    Name the ``months`` of a batch that is dear to work out, as it is else read
    once more to find them; further months do no harm.
    """
    months = set(months_of(batch) if months is None else months) | set(touched)
    stored = read_if_written(batch.sparkSession, path)
    if stored is not None:
        months |= months_of(stored.where(PRESENT).select("month", *keys.columns).join(keys, keys.columns, "left_semi"))
        inside = F.col("month").isin([m for m in months if m]) | F.lit(None in months) & F.col("month").isNull()
        batch = combine(stored.where(inside).where(PRESENT).drop(PRESENT), batch)
    _write_months(batch, path, months)


def replace_months(rows: DataFrame, path: str, months: Iterable[date | None]) -> None:
    """Replace all rows of a table kept by month.

    ``rows`` lie together by month already, as those read from another such table
    do, so they are written where they are. ``months`` are all that they may have.
    """
    stored = read_if_written(rows.sparkSession, path)
    _write_months(rows, path, set(months) | (months_of(stored) if stored is not None else set()), together=True)


def _write_months(rows: DataFrame, path: str, months: set[date | None], together: bool = False) -> None:
    if months:
        marks = rows.sparkSession.createDataFrame([(m, False) for m in months], f"month date, {PRESENT} boolean").coalesce(1)
        rows = rows.withColumn(PRESENT, F.lit(True)).unionByName(marks, allowMissingColumns=True)
        overwrite_partitions(rows if together else rows.hint("rebalance", F.col("month")), path, ["month"])


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a log-style table (run logs)."""
    df.write.mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header line, keeping the frame's sort order across part files."""
    df.write.mode("overwrite").option("header", True).csv(path)
