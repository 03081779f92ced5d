"""Bank reconciliation: what the books say, what the bank has not cleared yet, and what it should show."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from khata.functions import MONEY


def uncleared_instruments(instruments: DataFrame, as_of: date) -> DataFrame:
    """Instruments of vouchers dated up to ``as_of`` that the bank had not cleared by then."""
    day = F.lit(as_of)
    return instruments.where((F.col("date") <= day) & (F.col("bank_date").isNull() | (F.col("bank_date") > day)))


def bank_reconciliation(instruments: DataFrame, entries: DataFrame, openings: DataFrame, first: date, last: date) -> DataFrame:
    """Book balance, uncleared money and expected bank balance per month-end and bank ledger.

    Ledgers are those with any instrument. An instrument is an event when its
    voucher is booked and another when the bank clears it; entries are events too.
    Running totals of the monthly sums give every month-end, so no instrument is
    looked at once per month. Positive means money in the bank.
    """
    start, booked = F.last_day(F.lit(first)), F.last_day("date")
    booked = F.greatest(booked, start)
    cleared = F.when(F.col("bank_date").isNotNull(), F.greatest(F.last_day("bank_date"), booked))
    sums = {"booked": "amount", "uncleared": "n", "uncleared_in": "money_in", "uncleared_out": "money_out"}
    sized = instruments.select(
        F.lower("ledger").alias("ledger"), booked.alias("entered"), cleared.alias("cleared"), F.lit(1).alias("n"),
        F.greatest(-F.col("amount"), F.lit(0)).alias("money_in"), F.greatest(F.col("amount"), F.lit(0)).alias("money_out"))
    counted = ("n", "money_in", "money_out")
    entered = sized.select("ledger", F.col("entered").alias("as_of"), *counted)
    cleared = sized.where("cleared IS NOT NULL").select("ledger", F.col("cleared").alias("as_of"), *[(-F.col(c)).alias(c) for c in counted])
    ledgers = sized.select("ledger").distinct()
    moves = entries.select(F.col("ledger_lower").alias("ledger"), booked.alias("as_of"), "amount")
    moves = moves.groupBy("ledger", "as_of").agg(F.sum("amount").alias("amount")).join(ledgers, "ledger", "left_semi")
    month_ends = ledgers.select("ledger", F.explode(F.transform(F.sequence(
        F.trunc(F.lit(first), "month"), F.lit(last), F.expr("interval 1 month")), F.last_day)).alias("as_of"))
    events = month_ends.unionByName(entered, True).unionByName(cleared, True).unionByName(moves, True)
    # Short: one row per ledger and month.
    months = events.where(F.col("as_of") <= F.lit(last)).groupBy("ledger", "as_of").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in sums.items()])
    so_far = Window.partitionBy("ledger").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = months.select("ledger", "as_of", *[F.sum(name).over(so_far).alias(name) for name in sums])
    book = -(F.coalesce("opening", F.lit(0)) + F.col("booked"))
    return months.join(openings.select(F.col("ledger_lower").alias("ledger"), "opening"), "ledger", "left").select(
        "as_of", "ledger", book.cast(MONEY).alias("book_balance"), "uncleared",
        F.col("uncleared_in").cast(MONEY).alias("uncleared_in"), F.col("uncleared_out").cast(MONEY).alias("uncleared_out"),
        (book - F.col("uncleared_in") + F.col("uncleared_out")).cast(MONEY).alias("bank_balance"))
