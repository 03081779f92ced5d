"""Closing-stock snapshots and stock valuation listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from khata.functions import DATE_FORMATS, MONEY, QTY, blank_to_null, money, parse_date, quantity_value, rate_value


def closing_stock_snapshot(closing_stock: DataFrame) -> DataFrame:
    """Quantity, value and rate per (date, item, warehouse).

    A row with batches gives one row per warehouse of its batches (a NULL
    warehouse is its own group) with quantity and value summed over those
    batches, so two batches in one warehouse never overwrite each other. A
    row without batches gives one row with a NULL warehouse and its own
    totals and rate. Exactly repeated rows count once; keys compare
    NULL-safely because grouping treats NULL as a value.
    """
    rows = closing_stock.distinct().select(
        parse_date("as_of", DATE_FORMATS).alias("as_of"),
        blank_to_null("stock_item").alias("stock_item"),
        "closing_balance", "closing_value", "closing_rate",
        F.coalesce(F.col("batches"), F.array()).alias("batches"),
    )
    plain = rows.filter(F.size("batches") == 0).select(
        "as_of", "stock_item", F.lit(None).cast("string").alias("godown"),
        quantity_value("closing_balance").alias("qty"),
        money("closing_value").alias("value"),
        rate_value("closing_rate").alias("rate"),
    )
    batched = rows.filter(F.size("batches") > 0).select(
        "as_of", "stock_item", F.explode("batches").alias("b")
    ).select(
        "as_of", "stock_item",
        blank_to_null(F.col("b.godown")).alias("godown"),
        quantity_value(F.col("b.billed_qty")).alias("qty"),
        money(F.col("b.value")).alias("value"),
        F.lit(None).cast(QTY).alias("rate"),
    )
    both = plain.unionByName(batched)
    return both.groupBy("as_of", "stock_item", "godown").agg(
        F.sum("qty").cast(QTY).alias("closing_qty"),
        F.sum("value").cast(MONEY).alias("closing_value"),
        F.max("rate").cast(QTY).alias("closing_rate"),
    )


def stock_valuations(closing_stock: DataFrame, ledger: str = "Stock-in-Hand") -> DataFrame:
    """Opening batches per item, and what the stock ledger is worth on each date, told apart by ``valuation``.

    Stock masters come without batches, so an item opens with those of its first
    dated snapshot. The ledger's value is that of all items together. Repeated
    snapshot rows count once.
    """
    rows = closing_stock.distinct().select(parse_date("as_of", DATE_FORMATS).alias("as_of"), blank_to_null("stock_item").alias("stock_item"),
                                           "closing_value", "batches").where("as_of IS NOT NULL")
    first = rows.groupBy("stock_item").agg(F.min("as_of").alias("as_of"))
    batches = rows.join(first, ["stock_item", "as_of"]).select("as_of", "stock_item", F.explode("batches").alias("b")).select(
        F.lit("opening batch").alias("valuation"), "as_of", "stock_item", F.lit(None).cast("string").alias("ledger"),
        blank_to_null("b.godown").alias("godown"), blank_to_null("b.batch_name").alias("batch_name"),
        quantity_value("b.billed_qty").alias("qty"), money("b.value").alias("value"))
    values = rows.groupBy("as_of").agg(F.sum(money("closing_value")).cast(MONEY).alias("value")).select(
        F.lit("closing value").alias("valuation"), "as_of", F.lit(ledger).alias("ledger"), "value")
    return batches.unionByName(values, allowMissingColumns=True)


def item_rate_history(rates: DataFrame) -> DataFrame:
    """Tax rates, standard costs and standard prices per item with the days they hold.

    ``valid_to`` is the day before the item's next rate of that kind, or NULL for
    the last one. Repeated rows count once; a blank rate ends the one before it.
    """
    dated = rates.select(
        "guid", "kind", parse_date("applicable_from", DATE_FORMATS).alias("valid_from"), rate_value("rate").alias("rate")
    ).distinct()
    following = Window.partitionBy("guid", "kind").orderBy("valid_from", "rate")
    return dated.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(following), 1))
