"""Stock and what it costs: movements, margins and landed purchase cost per item and month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from khata.functions import MONEY, QTY, money, parse_date, quantity_value, rate_value, revision, strip_ws

INWARD_TYPES = ("purchase", "credit note", "sales return")
OUTWARD_TYPES = ("sales", "invoice", "debit note", "purchase return")
SOLD_TYPES = ("sales", "invoice")
RETURNED_TYPES = ("credit note", "sales return")


def _item(name: str | Column) -> Column:
    return F.lower(strip_ws(name))


def _kind(*types: str) -> Column:
    return F.lower("voucher_type").isin(*types)


def _total(value: Column, scale: str = "decimal(17,2)") -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(scale)


def item_margin_by_month(lines: DataFrame, item_rates: DataFrame) -> DataFrame:
    """Revenue, cost and margin per item and month, at the standard cost in force on each day of sale.

    ``lines`` are dated stock lines with their voucher's type; returns count
    negative. Sales without a quantity or without a cost in force are shown apart.
    """
    sign = F.when(_kind(*SOLD_TYPES), 1).when(_kind(*RETURNED_TYPES), -1)
    counted = F.when(F.col("billed_qty").isNotNull(), sign * F.abs("amount"))
    sold = lines.where(sign.isNotNull() & F.col("date").isNotNull()).groupBy(_item("stock_item").alias("stock_item"), "date").agg(
        _total(sign * F.abs("amount")).alias("revenue"), _total(counted).alias("counted"),
        _total(sign * F.abs("billed_qty"), "decimal(17,4)").alias("qty"))
    costs = item_rates.where(F.lower(strip_ws("kind")) == "cost").select(
        _item("stock_item").alias("stock_item"), parse_date("applicable_from").alias("date"), rate_value("rate").alias("rate")).where(
        "date IS NOT NULL AND rate IS NOT NULL").groupBy("stock_item", "date").agg(F.max("rate").alias("rate"))
    # One row per item and day with a sale or a new cost, so even the best-selling item stays short.
    until = Window.partitionBy("stock_item").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = sold.join(costs, ["stock_item", "date"], "full_outer").withColumn("rate", F.last("rate", True).over(until))
    costed = F.when(F.col("rate").isNotNull(), F.col("counted")).otherwise(0)
    months = days.where("revenue IS NOT NULL").groupBy("stock_item", F.trunc("date", "month").alias("month")).agg(
        _total(F.col("revenue")).alias("revenue"), F.round(F.coalesce(F.sum(F.col("qty") * F.col("rate")), F.lit(0)), 2).cast(MONEY).alias("cost"),
        _total(F.col("revenue") - costed).alias("uncosted_revenue"))
    return months.withColumn("margin", (F.col("revenue") - F.col("uncosted_revenue") - F.col("cost")).cast(MONEY))


def stock_movement_by_month(lines: DataFrame, stock_items: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Quantity and value in and out per item and month, and the closing quantity beside the stock snapshot.

    ``lines`` are stock lines with date and type of their voucher; undated ones are
    left out. Months without a movement carry the balance on and have a row only
    if a snapshot was taken.
    """
    inward, outward = _kind(*INWARD_TYPES), _kind(*OUTWARD_TYPES)
    qty, value = F.abs("billed_qty"), F.abs("amount")
    moved = lines.where((inward | outward) & F.col("date").isNotNull()).groupBy(
        _item("stock_item").alias("stock_item"), F.trunc("date", "month").alias("month")).agg(
        _total(F.when(inward, qty), "decimal(17,4)").alias("inward_qty"), _total(F.when(inward, value)).alias("inward_value"),
        _total(F.when(outward, qty), "decimal(17,4)").alias("outward_qty"), _total(F.when(outward, value)).alias("outward_value"))
    taken = snapshot.where("as_of IS NOT NULL AND stock_item IS NOT NULL").groupBy(_item("stock_item").alias("stock_item"), "as_of").agg(
        F.sum("closing_qty").cast(QTY).alias("snapshot_qty"), F.sum("closing_value").cast(MONEY).alias("snapshot_value"))
    taken = taken.groupBy("stock_item", F.trunc("as_of", "month").alias("month")).agg(
        F.max_by(F.struct("snapshot_qty", "snapshot_value"), "as_of").alias("s")).select("stock_item", "month", "s.*")

    newest = F.struct(F.coalesce(revision("alter_id"), F.lit(-(2**63))), "fetched_at")
    opening = stock_items.groupBy("guid").agg(F.max_by(F.struct("name", "opening_balance"), newest).alias("i")).groupBy(
        _item(F.col("i.name")).alias("stock_item")).agg(F.sum(quantity_value(F.col("i.opening_balance"))).alias("opening"))
    so_far = Window.partitionBy("stock_item").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    figures = ("inward_qty", "inward_value", "outward_qty", "outward_value")
    months = moved.join(taken, ["stock_item", "month"], "full_outer").fillna(0, list(figures)).join(opening, "stock_item", "left")
    closing = F.coalesce("opening", F.lit(0)) + F.sum(F.col("inward_qty") - F.col("outward_qty")).over(so_far)
    return months.withColumn("closing_qty", closing.cast(QTY)).select(
        "stock_item", "month", *figures, "closing_qty", "snapshot_qty", "snapshot_value",
        (F.col("closing_qty") - F.col("snapshot_qty")).cast(QTY).alias("difference"))


def purchase_cost_shares(lines: DataFrame, purchase_costs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Purchase lines with the ``added_cost`` that falls on each, and the costs that no line could take.

    ``lines`` are stock lines of purchases with document and position of their
    voucher. A cost is spread by quantity or by value, as it says itself. Costs
    that say neither, and those whose lines have no quantity or value, are
    returned unspread. Repeated cost rows count once.
    """
    voucher = ["doc_id", "position"]
    sized = lines.select("*", F.abs(F.coalesce("billed_qty", F.lit(0))).alias("qty"), F.abs("amount").alias("value"))
    bases = sized.groupBy(*voucher).agg(F.sum("qty").alias("all_qty"), F.sum("value").alias("all_value"))
    way = F.lower(strip_ws("additional_allocation_type"))
    cost = -money("amount")
    spread_by = F.when((way == "appropriate by quantity") & (F.col("all_qty") > 0), "qty").when(
        (way == "appropriate by value") & (F.col("all_value") > 0), "value")
    costs = purchase_costs.dropDuplicates([*voucher, "entry"]).join(bases, voucher).select("*", cost.alias("cost"), spread_by.alias("spread_by"))
    taken = costs.where("spread_by IS NOT NULL").groupBy(*voucher).agg(
        *[F.sum(F.when(F.col("spread_by") == by, F.col("cost")) / F.col(f"all_{by}").cast("double")).alias(f"per_{by}") for by in ("qty", "value")])
    share = sum(F.coalesce(F.col(f"per_{by}") * F.col(by), F.lit(0.0)) for by in ("qty", "value"))
    unspread = costs.where("spread_by IS NULL").select(*voucher, "entry", "ledger_name", "additional_allocation_type", "cost")
    return sized.join(taken, voucher, "left").withColumn("added_cost", share), unspread


def landed_purchase_cost(shares: DataFrame) -> DataFrame:
    """Quantity, goods value, added cost and cost per unit of what was bought, per month and item."""
    cost = (F.col("goods_value").cast("double") + F.col("added_cost")) / F.col("qty").cast("double")
    return shares.groupBy(F.trunc("date", "month").alias("month"), _item("stock_item").alias("stock_item")).agg(
        F.sum("qty").cast(QTY).alias("qty"), F.sum("value").cast(MONEY).alias("goods_value"), F.sum("added_cost").alias("added_cost")).withColumn(
        "unit_cost", F.when(F.col("qty") != 0, cost))


def stock_value_change(snapshot: DataFrame, stock_items: DataFrame) -> DataFrame:
    """``month, amount``: stock value at each month's latest snapshot less the one before, at first the items' opening value."""
    value = F.sum("closing_value").alias("value")
    months = snapshot.where("as_of IS NOT NULL").groupBy("as_of").agg(value).groupBy(F.trunc("as_of", "month").alias("month")).agg(
        F.max_by(F.coalesce("value", F.lit(0)), "as_of").cast(MONEY).alias("value"))
    newest = F.struct(F.coalesce(revision("alter_id"), F.lit(-(2**63))), "fetched_at")
    opening = stock_items.groupBy("guid").agg(F.max_by("opening_value", newest).alias("v")).agg(_total(F.abs(money("v"))).alias("value"))
    # One row per month.
    before = F.lag("value").over(Window.orderBy(F.col("month").asc_nulls_first()))
    return months.unionByName(opening, allowMissingColumns=True).select(
        "month", (F.col("value") - before).cast(MONEY).alias("amount")).where("month IS NOT NULL")


def stock_ageing(lines: DataFrame, snapshot: DataFrame, as_of: date) -> DataFrame:
    """Quantity and value on hand per item and age at the last snapshot up to ``as_of``, the oldest stock sold first.

    What is on hand came with the latest purchases; quantity that none of them
    covers is ``Opening``. Items without stock are left out.
    """
    day = snapshot.where(F.col("as_of") <= F.lit(as_of)).agg(F.max("as_of").alias("as_of"))
    stock = snapshot.join(day, "as_of").where("stock_item IS NOT NULL").groupBy(_item("stock_item").alias("stock_item"), "as_of").agg(
        _total(F.col("closing_qty"), "decimal(17,4)").alias("on_hand"), _total(F.col("closing_value")).alias("worth")).where("on_hand > 0")
    bought = lines.where(_kind("purchase") & F.col("date").isNotNull()).groupBy(_item("stock_item").alias("stock_item"), "date").agg(
        _total(F.abs("billed_qty"), "decimal(17,4)").alias("qty"))
    # The opening stock comes last and covers whatever is left.
    layers = bought.unionByName(stock.select("stock_item", F.lit(None).cast("date").alias("date"), F.col("on_hand").alias("qty")))
    # One row per item and day of purchase.
    later = Window.partitionBy("stock_item").orderBy(F.col("date").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("on_hand") - F.coalesce(F.sum("qty").over(later), F.lit(0))
    days = F.date_diff("as_of", "date")
    bucket = F.when(days <= 30, "0-30 Days").when(days <= 60, "31-60 Days").when(days <= 90, "61-90 Days").when(days > 90, "90+ Days").otherwise("Opening")
    aged = layers.join(stock, "stock_item").where("date IS NULL OR date <= as_of").withColumn("taken", F.least("qty", left)).where("taken > 0")
    return aged.groupBy("stock_item", bucket.alias("bucket"), "on_hand", "worth").agg(F.sum("taken").cast(QTY).alias("qty")).select(
        "stock_item", "bucket", "qty", (F.col("qty").cast("double") * F.col("worth").cast("double") / F.col("on_hand").cast("double")).alias("value"))
