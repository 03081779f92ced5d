"""Sales facts: invoice lines with allocated tax, customers and their groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from khata.functions import MONEY, round_half_away, strip_ws
from khata.operators.entries import inventory_entries
from khata.operators.masters import current_items, ledger_by_name
from khata.operators.vouchers import CUSTOMER_TYPES, current_vouchers, party_columns
from khata.sources.sinks import staged


def item_ids_by_name(items: DataFrame) -> DataFrame:
    """One item per trimmed lower-case name (largest revision): ``(name_lower, sku_id)``."""
    cur = current_items(items)
    order = F.struct(F.coalesce(F.col("alter_id"), F.lit(-(2**63))), F.col("item_id"))
    return cur.groupBy(F.lower("name").alias("name_lower")).agg(F.max_by("item_id", order).alias("sku_id"))


def invoice_lines(vouchers: DataFrame, items: DataFrame, nested: DataFrame | None = None) -> DataFrame:
    """Invoice line facts: every named stock line of the current vouchers.

    Each line's tax is its share of the voucher's tax in proportion to its
    amount, rounded half away from zero to the cent (0 when the voucher's
    lines sum to 0); the remainder is not redistributed. The sum over a
    voucher's lines is a window on ``invoice_id``, which the current-version
    aggregation already partitioned by, so it adds no shuffle. Lines whose
    quantity has no number are kept with a NULL quantity.
    """
    lines = inventory_entries(vouchers, nested, keep=["tax"])
    basics = F.sum("amount").over(Window.partitionBy("voucher_key"))
    lines = lines.withColumn("_sum", basics.cast("decimal(27,2)"))
    share = round_half_away(F.col("amount") * F.col("tax"), F.col("_sum"), 4, 2, 2, MONEY)
    total = round_half_away(F.col("amount") * (F.col("_sum") + F.col("tax")), F.col("_sum"), 4, 2, 2, MONEY)
    skus = item_ids_by_name(items)
    out = lines.select(
        F.col("voucher_key").alias("invoice_id"),
        "position",
        "stock_item",
        F.col("billed_qty").alias("qty"),
        "uom",
        "rate",
        "discount",
        F.col("amount").alias("line_basic"),
        F.when(F.col("_sum") != 0, share).otherwise(F.lit(0).cast(MONEY)).alias("line_tax"),
        F.when(F.col("_sum") != 0, total).otherwise(F.col("amount")).alias("line_total"),
        "raw_qty",
        "raw_rate",
    )
    out = out.join(skus, F.lower(out["stock_item"]) == skus["name_lower"], "left")
    return out.select(
        "invoice_id", "position", "sku_id", F.col("stock_item").alias("sku_name"), "qty", "uom", "rate",
        "discount", "line_basic", "line_tax", "line_total", "raw_qty", "raw_rate",
    )


LINE_COLUMNS = ["invoice_id", "position", "sku_id", "sku_name", "qty", "uom", "rate", "discount",
                "line_basic", "line_tax", "line_total"]


def unparsed_lines(vouchers: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Stock lines whose quantity or rate text cannot be read."""
    lines = inventory_entries(vouchers, current)
    bad = F.col("billed_qty").isNull() | (
        F.col("rate").isNull() & (F.coalesce(strip_ws("raw_rate"), F.lit("")) != "")
    )
    return lines.filter(bad).select("voucher_key", "position", "raw_qty", "raw_rate")


def customer_dimension(vouchers: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Customers as vouchers mention them, with their latest known tax id, postal code and city.

    Each attribute is the value of the latest voucher (date, revision, key)
    that carries it, so a voucher without it never erases a known value. A
    voucher whose date or revision cannot be read orders before every known
    one, since it cannot be shown to be the latest. ``current`` gives the current
    vouchers where they are at hand.
    """
    cur = current if current is not None else current_vouchers(
        vouchers, ["voucher_type", "party", "date", "revision", *party_columns()])
    rows = cur.filter(F.col("voucher_type").isin(*CUSTOMER_TYPES) & F.col("party").isNotNull())
    order = F.struct("date", "revision", "voucher_key")

    def latest(c):
        return F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c)

    return rows.groupBy(F.col("party").alias("customer_id")).agg(
        latest("gstin"), latest("pincode"), latest("city")
    ).select("customer_id", F.col("customer_id").alias("name"), "gstin", "pincode", "city")


def assign_customer_groups(vouchers: DataFrame, ledgers: DataFrame, ignore_case_fallback: bool = False,
                           customers: DataFrame | None = None) -> DataFrame:
    """Each customer's account group: the parent of the ledger that bears its name.

    The exact trimmed name is tried first; with ``ignore_case_fallback`` a
    ledger equal ignoring case is tried next. Two left equi-joins and a
    ``coalesce`` stand in for an OR join, which would be a nested loop.
    """
    cust = customers if customers is not None else customer_dimension(vouchers).select("customer_id")
    exact = ledger_by_name(ledgers).select(F.col("match_name").alias("customer_id"), F.col("parent").alias("_exact"))
    out = cust.join(exact, "customer_id", "left")
    if ignore_case_fallback:
        loose = ledger_by_name(ledgers, ignore_case=True).select(
            F.col("match_name").alias("_lower"), F.col("parent").alias("_loose")
        )
        out = out.join(loose, F.lower(out["customer_id"]) == loose["_lower"], "left")
        group = F.coalesce("_exact", "_loose")
    else:
        group = F.col("_exact")
    return out.select("customer_id", group.alias("ledger_group_name"))


def ledger_master_customers(vouchers: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Customers of the current sales-side vouchers with their account group,
    matched on the exact name first and then ignoring case."""
    facts = current_vouchers(vouchers, ["voucher_type", "party"]).filter(F.col("voucher_type").isin(*CUSTOMER_TYPES) & F.col("party").isNotNull())
    cust = facts.select(F.col("party").alias("customer_id")).distinct()
    return assign_customer_groups(vouchers, ledgers, ignore_case_fallback=True, customers=cust)


def items_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of items that share an invoice, with how often, and how much more often than by chance (``lift``).

    ``lines`` are the stock lines of the invoices that count.
    """
    sold = staged(lines.select("voucher_key", F.lower(strip_ws("stock_item")).alias("item")).distinct())
    total = sold.select("voucher_key").distinct().count()
    each = sold.groupBy("item").agg(F.count(F.lit(1)).alias("invoices"))
    first, second = sold.withColumnRenamed("item", "item_a"), sold.withColumnRenamed("item", "item_b")
    pairs = first.join(second, "voucher_key").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("invoices"))
    return pairs.join(each.toDF("item_a", "invoices_a"), "item_a").join(each.toDF("item_b", "invoices_b"), "item_b").select(
        "item_a", "item_b", "invoices", "invoices_a", "invoices_b",
        (F.col("invoices") * F.lit(float(total)) / (F.col("invoices_a").cast("double") * F.col("invoices_b"))).alias("lift"))
