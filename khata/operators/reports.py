"""Sales, tax and ledger reports over the fact tables.

Facts hold one row per voucher key, so vouchers are counted without a distinct.
Every report is a filter, one grouped aggregation (partial aggregation runs
map-side, so a customer with a tenth of all vouchers costs one combined row
per task before the shuffle) and an ordering with explicit tie-breakers.
Top-k reports sort with a limit, which Spark runs as a per-partition top-k
followed by a merge of k rows each.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from khata.functions import MONEY, QTY, round_half_away

PCT = DecimalType(10, 2)
SALES_TYPES = ("Sales", "Invoice")
RETURN_TYPES = ("Credit Note", "Sales Return")
SALES_AND_RETURN_TYPES = ("Sales", "Credit Note", "Sales Return")


def in_range(date_col: Column, start: date | None, end: date | None) -> Column:
    """Inclusive date range; an open end is unbounded but the date must be known."""
    cond = date_col.isNotNull()
    if start is not None:
        cond = cond & (date_col >= F.lit(start))
    if end is not None:
        cond = cond & (date_col <= F.lit(end))
    return cond


def _active(facts: DataFrame) -> DataFrame:
    return facts.filter(~F.col("is_cancelled"))


def _sum_money(c: str, alias: str | None = None) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(alias or c)


def sales_by_customer(facts: DataFrame, start: date | None = None, end: date | None = None,
                      types: tuple[str, ...] = SALES_AND_RETURN_TYPES) -> DataFrame:
    """Invoices and sales per customer name, largest first."""
    f = _active(facts).filter(in_range(F.col("date"), start, end) & F.col("party").isNotNull())
    if types:
        f = f.filter(F.col("voucher_type").isin(*types))
    return (
        f.groupBy(F.col("party").alias("customer"))
        .agg(F.count("voucher_key").alias("invoices"), _sum_money("total", "sales"))
        .orderBy(F.col("sales").desc(), F.col("customer").asc())
    )


def top_selling_items(lines: DataFrame, facts: DataFrame, start: date | None = None, end: date | None = None,
                      k: int = 20) -> DataFrame:
    """Quantity, revenue and invoice count per item; the top ``k`` by revenue."""
    inv = _active(facts).filter(F.col("voucher_type").isin(*SALES_TYPES) & in_range(F.col("date"), start, end))
    l = lines.join(inv.select(F.col("voucher_key").alias("invoice_id")), "invoice_id", "left_semi")
    return (
        l.groupBy("sku_name")
        .agg(
            F.coalesce(F.sum("qty"), F.lit(0)).cast(QTY).alias("qty"),
            _sum_money("line_total", "revenue"),
            F.count_distinct("invoice_id").alias("invoices"),
        )
        .orderBy(F.col("revenue").desc(), F.col("sku_name").asc())
        .limit(k)
    )


def customer_line_summary(facts: DataFrame, lines: DataFrame, start: date | None = None,
                          end: date | None = None) -> DataFrame:
    """Invoices, lines and line total per customer."""
    inv = _active(facts).filter(in_range(F.col("date"), start, end)).select(
        F.col("voucher_key").alias("invoice_id"), "party"
    )
    j = inv.join(lines.select("invoice_id", "line_total"), "invoice_id")
    return (
        j.groupBy(F.col("party").alias("customer"))
        .agg(F.count_distinct("invoice_id").alias("invoices"), F.count(F.lit(1)).alias("lines"),
             _sum_money("line_total"))
        .orderBy(F.col("line_total").desc(), F.col("customer").asc_nulls_last())
    )


def sales_by_ledger_group(facts: DataFrame, customer_groups: DataFrame, start: date | None = None,
                          end: date | None = None) -> DataFrame:
    """Distinct customers, invoices and sales per customer account group."""
    f = _active(facts).filter(F.col("voucher_type").isin(*SALES_AND_RETURN_TYPES) & in_range(F.col("date"), start, end))
    j = f.join(customer_groups, f["party"] == customer_groups["customer_id"], "left")
    return (
        j.groupBy("ledger_group_name")
        .agg(F.count_distinct("party").alias("customers"), F.count("voucher_key").alias("invoices"),
             _sum_money("total", "sales"))
        .orderBy(F.col("sales").desc(), F.col("ledger_group_name").asc_nulls_last())
    )


def group_customer_sales(facts: DataFrame, customer_groups: DataFrame, customers: DataFrame, group: str,
                         start: date | None = date(2021, 4, 1)) -> DataFrame:
    """Customers of one account group with tax id, city, invoices and sales; no sales, no row."""
    members = customer_groups.filter(F.col("ledger_group_name") == group).select("customer_id")
    f = _active(facts).filter(F.col("voucher_type").isin(*SALES_AND_RETURN_TYPES) & in_range(F.col("date"), start, None))
    sales = f.groupBy(F.col("party").alias("customer_id")).agg(
        F.count("voucher_key").alias("invoices"), _sum_money("total", "sales")
    )
    return (
        members.join(sales, "customer_id")
        .join(customers.select("customer_id", "gstin", "city"), "customer_id", "left")
        .select("customer_id", "gstin", "city", "invoices", "sales")
        .orderBy(F.col("sales").desc(), F.col("customer_id").asc())
    )


def net_sales(facts: DataFrame) -> DataFrame:
    """Sales, returns and the signed sum of every non-cancelled voucher."""
    t = F.col("voucher_type")
    return _active(facts).agg(
        F.coalesce(F.sum(F.when(t.isin(*SALES_TYPES), F.col("total"))), F.lit(0)).cast(MONEY).alias("sales"),
        F.coalesce(F.sum(F.when(t.isin(*RETURN_TYPES), F.col("total"))), F.lit(0)).cast(MONEY).alias("returns"),
        _sum_money("total", "net"),
        F.count(F.lit(1)).alias("vouchers"),
    )


def customer_tax_summary(facts: DataFrame, start: date | None = date(2021, 4, 1)) -> DataFrame:
    """Count, subtotal, tax and total per customer for vouchers of type Invoice."""
    f = _active(facts).filter((F.col("voucher_type") == "Invoice") & in_range(F.col("date"), start, None))
    return (
        f.groupBy(F.col("party").alias("customer"))
        .agg(F.count(F.lit(1)).alias("vouchers"), _sum_money("subtotal"), _sum_money("tax"), _sum_money("total"))
        .orderBy(F.col("total").desc(), F.col("customer").asc_nulls_last())
    )


def daily_tax_report(facts: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Taxable amount, tax and gross per day for Invoice and Sales vouchers."""
    f = _active(facts).filter(F.col("voucher_type").isin(*SALES_TYPES) & in_range(F.col("date"), start, end))
    return (
        f.groupBy("date")
        .agg(F.count(F.lit(1)).alias("vouchers"), _sum_money("subtotal", "taxable"), _sum_money("tax"),
             _sum_money("total", "gross"))
        .orderBy("date")
    )


def effective_tax_rate(facts: DataFrame) -> DataFrame:
    """Per customer, 100 x tax / subtotal over Invoice rows with a positive subtotal."""
    f = _active(facts).filter((F.col("voucher_type") == "Invoice") & (F.col("subtotal") > 0))
    g = f.groupBy(F.col("party").alias("customer")).agg(_sum_money("subtotal"), _sum_money("tax"))
    return g.select(
        "customer", "subtotal", "tax",
        round_half_away(F.col("tax") * F.lit(100), F.col("subtotal"), 2, 2, 2, PCT).alias("rate"),
    )


def largest_invoices(facts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` Sales and Invoice vouchers with the largest total and their tax percentage."""
    f = _active(facts).filter(F.col("voucher_type").isin(*SALES_TYPES))
    top = f.orderBy(F.col("total").desc(), F.col("voucher_key").asc()).limit(k)
    return top.select(
        "voucher_key", "party", "date", "subtotal", "tax", "total",
        round_half_away(F.col("tax") * F.lit(100), F.col("subtotal"), 2, 2, 2, PCT).alias("tax_pct"),
    ).orderBy(F.col("total").desc(), F.col("voucher_key").asc())


def repeat_customers(facts: DataFrame) -> DataFrame:
    """Customers with two or more vouchers, by count."""
    return (
        facts.filter(F.col("party").isNotNull())
        .groupBy(F.col("party").alias("customer"))
        .agg(F.count("voucher_key").alias("vouchers"))
        .filter(F.col("vouchers") >= 2)
        .orderBy(F.col("vouchers").desc(), F.col("customer").asc())
    )


def voucher_type_totals(facts: DataFrame) -> DataFrame:
    """Count and signed total per exact voucher type."""
    return (
        facts.groupBy("voucher_type")
        .agg(F.count(F.lit(1)).alias("vouchers"), _sum_money("total"))
        .orderBy(F.col("vouchers").desc(), F.col("voucher_type").asc())
    )


def zero_amount_audit(facts: DataFrame) -> DataFrame:
    """Per voucher type: rows, zero totals, non-zero totals and their sum."""
    zero = F.col("total") == 0
    return facts.groupBy("voucher_type").agg(
        F.count(F.lit(1)).alias("vouchers"),
        F.count_if(zero).alias("zero"),
        F.count_if(~zero).alias("non_zero"),
        F.coalesce(F.sum(F.when(~zero, F.col("total"))), F.lit(0)).cast(MONEY).alias("non_zero_sum"),
    )


def tax_identity_check(facts: DataFrame) -> DataFrame:
    """Subtotal plus tax beside the total of each return, flagging mismatches."""
    f = facts.filter(F.col("voucher_type").isin(*RETURN_TYPES))
    s = (F.col("subtotal") + F.col("tax")).cast(MONEY)
    return f.select("voucher_key", "subtotal", "tax", "total", s.alias("sum"), (s == F.col("total")).alias("matches"))


def invoices_without_lines(facts: DataFrame, lines: DataFrame, as_of: date = date(2024, 3, 31)) -> DataFrame:
    """Sales invoices of the seven days up to ``as_of`` that have no line."""
    f = _active(facts).filter(
        F.col("voucher_type").isin(*SALES_TYPES) & in_range(F.col("date"), as_of - timedelta(days=6), as_of)
    )
    return f.join(lines.select(F.col("invoice_id").alias("voucher_key")), "voucher_key", "left_anti").select(
        "voucher_key", "date", "party", "total"
    )


def daily_voucher_summary(current: DataFrame) -> DataFrame:
    """Count and sum of absolute mirror amount per day and type, cancelled excluded.

    ``current`` holds one row per voucher with ``date``, ``voucher_type``,
    ``cancelled`` and ``mirror_amount``.
    """
    f = current.filter(~F.col("cancelled") & F.col("date").isNotNull())
    return f.groupBy("date", "voucher_type").agg(
        F.count(F.lit(1)).alias("vouchers"), F.sum(F.abs("mirror_amount")).cast(MONEY).alias("amount")
    )


def sales_line_detail(lines: DataFrame, facts: DataFrame, customers: DataFrame, start: date | None = None,
                      end: date | None = None, limit: int | None = None) -> DataFrame:
    """Invoice lines with invoice date and customer name, newest first."""
    inv = facts.filter(in_range(F.col("date"), start, end)).select(
        F.col("voucher_key").alias("invoice_id"), "date", "party"
    )
    j = lines.join(inv, "invoice_id").join(
        customers.select(F.col("customer_id").alias("party"), F.col("name").alias("customer")), "party", "left"
    )
    out = j.select(
        F.col("invoice_id").alias("voucher_key"), "date", "customer", "position", "sku_name", "qty", "rate",
        "line_total",
    ).orderBy(F.col("date").desc(), F.col("voucher_key").asc(), F.col("position").asc())
    return out.limit(limit) if limit is not None else out


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Count and total per (first day of month, voucher type)."""
    return facts.filter(F.col("date").isNotNull()).groupBy(
        F.trunc("date", "month").alias("month"), "voucher_type"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("t"))


def monthly_reconciliation(loaded: DataFrame, source: DataFrame) -> DataFrame:
    """Monthly counts and totals of loaded facts against a fresh source summary."""
    a = monthly_totals(loaded).select("month", "voucher_type", F.col("n").alias("ln"), F.col("t").alias("lt"))
    b = monthly_totals(source).select("month", "voucher_type", F.col("n").alias("sn"), F.col("t").alias("st"))
    j = a.join(b, ["month", "voucher_type"], "full_outer")
    lt = F.coalesce("lt", F.lit(0)).cast(MONEY)
    st = F.coalesce("st", F.lit(0)).cast(MONEY)
    return j.select(
        "month", "voucher_type",
        F.coalesce("ln", F.lit(0)).alias("loaded_count"),
        F.coalesce("sn", F.lit(0)).alias("source_count"),
        lt.alias("loaded_total"), st.alias("source_total"), (st - lt).cast(MONEY).alias("diff"),
    ).orderBy("month", "voucher_type")


def compare_extracts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Keyed diff of two extracts of voucher facts: one-sided keys and changed columns."""
    cols = ["revision", "total", "party", "date", "is_cancelled"]
    l = left.select("voucher_key", *[F.col(c).alias("l_" + c) for c in cols], F.lit(True).alias("_l"))
    r = right.select("voucher_key", *[F.col(c).alias("r_" + c) for c in cols], F.lit(True).alias("_r"))
    j = l.join(r, "voucher_key", "full_outer")
    diffs = [F.when(~F.col("l_" + c).eqNullSafe(F.col("r_" + c)), F.lit(c)) for c in cols]
    changed = F.concat_ws(",", *diffs)
    status = (
        F.when(F.col("_r").isNull(), F.lit("left_only"))
        .when(F.col("_l").isNull(), F.lit("right_only"))
        .when(changed != "", F.lit("changed"))
    )
    return j.select("voucher_key", status.alias("status"), F.when(status == "changed", changed).alias("changed")).filter(
        F.col("status").isNotNull()
    )


def listing(title: str, rows: DataFrame, **columns: str) -> DataFrame:
    """``listing, name, code, belongs_to, date, amount`` of a lookup; ``columns`` says where each comes from."""
    types = {"name": "string", "code": "string", "belongs_to": "string", "date": "date", "amount": "decimal(17,2)"}
    return rows.select(F.lit(title).alias("listing"), *[
        (F.col(columns[c]) if c in columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])


# --- tax and cash by ledger ----------------------------------------------------------


def gst_output_summary(entries: DataFrame) -> DataFrame:
    """Tax per GST ledger and month from the GST-typed ledger entries of live vouchers.

    ``entries`` are typed ledger entries carrying their voucher's ``date`` and
    ``cancelled``. Credits are tax collected, debits tax reversed or paid in;
    ``net_tax`` is credits minus debits. Vouchers without a readable date are
    left out.
    """
    e = entries.filter(F.col("gst_tax_type").isNotNull() & ~F.col("cancelled") & F.col("date").isNotNull())
    return (
        e.groupBy(F.trunc("date", "month").alias("month"), "ledger", "gst_tax_type")
        .agg(
            F.count_distinct("voucher_key").alias("vouchers"),
            F.count(F.lit(1)).alias("entries"),
            _sum_money("amount_credit", "credits"),
            _sum_money("amount_debit", "debits"),
        )
        .withColumn("net_tax", (F.col("credits") - F.col("debits")).cast(MONEY))
    )


# Root account groups whose ledgers hold money.
CASH_ROOTS = ("Bank Accounts", "Cash-in-Hand")


def money_ledgers(ledgers: DataFrame, roots: DataFrame, cash_roots: tuple[str, ...] = CASH_ROOTS) -> DataFrame:
    """Lower-case names of the ledgers whose group lies under a bank or cash root, with that root.

    ``ledgers`` are current ledgers (``name``, ``parent``); ``roots`` maps each
    account group ``name`` to its ``root``.
    """
    r = roots.filter(F.col("root").isin(*cash_roots)).select(F.col("name").alias("parent"), "root")
    return (
        ledgers.join(r, "parent")
        .groupBy(F.lower("name").alias("ledger_lower"))
        .agg(F.min("root").alias("kind"))
    )


def cash_flow_by_month(entries: DataFrame, cash_ledgers: DataFrame) -> DataFrame:
    """Receipts and payments per month and bank or cash ledger of live vouchers.

    ``entries`` carry their voucher's ``date`` and ``cancelled``. A debit
    (negative amount) on a money ledger is money in, a credit money out.
    ``cash_ledgers`` is a master-sized list with one row per ledger, so the
    planner may broadcast it by its measured size; entries are aggregated
    map-side before the shuffle on (month, ledger).
    """
    live = entries.filter(~F.col("cancelled") & F.col("date").isNotNull())
    e = live.join(cash_ledgers, "ledger_lower")
    return (
        e.groupBy(F.trunc("date", "month").alias("month"), "ledger_lower", "kind")
        .agg(
            F.min("ledger").alias("ledger"),
            F.count_distinct("voucher_key").alias("vouchers"),
            _sum_money("amount_debit", "receipts"),
            _sum_money("amount_credit", "payments"),
        )
        .select(
            "month", "ledger", "kind", "vouchers", "receipts", "payments",
            (F.col("receipts") - F.col("payments")).cast(MONEY).alias("net"),
        )
    )
