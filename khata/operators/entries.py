"""Child rows of current vouchers: ledger entries, stock lines, bills, cost centres, batches.

Each job unnests the nested lists of the current version of each voucher with
``posexplode`` (keeping the element's index as its position). The current
versions come out of one aggregation hash-partitioned by ``voucher_key``, so
the per-voucher windows below reuse that partitioning instead of shuffling
again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from khata.functions import (
    DATE_FORMATS,
    MONEY,
    blank_to_null,
    discount_value,
    flag,
    leading_int,
    money,
    parse_date,
    quantity_unit,
    quantity_value,
    rate_value,
    strip_ws,
)
from khata.operators.vouchers import ALL_LEDGER_LIST, LEDGER_LIST, current_vouchers


def ledger_lines() -> Column:
    """The ledger entries without the allocations nested in them."""
    fields = ("list_tag", "ledger_name", "amount", "is_party_ledger", "is_deemed_positive", "gst_tax_type")
    return F.transform("ledger_entries", lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias("ledger_entries")


def stock_lines() -> Column:
    """The stock lines without their list tags and batches."""
    fields = ("stock_item", "godown", "billed_qty", "actual_qty", "rate", "amount", "discount")
    return F.transform("inventory_entries", lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias("inventory_entries")


def has_both_lists() -> Column:
    """Whether a voucher has ledger entries under both list tags, so that some may be repeated."""
    return F.coalesce(F.array_contains("ledger_entries.list_tag", LEDGER_LIST) & F.array_contains("ledger_entries.list_tag", ALL_LEDGER_LIST), F.lit(False))


def accounting_entries(vouchers: DataFrame, nested: DataFrame | None = None, keep: list[str] | None = None, repeats: bool = True) -> DataFrame:
    """One typed row per named ledger entry of each current voucher.

    An entry repeated across the two list tags (same trimmed ledger and
    amount, one under each tag) counts once, at its first position. Debit is
    the negated amount when negative, credit the amount when positive.
    ``keep`` names voucher columns to carry onto each entry, which spares a
    join back to the voucher headers. Without ``repeats`` no voucher may have
    both tags, and nothing is shuffled.
    """
    keep = keep or []
    cur = nested if nested is not None else current_vouchers(vouchers, [*keep, ledger_lines()])
    e = cur.select("voucher_key", *keep, F.posexplode("ledger_entries").alias("position", "e"))
    e = e.select(
        "voucher_key",
        *keep,
        F.col("position").cast("int").alias("position"),
        blank_to_null(F.col("e.ledger_name")).alias("ledger"),
        F.col("e.list_tag").alias("tag"),
        money(F.col("e.amount")).alias("amount"),
        flag(F.col("e.is_party_ledger")).alias("is_party_ledger"),
        flag(F.col("e.is_deemed_positive")).alias("is_deemed_positive"),
        blank_to_null(F.col("e.gst_tax_type")).alias("gst_tax_type"),
    ).filter(F.col("ledger").isNotNull())
    if repeats:
        so_far = Window.partitionBy("voucher_key", "ledger", "amount").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
        e = e.withColumns({f"_{n}": F.count_if(F.col("tag") == tag).over(so_far) for n, tag in enumerate((LEDGER_LIST, ALL_LEDGER_LIST))})
        # The n-th entry under one tag repeats the n-th under the other if that one came before it.
        repeated = F.when(F.col("tag") == LEDGER_LIST, F.col("_0") <= F.col("_1")).when(F.col("tag") == ALL_LEDGER_LIST, F.col("_1") <= F.col("_0"))
        e = e.filter(~F.coalesce(repeated, F.lit(False)))
    return e.select(
        "voucher_key",
        *keep,
        "position",
        "ledger",
        F.lower("ledger").alias("ledger_lower"),
        "amount",
        F.when(F.col("amount") < 0, -F.col("amount")).otherwise(F.lit(0)).cast(MONEY).alias("amount_debit"),
        F.when(F.col("amount") > 0, F.col("amount")).otherwise(F.lit(0)).cast(MONEY).alias("amount_credit"),
        "is_party_ledger",
        "is_deemed_positive",
        "gst_tax_type",
    )


def dedup_entries(vouchers: DataFrame) -> DataFrame:
    """Strict rule: the first ledger entry per (trimmed ledger, amount) within a
    voucher survives, with the number of entries it absorbed."""
    cur = current_vouchers(vouchers, [ledger_lines()])
    e = cur.select("voucher_key", F.posexplode("ledger_entries").alias("position", "e")).select(
        "voucher_key",
        F.col("position").cast("int").alias("position"),
        blank_to_null(F.col("e.ledger_name")).alias("ledger"),
        money(F.col("e.amount")).alias("amount"),
    ).filter(F.col("ledger").isNotNull())
    return e.groupBy("voucher_key", "ledger", "amount").agg(
        F.min("position").alias("position"), F.count(F.lit(1)).alias("copies")
    ).select("voucher_key", "position", "ledger", "amount", "copies")


def inventory_entries(vouchers: DataFrame, nested: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """One typed row per named stock line of each current voucher (both list tags).

    Quantities are the leading number and the unit after it; rate is the
    number before the slash; discount the number in its text. ``keep`` names
    voucher columns to carry onto each line.
    """
    keep = keep or []
    cur = nested if nested is not None else current_vouchers(vouchers, [*keep, "inventory_entries"])
    i = cur.select("voucher_key", *keep, F.posexplode("inventory_entries").alias("position", "e"))
    return i.select(
        "voucher_key",
        *keep,
        F.col("position").cast("int").alias("position"),
        blank_to_null(F.col("e.stock_item")).alias("stock_item"),
        blank_to_null(F.col("e.godown")).alias("godown"),
        quantity_value(F.col("e.billed_qty")).alias("billed_qty"),
        quantity_value(F.col("e.actual_qty")).alias("actual_qty"),
        quantity_unit(F.col("e.billed_qty")).alias("uom"),
        rate_value(F.col("e.rate")).alias("rate"),
        money(F.col("e.amount")).alias("amount"),
        discount_value(F.col("e.discount")).alias("discount"),
        F.col("e.billed_qty").alias("raw_qty"),
        F.col("e.rate").alias("raw_rate"),
    ).filter(F.col("stock_item").isNotNull())


def _bills() -> Column:
    """Every bill allocation of a voucher with the ledger of the entry it sits under."""
    def entry_bills(e):
        return F.transform(
            F.coalesce(e["bill_allocations"], F.array()),
            lambda b: F.struct(
                b["name"].alias("name"), b["bill_type"].alias("bill_type"), b["amount"].alias("amount"),
                b["credit_period"].alias("credit_period"), e["ledger_name"].alias("entry_ledger"),
            ),
        )

    header = F.transform(
        F.coalesce(F.col("bill_allocations"), F.array()),
        lambda b: F.struct(
            b["name"].alias("name"), b["bill_type"].alias("bill_type"), b["amount"].alias("amount"),
            b["credit_period"].alias("credit_period"), F.lit(None).cast("string").alias("entry_ledger"),
        ),
    )
    return F.concat(
        F.flatten(F.transform(F.coalesce(F.col("ledger_entries"), F.array()), entry_bills)), header
    ).alias("bills")


def bill_allocations(vouchers: DataFrame, nested: DataFrame | None = None, unnamed: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Named bill allocations at any depth of each current voucher.

    The ledger is the enclosing entry's ledger, else the party; a bill with
    neither is dropped. Blank kind is New Ref. ``unnamed`` keeps those without a name too. Also carries the voucher's
    ``date`` and ``cancelled`` flag for the receivables jobs, and the columns in ``keep``.
    """
    keep = keep or []
    voucher = ["party", "date", "cancelled", *keep]
    cur = (nested.select("voucher_key", *voucher, _bills()) if nested is not None
           else current_vouchers(vouchers, [*voucher, _bills()]))
    b = cur.select("voucher_key", *voucher, F.posexplode("bills").alias("position", "b"))
    kind = blank_to_null(F.col("b.bill_type"))
    return b.select(
        "voucher_key",
        F.col("position").cast("int").alias("position"),
        F.coalesce(blank_to_null(F.col("b.entry_ledger")), F.col("party")).alias("ledger"),
        blank_to_null(F.col("b.name")).alias("name"),
        F.coalesce(kind, F.lit("New Ref")).alias("bill_type"),
        money(F.col("b.amount")).alias("amount"),
        leading_int(F.col("b.credit_period")).alias("bill_credit_period"),
        "date",
        "cancelled",
        *keep,
    ).filter(F.col("ledger").isNotNull() & (F.col("name").isNotNull() | F.lit(unnamed)))


def cost_centre_allocations(vouchers: DataFrame, nested: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """Named cost-centre allocations under each ledger entry of current vouchers, with the voucher columns in ``keep``."""
    keep = keep or []
    cur = nested if nested is not None else current_vouchers(vouchers, ["cancelled", *keep, "ledger_entries"])
    e = cur.select("voucher_key", "cancelled", *keep, F.posexplode("ledger_entries").alias("entry_position", "e"))
    c = e.select(
        "voucher_key", "cancelled", *keep, "entry_position",
        blank_to_null(F.col("e.ledger_name")).alias("ledger"),
        F.posexplode(F.coalesce(F.col("e.cost_centre_allocations"), F.array())).alias("position", "c"),
    )
    return c.select(
        "voucher_key",
        F.col("entry_position").cast("int").alias("entry_position"),
        F.col("position").cast("int").alias("position"),
        "ledger",
        blank_to_null(F.col("c.category")).alias("category"),
        blank_to_null(F.col("c.cost_centre")).alias("cost_centre"),
        money(F.col("c.amount")).alias("amount"),
        "cancelled",
        *keep,
    ).filter(F.col("cost_centre").isNotNull())


def batch_allocations(vouchers: DataFrame, nested: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """Named batches of stock lines, with the voucher columns in ``keep``; item and a missing warehouse come from the line."""
    keep = keep or []
    cur = nested if nested is not None else current_vouchers(vouchers, [*keep, "inventory_entries"])
    i = cur.select("voucher_key", *keep, F.posexplode("inventory_entries").alias("line_position", "e"))
    b = i.select(
        "voucher_key", *keep, "line_position",
        blank_to_null(F.col("e.stock_item")).alias("stock_item"),
        blank_to_null(F.col("e.godown")).alias("line_godown"),
        F.posexplode(F.coalesce(F.col("e.batch_allocations"), F.array())).alias("position", "b"),
    )
    return b.select(
        "voucher_key",
        F.col("line_position").cast("int").alias("line_position"),
        F.col("position").cast("int").alias("position"),
        "stock_item",
        F.coalesce(blank_to_null(F.col("b.godown")), F.col("line_godown")).alias("godown"),
        blank_to_null(F.col("b.batch_name")).alias("batch_name"),
        quantity_value(F.col("b.billed_qty")).alias("billed_qty"),
        money(F.col("b.amount")).alias("amount"),
        parse_date(F.col("b.mfd_on"), DATE_FORMATS).alias("mfd_on"),
        parse_date(F.col("b.expiry_date"), DATE_FORMATS).alias("expiry_date"),
        *keep,
    ).filter(F.col("batch_name").isNotNull())


def cost_category_allocations(vouchers: DataFrame) -> DataFrame:
    """Allocated amount and entry count by ledger, category and cost centre,
    over non-cancelled vouchers."""
    cc = cost_centre_allocations(vouchers).filter(~F.col("cancelled"))
    return cc.groupBy("ledger", "category", "cost_centre").agg(
        F.sum("amount").cast(MONEY).alias("amount"), F.count(F.lit(1)).alias("entries")
    ).select("ledger", F.lit(None).cast("string").alias("stock_item"), "category", "cost_centre", "amount", "entries")


def bank_allocations(vouchers: DataFrame, instruments: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Payment instruments of the ledger entries of current vouchers, with the day the bank cleared them.

    ``instruments`` holds one row per landed instrument line, named by document,
    position, entry and line. An instrument that the bank has not cleared has no
    ``bank_date``. Repeated rows count once. ``keep`` names voucher columns to carry along.
    """
    keep = keep or []
    line = ["doc_id", "position", "entry"]
    current = current_vouchers(vouchers, ["doc_id", "position", *keep])
    ledgers = vouchers.select("doc_id", "position", F.posexplode("ledger_entries.ledger_name").alias("entry", "ledger"))
    return (
        instruments.dropDuplicates([*line, "line"])
        .join(current, ["doc_id", "position"])
        .join(ledgers.dropDuplicates(line), line)
        .select(
            "voucher_key", *keep, "entry", "line", strip_ws("ledger").alias("ledger"), money("amount").alias("amount"),
            "transaction_type", blank_to_null("instrument_number").alias("instrument_number"),
            parse_date("instrument_date").alias("instrument_date"), "bank_name", parse_date("bankers_date").alias("bank_date"),
        )
    )


def inventory_accounting_entries(vouchers: DataFrame, purchase_costs: DataFrame) -> DataFrame:
    """Costs booked beside the ledger entries of current vouchers, with the way they are spread over the stock lines.

    ``purchase_costs`` names each by document, position and entry; repeated rows
    count once. Cancelled and optional vouchers are left out.
    """
    current = current_vouchers(vouchers, ["doc_id", "position", "cancelled", "optional"]).where("NOT cancelled AND NOT optional")
    return purchase_costs.dropDuplicates(["doc_id", "position", "entry"]).join(current, ["doc_id", "position"]).select(
        "voucher_key", "entry", blank_to_null("ledger_name").alias("ledger"), money("amount").alias("amount"),
        blank_to_null("additional_allocation_type").alias("allocation_type"))
