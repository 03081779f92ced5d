"""Statements, balances, margins and stock figures over the landed tables.

Some jobs also write a list of rows that need attention; it goes to ``reports``,
by default a new folder among the job's working files.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from khata.operators import bank, costing, gst, ledgers, payroll, receivables, sales
from khata.operators import entries as E
from khata.operators import vouchers as V
from khata.operators.stock import closing_stock_snapshot
from khata.plans.masters import stock_master_load
from khata.session import working_dir
from khata.sources import read_table, sinks

COUNTS = "NOT cancelled AND NOT optional"
FIRST_MONTH, LAST_DAY = date(2021, 4, 1), date(2024, 3, 31)


def _write_report(df: DataFrame, reports: str | None, name: str) -> None:
    folder = reports or f"{working_dir(df.sparkSession)}/reports-{uuid.uuid4().hex}"
    sinks.write_table(df, f"{folder}/{name}")


def _entries(spark: SparkSession, base: str, *keep: str) -> DataFrame:
    """Accounting entries of vouchers that are neither cancelled nor optional."""
    return E.accounting_entries(read_table(spark, base, "vouchers"), keep=[*keep, "cancelled", "optional"]).where(COUNTS)


def _lines(spark: SparkSession, base: str, *keep: str) -> DataFrame:
    """Stock lines of vouchers that are neither cancelled nor optional."""
    return E.inventory_entries(read_table(spark, base, "vouchers"), keep=["date", "voucher_type", *keep, "cancelled", "optional"]).where(COUNTS)


def _openings(spark: SparkSession, base: str) -> DataFrame:
    return ledgers.ledger_openings(read_table(spark, base, "ledgers"), read_table(spark, base, "opening_bills"))


def ledger_statement(spark: SparkSession, base: str) -> DataFrame:
    """Statement of account of every ledger: entries in date order with the running balance."""
    return ledgers.ledger_statement(_entries(spark, base, "date", "voucher_type", "voucher_number"), _openings(spark, base))


def trial_balance(spark: SparkSession, base: str) -> DataFrame:
    """Opening, debits, credits and closing of every account group, subgroups included."""
    balances = ledgers.ledger_balances(_openings(spark, base), E.accounting_entries(read_table(spark, base, "vouchers")))
    return ledgers.trial_balance(balances, read_table(spark, base, "ledger_groups"))


def credit_limit_breaches(spark: SparkSession, base: str) -> DataFrame:
    """Sales that left their customer owing more than the credit limit."""
    kept = ["date", "voucher_type", "party", "cancelled", "optional"]
    current = V.current_vouchers(read_table(spark, base, "vouchers"), [*kept, E.ledger_lines()]).where(f"{COUNTS} AND date IS NOT NULL")
    limits = ledgers.credit_limits_by_name(read_table(spark, base, "credit_limits"))
    return ledgers.credit_limit_breaches(current, E.accounting_entries(current, current, ["date"]), _openings(spark, base), limits)


def item_margin_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Gross margin per item and month at the standard cost of the day."""
    return costing.item_margin_by_month(_lines(spark, base), read_table(spark, base, "item_rates"))


def stock_movement_by_month(spark: SparkSession, base: str, reports: str | None = None) -> DataFrame:
    """Stock in and out per item and month against the snapshot; lines without a date are written as a report."""
    lines = _lines(spark, base)
    _write_report(lines.where("date IS NULL").select("voucher_key", "position", "voucher_type", "stock_item", "billed_qty", "amount"),
                  reports, "undated_stock_lines")
    return costing.stock_movement_by_month(lines, read_table(spark, base, "stock_items"), closing_stock_snapshot(read_table(spark, base, "closing_stock")))


def landed_purchase_cost(spark: SparkSession, base: str, reports: str | None = None) -> DataFrame:
    """Cost of purchases per item and month with freight and the like; costs that no line could take are written as a report."""
    place = [F.col("position").alias("row")]
    current = V.current_vouchers(read_table(spark, base, "vouchers"), ["doc_id", *place, "date", "voucher_type", "cancelled", "optional", "inventory_entries"])
    bought = current.where(f"{COUNTS} AND lower(voucher_type) = 'purchase'")
    lines = E.inventory_entries(bought, bought, ["doc_id", "row", "date"]).drop("position").withColumnRenamed("row", "position")
    shares, unspread = costing.purchase_cost_shares(lines, read_table(spark, base, "purchase_costs"))
    _write_report(unspread, reports, "unspread_costs")
    return costing.landed_purchase_cost(shares)


def bank_reconciliation(spark: SparkSession, base: str, first: date = FIRST_MONTH, last: date = LAST_DAY, reports: str | None = None) -> DataFrame:
    """Bank ledgers against the bank at every month-end; instruments uncleared at the last one are written as a report."""
    instruments = E.bank_allocations(read_table(spark, base, "vouchers"), read_table(spark, base, "bank_instruments"),
                                     ["date", "cancelled", "optional"]).where(f"{COUNTS} AND date IS NOT NULL")
    instruments = sinks.staged(instruments.drop("cancelled", "optional"))
    _write_report(bank.uncleared_instruments(instruments, last), reports, "uncleared_instruments")
    return bank.bank_reconciliation(instruments, _entries(spark, base, "date").where("date IS NOT NULL"), _openings(spark, base), first, last)


def _supplies(spark: SparkSession, base: str, **lists: Column) -> tuple[DataFrame, DataFrame]:
    """Outward supplies, written once with the ``lists`` a report needs, and their invoice lines.

    Other vouchers are compared too, as a newer version may not be a supply, but without their lists.
    """
    lists = {"inventory_entries": E.stock_lines(), **lists}
    kept = ["date", "voucher_type", "tax", "cancelled", "optional", *[F.when(gst.is_supply(), c).alias(name) for name, c in lists.items()]]
    supplied = sinks.staged(gst.supplies(V.current_vouchers(read_table(spark, base, "vouchers"), kept)))
    return supplied, sales.invoice_lines(supplied, read_table(spark, base, "stock_items"), supplied)


def hsn_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    """Outward supplies per month, HSN code and unit for the GST return."""
    return gst.hsn_sales_summary(*_supplies(spark, base), stock_master_load(spark, base))


def gst_return_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Booked output tax against the tax of invoice lines, per month."""
    supplied, lines = _supplies(spark, base, ledger_entries=E.ledger_lines())
    return gst.gst_return_reconciliation(supplied, E.accounting_entries(supplied, supplied), lines)


def gst_sales_register(spark: SparkSession, base: str) -> DataFrame:
    """Supplies to registered buyers one by one, all others per month and state."""
    kept = ["date", "voucher_type", "voucher_number", "subtotal", "cancelled", "optional", F.col("buyer_state").alias("state"), E.ledger_lines()]
    supplied = sinks.staged(gst.supplies(V.current_vouchers(read_table(spark, base, "vouchers"), [*kept, V.party_columns()[0]])))
    return gst.gst_sales_register(supplied, E.accounting_entries(supplied, supplied))


def profit_and_loss(spark: SparkSession, base: str, reports: str | None = None) -> DataFrame:
    """Income and expense per month and top account group; entries whose ledger has no known group are written as a report."""
    entries = sinks.staged(_entries(spark, base, "date").select("voucher_key", "position", "ledger_lower", "date", "amount"))
    change = costing.stock_value_change(closing_stock_snapshot(read_table(spark, base, "closing_stock")), read_table(spark, base, "stock_items"))
    booked, unplaced = ledgers.profit_and_loss(entries, _openings(spark, base), read_table(spark, base, "ledger_groups"), change)
    _write_report(unplaced, reports, "entries_without_group")
    return booked


def stock_ageing(spark: SparkSession, base: str, as_of: date = LAST_DAY) -> DataFrame:
    """How long the stock on hand has been lying there, per item."""
    return costing.stock_ageing(_lines(spark, base), closing_stock_snapshot(read_table(spark, base, "closing_stock")), as_of)


def items_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of items that customers buy on one invoice."""
    return sales.items_bought_together(_lines(spark, base).where(F.lower("voucher_type").isin(*ledgers.SALES_TYPES)))


def voucher_edit_log(spark: SparkSession, base: str) -> DataFrame:
    """What changed in each voucher from one revision to the next."""
    return V.voucher_edit_log(read_table(spark, base, "vouchers"))


def payroll_register(spark: SparkSession, base: str, reports: str | None = None) -> DataFrame:
    """Pay and attendance per month and employee; employees and pay heads without a master are written as a report."""
    register, missing = payroll.payroll_register(read_table(spark, base, "payroll_vouchers"), read_table(spark, base, "payroll_masters"))
    _write_report(missing, reports, "missing_payroll_masters")
    return register


def apply_unallocated_receipts(spark: SparkSession, base: str, reports: str | None = None) -> DataFrame:
    """Open bills after the customer's free money has paid the oldest; what is left of it is written as a report."""
    moves = sinks.staged(receivables.bill_movements(read_table(spark, base, "vouchers"), read_table(spark, base, "opening_bills"), on_account=True))
    bills, left = receivables.apply_unallocated_receipts(moves)
    _write_report(left, reports, "unused_credit")
    return bills
