"""Voucher jobs over a base folder of landed tables.

Each function takes a Spark session and the folder holding the landed
Parquet tables and returns the job's result as a DataFrame with stable
column names and types; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from khata.operators import entries as E
from khata.operators import vouchers as V
from khata.operators.payroll import payroll_entries
from khata.sources import read_table


def _vouchers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "vouchers")


def voucher_facts(spark: SparkSession, base: str) -> DataFrame:
    """The voucher fact table: current version of each voucher, typed and resolved."""
    return V.voucher_facts(_vouchers(spark, base))


def sales_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Signed subtotal, tax and total of each current voucher."""
    return V.sales_amounts(_vouchers(spark, base))


def voucher_keys(spark: SparkSession, base: str) -> DataFrame:
    """Stable key and its source for every landed voucher row."""
    return V.voucher_keys(_vouchers(spark, base))


def dedup_vouchers(spark: SparkSession, base: str) -> DataFrame:
    """Surviving landed row per voucher key and how many rows shared the key."""
    return V.dedup_vouchers(_vouchers(spark, base))


def party_details(spark: SparkSession, base: str) -> DataFrame:
    """Party tax id, postal code and city of each current voucher."""
    return V.party_details(_vouchers(spark, base))


def accounting_entries(spark: SparkSession, base: str) -> DataFrame:
    """Typed ledger entries of current vouchers with debit and credit split."""
    return E.accounting_entries(_vouchers(spark, base))


def dedup_entries(spark: SparkSession, base: str) -> DataFrame:
    """Ledger entries under the strict first-per-value rule, with absorbed copies."""
    return E.dedup_entries(_vouchers(spark, base))


def inventory_entries(spark: SparkSession, base: str) -> DataFrame:
    """Typed stock lines of current vouchers."""
    return E.inventory_entries(_vouchers(spark, base)).drop("raw_qty", "raw_rate")


def bill_allocations(spark: SparkSession, base: str) -> DataFrame:
    """Named bill allocations of current vouchers with their ledger."""
    return E.bill_allocations(_vouchers(spark, base)).drop("date", "cancelled")


def cost_centre_allocations(spark: SparkSession, base: str) -> DataFrame:
    """Named cost-centre allocations of current vouchers."""
    return E.cost_centre_allocations(_vouchers(spark, base)).drop("cancelled")


def batch_allocations(spark: SparkSession, base: str) -> DataFrame:
    """Named batches of stock lines with dates and warehouse."""
    return E.batch_allocations(_vouchers(spark, base))


def cost_category_allocations(spark: SparkSession, base: str) -> DataFrame:
    """Allocated amounts by ledger, category and cost centre."""
    return E.cost_category_allocations(_vouchers(spark, base))


def bank_allocations(spark: SparkSession, base: str) -> DataFrame:
    """Payment instrument and bank clearing date per ledger entry of current vouchers."""
    return E.bank_allocations(_vouchers(spark, base), read_table(spark, base, "bank_instruments"))


def inventory_accounting_entries(spark: SparkSession, base: str) -> DataFrame:
    """Ledger entries of stock vouchers with their allocation type."""
    return E.inventory_accounting_entries(_vouchers(spark, base), read_table(spark, base, "purchase_costs"))


def clean_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Every ledger entry amount read as money, with an unreadable flag."""
    return V.clean_amounts(_vouchers(spark, base))


def clean_dates(spark: SparkSession, base: str) -> DataFrame:
    """Every voucher date read from its mixed layouts, with fiscal year start."""
    return V.clean_dates(_vouchers(spark, base))


def unparsed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Stock lines whose quantity or rate cannot be read."""
    from khata.operators.sales import unparsed_lines as lines

    return lines(_vouchers(spark, base))


def daily_voucher_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count and absolute mirror amount per day and voucher type."""
    from khata.operators.reports import daily_voucher_summary as summary

    return summary(V.current_vouchers(_vouchers(spark, base), ["date", "voucher_type", "cancelled", "mirror_amount"]))


def extract_payroll(spark: SparkSession, base: str) -> DataFrame:
    """Pay-head and attendance lines per employee of current payroll vouchers."""
    return payroll_entries(read_table(spark, base, "payroll_vouchers"), read_table(spark, base, "payroll_masters"))
