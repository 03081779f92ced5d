"""Jobs that keep a mirror of the books: invoice lines, voucher windows, masters and postal codes.

Each job writes under ``warehouse`` on shared storage and can be run again: the
same inputs leave the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from khata.operators import entries as E
from khata.operators import merges as W
from khata.operators.sales import invoice_lines, ledger_master_customers, unparsed_lines
from khata.plans import jobs, loads, masters
from khata.plans.jobs import _log_run, _t
from khata.sources import postal, read_table, sinks


def run_invoice_lines(spark: SparkSession, base: str, warehouse: str, span: tuple[date, date] | None = None) -> None:
    """Replace the stored lines of every invoice, or of those dated in ``span``; one that has no lines now loses its old ones.

    Lines whose quantity or rate cannot be read are stored too and also written as a report.
    """
    jobs.load_vouchers(spark, base, warehouse)
    current = sinks.read_current(spark, _t(warehouse, "vouchers"), span=span)
    if span:
        current = current.filter(F.col("date").between(*map(F.lit, span)))
    invoices = sinks.staged(current.select(F.col("voucher_key").alias("invoice_id"), F.trunc("date", "month").alias("month")))
    lines = invoice_lines(current, read_table(spark, base, "stock_items"), current).join(invoices, "invoice_id")
    keys = invoices.select("invoice_id")
    sinks.merge_months(lines, _t(warehouse, "invoice_lines"), keys,
                       lambda stored, batch: W.replace_children(stored, batch, keys, "invoice_id"), months=sinks.months_of(invoices))
    sinks.write_table(unparsed_lines(current, current), _t(warehouse, "unreadable_lines"))


#: Child tables of the mirror's vouchers.
CHILDREN = {
    "accounting_entries": E.accounting_entries, "inventory_entries": E.inventory_entries, "bill_allocations": E.bill_allocations,
    "cost_centre_allocations": E.cost_centre_allocations, "batch_allocations": E.batch_allocations,
}


def run_transaction_sync(spark: SparkSession, base: str, warehouse: str, start: date, end: date) -> None:
    """Replace a date window of the mirror's voucher headers and of their five child tables.

    Days whose fetch failed keep what is stored. Only the months of the window,
    and those that a voucher leaves for it, are read and written. Headers are
    written last, so a run that died half-way is mended by the next one.
    """
    started = datetime.now(timezone.utc)
    jobs.load_vouchers(spark, base, warehouse)
    current = sinks.read_current(spark, _t(warehouse, "vouchers"), span=(start, end))
    fetch_log = read_table(spark, base, "fetch_log")
    headers = sinks.staged(loads.mirror_headers(current, current))
    stored = sinks.read_current(spark, _t(warehouse, "mirror_vouchers"), headers.where(F.lit(False)))
    month, window = F.trunc("date", "month").alias("month"), sinks.months_between(start, end)

    def keys(df: DataFrame) -> DataFrame:
        return loads.mark_window(df, fetch_log, start, end).filter("in_window").select(F.col("guid").alias("voucher_key"), month)

    fresh = sinks.staged(keys(headers))
    replaced = sinks.staged(keys(stored).unionByName(fresh).select("voucher_key").distinct())
    months = sinks.months_of(fresh)
    for name, rows_of in CHILDREN.items():
        sinks.merge_months(rows_of(current, current).join(fresh, "voucher_key"), _t(warehouse, f"mirror_{name}"), replaced,
                           lambda old, batch: W.replace_children(old, batch, replaced, "voucher_key"), window, months)
    sinks.merge_months(
        headers.join(fresh.select(F.col("voucher_key").alias("guid"), "month"), "guid"), _t(warehouse, "mirror_vouchers"),
        fresh.select(F.col("voucher_key").alias("guid")),
        lambda old, _: loads.transaction_sync(old, headers, fetch_log, start, end).select("*", month), window, months)
    _log_run(spark, warehouse, "transaction_sync", started, "ok", None)


# Each master table of the mirror: the job that reads it, its key, and the columns in which a null erases nothing.
MASTER_TABLES: dict[str, tuple[Callable[[SparkSession, str], DataFrame], str, tuple[str, ...]]] = {
    "ledgers": (masters.master_sync, "guid", ("gstin", "pincode", "city")),
    "account_classes": (masters.extract_ledger_groups, "guid", ()),
    "stock_items": (masters.stock_master_load, "item_id", ("uom", "hsn")),
    "units": (masters.extract_units, "name", ()),
    "godowns": (masters.extract_godowns, "name", ()),
    "cost_centres": (masters.extract_cost_centres, "name", ()),
    "cost_categories": (masters.extract_cost_categories, "name", ()),
    "voucher_types": (masters.extract_voucher_types, "name", ()),
    "currencies": (masters.extract_currencies, "name", ()),
    "stock_categories": (masters.extract_stock_categories, "name", ()),
    "company": (masters.extract_company, "name", ()),
}
GROUP_TABLES = ("ledger_groups", "stock_groups")


def run_group_load(spark: SparkSession, base: str, warehouse: str, table: str) -> None:
    """Merge landed groups into the stored ones by GUID, else by name, so a renamed group keeps its row.

    A group that claims a name which another one holds is written to ``rejected_<table>``.
    """
    batch, path = masters.landed_groups(spark, base, table), _t(warehouse, f"mirror_{table}")
    stored = sinks.read_current(spark, path, batch.drop("_o").where(F.lit(False)))
    groups, rejects = W.upsert_groups_by_guid_or_name(stored, batch)
    sinks.write_table(rejects, _t(warehouse, f"rejected_{table}"))
    sinks.write_table(groups, path)


def run_master_load(spark: SparkSession, base: str, warehouse: str, name: str) -> None:
    """Upsert one master table of the mirror by its key."""
    rows_of, key, keep_known = MASTER_TABLES[name]
    jobs.merge_table(rows_of(spark, base), warehouse, f"mirror_{name}", [key], keep_known)


def run_master_sync(spark: SparkSession, base: str, warehouse: str) -> list[str]:
    """Upsert every master table and return the names of those that failed.

    A table that fails keeps its stored rows, its error goes to the run log, and
    the others are still loaded.
    """
    failed = []
    for name in (*GROUP_TABLES, *MASTER_TABLES):
        started = datetime.now(timezone.utc)
        try:
            (run_group_load if name in GROUP_TABLES else run_master_load)(spark, base, warehouse, name)
        except Exception as error:
            failed.append(name)
            _log_run(spark, warehouse, f"master_sync {name}", started, "failed", None, str(error))
        else:
            _log_run(spark, warehouse, f"master_sync {name}", started, "ok", None)
    return failed


def run_customer_groups(spark: SparkSession, base: str, warehouse: str) -> None:
    """Set each customer's account group to that of its ledger; customers without one keep what is stored."""
    groups = ledger_master_customers(read_table(spark, base, "vouchers"), read_table(spark, base, "ledgers"))
    jobs.merge_table(groups, warehouse, "customer_groups", ["customer_id"], ("ledger_group_name",))


def run_full_sync(spark: SparkSession, base: str, warehouse: str) -> list[str]:
    """Rebuild the whole mirror: masters, opening bills, vouchers with their child tables, and stock snapshots.

    Returns the masters that failed. A second run over the same exports changes no row.
    """
    failed = run_master_sync(spark, base, warehouse)
    jobs.load_opening_bills(spark, base, warehouse)
    jobs.run_closing_stock_snapshot(spark, base, warehouse)
    jobs.load_vouchers(spark, base, warehouse)
    current = sinks.read_current(spark, _t(warehouse, "vouchers")).withColumn("month", F.trunc("date", "month"))
    months = sinks.months_of(current)
    both = E.has_both_lists()
    for name, rows_of in CHILDREN.items():
        if name == "accounting_entries":
            # Only vouchers with both lists of entries are shuffled to find those that are repeated.
            compared = rows_of(current, current.where(both), keep=["month"]).hint("rebalance", F.col("month"))
            rows = rows_of(current, current.where(~both), keep=["month"], repeats=False).unionByName(compared)
        else:
            rows = rows_of(current, current, keep=["month"])
        sinks.replace_months(rows, _t(warehouse, f"mirror_{name}"), months)
    sinks.replace_months(loads.mirror_headers(current, current).select("*", F.trunc("date", "month").alias("month")), _t(warehouse, "mirror_vouchers"), months)
    return failed


def run_pincode_load(spark: SparkSession, base: str, warehouse: str) -> tuple[int, int]:
    """Upsert the postal-code dimension; returns how many codes were inserted and updated."""
    codes = postal.pincode_load(read_table(spark, base, "postal_codes"))
    stored = sinks.read_current(spark, _t(warehouse, "pincodes"), codes.where(F.lit(False)))
    counts = W.merge_counts(stored, codes, ["pincode"]).first()
    jobs.merge_table(codes, warehouse, "pincodes", ["pincode"])
    return counts["inserted"], counts["updated"]


# --- entry points over a base folder: each writes a warehouse of its own ------------


def master_sync(spark: SparkSession, base: str) -> DataFrame:
    """The ledger master after all masters were synced."""
    warehouse = jobs.new_warehouse(spark)
    run_master_sync(spark, base, warehouse)
    return jobs.latest(spark, warehouse, "mirror_ledgers")


def ledger_master_load(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's account group, after account groups were merged."""
    warehouse = jobs.new_warehouse(spark)
    run_group_load(spark, base, warehouse, "ledger_groups")
    run_customer_groups(spark, base, warehouse)
    return jobs.latest(spark, warehouse, "customer_groups")


def stock_master_load(spark: SparkSession, base: str) -> DataFrame:
    """Stock items with brand, unit and tax code, after groups were merged; items that name a missing group are written as a report."""
    warehouse = jobs.new_warehouse(spark)
    run_group_load(spark, base, warehouse, "stock_groups")
    run_master_load(spark, base, warehouse, "stock_items")
    sinks.write_table(masters.orphan_items(spark, base), _t(warehouse, "items_without_group"))
    return jobs.latest(spark, warehouse, "mirror_stock_items")


def upsert_groups_by_guid_or_name(spark: SparkSession, base: str) -> DataFrame:
    """Stock groups merged into an empty table by GUID, else by name; clashes are written to rejects."""
    warehouse = jobs.new_warehouse(spark)
    run_group_load(spark, base, warehouse, "stock_groups")
    return jobs.latest(spark, warehouse, "mirror_stock_groups")


def mirror_full_sync(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of every table of a mirror rebuilt from scratch."""
    warehouse = jobs.new_warehouse(spark)
    run_full_sync(spark, base, warehouse)
    tables = [f"mirror_{name}" for name in (*GROUP_TABLES, *MASTER_TABLES, *CHILDREN, "vouchers")] + ["opening_bills", "closing_stock"]
    counts = [jobs.latest(spark, warehouse, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t in tables]
    return reduce(DataFrame.unionByName, counts)
