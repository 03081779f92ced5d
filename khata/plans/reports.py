"""Sales, tax, ledger and data-quality reports over a base folder of landed tables."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from khata.operators import entries as E
from khata.operators import hierarchy as H
from khata.operators import ledgers as L
from khata.operators import masters as M
from khata.operators import quality as Q
from khata.operators import reports as RP
from khata.operators import sales as S
from khata.operators import vouchers as V
from khata.sources import documents as D
from khata.sources import read_table
from khata.sources.sinks import staged

# Fetches before this instant form the earlier extract in the comparison reports.
DEFAULT_CUTOFF = datetime(2023, 4, 1, tzinfo=timezone.utc)


# Facts that sales and tax reports read.
SALES = ("voucher_type", "date", "party", "total", "is_cancelled")
TAXED = (*SALES, "subtotal", "tax")


def _v(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "vouchers")


def _facts(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return V.voucher_facts(_v(spark, base), *columns)


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return S.invoice_lines(_v(spark, base), read_table(spark, base, "stock_items"))


def _facts_and_lines(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Voucher facts and invoice lines out of one current-version step."""
    vch = _v(spark, base)
    cur = V.current_vouchers(vch, [*V.FACT_COLUMNS, "inventory_entries"])
    return V.facts_of(cur), S.invoice_lines(vch, read_table(spark, base, "stock_items"), cur)


def _facts_lines_and_customers(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Voucher facts, invoice lines and customers; the current vouchers are written once and all three read that."""
    vch = _v(spark, base)
    cur = staged(V.current_vouchers(vch, [*V.FACT_COLUMNS, *V.party_columns(), "inventory_entries"]))
    return V.facts_of(cur), S.invoice_lines(vch, read_table(spark, base, "stock_items"), cur), S.customer_dimension(vch, cur)


def invoice_line_load(spark: SparkSession, base: str) -> DataFrame:
    """Invoice line facts with item id, quantity, rate, basic, allocated tax and total."""
    return _lines(spark, base).select(*S.LINE_COLUMNS)


def sales_by_customer(spark: SparkSession, base: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Distinct invoices and sales per customer, largest first."""
    return RP.sales_by_customer(_facts(spark, base, *SALES), start, end)


def top_selling_items(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Top items by revenue with quantity and invoice count."""
    facts, lines = _facts_and_lines(spark, base)
    return RP.top_selling_items(lines, facts, None, None, k)


def customer_line_summary(spark: SparkSession, base: str) -> DataFrame:
    """Invoices, lines and line total per customer."""
    return RP.customer_line_summary(*_facts_and_lines(spark, base))


def _groups(spark: SparkSession, base: str) -> DataFrame:
    return S.assign_customer_groups(_v(spark, base), read_table(spark, base, "ledgers"))


def sales_by_ledger_group(spark: SparkSession, base: str) -> DataFrame:
    """Customers, invoices and sales per customer account group."""
    return RP.sales_by_ledger_group(_facts(spark, base, *SALES), _groups(spark, base))


def group_customer_sales(spark: SparkSession, base: str, group: str = "Debtors - Punjab",
                         start: date | None = date(2021, 4, 1)) -> DataFrame:
    """Customers of one account group with tax id, city, invoices and sales."""
    vch = _v(spark, base)
    return RP.group_customer_sales(
        _facts(spark, base, *SALES), _groups(spark, base), S.customer_dimension(vch), group, start)


def net_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales, returns and net of all non-cancelled vouchers."""
    return RP.net_sales(_facts(spark, base, "voucher_type", "total", "is_cancelled"))


def customer_tax_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, subtotal, tax and total per customer for Invoice vouchers."""
    return RP.customer_tax_summary(_facts(spark, base, *TAXED))


def daily_tax_report(spark: SparkSession, base: str) -> DataFrame:
    """Taxable amount, tax and gross per day."""
    return RP.daily_tax_report(_facts(spark, base, *TAXED))


def effective_tax_rate(spark: SparkSession, base: str) -> DataFrame:
    """Effective tax rate per customer."""
    return RP.effective_tax_rate(_facts(spark, base, *TAXED))


def largest_invoices(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The largest invoices with their tax percentage."""
    return RP.largest_invoices(_facts(spark, base, *TAXED), k)


def repeat_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers with more than one voucher."""
    return RP.repeat_customers(_facts(spark, base, "party"))


def voucher_type_totals(spark: SparkSession, base: str) -> DataFrame:
    """Count and total per voucher type."""
    return RP.voucher_type_totals(_facts(spark, base, "voucher_type", "total"))


def zero_amount_audit(spark: SparkSession, base: str) -> DataFrame:
    """Zero and non-zero totals per voucher type."""
    return RP.zero_amount_audit(_facts(spark, base, "voucher_type", "total"))


def tax_identity_check(spark: SparkSession, base: str) -> DataFrame:
    """Subtotal plus tax against total for returns."""
    return RP.tax_identity_check(_facts(spark, base, "voucher_type", "subtotal", "tax", "total"))


def invoices_without_lines(spark: SparkSession, base: str, as_of: date = date(2024, 3, 31)) -> DataFrame:
    """Recent sales invoices without lines."""
    return RP.invoices_without_lines(*_facts_and_lines(spark, base), as_of)


def sales_line_detail(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    """Invoice lines with date and customer, newest first."""
    facts, lines, customers = _facts_lines_and_customers(spark, base)
    return RP.sales_line_detail(lines, facts, customers, None, None, limit)


def ledger_balances(spark: SparkSession, base: str) -> DataFrame:
    """Opening, debits, credits, net and closing balance per ledger."""
    openings = L.ledger_openings(read_table(spark, base, "ledgers"), read_table(spark, base, "opening_bills"))
    return L.ledger_balances(openings, E.accounting_entries(_v(spark, base))).drop("parent")


# --- reconciliation and quality ----------------------------------------------------


def _split(spark: SparkSession, base: str, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    vch = _v(spark, base)
    return vch.filter(F.col("fetched_at") < F.lit(cutoff)), vch


def compare_extracts(spark: SparkSession, base: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Keyed diff between the extract fetched before a cutoff and the full extract."""
    early, full = _split(spark, base, cutoff)
    compared = ["revision", "total", "party", "date", "is_cancelled"]
    return RP.compare_extracts(V.voucher_facts(early, *compared), V.voucher_facts(full, *compared))


def monthly_reconciliation(spark: SparkSession, base: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Monthly loaded totals against a fresh source summary."""
    early, full = _split(spark, base, cutoff)
    summed = ["voucher_type", "date", "total"]
    return RP.monthly_reconciliation(V.voucher_facts(early, *summed), V.voucher_facts(full, *summed))


def orphan_lines(spark: SparkSession, base: str) -> DataFrame:
    """Stock lines of landed rows whose voucher reached no loaded invoice."""
    vch = _v(spark, base)
    return Q.orphan_lines(V.landed_vouchers(vch), V.voucher_facts(vch, "date"))


def reconcile_load(spark: SparkSession, base: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Processed against stored header and line counts."""
    vch = _v(spark, base)
    kept = ["date", "tax", "inventory_entries"]
    landed = staged(V.landed_vouchers(vch).select("voucher_key", "revision", "fetched_at", "doc_id", "position", *kept))
    cur = staged(V.current_versions(landed, kept))
    stored = S.invoice_lines(vch, read_table(spark, base, "stock_items"), cur)
    return Q.reconcile_load(landed, cur, E.inventory_entries(vch, cur), stored, start, end)


def daily_load_volume(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Landed rows and vouchers per load date, latest first."""
    return Q.daily_load_volume(V.landed_vouchers(_v(spark, base)), days)


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, date span and highest revision per landed table."""
    names = ["vouchers", "ledgers", "stock_items", "opening_bills", "closing_stock"]
    return Q.table_profile({n: read_table(spark, base, n) for n in names})


def load_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest run, duration, error and staleness per feed."""
    return Q.load_status(read_table(spark, base, "fetch_log"))


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Key, not-null and reference rule violations across the built tables."""
    facts, lines, customers = _facts_lines_and_customers(spark, base)
    return Q.constraint_violations(
        read_table(spark, base, "opening_bills"), M.current_ledgers(read_table(spark, base, "ledgers")), facts, lines, customers)


def master_coverage(spark: SparkSession, base: str) -> DataFrame:
    """One row of master-data counts."""
    sg = read_table(spark, base, "stock_groups")
    items = M.current_items(read_table(spark, base, "stock_items"))
    units = M.extract_units(D.scan_master_records(read_table(spark, base, "raw_exports")))
    return Q.master_coverage(H.flag_brands(sg), units, items, H.item_brands(items, sg), _groups(spark, base))


def gst_output_summary(spark: SparkSession, base: str) -> DataFrame:
    """Tax collected and reversed per GST ledger and month."""
    return RP.gst_output_summary(E.accounting_entries(_v(spark, base), keep=["date", "cancelled"]))


def cash_flow_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Receipts and payments per month on each bank and cash ledger."""
    roots = H.group_roots(read_table(spark, base, "ledger_groups"))
    cash = RP.money_ledgers(M.current_ledgers(read_table(spark, base, "ledgers")), roots)
    return RP.cash_flow_by_month(E.accounting_entries(_v(spark, base), keep=["date", "cancelled"]), cash)
