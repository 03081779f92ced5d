"""Master-data jobs: typed masters, ledgers, items, group trees and postal codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from khata.operators import hierarchy as H
from khata.operators import masters as M
from khata.operators import sales as S
from khata.operators.vouchers import voucher_facts
from khata.sources import documents as D
from khata.sources import postal as P
from khata.sources import read_table, source_order


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _records(spark: SparkSession, base: str) -> DataFrame:
    return D.scan_master_records(_t(spark, base, "raw_exports"))


# --- documents ---------------------------------------------------------------------


def sanitize_documents(spark: SparkSession, base: str) -> DataFrame:
    """Export bodies with forbidden characters removed and bare ampersands escaped."""
    return D.sanitize_documents(_t(spark, base, "raw_exports")).select("doc_id", "body")


def validate_responses(spark: SparkSession, base: str) -> DataFrame:
    """Each export document marked ok or failed with the reason."""
    return D.validate_responses(_t(spark, base, "raw_exports")).select("doc_id", "entity", "status", "error")


def regroup_flat_records(spark: SparkSession, base: str) -> DataFrame:
    """Flat sibling-tag exports cut into one record per NAME tag."""
    return D.regroup_flat_records(_t(spark, base, "raw_exports"))


def scan_master_records(spark: SparkSession, base: str) -> DataFrame:
    """Master records of accepted documents in either layout."""
    return _records(spark, base).select("doc_id", "record_no", "entity", "name", "guid", "fields")


def extract_units(spark: SparkSession, base: str) -> DataFrame:
    """Typed unit-of-measure master."""
    return M.extract_units(_records(spark, base))


def extract_currencies(spark: SparkSession, base: str) -> DataFrame:
    """Typed currency master."""
    return M.extract_currencies(_records(spark, base))


def extract_godowns(spark: SparkSession, base: str) -> DataFrame:
    """Typed warehouse master."""
    return M.extract_godowns(_records(spark, base))


def extract_cost_centres(spark: SparkSession, base: str) -> DataFrame:
    """Typed cost-centre tree."""
    return M.extract_cost_centres(_records(spark, base))


def extract_voucher_types(spark: SparkSession, base: str) -> DataFrame:
    """Typed voucher-type master."""
    return M.extract_voucher_types(_records(spark, base))


def extract_stock_categories(spark: SparkSession, base: str) -> DataFrame:
    """Typed stock-category tree."""
    return M.extract_stock_categories(_records(spark, base))


def extract_cost_categories(spark: SparkSession, base: str) -> DataFrame:
    """Cost categories with allocation flags."""
    return M.extract_cost_categories(_records(spark, base))


def extract_company(spark: SparkSession, base: str) -> DataFrame:
    """Company profile with book dates."""
    return M.extract_company(_records(spark, base))


# --- ledgers and customers ---------------------------------------------------------


def opening_bill_load(spark: SparkSession, base: str) -> DataFrame:
    """Bill-wise opening balances, once per ledger and bill name."""
    return M.opening_bill_load(_t(spark, base, "opening_bills"))


def ledger_opening_balances(spark: SparkSession, base: str) -> DataFrame:
    """Total and count of opening bills per ledger."""
    return M.ledger_opening_balances(_t(spark, base, "opening_bills"))


def rebase_opening_balances(spark: SparkSession, base: str) -> DataFrame:
    """Ledger opening balances replaced by the sum of their opening bills."""
    return M.rebase_opening_balances(_t(spark, base, "ledgers"), _t(spark, base, "opening_bills"))


def master_sync(spark: SparkSession, base: str) -> DataFrame:
    """The ledger master after a sync by GUID, with rebased opening balances."""
    return M.master_sync_ledgers(_t(spark, base, "ledgers"), _t(spark, base, "opening_bills"))


def customer_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Customers with their latest known tax id, postal code and city."""
    return S.customer_dimension(_t(spark, base, "vouchers"))


def assign_customer_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's account group from the ledger of the same name."""
    return S.assign_customer_groups(_t(spark, base, "vouchers"), _t(spark, base, "ledgers"))


def ledger_master_load(spark: SparkSession, base: str) -> DataFrame:
    """Customers with their account group, matched exactly, then ignoring case."""
    return S.ledger_master_customers(_t(spark, base, "vouchers"), _t(spark, base, "ledgers"))


def infer_ledger_groups(spark: SparkSession, base: str) -> DataFrame:
    """Account groups made from ledger parents."""
    return H.infer_ledger_groups(M.current_ledgers(_t(spark, base, "ledgers")))


def group_paths(spark: SparkSession, base: str) -> DataFrame:
    """Depth, path and indented label of each account group reachable from a root."""
    return H.group_paths(_t(spark, base, "ledger_groups"))


def root_children(spark: SparkSession, base: str, tree: str = "ledger", limit: int | None = None) -> DataFrame:
    """Each root group with its direct children."""
    groups = _t(spark, base, "ledger_groups" if tree == "ledger" else "stock_groups")
    if tree != "ledger":
        groups = H.current_groups(groups)
    return H.root_children(groups, limit)


# --- stock ---------------------------------------------------------------------------


def _items(spark: SparkSession, base: str) -> DataFrame:
    return M.current_items(_t(spark, base, "stock_items"))


def group_roots(spark: SparkSession, base: str) -> DataFrame:
    """Root of every stock group; cycles give NULL."""
    return H.group_roots(_t(spark, base, "stock_groups"))


def item_brands(spark: SparkSession, base: str) -> DataFrame:
    """Each item's brand within ten steps up its group chain."""
    return H.item_brands(_items(spark, base), _t(spark, base, "stock_groups"))


def items_per_brand(spark: SparkSession, base: str) -> DataFrame:
    """Distinct items per brand."""
    return H.items_per_brand(item_brands(spark, base))


def flag_brands(spark: SparkSession, base: str) -> DataFrame:
    """Stock groups with a brand flag."""
    return H.flag_brands(_t(spark, base, "stock_groups"))


def filter_by_brands(spark: SparkSession, base: str, brands: tuple[str, ...] = ("Aravel Brand", "bhoomi tools")) -> DataFrame:
    """Stock groups and items under the chosen brand roots."""
    return H.filter_by_brands(_t(spark, base, "stock_groups"), _items(spark, base), list(brands))


def delete_brand_subtrees(spark: SparkSession, base: str, brands: tuple[str, ...] = ("Aravel Brand",)) -> DataFrame:
    """Groups and items left after removing the named brand subtrees."""
    return H.delete_brand_subtrees(_t(spark, base, "stock_groups"), _items(spark, base), list(brands))


def orphan_items(spark: SparkSession, base: str) -> DataFrame:
    """Items naming a stock group that does not exist."""
    return H.orphan_items(_items(spark, base), _t(spark, base, "stock_groups"))


def upsert_items_keep_known(spark: SparkSession, base: str) -> DataFrame:
    """Items merged in revision order, never erasing a known unit or tax code."""
    return M.items_keep_known(_t(spark, base, "stock_items"))


def stock_master_load(spark: SparkSession, base: str) -> DataFrame:
    """Items with their brand and the latest known unit and tax code."""
    known = M.items_keep_known(_t(spark, base, "stock_items"), hsn_from_details=True)
    brands = item_brands(spark, base).select("item_id", "brand")
    return known.join(brands, known["guid"] == brands["item_id"], "left").select(
        F.col("guid").alias("item_id"), "name", F.col("parent").alias("parent_name"), "brand",
        F.col("base_units").alias("uom"), F.col("hsn_code").alias("hsn"),
    )


def item_catalog_export(spark: SparkSession, base: str) -> DataFrame:
    """The item catalogue rows in export order: items with a group, by brand then name."""
    items = stock_master_load(spark, base).filter(F.col("parent_name").isNotNull())
    return items.select(
        "brand", "name", F.col("item_id").alias("sku"), "uom", "hsn", F.col("parent_name").alias("parent_group")
    ).orderBy(F.col("brand").asc_nulls_last(), F.col("name").asc())


def landed_groups(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Group versions of ``stock_groups`` or ``ledger_groups`` in landed order (``_o``), ready to be merged."""
    groups = _t(spark, base, table)
    return groups.select(M.blank_to_null("guid").alias("guid"), M.strip_ws("name").alias("name"), M.blank_to_null("parent").alias("parent"),
                         M.revision("alter_id").alias("alter_id"), source_order(groups).alias("_o"))


def extract_ledger_groups(spark: SparkSession, base: str) -> DataFrame:
    """Typed account-group master with class flags and primary group."""
    return M.extract_ledger_groups(_t(spark, base, "ledger_groups"))


def stock_valuations(spark: SparkSession, base: str) -> DataFrame:
    """Opening batches per item, and the dated value of the stock ledger."""
    from khata.operators.stock import stock_valuations as valuations

    return valuations(_t(spark, base, "closing_stock"))


def extract_item_rate_history(spark: SparkSession, base: str) -> DataFrame:
    """Dated tax rates, standard costs and standard prices per stock item."""
    from khata.operators.stock import item_rate_history

    return item_rate_history(_t(spark, base, "item_rates"))


def closing_stock_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Closing stock per date, item and warehouse, batches summed."""
    from khata.operators.stock import closing_stock_snapshot as snapshot

    return snapshot(_t(spark, base, "closing_stock"))


# --- postal codes ------------------------------------------------------------------


def pincode_load(spark: SparkSession, base: str) -> DataFrame:
    """Postal-code dimension from the postal reference table."""
    return P.pincode_load(_t(spark, base, "postal_codes"))


def pincode_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Codes per state and NULL counts per column."""
    return P.pincode_completeness(pincode_load(spark, base))


def nearest_pincodes(spark: SparkSession, base: str, lat: float = 19.07, lon: float = 72.88, k: int = 10) -> DataFrame:
    """The ``k`` postal codes nearest a point."""
    return P.nearest_pincodes(pincode_load(spark, base), lat, lon, k)


def customer_geography(spark: SparkSession, base: str) -> DataFrame:
    """District and state of customers that have a postal code."""
    return P.customer_geography(customer_dimension(spark, base), pincode_load(spark, base))


def lookup_rows(spark: SparkSession, base: str, group: str = "Debtors - Punjab", ledger: str = "Shubhlabh Distributors (Central)",
                state: str = "Karnataka", invoice: str = "SL/23-24/%") -> DataFrame:
    """Five sorted listings, told apart by ``listing``.

    The item catalogue, the customers of an account group, the opening bills of a
    ledger, the postal codes of a state, and the invoices whose number fits a
    pattern (``%`` stands for any text). Names match without regard to case.
    """
    from khata.operators.reports import listing

    def is_(column: str, name: str) -> Column:
        return F.lower(column) == name.lower()

    vouchers = _t(spark, base, "vouchers")
    customers = S.assign_customer_groups(vouchers, _t(spark, base, "ledgers"), ignore_case_fallback=True)
    facts = voucher_facts(vouchers, "voucher_number", "voucher_type", "date", "party", "total")
    sales = F.lower("voucher_type").isin("sales", "invoice") & F.lower("voucher_number").like(invoice.lower())
    parts = [
        listing("item catalogue", item_catalog_export(spark, base), name="name", code="sku", belongs_to="parent_group"),
        listing("customers of a group", customers.where(is_("ledger_group_name", group)), name="customer_id", belongs_to="ledger_group_name"),
        listing("bills of a ledger", opening_bill_load(spark, base).where(is_("ledger", ledger)), name="name", belongs_to="ledger", date="bill_date",
                amount="opening_balance"),
        listing("postal codes of a state", pincode_load(spark, base).where(is_("state", state)), name="district", code="pincode", belongs_to="state"),
        listing("invoices by number", facts.where(sales), name="voucher_number", code="voucher_key", belongs_to="party", date="date", amount="total"),
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("listing", "name", "code")
