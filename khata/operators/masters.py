"""Master records: typed masters from documents, ledgers, items and opening bills.

Masters arrive as repeated versions (each fetch re-sends them, an edit raises
the revision). Every job here picks one version per key with a single
``max_by``/``min_by`` aggregation on an explicit ordering, so the result never
depends on partitioning or on which copy a shuffle delivers first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from khata.sources.tables import source_order
from khata.functions import (
    DATE_FORMATS,
    blank_to_null,
    flag,
    leading_int,
    money,
    parse_date,
    revision,
    strip_ws,
)

_MIN_LONG = -(2**63)
_MAX_LONG = 2**63 - 1


def _rev_or_min(c: Column) -> Column:
    return F.coalesce(c, F.lit(_MIN_LONG))


# --- masters from export documents -------------------------------------------------


def latest_master_records(records: DataFrame, entity: str) -> DataFrame:
    """One record per trimmed name of ``entity``: largest ALTERID (missing lowest),
    then latest fetch, then the last in its document."""
    recs = records.filter(F.col("entity") == entity).withColumn("name", strip_ws("name"))
    order = F.struct(
        _rev_or_min(revision(F.col("fields")["ALTERID"])).alias("r"),
        F.col("fetched_at").alias("f"),
        F.col("fetch_seq").alias("s"),
        F.col("record_no").alias("n"),
    )
    return (
        recs.groupBy("name")
        .agg(F.max_by(F.struct("guid", "fields"), order).alias("v"))
        .select("name", F.col("v.guid").alias("guid"), F.col("v.fields").alias("fields"))
    )


def _f(name: str) -> Column:
    return F.col("fields")[name]


def _alter_id() -> Column:
    return revision(_f("ALTERID")).alias("alter_id")


def extract_units(records: DataFrame) -> DataFrame:
    """Units of measure: original name, tax-report unit, simple flag, decimal places."""
    return latest_master_records(records, "units").select(
        "name", "guid",
        _f("ORIGINALNAME").alias("original_name"),
        _f("GSTREPUOM").alias("gst_rep_uom"),
        flag(_f("ISSIMPLEUNIT"), default=True, blank=None).alias("is_simple"),
        leading_int(_f("DECIMALPLACES"), 2).alias("decimal_places"),
        _alter_id(),
    )


def extract_currencies(records: DataFrame) -> DataFrame:
    """Currencies: symbol, decimal places (2 when missing) and decimal symbol ('.')."""
    return latest_master_records(records, "currencies").select(
        "name", "guid",
        _f("SYMBOL").alias("symbol"),
        leading_int(_f("DECIMALPLACES"), 2).alias("decimal_places"),
        F.coalesce(_f("DECIMALSYMBOL"), F.lit(".")).alias("decimal_symbol"),
    )


def address_text(list_xml: Column, single: Column) -> Column:
    """ADDRESS lines inside ADDRESS.LIST, trimmed, blanks dropped, joined by newline; else the single ADDRESS."""
    lines = F.filter(
        F.transform(F.regexp_extract_all(F.coalesce(list_xml, F.lit("")), F.lit(r"(?s)<ADDRESS>(.*?)</ADDRESS>"), 1),
                    lambda x: strip_ws(x)),
        lambda x: x != "",
    )
    joined = F.when(F.size(lines) > 0, F.array_join(lines, "\n"))
    return F.coalesce(joined, blank_to_null(single))


def extract_godowns(records: DataFrame) -> DataFrame:
    """Warehouses with parent and address."""
    return latest_master_records(records, "godowns").select(
        "name", "guid",
        blank_to_null(_f("PARENT")).alias("parent"),
        address_text(_f("ADDRESS.LIST"), _f("ADDRESS")).alias("address"),
        _alter_id(),
    )


def extract_cost_centres(records: DataFrame) -> DataFrame:
    """Cost-centre tree with category and revenue flag (true when missing)."""
    return latest_master_records(records, "cost_centres").select(
        "name", "guid",
        blank_to_null(_f("PARENT")).alias("parent"),
        _f("CATEGORY").alias("category"),
        flag(_f("ISREVENUE"), default=True, blank=True).alias("is_revenue"),
        _alter_id(),
    )


def extract_voucher_types(records: DataFrame) -> DataFrame:
    """Voucher types with parent type, numbering method and active flag (true when missing)."""
    return latest_master_records(records, "voucher_types").select(
        "name", "guid",
        blank_to_null(_f("PARENT")).alias("parent"),
        _f("NUMBERINGMETHOD").alias("numbering_method"),
        flag(_f("ISACTIVE"), default=True, blank=True).alias("is_active"),
        _alter_id(),
    )


def extract_stock_categories(records: DataFrame) -> DataFrame:
    """Stock-category tree."""
    return latest_master_records(records, "stock_categories").select(
        "name", "guid", blank_to_null(_f("PARENT")).alias("parent"), _alter_id()
    )


def extract_cost_categories(records: DataFrame) -> DataFrame:
    """Cost categories with their revenue and non-revenue allocation flags."""
    return latest_master_records(records, "cost_categories").select(
        "name", "guid",
        flag(_f("ALLOCATEREVENUE")).alias("allocate_revenue"),
        flag(_f("ALLOCATENONREVENUE")).alias("allocate_non_revenue"),
    )


def extract_company(records: DataFrame) -> DataFrame:
    """Company profile: book dates, phone and currency symbol from their alias tags."""
    return latest_master_records(records, "company").select(
        "name", "guid",
        parse_date(_f("STARTINGFROM"), DATE_FORMATS).alias("starting_from"),
        parse_date(_f("BOOKSFROM"), DATE_FORMATS).alias("books_from"),
        F.coalesce(_f("PHONENUMBER"), _f("PHONE")).alias("phone"),
        F.coalesce(_f("BASECURRENCYSYMBOL"), _f("CURRENCYSYMBOL")).alias("currency_symbol"),
    )


# --- ledgers -----------------------------------------------------------------------


def extract_ledger_groups(groups: DataFrame) -> DataFrame:
    """Account groups with their class flags and primary group, one row per named landed row.

    A group that names no primary group takes its parent.
    """
    parent = blank_to_null("parent")
    return groups.select(
        "guid", blank_to_null("name").alias("name"), parent.alias("parent"), F.coalesce(blank_to_null("primary_group"), parent).alias("primary_group"),
        revision("alter_id").alias("alter_id"), flag("is_revenue").alias("is_revenue"), flag("is_deemed_positive").alias("is_deemed_positive"),
    ).where("name IS NOT NULL")


def current_ledgers(ledgers: DataFrame) -> DataFrame:
    """One typed row per ledger guid: the largest revision, then the latest fetch.

    Names and parents are trimmed; the opening balance is read as money; the
    credit period is its leading number (0 when none); address lines are
    trimmed and joined by newline.
    """
    order = F.struct(_rev_or_min(revision("alter_id")).alias("r"), F.col("fetched_at").alias("f"))
    latest = ledgers.groupBy("guid").agg(F.max_by(F.struct(*[F.col(c) for c in ledgers.columns]), order).alias("v"))

    def v(c: str) -> Column:
        return F.col("v")[c]

    lines = F.filter(F.transform(F.coalesce(v("address_lines"), F.array()), lambda x: strip_ws(x)), lambda x: x != "")
    return latest.select(
        "guid",
        strip_ws(v("name")).alias("name"),
        blank_to_null(v("parent")).alias("parent"),
        revision(v("alter_id")).alias("alter_id"),
        money(v("opening_balance")).alias("opening_balance"),
        blank_to_null(v("gstin")).alias("gstin"),
        blank_to_null(v("pincode")).alias("pincode"),
        blank_to_null(v("city")).alias("city"),
        leading_int(v("credit_period"), 0).alias("credit_period"),
        flag(v("is_billwise_on")).alias("is_billwise_on"),
        F.when(F.size(lines) > 0, F.array_join(lines, "\n")).alias("address"),
    )


def ledger_by_name(ledgers: DataFrame, ignore_case: bool = False) -> DataFrame:
    """One ledger per trimmed name (or lower-case name): largest revision, then smallest guid.

    Returns ``(match_name, parent)``.
    """
    cur = current_ledgers(ledgers)
    key = F.lower("name") if ignore_case else F.col("name")
    order = F.struct(F.coalesce(-F.col("alter_id"), F.lit(_MAX_LONG)).alias("r"), F.col("guid").alias("g"))
    return cur.withColumn("match_name", key).groupBy("match_name").agg(F.min_by("parent", order).alias("parent"))


# --- opening bills -----------------------------------------------------------------


def with_source_order(df: DataFrame) -> DataFrame:
    """Adds ``_src_order``: the row's place in the landed files (file, then row)."""
    return df.select("*", source_order(df).alias("_src_order"))


def opening_bill_load(opening_bills: DataFrame) -> DataFrame:
    """Bill-wise opening balances, one row per (trimmed ledger, trimmed bill name).

    Of repeated keys the first in table order wins, so rerunning a load never
    doubles a bill.
    """
    src = with_source_order(opening_bills)
    typed = src.select(
        strip_ws("ledger_name").alias("ledger"),
        strip_ws("bill_name").alias("name"),
        parse_date("bill_date", DATE_FORMATS).alias("bill_date"),
        money("opening_balance").alias("opening_balance"),
        leading_int("credit_period", 0).alias("bill_credit_period"),
        flag("is_advance").alias("is_advance"),
        "_src_order",
    )
    cols = ["bill_date", "opening_balance", "bill_credit_period", "is_advance"]
    return (
        typed.groupBy("ledger", "name")
        .agg(F.min_by(F.struct(*cols), "_src_order").alias("v"))
        .select("ledger", "name", *[F.col("v")[c].alias(c) for c in cols])
    )


def ledger_opening_balances(opening_bills: DataFrame) -> DataFrame:
    """Total and count of opening bills per ledger, zero balances included."""
    return (
        opening_bill_load(opening_bills)
        .groupBy("ledger")
        .agg(F.sum("opening_balance").cast("decimal(17,2)").alias("opening_total"), F.count(F.lit(1)).alias("bills"))
    )


def rebase_opening_balances(ledgers: DataFrame, opening_bills: DataFrame) -> DataFrame:
    """Each ledger's opening balance replaced by the sum of its opening bills, or 0.

    Cash and bank ledgers without bills get 0 too; ``master_balance`` keeps the
    master's own value for comparison.
    """
    cur = current_ledgers(ledgers)
    sums = ledger_opening_balances(opening_bills).select(F.col("ledger").alias("name"), "opening_total")
    return cur.join(sums, "name", "left").select(
        "guid",
        "name",
        F.coalesce(F.col("opening_total"), F.lit(0).cast("decimal(17,2)")).alias("opening_balance"),
        F.col("opening_balance").alias("master_balance"),
    )


def master_sync_ledgers(ledgers: DataFrame, opening_bills: DataFrame) -> DataFrame:
    """The ledger master after a sync: current versions with rebased opening balances."""
    cur = current_ledgers(ledgers)
    sums = ledger_opening_balances(opening_bills).select(F.col("ledger").alias("name"), "opening_total")
    return cur.join(sums, "name", "left").select(
        "guid", "name", "parent", "alter_id",
        F.coalesce(F.col("opening_total"), F.lit(0).cast("decimal(17,2)")).alias("opening_balance"),
        "gstin", "pincode", "city", "credit_period", "is_billwise_on", "address",
    )


# --- stock items -------------------------------------------------------------------


def _item_versions(items: DataFrame) -> DataFrame:
    return items.withColumn("_rev", _rev_or_min(revision("alter_id")))


def current_items(items: DataFrame) -> DataFrame:
    """One row per item guid: the largest revision, then the latest fetch; names trimmed."""
    order = F.struct(F.col("_rev"), F.col("fetched_at"))
    cols = ["name", "parent", "base_units", "hsn_code", "hsn_details", "alter_id"]
    latest = _item_versions(items).groupBy("guid").agg(F.max_by(F.struct(*cols), order).alias("v"))
    return latest.select(
        F.col("guid").alias("item_id"),
        strip_ws(F.col("v.name")).alias("name"),
        blank_to_null(F.col("v.parent")).alias("parent"),
        F.col("v.base_units").alias("base_units"),
        F.col("v.hsn_code").alias("hsn_code"),
        F.col("v.hsn_details").alias("hsn_details"),
        revision(F.col("v.alter_id")).alias("alter_id"),
    )


def _hsn(details: Column, code: Column) -> Column:
    first_detail = F.try_element_at(
        F.filter(F.coalesce(details, F.array()), lambda x: F.coalesce(strip_ws(x), F.lit("")) != ""), F.lit(1)
    )
    return F.coalesce(blank_to_null(first_detail), blank_to_null(code))


def items_keep_known(items: DataFrame, hsn_from_details: bool = False) -> DataFrame:
    """Item versions merged in revision order; a NULL or blank unit or tax code
    never erases a known one. Returns ``guid, name, parent, base_units, hsn_code``."""
    v = _item_versions(items)
    order = F.struct(F.col("_rev"), F.col("fetched_at"))
    hsn = _hsn(F.col("hsn_details"), F.col("hsn_code")) if hsn_from_details else blank_to_null("hsn_code")
    v = v.select("guid", "name", "parent", blank_to_null("base_units").alias("uom"), hsn.alias("hsn"), order.alias("o"))
    return v.groupBy("guid").agg(
        F.max_by(F.struct("name", "parent"), "o").alias("last"),
        F.max_by("uom", F.when(F.col("uom").isNotNull(), F.col("o"))).alias("base_units"),
        F.max_by("hsn", F.when(F.col("hsn").isNotNull(), F.col("o"))).alias("hsn_code"),
    ).select(
        "guid",
        strip_ws(F.col("last.name")).alias("name"),
        blank_to_null(F.col("last.parent")).alias("parent"),
        "base_units",
        "hsn_code",
    )
