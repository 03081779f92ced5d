"""Vouchers: typing, keys, current versions and resolved amounts.

A voucher can land many times: every fetch window that covers it re-sends it,
an edit re-sends it with a higher revision, and a rerun can repeat a document.
The jobs here give each landed row a stable key, pick one current version per
key with a single aggregation (``max_by`` on an ordering struct, so repeated
copies collapse map-side before the shuffle), and resolve each voucher's
pre-tax subtotal, post-tax total and tax from its ledger, bill, inventory and
header amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from khata.sources.sinks import staged
from khata.sources.tables import spread
from khata.functions import (
    DATE_FORMATS,
    MONEY,
    blank_to_null,
    flag,
    money,
    parse_date,
    revision,
    strip_ws,
)

# Voucher types whose LEDGERENTRIES.LIST entries are searched before the others.
LEDGER_LIST_FIRST_TYPES = (
    "Invoice", "Sales", "Credit Note", "Sales Return", "Purchase", "Purchase Return", "Debit Note",
)
# Voucher types whose subtotal and total are made positive.
POSITIVE_TYPES = ("Invoice", "Sales", "Debit Note")
# Voucher types whose subtotal and total are made negative.
NEGATIVE_TYPES = ("Purchase", "Purchase Return", "Credit Note", "Sales Return")
# Types that name a customer (sales, receipts and their returns).
CUSTOMER_TYPES = ("Sales", "Invoice", "Receipt", "Credit Note", "Sales Return", "Debit Note")

LEDGER_LIST = "LEDGERENTRIES.LIST"
ALL_LEDGER_LIST = "ALLLEDGERENTRIES.LIST"

_MIN_LONG = -(2**63)
_WIDE = DecimalType(38, 2)


def _empty_if_null(c: Column) -> Column:
    return F.coalesce(c, F.array())


def _party15(party: Column) -> Column:
    return F.substring(F.lower(strip_ws(F.coalesce(party, F.lit("")))), 1, 15)


def ledger_candidates(entries: Column, voucher_type: Column) -> Column:
    """Ledger entries as (amount, first 15 lower-case characters of the name).

    Candidates are the ledger entries in list order; for the sales, purchase
    and note types the LEDGERENTRIES.LIST ones come first.
    """
    entries = _empty_if_null(entries)

    def is_ledger_list(e):
        return F.coalesce(e["list_tag"], F.lit("")) == LEDGER_LIST

    ordered = F.when(
        voucher_type.isin(*LEDGER_LIST_FIRST_TYPES),
        F.concat(F.filter(entries, is_ledger_list), F.filter(entries, lambda e: ~is_ledger_list(e))),
    ).otherwise(entries)
    return F.transform(
        ordered,
        lambda e: F.struct(money(e["amount"]).alias("amt"), _party15(e["ledger_name"]).alias("n15")),
    )


def party_match(cands: Column, party15: Column) -> Column:
    """The first candidate whose name prefix contains the party's, or NULL."""
    return F.try_element_at(F.filter(cands, lambda x: x["n15"].contains(party15)), F.lit(1))


def largest_candidate(cands: Column) -> Column:
    """Signed amount of the candidate of largest magnitude; first on ties; 0 if none."""
    zero = F.lit(0).cast(MONEY)
    best = F.aggregate(
        cands,
        F.struct(zero.alias("a"), zero.alias("v")),
        lambda acc, x: F.when(
            F.abs(x["amt"]) > acc["a"], F.struct(F.abs(x["amt"]).alias("a"), x["amt"].alias("v"))
        ).otherwise(acc),
    )
    return best["v"]


def all_bills(entries: Column, header_bills: Column) -> Column:
    """Entry-level bill allocations in entry then bill order, then header-level ones."""
    return F.concat(
        F.flatten(F.transform(_empty_if_null(entries), lambda e: _empty_if_null(e["bill_allocations"]))),
        _empty_if_null(header_bills),
    )


def bill_amount(entries: Column, header_bills: Column) -> Column:
    """Amount of the first bill allocation carrying any amount text, else 0."""
    first = F.try_element_at(
        F.filter(all_bills(entries, header_bills), lambda b: b["amount"].isNotNull() & (b["amount"] != "")),
        F.lit(1),
    )
    return money(first["amount"])


def inventory_amount(inventory: Column) -> Column:
    """Sum of the amounts of all inventory entries."""
    total = F.aggregate(
        _empty_if_null(inventory),
        F.lit(0).cast(_WIDE),
        lambda acc, x: (acc + money(x["amount"])).cast(_WIDE),
    )
    return total.cast(MONEY)


def _nonzero(c: Column) -> Column:
    return F.when(c != 0, c)


def _parsed_bills(entries: Column, header_bills: Column) -> Column:
    """All bill allocations as (has amount text, amount), in bill order."""
    return F.transform(
        all_bills(entries, header_bills),
        lambda b: F.struct(
            (b["amount"].isNotNull() & (b["amount"] != "")).alias("has_text"),
            money(b["amount"]).alias("amt"),
        ),
    )


def with_resolved_amounts(df: DataFrame) -> DataFrame:
    """Adds ``total_unsigned``, ``subtotal_unsigned`` and ``mirror_amount`` to landed rows.

    total is the first non-zero of the party-ledger amount, the first bill
    amount, the inventory sum and the header amount, else 0; subtotal is the
    inventory sum when non-zero, else the total. The mirror amount is the
    non-zero header amount, else the first non-zero bill amount, else the sum
    of the ledger entries. Every list is parsed once, in the first of three
    projections, and the later ones reuse the parsed values.
    """
    vt = F.col("voucher_type")
    staged = df.select(
        "*",
        ledger_candidates(F.col("ledger_entries"), vt).alias("_cands"),
        _party15(F.col("party_name")).alias("_p15"),
        _parsed_bills(F.col("ledger_entries"), F.col("bill_allocations")).alias("_bills"),
        inventory_amount(F.col("inventory_entries")).alias("_inv"),
        money(F.col("amount")).alias("_header"),
    )
    zero = F.lit(0).cast(MONEY)
    staged = staged.select(
        "*",
        party_match(F.col("_cands"), F.col("_p15")).alias("_match"),
        largest_candidate(F.col("_cands")).alias("_largest"),
        F.coalesce(F.try_element_at(F.filter("_bills", lambda b: b["has_text"]), F.lit(1))["amt"], zero).alias("_bill"),
        F.try_element_at(F.filter("_bills", lambda b: b["amt"] != 0), F.lit(1))["amt"].alias("_bill_nz"),
        F.aggregate("_cands", F.lit(0).cast(_WIDE), lambda acc, x: (acc + x["amt"]).cast(_WIDE)).alias("_entries"),
    )
    ledger = F.when(F.col("_match").isNotNull(), F.col("_match")["amt"]).otherwise(F.col("_largest"))
    total = F.coalesce(
        _nonzero(ledger), _nonzero(F.col("_bill")), _nonzero(F.col("_inv")), _nonzero(F.col("_header")), zero,
    ).cast(MONEY)
    mirror = F.coalesce(_nonzero(F.col("_header")), F.col("_bill_nz"), F.col("_entries")).cast(MONEY)
    staged = staged.select("*", total.alias("total_unsigned"), mirror.alias("mirror_amount"))
    subtotal = F.when(F.col("_inv") != 0, F.col("_inv")).otherwise(F.col("total_unsigned")).cast(MONEY)
    return staged.select("*", subtotal.alias("subtotal_unsigned")).drop(
        "_cands", "_p15", "_bills", "_bill", "_bill_nz", "_entries", "_inv", "_header", "_match", "_largest"
    )


def sign_by_type(c: Column, voucher_type: Column) -> Column:
    """Positive for sales-side types, negative for purchase and return types."""
    return (
        F.when(voucher_type.isin(*POSITIVE_TYPES), F.abs(c))
        .when(voucher_type.isin(*NEGATIVE_TYPES), -F.abs(c))
        .otherwise(c)
    ).cast(MONEY)


def voucher_key_columns(date: Column, total_unsigned: Column) -> tuple[Column, Column]:
    """(voucher_key, key_source) of a landed row.

    GUID attribute, else GUID child, else remote id (trimmed, blank missing);
    else ``type/number/ISO date/party`` when there is a number; else
    ``type/ISO date/party#h`` with ``h`` the first 16 hex digits of SHA-256
    over ``type|ISO date|party|total``.
    """
    ident = F.coalesce(blank_to_null("guid_attr"), blank_to_null("guid"))
    remote = blank_to_null("remote_id")
    number = blank_to_null("voucher_number")
    vtype = F.coalesce(F.col("voucher_type"), F.lit(""))
    iso = F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit(""))
    party = F.coalesce(strip_ws("party_name"), F.lit(""))
    natural = F.concat_ws("/", vtype, number, iso, party)
    digest = F.substring(F.sha2(F.concat_ws("|", vtype, iso, party, total_unsigned.cast("string")), 256), 1, 16)
    hashed = F.concat(F.concat_ws("/", vtype, iso, party), F.lit("#"), digest)
    key = (
        F.when(ident.isNotNull(), ident)
        .when(remote.isNotNull(), remote)
        .when(number.isNotNull(), natural)
        .otherwise(hashed)
    )
    source = (
        F.when(ident.isNotNull(), F.lit("guid"))
        .when(remote.isNotNull(), F.lit("remote_id"))
        .when(number.isNotNull(), F.lit("natural"))
        .otherwise(F.lit("hash"))
    )
    return key, source


def unsigned_total_inline() -> Column:
    """The unsigned resolved total as one expression over the landed columns.

    Used only for the content-hash key of vouchers that carry no GUID, remote
    id or number; inside the key's CASE branch it is evaluated for those rows
    alone, so the common path never pays for it.
    """
    vt = F.col("voucher_type")
    cands = ledger_candidates(F.col("ledger_entries"), vt)
    matched = party_match(cands, _party15(F.col("party_name")))
    ledger = F.when(matched.isNotNull(), matched["amt"]).otherwise(largest_candidate(cands))
    bill = bill_amount(F.col("ledger_entries"), F.col("bill_allocations"))
    inv = inventory_amount(F.col("inventory_entries"))
    header = money(F.col("amount"))
    return F.coalesce(
        _nonzero(ledger), _nonzero(bill), _nonzero(inv), _nonzero(header), F.lit(0).cast(MONEY)
    ).cast(MONEY)


def keyed_vouchers(raw: DataFrame, date_formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Every landed row with its key and the cheap typed header columns.

    Adds ``date``, ``party``, ``revision``, ``cancelled``, ``optional``,
    ``voucher_key`` and ``key_source``; amounts are not resolved here.
    """
    typed = raw.select(
        "*",
        parse_date("vch_date", date_formats).alias("date"),
        blank_to_null("party_name").alias("party"),
        revision("alter_id").alias("revision"),
        flag("is_cancelled").alias("cancelled"),
        flag("is_optional").alias("optional"),
    )
    key, source = voucher_key_columns(F.col("date"), unsigned_total_inline())
    return typed.select("*", key.alias("voucher_key"), source.alias("key_source"))


def with_signed_amounts(keyed: DataFrame) -> DataFrame:
    """Adds resolved, signed ``subtotal``, ``total``, ``tax`` and the ``mirror_amount``."""
    typed = with_resolved_amounts(keyed)
    vt = F.col("voucher_type")
    typed = typed.select(
        "*",
        sign_by_type(F.col("subtotal_unsigned"), vt).alias("subtotal"),
        sign_by_type(F.col("total_unsigned"), vt).alias("total"),
    )
    return typed.select("*", (F.col("total") - F.col("subtotal")).cast(MONEY).alias("tax"))


def landed_vouchers(raw: DataFrame, date_formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Every landed voucher row with typed header columns, resolved amounts and its key.

    Rows are neither dropped nor merged. The single-row-group scan is spread
    over the cores first because the amount resolution is CPU-heavy.
    """
    return with_signed_amounts(keyed_vouchers(spread(raw), date_formats))


def version_order() -> Column:
    """Ordering of versions of one voucher: revision, fetch time, document, then earliest position."""
    return F.struct(
        F.coalesce(F.col("revision"), F.lit(_MIN_LONG)).alias("r"),
        F.col("fetched_at").alias("f"),
        F.col("doc_id").alias("d"),
        (-F.col("position")).alias("p"),
    )


def current_versions(landed: DataFrame, columns: list[str | Column]) -> DataFrame:
    """One row per voucher key: ``columns`` (names or aliased expressions) of its current version.

    One aggregation on the key. ``max_by`` keeps a single candidate per
    key in each map-side buffer, so many repeated copies of one voucher cost
    no more shuffle than one. Rows are sorted for it, so they are cut down to
    ``columns`` first.
    """
    rows = landed.select("voucher_key", version_order().alias("order"), F.struct(*columns).alias("v"))
    return rows.groupBy("voucher_key").agg(F.max_by("v", "order").alias("v")).select("voucher_key", "v.*")


# What the voucher facts are made of.
FACT_COLUMNS = [
    "voucher_type", "voucher_number", "date", "party", "revision", "subtotal", "tax", "total",
    "cancelled", "optional", "fetched_at",
]
# The entry lists of a voucher, by far its largest part.
LIST_COLUMNS = ["ledger_entries", "inventory_entries", "bill_allocations"]


def current_vouchers(raw: DataFrame, columns: list[str | Column]) -> DataFrame:
    """``columns`` of the current version of every voucher.

    Amounts are resolved where the rows are read, so the shuffle on the voucher
    key carries the named columns alone. A job that needs facts and lists takes
    both from one such frame, as frames with equal columns share their shuffle.
    """
    return current_versions(landed_vouchers(raw), columns)


#: Vouchers that landed more often are picked by ``current_versions``, which merges copies before it shuffles them.
MANY_COPIES = 100
#: So many vouchers at most are told apart by a list that every task gets.
MOST_LISTED = 1_000_000


def current_by_month(raw: DataFrame, columns: list[str | Column]) -> DataFrame:
    """``columns`` and ``month`` of the current version of every voucher, with the rows of a month in few tasks.

    Almost every voucher keeps its month in all versions, so its rows go straight
    to the tasks of that month and are shuffled once. Only vouchers that moved to
    another month, or landed very often, are first picked by key. ``columns`` hold
    those of ``version_order``.
    """
    month = F.trunc("date", "month").alias("month")
    number = F.xxhash64("voucher_key").alias("_number")
    known = F.coalesce(month, F.lit("0001-01-01").cast("date"))
    moved = staged(keyed_vouchers(raw).groupBy(number).agg(F.min(known).alias("first"), F.max(known).alias("last"), F.count(F.lit(1)).alias("copies")).where(
        (F.col("first") != F.col("last")) | (F.col("copies") > MANY_COPIES)).select("_number"))
    landed, listed = landed_vouchers(raw), moved.count()
    by_key = current_versions(landed if listed > MOST_LISTED else landed.join(F.broadcast(moved), number == F.col("_number"), "left_semi"), columns)
    by_key = by_key.select("*", month).hint("rebalance", F.col("month"))
    if listed > MOST_LISTED:
        return by_key
    stay = landed.join(F.broadcast(moved), number == F.col("_number"), "left_anti") if listed else landed
    # Months are cut into parts, so that those of a single year still give every task some; more parts make smaller files.
    parts = max(1, int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    dealt = stay.select("voucher_key", *columns, month, F.pmod(number, F.lit(parts)).alias("_part")).repartition("month", "_part")
    names = [c for c in dealt.columns if c not in ("voucher_key", "month", "_part")]
    picked = dealt.groupBy("month", "_part", "voucher_key").agg(F.max_by(F.struct(*names), version_order()).alias("v")).select("voucher_key", "v.*", "month")
    return picked.unionByName(by_key) if listed else picked


def facts_of(cur: DataFrame) -> DataFrame:
    """Voucher fact rows from current versions."""
    return cur.select(
        "voucher_key",
        "voucher_type",
        "voucher_number",
        "date",
        "party",
        "revision",
        "subtotal",
        "tax",
        "total",
        F.col("cancelled").alias("is_cancelled"),
        F.col("optional").alias("is_optional"),
        "fetched_at",
    )


def voucher_facts(raw: DataFrame, *columns: str) -> DataFrame:
    """The voucher fact table: one typed row per voucher key, current version.

    ``columns`` names the facts a report reads, and nothing else is then carried
    or worked out; none named means all. Rows whose date cannot be read are kept
    with a NULL date; the write job also sends them to a quarantine table.
    """
    if not columns:
        return facts_of(current_vouchers(raw, FACT_COLUMNS))
    typed = {"is_cancelled": "cancelled", "is_optional": "optional"}
    return current_vouchers(raw, [F.col(typed.get(c, c)).alias(c) for c in columns])


def voucher_keys(raw: DataFrame) -> DataFrame:
    """Key and key source of every landed row; exact repeats of a row appear once."""
    landed = landed_vouchers(raw)
    return (
        landed.groupBy("doc_id", "position")
        .agg(F.min(F.struct("voucher_key", "key_source")).alias("k"))
        .select("doc_id", "position", F.col("k.voucher_key"), F.col("k.key_source"))
    )


def dedup_vouchers(raw: DataFrame) -> DataFrame:
    """Surviving landed row per key: earliest position within a document, latest document across.

    Revision is ignored here: this is the rule for copies of one fetch, not
    for edits. ``copies`` counts the landed rows that share the key.
    """
    landed = landed_vouchers(raw).select("voucher_key", "doc_id", "position", "fetched_at")
    order = F.struct(F.col("fetched_at"), F.col("doc_id"), (-F.col("position")).alias("p"))
    return (
        landed.groupBy("voucher_key")
        .agg(
            F.max_by(F.struct("doc_id", "position"), order).alias("w"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select("voucher_key", F.col("w.doc_id"), F.col("w.position"), "copies")
    )


def sales_amounts(raw: DataFrame) -> DataFrame:
    """Resolved and signed subtotal, tax and total of each current voucher."""
    return current_vouchers(raw, ["voucher_type", "subtotal", "tax", "total"])


def party_columns() -> list[Column]:
    """Tax id, postal code and city of a voucher's party; the city falls back to the buyer's state."""
    return [
        blank_to_null("party_gstin").alias("gstin"),
        blank_to_null("party_pincode").alias("pincode"),
        F.coalesce(blank_to_null("party_city"), blank_to_null("buyer_state")).alias("city"),
    ]


def party_details(raw: DataFrame) -> DataFrame:
    """Party tax id, postal code and city of each current voucher."""
    return current_vouchers(raw, ["party", *party_columns()])


def clean_amounts(raw: DataFrame) -> DataFrame:
    """Every ledger entry amount of every landed row read as money, with an unreadable flag."""
    from khata.functions import amount_unreadable

    e = raw.select("doc_id", "position", F.posexplode("ledger_entries").alias("entry", "e"))
    return e.select(
        "doc_id", "position", F.col("entry").cast("int").alias("entry"),
        F.col("e.amount").alias("raw"),
        money(F.col("e.amount")).alias("amount"),
        amount_unreadable(F.col("e.amount")).alias("unreadable"),
    ).distinct()


def clean_dates(raw: DataFrame) -> DataFrame:
    """Business date of every landed row in the export's mixed layouts, with the
    start of its April-to-March fiscal year and an unreadable flag."""
    from khata.functions import DATE_FORMATS_ALL, fiscal_year_start

    d = parse_date("vch_date", DATE_FORMATS_ALL)
    return raw.select(
        "doc_id", "position", F.col("vch_date").alias("raw"), d.alias("date"),
        fiscal_year_start(d).alias("fiscal_year_start"), d.isNull().alias("unreadable"),
    ).distinct()


def voucher_edit_log(raw: DataFrame) -> DataFrame:
    """What changed in each voucher from one revision to the next: one row per field, with old and new value as text.

    Copies of a revision count once; rows without a readable revision are the first version.
    """
    text = {
        "voucher_type": F.col("voucher_type"), "voucher_number": F.col("voucher_number"), "date": F.date_format("date", "yyyy-MM-dd"),
        "party": F.col("party"), "total": F.col("total").cast("string"), "is_cancelled": F.col("cancelled").cast("string"),
        "is_optional": F.col("optional").cast("string"),
    }
    version = F.struct(*[c.alias(name) for name, c in text.items()], "fetched_at")
    versions = landed_vouchers(raw).groupBy("voucher_key", "revision").agg(F.max_by(version, version_order()).alias("new"))
    before = F.lag("new").over(Window.partitionBy("voucher_key").orderBy(F.col("revision").asc_nulls_first()))
    changes = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in text])
    return versions.withColumn("old", before).where("old IS NOT NULL").select(
        "voucher_key", "revision", F.inline(changes), "new.fetched_at").where("NOT old_value <=> new_value").select(
        "voucher_key", "revision", "field", "old_value", "new_value", "fetched_at")
