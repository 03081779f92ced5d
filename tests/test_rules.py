"""Business rules on small hand-built inputs, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from khata.operators import hierarchy as H
from khata.operators import vouchers as V
from khata.operators.sales import invoice_lines

BILL = T.StructType([T.StructField(n, T.StringType()) for n in ("name", "bill_type", "amount", "credit_period")])
CC = T.StructType([T.StructField(n, T.StringType()) for n in ("category", "cost_centre", "amount")])
ENTRY = T.StructType(
    [T.StructField(n, T.StringType()) for n in
     ("list_tag", "ledger_name", "amount", "is_party_ledger", "is_deemed_positive", "gst_tax_type")]
    + [T.StructField("bill_allocations", T.ArrayType(BILL)), T.StructField("cost_centre_allocations", T.ArrayType(CC))]
)
BATCH = T.StructType([T.StructField(n, T.StringType()) for n in
                      ("batch_name", "godown", "billed_qty", "amount", "mfd_on", "expiry_date")])
LINE = T.StructType(
    [T.StructField(n, T.StringType()) for n in
     ("list_tag", "stock_item", "godown", "billed_qty", "actual_qty", "rate", "amount", "discount")]
    + [T.StructField("batch_allocations", T.ArrayType(BATCH))]
)
VOUCHER = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("position", T.IntegerType()),
     T.StructField("fetched_at", T.TimestampType())]
    + [T.StructField(n, T.StringType()) for n in
       ("guid_attr", "guid", "remote_id", "alter_id", "vch_date", "voucher_type", "voucher_number", "party_name",
        "party_gstin", "party_pincode", "party_city", "buyer_state", "amount", "narration", "is_cancelled",
        "is_optional", "is_post_dated")]
    + [T.StructField("ledger_entries", T.ArrayType(ENTRY)), T.StructField("inventory_entries", T.ArrayType(LINE)),
       T.StructField("bill_allocations", T.ArrayType(BILL))]
)
T0 = dt.datetime(2023, 1, 1, 12, 0)


def entry(ledger, amount, tag="ALLLEDGERENTRIES.LIST", bills=None):
    return (tag, ledger, amount, None, None, None, bills or [], [])


def line(item, amount, qty="1 Nos", rate="10/Nos"):
    return ("ALLINVENTORYENTRIES.LIST", item, "Main", qty, qty, rate, amount, None, [])


def voucher(guid, vtype, date, party, entries, lines=None, alter="1", doc=1, pos=0, cancelled="No", number="N1",
            fetched=T0, header_amount=None):
    return (doc, pos, fetched, guid, None, None, alter, date, vtype, number, party, None, None, None, None,
            header_amount, None, cancelled, None, None, entries, lines, None)


def frame(spark, rows):
    return spark.createDataFrame(rows, VOUCHER)


def test_sales_and_credit_note_signs(spark):
    # Made-up vouchers: a sale with stock lines of 500 and a party entry of -590,
    # and a credit note of the same amounts.
    rows = [
        voucher("g1", "Sales", "20230101", "Acme", [entry("Acme", "-590.00"), entry("Sales", "500.00")],
                [line("Bolt", "500.00")]),
        voucher("g2", "Credit Note", "20230102", "Acme", [entry("Acme", "590.00"), entry("Sales", "-500.00")],
                [line("Bolt", "-500.00")]),
    ]
    got = {r.voucher_key: (r.subtotal, r.total, r.tax) for r in V.voucher_facts(frame(spark, rows)).collect()}
    assert got["g1"] == (Decimal("500.00"), Decimal("590.00"), Decimal("90.00"))
    assert got["g2"] == (Decimal("-500.00"), Decimal("-590.00"), Decimal("-90.00"))


def test_largest_entry_when_no_party_match(spark):
    rows = [voucher("g1", "Journal", "20230101", "Nobody", [entry("A", "40"), entry("B", "-70"), entry("C", "70")])]
    assert V.voucher_facts(frame(spark, rows)).first().total == Decimal("-70.00")


def test_current_version_and_repeats(spark):
    base = [entry("Acme", "-100"), entry("Sales", "100")]
    edited = [entry("Acme", "-150"), entry("Sales", "150")]
    rows = [
        voucher("g1", "Sales", "20230101", "Acme", base, alter="7 042", doc=1, pos=3),
        voucher("g1", "Sales", "20230101", "Acme", base, alter="7 042", doc=1, pos=3),
        voucher("g1", "Sales", "20230101", "Acme", edited, alter="7100", doc=2, pos=0,
                fetched=T0 + dt.timedelta(days=40)),
        voucher("g1", "Sales", "20230101", "Acme", base, alter="bad", doc=3, pos=0, fetched=T0 + dt.timedelta(days=90)),
    ]
    facts = V.voucher_facts(frame(spark, rows)).collect()
    assert len(facts) == 1 and facts[0].revision == 7100 and facts[0].total == Decimal("150.00")


def test_hash_key_without_guid_or_number(spark):
    rows = [voucher(None, "Journal", "20230101", " Acme ", [entry("A", "10")], number=None)]
    key = V.voucher_keys(frame(spark, rows)).first()
    assert key.key_source == "hash" and key.voucher_key.startswith("Journal/2023-01-01/Acme#")


def test_line_tax_is_not_redistributed(spark, tiny):
    # Three lines of 10.00 with a tax of 1.00 get 0.33 each.
    rows = [voucher("g1", "Sales", "20230101", "Acme", [entry("Acme", "-31.00"), entry("Sales", "30.00")],
                    [line("A", "10.00"), line("B", "10.00"), line("C", "10.00")])]
    items = spark.read.parquet(f"{tiny}/stock_items.parquet")
    got = sorted((r.line_tax, r.line_total) for r in invoice_lines(frame(spark, rows), items).collect())
    assert got == [(Decimal("0.33"), Decimal("10.33"))] * 3


def _moves(spark, rows):
    schema = "ledger string, bill_name string, kind string, amount decimal(17,2), date date, credit_days int, is_advance boolean"
    return spark.createDataFrame(rows, schema)


def test_group_roots_cycles_and_missing_parents(spark):
    groups = spark.createDataFrame(
        [("X", None, "Y", "1"), ("Y", None, "X", "1"), ("P", None, "Zeta", "1"), ("R", None, " ", "1"),
         ("C", None, "R", "1")],
        "name string, guid string, parent string, alter_id string")
    got = {r.name: (r.root, r.depth) for r in H.group_roots(groups).collect()}
    assert got == {"X": (None, None), "Y": (None, None), "P": ("Zeta", 1), "R": ("R", 0), "C": ("R", 1)}
    items = spark.createDataFrame([("i1", "Bolt", "X"), ("i2", "Nut", "P"), ("i3", "Pin", None)],
                                  "item_id string, name string, parent string")
    brands = {r.item_id: r.brand for r in H.item_brands(items, groups).collect()}
    assert brands == {"i1": "X", "i2": "P", "i3": None}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/vouchers.parquet")
    a = V.voucher_facts(raw).select("voucher_key", "total").collect()
    b = V.voucher_facts(raw.repartition(13)).select("voucher_key", "total").collect()
    assert sorted(a) == sorted(b)
