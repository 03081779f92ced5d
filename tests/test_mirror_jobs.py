"""Mirror jobs: replaced windows and lines, masters that go on past a failure, postal upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from khata.operators import vouchers as V
from khata.plans import  masters
from khata.sources import read_table
from khata.sources.documents import scan_master_records

CHILDREN = ("accounting_entries", "inventory_entries", "bill_allocations", "cost_centre_allocations", "batch_allocations")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_vouchers_dealt_by_month_are_the_current_ones(spark, tiny, monkeypatch):
    vouchers = read_table(spark, tiny, "vouchers")
    # Made up for the test: newer versions of some vouchers, dated in another month or not at all.
    newer = vouchers.where("doc_id % 5 = 0").withColumns({
        "alter_id": F.lit("99999999"), "doc_id": F.col("doc_id") + 10**6, "vch_date": F.when(F.col("position") % 2 == 0, "20230415")})
    landed = vouchers.unionByName(newer).unionByName(newer)
    columns = [*V.FACT_COLUMNS, "doc_id", "position", "inventory_entries"]
    expected = _rows(V.current_vouchers(landed, columns).select("*", F.trunc("date", "month").alias("month")))
    for copies, listed in ((100, 10**6), (1, 10**6), (100, 0)):
        monkeypatch.setattr(V, "MANY_COPIES", copies)
        monkeypatch.setattr(V, "MOST_LISTED", listed)
        assert _rows(V.current_by_month(landed, columns)) == expected


def test_lookups_list_five_kinds_of_rows(spark, tiny):
    ledger = spark.read.parquet(f"{tiny}/opening_bills.parquet").first()["ledger_name"]
    group = spark.read.parquet(f"{tiny}/ledgers.parquet").where("parent LIKE 'Debtors%'").first()["parent"]
    found = masters.lookup_rows(spark, tiny, group, ledger, invoice="%").groupBy("listing").count().collect()
    assert len(found) == 5 and all(r["count"] for r in found)


def test_nested_masters_need_no_collection(spark):
    # Export documents made up for this test.
    docs = spark.createDataFrame([
        (1, "units", '<ENVELOPE><UNIT NAME="Nos"><DECIMALPLACES>0</DECIMALPLACES></UNIT></ENVELOPE>'),
        (2, "units", "<ENVELOPE><UNITNAME>Kgs</UNITNAME><UNITDECIMALPLACES>3</UNITDECIMALPLACES></ENVELOPE>"),
    ], "doc_id long, entity string, body string").selectExpr("*", "now() AS fetched_at", "1 AS fetch_seq")
    found = {r["name"]: r["fields"]["DECIMALPLACES"] for r in scan_master_records(docs).collect()}
    assert found == {"Nos": "0", "Kgs": "3"}
