"""Loading and cleaning rules on small hand-made rows: retries, restarts, renames, bad documents."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from khata.operators import entries
from khata.operators.hierarchy import delete_brand_subtrees
from khata.sources import documents, read_table, sinks


def test_only_a_missing_path_counts_as_no_table(spark, tmp_path):
    assert sinks.read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    with pytest.raises(AnalysisException):
        sinks.read_if_written(spark, str(tmp_path / "broken"))


def test_a_name_that_is_no_root_removes_nothing(spark, tiny):
    groups, items = (read_table(spark, tiny, t) for t in ("stock_groups", "stock_items"))
    from khata.operators.masters import current_items

    current = current_items(items)
    inner = [r.parent for r in groups.select("parent").distinct().collect() if r.parent and r.parent.strip()]
    roots = {r.name.strip() for r in groups.collect() if not (r.parent or "").strip()}
    names = [n for n in inner if n.strip() not in roots]
    assert names
    everything = delete_brand_subtrees(groups, current, ["no such brand"])
    assert delete_brand_subtrees(groups, current, names).exceptAll(everything).count() == 0
    assert everything.exceptAll(delete_brand_subtrees(groups, current, names)).count() == 0


@pytest.mark.parametrize(("body", "clean"), [
    ("<A>&#&#4;4;</A>", "<A>&amp;#4;</A>"), ("<A>R&D &amp; &#65; &#4;\x04</A>", "<A>R&amp;D &amp; &#65; </A>")])
def test_cleaning_twice_equals_cleaning_once(spark, body, clean):
    once = spark.createDataFrame([(body,)], "body string").select(documents.sanitize_body(F.col("body")).alias("body"))
    assert once.first().body == clean
    assert once.select(documents.sanitize_body(F.col("body"))).first()[0] == clean


def test_exactly_the_characters_that_xml_forbids_are_removed(spark):
    points = [*range(256), 0xD7FF, 0xE000, 0xFFFD, 0xFFFE, 0xFFFF, 0x10000]
    rows = [(c, form.format(c, char=chr(c))) for c in points if chr(c) != "&" for form in ("<a>{char}</a>", "<a>&#{0};</a>", "<a>&#x0{0:X};</a>", "<a>&#x{0:x};</a>")]
    found = spark.createDataFrame(rows, "c int, body string").select("c", "body", documents.sanitize_body(F.col("body")).alias("clean")).collect()
    for r in found:
        allowed = r.c in (9, 10, 13) or 32 <= r.c <= 0xD7FF or 0xE000 <= r.c <= 0xFFFD or r.c >= 0x10000
        assert r.clean == (r.body if allowed else "<a></a>"), r


def test_every_status_is_checked(spark):
    bodies = ["<E><STATUS>1</STATUS></E>", "<E><STATUS>1</STATUS><STATUS>0</STATUS></E>", '<E><STATUS TYPE="x">0</STATUS></E>',
              "<E><DATA/></E>", "<E><LINEERROR>no</LINEERROR></E>", "<E><STATUS>1</STATUS>"]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id int, body string")
    found = {r.doc_id: (r.status, r.error) for r in documents.validate_responses(docs).collect()}
    assert found == {0: ("ok", None), 1: ("failed", "status 0"), 2: ("failed", "status 0"), 3: ("ok", None), 4: ("failed", "no"),
                     5: ("failed", "malformed")}


def test_bank_instruments_add_up_to_their_entries(spark, tiny):
    vouchers = read_table(spark, tiny, "vouchers")
    found = entries.bank_allocations(vouchers, read_table(spark, tiny, "bank_instruments"))
    sums = {(r.voucher_key, r.entry): r.amount for r in found.groupBy("voucher_key", "entry").agg(F.sum("amount").alias("amount")).collect()}
    assert sums
    booked = {(r.voucher_key, r.position): r.amount for r in entries.accounting_entries(vouchers).collect()}
    assert all(booked[k] == v for k, v in sums.items())
    assert found.where("bank_date is not null").count() and found.where("bank_date is null").count()
