"""Statements, balances, margins and stock figures on rows worked out by hand (all made up for the tests)."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from khata.operators import bank, costing, payroll
from khata.operators.masters import extract_ledger_groups
from khata.operators.running import running_totals
from khata.operators.sales import items_bought_together
from khata.operators.stock import stock_valuations
from khata.operators.vouchers import voucher_edit_log, voucher_facts
from khata.sources import read_table

OPENINGS = "ledger_lower string, name string, parent string, opening decimal(17,2)"
ENTRIES = "voucher_key string, position int, ledger_lower string, date date, voucher_type string, voucher_number string, amount decimal(17,2)"
LINES = "doc_id long, position int, date date, voucher_type string, stock_item string, billed_qty decimal(17,4), amount decimal(17,2)"


def day(month, d=1, year=2023):
    return date(year, month, d)


def entries(spark, rows):
    df = spark.createDataFrame([(*r[:-1], D(r[-1])) for r in rows], ENTRIES)
    return df.withColumn("amount_debit", F.greatest(-F.col("amount"), F.lit(0))).withColumn("amount_credit", F.greatest("amount", F.lit(0)))


def lines(spark, rows):
    return spark.createDataFrame([(*r[:5], None if r[5] is None else D(r[5]), D(r[6])) for r in rows], LINES)


def values(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_running_totals_of_one_huge_group_match_a_plain_sum(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 == 0, "small").otherwise("huge").alias("g"), ((F.col("id") * 7919) % 5000).alias("at"), (F.col("id") % 13).alias("n"))
    found = running_totals(rows, "g", [F.col("at")], "n")
    for group in ("small", "huge"):
        total, seen = 0, sorted(values(found.where(F.col("g") == group), "at", "n", "line_no", "total_to_date"))
        for line, (_, n, line_no, to_date) in enumerate(seen, 1):
            total += n
            assert (line_no, to_date) == (line, total)
    assert found.count() == 5000


def test_margin_takes_the_cost_in_force_on_the_day_of_sale(spark):
    sold = lines(spark, [
        (1, 0, day(4, 1), "Sales", "Bolt", "2", "100"),        # before the first cost
        (2, 0, day(4, 10), "SALES", "bolt ", "3", "-90"),      # 3 x 10.005
        (3, 0, day(4, 20), "Credit Note", "Bolt", "1", "30"),  # back at 12
        (4, 0, day(4, 21), "Invoice", "Bolt", None, "8"), (5, 0, day(5, 1), "Purchase", "Bolt", "9", "9"), (6, 0, None, "Sales", "Bolt", "9", "9")])
    rates = spark.createDataFrame([
        ("Bolt", "cost", "20230405", "10.005/Nos"), ("BOLT", "cost", "20230415", "11/Nos"), ("bolt", "cost", "15/4/2023", "12/Nos"),
        ("Bolt", "cost", "20230416", ""), ("Bolt", "price", "20230401", "99/Nos"), ("Bolt", "cost", "20230230", "1/Nos")],
        "stock_item string, kind string, applicable_from string, rate string")
    found = costing.item_margin_by_month(sold, rates)
    # Cost 30.015 - 12 = 18.015, rounded once.
    assert values(found, "stock_item", "month", "revenue", "cost", "uncosted_revenue", "margin") == [
        ("bolt", day(4), D("168"), D("18.02"), D("108"), D("41.98"))]


def test_stock_is_carried_over_quiet_months_to_the_snapshot(spark):
    moved = lines(spark, [
        (1, 0, day(4, 3), "Purchase", "Bolt", "10", "-50"), (2, 0, day(4, 9), "Sales", "BOLT", "-4", "40"), (3, 0, day(7, 1), "Sales Return", "bolt", "1", "9"),
        (4, 0, day(7, 2), "Debit Note", "bolt", None, "3"), (5, 0, day(7, 2), "Journal", "bolt", "99", "3"), (6, 0, None, "Purchase", "bolt", "99", "3")])
    items = spark.createDataFrame([("g1", "Bolt", "1 Nos", "1", day(1)), ("g1", "Bolt", "5 Nos", "2", day(1)), ("g2", "bolt ", "2 Nos", "1", day(1)), ("g3", "Nut", "3 Nos", "1", day(1))],
                                  "guid string, name string, opening_balance string, alter_id string, fetched_at date")
    taken = spark.createDataFrame([(day(5, 31), "Bolt", "A", D(6), D(1)), (day(5, 31), "Bolt", "B", D(6), D(2)), (day(5, 10), "Bolt", "A", D(77), D(2)), (day(5, 31), "Nut", None, D(3), D(4))],
                                  "as_of date, stock_item string, godown string, closing_qty decimal(17,4), closing_value decimal(17,2)")
    found = costing.stock_movement_by_month(moved, items, taken)
    assert sorted(values(found, "stock_item", "month", "inward_qty", "inward_value", "outward_qty", "outward_value", "closing_qty", "snapshot_qty", "difference")) == [
        ("bolt", day(4), D(10), D(50), D(4), D(40), D(13), None, None), ("bolt", day(5), D(0), D(0), D(0), D(0), D(13), D(12), D(1)),
        ("bolt", day(7), D(1), D(9), D(0), D(3), D(14), None, None), ("nut", day(5), D(0), D(0), D(0), D(0), D(3), D(3), D(0))]


def test_purchase_costs_are_spread_by_quantity_or_by_value(spark):
    bought = lines(spark, [
        (1, 0, day(4, 3), "Purchase", "Bolt", "3", "-100"), (1, 0, day(4, 3), "Purchase", "Nut", "1", "-300"),
        (2, 0, day(4, 4), "Purchase", "Nut", None, "-50"), (3, 0, None, "Purchase", "Nut", "2", "-10")])
    costs = spark.createDataFrame([
        (1, 0, 0, "Freight", "-40", "Appropriate by Quantity"), (1, 0, 0, "Freight", "-40", "Appropriate by Quantity"),  # landed twice
        (1, 0, 1, "Duty", "-80", " appropriate by value"), (1, 0, 2, "Rebate", "8", "Appropriate by Value"), (1, 0, 3, "Other", "-5", None),
        (2, 0, 0, "Freight", "-9", "Appropriate by Quantity"), (9, 0, 0, "Sold", "-9", "Appropriate by Value")],
        "doc_id long, position int, entry int, ledger_name string, amount string, additional_allocation_type string")
    shares, unspread = costing.purchase_cost_shares(bought, costs)
    found = {(r["month"], r["stock_item"]): (r["qty"], r["goods_value"], r["added_cost"], r["unit_cost"]) for r in costing.landed_purchase_cost(shares).collect()}
    assert found == {(day(4), "bolt"): (D(3), D(100), pytest.approx(48), pytest.approx(148 / 3)),
                     (day(4), "nut"): (D(1), D(350), pytest.approx(64), pytest.approx(414)), (None, "nut"): (D(2), D(10), 0.0, 5.0)}
    assert sorted(values(unspread, "doc_id", "entry", "cost")) == [(1, 3, D(5)), (2, 0, D(9))]


def test_the_bank_shows_what_it_has_cleared_by_each_month_end(spark):
    instruments = spark.createDataFrame([
        ("State Bank", day(4, 5), day(4, 9), D(-100)),   # in, cleared at once
        ("state bank", day(4, 20), day(5, 31), D(30)),   # out, cleared on the last day of May
        ("State Bank", day(5, 2), None, D(-7)), ("State Bank", day(7, 2), None, D(-1)), ("State Bank", day(5, 2), day(5, 1), D(0))],
        "ledger string, date date, bank_date date, amount decimal(17,2)")
    moves = entries(spark, [("v", 0, "state bank", day(4, 5), "", "", "-100"), ("v", 0, "state bank", day(4, 20), "", "", "30"), ("v", 0, "state bank", day(5, 2), "", "", "-7"),
                            ("v", 0, "cash", day(4, 5), "", "", "100"), ("v", 0, "state bank", day(7, 2), "", "", "-1")])
    openings = spark.createDataFrame([("state bank", "State Bank", None, D(-50))], OPENINGS)
    found = bank.bank_reconciliation(instruments, moves, openings, day(4), day(6, 30))
    assert sorted(values(found, "as_of", "ledger", "book_balance", "uncleared", "uncleared_in", "uncleared_out", "bank_balance")) == [
        (day(4, 30), "state bank", D(120), 1, D(0), D(30), D(150)), (day(5, 31), "state bank", D(127), 1, D(7), D(0), D(120)),
        (day(6, 30), "state bank", D(127), 1, D(7), D(0), D(120))]
    assert bank.uncleared_instruments(instruments, day(4, 30)).count() == 1


def test_account_classes_and_stock_valuations(spark):
    groups = spark.createDataFrame([("1", " Sales ", "", None, "4,126", " YES", "1"), ("2", "North", "Sales", " ", "x", None, "no"), ("3", " ", None, None, "1", "y", "y")],
                                   "guid string, name string, parent string, primary_group string, alter_id string, is_revenue string, is_deemed_positive string")
    assert sorted(map(tuple, extract_ledger_groups(groups).collect())) == [
        ("1", "Sales", None, None, 4126, True, True), ("2", "North", "Sales", "Sales", None, False, False)]
    stock = spark.sql("""SELECT * FROM VALUES
        ('2023-04-30', 'Bolt', '10.00', array(named_struct('godown', 'Main', 'batch_name', 'L1', 'billed_qty', '2 Nos', 'value', '10.00'))),
        ('2023-05-31', 'Bolt', '7.00', array(named_struct('godown', 'Main', 'batch_name', 'L2', 'billed_qty', '1 Nos', 'value', '7.00'))),
        ('2023-05-31', 'Nut', '1.50', NULL), ('2023-05-31', 'Nut', '1.50', NULL) AS t(as_of, stock_item, closing_value, batches)""")
    found = values(stock_valuations(stock), "valuation", "as_of", "stock_item", "ledger", "batch_name", "qty", "value")
    assert sorted(found, key=str) == [
        ("closing value", day(4, 30), None, "Stock-in-Hand", None, None, D(10)), ("closing value", day(5, 31), None, "Stock-in-Hand", None, None, D("8.5")),
        ("opening batch", day(4, 30), "Bolt", None, "L1", D(2), D(10))]


def test_stock_on_hand_is_what_came_last(spark):
    bought = lines(spark, [
        (1, 0, day(3, 20), "Purchase", "Bolt", "4", "1"), (2, 0, day(3, 20), "purchase", "BOLT ", "-1", "1"), (3, 0, day(2, 20), "Purchase", "Bolt", "3", "1"),
        (4, 0, day(1, 2), "Purchase", "Bolt", "50", "1"), (5, 0, day(4, 2), "Purchase", "Bolt", "50", "1"), (6, 0, day(3, 30), "Sales", "Bolt", "50", "1"),
        (7, 0, None, "Purchase", "Nut", "9", "1"), (8, 0, day(2, 27), "Purchase", "Nut", "2", "1"), (9, 0, day(3, 1), "Purchase", "Nut", None, "1")])
    taken = spark.createDataFrame([
        (day(3, 31), "Bolt", "A", D(6), D(60)), (day(3, 31), "bolt", "B", D(4), D(40)), (day(3, 31), "Nut", None, D(5), None), (day(3, 31), "Gone", None, D(0), D(3)),
        (day(2, 28), "Old", None, D(5), D(5)), (day(4, 30), "Bolt", "A", D(99), D(9))],
        "as_of date, stock_item string, godown string, closing_qty decimal(17,4), closing_value decimal(17,2)")
    assert sorted(map(tuple, costing.stock_ageing(bought, taken, day(4, 15)).collect())) == [
        ("bolt", "0-30 Days", D(5), 50.0), ("bolt", "31-60 Days", D(3), 30.0), ("bolt", "61-90 Days", D(2), 20.0),
        ("nut", "31-60 Days", D(2), 0.0), ("nut", "Opening", D(3), 0.0)]


def test_pairs_of_items_count_once_per_invoice(spark):
    sold = spark.createDataFrame([("1", "Bolt"), ("1", "bolt "), ("1", "Nut"), ("1", "Cap"), ("2", "nut"), ("2", "BOLT"), ("3", "Cap"), ("4", "Nut")],
                                 "voucher_key string, stock_item string")
    assert sorted(map(tuple, items_bought_together(sold).collect())) == [
        ("bolt", "cap", 1, 2, 2, 1.0), ("bolt", "nut", 2, 2, 3, pytest.approx(4 / 3)), ("cap", "nut", 1, 2, 3, pytest.approx(2 / 3))]


def test_payroll_tells_pay_from_what_the_employer_adds(spark):
    vouchers = spark.sql(r"""SELECT guid, alter_id, timestamp'2023-05-01' AS fetched_at, 1L AS doc_id, 0 AS position, vch_date, is_cancelled, 'No' AS is_optional,
          transform(split(pay, ','), p -> named_struct('employee_name', who, 'payhead_allocations', array(
            named_struct('payhead_name', split(p, ':')[0], 'amount', split(p, ':')[1])))) AS employee_entries,
          array(named_struct('employee_name', who, 'attendance_type', 'PRESENT', 'time_value', '2.5 Days'),
                named_struct('employee_name', who, 'attendance_type', 'Leave', 'time_value', '9 Days')) AS attendance_entries
        FROM VALUES ('a', '2', '20230430', 'No', 'Asha ', 'Basic:-100.00,basic:-100.00,PF:-12.00,Tax:30.00'), ('a', '1', '20230430', 'No', 'Asha', 'Basic:-999.00'),
          ('b', '1', '20230401', 'No', 'ASHA', 'Bonus:-1.00'), ('c', '1', '20230401', 'Yes', 'Asha', 'Basic:-5.00'),
          ('d', '1', 'soon', 'No', 'Bela', ' :0'), ('e', '1', '20230401', 'No', ' ', ' :0')
          AS t(guid, alter_id, vch_date, is_cancelled, who, pay)""")
    masters = spark.createDataFrame([
        ("1", "Pay Head", "Basic", None, "Earnings for Employees"), ("2", "Pay Head", "PF ", None, "Employer's Statutory Contributions"), ("3", "Pay Head", "tax", None, None),
        ("5", "Employee", "Asha", "North", None), ("4", "Employee", "asha", " ", None)], "guid string, kind string, name string, parent string, pay_type string")
    register, missing = payroll.payroll_register(vouchers, masters)
    assert sorted(map(tuple, register.collect()), key=str) == sorted([
        (day(4), "asha", None, D(201), D(30), D(171), D(12), D(5)), (None, "bela", None, D(0), D(0), D(0), D(0), D("2.5"))], key=str)
    assert sorted(map(tuple, missing.collect())) == [("Employee", "bela"), ("Pay Head", "bonus")]


def test_the_edit_log_ends_in_the_current_values(spark, tiny):
    raw = read_table(spark, tiny, "vouchers")
    log = [r for r in voucher_edit_log(raw).collect()]
    assert log and all(r.old_value != r.new_value for r in log) and len({(r.voucher_key, r.revision, r.field) for r in log}) == len(log)
    latest = {(r.voucher_key, r.field): r.new_value for r in sorted(log, key=lambda r: -1 if r.revision is None else r.revision)}
    facts = {r.voucher_key: r for r in voucher_facts(raw).collect()}
    for (key, field), value in latest.items():
        now = facts[key][field]
        assert value == (None if now is None else str(now).lower() if isinstance(now, bool) else str(now))
