"""Payroll lines and dated item rates on small hand-made rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from khata.operators.payroll import payroll_entries
from khata.operators.stock import item_rate_history
from khata.plans.vouchers import extract_payroll

VOUCHERS = """doc_id long, position int, fetched_at timestamp, guid string, alter_id string, vch_date string, is_cancelled string,
  is_optional string, employee_entries array<struct<employee_name string, payhead_allocations array<struct<payhead_name string,
  amount string>>>>, attendance_entries array<struct<employee_name string, attendance_type string, time_value string>>"""


def test_current_payroll_lines(spark):
    # Names and pay are made up for the test.
    at = datetime(2023, 5, 1)

    def row(doc, guid, revision, cancelled, pay):
        return (doc, 0, at, guid, revision, "20230430", cancelled, "No", [("ASHA ", [("Basic", pay), ("Gone", "5.00")])],
                [("Asha", "Present", "24 Days")])

    vouchers = spark.createDataFrame([row(1, "v1", "1", "No", "-10.00"), row(2, "v1", "2", "No", "-12.00"), row(2, "v1", "2", "No", "-12.00"),
                                      row(1, "v2", "1", "No", "-9.00"), row(3, "v2", "4", "Yes", "-9.00")], VOUCHERS)
    masters = spark.createDataFrame([("e1", "Employee", "Asha", None), ("p1", "Pay Head", "basic", "Earnings")],
                                    "guid string, kind string, name string, pay_type string")
    found = {(r.kind, r.name): r for r in payroll_entries(vouchers, masters).collect()}
    assert set(found) == {("pay head", "Basic"), ("pay head", "Gone"), ("attendance", "Present")}
    basic = found["pay head", "Basic"]
    assert (basic.voucher_guid, basic.date, basic.employee_guid, basic.pay_type) == ("v1", date(2023, 4, 30), "e1", "Earnings")
    assert basic.amount == Decimal("-12.00") and found["pay head", "Gone"].pay_type is None
    assert found["attendance", "Present"].days == 24


def test_payroll_tables_give_rows(spark, tiny):
    found = extract_payroll(spark, tiny)
    assert {r.kind for r in found.select("kind").distinct().collect()} == {"pay head", "attendance"}


def test_each_rate_ends_where_the_next_begins(spark):
    rows = [("g", "tax", "20210401", "18"), ("g", "tax", "20210401", "18"), ("g", "tax", "1-Jul-2022", "12"), ("g", "cost", "20210401", "350.00/Nos")]
    df = spark.createDataFrame(rows, "guid string, kind string, applicable_from string, rate string")
    found = {(r.kind, r.valid_from): (r.rate, r.valid_to) for r in item_rate_history(df).collect()}
    assert found == {("tax", date(2021, 4, 1)): (18, date(2022, 6, 30)), ("tax", date(2022, 7, 1)): (12, None),
                     ("cost", date(2021, 4, 1)): (350, None)}
