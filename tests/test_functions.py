"""Hand-worked cases for the value readers (amounts, dates, counts, flags, quantities)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from khata.functions import (
    amount_unreadable,
    fiscal_year_start,
    flag,
    leading_int,
    money,
    parse_date,
    quantity_unit,
    quantity_value,
    rate_value,
    revision,
    round_half_away,
)
from khata.functions.clean import DATE_FORMATS_ALL


def _one(spark, values, *cols):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return df.select(*cols).collect()


def test_amounts(spark):
    cases = {
        "2,50,000.75": ("250000.75", False),
        "(80)": ("-80.00", False),
        "(-)80": ("-80.00", False),
        "80 Cr": ("-80.00", False),
        "(80 Cr)": ("80.00", False),
        "80.00 dr": ("80.00", False),
        "₹ 64/kg": ("64.00", False),
        " 1,23,456.75 ": ("123456.75", False),
        "64/box": ("0.00", True),
        "abc": ("0.00", True),
        "": ("0.00", False),
        "none": ("0.00", False),
        None: ("0.00", False),
    }
    rows = _one(spark, list(cases), F.col("s"), money("s").alias("m"), amount_unreadable("s").alias("u"))
    for r in rows:
        assert (str(r.m), r.u) == cases[r.s], r


def test_amounts_inside_array_lambdas(spark):
    df = spark.createDataFrame([(["(80 Cr)", "1,200.50", "x"],)], "a array<string>")
    got = df.select(F.transform("a", lambda x: money(x)).alias("m")).first().m
    assert got == [Decimal("80.00"), Decimal("1200.50"), Decimal("0.00")]


def test_dates(spark):
    cases = {
        "20230709": dt.date(2023, 7, 9),
        "9-Jul-2023": dt.date(2023, 7, 9),
        "09-jul-2023": dt.date(2023, 7, 9),
        "09/07/2023": dt.date(2023, 7, 9),
        "2023-7-9": dt.date(2023, 7, 9),
        " 20230709 ": dt.date(2023, 7, 9),
        "20230230": None,
        "": None,
        "9-7-2023": None,
    }
    rows = _one(spark, list(cases), F.col("s"), parse_date("s").alias("d"))
    for r in rows:
        assert r.d == cases[r.s], r
    full = _one(spark, ["9-7-2023"], parse_date("s", DATE_FORMATS_ALL).alias("d"))
    assert full[0].d == dt.date(2023, 7, 9)


def test_fiscal_year_start(spark):
    df = spark.createDataFrame([(dt.date(2023, 3, 31),), (dt.date(2023, 4, 1),), (dt.date(2024, 1, 5),)], "d date")
    got = [r.f for r in df.select(fiscal_year_start("d").alias("f")).collect()]
    assert got == [dt.date(2022, 4, 1), dt.date(2023, 4, 1), dt.date(2023, 4, 1)]


def test_counts_revisions_flags(spark):
    rows = _one(spark, ["60 Days", "12.9", "-5", "abc", None],
                F.col("s"), leading_int("s").alias("i"), leading_int("s", 0).alias("z"))
    got = {r.s: (r.i, r.z) for r in rows}
    assert got == {"60 Days": (60, 60), "12.9": (12, 12), "-5": (-5, -5), "abc": (None, 0), None: (None, 0)}
    rows = _one(spark, ["7 042", "1,234", "12a"], F.col("s"), revision("s").alias("r"))
    assert {r.s: r.r for r in rows} == {"7 042": 7042, "1,234": 1234, "12a": None}
    rows = _one(spark, ["Yes", "y", "TRUE", "1", "No", "0", "", "maybe", None],
                F.col("s"), flag("s").alias("f"), flag("s", default=True, blank=None).alias("t"))
    got = {r.s: (r.f, r.t) for r in rows}
    assert got["Yes"] == (True, True) and got["No"] == (False, False)
    assert got[""] == (False, True) and got["maybe"] == (False, True) and got[None] == (False, True)


def test_quantities_and_rates(spark):
    rows = _one(spark, ["3.5 Kg", " 2.5 Kg", "3 Nos/Box", "Nos", "1,200 / Kg", ""],
                F.col("s"), quantity_value("s").alias("q"), quantity_unit("s").alias("u"), rate_value("s").alias("r"))
    got = {r.s: (r.q, r.u, r.r) for r in rows}
    assert got["3.5 Kg"][:2] == (Decimal("3.5000"), "Kg")
    assert got[" 2.5 Kg"][:2] == (Decimal("2.5000"), "Kg")
    assert got["3 Nos/Box"][:2] == (Decimal("3.0000"), "Nos")
    assert got["Nos"][:2] == (None, "Nos")
    assert got["1,200 / Kg"][2] == Decimal("1200.0000")
    assert got[""][2] is None


def test_round_half_away_is_exact(spark):
    # 1/3 of a tax of 1.00 is 0.33; halves round away from zero in both signs.
    df = spark.createDataFrame(
        [(Decimal("10.00"), Decimal("30.00"), Decimal("1.00")), (Decimal("1.00"), Decimal("2.00"), Decimal("-0.25")),
         (Decimal("1.00"), Decimal("8.00"), Decimal("0.20"))],
        "a decimal(17,2), s decimal(17,2), t decimal(17,2)",
    )
    got = [r.x for r in df.select(round_half_away(F.col("a") * F.col("t"), F.col("s"), 4, 2, 2).alias("x")).collect()]
    assert got == [Decimal("0.33"), Decimal("-0.13"), Decimal("0.03")]
