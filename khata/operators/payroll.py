"""Payroll lines and attendance of current payroll vouchers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from khata.functions import MONEY, QTY, blank_to_null, flag, money, parse_date, quantity_value
from khata.functions.clean import revision
from khata.sources.sinks import staged


def _name_key(name: Column | str) -> Column:
    return F.lower(blank_to_null(name))


def current_payroll(vouchers: DataFrame) -> DataFrame:
    """Entry lists of each payroll voucher's highest revision, unless it is cancelled or optional."""
    version = F.struct(F.coalesce(revision("alter_id"), F.lit(-1)), "fetched_at", "doc_id", -F.col("position"))
    columns = ["vch_date", "is_cancelled", "is_optional", "employee_entries", "attendance_entries"]
    return vouchers.groupBy("guid").agg(F.max_by(F.struct(*columns), version).alias("v")).select("guid", "v.*").where(
        ~F.coalesce(flag("is_cancelled"), F.lit(False)) & ~F.coalesce(flag("is_optional"), F.lit(False)))


def payroll_entries(vouchers: DataFrame, masters: DataFrame) -> DataFrame:
    """One row per pay head or attendance line of each employee in current payroll vouchers.

    The highest revision of a voucher counts, unless it is cancelled or optional.
    Earnings are negative and deductions positive, as booked. Names match the
    masters without regard to case and outer spaces; a head or employee missing
    there keeps its line with no type or guid.
    """
    current = current_payroll(vouchers)
    head = [F.col("guid").alias("voucher_guid"), parse_date("vch_date").alias("date")]
    employees = current.select(*head, F.explode("employee_entries").alias("e"))
    paid = employees.select("voucher_guid", "date", "e.employee_name", F.explode("e.payhead_allocations").alias("p")).select(
        "voucher_guid", "date", blank_to_null("employee_name").alias("employee"), F.lit("pay head").alias("kind"),
        blank_to_null("p.payhead_name").alias("name"), money("p.amount").alias("amount"), F.lit(None).cast("decimal(18,4)").alias("days"))
    present = current.select(*head, F.explode("attendance_entries").alias("a")).select(
        "voucher_guid", "date", blank_to_null("a.employee_name").alias("employee"), F.lit("attendance").alias("kind"),
        blank_to_null("a.attendance_type").alias("name"), F.lit(None).cast(paid.schema["amount"].dataType).alias("amount"),
        quantity_value("a.time_value").cast("decimal(18,4)").alias("days"))

    def named(kind: str, key: str, value: str, alias: str) -> DataFrame:
        return masters.where(F.col("kind") == kind).groupBy(_name_key("name").alias(key)).agg(F.min(value).alias(alias))

    lines = paid.unionByName(present).withColumns({"_employee": _name_key("employee"), "_name": _name_key("name")})
    heads = named("Pay Head", "_name", "pay_type", "pay_type").withColumn("kind", F.lit("pay head"))
    return lines.join(named("Employee", "_employee", "guid", "employee_guid"), "_employee", "left").join(
        heads, ["_name", "kind"], "left").select(
        "voucher_guid", "date", "employee", "employee_guid", "kind", "name", "pay_type", "amount", "days")


def payroll_register(vouchers: DataFrame, masters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pay and days present per month and employee, and the employees and pay heads that have no master.

    Heads paid by the employer on top are told by their ``pay_type``; all others,
    unknown ones included, are earnings where negative and deductions where positive.
    """
    current = current_payroll(vouchers)
    month = F.trunc(parse_date("vch_date"), "month").alias("month")
    employee = _name_key("e.employee_name").alias("employee")
    paid = current.select(month, F.explode("employee_entries").alias("e")).select(
        "month", employee, F.explode_outer("e.payhead_allocations").alias("p")).select(
        "month", "employee", _name_key("p.payhead_name").alias("head"), money("p.amount").alias("amount"))
    present = current.select(month, F.explode("attendance_entries").alias("e")).select(
        "month", employee, F.when(_name_key("e.attendance_type") == "present", quantity_value("e.time_value")).alias("days"))
    heads = masters.where("kind = 'Pay Head'").groupBy(_name_key("name").alias("head")).agg(
        F.bool_or(F.coalesce(F.ltrim("pay_type").startswith("Employer's"), F.lit(False))).alias("employer"))
    teams = masters.where("kind = 'Employee'").groupBy(_name_key("name").alias("employee")).agg(
        F.min_by(F.struct(blank_to_null("parent").alias("team")), "guid").alias("m"))

    # Summed per head first: few rows are left for the joins.
    lines = staged(paid.unionByName(present, allowMissingColumns=True).where("employee IS NOT NULL").groupBy("month", "employee", "head").agg(
        F.sum(F.greatest(-F.col("amount"), F.lit(0))).alias("earned"), F.sum(F.greatest("amount", F.lit(0))).alias("deducted"), F.sum("days").alias("days")))

    def total(value: Column, own: Column | None = None) -> Column:
        return F.coalesce(F.sum(value if own is None else F.when(own, value)), F.lit(0))

    employer = F.coalesce("employer", F.lit(False))
    sums = lines.join(heads, "head", "left").groupBy("month", "employee").agg(
        total(F.col("earned"), ~employer).cast(MONEY).alias("earnings"), total(F.col("deducted"), ~employer).cast(MONEY).alias("deductions"),
        total(F.col("earned") - F.col("deducted"), employer).cast(MONEY).alias("employer_contributions"), total(F.col("days")).cast(QTY).alias("days_present"))
    register = sums.join(teams, "employee", "left").select(
        "month", "employee", "m.team", "earnings", "deductions", (F.col("earnings") - F.col("deductions")).cast(MONEY).alias("net_pay"),
        "employer_contributions", "days_present")
    missing = lines.join(teams, "employee", "left_anti").select(F.lit("Employee").alias("kind"), F.col("employee").alias("name")).union(
        lines.where("head IS NOT NULL").join(heads, "head", "left_anti").select(F.lit("Pay Head"), "head")).distinct()
    return register, missing
