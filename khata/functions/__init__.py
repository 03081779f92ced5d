"""Column expressions that turn ERP export text into typed values.

Every function here takes and returns a ``pyspark.sql.Column`` built only
from built-in Spark functions, so the expressions stay on the JVM, fuse into
whole-stage code generation and run unchanged on any cluster size.
"""

from khata.functions.clean import (
    DATE_FORMATS,
    DATE_FORMATS_ALL,
    MONEY,
    QTY,
    amount_unreadable,
    blank_to_null,
    discount_value,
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
    strip_ws,
)

__all__ = [
    "DATE_FORMATS",
    "DATE_FORMATS_ALL",
    "MONEY",
    "QTY",
    "amount_unreadable",
    "blank_to_null",
    "discount_value",
    "fiscal_year_start",
    "flag",
    "leading_int",
    "money",
    "parse_date",
    "quantity_unit",
    "quantity_value",
    "rate_value",
    "revision",
    "round_half_away",
    "strip_ws",
]
