"""Typed readings of ERP text: money, dates, counts, flags, quantities.

The ERP sends every leaf as text, in several regional spellings. Each helper
below reads one kind of value with built-in Spark expressions only. Values
that cannot be read become NULL (or a stated default) and can be flagged by a
companion ``*_unreadable`` expression, so a job can quarantine rather than
silently guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(17, 2)
QTY = DecimalType(17, 4)
RATE = DecimalType(10, 2)

# Date layouts the ERP emits, tried in this order: compact, ISO with
# one- or two-digit parts, day-month-name-year, and day/month/year.
DATE_FORMATS = ("yyyyMMdd", "yyyy-M-d", "d-MMM-yyyy", "d/M/yyyy")
# The full cleaning job also accepts day-month-year with dashes.
DATE_FORMATS_ALL = DATE_FORMATS + ("d-M-yyyy",)

# Unit words that may trail an amount after a slash ("64/kg").
AMOUNT_UNITS = ("no", "nos", "pc", "pcs", "kg", "ltr", "mtr", "unit", "each")
# Currency signs removed from amount text.
CURRENCY_SIGNS = "₹$€£¥"

_STRIP_CHARS = r"[\s," + CURRENCY_SIGNS + r"]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim all surrounding white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    """Trimmed text, with empty or space-only text as NULL."""
    t = strip_ws(c)
    return F.when(t != "", t)


# Accounting amount after dropping spaces, commas and currency signs:
# optional "(-)" prefix, optional opening parenthesis, the number, an optional
# Dr/Cr suffix, an optional "/unit" suffix, optional closing parenthesis.
_AMOUNT_RE = (
    r"^(\(-\))?(\()?([+-]?(?:\d+(?:\.\d*)?|\.\d+))((?i:dr|cr))?"
    r"(?:/(?i:" + "|".join(AMOUNT_UNITS) + r")?\.?)?(\))?$"
)
# The five groups of a match, rewritten as "#g1|g2|g3|g4|g5".
_AMOUNT_PARTS = "#$1|$2|$3|$4|$5"


def _amount_parts(c) -> Column:
    """Struct (value, blank) for accounting amount text.

    The text is matched once: a single ``regexp_replace`` rewrites a valid
    amount into its five parts, which are then bound as one lambda variable.
    That keeps the work to two regular-expression passes per value even
    inside array lambdas, where Spark does not eliminate repeated
    subexpressions.
    """
    t = F.regexp_replace(_col(c), _STRIP_CHARS, "")
    parts = F.split(F.regexp_replace(t, _AMOUNT_RE, _AMOUNT_PARTS), r"\|", -1)

    def read(p):
        ok = (F.size(p) == 5) & F.get(p, 0).startswith("#")
        dash = F.coalesce(F.substring(F.get(p, 0), 2, 3) == "(-)", F.lit(False))
        opened = F.coalesce(F.get(p, 1) != "", F.lit(False))
        closed = F.coalesce(F.get(p, 4) != "", F.lit(False))
        credit = F.coalesce(F.lower(F.get(p, 3)) == "cr", F.lit(False))
        number = F.get(p, 2)
        value = F.when(ok & (number != "") & (opened == closed), number.try_cast(MONEY))
        flips = (dash.cast("int") + opened.cast("int") + credit.cast("int")) % 2 == 1
        signed = F.when(flips, -value).otherwise(value)
        blank = F.coalesce(F.lower(F.array_join(p, "")).isin("", "null", "none"), F.lit(True))
        return F.struct(signed.alias("value"), blank.alias("blank"))

    return F.try_element_at(F.transform(F.array(parts), read), F.lit(1))


def money(c, default: float | None = 0) -> Column:
    """Accounting amount text as ``decimal(17,2)``.

    Handles ``1,23,456.75``, ``(80.00)``, ``(-)80.00``, ``80.00 Cr`` (negative),
    ``80.00 Dr``, ``₹ 1,200.00``, a trailing ``/unit`` and stray spaces. Blank,
    ``null`` and ``none`` give ``default``, as does text that cannot be read.
    """
    signed = _amount_parts(c)["value"]
    if default is None:
        return signed
    return F.coalesce(signed, F.lit(default).cast(MONEY))


def amount_unreadable(c) -> Column:
    """True when amount text is present but cannot be read as money."""
    parts = _amount_parts(c)
    return F.coalesce(~parts["blank"] & parts["value"].isNull(), F.lit(False))


def parse_date(c, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """First layout in ``formats`` that reads a real calendar date, else NULL."""
    t = strip_ws(c)
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


def fiscal_year_start(d) -> Column:
    """1 April of the April-to-March year holding date ``d``."""
    d = _col(d)
    return F.make_date(F.year(F.add_months(d, -3)), F.lit(4), F.lit(1))


def leading_int(c, default: int | None = None) -> Column:
    """Leading signed whole number after dropping spaces and commas.

    ``"45 Days"`` is 45, ``"12.9"`` is 12; no leading number gives ``default``.
    """
    t = F.regexp_replace(_col(c), r"[\s,]", "")
    v = F.regexp_extract(t, r"^[+-]?\d+", 0).try_cast("int")
    return v if default is None else F.coalesce(v, F.lit(default))


def revision(c) -> Column:
    """Revision (ALTERID) text as a long; spaces and commas dropped; NULL if not whole."""
    return F.regexp_replace(_col(c), r"[\s,]", "").try_cast("long")


def flag(c, default: bool = False, blank: bool | None = False) -> Column:
    """yes/y/true/1 and no/n/false/0 in any case; anything else is ``default``.

    ``blank`` is the reading of empty text (``None`` means use ``default``).
    """
    t = F.lower(strip_ws(c))
    out = F.when(t.isin("yes", "y", "true", "1"), F.lit(True)).when(
        t.isin("no", "n", "false", "0"), F.lit(False)
    )
    if blank is not None:
        out = out.when(t == "", F.lit(blank))
    return out.otherwise(F.lit(default))


_QTY_RE = r"^([+-]?\d+(?:\.\d+)?|[+-]?\.\d+)?\s*([^/]*)"


def quantity_value(c) -> Column:
    """Number at the start of quantity text (``" 2.5 Kg"`` is 2.5); NULL if none."""
    t = F.regexp_replace(strip_ws(c), ",", "")
    return F.regexp_extract(t, _QTY_RE, 1).try_cast(QTY)


def quantity_unit(c) -> Column:
    """Unit word after the number, up to a slash (``"3 Nos"`` is ``Nos``); NULL if blank."""
    t = F.regexp_replace(strip_ws(c), ",", "")
    return blank_to_null(F.regexp_extract(t, _QTY_RE, 2))


def rate_value(c) -> Column:
    """Number before the slash in rate text (``"1,200 / Kg"`` is 1200); NULL if blank."""
    t = F.regexp_replace(F.substring_index(_col(c), "/", 1), r"[\s,]", "")
    return F.when(t != "", t.try_cast(QTY))


def discount_value(c) -> Column:
    """The number inside discount text (``"5%"`` is 5); NULL when there is none."""
    t = F.regexp_extract(F.regexp_replace(_col(c), ",", ""), r"[+-]?\d+(?:\.\d+)?", 0)
    return F.when(t != "", t.try_cast(MONEY))


def _unscaled(c: Column, scale: int) -> Column:
    return (c * F.lit(10**scale)).cast(DecimalType(38, 0))


def round_half_away(num, den, num_scale: int = 2, den_scale: int = 2, out_scale: int = 2,
                    out_type: DecimalType = MONEY) -> Column:
    """Exact ``round(num / den, out_scale)`` with halves away from zero.

    Decimal division in Spark truncates the intermediate scale, which can move
    a half cent; this works on whole units instead:
    ``sign * ((2|n| + |d|) div (2|d|))``. NULL when ``den`` is 0 or NULL.
    """
    n = _unscaled(_col(num), num_scale) * F.lit(10 ** (den_scale + out_scale)).cast(DecimalType(20, 0))
    d = _unscaled(_col(den), den_scale) * F.lit(10**num_scale).cast(DecimalType(20, 0))
    n = n.cast(DecimalType(38, 0))
    d = d.cast(DecimalType(38, 0))
    q = (F.lit(2) * F.abs(n) + F.abs(d)).cast(DecimalType(38, 0))
    whole = _idiv(q, (F.lit(2) * F.abs(d)).cast(DecimalType(38, 0)))
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    scaled = signed.cast(DecimalType(38, 0)) / F.lit(10**out_scale).cast(DecimalType(38, 0))
    return F.when(d != 0, scaled.cast(out_type))


def _idiv(a: Column, b: Column) -> Column:
    """Exact integral quotient of two non-negative whole decimals."""
    return ((a - a % b) / b).cast(DecimalType(38, 0))
