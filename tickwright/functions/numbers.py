"""Numeric parsing and rounding rules for quote values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional minus, digits, optional point and digits.
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
# An integer numeral: optional minus and digits.
INTEGER_NUMERAL = r"\A-?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def plain_decimal(text: Column | str) -> Column:
    """True when the text is a plain decimal numeral, false otherwise (never null)."""
    t = _c(text)
    return F.coalesce(t.rlike(PLAIN_DECIMAL), F.lit(False))


def integer_numeral(text: Column | str) -> Column:
    """True when the text is an integer numeral, false otherwise (never null)."""
    t = _c(text)
    return F.coalesce(t.rlike(INTEGER_NUMERAL), F.lit(False))


def to_price(text: Column | str) -> Column:
    """Double value of a plain decimal numeral; null for any other text.

    ``try_cast`` alone is too lenient (it trims, and accepts ``1d`` and
    exponents), so the numeral pattern guards it. Overflow to infinity is null.
    """
    t = _c(text)
    v = t.try_cast("double")
    return F.when(plain_decimal(t) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def to_volume(text: Column | str) -> Column:
    """64-bit integer value of an integer numeral; null otherwise or on overflow."""
    t = _c(text)
    return F.when(integer_numeral(t), t.try_cast("bigint"))


def round_half_even_2(x: Column | str) -> Column:
    """Ingest rounding: ``rint(x * 100) / 100`` in double precision, ties to even."""
    return F.rint(_c(x) * 100) / 100


def round_half_up_2(x: Column | str) -> Column:
    """Warehouse rounding to 2 places, ties away from zero: ``round(x * 100) / 100``."""
    return F.round(_c(x) * 100) / 100


def pct_change(new: Column | str, base: Column | str) -> Column:
    """Percent change from ``base`` to ``new`` rounded to 2 places; null on a zero base."""
    n, b = _c(new), _c(base)
    return round_half_up_2(F.try_divide(n - b, F.nullif(b, F.lit(0.0))) * 100)
