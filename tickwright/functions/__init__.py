"""Column expressions built only from Spark's built-in functions.

Everything here returns a ``Column`` so it runs inside whole-stage codegen
on the executors; nothing calls back into Python per row.
"""

from tickwright.functions.dates import (
    base_date,
    calendar_parts,
    date_from_text,
    roll_weekend_forward,
    utc_date,
)
from tickwright.functions.numbers import (
    pct_change,
    plain_decimal,
    integer_numeral,
    round_half_even_2,
    round_half_up_2,
    to_price,
    to_volume,
)
from tickwright.functions.symbols import clean_symbol

__all__ = [
    "base_date",
    "calendar_parts",
    "clean_symbol",
    "date_from_text",
    "integer_numeral",
    "pct_change",
    "plain_decimal",
    "roll_weekend_forward",
    "round_half_even_2",
    "round_half_up_2",
    "to_price",
    "to_volume",
    "utc_date",
]
