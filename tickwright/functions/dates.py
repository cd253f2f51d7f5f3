"""Calendar rules: bar calendar parts, split dates and return base dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, checked before parsing so that lenient forms like 2019-2-3 stay null.
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_from_text(text: Column | str) -> Column:
    """The date named by ``YYYY-MM-DD`` text, null when it is not a real calendar date."""
    t = _c(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def local_date_prefix(text: Column | str) -> Column:
    """The wall-clock date written in the first ten characters of a timestamp text.

    ``2024-06-10 00:00:00+09:00`` gives 2024-06-10: the offset is ignored, so the
    split keeps its own local date instead of shifting through UTC.
    """
    return date_from_text(F.substring(_c(text), 1, 10))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def start_of_utc_day_after(d: Column | str) -> Column:
    """The instant at which the UTC day after ``d`` begins."""
    return F.timestamp_micros((F.unix_date(_c(d)) + 1).cast("bigint") * F.lit(MICROS_PER_DAY))


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """Calendar year, ISO week, month and weekday (Monday 0) of a date; null with it."""
    d = _c(d)
    return {
        "year": F.year(d),
        "week_no": F.weekofyear(d),
        "month": F.month(d),
        "day_no": F.weekday(d),
    }


def roll_weekend_forward(d: Column | str) -> Column:
    """Move Saturday two days and Sunday one day forward; other days stay."""
    d = _c(d)
    wd = F.weekday(d)
    return F.date_add(d, F.when(wd == 5, 2).when(wd == 6, 1).otherwise(0))


def base_date(as_of: Column | str, months: Column | str | int) -> Column:
    """Return base date: ``as_of`` moved by signed calendar months, clamped to the
    month's last day, then rolled off a weekend. Holidays are not skipped."""
    m = F.lit(months) if isinstance(months, int) else _c(months)
    return roll_weekend_forward(F.add_months(_c(as_of), m))
