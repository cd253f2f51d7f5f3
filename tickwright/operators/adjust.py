"""Split-adjusted closes and day-over-day adjusted returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.numbers import pct_change, round_half_up_2

def _with_factors(fact: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every bar with the factor of the range that holds its date, if any."""
    r = ranges.select(F.col("symbol").alias("r_symbol"), "valid_from", "valid_to", "factor")
    return fact.join(r, (fact["symbol"] == r["r_symbol"]) & (fact["date"] >= r["valid_from"])
                     & (fact["date"] <= r["valid_to"]), "left")


def adjust_closes(fact: DataFrame, ranges: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every fact bar with its split-adjusted close, and the columns of ``fact`` named in ``keep``.

    A bar whose date lies in one of its symbol's ranges (both ends
    inclusive) gets ``close / factor`` rounded to 2 places, ties away from
    zero; any other bar keeps its close. Ranges of one symbol are disjoint,
    so the left join keeps exactly one row per bar.
    """
    joined = _with_factors(fact, ranges)
    adjusted = round_half_up_2(F.col("close") / F.col("factor"))
    return joined.select("symbol", "date", "close",
                         F.coalesce(adjusted, F.col("close")).alias("split_close_price"), *keep)


def adjust_closes_compatible(fact: DataFrame, whole_ranges: DataFrame) -> DataFrame:
    """Adjusted closes as the original warehouse computed them.

    ``whole_ranges`` carry factors rounded to whole numbers (its decimal cast
    of scale 0), so a reverse split can round to a zero factor. The
    warehouse's statement failed there; here those bars get a null adjusted
    close and ``failure = 'division_by_zero'`` while the others are kept.
    """
    j = _with_factors(fact, whole_ranges)
    zero = F.coalesce(F.col("factor") == 0, F.lit(False))
    adjusted = F.when(~zero, F.coalesce(round_half_up_2(F.col("close") / F.col("factor")),
                                        F.col("close")))
    return j.select("symbol", "date", "close", adjusted.alias("split_close_price"),
                    F.when(zero, "division_by_zero").alias("failure"))


def daily_returns(adjusted: DataFrame) -> DataFrame:
    """Day-over-day percent change of each symbol's adjusted close.

    The window is partitioned by symbol; the fact table holds at most one
    row per symbol and trading day, so no partition outgrows the calendar.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    prev = adjusted.select(
        "symbol", "date", "split_close_price",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("split_close_price").over(w).alias("prev_price"))
    return (prev.where(F.col("prev_date").isNotNull())
            .select("symbol", "date", "prev_date",
                    pct_change("split_close_price", "prev_price").alias("pct_change")))
