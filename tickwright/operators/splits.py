"""Share splits: clean split table, cumulative factors and factor ranges.

Split tables are small (one row per recorded split), but nothing here
assumes it: every step is a grouped aggregate or a window partitioned by
symbol, and the only join with bar data is against per-symbol aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.dates import local_date_prefix
from tickwright.functions.symbols import clean_symbol

# Quarantine reasons for split records, in the order in which they are tested.
SPLIT_REJECT_REASONS = ("no_date", "no_ratio", "bad_ratio")


def split_event_dates(events: DataFrame) -> DataFrame:
    """Each record with its cleaned symbol and the local date of its split."""
    return events.select("event_id", clean_symbol("symbol").alias("symbol"),
                         local_date_prefix("split_at").alias("split_date"))


def _reason() -> F.Column:
    d = local_date_prefix("split_at")
    r = F.col("split_ratio")
    return (F.when(d.isNull(), "no_date")
            .when(r.isNull(), "no_ratio")
            .when(r <= 0, "bad_ratio"))


def quarantined_split_events(events: DataFrame) -> DataFrame:
    """Split records left out of the clean table, with the first reason that applies."""
    return (events.select("event_id", clean_symbol("symbol").alias("symbol"),
                          _reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def usable_splits(events: DataFrame) -> DataFrame:
    """Records with a date and a positive ratio as (symbol, split_date, split_ratio, recorded_at)."""
    return (events.where(_reason().isNull())
            .select(clean_symbol("symbol").alias("symbol"),
                    local_date_prefix("split_at").alias("split_date"),
                    F.col("split_ratio").cast("double").alias("split_ratio"), "recorded_at"))


def clean_splits(events: DataFrame) -> DataFrame:
    """The clean long split table: one row per distinct (symbol, split_date, split_ratio).

    Repeated records of one split collapse; two different ratios recorded
    on one date stay two rows. Unknown symbols are kept.
    """
    return usable_splits(events).drop("recorded_at").distinct()


def combined_splits(splits: DataFrame) -> DataFrame:
    """One row per symbol and split date; ratios recorded on one date multiply."""
    return (splits.groupBy("symbol", "split_date")
            .agg(F.product("split_ratio").alias("split_ratio")))


def _by_symbol():
    return Window.partitionBy("symbol").orderBy("split_date")


def previous_split_dates(splits: DataFrame) -> DataFrame:
    """Each combined split with the date of the same symbol's previous split."""
    return combined_splits(splits).select(
        "symbol", "split_date", "split_ratio",
        F.lag("split_date").over(_by_symbol()).alias("prev_split_date"))


def cumulative_factors(splits: DataFrame) -> DataFrame:
    """For each combined split, the product of its ratio and all later ratios.

    Dividing a price from the day before ``split_date`` by ``factor`` puts it
    in today's shares. Fractions are kept.
    """
    later = _by_symbol().rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return combined_splits(splits).select(
        "symbol", "split_date", "split_ratio",
        F.product("split_ratio").over(later).alias("factor"))


def first_bar_dates(fact: DataFrame) -> DataFrame:
    """First bar date and bar count per symbol of the fact table."""
    return fact.groupBy("symbol").agg(F.min("date").alias("first_date"),
                                      F.count(F.lit(1)).alias("bars"))


def split_ranges(splits: DataFrame, first_dates: DataFrame, drop_single_day: bool = True,
                 factor_scale: int | None = None) -> DataFrame:
    """Date ranges with the cumulative factor that divides unadjusted prices.

    For split dates d1 < ... < dk with combined ratios r1..rk, split i gives
    ``[d(i-1), di - 1 day]`` with factor ``ri * ... * rk``; d0 is the symbol's
    first bar date, so a symbol without bars gets no first range. Ranges
    whose start is not strictly before their end are dropped, as the
    warehouse did (``drop_single_day=False`` keeps one-day ranges).
    ``factor_scale`` rounds factors to that many decimals, as the
    warehouse's decimal cast did (0 for whole factors).
    """
    later = _by_symbol().rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = combined_splits(splits).select(
        "symbol", "split_date",
        F.lag("split_date").over(_by_symbol()).alias("prev_split_date"),
        F.product("split_ratio").over(later).alias("factor"))
    with_first = ranked.join(first_dates.select("symbol", "first_date"), "symbol", "left")
    factor = F.col("factor")
    if factor_scale is not None:
        factor = F.round(factor.cast(f"decimal(38,{max(factor_scale, 0) + 10})"),
                         factor_scale).cast("double")
    start = F.coalesce(F.col("prev_split_date"), F.col("first_date"))
    end = F.date_sub(F.col("split_date"), 1)
    keep = (start < end) if drop_single_day else (start <= end)
    return (with_first.where(keep)
            .select("symbol", start.alias("valid_from"), end.alias("valid_to"),
                    factor.alias("factor")))


def earliest_ranges(splits: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Each symbol's range from its first bar to the day before its first split."""
    first_split = Window.partitionBy("symbol").orderBy("split_date")
    cum = cumulative_factors(splits).withColumn("n", F.row_number().over(first_split))
    earliest = cum.where(F.col("n") == 1)
    return (earliest.join(first_dates.select("symbol", "first_date"), "symbol")
            .select("symbol", F.col("first_date").alias("valid_from"),
                    F.date_sub("split_date", 1).alias("valid_to"), "factor")
            .where(F.col("valid_from") < F.col("valid_to")))


def split_matrix(splits: DataFrame) -> DataFrame:
    """The sparse symbol-by-date matrix of ratios: one map from date to ratio per symbol."""
    return combined_splits(splits).groupBy("symbol").agg(F.map_from_entries(
        F.collect_list(F.struct("split_date", "split_ratio"))).alias("ratios"))


def unpivot_matrix(matrix: DataFrame) -> DataFrame:
    """Long rows of a symbol-by-date ratio matrix; empty cells are dropped."""
    return (matrix.select("symbol", F.explode("ratios").alias("split_date", "split_ratio"))
            .where(F.col("split_ratio").isNotNull())
            .select("symbol", "split_date", F.col("split_ratio").cast("double").alias("split_ratio")))
