"""Approximate summaries: distinct counts, quantiles and heavy hitters.

Each is a grouped aggregate with a mergeable sketch (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles), so partial
sketches combine map-side and only small states are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.symbols import clean_symbol


def approx_symbols_per_run(summaries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols of accepted documents per run date.

    Repeated landings feed the same value to the sketch, so they do not
    change the estimate; ``summaries`` need not be deduplicated.
    """
    return (summaries.where(F.col("accepted"))
            .groupBy("run_date")
            .agg(F.approx_count_distinct("symbol", rsd).cast("bigint").alias("symbols")))


def return_quantiles(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each symbol's daily returns.

    ``percentile_approx`` keeps the rank error within ``n / accuracy``.
    """
    q = F.percentile_approx("pct_change", [0.01, 0.5, 0.99], accuracy)
    return (returns.where(F.col("pct_change").isNotNull())
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("symbol", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p99")))


def heavy_hitters(docs: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Requested symbols holding more than ``threshold`` of all landed rows.

    Counting per symbol is a partial aggregate whose output has one row per
    symbol, which is exact and no larger than a frequency sketch with the
    same guarantee; the total is a scalar subquery.
    """
    total = docs.agg(F.count(F.lit(1))).scalar()
    counts = docs.groupBy(clean_symbol("requested_symbol").alias("symbol")).agg(
        F.count(F.lit(1)).alias("n"))
    share = F.col("n") / total
    return counts.where(share > threshold).select("symbol", share.alias("share"))
