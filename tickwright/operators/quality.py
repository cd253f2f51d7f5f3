"""Data-quality reports over landed documents, the fact table and fetch logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.symbols import clean_symbol


def price_sanity_violations(fact: DataFrame) -> DataFrame:
    """Bars whose prices or volume are impossible, with the first rule broken.

    A comparison involving a null is not a violation.
    """
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))

    def true(e):
        return F.coalesce(e, F.lit(False))

    nonpositive = true(o <= 0) | true(h <= 0) | true(lo <= 0) | true(c <= 0)
    rule = (F.when(nonpositive, "nonpositive_price")
            .when(true(lo > h), "low_above_high")
            .when(true(o < lo) | true(o > h), "open_outside_range")
            .when(true(c < lo) | true(c > h), "close_outside_range")
            .when(true(v < 0), "negative_volume"))
    return fact.select("symbol", "date", rule.alias("rule")).where(F.col("rule").isNotNull())


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Symbol-dates whose close differs between landed documents.

    ``bars`` are extracted bar rows (repeated landings allowed: distinct
    payload ids are counted).
    """
    keyed = (bars.where(F.col("date").isNotNull() & F.col("close").isNotNull())
             .select("symbol", "date", "payload_id", "close").distinct())
    return (keyed.groupBy("symbol", "date")
            .agg(F.countDistinct("close").alias("distinct_closes"),
                 F.min("close").alias("min_close"),
                 F.max("close").alias("max_close"),
                 F.countDistinct("payload_id").alias("docs"))
            .where(F.col("distinct_closes") >= 2))


def stale_symbols(fact: DataFrame) -> DataFrame:
    """Symbols whose last bar is older than the latest date over all symbols."""
    latest = fact.agg(F.max("date")).scalar()
    last = fact.groupBy("symbol").agg(F.max("date").alias("last_date"))
    return (last.where(F.col("last_date") < latest)
            .select("symbol", "last_date",
                    F.datediff(latest, F.col("last_date")).cast("int").alias("days_behind")))


def latest_bar_date(fact: DataFrame) -> DataFrame:
    """The latest date over all symbols and how many symbols have a bar on it."""
    latest = fact.agg(F.max("date")).scalar()
    on_latest = fact.where(F.col("date") == latest).agg(
        F.countDistinct("symbol").alias("symbols"))
    return on_latest.select(latest.alias("latest_date"), "symbols")


def coverage_gaps(fact: DataFrame) -> DataFrame:
    """Market-calendar days missing from each symbol between its first and last bar.

    The calendar (days with a bar of any symbol) gets a dense index; each
    pair of consecutive bars of a symbol that skips indices yields the
    skipped ones. Everything is an equi-join with the calendar, whose size
    is bounded by the number of days in the history.
    """
    cal = fact.select("date").distinct()
    cal = cal.select("date", F.row_number().over(Window.orderBy("date")).alias("idx"))
    cal_b = F.broadcast(cal)
    indexed = fact.select("symbol", "date").join(cal_b, "date")
    w = Window.partitionBy("symbol").orderBy("idx")
    pairs = indexed.select("symbol", "idx", F.lead("idx").over(w).alias("next_idx"))
    missing = (pairs.where(F.col("next_idx") - F.col("idx") > 1)
               .select("symbol", F.explode(F.sequence(F.col("idx") + 1, F.col("next_idx") - 1))
                       .alias("idx")))
    return missing.join(cal_b, "idx").select("symbol", "date")


def listing_check(fact: DataFrame, listings: DataFrame) -> DataFrame:
    """Fact symbols missing from the listings or trading outside their listed life."""
    lst = listings.select(clean_symbol("symbol").alias("l_symbol"), "listed_on",
                          "delisted_on")
    j = fact.select("symbol", "date").join(lst, F.col("symbol") == F.col("l_symbol"), "left")
    outside = (F.col("date") < F.col("listed_on")) | (
        F.col("delisted_on").isNotNull() & (F.col("date") >= F.col("delisted_on")))
    per = j.groupBy("symbol").agg(
        F.max(F.col("l_symbol").isNull().cast("int")).alias("unlisted"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(outside, F.lit(False)).cast("int")).alias("outside"))
    return (per.where((F.col("unlisted") == 1) | (F.col("outside") > 0))
            .select("symbol",
                    F.when(F.col("unlisted") == 1, "not_listed").otherwise("outside_listing")
                    .alias("reason"),
                    F.when(F.col("unlisted") == 1, F.col("rows")).otherwise(F.col("outside"))
                    .cast("bigint").alias("bars")))


def run_quality_report(summaries: DataFrame) -> DataFrame:
    """Per run date: documents landed, accepted, rejected, bars and symbols.

    ``summaries`` has one row per distinct payload (see ``document_summaries``);
    the bar count of an accepted document is its number of date keys, so
    no series is exploded here.
    """
    acc = F.col("accepted")
    return summaries.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum(acc.cast("bigint")).alias("accepted"),
        F.sum((~acc).cast("bigint")).alias("rejected"),
        F.coalesce(F.sum(F.when(acc, F.col("bar_count"))), F.lit(0)).cast("bigint").alias("bars"),
        F.countDistinct(F.when(acc, F.col("symbol"))).alias("symbols"))


def fetch_failure_summary(fetch_log: DataFrame) -> DataFrame:
    """Per run date: attempts, failed attempts, symbols, unlanded symbols, max attempt.

    Two aggregation levels (run and symbol, then run) keep each step a
    partial aggregate, so a symbol with many retries does not skew a task.
    """
    per_symbol = (fetch_log.groupBy("run_date", clean_symbol("symbol").alias("sym"))
                  .agg(F.count(F.lit(1)).alias("attempts"),
                       F.count("error").alias("failed"),
                       F.max(F.col("payload_id").isNotNull().cast("int")).alias("landed"),
                       F.max("attempt_no").alias("max_attempt_no")))
    return per_symbol.groupBy("run_date").agg(
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.count(F.lit(1)).alias("symbols"),
        F.sum((F.col("landed") == 0).cast("bigint")).alias("unlanded"),
        F.max("max_attempt_no").cast("int").alias("max_attempt_no"))


def split_price_jumps(fact: DataFrame, splits: DataFrame) -> DataFrame:
    """Each combined split against the price jump it should cause.

    The previous close is the close of the latest bar before the split day,
    found by a window over the symbol's bars (at most one per day).
    """
    w = Window.partitionBy("symbol").orderBy("date")
    with_prev = fact.select("symbol", "date", "close",
                            F.lag("close").over(w).alias("prev_close"),
                            F.lag("date").over(w).alias("prev_date"))
    s = splits.select(F.col("symbol").alias("s_symbol"), "split_date", "split_ratio")
    j = with_prev.join(s, (F.col("symbol") == F.col("s_symbol"))
                       & (F.col("date") == F.col("split_date")))
    return (j.where(F.col("prev_date").isNotNull())
            .select("symbol", "split_date", "split_ratio", "prev_close",
                    F.col("close").alias("split_day_close"),
                    F.try_divide(F.col("prev_close"), F.nullif(F.col("close"), F.lit(0.0)))
                    .alias("implied_ratio")))


def snapshot_diff_from_bars(bars: DataFrame, old_day) -> DataFrame:
    """Bars added or changed by the runs after ``old_day``, from one aggregate.

    ``bars`` are the extracted bars of every run up to the newer day. Per
    symbol and date, one grouped max keeps the latest landing overall (the
    new table) and one keeps the latest among runs up to ``old_day`` (the
    old table); the comparison of values is null-safe.
    """
    cols = ["open", "high", "low", "close", "volume"]
    cand = F.struct("fetched_at", "payload_id", *cols)
    both = (bars.where(F.col("date").isNotNull())
            .groupBy("symbol", "date")
            .agg(F.max(cand).alias("new"),
                 F.max(F.when(F.col("run_date") <= old_day, cand)).alias("old")))
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col("new")[c].eqNullSafe(F.col("old")[c])
    present = F.col("old").isNotNull()
    return (both.where(~present | changed)
            .select("symbol", "date",
                    F.when(present, "changed").otherwise("added").alias("change"),
                    F.col("old")["close"].alias("old_close"),
                    F.col("new")["close"].alias("new_close")))
