"""Named jobs over a folder of landed tables.

Each function takes a session and the folder holding the landed Parquet
tables (``quote_docs``, ``split_events``, ``fetch_log``, ``listings``,
``exchanges``) and returns a lazy DataFrame; nothing is collected. Jobs that
store tables write under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.dates import base_date, calendar_parts
from tickwright.functions.symbols import clean_symbol
from tickwright.operators import (adjust, bars, documents, quality,
                                   sketches)
from tickwright.operators import splits as sp
from tickwright.plans.context import QuoteBook
from tickwright.schemas import HORIZONS
from tickwright.session import materialize

def job_folder(spark: SparkSession, job: str, root: str) -> str:
    """Stable output folder of ``job`` for the landed folder ``root``.

    It lives under the session's checkpoint folder, so a rerun finds the
    state of an earlier, possibly stopped, run.
    """
    import zlib

    from tickwright.session import work_root
    tag = f"{zlib.crc32(root.rstrip('/').encode()):08x}"
    return f"{work_root(spark)}/{job}/{tag}"


def _stored(spark: SparkSession, rows: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with these rows and read it back."""
    from tickwright.sources import storage
    storage.replace_table(rows, path, sort_by=sort_by)
    return storage.read_table(spark, path, rows.schema)


# ---------------------------------------------------------------- documents


def decode_quote_docs(spark: SparkSession, root: str) -> DataFrame:
    """Symbol, refresh date, bar count and acceptance of each distinct payload."""
    return documents.decode_documents(QuoteBook(spark, root).parsed)


def reject_quote_docs(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected payload with the first reason that applies."""
    return documents.rejected_documents(QuoteBook(spark, root).parsed)


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that landed more than once."""
    return documents.duplicate_landings(QuoteBook(spark, root).docs)


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that landed on a later (UTC) day than their run date."""
    return documents.late_landings(QuoteBook(spark, root).docs)


def symbol_mismatch_docs(spark: SparkSession, root: str) -> DataFrame:
    """Payloads whose metadata symbol is not byte-equal to the requested symbol."""
    return documents.symbol_mismatches(QuoteBook(spark, root).docs)


def run_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: documents landed, accepted, rejected, bars and symbols."""
    return quality.run_quality_report(documents.document_summaries(QuoteBook(spark, root).parsed))


def fetch_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: attempts, failures, symbols, unlanded symbols, max attempt."""
    return quality.fetch_failure_summary(QuoteBook(spark, root).landed.fetch_log())


def approx_symbols_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct symbols of accepted documents per run date."""
    return sketches.approx_symbols_per_run(QuoteBook(spark, root).parsed)


def hot_symbol_share(spark: SparkSession, root: str) -> DataFrame:
    """Requested symbols holding more than 1% of all landed rows, with their share."""
    return sketches.heavy_hitters(QuoteBook(spark, root).docs)


# ---------------------------------------------------------------- bars


def explode_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """One row per payload and date key with the raw text of the five values."""
    raw = bars.explode_series(QuoteBook(spark, root).parsed_once)
    return raw.select("payload_id", "date_key", "open_text", "high_text", "low_text",
                      "close_text", "volume_text")


def cast_bar_values(spark: SparkSession, root: str) -> DataFrame:
    """Typed bar values (no rounding); bad text becomes null."""
    raw = bars.explode_series(QuoteBook(spark, root).parsed_once)
    return bars.cast_values(raw.drop("symbol", "last_refreshed", "run_date", "fetched_at"))


def round_prices_half_even(spark: SparkSession, root: str) -> DataFrame:
    """Typed prices rounded to 2 places, ties to even, as the ingest rounds them."""
    return bars.round_prices(cast_bar_values(spark, root))


def calendar_parts_of_bar_dates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar year, ISO week, month and weekday of every distinct bar date."""
    dates = (QuoteBook(spark, root).bars.where(F.col("date").isNotNull())
             .select("date").distinct())
    cal = calendar_parts("date")
    return dates.select("date", *[cal[c].alias(c) for c in ("year", "week_no", "month",
                                                            "day_no")])


def latest_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The fact table: one bar per symbol and date from the latest landing. Replaces the stored one."""
    return _stored(spark, QuoteBook(spark, root, reuse=False).fact,
                   out or job_folder(spark, "latest_bars", root), ["date", "symbol"])


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-dates whose close differs between landed documents."""
    return quality.bar_revisions(QuoteBook(spark, root).bars)


def first_bar_date(spark: SparkSession, root: str) -> DataFrame:
    """First trading date and bar count of each symbol in the fact table."""
    return QuoteBook(spark, root, reuse=False).first_dates


def latest_bar_date(spark: SparkSession, root: str) -> DataFrame:
    """The latest date over all symbols and the symbols trading on it."""
    return quality.latest_bar_date(QuoteBook(spark, root).fact)


def stale_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols whose last bar is older than the global latest date."""
    return quality.stale_symbols(QuoteBook(spark, root).fact)


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Market-calendar days missing inside each symbol's bar history."""
    return quality.coverage_gaps(QuoteBook(spark, root).fact)


def price_sanity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Fact bars with impossible prices or volume, with the first rule broken."""
    return quality.price_sanity_violations(QuoteBook(spark, root, reuse=False).fact)


def listing_check(spark: SparkSession, root: str) -> DataFrame:
    """Fact symbols missing from the listings or trading outside their listed life."""
    book = QuoteBook(spark, root, reuse=False)
    return quality.listing_check(book.fact, book.landed.listings())


def snapshot_diff(spark: SparkSession, root: str, d2: str | None = None,
                  d1: str | None = None) -> DataFrame:
    """Bars a run added or changed in the fact table, against the previous run.

    Both fact tables come from one pass: a single grouped aggregate keeps,
    per symbol and date, the latest landing among runs up to ``d1`` and the
    latest among runs up to ``d2``, so documents are parsed once and bars
    shuffled once.
    """
    book = QuoteBook(spark, root)
    docs = book.landed.quote_docs()
    new_day = F.lit(d2).cast("date") if d2 else docs.agg(F.max("run_date")).scalar()
    old_day = (F.lit(d1).cast("date") if d1 else
               docs.where(F.col("run_date") < new_day).agg(F.max("run_date")).scalar())
    upto_new = QuoteBook(spark, root, as_of=new_day)
    return quality.snapshot_diff_from_bars(upto_new.bars, old_day)


# ---------------------------------------------------------------- splits


def split_event_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each split record's cleaned symbol and local split date."""
    return sp.split_event_dates(QuoteBook(spark, root).split_events)


def split_event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split records excluded from the clean split table, with the reason."""
    return sp.quarantined_split_events(QuoteBook(spark, root).split_events)


def split_history_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The clean long split table of symbol, split date and ratio.

    Replaces the stored table and, beside it, the quarantine of excluded records.
    """
    book = QuoteBook(spark, root)
    out = out or job_folder(spark, "split_history_refresh", root)
    _stored(spark, sp.quarantined_split_events(book.split_events), f"{out}/quarantine")
    return _stored(spark, book.splits, f"{out}/splits")


def previous_split_date(spark: SparkSession, root: str) -> DataFrame:
    """Each combined split with the same symbol's previous split date."""
    return sp.previous_split_dates(QuoteBook(spark, root).splits)


def cumulative_split_factor(spark: SparkSession, root: str) -> DataFrame:
    """For each split, the product of its ratio and all later ratios of the symbol."""
    return sp.cumulative_factors(QuoteBook(spark, root).splits).drop("split_ratio")


def unpivot_split_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Long rows recovered from the symbol-by-date ratio matrix."""
    return sp.unpivot_matrix(sp.split_matrix(QuoteBook(spark, root).splits))


def split_intervals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per symbol, date ranges with the factor that divides their prices. Replaces the stored table."""
    return _stored(spark, QuoteBook(spark, root, reuse=False).ranges(),
                   out or job_folder(spark, "split_intervals", root))


def split_intervals_inclusive(spark: SparkSession, root: str) -> DataFrame:
    """Factor ranges that keep one-day ranges.

    The stored ranges drop a range whose start is not before its end, so a
    split falling the day after a symbol's first bar (or the day after an
    earlier split) leaves that single day unadjusted. This variant keeps
    those one-day ranges.
    """
    return QuoteBook(spark, root, reuse=False).ranges(drop_single_day=False)


def earliest_split_interval(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's range from its first bar to the day before its first split."""
    book = QuoteBook(spark, root, reuse=False)
    return sp.earliest_ranges(book.splits, book.first_dates)


def split_adjusted_close(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every fact bar with its split-adjusted close. Replaces the stored table."""
    return _stored(spark, QuoteBook(spark, root).adjusted,
                   out or job_folder(spark, "split_adjusted_close", root), ["date", "symbol"])


def adjusted_newest_first(spark: SparkSession, root: str) -> DataFrame:
    """The adjusted-price table ordered newest date first, then by symbol."""
    a = QuoteBook(spark, root).adjusted
    return (a.select("symbol", "date", "close", "split_close_price")
            .orderBy(F.desc("date"), F.asc("symbol")))


def split_adjusted_close_compatible(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted closes with the warehouse's whole-number factor and its failures.

    The warehouse cast the cumulative factor to a decimal of scale 0, so
    fractional factors round to whole numbers and a reverse split can round
    to zero, which made its statement fail. Rows hit by that failure have a
    null adjusted close and ``failure = 'division_by_zero'``.
    """
    book = QuoteBook(spark, root)
    whole = book.ranges(drop_single_day=True, factor_scale=0)
    return adjust.adjust_closes_compatible(book.fact, whole)


def split_price_jump_check(spark: SparkSession, root: str) -> DataFrame:
    """Each split against the price jump it should cause."""
    book = QuoteBook(spark, root, reuse=False)
    return quality.split_price_jumps(book.fact, sp.combined_splits(book.splits))


# ---------------------------------------------------------------- returns


def adjusted_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day percent change of each symbol's adjusted close."""
    return adjust.daily_returns(QuoteBook(spark, root).adjusted)


def daily_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each symbol's daily returns."""
    return sketches.return_quantiles(adjusted_daily_returns(spark, root))


def return_base_dates(spark: SparkSession, root: str) -> DataFrame:
    """The base date of each horizon for every run date."""
    runs = QuoteBook(spark, root).docs.select(F.col("run_date").alias("as_of")).distinct()
    h = runs.select("as_of", F.explode(F.array(*[F.lit(m) for m in HORIZONS])).alias("months"))
    return h.select("as_of", F.col("months").cast("int").alias("months"),
                    base_date("as_of", F.col("months")).alias("base_date"))


# ---------------------------------------------------------------- universe


# ---------------------------------------------------------------- stored jobs


def archive_superseded_docs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store documents that still supply bars apart from all others; counts and bytes per run."""
    from tickwright.plans.archive import archive_superseded
    book = QuoteBook(spark, root, reuse=False)
    return archive_superseded(book.docs, book.fact_full,
                              out or job_folder(spark, "archive_superseded_docs", root))


# ---------------------------------------------------------------- streams


def stream_price_board(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each symbol's latest adjusted price and day change, from documents and splits read as streams."""
    from tickwright.streaming.price_board import stream_price_board as follow
    out, root = out or job_folder(spark, "stream_price_board", root), root.rstrip("/")
    return follow(spark, f"{root}/quote_docs.parquet", f"{root}/split_events.parquet", out)
