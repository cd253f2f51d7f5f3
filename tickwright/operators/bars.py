"""Daily bars: exploding accepted documents and building the fact table.

The fact table keeps one bar per symbol and date, taken from the most
recently landed document (ties to the greater payload id). It is built with
a grouped ``max`` over a struct led by ``(fetched_at, payload_id)``: that is
an aggregate with a map-side partial step, so the many overlapping documents
that repeat a hot symbol's dates collapse before the shuffle instead of
being sent whole to one task, as a window would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.dates import calendar_parts, date_from_text
from tickwright.functions.numbers import round_half_even_2, to_price, to_volume
from tickwright.schemas import (
    BAR_COLUMNS,
    CLOSE_KEY,
    HIGH_KEY,
    LOW_KEY,
    OPEN_KEY,
    VOLUME_KEY,
)

_FIELDS = (("open", OPEN_KEY), ("high", HIGH_KEY), ("low", LOW_KEY), ("close", CLOSE_KEY))

EXTRACT_COLUMNS = ["payload_id", "date_key"] + BAR_COLUMNS + ["run_date", "fetched_at"]


def explode_series(parsed: DataFrame, accepted_only: bool = False) -> DataFrame:
    """One row per document and date key with the raw text of the five values.

    Covers every document whose body is a JSON object with a series,
    accepted or not. Metadata never becomes a row.
    """
    src = parsed.where(F.col("series").isNotNull())
    if accepted_only:
        src = src.where(F.col("accepted"))
    rows = src.select("payload_id", "symbol", "last_refreshed", "run_date", "fetched_at",
                      F.explode("series").alias("date_key", "bar"))
    bar = F.col("bar")
    return rows.select(
        "payload_id", "date_key",
        *[bar[key].alias(f"{name}_text") for name, key in _FIELDS],
        bar[VOLUME_KEY].alias("volume_text"),
        "symbol", "last_refreshed", "run_date", "fetched_at")


def cast_values(raw: DataFrame) -> DataFrame:
    """Type the raw strings: prices to doubles, volume to bigint, key to date.

    Bad text becomes null; nothing is rounded.
    """
    return raw.select(
        "payload_id", "date_key",
        *[to_price(F.col(f"{name}_text")).alias(name) for name, _ in _FIELDS],
        to_volume("volume_text").alias("volume"),
        date_from_text("date_key").alias("date"),
        *[c for c in ("symbol", "last_refreshed", "run_date", "fetched_at") if c in raw.columns])


def round_prices(typed: DataFrame) -> DataFrame:
    """Round the four prices to 2 places the way the ingest does (ties to even)."""
    return typed.select("payload_id", "date_key",
                        *[round_half_even_2(name).alias(name) for name, _ in _FIELDS])


def extract_bars(parsed: DataFrame) -> DataFrame:
    """Typed bars of accepted documents, one row per input document row and date key.

    Columns: payload_id, date_key, the twelve fact columns, run_date and
    fetched_at. Repeated landings are not removed here; see ``distinct_bars``.
    """
    typed = cast_values(explode_series(parsed, accepted_only=True))
    cal = calendar_parts("date")
    return typed.select(
        "payload_id", "date_key",
        *[round_half_even_2(name).alias(name) for name, _ in _FIELDS],
        "volume", "date", "symbol", "last_refreshed",
        *[cal[c].alias(c) for c in ("year", "week_no", "month", "day_no")],
        "run_date", "fetched_at")


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Drop the bar rows that repeated landings of one payload produced.

    Copies of a payload are identical, so their bars are too; keeping one
    row per (payload_id, date_key) removes them.
    """
    return bars.dropDuplicates(["payload_id", "date_key"])


def latest_bars(bars: DataFrame) -> DataFrame:
    """The fact table: one bar per symbol and date from the latest landing.

    ``bars`` are rows of ``extract_bars`` (repeated landings may stay; they
    produce identical candidates). Rows with a null date are dropped.
    """
    pick = F.max(F.struct(
        "fetched_at", "payload_id", "open", "high", "low", "close", "volume",
        "last_refreshed")).alias("best")
    best = (bars.where(F.col("date").isNotNull())
            .groupBy("symbol", "date").agg(pick))
    b = F.col("best")
    cal = calendar_parts("date")
    return best.select(
        b["open"].alias("open"), b["high"].alias("high"), b["low"].alias("low"),
        b["close"].alias("close"), b["volume"].alias("volume"), "date", "symbol",
        b["last_refreshed"].alias("last_refreshed"),
        *[cal[c].alias(c) for c in ("year", "week_no", "month", "day_no")],
        b["payload_id"].alias("payload_id"),
        b["fetched_at"].alias("fetched_at"))
