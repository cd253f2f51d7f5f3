"""Landed quote documents: decoding, the acceptance rule and document checks.

A document is parsed once with ``from_json`` into a metadata map and a map
of date key to bar map. Acceptance is decided per document with
higher-order functions over the bar maps, so the rule needs no shuffle and a
document is never split from its verdict. A bad document is rejected whole,
as the ingest always did, and its reason is kept instead of being printed
and lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.functions.dates import date_from_text, utc_date
from tickwright.functions.numbers import integer_numeral, plain_decimal
from tickwright.functions.symbols import clean_symbol
from tickwright.session import materialize
from tickwright.schemas import (
    META_KEY,
    PAYLOAD,
    PRICE_KEYS,
    REFRESHED_KEY,
    SERIES_KEY,
    SYMBOL_KEY,
    VENDOR_MESSAGE_KEYS,
    VOLUME_KEY,
)

# Rejection reasons, in the order in which they are tested.
REJECT_REASONS = ("no_body", "not_json", "vendor_message", "no_meta", "empty_series",
                  "bad_price", "bad_volume")

DOC_COLUMNS = ["payload_id", "requested_symbol", "run_date", "fetched_at", "http_status"]


def _has_key(key: str):
    return lambda b: F.map_contains_key(b, F.lit(key))


def _price_problem(bars: Column) -> Column:
    """True when some present price is not a plain decimal numeral, or when a
    price field is absent from every bar."""
    bad_value = F.exists(bars, lambda b: F.exists(
        F.map_keys(b), lambda k: k.isin(*PRICE_KEYS) & ~plain_decimal(b[k])))
    missing_everywhere = [~F.exists(bars, _has_key(key)) for key in PRICE_KEYS]
    out = bad_value
    for m in missing_everywhere:
        out = out | m
    return out


def _volume_problem(bars: Column) -> Column:
    """True when some bar lacks a volume or its volume is not an integer numeral."""
    return ~F.forall(bars, lambda b: integer_numeral(b[VOLUME_KEY]))


#: Repeated ids that may be broadcast, some 100 bytes each.
MOST_REPEATED = 500_000


def first_landings(docs: DataFrame) -> DataFrame:
    """One row of every document that landed more than once, and all other rows.

    ``docs`` is read from Parquet files. Only the id column is read to find the
    repeated ids and the place of the row to keep, so neither bodies nor bars are
    shuffled. With more repeated ids than may be broadcast, documents are shuffled.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    repeated = materialize(docs.select("payload_id", place.alias("place")).groupBy("payload_id").agg(
        F.min("place").alias("keep"), F.count("*").alias("n")).where("n > 1").drop("n"))
    if repeated.count() > MOST_REPEATED:
        return docs.dropDuplicates(["payload_id"])
    return (docs.withColumn("place", place).join(F.broadcast(repeated), "payload_id", "left")
            .where(F.col("keep").isNull() | (F.col("keep") == F.col("place"))).drop("place", "keep"))


def spread_for_parse(docs: DataFrame) -> DataFrame:
    """Give the JSON parse at least one task per core.

    A landed table is normally many files, scans into more splits than there are
    cores, and stays as it is. Only one stored as a few large row groups is dealt
    out before parsing.
    """
    want = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(want) if docs.rdd.getNumPartitions() < want else docs


def parse_documents(docs: DataFrame) -> DataFrame:
    """Parse each landed document and decide its fate.

    Returns one row per input row (repeated landings are not removed) with
    the landing columns plus ``meta`` (string map), ``series`` (date key to
    bar map), ``symbol`` (cleaned meta symbol), ``last_refreshed``,
    ``bar_count``, ``reason`` (null when accepted) and ``accepted``.

    The parse sits under a generator so Catalyst evaluates ``from_json``
    once per document instead of copying it into every expression that
    reads a field. The body is parsed as the only element of an array: text
    after the object, or a second object, then shows without another parse.
    """
    parsed = docs.select(*DOC_COLUMNS, "body", F.explode(F.array(F.from_json(
        F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(PAYLOAD),
        {"allowSingleQuotes": "false"}))).alias("objects"))
    p = F.get("objects", F.lit(0))
    body = F.col("body")
    series = p[SERIES_KEY]
    meta = p[META_KEY]
    has_series = series.isNotNull() & (F.size(series) > 0)
    is_object = (F.size("objects") == 1) & body.rlike(r"^\s*\{")
    vendor = F.arrays_overlap(F.json_object_keys(body),
                              F.array(*[F.lit(k) for k in VENDOR_MESSAGE_KEYS]))
    bars = F.map_values(series)
    reason = (F.when(body.isNull(), "no_body")
              .when(~F.coalesce(is_object, F.lit(False)), "not_json")
              .when(~has_series & F.coalesce(vendor, F.lit(False)), "vendor_message")
              .when(meta[SYMBOL_KEY].isNull(), "no_meta")
              .when(~has_series, "empty_series")
              .when(_price_problem(bars), "bad_price")
              .when(_volume_problem(bars), "bad_volume"))
    # A second generator keeps the verdict (which walks every bar) from being
    # recomputed in each filter and projection that reads it.
    judged = parsed.select(*DOC_COLUMNS, F.inline(F.array(F.struct(
        p.alias("p"), reason.alias("reason")))))
    p = F.col("p")
    good_text = F.col("reason").isNull() | ~F.col("reason").isin("no_body", "not_json")
    meta = F.when(good_text, p[META_KEY])
    series = F.when(good_text, p[SERIES_KEY])
    return judged.select(
        *DOC_COLUMNS,
        meta.alias("meta"),
        series.alias("series"),
        clean_symbol(meta[SYMBOL_KEY]).alias("symbol"),
        date_from_text(meta[REFRESHED_KEY]).alias("last_refreshed"),
        F.when(series.isNotNull(), F.size(series)).alias("bar_count"),
        "reason",
        F.col("reason").isNull().alias("accepted"),
    )


def decode_documents(parsed: DataFrame) -> DataFrame:
    """One row per distinct payload: symbol, refresh date, bar count and acceptance.

    Copies of a payload are identical, so deduplicating these small summary
    rows (not the documents) is enough; only the summaries are shuffled.
    """
    return (parsed.select("payload_id", "symbol", "last_refreshed",
                          F.col("bar_count").cast("int").alias("bar_count"), "accepted")
            .dropDuplicates(["payload_id"]))


def document_summaries(parsed: DataFrame) -> DataFrame:
    """Distinct payloads with their landing columns, verdict and bar count."""
    return (parsed.select(*DOC_COLUMNS, "symbol", "last_refreshed", "bar_count", "reason",
                          "accepted")
            .dropDuplicates(["payload_id"]))


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Every distinct rejected payload with the first reason that applies."""
    return (parsed.where(~F.col("accepted"))
            .select("payload_id", clean_symbol("requested_symbol").alias("symbol"),
                    "run_date", "reason")
            .dropDuplicates(["payload_id"]))


def duplicate_landings(docs: DataFrame) -> DataFrame:
    """Payloads that landed more than once, with their number of rows.

    Only the id column is read and shuffled; partial counts combine map-side.
    """
    return (docs.groupBy("payload_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_landings(docs: DataFrame) -> DataFrame:
    """Payloads whose landing day (UTC) is after their run date."""
    landed = utc_date("fetched_at")
    return (docs.where(landed > F.col("run_date"))
            .select("payload_id", clean_symbol("requested_symbol").alias("symbol"),
                    "run_date", "fetched_at",
                    F.datediff(landed, F.col("run_date")).cast("int").alias("days_late"))
            .dropDuplicates(["payload_id"]))


def symbol_mismatches(docs: DataFrame) -> DataFrame:
    """Documents whose metadata symbol is not byte-equal to the requested one.

    Only the metadata object is parsed (a narrow schema), so the series
    is skipped by the JSON reader.
    """
    meta_only = "struct<`Meta Data`: map<string,string>>"
    meta = docs.select("payload_id", "requested_symbol",
                       F.explode(F.array(F.from_json("body", meta_only))).alias("p"))
    sym = F.col("p")[META_KEY][SYMBOL_KEY]
    return (meta.where(sym.isNotNull() & (sym != F.col("requested_symbol")))
            .select("payload_id", "requested_symbol", sym.alias("meta_symbol"),
                    F.when(clean_symbol(sym) == clean_symbol("requested_symbol"),
                           "case_or_space").otherwise("different").alias("kind"))
            .dropDuplicates(["payload_id"]))
