"""A live board of each symbol's latest adjusted price.

Documents and split records arrive as two streams and meet in one state per
symbol. A document is cut down to its first date and its two latest bars before
that, because no other bar can reach the board. Whenever a symbol's state
changes, it is appended to a log by Spark's exactly-once file sink; the board is
computed from the last state of each symbol.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickwright.functions.dates import date_from_text
from tickwright.functions.numbers import pct_change, round_half_even_2, to_price
from tickwright.operators import documents, splits
from tickwright.operators.history import adjusted_on
from tickwright.schemas import CLOSE_KEY
from tickwright.streaming.jobs import _run, _stream

_BAR = "struct<date:string,landed:bigint,payload_id:bigint,close:double>"
_SPLIT = "struct<split_date:string,split_ratio:double>"
_LOG = "symbol string, version bigint, state string"


def document_news(docs: DataFrame) -> DataFrame:
    """First date and two latest bars of every accepted document."""
    parsed = documents.parse_documents(docs).where("accepted")
    bars = F.filter(F.transform(F.map_entries("series"), lambda e: F.struct(
        date_from_text(e["key"]).cast("string").alias("date"),
        F.unix_micros("fetched_at").alias("landed"), F.col("payload_id").alias("payload_id"),
        round_half_even_2(to_price(e["value"][CLOSE_KEY])).alias("close"))), lambda b: b["date"].isNotNull())
    dated = parsed.select("symbol", F.inline(F.array(F.struct(F.sort_array(bars, asc=False).alias("bars")))))
    return dated.where(F.size("bars") > 0).select(
        "symbol", F.element_at("bars", -1)["date"].alias("first_date"), F.slice("bars", 1, 2).alias("bars"),
        F.array().cast(f"array<{_SPLIT}>").alias("splits"))


def split_news(events: DataFrame) -> DataFrame:
    """Every usable split record."""
    return splits.usable_splits(events).select(
        "symbol", F.lit(None).cast("string").alias("first_date"), F.array().cast(f"array<{_BAR}>").alias("bars"),
        F.array(F.struct(F.col("split_date").cast("string").alias("split_date"), "split_ratio")).alias("splits"))


def merged(state: dict, news: Iterator[dict]) -> dict:
    """A symbol's state after some news, in whatever order they come.

    Holds the first date, the latest landed version of the two latest bars, and
    the distinct splits in order of date.
    """
    firsts, bars = [state["first_date"]], {b[0]: b for b in state["bars"]}
    known = {tuple(s) for s in state["splits"]}
    for n in news:
        firsts.append(n["first_date"])
        for b in n["bars"]:
            # Date, landing and payload decide; equal ones are copies.
            bars[b[0]] = max(bars.get(b[0], b), b, key=lambda v: (v[1], v[2]))
        known.update(tuple(s) for s in n["splits"])
    return {"first_date": min((f for f in firsts if f), default=None),
            "bars": [list(bars[d]) for d in sorted(bars, reverse=True)[:2]],
            "splits": [list(s) for s in sorted(known)]}


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    version, text = state.get if state.exists else (0, '{"first_date": null, "bars": [], "splits": []}')
    now = json.loads(text)
    for batch in batches:
        now = merged(now, ({"first_date": f, "bars": [tuple(b[k] for k in ("date", "landed", "payload_id", "close"))
                                                     for b in bars],
                            "splits": [(s["split_date"], s["split_ratio"]) for s in new]}
                           for f, bars, new in zip(batch["first_date"], batch["bars"], batch["splits"])))
    changed = json.dumps(now)
    if changed != text:
        state.update((version + 1, changed))
        yield pd.DataFrame({"symbol": [key[0]], "version": [version + 1], "state": [changed]})


def board_of(log: DataFrame) -> DataFrame:
    """The board from the last logged state of every symbol that has a bar."""
    last = log.groupBy("symbol").agg(F.max(F.struct("version", "state"))["state"].alias("state"))
    s = F.from_json(F.regexp_replace("state", r"\bNaN\b", "null"), "first_date string, bars array<array<string>>, "
                    "splits array<array<string>>")
    parts = last.select("symbol", F.inline(F.array(s))).where(F.size("bars") > 0)
    known = F.transform("splits", lambda x: F.struct(x[0].cast("date").alias("split_date"),
                                                     x[1].cast("double").alias("split_ratio")))
    bar = lambda i: F.get("bars", F.lit(i))
    typed = parts.select("symbol", F.col("first_date").cast("date").alias("first_date"), known.alias("splits"),
                         bar(0)[0].cast("date").alias("date"), bar(0)[3].cast("double").alias("close"),
                         bar(1)[0].cast("date").alias("prev_date"), bar(1)[3].cast("double").alias("prev_close"))
    price = lambda close, date: adjusted_on(F.col(close), F.col("splits"), F.col(date), F.col("first_date"))
    return (typed.withColumns({"split_close_price": price("close", "date"), "before": price("prev_close", "prev_date")})
            .select("symbol", "date", "close", "split_close_price", "prev_date",
                    pct_change("split_close_price", "before").alias("pct_change")))


def stream_price_board(spark: SparkSession, docs_path: str, events_path: str, out: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Read what has landed since the last call and return the board.

    Any order and split into batches gives the same board. Revised closes, older
    bars and splits that arrive late correct it.
    """
    out = out.rstrip("/")
    news = document_news(_stream(spark, docs_path, files_per_batch)).unionByName(
        split_news(_stream(spark, events_path, files_per_batch)))
    log = news.groupBy("symbol").applyInPandasWithState(
        _follow, _LOG, "version bigint, state string", "append", GroupStateTimeout.NoTimeout)
    _run(log.writeStream.format("parquet").option("path", f"{out}/log").outputMode("append"), f"{out}/checkpoint")
    return board_of(spark.read.schema(_LOG).parquet(f"{out}/log"))
