"""Resuming a stopped fetch run.

The symbols still due for a run date are those listed and trading on it
that have no accepted document of that run. Only they are fetched again;
the responses are appended to the landed documents of the run, so the
stored state (documents already accepted) is never fetched twice.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import documents, universe
from tickwright.sources.fetch import fetch_documents, http_get
from tickwright.sources.storage import read_table
from tickwright.sources.tables import Landed


def resume_fetch_run(spark: SparkSession, landed_root: str, url_template: str, out: str,
                     day: str | None = None, in_flight: int = 8,
                     transport: Callable[[str], tuple] = http_get) -> DataFrame:
    """Fetch the pending symbols of run ``day`` and land their responses under ``out``.

    Landed rows get the run date and a payload id derived from the run,
    symbol and time of the response, and are appended to ``<out>/run_date=<day>``. What an earlier resume
    landed there counts as landed. Returns all rows of the run in ``out``.
    """
    landed = Landed(spark, landed_root)
    log = landed.fetch_log()
    d = day or str(log.agg(F.max("run_date")).first()[0])
    run_day = F.lit(d).cast("date")
    docs = landed.quote_docs().where(F.col("run_date") == run_day)
    target = f"{out.rstrip('/')}/run_date={d}"
    earlier = read_table(spark, target, docs.schema).withColumn("run_date", run_day)
    verdicts = documents.parse_documents(docs.unionByName(earlier)).select("requested_symbol", "run_date", "accepted")
    pending = universe.pending_fetches(landed.listings(), verdicts, log, run_day)
    fetched = fetch_documents(pending, url_template, in_flight=in_flight, transport=transport)
    salt = zlib.crc32(d.encode())
    rows = fetched.select(
        F.abs(F.xxhash64(F.lit(salt), "requested_symbol", "fetched_at")).alias("payload_id"),
        "requested_symbol", run_day.alias("run_date"), "fetched_at", "http_status", "body",
        "error")
    rows.write.mode("append").parquet(target)
    return read_table(spark, target, rows.schema)
