"""Parallel fetch of one full-history quote document per symbol.

The symbol list is spread over a fixed number of tasks and each task
fetches its symbols one after another with ``mapInPandas``; the number of
tasks is the number of requests in flight, which is how the provider's
rate limit is respected. Responses are returned as landed rows and should
be written before anything reads them, since Spark may rerun a task.
"""

from __future__ import annotations

import datetime as _dt
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fetch runs in Python workers, which may not have this package
# installed; its functions are shipped with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDED_SCHEMA = ("requested_symbol string, fetched_at timestamp, http_status int, "
                 "body string, error string")


def http_get(url: str, timeout: float = 30.0) -> tuple[int | None, str | None, str | None]:
    """Fetch ``url``; returns (status, body, error). ``file://`` URLs work too."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as e:
        return e.code, None, f"HTTP {e.code}"
    except (urllib.error.URLError, OSError, ValueError) as e:
        return None, None, str(e)


def fetch_documents(symbols: DataFrame, url_template: str, in_flight: int = 8,
                    transport: Callable[[str], tuple] = http_get) -> DataFrame:
    """One landed row per symbol: request symbol, landing time, status, body, error.

    ``url_template`` holds ``{symbol}``. ``symbols`` has a ``symbol`` column.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for sym in batch["symbol"]:
                status, body, err = transport(url_template.format(symbol=sym))
                out.append((sym, pd.Timestamp(_dt.datetime.now(_dt.timezone.utc)), status, body,
                            err))
            yield pd.DataFrame(out, columns=["requested_symbol", "fetched_at", "http_status",
                                             "body", "error"])

    spread = symbols.select("symbol").repartition(in_flight, F.col("symbol"))
    return spread.mapInPandas(fetch, LANDED_SCHEMA)
