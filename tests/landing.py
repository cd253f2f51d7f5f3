"""Made-up landed rows for tests."""

import json

from pyspark.sql import functions as F


def body(symbol, **closes):
    """A quote document with one bar per keyword, as in ``d2024_03_01="10.00"``."""
    price = lambda c: {"1. open": c, "2. high": c, "3. low": c, "4. close": c, "5. volume": "10"}
    return json.dumps({"Meta Data": {"2. Symbol": symbol, "3. Last Refreshed": "2024-03-05"},
                       "Time Series (Daily)": {d.replace("_", "-")[1:]: price(c) for d, c in closes.items()}})


def landed(spark, rows):
    return spark.createDataFrame(rows, "payload_id long, requested_symbol string, run_date string, "
                                       "fetched_at string, http_status int, body string").select(
        "payload_id", "requested_symbol", F.col("run_date").cast("date").alias("run_date"),
        F.col("fetched_at").cast("timestamp").alias("fetched_at"), "http_status", "body")


def split_records(spark, rows):
    return spark.createDataFrame(rows, "event_id long, symbol string, split_at string, split_ratio double, "
                                       "recorded_at string").withColumn(
        "recorded_at", F.col("recorded_at").cast("timestamp"))
