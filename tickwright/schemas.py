"""Schemas of the quote payload and of the stored tables."""

from pyspark.sql import types as T

# Keys of the vendor's daily-series document, as written by the vendor.
META_KEY = "Meta Data"
SERIES_KEY = "Time Series (Daily)"
SYMBOL_KEY = "2. Symbol"
REFRESHED_KEY = "3. Last Refreshed"
OPEN_KEY, HIGH_KEY, LOW_KEY, CLOSE_KEY, VOLUME_KEY = (
    "1. open", "2. high", "3. low", "4. close", "5. volume")
PRICE_KEYS = (OPEN_KEY, HIGH_KEY, LOW_KEY, CLOSE_KEY)
# Top-level keys of the vendor's error, quota and information notices.
VENDOR_MESSAGE_KEYS = ("Error Message", "Note", "Information")

# One bar is parsed as a string map so that absent and present fields differ.
BAR_MAP = T.MapType(T.StringType(), T.StringType())
PAYLOAD = T.StructType([
    T.StructField(META_KEY, T.MapType(T.StringType(), T.StringType())),
    T.StructField(SERIES_KEY, T.MapType(T.StringType(), BAR_MAP)),
])

# The twelve-column fact table, in the order of the staged CSV snapshot.
BAR_COLUMNS = ["open", "high", "low", "close", "volume", "date", "symbol",
               "last_refreshed", "year", "week_no", "month", "day_no"]
BARS = T.StructType([
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("last_refreshed", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("week_no", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day_no", T.IntegerType()),
])
FACT_COLUMNS = BAR_COLUMNS + ["payload_id"]

SPLITS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("split_date", T.DateType()),
    T.StructField("split_ratio", T.DoubleType()),
])

# Trailing-return horizons in signed calendar months: one, three, six and twelve back.
HORIZONS = (-1, -3, -6, -12)
