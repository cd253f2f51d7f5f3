"""Readers for the landed tables.

Each reader returns a lazy Parquet scan; Catalyst prunes the columns a job
does not use and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("quote_docs", "split_events", "fetch_log", "listings", "exchanges")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Landed:
    """The landed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def quote_docs(self) -> DataFrame:
        return read_table(self.spark, self.root, "quote_docs")

    def split_events(self) -> DataFrame:
        return read_table(self.spark, self.root, "split_events")

    def fetch_log(self) -> DataFrame:
        return read_table(self.spark, self.root, "fetch_log")

    def listings(self) -> DataFrame:
        return read_table(self.spark, self.root, "listings")

    def exchanges(self) -> DataFrame:
        return read_table(self.spark, self.root, "exchanges")
