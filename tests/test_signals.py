"""Jumps, trends, risk, forecasts and the dashboard on hand-built prices."""

import datetime as dt
import math
import statistics

import pytest

from landing import body, landed
from tickwright.plans.context import QuoteBook
from tickwright.plans.stored_check import whole_fact

MONDAY = dt.date(2024, 3, 4)


def prices(spark, series, start=MONDAY):
    rows = [(s, start + dt.timedelta(days=i), p, p) for s, ps in series.items() for i, p in enumerate(ps)]
    return spark.createDataFrame(rows, "symbol string, date date, close double, split_close_price double")


def test_fact_of_a_run_is_completed_with_other_documents(spark, scratch):
    """Made-up documents: one of the run, and later ones that the run left out."""
    landed(spark, [(1, "A", "2024-03-01", "2024-03-01 10:00:00", 200, body("A", d2024_02_01="1.00", d2024_02_02="2.00")),
                   (2, "A", "2024-03-02", "2024-03-02 10:00:00", 200, body("A", d2024_02_02="3.00")),
                   (3, "B", None, "2024-03-02 10:00:00", 200, body("B", d2024_02_02="4.00"))]
           ).write.parquet(f"{scratch}/quote_docs.parquet")
    book = QuoteBook(spark, scratch)
    for day in ("2024-03-01", "2024-03-02"):
        run = QuoteBook(spark, scratch, as_of=day)
        got = whole_fact(book, run).select(*book.fact.columns)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, book.fact.collect()), key=str)
