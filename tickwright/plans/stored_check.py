"""Compare the tables that the daily job stored with the rows they should hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import bars, documents, returns
from tickwright.plans.context import QuoteBook
from tickwright.schemas import HORIZONS
from tickwright.session import materialize
from tickwright.sources.storage import path_exists, read_table


def bag_difference(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """One row: stored rows, expected rows that are missing and stored rows that don't belong.

    Rows are compared on the columns of ``expected``, nulls equal; each repetition
    counts. Equal rows are combined before the shuffle.
    """
    cols = expected.columns
    both = (stored.select(*cols, F.lit(1).alias("_stored"), F.lit(0).alias("_expected"))
            .union(expected.select(*cols, F.lit(0), F.lit(1))))
    surplus = F.col("s") - F.col("e")
    return (both.groupBy(*cols).agg(F.sum("_stored").alias("s"), F.sum("_expected").alias("e"))
            .agg(F.coalesce(F.sum("s"), F.lit(0)).alias("rows"),
                 F.coalesce(F.sum(F.greatest(-surplus, F.lit(0))), F.lit(0)).alias("missing"),
                 F.coalesce(F.sum(F.greatest(surplus, F.lit(0))), F.lit(0)).alias("unexpected")))


def whole_fact(book: QuoteBook, run: QuoteBook) -> DataFrame:
    """The fact table of ``book``, from that of ``run`` and the documents which the run left out."""
    others = book.docs.where(~F.coalesce(F.col("run_date") <= run.as_of(), F.lit(False)))
    if others.isEmpty():
        return run.fact_full
    more = bars.extract_bars(documents.parse_documents(documents.spread_for_parse(others)))
    both = run.fact_full.unionByName(more.select(*run.fact_full.columns))
    return materialize(bars.latest_bars(both))


def check_stored_tables(spark: SparkSession, root: str, out: str, run: QuoteBook | None = None) -> DataFrame:
    """One row for each table that ``run_daily_refresh`` stores below ``out``.

    After a refresh, ``run`` is the book that it read, so its documents needn't be
    parsed again. The other tables' rows are worked out anew, from the fact table
    before it was stored.
    """
    book = QuoteBook(spark, root)
    if run is not None:
        book.fact_full = whole_fact(book, run)
    as_of, adjusted = book.as_of(), materialize(book.adjusted)
    expected = [("fact", None, "fact", book.fact), ("splits", None, "splits", book.splits),
                ("intervals", None, "intervals", book.ranges()), ("adjusted", None, "adjusted", adjusted)]
    expected += [("returns", m, f"returns/horizon={m}", returns.n_month_return(adjusted, m, as_of))
                 for m in HORIZONS]

    def check(kind: str, months: int | None, name: str, rows: DataFrame) -> DataFrame:
        path = f"{out.rstrip('/')}/{name}"
        found = bag_difference(read_table(spark, path, rows.schema), rows)
        return found.select(F.lit(kind).alias("kind"), F.lit(months).cast("int").alias("months"),
                            *([F.col("rows")] if path_exists(spark, path) else [F.lit(None).cast("long").alias("rows")]),
                            "missing", "unexpected")
    return reduce(DataFrame.union, [check(*e) for e in expected])
