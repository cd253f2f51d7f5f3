"""Jobs that replace their stored tables leave the same tables on every call."""

import pytest

import compare
from tickwright import queries as Q
from tickwright.operators import bars
from tickwright.plans.context import QuoteBook


def rows(df, cols=None):
    return sorted(compare.rows_of_spark(df.select(*(cols or df.columns))), key=repr)


@pytest.mark.parametrize("job", ["latest_bars", "split_intervals", "split_adjusted_close"])
def test_one_table_is_replaced(spark, data_dir, scratch, job):
    root = f"{data_dir}/odd"
    got = rows(getattr(Q, job)(spark, root, out=f"{scratch}/t"))
    book = QuoteBook(spark, root)
    assert got == rows({"latest_bars": book.fact, "split_intervals": book.ranges(),
                        "split_adjusted_close": book.adjusted}[job])
    again = rows(getattr(Q, job)(spark, root, out=f"{scratch}/t"))
    assert got == again == rows(spark.read.parquet(f"{scratch}/t"))


def test_splits_and_their_quarantine(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    for _ in range(2):
        got = rows(Q.split_history_refresh(spark, root, scratch))
        assert got == rows(QuoteBook(spark, root).splits) == rows(spark.read.parquet(f"{scratch}/splits"))
        assert rows(spark.read.parquet(f"{scratch}/quarantine")) == rows(Q.split_event_quarantine(spark, root))
