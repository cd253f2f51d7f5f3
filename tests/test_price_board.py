"""The price board from two streams equals the batch jobs."""

import random

import compare
from landing import body, landed, split_records
from tickwright import queries as Q
from tickwright.streaming.price_board import merged, stream_price_board


def expected(spark, root):
    """Latest rows of the adjusted prices with their change, from the batch jobs."""
    change = {(r.symbol, r.date): (r.prev_date, r.pct_change) for r in Q.adjusted_daily_returns(spark, root).collect()}
    last = {}
    for r in Q.split_adjusted_close(spark, root).collect():
        if r.symbol not in last or r.date > last[r.symbol].date:
            last[r.symbol] = r
    return sorted((s, r.date, r.close, r.split_close_price, *change.get((s, r.date), (None, None)))
                  for s, r in last.items())


def rows(df):
    return sorted(compare.rows_of_spark(df))


def test_any_order_gives_the_batch_result(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    for table, parts in (("quote_docs", 5), ("split_events", 3)):
        spark.read.parquet(f"{root}/{table}.parquet").repartition(parts).write.parquet(f"{scratch}/{table}")
    run = lambda: rows(stream_price_board(spark, f"{scratch}/quote_docs", f"{scratch}/split_events",
                                          f"{scratch}/out", files_per_batch=1))
    assert run() == expected(spark, root)
    assert run() == expected(spark, root)


def test_late_rows_correct_the_board(spark, scratch):
    # Made-up documents and split records.
    def add(table, df):
        df.write.mode("append").parquet(f"{scratch}/{table}.parquet")

    def board():
        got = rows(Q.stream_price_board(spark, scratch, f"{scratch}/out"))
        assert got == expected(spark, scratch)
        return [(r[0], str(r[1]), *r[2:4], str(r[4]), r[5]) for r in got]
    add("quote_docs", landed(spark, [(2, "AAA", "2024-03-05", "2024-03-05 20:00:00", 200, body("AAA", d2024_03_05="6.00"))]))
    add("split_events", split_records(spark, [(1, "ZZZ", "2024-03-05 00:00", 2.0, "2024-03-05 09:00:00")]))
    assert board() == [("AAA", "2024-03-05", 6.0, 6.0, "None", None)]
    # An older bar lands late, then a split, then a revised close of the latest bar.
    add("quote_docs", landed(spark, [(1, "AAA", "2024-03-04", "2024-03-06 20:00:00", 200, body("AAA", d2024_03_01="9.00", d2024_03_04="10.00"))]))
    assert board() == [("AAA", "2024-03-05", 6.0, 6.0, "2024-03-04", -40.0)]
    add("split_events", split_records(spark, [(2, "aaa ", "2024-03-05 00:00", 2.0, "2024-03-07 09:00:00"),
                                              (3, "AAA", "2024-03-05 00:00", None, "2024-03-07 09:00:00")]))
    assert board() == [("AAA", "2024-03-05", 6.0, 6.0, "2024-03-04", 20.0)]
    add("quote_docs", landed(spark, [(3, "AAA", "2024-03-05", "2024-03-07 20:00:00", 200, body("AAA", d2024_03_05="7.50")),
                                     (4, "AAA", "2024-03-05", "2024-03-07 21:00:00", 200, "{}")]))
    assert board() == [("AAA", "2024-03-05", 7.5, 7.5, "2024-03-04", 50.0)]


def test_merging_does_not_depend_on_order():
    rng = random.Random(4)
    news = [{"first_date": f"2024-01-{d:02}", "splits": [(f"2024-02-{d:02}", 2.0)],
             "bars": [(f"2024-03-{rng.randint(1, 5):02}", rng.randint(1, 9), i, 1.0 * i)]} for i, d in enumerate([3, 1, 2, 1, 3] * 3)]
    empty = {"first_date": None, "bars": [], "splits": []}
    want = merged(empty, news)
    for _ in range(20):
        rng.shuffle(news)
        assert merged(merged(empty, news[:6]), news[3:]) == want
