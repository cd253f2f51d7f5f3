"""Split ranges, adjusted closes and returns on small invented series."""

import re
import datetime as dt

import pytest

from tickwright.operators import adjust, splits

D = dt.date.fromisoformat

SPLITS = [("AAA", "2020-08-31", 4.0), ("AAA", "2024-06-10", 10.0), ("CCC", "2024-06-10", 1.25),
          ("DDD", "2024-06-11", 2.0), ("EEE", "2000-01-03", 2.0), ("EEE", "2005-01-03", 2.0),
          ("FFF", "2024-06-10", 0.25), ("GGG", "2024-06-10", 2.0), ("GGG", "2024-06-10", 2.0)]

BARS = [("AAA", "2020-08-28", 400.0), ("AAA", "2020-08-31", 110.0), ("AAA", "2024-06-07", 1200.0),
        ("AAA", "2024-06-10", 121.0), ("BBB", "2024-06-07", 50.0), ("CCC", "2024-06-07", 100.0),
        ("DDD", "2024-06-10", 80.0), ("EEE", "2024-06-07", 30.0), ("FFF", "2024-06-07", 5.0),
        ("GGG", "2024-06-07", 100.0)]


@pytest.fixture()
def split_df(spark):
    rows = [(s, D(d), r) for s, d, r in SPLITS]
    # Two records of the same GGG split multiply, so they are kept as rows here.
    return spark.createDataFrame(rows, "symbol string, split_date date, split_ratio double")


@pytest.fixture()
def fact_df(spark):
    rows = [(s, D(d), c) for s, d, c in BARS]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def test_ranges(split_df, fact_df):
    got = sorted(tuple(r) for r in splits.split_ranges(
        split_df, splits.first_bar_dates(fact_df)).collect())
    assert got == [
        ("AAA", D("2020-08-28"), D("2020-08-30"), 40.0),
        ("AAA", D("2020-08-31"), D("2024-06-09"), 10.0),
        ("CCC", D("2024-06-07"), D("2024-06-09"), 1.25),
        ("EEE", D("2000-01-03"), D("2005-01-02"), 2.0),
        ("FFF", D("2024-06-07"), D("2024-06-09"), 0.25),
        ("GGG", D("2024-06-07"), D("2024-06-09"), 4.0),
    ]


def test_one_day_range_kept_on_request(split_df, fact_df):
    got = splits.split_ranges(split_df, splits.first_bar_dates(fact_df),
                              drop_single_day=False).where("symbol = 'DDD'").collect()
    assert [tuple(r) for r in got] == [("DDD", D("2024-06-10"), D("2024-06-10"), 2.0)]


def test_adjusted_closes(split_df, fact_df):
    r = splits.split_ranges(split_df, splits.first_bar_dates(fact_df))
    got = {(x["symbol"], x["date"]): x["split_close_price"]
           for x in adjust.adjust_closes(fact_df, r).collect()}
    assert got == {
        ("AAA", D("2020-08-28")): 10.0, ("AAA", D("2020-08-31")): 11.0,
        ("AAA", D("2024-06-07")): 120.0, ("AAA", D("2024-06-10")): 121.0,
        ("BBB", D("2024-06-07")): 50.0, ("CCC", D("2024-06-07")): 80.0,
        ("DDD", D("2024-06-10")): 80.0, ("EEE", D("2024-06-07")): 30.0,
        ("FFF", D("2024-06-07")): 20.0, ("GGG", D("2024-06-07")): 25.0,
    }


def test_whole_number_factors(split_df, fact_df):
    r = splits.split_ranges(split_df.where("symbol != 'FFF'"), splits.first_bar_dates(fact_df),
                            factor_scale=0)
    got = {x["symbol"]: x["factor"] for x in r.where("symbol = 'CCC'").collect()}
    assert got == {"CCC": 1.0}


def test_ranges_join_on_symbol(split_df, fact_df):
    r = splits.split_ranges(split_df, splits.first_bar_dates(fact_df))
    plan = adjust.adjust_closes(fact_df, r)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"(SortMerge|BroadcastHash)Join \[symbol", plan) and "NestedLoop" not in plan


def test_factors_and_previous_dates(split_df):
    cum = {(r["symbol"], r["split_date"]): r["factor"]
           for r in splits.cumulative_factors(split_df).collect()}
    assert cum[("AAA", D("2020-08-31"))] == 40.0 and cum[("GGG", D("2024-06-10"))] == 4.0
    prev = {(r["symbol"], r["split_date"]): r["prev_split_date"]
            for r in splits.previous_split_dates(split_df).collect()}
    assert prev[("AAA", D("2024-06-10"))] == D("2020-08-31")
    assert prev[("AAA", D("2020-08-31"))] is None


def test_unpivot_round_trip(split_df):
    long = splits.unpivot_matrix(splits.split_matrix(split_df))
    expect = splits.combined_splits(split_df)
    assert sorted(map(tuple, long.collect())) == sorted(map(tuple, expect.collect()))


PRICES = [("AAA", "2024-01-02", 40.0), ("AAA", "2024-07-01", 150.0), ("AAA", "2024-09-30", 90.0),
          ("AAA", "2024-12-02", 100.0), ("AAA", "2024-12-30", 120.0),
          ("BBB", "2024-12-02", 10.0), ("BBB", "2024-12-27", 11.0),
          ("CCC", "2024-12-02", 20.0), ("CCC", "2024-12-30", 19.0),
          ("ZZZ", "2024-12-02", 0.0), ("ZZZ", "2024-12-30", 1.0)]


def test_warehouse_compatible_adjustment(split_df, fact_df):
    whole = splits.split_ranges(split_df, splits.first_bar_dates(fact_df), factor_scale=0)
    got = {(x["symbol"], x["date"]): (x["split_close_price"], x["failure"])
           for x in adjust.adjust_closes_compatible(fact_df, whole).collect()}
    assert got[("CCC", D("2024-06-07"))] == (100.0, None)
    assert got[("DDD", D("2024-06-10"))] == (80.0, None)
    assert got[("AAA", D("2020-08-28"))] == (10.0, None)
    assert got[("GGG", D("2024-06-07"))] == (25.0, None)
    assert got[("FFF", D("2024-06-07"))] == (None, "division_by_zero")


def test_adjusted_newest_first_order(spark, data_dir):
    from tickwright import queries as Q
    rows = Q.adjusted_newest_first(spark, f"{data_dir}/odd").collect()
    keys = [(r["date"], r["symbol"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (-k[0].toordinal(), k[1].encode()))
    assert len(rows) == Q.split_adjusted_close(spark, f"{data_dir}/odd").count()
