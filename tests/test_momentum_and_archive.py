"""The momentum back-test against plain Python, and the archive of superseded documents."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

import compare
from landing import body, landed
from tickwright import queries as Q
from tickwright.operators import bars, documents
from tickwright.plans.archive import archive_superseded
from tickwright.plans.context import QuoteBook


def rows(df):
    return sorted(compare.rows_of_spark(df), key=repr)


def price_table(spark, prices):
    return spark.createDataFrame([(s, d, p) for (s, d), p in prices.items()],
                                 "symbol string, date date, split_close_price double")


@pytest.fixture()
def prices():
    """Made-up walks of 25 symbols; some stop, some lack prices, and June has no trading."""
    rng, found = random.Random(3), {}
    days = [dt.date(2023, 1, 2) + dt.timedelta(days=i) for i in range(420)]
    for n in range(25):
        price = 20.0
        for day in days[:rng.choice([420, 420, 420, 250])]:
            price = round(price * rng.uniform(0.95, 1.06), 2)
            if day.weekday() < 5 and (day.year, day.month) != (2023, 6):
                found[f"S{n:02}", day] = rng.choice([price] * 30 + [None, 0.0])
    return found


def plain_backtest(prices, history):
    month = lambda d: (d.year, d.month)
    days = sorted({d for _, d in prices})
    groups = defaultdict(list)
    for r in history:
        if r.pct_change is None or month(r.as_of) == month(days[-1]):
            continue
        after = r.as_of + dt.timedelta(days=1)
        end = max(d for d in days if d <= r.as_of)
        until = max(d for d in days if month(d) <= month(after))
        bought = prices[r.symbol, end]
        if bought > 0:
            sold = prices[r.symbol, max(d for (s, d), p in prices.items()
                                        if s == r.symbol and d <= until and p is not None)]
            groups[r.as_of, r.months].append((-r.pct_change, r.symbol, sold / bought))
    found, growth = {}, defaultdict(lambda: (1.0, 1.0))
    for (as_of, months), ranked in sorted(groups.items()):
        ratios = [x[2] for x in sorted(ranked)]
        held = ratios[:math.ceil(len(ratios) / 10)]
        means = sum(held) / len(held), sum(ratios) / len(ratios)
        growth[months] = growth[months][0] * means[0], growth[months][1] * means[1]
        found[as_of, months] = (len(ratios), len(held), *means, *growth[months])
    return found


def test_archive_keeps_what_supplies_bars(spark, scratch):
    """Made-up documents: replaced in full, in part, rejected, without a body, landed twice."""
    docs = landed(spark, [
        (1, "AAA", "2024-03-01", "2024-03-01 20:00:00", 200, body("AAA", d2024_03_01="10.00")),
        (2, "AAA", "2024-03-04", "2024-03-04 20:00:00", 200, body("AAA", d2024_03_01="10.50", d2024_03_04="11.00")),
        (3, "AAA", "2024-03-05", "2024-03-05 20:00:00", 200, body("AAA", d2024_03_04="11.50")),
        (4, "BBB", "2024-03-05", "2024-03-05 20:00:00", 200, '{"Note": "zu häufig"}'),
        (5, "CCC", "2024-03-05", "2024-03-05 20:00:00", 500, None),
    ])
    docs.unionByName(docs.where("payload_id in (1, 3)")).write.parquet(f"{scratch}/landed")
    docs = spark.read.parquet(f"{scratch}/landed")
    fact = lambda d: bars.latest_bars(bars.extract_bars(documents.parse_documents(d)))
    size = {r.payload_id: r.n for r in docs.selectExpr("payload_id", "octet_length(body) n").collect()}
    for _ in range(2):
        got = {str(r.run_date): tuple(r)[1:] for r in archive_superseded(docs, fact(docs), f"{scratch}/parted").collect()}
        assert got == {"2024-03-01": (0, 1, size[1]), "2024-03-04": (1, 0, 0), "2024-03-05": (1, 2, size[4])}
        needed, old = (spark.read.parquet(f"{scratch}/parted/superseded={x}") for x in ("false", "true"))
        assert needed.columns == docs.columns
        assert rows(needed.unionByName(old)) == rows(docs.distinct())
        assert rows(fact(needed)) == rows(fact(docs))


def test_archive_of_landed_tables(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    counts = Q.archive_superseded_docs(spark, root, scratch).agg({"kept": "sum", "archived": "sum"}).first()
    book = QuoteBook(spark, root)
    assert sum(counts) == book.docs.select("payload_id").distinct().count()
    needed = spark.read.parquet(f"{scratch}/superseded=false")
    assert rows(bars.latest_bars(bars.extract_bars(documents.parse_documents(needed)))) == rows(book.fact_full)
