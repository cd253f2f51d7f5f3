"""Acceptance rule and bar extraction on documents built here.

All documents below are made up for the tests; they imitate the vendor's
daily-series format and its error notices.
"""

import datetime as dt
import json

import pytest

from tickwright.operators import bars, documents

META = {"1. Information": "Daily bars", "2. Symbol": " aaa ", "3. Last Refreshed": "2024-12-31",
        "4. Output Size": "Compact", "5. Time Zone": "US/Eastern"}
GOOD_SERIES = {
    "2024-12-30": {"1. open": "10.1250", "2. high": "10.3750", "3. low": "1.0150",
                   "4. close": "2.6750", "5. volume": "3000000000"},
    "2021-01-01": {"1. open": "9.0000", "2. high": "9.5000", "3. low": "8.5000",
                   "4. close": "9.2500", "5. volume": "100"},
}


def doc(series=GOOD_SERIES, meta=META, **extra):
    d = {}
    if meta is not None:
        d["Meta Data"] = meta
    if series is not None:
        d["Time Series (Daily)"] = series
    d.update(extra)
    return json.dumps(d)


def frame(spark, bodies):
    rows = [(i, "AAA", dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 1, 0), 200, b)
            for i, b in enumerate(bodies, start=1)]
    return spark.createDataFrame(
        rows, "payload_id long, requested_symbol string, run_date date, fetched_at timestamp, "
              "http_status int, body string")


def reasons(spark, bodies):
    parsed = documents.parse_documents(frame(spark, bodies))
    return [r["reason"] for r in parsed.orderBy("payload_id").collect()]


def test_good_document_yields_rounded_typed_bars(spark):
    parsed = documents.parse_documents(frame(spark, [doc()]))
    out = {r["date_key"]: r for r in bars.extract_bars(parsed).collect()}
    a = out["2024-12-30"]
    assert (a["open"], a["high"], a["low"], a["close"]) == (10.12, 10.38, 1.01, 2.68)
    assert a["volume"] == 3_000_000_000 and a["symbol"] == "AAA"
    assert (a["year"], a["week_no"], a["month"], a["day_no"]) == (2024, 1, 12, 0)
    assert a["last_refreshed"] == dt.date(2024, 12, 31)
    b = out["2021-01-01"]
    assert (b["year"], b["week_no"], b["month"], b["day_no"]) == (2021, 53, 1, 4)


@pytest.mark.parametrize("body,reason", [
    (None, "no_body"),
    ('{"Meta Data": {"2. Symbol": "AAA"}, "Time Series (Daily)": {"2024-01-02": {"1. op', "not_json"),
    ("[1, 2]", "not_json"),
    ('{"Error Message": "Invalid API call."}', "vendor_message"),
    ('{"Note": "Request quota exhausted."}', "vendor_message"),
    (doc(meta=None), "no_meta"),
    (doc(meta={"1. Information": "x"}), "no_meta"),
    (doc(series={}), "empty_series"),
    (doc(series=None), "empty_series"),
])
def test_rejection_reasons(spark, body, reason):
    assert reasons(spark, [body]) == [reason]


def bar(**kw):
    b = {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": "1.5", "5. volume": "10"}
    for k, v in kw.items():
        key = {"o": "1. open", "h": "2. high", "l": "3. low", "c": "4. close", "v": "5. volume"}[k]
        if v is None:
            b.pop(key)
        else:
            b[key] = v
    return b


@pytest.mark.parametrize("series,reason", [
    ({"2024-01-02": bar(c="n/a"), "2024-01-03": bar()}, "bad_price"),
    ({"2024-01-02": bar(c="1,204.50")}, "bad_price"),
    ({"2024-01-02": bar(o=None), "2024-01-03": bar(o=None)}, "bad_price"),
    ({"2024-01-02": bar(v=None)}, "bad_volume"),
    ({"2024-01-02": bar(v="12.5")}, "bad_volume"),
    ({"2024-01-02": bar(c="x", v="1.5")}, "bad_price"),
    ({"2024-01-02": bar(o=None), "2024-01-03": bar()}, None),
    ({"2019-02-30": bar()}, None),
])
def test_bar_level_rules(spark, series, reason):
    assert reasons(spark, [doc(series=series)]) == [reason]


def test_partial_open_and_impossible_date_keep_rows(spark):
    series = {"2024-01-02": bar(o=None), "2024-02-30": bar()}
    parsed = documents.parse_documents(frame(spark, [doc(series=series)]))
    out = {r["date_key"]: r for r in bars.extract_bars(parsed).collect()}
    assert out["2024-01-02"]["open"] is None and out["2024-01-02"]["close"] == 1.5
    assert out["2024-02-30"]["date"] is None and out["2024-02-30"]["year"] is None


def test_repeated_landings_count_once(spark):
    df = frame(spark, [doc()])
    twice = df.unionByName(df)
    parsed = documents.parse_documents(twice)
    assert documents.decode_documents(parsed).count() == 1
    assert bars.distinct_bars(bars.extract_bars(parsed)).count() == 2
    assert bars.latest_bars(bars.extract_bars(parsed)).count() == 2


def test_latest_landing_wins_and_ties_go_to_greater_payload(spark):
    early = (1, "AAA", dt.date(2025, 1, 1), dt.datetime(2025, 1, 1), 200,
             doc(series={"2024-01-02": bar(c="1.0")}))
    late = (2, "AAA", dt.date(2025, 1, 1), dt.datetime(2025, 1, 3), 200,
            doc(series={"2024-01-02": bar(c="3.0")}))
    tie = (3, "AAA", dt.date(2025, 1, 2), dt.datetime(2025, 1, 3), 200,
           doc(series={"2024-01-02": bar(c="4.0")}))
    df = spark.createDataFrame(
        [late, early, tie], "payload_id long, requested_symbol string, run_date date, "
        "fetched_at timestamp, http_status int, body string")
    fact = bars.latest_bars(bars.extract_bars(documents.parse_documents(df))).collect()
    assert [(r["close"], r["payload_id"]) for r in fact] == [(4.0, 3)]


def test_parse_runs_from_json_once(spark):
    parsed = documents.parse_documents(frame(spark, [doc()]))
    plan = bars.latest_bars(bars.extract_bars(parsed))._jdf.queryExecution().executedPlan() \
        .toString()
    assert plan.count("from_json") == 1
    assert plan.count("Exchange") == 1
