"""Plan shapes that matter at scale."""

from tickwright import queries as Q
from tickwright.operators import documents
from tickwright.plans.context import QuoteBook


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_table_combines_before_the_shuffle(spark, data_dir):
    p = plan(QuoteBook(spark, f"{data_dir}/sf0.001", reuse=False).fact)
    assert "partial_max" in p
    assert p.index("partial_max") > p.index("Exchange hashpartitioning")


def test_extraction_is_narrow(spark, data_dir):
    p = plan(QuoteBook(spark, f"{data_dir}/sf0.001").bars)
    assert "Exchange hashpartitioning" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_documents_landed_once_are_not_shuffled(spark, data_dir):
    for job in (Q.explode_daily_series, Q.cast_bar_values, Q.round_prices_half_even):
        assert "Exchange hashpartitioning" not in plan(job(spark, f"{data_dir}/sf0.001")), job.__name__


def test_many_repeated_landings_are_dropped_too(spark, data_dir, monkeypatch):
    docs = QuoteBook(spark, f"{data_dir}/odd").docs
    ids = lambda df: sorted(r[0] for r in df.select("payload_id").collect())
    few = ids(documents.first_landings(docs))
    monkeypatch.setattr(documents, "MOST_REPEATED", 0)
    assert few == ids(documents.first_landings(docs)) == sorted(set(ids(docs))) != ids(docs)


def test_scans_read_only_needed_columns(spark, data_dir):
    p = plan(Q.fetch_failure_summary(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<symbol:string,run_date:date,attempt_no:int,error:string," \
           "payload_id:bigint>" in p
    p = plan(Q.late_landings(spark, f"{data_dir}/sf0.001"))
    assert "body" not in p
