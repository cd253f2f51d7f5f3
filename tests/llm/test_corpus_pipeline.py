from functools import reduce
from operator import or_

import pytest
from pyspark.sql import functions as F


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_keeps_the_columns(spark, data_dir, folder):
    from corpus_pipeline import STAGES
    from tickwright.session import materialize
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in STAGES:
        before = docs.count()
        docs = materialize(stage(spark, docs, f"{data_dir}/{folder}"))
        assert docs.count() > 0
        if name not in ("mixing", "sharding"):
            assert docs.count() <= before
        if name != "sharding":
            assert docs.columns == columns
    assert {"shard", "slot"} <= set(docs.columns)


def test_empty_documents(spark, data_dir):
    from corpus_pipeline import STAGES
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("false")
    for _, stage in STAGES:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.count() == 0


def test_extra_columns_of_any_name_survive(spark, data_dir):
    from corpus_pipeline import STAGES
    from tickwright.session import materialize
    names = ["_id", "_text", "_content", "row", "row_hash", "id_hash", "due", "_due", "kept", "content", "pieces", "order",
             "item", "size", "shard", "a.b", "text_key", "file_name"]
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    docs = materialize(docs.select("*", *[F.concat(F.lit(f"{n}:"), "doc_id").alias(n) for n in names]))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, f"{data_dir}/sf0.001"))
        stored = [n + "_before" * (name == "sharding" and n in ("size", "shard")) for n in names]
        wrong = [F.col(f"`{s}`") != F.concat(F.lit(f"{n}:"), "doc_id") for n, s in zip(names, stored)]
        assert docs.count() > 0 and docs.where(reduce(or_, wrong)).count() == 0, name


def test_slots_follow_the_training_order(spark, data_dir):
    from corpus_pipeline import deal_shards, mix_sources
    from tickwright.llm.mixing import plan_mix
    from tickwright.session import materialize
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").dropDuplicates(["text"])
    due = {r.doc_id: sorted(r.due) for r in plan_mix(docs).collect()}
    placed = deal_shards(spark, materialize(mix_sources(spark, docs, data_dir)), data_dir).collect()
    assert len(placed) == sum(map(len, due.values()))
    slots = {}
    for r in placed:
        slots.setdefault((r.shard, r.doc_id), []).append(r.slot)
    moments = {}
    for (shard, doc_id), taken in slots.items():
        for slot, moment in zip(sorted(taken), due[doc_id]):
            moments.setdefault(shard, {})[slot] = moment
    for line in moments.values():
        assert sorted(line) == list(range(len(line)))
        assert [line[i] for i in range(len(line))] == sorted(line.values())
