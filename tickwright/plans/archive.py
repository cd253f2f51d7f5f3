"""Part landed documents that still supply bars from those that later ones replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.documents import first_landings


def archive_superseded(docs: DataFrame, fact: DataFrame, out: str) -> DataFrame:
    """Store each document once, under ``superseded=false`` or ``superseded=true`` of ``out``.

    ``fact`` is the fact table over all of ``docs``, with ``payload_id``; a document
    that gives none of its bars is superseded, rejected ones included. The landed
    documents are only read, and one commit stores both folders, so a stopped run is
    simply repeated. Returns the counts and archived bytes of each run date.
    """
    supplying = fact.select("payload_id").distinct().withColumn("supplies", F.lit(True))
    parted = (first_landings(docs).join(supplying, "payload_id", "left")
              .select(*docs.columns, F.col("supplies").isNull().alias("superseded")))
    (parted.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("superseded").parquet(out))
    stored = docs.sparkSession.read.schema(parted.schema).parquet(out)
    old = F.col("superseded")
    return stored.groupBy("run_date").agg(
        F.count_if(~old).alias("kept"), F.count_if(old).alias("archived"),
        F.sum(F.when(old, F.coalesce(F.octet_length("body"), F.lit(0))).otherwise(0)).alias("archived_bytes"))
