"""Mix sources to target weights along a training curriculum.

Each source has a weight that changes over the course of training. The integral
of that schedule says how many of the source's tokens are due by any moment, so
inverting it gives the moment at which each document is due. Documents sorted by
that moment are the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tickwright.llm.quality_rules import words_of
from tickwright.llm.running import running_sum
from tickwright.session import materialize
from tickwright.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
VOLUME = 1.5
MOST_PASSES = 2
# How far a source's weight tilts: at 0.5 it falls from 1.5 to 0.5 times its mean
# over the training; a negative tilt rises. Sources take these in turn.
TILTS = (0.5, -0.5, 0.0)


def _in_turn(values: tuple, rank: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), (rank % len(values)).cast("int"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of sources (``source``, ``source_size``): one row each.

    Sources in code point order, null last, take ``WEIGHTS`` in turn and share
    ``VOLUME`` times all tokens by weight. No target exceeds ``MOST_PASSES``
    times the source; what is above goes to the others by weight.
    """
    # One row per source: few enough for a single window.
    ranked = sizes.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = ranked.withColumn("weight", _in_turn(WEIGHTS, F.col("rank"))).withColumn(
        "most", MOST_PASSES * F.col("source_size"))
    # Sources reach their cap in the order of cap / weight. Those before this one are full.
    filled = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before, rest = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(
        0, Window.unboundedFollowing)
    level = (VOLUME * F.sum("source_size").over(Window.partitionBy())
             - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(rest)
    levels = weight.withColumn("level", level).withColumn(
        "open", F.col("level") * F.col("weight") < F.col("most"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "rank", "level"))) \
        .over(Window.partitionBy())["level"]
    return levels.withColumn("common", common).select(
        "source", "source_size", "rank",
        F.least(F.col("most").cast("double"), F.coalesce(F.col("common") * F.col("weight"), F.col("most")))
        .alias("target"))


def _due(share: Column, tilt: Column) -> Column:
    """When ``share`` of a source's tokens is due, from 0 to 1.

    The schedule ``1 + tilt * (1 - 2 t)`` integrates to ``t + tilt * (t - t * t)``.
    """
    lead = 1 + tilt
    return 2 * share / (lead + F.sqrt(F.greatest(lead * lead - 4 * tilt * share, F.lit(0.0))))


def _row_hash(docs: DataFrame) -> Column:
    """A hash of all columns of a row, whatever their names."""
    return F.xxhash64(*["`" + c.replace("`", "``") + "`" for c in sorted(docs.columns)]).alias("row_hash")


def plan_mix(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document, and when.

    Returns one row for each input row: ``doc_id``, ``row_hash`` (of all its
    columns), ``size`` (words), ``source_size``, ``target`` (of its source),
    ``copies`` (0 to 2), ``taken`` (words, repeats counted) and ``due`` (a moment
    from 0 to 1 for each copy). A source's documents stand in one line, in order
    of a hash, and the mix walks along it until the target is met, twice at most;
    so taken words differ from the target by less than one document. Documents
    without words are never taken. Null is a source of its own.
    """
    sized = materialize(docs.select(
        "doc_id", "source", _row_hash(docs),
        F.size(words_of(F.coalesce("text", F.lit("")))).cast("long").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sizes = materialize(sources)
    rows = sizes.agg(F.sum("n")).first()[0] or 0
    targets = source_targets(sizes.drop("n")).withColumnRenamed("source", "of_source")
    known = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    lined = running_sum(known, "rank", "row_hash", F.col("size"), "ahead", rows)
    middle = lambda p: p * F.col("source_size") + F.col("ahead") + F.col("size") / 2
    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)), middle),
                      lambda x: (x <= F.col("target")) & (F.col("size") > 0))
    return (lined.withColumn("passes", passes).select(
        "doc_id", "row_hash", "size", "source_size", "target",
        F.size("passes").alias("copies"), (F.size("passes") * F.col("size")).alias("taken"),
        F.transform("passes", lambda x: _due(x / F.col("target"), _in_turn(TILTS, F.col("rank"))))
        .alias("due")))


def training_order(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, as often as it does, sorted by their moment.

    Has the columns of ``docs``, whatever their names. Each copy of a document or of
    a repeated row stands at its own moment. Written as a table, the rows keep this
    order over its files (see ``stored_order``).
    """
    # Two hashes, never null, name a row: the texts are shuffled once for both steps below.
    key = ["row_hash", "id_hash"]
    plan = (plan_mix(docs).where("copies > 0").withColumn("id_hash", F.xxhash64("doc_id"))
            .groupBy(key).agg(F.flatten(F.collect_list("due")).alias("due")))
    once = docs.select(F.struct("*").alias("row"), _row_hash(docs), F.xxhash64("doc_id").alias("id_hash")).dropDuplicates(key)
    return (once.join(plan, key).select("row", F.explode("due").alias("due"))
            .orderBy("due", "row.doc_id").select("row.*"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, in order of their first moment."""
    return plan_mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", F.get("due", F.lit(0)).alias("due")) \
        .orderBy("due", "doc_id")
