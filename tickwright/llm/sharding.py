"""Shards of near equal size on a consistent-hash ring with bounded loads.

Every shard holds several points of a ring. Equal texts lie at one place of the
ring and go to the next shard clockwise that has room for them; no shard takes
more than the mean load plus ``SLACK``. A changed number of shards or new
documents thus move little, while balance is guaranteed.

Small groups of equal texts travel together in cells of the ring, so that loads
are settled over a bounded number of cells however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwright.llm.quality_rules import bound
from tickwright.llm.running import running_sum, stored_order
from tickwright.session import materialize
from tickwright.sources.tables import read_table

POINTS = 64
CELLS = 1 << 13
SLACK = 0.001
ROW_BYTES = 16

_RING = 1 << 62


def _place(*columns):
    """A place on the ring of ``_RING`` places."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 2)


def _clockwise(place, shards):
    """All shards in the order in which the ring meets them from ``place`` on."""
    distance = lambda s: F.array_min(F.transform(
        F.sequence(F.lit(1), F.lit(POINTS)),
        lambda p: F.pmod(_place(s, p) - place, F.lit(_RING))))
    return F.transform(F.array_sort(F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(distance(s).alias("d"), s.alias("s")))), lambda x: x["s"])


def _settle(items: DataFrame, shards: int, most: int) -> DataFrame:
    """Give each item (``item``, ``load``) a shard, the largest items first."""
    ordered = items.select("item", "load", _clockwise(_place("item"), shards).alias("route"))
    one = ordered.agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("load")).alias("load"), "item", "route"))).alias("items"))

    def place(state, x):
        room = F.filter(x["route"], lambda s: F.get(state["loads"], s) - x["load"] <= most)
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return bound(F.coalesce(F.get(room, F.lit(0)), least), lambda s: F.struct(
            F.transform(state["loads"], lambda l, i: F.when(i == s, l - x["load"]).otherwise(l))
            .alias("loads"),
            F.concat(state["shards"], F.array(s)).alias("shards")))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
                     F.array().cast("array<int>").alias("shards"))
    taken = one.select("items", F.aggregate("items", start, place, lambda x: x["shards"]).alias("s"))
    return taken.select(F.explode(F.arrays_zip("items.item", "s")).alias("x")).select(
        F.col("x.item").alias("item"), F.col("x.s").alias("shard"))


RESULTS = ("size", "text_crc32", "shard", "slot")


def ring_shards(docs: DataFrame, shards: int = 40, keep: tuple[str, ...] = (),
                in_order: bool = False) -> DataFrame:
    """Place every row in one of ``shards`` shards of near equal bytes.

    Returns ``doc_id``, the columns in ``keep``, ``size`` (UTF-8 bytes of the
    text plus 16), ``text_crc32``, ``shard`` and ``slot``, which numbers the rows
    of a shard from 0 without gaps, ``in_order`` of the stored table or else by a
    hash. A kept column named like a result gets ``_before`` added. Equal texts share a shard, unless they are
    more than one shard can hold; then they are dealt out by ``doc_id``. A null
    text has no bytes. Repeated rows stay, each with a slot of its own.
    """
    if in_order:
        placed = stored_order(docs, "order")
    else:
        placed = docs.select(F.struct("*").alias("row"), F.xxhash64(
            "doc_id", F.xxhash64(F.coalesce("text", F.lit("")))).alias("order"))
    text = F.coalesce("row.text", F.lit(""))
    kept = [F.struct(*[F.col("row")[c].alias(c + "_before" * (c in RESULTS)) for c in keep]).alias("kept")] if keep else []
    sized = placed.select(
        "row.doc_id", *kept, "order", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content"))
    if not keep:
        sized = materialize(sized)
    texts = materialize(sized.groupBy("content").agg(F.sum("size").alias("load"),
                                                     F.count("*").alias("n")))
    total, rows = texts.agg(F.sum("load"), F.sum("n")).first()
    total, rows = total or 0, rows or 0
    mean = max(1, total // shards)
    # A group larger than the mean cell is an item of its own: CELLS at most.
    pieces = F.when(F.col("load") > mean, F.ceil(8 * F.col("load") / mean)).otherwise(1)
    large = materialize(texts.where(F.col("load") > total // CELLS).select(
        "content", pieces.cast("int").alias("pieces")))
    item = F.when(F.col("pieces").isNull(), F.pmod("content", F.lit(CELLS)).cast("string")).otherwise(
        F.concat_ws("/", F.lit("text"), "content", F.pmod(F.xxhash64("doc_id"), "pieces")))
    items = (sized.select("doc_id", "size", "content").join(large, "content", "left")
             .groupBy(item.alias("item")).agg(F.sum("size").alias("load")))
    settled = materialize(_settle(items, shards, int(mean * (1 + SLACK)) + 1))
    placed = (sized.join(large, "content", "left").withColumn("item", item).join(settled, "item")
              .drop("item", "pieces", "content"))
    return running_sum(placed, "shard", "order", F.lit(1).cast("long"), "slot", rows).select(
        "doc_id", *(["kept.*"] if keep else []), *RESULTS)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document over 40 shards of near equal bytes."""
    return ring_shards(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
