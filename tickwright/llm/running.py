"""Running sums over groups of any size."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwright.session import materialize

ROWS_PER_LOT = 50_000


def stored_order(rows: DataFrame, name: str) -> DataFrame:
    """Pack each row into ``row`` and add ``name``: its place in the stored table, from -2^63 to 2^63.

    Places are evenly spread and follow the order in which a sorted table was
    written. ``rows`` is read from Parquet; anything else is written first.
    """
    try:
        placed = rows.select(F.struct("*").alias("row"), "_metadata.file_name", "_metadata.row_index")
    except AnalysisException:
        return stored_order(materialize(rows), name)
    # One row for each file of the table.
    files = placed.groupBy("file_name").agg(F.count("*").alias("n"))
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(F.col("file_name").alias("of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                          F.sum("n").over(Window.partitionBy()).alias("all"))
    share = (F.col("start") + F.col("row_index")) / F.col("all")
    return placed.join(F.broadcast(starts), F.col("file_name") == F.col("of")).select(
        "row", ((share - 0.5) * float(1 << 63) * 2).cast("long").alias(name))


def running_sum(rows: DataFrame, group: str, order: str, value: Column, name: str,
                total_rows: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    ``order`` names a column of evenly spread 64-bit hashes, by which rows are
    ordered. Each group is cut into lots by ranges of that hash; sums per lot
    give every lot its start, so no task holds a whole group. ``group`` must
    not be null. Rows of equal hash follow in order of their value.
    """
    lots = max(1, -(-total_rows // ROWS_PER_LOT))
    # The upper 31 bits of the hash, scaled to the number of lots.
    lot = F.shiftright(F.shiftrightunsigned(F.col(order), 33) * lots, 31)
    cut = rows.withColumns({"_lot": lot, "_value": value})
    before = Window.partitionBy(group).orderBy("_lot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(group, "_lot").agg(F.sum("_value").alias("_sum"))
              .select(group, "_lot", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(group, "_lot").orderBy(order, "_value").rowsBetween(
        Window.unboundedPreceding, -1)
    return (cut.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(starts, [group, "_lot"])
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_lot", "_value", "_start", "_within", "_sum"))
