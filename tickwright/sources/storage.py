"""Stored tables: full replacement and partition-wise replacement in Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _clustered(df: DataFrame, partition_by: list[str] | None,
               sort_by: list[str] | None) -> DataFrame:
    # Rebalancing on the partition columns gives each folder few files while
    # adaptive execution splits a folder too large for one task; sorting
    # inside each file keeps row-group statistics narrow for later filters.
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    return df


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  sort_by: list[str] | None = None, clustered: bool = False) -> None:
    """Replace the table at ``path`` in full with the rows of ``df``; see ``replace_partitions``."""
    w = _clustered(df, None if clustered else partition_by, sort_by).write.mode("overwrite").option(
        "partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str],
                       sort_by: list[str] | None = None, clustered: bool = False) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    ``clustered`` says that few tasks hold each partition already, which saves a shuffle.
    """
    (_clustered(df, None if clustered else partition_by, sort_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to the table at ``path``, which is made if it doesn't exist."""
    df.write.mode("append").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed table (a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return p.getFileSystem(conf).exists(p)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made earlier in the same run."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table; with its ``schema``, one without rows or files is empty."""
    if schema is None:
        return spark.read.parquet(path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
