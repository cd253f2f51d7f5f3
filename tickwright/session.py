"""Session construction and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder that
the cluster names in ``spark.checkpoint.dir``; nothing here picks a
machine-local folder on its own.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: AQE for runtime coalescing and skew splits,
# UTC session time, and last-wins map keys so a document repeating a date key
# parses instead of failing the task.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tickwright",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


# Runtime settings a job needs even in a session it did not build. The
# session time zone is left alone: dates are derived from instants in UTC
# explicitly wherever a calendar day matters.
JOB_RUNTIME_CONF = ("spark.sql.mapKeyDedupPolicy",
                    "spark.sql.streaming.stateStore.providerClass")


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for k in JOB_RUNTIME_CONF:
        if spark.conf.get(k, None) != DEFAULT_CONF[k]:
            spark.conf.set(k, DEFAULT_CONF[k])


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any.

    On a single-machine (``local``) master with no folder configured, a new
    temporary folder is made and set; on a cluster nothing is guessed.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not d and sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not d and sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="tickwright-")
        spark.conf.set("spark.checkpoint.dir", d)
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    return None


def work_root(spark: SparkSession) -> str:
    """Folder for stored tables and stream state: the configured checkpoint folder."""
    apply_job_conf(spark)
    d = checkpoint_root(spark)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that store tables need a "
                           "shared folder")
    return d


_made: list[str] = []


def _remove_tables(spark: SparkSession) -> None:
    """Remove the intermediate tables of this process when it ends."""
    with contextlib.suppress(Exception):  # the JVM may be gone already
        jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
        for path in _made:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a DataFrame that later steps read several times.

    With a shared checkpoint folder the rows are written there as a Parquet
    table under a fresh name and read back: one job, and later reads get
    column pruning and row-group skipping, which a serialized-row checkpoint
    does not give. Without a folder the rows are persisted to memory and
    disk; lost blocks are recomputed from lineage.
    """
    root = checkpoint_root(df.sparkSession)
    if root:
        path = f"{root}/tables/{uuid.uuid4().hex}"
        if not _made:
            atexit.register(_remove_tables, df.sparkSession)
        _made.append(path)
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
