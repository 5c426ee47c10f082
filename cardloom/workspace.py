"""Session settings and the shared folder where a pipeline run writes its tables.

A run never overwrites a table it read: each run writes into a fresh directory
under the workspace root, so a failed run leaves earlier tables intact and a
re-run simply writes another directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the card pipeline relies on.  A repeated key inside a JSON object must
# not make the whole document unreadable; the last occurrence wins.
SESSION_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffled rows take many times their compressed size in memory, so a task gets few of them,
    # also of a popular card.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    # Stored columns take many times their size on disk in memory.  Without this, tables with a
    # row for each card look small enough to be gathered and broadcast.
    "spark.sql.sources.fileCompressionFactor": "30",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the pipeline needs (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


#: Texts that a Python process is sent at once; Spark's default of 10,000 takes much more memory.
BATCH_TEXTS = 500


def send_small_batches(spark: SparkSession) -> None:
    """Bound the texts sent at once, unless the session has a setting of its own."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, BATCH_TEXTS)


def root_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a shared file system such as
    HDFS or an object store).  Only a local-mode session without the setting gets
    a folder of its own, so that tests and single-machine runs work.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder"
            )
        path = tempfile.mkdtemp(prefix="cardloom-")
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh directory for one run of a named job."""
    return f"{root_dir(spark)}/cardloom/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the table read back.

    Reading back cuts the lineage, so later steps start from stored data rather
    than recomputing the whole plan (and survive lost executors).
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for APIs that want a plain local path."""
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system (works on any store)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = [
    "SESSION_SETTINGS",
    "configure",
    "send_small_batches",
    "root_dir",
    "new_run_dir",
    "write_table",
    "local_path",
    "exists",
]
