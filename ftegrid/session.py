"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time; timestamps are zone-less.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Checkpoints of the ordered scans are removed by Spark once no plan refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Folders written by ``stored`` in this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str | None = None, app_name: str = "ftegrid", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor can
    reach; without it the call fails.  Only a local session, where driver
    and executors are one process, gets a fresh temporary folder instead.
    """
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named is None and context.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="ftegrid-"))
    current = named or context.getCheckpointDir()
    return current.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return path.toString()


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Cuts the lineage: later steps read the files, also after an executor was
    lost, and never compute ``df`` again.  The folder stays until ``discard``
    or the housekeeping of the shared folder, since lazy plans may still read it.
    """
    folder = run_dir(df.sparkSession, label)
    df.write.parquet(f"{folder}/rows")
    table = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    _folders[table] = folder
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once no plan reads it any more."""
    spark = table.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
