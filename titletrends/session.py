"""Session settings and shared working folders.

Jobs that cut lineage or keep a store need a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``; a local
fallback is created only when the setting is absent (single-machine runs).
"""

from __future__ import annotations

import gc
import os
import tempfile
import time
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC dates, adaptive execution with skew-join
# splitting, and dynamic partition overwrite for week-partitioned tables.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Starting points for a large cluster (the job settings above still apply):
# adaptive execution picks the real partition count from these targets, and a
# skewed partition is split once it is several times the median.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "titletrends",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session for command-line and test use, with the job settings applied.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir``; on a cluster it should be
    shared storage, and it can only be set before the session starts.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder, creating a local one only in local mode.

    Also makes it the SparkContext checkpoint folder, so ``df.checkpoint()``
    writes reliable checkpoints there.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if sc.getCheckpointDir() is not None:
        # Checkpoints go to <folder>/<uuid>; share the folder above them.
        return os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="titletrends-")
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared working folder."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet under the shared folder and reading it back.

    The plan runs once (an eager RDD checkpoint would run it twice unless
    cached), the copy survives lost executors, and the read-back is columnar
    with file-sized partitions.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    _written[out] = path
    return out


#: Folders that ``materialize`` has made in this run, by the table it returned.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Remove the files behind tables that ``materialize`` returned, once nothing reads them any more."""
    for table in tables:
        path = _written.pop(table)
        hadoop_path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now.

    It does so once the driver has collected their plans as garbage, which on a large heap
    can take longer than a whole run. Worth its seconds after a step that shuffles much.
    """
    gc.collect()
    time.sleep(1)  # Spark still announces the last job to its listeners, with its plan
    spark.sparkContext._jvm.System.gc()
