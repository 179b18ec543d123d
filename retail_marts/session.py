"""Spark session settings and shared storage locations.

The jobs are declarative DataFrame plans; the settings below are the ones they
rely on at any scale: adaptive execution (runtime broadcast of small join sides,
splitting of skewed join partitions, coalescing of small shuffle partitions),
a UTC session clock (results use zone-less timestamps, so the zone only matters
for ``current_date``) and an explicit checkpoint folder for lineage cuts.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job expects. Cluster deployments add their own resource sizing
# (executors, memory, spark.sql.shuffle.partitions sized so that one shuffle
# partition stays around 128-256 MB at the target volume).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key's join partition even where that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
    # Streaming state (join buffers, per-order state, running counts) in RocksDB on local
    # disk, checkpointed with each batch, instead of in the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Delete checkpoint files once nothing refers to the checkpointed data any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "retail_marts",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, the shared place for lineage cuts.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). Only a local-mode session without one gets a fresh
    private folder; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="retail-marts-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's table warehouse folder, where managed tables live."""
    return spark.conf.get("spark.sql.warehouse.dir")


def source_key(location: str) -> str:
    """A short stable name for a source folder, used to keep outputs of different inputs apart."""
    normalized = os.path.abspath(location) if "://" not in location else location
    return hashlib.sha1(normalized.encode("utf-8")).hexdigest()[:12]


def default_output_root(spark: SparkSession, location: str, purpose: str) -> str:
    """Folder under the warehouse for outputs a job derives from ``location``."""
    base = warehouse_dir(spark).rstrip("/")
    return f"{base}/retail_marts/{source_key(location)}/{purpose}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
