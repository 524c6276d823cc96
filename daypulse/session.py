"""Session settings and the shared work folder.

Jobs that write tables or keep streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC days, runtime re-planning with skew
# handling, a RocksDB state store for large streaming state, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "daypulse") -> SparkSession:
    """A ``local[cores]`` session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    A local session without one gets a fresh private folder, which is then
    set on the session; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="daypulse-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def work_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "daypulse", job, uuid.uuid4().hex)


def stable(df):
    """Materialise ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Cuts the lineage, so later jobs read the saved rows instead of
    recomputing them (a lost executor cannot change what two writes see).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
