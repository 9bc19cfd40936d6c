"""Session settings and the shared scratch folder.

Jobs that stage intermediate tables (write-then-read checks, job chains,
streaming checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder is shared storage, so the
staged files survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment of these jobs is expected to run with.  Adaptive query
# execution re-plans joins at run time (broadcast when a side turns out small,
# splitting skewed partitions) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def sizing_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * 1024**2) -> dict:
    """Shuffle and scan sizing for a job that reads ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions are set so that each holds about ``target_partition_bytes``
    of input (at least three waves of tasks), and adaptive execution coalesces
    the ones that turn out small; scan splits match the same target.  For 100 TB
    on 8,000 cores this gives about 400,000 shuffle partitions of 256 MB.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(16 * 1024**2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def local_session(app_name: str = "jobloom", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for staged tables: the session's ``spark.checkpoint.dir``.

    When neither the setting nor a context checkpoint folder exists and Spark
    runs in local mode, a fresh folder becomes the context's checkpoint folder,
    so later calls and ``DataFrame.checkpoint()`` agree.  On a cluster without the setting this
    raises, because a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="jobloom-scratch-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
