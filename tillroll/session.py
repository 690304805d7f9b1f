"""Session settings the jobs rely on, and where they keep shared files.

Jobs never pick a machine-local folder.  Intermediate files (checkpoints,
staged deliveries) live under the session's ``spark.checkpoint.dir``, the
shared folder a cluster names for this; only when it is unset, as in local
tests, is one derived from the warehouse location.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings recommended for the jobs at scale: adaptive execution coalesces
# small shuffle partitions, splits skewed join partitions (one customer may
# hold a large share of all lines) and turns joins into broadcasts only when
# the measured size of a side is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


# Settings for the streaming jobs: keyed state (seen rows, running totals)
# grows with the number of keys, so it lives in RocksDB rather than on the heap.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession, *, streaming: bool = False) -> None:
    """Apply :data:`RECOMMENDED_CONF` (and :data:`STREAMING_CONF`) to a running session.

    The state store provider must be set before a streaming query first
    starts from its checkpoint; it cannot change for an existing checkpoint.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if streaming:
        for key, value in STREAMING_CONF.items():
            spark.conf.set(key, value)


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 128 << 20) -> int:
    """A starting shuffle partition count for ``input_bytes`` of input.

    Adaptive execution coalesces small partitions after each shuffle, so it
    is safe to start high: one partition per ``partition_bytes`` of input
    keeps every task's share of a shuffle within executor memory.
    """
    return max(1, -(-input_bytes // partition_bytes))


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set from the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    local_folder = target.startswith(("file:", "/"))
    if not configured and local_folder and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint location."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps start from the files, so nothing before them runs again and
    a lost executor costs only its own tasks.
    """
    folder = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(df: DataFrame, purpose: str) -> DataFrame:
    """Every row of ``df`` as ``row``, with a ``row_id`` of its own.

    The numbers are stored with the rows, so they stay the same wherever the
    result is read.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    return stored(df.select(row, F.monotonically_increasing_id().alias("row_id")), purpose)


def ship_with_tasks(module_name: str) -> None:
    """Serialize a module's functions by value when they run inside Python tasks.

    Executors then need no copy of this package on their path: the
    functions a ``mapInPandas`` or ``applyInPandas`` step calls travel with
    the task.
    """
    from pyspark import cloudpickle

    module = sys.modules.get(module_name)
    if module is not None:
        cloudpickle.register_pickle_by_value(module)
