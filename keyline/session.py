"""Session settings the jobs rely on, read from the running session."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, stream sinks of the registered jobs and lineage cuts
    go below it.  Raises if the session does not name one.
    """
    value = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise ValueError(
            f"{CHECKPOINT_DIR_CONF} is not set; name a folder that every executor can reach"
        )
    return value


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder below the checkpoint root for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "keyline", job, uuid.uuid4().hex)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB with changelog checkpointing.

    Needed by the keyed stateful processors; must be set before a query
    starts for the first time on a checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"
    )
