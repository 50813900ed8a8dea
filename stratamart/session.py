"""Spark session configuration and shared scratch storage for intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Let adaptive query execution (AQE) use runtime statistics to choose broadcast or shuffled hash
# joins and to split skewed partitions.
JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Without runtime statistics, Spark estimates table size from compressed files. The in-memory hash
# table is dozens of times larger, so keep the static broadcast threshold low.
ESTIMATED_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
BROADCAST_SETTINGS = {ESTIMATED_BROADCAST_SETTING: "256k"}

# These are also compressed sizes. With Spark's defaults, a task sorts or groups ten million rows.
TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SOURCE_BYTES_PER_PARTITION = 4 << 20
MAX_INITIAL_PARTITIONS = 20_000
_AUTO_PARTITIONS_SETTING = "spark.stratamart.widenedPartitions"

# Disable the relation cache. Otherwise, a session misses other sessions' writes to a table it has
# already read until it runs REFRESH TABLE. This can only be set at application startup.
CATALOG_SETTINGS = {"spark.sql.filesourceTableRelationCacheSize": "0"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    settings = CATALOG_SETTINGS | dict(settings or {})
    builder = SparkSession.builder.appName("stratamart").config(map=settings)
    if master:
        builder = builder.master(master)
    return apply_join_settings(builder.getOrCreate())


def apply_join_settings(spark: SparkSession) -> SparkSession:
    """Apply skew join, broadcast and task size defaults without overriding existing settings."""
    for name, value in (JOIN_SETTINGS | BROADCAST_SETTINGS | TASK_SETTINGS).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def scale_shuffle_partitions(spark: SparkSession, source_bytes: int) -> None:
    """Scale the initial shuffle partition count to the source size; AQE coalesces small partitions.

    Never lowers the count or overrides an initial partition count set by the user.
    """
    target = min(MAX_INITIAL_PARTITIONS, source_bytes // SOURCE_BYTES_PER_PARTITION)
    configured = spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
    if target > get_shuffle_partitions(spark) and configured in (
        None,
        spark.conf.get(_AUTO_PARTITIONS_SETTING, None),
    ):
        spark.conf.set(_AUTO_PARTITIONS_SETTING, target)
        spark.conf.set(INITIAL_PARTITIONS_SETTING, target)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial shuffle partition count."""
    configured = spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
    return int(configured or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently to use idle cores, and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in storage shared by all executors."""
    return f"{_get_shared_folder(spark).rstrip('/')}/stratamart/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    folder = new_scratch_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stratamart-"))
    return sc.getCheckpointDir()
