"""Helpers for the Spark session, shared cluster storage and durable intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Checkpoints use this serializer. Kryo takes about a third less CPU than Java serialization.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpointed: WeakSet[DataFrame] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All operators also work with a session built elsewhere."""
    builder = SparkSession.builder.appName("tablewise").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A temporary folder stands in only for a local session that names none. A cluster without one is an error.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tablewise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def unique_name(label: str) -> str:
    """Return a name prefixed with ``label`` that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory, for jobs without an explicit output path."""
    return f"{get_shared_dir(spark)}/{unique_name(label)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once in the shared directory, so that it can be reused and survives executor loss."""
    if df not in _checkpointed:
        get_shared_dir(df.sparkSession)
        df = df.checkpoint()
        _checkpointed.add(df)
    return df


def observed_checkpoint(
    df: DataFrame, **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and return it with the numeric aggregates in ``figures``, observed without an extra job."""
    observation_name = unique_name("figures")
    observed_df = df.observe(
        observation_name, *[metric.alias(name) for name, metric in figures.items()]
    )
    checkpointed_df = checkpoint(observed_df)
    # Read the metrics directly: an Observation blocks on a listener event, which a busy cluster may drop.
    metrics = (
        observed_df._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    return checkpointed_df, {
        name: metrics.get(index) for index, name in enumerate(figures)
    }


def is_checkpoint(df: DataFrame) -> bool:
    """Return whether ``df`` was produced by ``checkpoint``, meaning its rows can no longer change."""
    return df in _checkpointed


@contextmanager
def interim_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame as Parquet to a shared scratch directory and reads it back.

    Unlike a checkpoint, the result is compressed and columnar, and has an actual size rather than Spark's estimate,
    which is squared by every self-join. The scratch directory is deleted on exit.
    """
    scratch_dir = scratch_path(spark, label)

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{unique_name('table')}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def target_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates all cores, for work that streams rows and does not need small partitions."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true":
        return shuffle_partitions(spark)
    return min(shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so that their jobs share the cluster, and return their results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
