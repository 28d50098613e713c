"""Session settings the operators rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results: UTC for all date and time
# arithmetic, and last-wins handling of JSON objects that repeat a key.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators depend on to a running session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, app_name: str = "tributary") -> SparkSession:
    """A local session with the settings used in tests and benchmarks."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must name shared storage, and its absence is an error.
    Local runs and tests without it get a fresh folder under /tmp.
    """
    context = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is not None and not context.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = f"/tmp/tributary-checkpoints-{uuid.uuid4().hex}"
        spark.conf.set("spark.checkpoint.dir", root)
    if context is None:
        return root
    context.setCheckpointDir(root)
    return context.getCheckpointDir() or root


def _context(spark: SparkSession):
    """The SparkContext, or None on a session without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def spread_partitions(df: DataFrame) -> DataFrame:
    """Spread ``df`` over every core when it has fewer partitions than cores.

    Inputs that already have enough partitions are returned as they are;
    on sessions without access to partition counts nothing is changed.
    """
    context = _context(df.sparkSession)
    if context is None:
        return df
    try:
        parts = df.rdd.getNumPartitions()
    except Exception:
        return df
    cores = context.defaultParallelism
    return df.repartition(cores) if parts < cores else df


# Partitions that a shuffle starts with, and the shuffled bytes up to which Spark merges them again.
SMALL_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


@contextmanager
def small_partitions(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside shuffle into more partitions the more data there is, not into a fixed number.

    So the memory of one task stays bounded when wide rows are sorted.  This
    needs adaptive execution, and holds for jobs that run inside, not for
    frames that are only defined there.
    """
    before = {key: spark.conf.get(key, None) for key in SMALL_PARTITIONS}
    for key, value in SMALL_PARTITIONS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
