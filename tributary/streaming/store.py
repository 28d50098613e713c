"""Batch-keyed folders: each micro-batch writes its own partition.

A batch that is replayed after a failure overwrites its own folder, so
retries never duplicate rows, and results are folds over all batches.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
WEEK_MS = 7 * 24 * 3600 * 1000


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Write (or rewrite) one batch's rows of ``table``."""
    df.write.mode("overwrite").parquet(batch_path(root, table, batch_id))


def write_tables(tables: dict[str, DataFrame], root: str, batch_id: int) -> None:
    """Write one batch's rows of several tables at the same time, as each alone is too small to fill a cluster.

    All have ended when this returns or raises.
    """
    spark = next(iter(tables.values())).sparkSession
    with ThreadPoolExecutor(len(tables)) as pool:
        writes = [pool.submit(inheritable_thread_target(spark)(write_batch), df, root, table, batch_id) for table, df in tables.items()]
    for write in writes:
        write.result()


def read_batches(spark: SparkSession, root: str, table: str, schema: str,
                 before: int | None = None) -> DataFrame:
    """All batches of ``table`` (those before ``before`` when given)."""
    try:
        df = spark.read.schema(f"{schema}, batch bigint").parquet(f"{root.rstrip('/')}/{table}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch bigint")
    if before is not None:
        df = df.where(F.col("batch") < F.lit(before))
    return df


def start_query(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a query whose state expires by the clock; with ``available_now`` it ends once all data is read."""
    if not available_now:
        return writer.start()
    # with such timeouts, batches without data would follow each other for ever
    before = spark.conf.get(_EMPTY_BATCHES)
    spark.conf.set(_EMPTY_BATCHES, "false")
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(_EMPTY_BATCHES, before)
