"""Helpers shared by the corpus operators: intermediate tables and row keys."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import scratch_path

#: Free shuffle files after each write, as nothing reads them again, and hand texts to
#: Python in small batches, so that workers stay small beside the executor's own memory.
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared checkpoint folder and read it back.

    Later steps then survive lost executors without repeating earlier ones.
    """
    return _written(df, scratch_path(df.sparkSession, name))


@contextmanager
def briefly_stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As `stored`, for a table that nothing reads after the block: its files are deleted then."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    try:
        yield _written(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = {key: spark.conf.get(key) for key in _WRITE_SETTINGS}
    try:
        for key, value in _WRITE_SETTINGS.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_key(text: str = "text") -> Column:
    """Tells rows with the same id but different texts apart."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))
