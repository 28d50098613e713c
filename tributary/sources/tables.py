"""Load the metadata tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.session import configure, spread_partitions


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    With ``spread``, a table read in fewer partitions than the cluster has
    cores is spread over all of them; tables that already have enough
    partitions are read as they are.  Spreading pays only for row-by-row
    work such as JSON parsing; columnar scans are faster left alone.
    """
    configure(spark)
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if spread:
        df = spread_partitions(df)
    return df
