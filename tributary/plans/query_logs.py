"""Jobs over warehouse query logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import query_lineage, sqltables
from tributary.sources.tables import read_table


def query_log_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables each logged statement reads and writes."""
    return sqltables.query_log_tables(read_table(spark, folder, "query_log", spread=True))


def query_log_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogued lineage of logged queries."""
    return query_lineage.query_log_lineage(read_table(spark, folder, "query_log", spread=True),
                                           read_table(spark, folder, "catalog_columns"),
                                           read_table(spark, folder, "connections"))
