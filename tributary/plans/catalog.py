"""Jobs over catalog column snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import catalog
from tributary.sources.tables import read_table

# Namespace of the catalogued Postgres database.
CATALOG_NAMESPACE = "postgres://pg-orders.db.corp.example:5432"


def collect_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered field lists per catalogued table."""
    return catalog.collect_schemas(read_table(spark, folder, "catalog_columns"))


def build_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset records with data-source and schema facets per table."""
    return catalog.build_datasets(read_table(spark, folder, "catalog_columns"), CATALOG_NAMESPACE)
