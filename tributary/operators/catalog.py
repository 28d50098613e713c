"""Catalog snapshots (information_schema.columns exports) as schemas and
dataset records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_KEY = ["table_catalog", "table_schema", "table_name"]


def latest_columns(columns: DataFrame) -> DataFrame:
    """Distinct column rows of each table's latest snapshot."""
    latest = columns.groupBy(*TABLE_KEY).agg(F.max("snapshot_at").alias("snapshot_at"))
    return columns.join(latest, TABLE_KEY + ["snapshot_at"], "left_semi").distinct()


def collect_schemas(columns: DataFrame) -> DataFrame:
    """Ordered field lists per table, matched on catalog, schema and name.

    The type is udt_name (Postgres style) when present, else data_type.
    """
    rows = latest_columns(columns).select(
        *TABLE_KEY, "ordinal_position", "column_name",
        F.coalesce("udt_name", "data_type").alias("type"))
    return rows.groupBy(*TABLE_KEY).agg(
        F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name", "type"))).alias("cols")
    ).select(*TABLE_KEY, F.transform("cols", lambda c: F.struct(
        c["column_name"].alias("name"), c["type"].alias("type"))).alias("fields"))


def build_datasets(columns: DataFrame, namespace: str) -> DataFrame:
    """Dataset records with data-source and schema facets per catalog table."""
    s = collect_schemas(columns)
    name = F.concat_ws(".", *TABLE_KEY)
    return s.select(
        F.lit(namespace).alias("namespace"), name.alias("name"),
        F.lit(namespace).alias("data_source_name"), F.lit(namespace).alias("data_source_uri"),
        F.transform("fields", lambda f: f["name"]).alias("field_names"),
        F.transform("fields", lambda f: f["type"]).alias("field_types"),
        (F.size("fields") > 0).alias("has_schema"),
    )
