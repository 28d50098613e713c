"""Read dbt artifact directories (manifest, run results, catalog) into the
artifact table: one row per file, keyed by its directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARTIFACT_FILES = ["manifest.json", "run_results.json", "catalog.json"]


def read_artifact_dirs(spark: SparkSession, glob: str, project: str | None = None,
                       target: str | None = None) -> DataFrame:
    """Every artifact file matching ``glob`` (e.g. 's3://bucket/*/target/*.json')."""
    df = spark.read.format("text").option("wholetext", "true").load(glob)
    path = F.col("_metadata.file_path")
    name = F.regexp_extract(path, r"([^/]+)$", 1)
    return df.select(
        F.regexp_replace(path, r"/[^/]+$", "").alias("artifact_set"),
        F.lit(project).cast("string").alias("project"), F.lit(target).cast("string").alias("target"),
        name.alias("file_name"), F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    ).where(F.col("file_name").isin(ARTIFACT_FILES))
