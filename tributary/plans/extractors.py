"""Job routing orchestrator tasks and query-log records to extractors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import extractors
from tributary.sources.tables import read_table


def apply_extractors(spark: SparkSession, folder: str,
                     user_extractors: dict[str, extractors.Extractor] | None = None) -> DataFrame:
    """Task metadata of every task and logged query; ``user_extractors``
    replace built-in extractors of the same kind."""
    records = extractors.route_tasks(read_table(spark, folder, "airflow_tasks"))
    records["query_log"] = read_table(spark, folder, "query_log")
    return extractors.apply_extractors(records, user_extractors)
