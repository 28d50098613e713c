"""One events table for every tool's metadata, and the lineage graph over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import airflow_sql, dbt, export, identity, orchestrator, query_lineage, sparklog, validation_events, warehouse
from tributary.operators.components import checkpointed
from tributary.session import scratch_path
from tributary.sources.lineage import parse_messages
from tributary.sources.tables import read_table


def write_tool_events(spark: SparkSession, folder: str, path: str) -> None:
    """Write the complete run events of every tool, received ones included, to the events table at `path`."""
    def table(name: str) -> DataFrame:
        return read_table(spark, folder, name)

    connections, columns = table("connections"), table("catalog_columns")
    events = {
        "collectors": table("lineage_msgs"),
        "spark": sparklog.spark_log_events(sparklog.parse_log(table("spark_log_lines"))),
        "dbt": dbt.dbt_artifact_events(table("dbt_files"), connections),
        "tasks": airflow_sql.build_task_events(table("airflow_tasks"), connections, columns, all_tasks=True),
        "pipelines": orchestrator.build_log_events(table("dagster_log")),
        "warehouse": warehouse.warehouse_job_events(table("bq_jobs"), table("bq_tables")),
        "queries": query_lineage.query_log_events(table("query_log"), columns, connections),
        "validations": validation_events.validation_events(table("ge_results")),
    }
    for tool, rows in events.items():
        export.add_to_events_table(rows, path, tool)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    """The events of all tools, parsed once and stored."""
    fields = ["eventType", "eventTime", "run.runId", "job.namespace", "job.name", "inputs.namespace", "inputs.name", "inputs.facets",
              "outputs.namespace", "outputs.name", "outputs.facets"]
    path = scratch_path(spark, "events")
    write_tool_events(spark, folder, path)
    return checkpointed(parse_messages(export.events_table(spark, path), fields=fields).drop("payload"))


def dataset_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Names that tools give to one dataset, and the evidence for it."""
    return identity.dataset_identities(*identity.named_datasets(_events(spark, folder)))


def unified_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage between datasets over the runs of all tools."""
    events = _events(spark, folder)
    return identity.unified_edges(events, identity.dataset_identities(*identity.named_datasets(events)))
