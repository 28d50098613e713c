"""Jobs over orchestrator task tables and event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import airflow_sql, export, orchestrator
from tributary.session import scratch_path
from tributary.sources.tables import read_table


def task_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Extractor choice and source facets per task instance."""
    return orchestrator.task_metadata(read_table(spark, folder, "airflow_tasks"))


def nominal_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Nominal schedule window per DAG run."""
    return orchestrator.nominal_windows(read_table(spark, folder, "airflow_tasks"))


def task_events(spark: SparkSession, folder: str, events: str | None = None) -> DataFrame:
    """Run events of task instances; complete with their facets, they go to the events table at `events` (by default a new one)."""
    tasks = read_table(spark, folder, "airflow_tasks")
    complete = airflow_sql.build_task_events(tasks, read_table(spark, folder, "connections"), read_table(spark, folder, "catalog_columns"), all_tasks=True)
    export.add_to_events_table(complete, events or scratch_path(spark, "events"), "tasks")
    return orchestrator.task_events(tasks)


def orchestrator_run_events(spark: SparkSession, folder: str) -> DataFrame:
    """Pipeline run events from the orchestrator event log."""
    return orchestrator.orchestrator_run_events(read_table(spark, folder, "dagster_log"))


def step_events(spark: SparkSession, folder: str) -> DataFrame:
    """Step run events nested under their pipeline runs."""
    return orchestrator.step_events(read_table(spark, folder, "dagster_log"))


def dagster_log_to_events(spark: SparkSession, folder: str, events: str | None = None) -> DataFrame:
    """Pipeline and step events of the whole orchestrator log; complete, they go to the events table at `events` (by default a new one)."""
    log = read_table(spark, folder, "dagster_log")
    export.add_to_events_table(orchestrator.build_log_events(log), events or scratch_path(spark, "events"), "pipelines")
    return orchestrator.pipeline_and_step_events(log).drop("step_run_id")


def airflow_sql_tasks_to_events(spark: SparkSession, folder: str) -> DataFrame:
    """SQL task events with the tables they read and write."""
    ev = airflow_sql.sql_task_events(read_table(spark, folder, "airflow_tasks"),
                                     read_table(spark, folder, "connections"),
                                     read_table(spark, folder, "catalog_columns"))
    from pyspark.sql import functions as F

    return ev.select(
        "dag_id", "task_id", "dag_run_id", "run_id", "event_type", "event_ts", "job_namespace", "job_name",
        F.transform(F.coalesce("ins", F.array()), lambda d: F.concat_ws("/", d["namespace"], d["name"])).alias("inputs"),
        F.transform(F.coalesce("outs", F.array()), lambda d: F.concat_ws("/", d["namespace"], d["name"])).alias("outputs"),
        F.size(F.filter(F.coalesce("outs", F.array()), lambda d: d["fields"].isNotNull())).alias("n_output_schemas"),
    )


def build_events(spark: SparkSession, folder: str) -> DataFrame:
    """Complete JSON run events of SQL tasks."""
    return airflow_sql.build_task_events(read_table(spark, folder, "airflow_tasks"),
                                         read_table(spark, folder, "connections"),
                                         read_table(spark, folder, "catalog_columns"))
