"""Jobs over exported warehouse query jobs and table metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import export, warehouse
from tributary.session import scratch_path
from tributary.sources.tables import read_table


def warehouse_job_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cache use, billed bytes and output statistics per job."""
    return warehouse.warehouse_job_stats(read_table(spark, folder, "bq_jobs", spread=True))


def warehouse_table_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level schema fields per exported table."""
    return warehouse.warehouse_table_schemas(read_table(spark, folder, "bq_tables"))


def warehouse_job_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Tables each job read and wrote."""
    return warehouse.warehouse_job_lineage(read_table(spark, folder, "bq_jobs", spread=True),
                                           read_table(spark, folder, "bq_tables"))


def warehouse_cost_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Billed bytes and job counts per referenced table."""
    return warehouse.warehouse_cost_by_table(read_table(spark, folder, "bq_jobs", spread=True))


def warehouse_jobs_to_events(spark: SparkSession, folder: str, events: str | None = None) -> DataFrame:
    """Per job its inputs, output, schemas, statistics and error; complete run events go to the events table at `events` (by default a new one)."""
    jobs, tables = read_table(spark, folder, "bq_jobs", spread=True), read_table(spark, folder, "bq_tables")
    export.add_to_events_table(warehouse.warehouse_job_events(jobs, tables), events or scratch_path(spark, "events"), "warehouse")
    return warehouse.warehouse_jobs_to_lineage(jobs, tables)
