"""Orchestrator logs (Airflow task instances, Dagster event logs) as run events.

Ordered per-run loops of the original collectors become window functions:
a step's epoch and attempt are running counts over the run's log in
storage-id order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.ids import uuid_from
from tributary.functions.timefmt import epoch_seconds_timestamp, iso_utc_text

# Operator class (text after the last '.') -> lineage extractor.
EXTRACTORS = {
    "PostgresOperator": "postgres",
    "SnowflakeOperator": "snowflake",
    "BigQueryOperator": "bigquery",
    "BigQueryExecuteQueryOperator": "bigquery",
    "GreatExpectationsOperator": "great_expectations",
    "BashOperator": "bash",
    "PythonOperator": "python",
}

SCHEDULE_STEPS = {"@hourly": "INTERVAL 1 HOUR", "@daily": "INTERVAL 1 DAY", "@weekly": "INTERVAL 7 DAYS"}


def operator_class(operator: Column) -> Column:
    return F.element_at(F.split(operator, r"\."), -1)


def task_metadata(tasks: DataFrame, source_code: bool = True) -> DataFrame:
    """Extractor choice per task instance, with source-code facets for
    shell and script tasks."""
    op = operator_class(F.col("operator"))
    extractor = F.lit(None).cast("string")
    for cls, name in reversed(list(EXTRACTORS.items())):
        extractor = F.when(op == cls, F.lit(name)).otherwise(extractor)
    unknown = extractor.isNull() | extractor.isin("bash", "python")
    lang = F.when(op == "BashOperator", "bash").when(op == "PythonOperator", "python")
    code = F.when(op == "BashOperator", F.col("bash_command"))
    if not source_code:
        lang, code = F.lit(None).cast("string"), F.lit(None).cast("string")
    return tasks.select(
        "dag_id", "task_id", "dag_run_id",
        F.concat_ws(".", "dag_id", "task_id").alias("job_name"),
        extractor.alias("extractor"), unknown.alias("unknown_source"),
        lang.cast("string").alias("source_language"), code.cast("string").alias("source_code"),
    )


def next_schedule(ts: Column, interval: Column) -> Column:
    out = F.lit(None).cast("timestamp")
    for name, step in SCHEDULE_STEPS.items():
        out = F.when(interval == name, ts + F.expr(step)).otherwise(out)
    return out


def nominal_windows(tasks: DataFrame) -> DataFrame:
    """Per DAG run, the nominal window from execution date to the next
    scheduled time, as ISO text."""
    runs = tasks.groupBy("dag_id", "dag_run_id").agg(
        F.any_value("execution_date", ignoreNulls=True).alias("execution_date"),
        F.any_value("schedule_interval", ignoreNulls=True).alias("schedule_interval"),
        F.any_value("external_trigger", ignoreNulls=True).alias("external_trigger"),
    )
    return runs.select(
        "dag_id", "dag_run_id",
        iso_utc_text(F.col("execution_date")).alias("nominal_start"),
        iso_utc_text(next_schedule(F.col("execution_date"), F.col("schedule_interval"))).alias("nominal_end"),
        "external_trigger",
    )


def task_run_id() -> Column:
    """Run id of a task instance, derived only from its natural key."""
    return uuid_from(F.col("dag_id"), F.col("task_id"), F.col("dag_run_id"))


def task_events(tasks: DataFrame) -> DataFrame:
    """START, then COMPLETE (success, skipped) or FAIL (failed,
    upstream_failed) per task instance."""
    state = F.col("state")
    end_type = F.when(state.isin("success", "skipped"), "COMPLETE").when(state.isin("failed", "upstream_failed"), "FAIL")
    start_ts = F.coalesce("start_date", "execution_date")
    end_ts = F.coalesce("end_date", "start_date", "execution_date")
    rows = F.array(
        F.struct(F.lit("START").alias("event_type"), start_ts.alias("event_ts")),
        F.when(end_type.isNotNull(), F.struct(end_type.alias("event_type"), end_ts.alias("event_ts"))),
    )
    return tasks.select(
        "dag_id", "task_id", "dag_run_id", F.inline(F.filter(rows, lambda r: r.isNotNull())),
        F.lit("default").alias("job_namespace"),
        F.concat_ws(".", "dag_id", "task_id").alias("job_name"),
        F.col("dag_id").alias("parent_job_name"),
        task_run_id().alias("run_id"),
        F.col("execution_date").alias("nominal_start"),
    )


# Dagster log record types -> run-event types
RUN_TYPES = {
    "RUN_START": "START", "RUN_SUCCESS": "COMPLETE", "RUN_FAILURE": "FAIL", "RUN_CANCELED": "ABORT",
    "PIPELINE_START": "START", "PIPELINE_SUCCESS": "COMPLETE", "PIPELINE_FAILURE": "FAIL",
    "PIPELINE_CANCELED": "ABORT",
}
STEP_TYPES = {"STEP_START": "START", "STEP_SUCCESS": "COMPLETE", "STEP_FAILURE": "FAIL"}


def _mapped(col: Column, mapping: dict[str, str]) -> Column:
    out = F.lit(None).cast("string")
    for k, v in mapping.items():
        out = F.when(col == k, F.lit(v)).otherwise(out)
    return out


def log_namespace() -> Column:
    repo = F.col("repository_name")
    return F.when(repo.isNotNull() & (repo != ""), repo).otherwise(F.lit("default"))


def orchestrator_run_events(log: DataFrame) -> DataFrame:
    """Pipeline run start and end records as run events."""
    return log.where(F.col("event_type").isin(list(RUN_TYPES))).select(
        "storage_id", "run_id", _mapped(F.col("event_type"), RUN_TYPES).alias("event_type"),
        epoch_seconds_timestamp(F.col("timestamp")).alias("event_ts"),
        log_namespace().alias("job_namespace"), F.col("pipeline_name").alias("job_name"),
    )


def with_step_attempts(log: DataFrame) -> DataFrame:
    """Log rows of run and step records with epoch and attempt.

    epoch counts the run's start/end records before the row; attempt is
    1 plus the step's earlier ends within the same epoch.
    """
    from tributary.operators.quantiles import prefix_count

    rel = log.where(F.col("event_type").isin(list(RUN_TYPES) + list(STEP_TYPES)))
    rel = rel.withColumn("_is_run", F.col("event_type").isin(list(RUN_TYPES)))
    rel = prefix_count(rel, ["run_id"], ["storage_id"], "_is_run", "epoch")
    steps = rel.where(~F.col("_is_run")).withColumn("_end", F.col("event_type").isin("STEP_SUCCESS", "STEP_FAILURE"))
    steps = prefix_count(steps, ["run_id", "step_key", "epoch"], ["storage_id"], "_end", "_ends")
    steps = steps.withColumn("attempt", (F.col("_ends") + 1).cast("int")).drop("_end", "_ends")
    runs = rel.where(F.col("_is_run")).withColumn("attempt", F.lit(None).cast("int"))
    return steps.unionByName(runs).drop("_is_run")


def step_run_id() -> Column:
    """Step run id derived from run, step, epoch and attempt."""
    return uuid_from(F.col("run_id"), F.col("step_key"), F.col("epoch"), F.col("attempt"))


def step_events(log: DataFrame) -> DataFrame:
    """Step start and end records paired into step runs under their pipeline run."""
    rows = with_step_attempts(log).where(F.col("event_type").isin(list(STEP_TYPES)))
    return rows.select(
        "storage_id", step_run_id().alias("step_run_id"), F.col("run_id").alias("parent_run_id"),
        "step_key", "attempt", _mapped(F.col("event_type"), STEP_TYPES).alias("event_type"),
        epoch_seconds_timestamp(F.col("timestamp")).alias("event_ts"),
        log_namespace().alias("job_namespace"),
        F.concat(F.col("pipeline_name"), F.lit("."), F.col("step_key")).alias("job_name"),
    )


def pipeline_and_step_events(log: DataFrame) -> DataFrame:
    """Run records and step records as one event table."""
    rows = with_step_attempts(log)
    is_step = F.col("event_type").isin(list(STEP_TYPES))
    return rows.select(
        "storage_id", "run_id", F.when(is_step, F.col("step_key")).alias("step_key"), "attempt",
        F.coalesce(_mapped(F.col("event_type"), RUN_TYPES), _mapped(F.col("event_type"), STEP_TYPES)).alias("event_type"),
        epoch_seconds_timestamp(F.col("timestamp")).alias("event_ts"),
        log_namespace().alias("job_namespace"),
        F.when(is_step, F.concat(F.col("pipeline_name"), F.lit("."), F.col("step_key"))).otherwise(F.col("pipeline_name")).alias("job_name"),
        F.when(is_step, F.col("run_id")).alias("parent_run_id"),
        F.when(is_step, step_run_id()).alias("step_run_id"),
    )


LOG_PRODUCER = "https://github.example/tributary/orchestrator"


def build_log_events(log: DataFrame) -> DataFrame:
    """Complete JSON run events of pipeline runs and their steps, steps naming their pipeline run as parent."""
    from tributary.operators import emit

    parent = emit.parent_facet(F.col("parent_run_id"), F.col("job_namespace"), F.regexp_replace("job_name", r"\.[^.]*$", ""))
    rows = pipeline_and_step_events(log).select(
        "storage_id", "event_type", "event_ts", F.coalesce("step_run_id", "run_id").alias("run_id"), "job_namespace", "job_name",
        emit.facets(parent=F.when(F.col("parent_run_id").isNotNull(), parent)).alias("run_facets"), emit.facets().alias("job_facets"),
        F.array().cast(emit.INPUT_T).alias("inputs"), F.array().cast(emit.OUTPUT_T).alias("outputs"))
    return emit.build_events(rows, LOG_PRODUCER)
