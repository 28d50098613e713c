"""Jobs over the run-event messages table (``lineage_msgs``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import events as ev_ops
from tributary.operators import graph, history
from tributary.sources.lineage import parse_messages
from tributary.sources.tables import read_table


# The event fields each job reads; the JSON reader skips everything else.
CORE = ["eventType", "eventTime", "producer", "run.runId", "job.namespace", "job.name"]
DATASETS = ["inputs.namespace", "inputs.name", "outputs.namespace", "outputs.name"]


def messages(spark: SparkSession, folder: str, fields: list[str] | None = None, spread: bool = True) -> DataFrame:
    """The received messages, parsed (one row per message); ``fields``
    narrows the parse to what the job reads."""
    return parse_messages(read_table(spark, folder, "lineage_msgs", spread=False), fields=fields, spread=spread)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every message into typed fields, flagging corrupt payloads."""
    return ev_ops.read_events(messages(spark, folder, CORE + ["schemaURL", "run", "job", "inputs.name", "outputs.name"]))


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Schema violations of every parseable message, lenient and strict."""
    return ev_ops.validate_events(messages(spark, folder))


def ingest_lineage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct parseable events, typed and validated."""
    return ev_ops.ingest_events(messages(spark, folder, CORE + ["schemaURL", "inputs.name", "outputs.name"]))


def fold_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run with start, end, duration and final state."""
    return ev_ops.fold_runs(messages(spark, folder, CORE))


def build_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """The run-history table: fold_runs plus each run's parent run."""
    return ev_ops.run_history(messages(spark, folder, CORE + ["run.facets"]))


def run_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Every dataset each run read or wrote."""
    return ev_ops.run_datasets(messages(spark, folder, CORE + DATASETS))


def job_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per job, runs by final state and distinct datasets read."""
    return ev_ops.job_run_summary(messages(spark, folder, CORE + DATASETS))


def latest_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every facet per entity and facet name."""
    return ev_ops.latest_facets(messages(spark, folder))


def facet_table(spark: SparkSession, folder: str) -> DataFrame:
    """The parent-run facet (alias parentRun accepted) as typed rows."""
    return ev_ops.parent_facet_table(messages(spark, folder, ["run"]))


def audit_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer, facet naming and schema URL findings."""
    return ev_ops.audit_facets(messages(spark, folder))


def audit_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs breaking the run lifecycle."""
    return ev_ops.audit_runs(messages(spark, folder, CORE))


def dataset_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, lifecycle changes, versions and schemas over time."""
    return ev_ops.dataset_history(messages(spark, folder, ["eventTime", "outputs"]))


def schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Schema drift of written datasets."""
    return ev_ops.schema_changes(messages(spark, folder, ["eventTime", "outputs.namespace", "outputs.name", "outputs.facets"]))


def dataset_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Last successful write per dataset and its staleness."""
    return ev_ops.dataset_freshness(messages(spark, folder, CORE + DATASETS))


def attach_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Run inputs with the dataset version current at the run's start."""
    return ev_ops.attach_versions(messages(spark, folder, CORE + DATASETS + ["outputs.facets"]))


def job_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duration statistics of completed runs per job."""
    return ev_ops.job_duration_stats(messages(spark, folder, CORE))


def job_duration_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration percentiles of completed runs per job."""
    return ev_ops.job_duration_quantiles_approx(messages(spark, folder, CORE))


def producer_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer, capture-quality counters."""
    return ev_ops.producer_health(messages(spark, folder, CORE))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival lag per topic and day."""
    return ev_ops.late_arrivals(messages(spark, folder, CORE))


def distinct_datasets_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct datasets and jobs per namespace."""
    return ev_ops.distinct_datasets_approx(messages(spark, folder, CORE + DATASETS))


def lineage_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage edges of runs that completed or failed."""
    return graph.lineage_edges(messages(spark, folder, CORE + DATASETS), ("COMPLETE", "FAIL"))


def build_lineage_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage edges of completed runs."""
    return graph.completed_edges(messages(spark, folder, CORE + DATASETS))


def lineage_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Everything downstream of each source dataset, up to 10 edges; warns if more lies beyond."""
    closure = graph.lineage_closure(messages(spark, folder, CORE + DATASETS), max_depth=10)
    if closure.truncated:
        logging.getLogger(__name__).warning("lineage_closure: some datasets lie more than 10 edges downstream and are left out")
    return closure.rows


def upstream_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every dataset that each dataset was made from, with original sources marked."""
    return graph.upstream_lineage(messages(spark, folder, CORE + DATASETS))


def job_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs that read what other jobs' completed runs wrote."""
    return graph.job_dependencies(messages(spark, folder, CORE + DATASETS))


def dataset_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets downstream of jobs whose latest run failed."""
    return graph.dataset_impact(messages(spark, folder, CORE + DATASETS))


def run_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Root run and depth of every run along parent links."""
    return graph.run_hierarchy(messages(spark, folder, ["run"]))


def lineage_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected islands of datasets and jobs."""
    return graph.lineage_components(messages(spark, folder, CORE + DATASETS))


def job_summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship report: job_run_summary ordered for display."""
    return job_run_summary(spark, folder).orderBy(F.col("n_runs").desc(), "job_namespace", "job_name")


def export_events_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events as canonical JSON lines."""
    from tributary.operators import export

    return export.export_lines(messages(spark, folder, ["eventTime", "run.runId"]))


def publish_events_kafka(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing messages for the lineage.events topic (no key)."""
    from tributary.operators import export

    return export.kafka_messages(messages(spark, folder, ["eventTime", "run.runId"]), "lineage.events")


# Producer and schema of the enrichment facet added by ``with_facets``.
RECEIPT_FACET = "acme_receipt"
RECEIPT_PRODUCER = "https://tools.corp.example/enricher"
RECEIPT_SCHEMA_URL = "https://tools.corp.example/schemas/receipt.json"


def with_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events with a receipt facet on the run and every dataset."""
    from tributary.operators import export

    value = F.struct(F.lit(RECEIPT_PRODUCER).alias("_producer"), F.lit(RECEIPT_SCHEMA_URL).alias("_schemaURL"),
                     F.col("msg_id").alias("msgId"))
    return export.with_facets(messages(spark, folder, ["eventTime", "run.runId"]), RECEIPT_FACET, value)


def publish_events_http(spark: SparkSession, folder: str, url: str, api_key: str | None = None) -> DataFrame:
    """Backfill distinct events to a lineage endpoint; one status row each."""
    from tributary.operators import export, http_publish

    d = export.distinct_payloads(messages(spark, folder, ["eventTime", "run.runId"])).select(
        "msg_id", "run_id", "payload", ts_from_text("event_ts_text").alias("event_ts"))
    return http_publish.publish_http(d, http_publish.http_sender(url, api_key))


def ts_from_text(col: str):
    from tributary.functions.timefmt import iso_timestamp

    return iso_timestamp(F.col(col))


def reconcile_events(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Events rebuilt from the orchestrator log against the events that
    collectors sent (to one topic, or to any), paired by job and type; every
    mismatching path."""
    from tributary.operators import orchestrator, reconcile

    expected = orchestrator.build_log_events(read_table(spark, folder, "dagster_log")).select(
        F.col("storage_id").alias("event_key"), "payload")
    msgs = read_table(spark, folder, "lineage_msgs")
    if topic is not None:
        msgs = msgs.where(F.col("topic") == topic)
    actual = msgs.select(F.col("msg_id").alias("event_key"), "payload")
    return reconcile.reconcile_events(expected.select("event_key", F.regexp_replace(
        "payload", r'"eventTime":"[^"]*"', '"eventTime":"is_datetime"').alias("payload")), actual)


def run_sla_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Runs finishing (or still open) after their nominal end time."""
    return ev_ops.run_sla_misses(messages(spark, folder, CORE + ["run.facets"]))


def facet_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that each facet has had, and from when to when it held."""
    return history.facet_history(messages(spark, folder))


def dataset_owners(spark: SparkSession, folder: str) -> DataFrame:
    """The jobs that were each dataset's last writer, one after the other."""
    return history.dataset_owners(messages(spark, folder, CORE + DATASETS))


def dataset_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and bytes of every write, and the rows relative to the writes before."""
    return history.dataset_volumes(messages(spark, folder, CORE + DATASETS + ["outputs.outputFacets"]))


def job_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's stretches of failed runs."""
    return history.job_outages(messages(spark, folder, CORE))


def dataset_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Who still reads each written dataset."""
    return history.dataset_usage(messages(spark, folder, CORE + DATASETS))


def bad_data_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that started on data whose latest quality check had failed."""
    return history.bad_data_readers(messages(spark, folder, CORE + DATASETS + ["inputs.facets", "inputs.inputFacets"]))


def failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Failing jobs upstream of each failing job."""
    return graph.failure_causes(messages(spark, folder, CORE + DATASETS))
