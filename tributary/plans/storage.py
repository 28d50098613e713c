"""Jobs that write the stored tables: events, quarantine, run history and
the lineage graph.

Every write is repeatable: events and graph tables are rebuilt whole, and
the run history is upserted by run id through batch-keyed partial folds,
so loading the same messages again, or in any split, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import events as ev_ops
from tributary.operators import graph
from tributary.sources.lineage import distinct_events, event_ts, parse_messages
from tributary.streaming import lineage as stream_lineage
from tributary.streaming.store import read_batches

RUN_BUCKETS = 64


def store_events(messages: DataFrame, out: str) -> None:
    """Write every distinct parseable event, facets kept as raw JSON, to
    ``out/events`` partitioned by event date, and unreadable payloads to
    ``out/quarantine``."""
    parsed = parse_messages(messages)
    ev = distinct_events(
        parsed,
        {"event_type": F.col("ev.eventType"), "event_ts": event_ts(), "producer": F.col("ev.producer"),
         "schema_url": F.col("ev.schemaURL"), "run": F.col("ev.run"), "job": F.col("ev.job"),
         "inputs": F.col("ev.inputs"), "outputs": F.col("ev.outputs"),
         "errors": ev_ops.event_errors(with_facets=False)},
        require_job=False, require_run=False, with_received=True,
    ).withColumn("event_date", F.to_date("event_ts")).withColumn("payload_key", F.hex("payload_key"))
    ev.write.mode("overwrite").partitionBy("event_date").parquet(f"{out}/events")
    (parsed.where(~F.col("is_object")).select("msg_id", "received_at", "payload")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))


def load_messages(messages: DataFrame, store: str, load_id: int) -> None:
    """Add a load of messages to the run store (idempotent per ``load_id``;
    payloads already loaded count once) and upsert the run-history table."""
    spark = messages.sparkSession
    stream_lineage.LineageStreamWriter(store)(messages, load_id)
    touched = (read_batches(spark, store, "runs", stream_lineage.RUNS_T).where(F.col("batch") == load_id)
               .select(F.pmod(F.xxhash64("run_id"), F.lit(RUN_BUCKETS)).alias("bucket")).distinct())
    partials = read_batches(spark, store, "runs", stream_lineage.RUNS_T).withColumn(
        "bucket", F.pmod(F.xxhash64("run_id"), F.lit(RUN_BUCKETS))).join(touched, "bucket", "left_semi")
    merged = stream_lineage.merged_runs(partials.drop("bucket")).select(
        "run_id", "job_namespace", "job_name", "state", "started_at", "ended_at",
        ev_ops.millis_between(F.col("started_at"), F.col("ended_at")).alias("duration_ms"), "n_events",
        "parent_run_id", F.pmod(F.xxhash64("run_id"), F.lit(RUN_BUCKETS)).alias("bucket"))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(f"{store}/run_history"))


def run_history(spark: SparkSession, store: str) -> DataFrame:
    """The stored run-history table."""
    return spark.read.parquet(f"{store}/run_history").drop("bucket")


def write_lineage_graph(messages: DataFrame, out: str) -> None:
    """Write the completed-run edge table and the dataset node table."""
    parsed = parse_messages(messages)
    graph.completed_edges(parsed).write.mode("overwrite").parquet(f"{out}/edges")
    graph.dataset_nodes(parsed).write.mode("overwrite").parquet(f"{out}/nodes")
