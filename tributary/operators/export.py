"""Export and enrichment of run events as JSON documents.

Canonical JSON (sorted keys, nulls removed at every depth) needs a
recursive walk of an open document, which runs as an Arrow-batched pandas
UDF; everything else stays in the JVM.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import pyhelpers
from tributary.sources.lineage import distinct_events


@F.pandas_udf(T.StringType())
def canonical_json(texts: pd.Series) -> pd.Series:
    """Canonical JSON of each payload (null when not a JSON object)."""
    return texts.map(pyhelpers.canonical_json)


def distinct_payloads(parsed: DataFrame) -> DataFrame:
    """msg_id (smallest) and text of each distinct parseable payload."""
    return distinct_events(parsed, {"payload": F.col("payload"), "run_id": F.col("ev.run.runId"),
                                    "event_ts_text": F.col("ev.eventTime")},
                           require_job=False, require_run=False)


def export_lines(parsed: DataFrame) -> DataFrame:
    """(msg_id, line): canonical JSON lines of distinct events."""
    return distinct_payloads(parsed).select("msg_id", canonical_json(F.col("payload")).alias("line"))


def write_lines(lines: DataFrame, path: str | None = None) -> None:
    """Write JSON lines as text files to ``path``, or to the console."""
    if path is None:
        for row in lines.select("line").toLocalIterator():
            print(row["line"])
    else:
        lines.select("line").write.mode("overwrite").text(path)


def kafka_messages(parsed: DataFrame, topic: str, key: Column | None = None) -> DataFrame:
    """One outgoing message per distinct event: topic, key and canonical value."""
    d = distinct_payloads(parsed)
    return d.select(
        "msg_id", F.lit(topic).alias("topic"),
        (key if key is not None else F.lit(None)).cast("string").alias("key"),
        canonical_json(F.col("payload")).alias("value"))


def publish_kafka(messages: DataFrame, bootstrap_servers: str) -> int:
    """Deliver messages (at least once) to their topics; returns the count.

    Needs the Spark Kafka connector on the classpath.
    """
    messages.select("topic", "key", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers).save()
    return messages.count()


VMAP = "map<string,variant>"


def _members(text: Column) -> Column:
    """Members of a JSON object text, each kept as a variant."""
    return F.from_json(text, VMAP)


def _set_facet(entity: Column, facet_name: str, facet_json: Column) -> Column:
    """An entity object (a variant map) with facets[facet_name] set."""
    facets = F.coalesce(_members(F.to_json(entity["facets"])), F.create_map().cast(VMAP))
    facets = F.map_concat(F.map_filter(facets, lambda k, v: k != facet_name),
                          F.create_map(F.lit(facet_name), F.parse_json(facet_json)))
    kept = F.map_filter(entity, lambda k, v: k != "facets")
    return F.map_concat(kept, F.create_map(F.lit("facets"), F.to_variant_object(facets)))


def with_facets(parsed: DataFrame, facet_name: str, facet_value: Column,
                entities: tuple[str, ...] = ("run", "inputs", "outputs"), when: Column | None = None) -> DataFrame:
    """Add or replace a custom facet on the chosen entities (run, job,
    inputs, outputs) of each distinct event; other members keep their JSON.

    ``facet_value`` and ``when`` may refer to ``msg_id`` and ``payload``;
    events where ``when`` is false are left as they were.
    """
    d = distinct_payloads(parsed).select("msg_id", "payload")
    top = _members(F.col("payload"))
    parts = F.from_json(F.col("payload"),
                        f"struct<run: {VMAP}, job: {VMAP}, inputs: array<{VMAP}>, outputs: array<{VMAP}>>")
    facet_json = F.to_json(facet_value)

    def datasets(key: str) -> Column:
        items = parts[key]
        changed = F.transform(items, lambda x: F.when(x.isNotNull(), F.to_variant_object(
            _set_facet(x, facet_name, facet_json))))
        return F.when(items.isNull(), top[key]).otherwise(F.to_variant_object(changed))

    def entity(key: str) -> Column:
        return F.when(parts[key].isNotNull(),
                      F.to_variant_object(_set_facet(parts[key], facet_name, facet_json))).otherwise(top[key])

    changed = {"run": entity("run"), "job": entity("job"), "inputs": datasets("inputs"), "outputs": datasets("outputs")}
    keys = [k for k in ("run", "job", "inputs", "outputs") if k in entities]
    updates = F.create_map(*[x for k in keys for x in (F.lit(k), changed[k])])
    present = F.map_filter(updates, lambda k, v: F.array_contains(F.map_keys(top), k))
    rest = F.map_filter(top, lambda k, v: ~k.isin(*keys))
    out = F.to_json(F.map_concat(rest, present))
    if when is not None:
        out = F.when(when, out).otherwise(F.col("payload"))
    return d.select("msg_id", out.alias("payload"))


def add_to_events_table(events: DataFrame, path: str, tool: str) -> None:
    """Write a tool's complete run events (column payload) to its folder of the events table, which must not exist yet."""
    events.select("payload").write.parquet(f"{path.rstrip('/')}/tool={tool}")


def events_table(spark: SparkSession, path: str) -> DataFrame:
    """The events of all tools, as messages: msg_id, payload and tool."""
    stored = spark.read.schema("payload string, tool string").parquet(path)
    return stored.select(F.xxhash64("tool", "payload").alias("msg_id"), "payload", "tool")
