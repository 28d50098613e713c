"""Build complete run events from flat rows.

Input rows carry the run transition (type, time, run id, job) plus facet
maps (facet name -> JSON object text) for the run, the job and each
dataset.  Every facet is stamped with the producer and its schema URL, and
the whole event is rendered as one JSON document with ``to_json`` over
variant values, so facet payloads stay JSON rather than quoted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.timefmt import iso_utc_text

# Where event and facet schemas are published; events name their schema.
SPEC_BASE = "https://spec.lineage.example/spec"
EVENT_SCHEMA_URL = f"{SPEC_BASE}/1-0-2/RunEvent.json#/definitions/RunEvent"
# Standard facet name -> schema document name.
FACET_SCHEMAS = {
    "nominalTime": "NominalTimeRunFacet",
    "parent": "ParentRunFacet",
    "documentation": "DocumentationJobFacet",
    "sql": "SQLJobFacet",
    "sourceCode": "SourceCodeJobFacet",
    "sourceCodeLocation": "SourceCodeLocationJobFacet",
    "schema": "SchemaDatasetFacet",
    "dataSource": "DatasourceDatasetFacet",
    "version": "DatasetVersionDatasetFacet",
    "storage": "StorageDatasetFacet",
    "lifecycleStateChange": "LifecycleStateChangeDatasetFacet",
    "dataQualityMetrics": "DataQualityMetricsInputDatasetFacet",
    "dataQualityAssertions": "DataQualityAssertionsDatasetFacet",
    "outputStatistics": "OutputStatisticsOutputDatasetFacet",
}

VMAP = "map<string,variant>"
FACETS_T = "map<string,string>"
INPUT_T = f"array<struct<namespace:string,name:string,facets:{FACETS_T},input_facets:{FACETS_T}>>"
OUTPUT_T = f"array<struct<namespace:string,name:string,facets:{FACETS_T},output_facets:{FACETS_T}>>"


def facet_json(**fields: Column) -> Column:
    """A facet object (without _producer and _schemaURL) as JSON text; null
    when every field is null."""
    any_set = F.lit(False)
    for c in fields.values():
        any_set = any_set | c.isNotNull()
    return F.when(any_set, F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()])))


def facets(**named: Column) -> Column:
    """A facet map from named facet JSON columns, skipping null facets."""
    if not named:
        return F.create_map().cast(FACETS_T)
    m = F.create_map(*[x for k, v in named.items() for x in (F.lit(k), v)])
    return F.map_filter(m, lambda k, v: v.isNotNull())


def _schema_url(name: Column, producer: str) -> Column:
    urls = F.create_map(*[x for k, v in FACET_SCHEMAS.items()
                          for x in (F.lit(k), F.lit(f"{SPEC_BASE}/facets/1-0-0/{v}.json"))])
    return F.coalesce(F.try_element_at(urls, name),
                      F.concat(F.lit(producer.rstrip("/")), F.lit("/facets/"), name, F.lit(".json")))


def stamp(facet_map: Column, producer: str) -> Column:
    """Facets as variants, each with _producer and _schemaURL set."""
    def one(k: Column, v: Column) -> Column:
        stamp_fields = F.from_json(F.to_json(F.struct(F.lit(producer).alias("_producer"),
                                                      _schema_url(k, producer).alias("_schemaURL"))), VMAP)
        body = F.map_filter(F.coalesce(F.from_json(v, VMAP), F.create_map().cast(VMAP)),
                            lambda a, b: ~a.isin("_producer", "_schemaURL"))
        return F.to_variant_object(F.map_concat(stamp_fields, body))

    return F.transform_values(F.coalesce(facet_map, F.create_map().cast(FACETS_T)), one)


def build_events(rows: DataFrame, producer: str) -> DataFrame:
    """Add ``payload``, the complete run event as JSON, to each row.

    Rows need event_type, event_ts, run_id, job_namespace, job_name,
    run_facets, job_facets, inputs and outputs (see INPUT_T, OUTPUT_T).
    """
    inputs = F.transform(F.coalesce("inputs", F.array().cast(INPUT_T)), lambda d: F.struct(
        d["namespace"].alias("namespace"), d["name"].alias("name"), stamp(d["facets"], producer).alias("facets"),
        stamp(d["input_facets"], producer).alias("inputFacets")))
    outputs = F.transform(F.coalesce("outputs", F.array().cast(OUTPUT_T)), lambda d: F.struct(
        d["namespace"].alias("namespace"), d["name"].alias("name"), stamp(d["facets"], producer).alias("facets"),
        stamp(d["output_facets"], producer).alias("outputFacets")))
    event = F.struct(
        F.col("event_type").alias("eventType"),
        iso_utc_text(F.col("event_ts")).alias("eventTime"),
        F.lit(producer).alias("producer"),
        F.lit(EVENT_SCHEMA_URL).alias("schemaURL"),
        F.struct(F.col("run_id").alias("runId"), stamp(F.col("run_facets"), producer).alias("facets")).alias("run"),
        F.struct(F.col("job_namespace").alias("namespace"), F.col("job_name").alias("name"),
                 stamp(F.col("job_facets"), producer).alias("facets")).alias("job"),
        inputs.alias("inputs"), outputs.alias("outputs"),
    )
    return rows.withColumn("payload", F.to_json(event))


def parent_facet(run_id: Column, namespace: Column, name: Column) -> Column:
    return facet_json(run=F.struct(run_id.alias("runId")),
                      job=F.struct(namespace.alias("namespace"), name.alias("name")))


def schema_facet(fields: Column) -> Column:
    """Schema facet from an array of (name, type) structs; null when absent."""
    return F.when(fields.isNotNull(), F.to_json(F.struct(F.transform(fields, lambda f: F.struct(
        f["name"].alias("name"), f["type"].alias("type"))).alias("fields"))))


def datasource_facet(namespace: Column) -> Column:
    return facet_json(name=namespace, uri=namespace)
