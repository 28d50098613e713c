"""Stored validation results as run events: one COMPLETE event per
validation, with data-quality metrics and assertions on every dataset the
validation covered (a table, every table of a custom query, or a file)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.ids import uuid_from
from tributary.operators import emit
from tributary.operators.naming import path_namespace_name, redact_validation_uri
from tributary.operators.sqltables import statement_tables
from tributary.operators.validations import validation_assertions, validation_metrics

BATCH_T = ("datasource string, data_asset_name string, table string, schema string, query string, "
           "path string")
PRODUCER = "https://github.example/tributary/validations"


def by_dataset(a, b):
    """Order datasets by namespace, then name."""
    return (F.when(a["namespace"] < b["namespace"], -1).when(a["namespace"] > b["namespace"], 1)
            .when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1).otherwise(0))


def validated_datasets(validations: DataFrame) -> DataFrame:
    """(validation_id, namespace, name) of each dataset a validation covered."""
    v = validations.select("validation_id", "datasource_url", F.from_json("batch", BATCH_T).alias("b"))
    namespace = redact_validation_uri(F.col("datasource_url"))
    tables = v.where(F.col("b.query").isNull() & F.col("b.table").isNotNull() & F.col("b.path").isNull()).select(
        "validation_id", namespace.alias("namespace"),
        F.concat_ws(".", F.col("b.schema"), F.col("b.table")).alias("name"))
    queries = v.where(F.col("b.query").isNotNull()).select(
        "validation_id", namespace.alias("namespace"), F.col("b.query").alias("sql"),
        F.col("b.schema").alias("default_schema"))
    found = statement_tables(queries.select("sql", "default_schema").distinct()).where(
        (F.col("direction") == "input") & F.col("error").isNull())
    query_tables = queries.join(found, [queries["sql"].eqNullSafe(found["sql"]),
                                        queries["default_schema"].eqNullSafe(found["default_schema"])]).select(
        "validation_id", "namespace", F.col("table").alias("name"))
    ns, name = path_namespace_name(F.col("b.path"))
    files = v.where(F.col("b.path").isNotNull()).select("validation_id", ns.alias("namespace"), name.alias("name"))
    return tables.unionByName(query_tables).unionByName(files).where(
        F.col("namespace").isNotNull() & F.col("name").isNotNull()).distinct()


def validation_events(validations: DataFrame) -> DataFrame:
    """One COMPLETE event per validation; the same facets go on every dataset."""
    metrics = validation_metrics(validations)
    asserts = validation_assertions(validations).groupBy("validation_id").agg(
        F.sort_array(F.collect_list(F.struct("position", F.col("expectation_type").alias("assertion"),
                                             "success", "column"))).alias("a"))
    ds = validated_datasets(validations)
    dq_metrics = emit.facet_json(rowCount=F.col("row_count"), columnMetrics=F.col("column_metrics"))
    dq_asserts = F.to_json(F.struct(F.transform("a", lambda x: F.struct(
        x["assertion"].alias("assertion"), x["success"].alias("success"), x["column"].alias("column")))
        .alias("assertions")))
    per_ds = ds.join(metrics, "validation_id", "left").join(asserts, "validation_id", "left").select(
        "validation_id", F.struct(
            "namespace", "name",
            emit.facets(dataSource=emit.datasource_facet(F.col("namespace")),
                        dataQualityAssertions=F.when(F.col("a").isNotNull(), dq_asserts)).alias("facets"),
            emit.facets(dataQualityMetrics=dq_metrics).alias("input_facets")).alias("d"))
    inputs = per_ds.groupBy("validation_id").agg(F.array_sort(F.collect_list("d"), by_dataset).alias("ins"))
    v = validations.select("validation_id", "run_time", "suite_name", F.from_json("batch", BATCH_T).alias("b"))
    rows = v.join(inputs, "validation_id", "left").select(
        "validation_id", F.lit("COMPLETE").alias("event_type"), F.col("run_time").alias("event_ts"),
        uuid_from(F.col("validation_id")).alias("run_id"), F.lit("default").alias("job_namespace"),
        F.concat_ws(".", "suite_name", F.col("b.data_asset_name")).alias("job_name"),
        emit.facets().alias("run_facets"), emit.facets().alias("job_facets"),
        F.transform(F.coalesce("ins", F.array()), lambda d: F.struct(
            d["namespace"].alias("namespace"), d["name"].alias("name"),
            d["facets"].alias("facets"), d["input_facets"].alias("input_facets"))).alias("inputs"),
        F.array().cast(emit.OUTPUT_T).alias("outputs"),
    )
    return emit.build_events(rows, PRODUCER).select(
        "validation_id", "run_id", "event_type", "event_ts", "job_name",
        F.size("inputs").alias("n_datasets"), "payload")
