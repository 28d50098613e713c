"""Pluggable extractors: route each kind of metadata record to a function
``DataFrame -> DataFrame`` that returns task metadata, with the user's
functions taking precedence over the built-in ones, and union the results.

Routing is a filter per kind (no shuffle); each extractor is an ordinary
Spark transformation, so user extractors scale like the built-ins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.orchestrator import operator_class, task_metadata

Extractor = Callable[[DataFrame], DataFrame]
TASK_METADATA_T = ("record_id string, kind string, job_name string, inputs array<string>, "
                   "outputs array<string>, job_facets map<string,string>")
TASK_METADATA_COLS = ["record_id", "kind", "job_name", "inputs", "outputs", "job_facets"]


def conform(df: DataFrame) -> DataFrame:
    """Cast an extractor's result to the task metadata shape."""
    cols = []
    for spec in TASK_METADATA_T.split(", "):
        name, typ = spec.split(" ", 1)
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(typ).alias(name))
    return df.select(*cols)


def route_tasks(tasks: DataFrame) -> dict[str, DataFrame]:
    """Task instances grouped by the extractor their operator class selects
    ('unknown' when none does)."""
    meta = task_metadata(tasks).select("dag_id", "task_id", "dag_run_id", F.coalesce("extractor", F.lit("unknown")).alias("k"))
    t = tasks.join(meta, ["dag_id", "task_id", "dag_run_id"])
    kinds = ["postgres", "snowflake", "bigquery", "great_expectations", "bash", "python", "unknown"]
    return {k: t.where(F.col("k") == k).drop("k") for k in kinds}


def sql_task_extractor(kind: str) -> Extractor:
    """Built-in: tables read and written by the task's SQL."""
    def run(tasks: DataFrame) -> DataFrame:
        from tributary.operators.sqltables import statement_tables

        default_schema = F.lit("public") if kind == "postgres" else F.lit(None).cast("string")
        t = tasks.withColumn("default_schema", default_schema)
        found = statement_tables(t.select("sql", "default_schema").where(F.col("sql").isNotNull()).distinct()).where(
            F.col("error").isNull())
        per = t.join(found, [t["sql"].eqNullSafe(found["sql"]), t["default_schema"].eqNullSafe(found["default_schema"])],
                     "left").groupBy("dag_id", "task_id", "dag_run_id").agg(
            F.sort_array(F.collect_set(F.when(F.col("direction") == "input", F.col("table")))).alias("inputs"),
            F.sort_array(F.collect_set(F.when(F.col("direction") == "output", F.col("table")))).alias("outputs"))
        extra = tasks.select("dag_id", "task_id", "dag_run_id", "sql")
        return per.join(extra, ["dag_id", "task_id", "dag_run_id"]).select(
            F.concat_ws("/", "dag_id", "task_id", "dag_run_id").alias("record_id"), F.lit(kind).alias("kind"),
            F.concat_ws(".", "dag_id", "task_id").alias("job_name"), "inputs", "outputs",
            F.create_map(F.lit("sql"), F.to_json(F.struct(F.col("sql").alias("query")))).alias("job_facets"))
    return run


def source_task_extractor(kind: str) -> Extractor:
    """Built-in for shell, script and unknown tasks: no datasets, an
    unknown-source facet and, for shell tasks, the source code."""
    def run(tasks: DataFrame) -> DataFrame:
        unknown = F.to_json(F.struct(F.array(F.struct(
            operator_class(F.col("operator")).alias("name"), F.lit("operator").alias("type"))).alias("unknownItems")))
        code = F.when(F.col("bash_command").isNotNull(), F.to_json(F.struct(
            F.lit("bash").alias("language"), F.col("bash_command").alias("sourceCode"))))
        facets = F.map_filter(F.create_map(F.lit("unknownSourceAttribute"), unknown, F.lit("sourceCode"), code),
                              lambda k, v: v.isNotNull())
        return tasks.select(
            F.concat_ws("/", "dag_id", "task_id", "dag_run_id").alias("record_id"), F.lit(kind).alias("kind"),
            F.concat_ws(".", "dag_id", "task_id").alias("job_name"),
            F.array().cast("array<string>").alias("inputs"), F.array().cast("array<string>").alias("outputs"),
            facets.alias("job_facets"))
    return run


def query_log_extractor(queries: DataFrame) -> DataFrame:
    """Built-in for query-log records: tables per query and the SQL."""
    from tributary.operators.sqltables import query_log_tables

    t = query_log_tables(queries).where(F.col("error").isNull()).groupBy("query_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("direction") == "input", F.col("table")))).alias("inputs"),
        F.sort_array(F.collect_set(F.when(F.col("direction") == "output", F.col("table")))).alias("outputs"))
    q = queries.dropDuplicates(["query_id"]).select("query_id", "client_tag", "sql")
    return q.join(t, "query_id", "left").select(
        F.col("query_id").alias("record_id"), F.lit("query_log").alias("kind"), F.col("client_tag").alias("job_name"),
        F.coalesce("inputs", F.array().cast("array<string>")).alias("inputs"),
        F.coalesce("outputs", F.array().cast("array<string>")).alias("outputs"),
        F.create_map(F.lit("sql"), F.to_json(F.struct(F.col("sql").alias("query")))).alias("job_facets"))


BUILT_IN: dict[str, Extractor] = {
    "postgres": sql_task_extractor("postgres"),
    "snowflake": sql_task_extractor("snowflake"),
    "bigquery": sql_task_extractor("bigquery"),
    "bash": source_task_extractor("bash"),
    "python": source_task_extractor("python"),
    "great_expectations": source_task_extractor("great_expectations"),
    "unknown": source_task_extractor("unknown"),
    "query_log": query_log_extractor,
}


def apply_extractors(records: dict[str, DataFrame], extractors: dict[str, Extractor] | None = None) -> DataFrame:
    """Run the extractor of each record kind (user entries first) and union
    their task metadata; kinds without an extractor give nothing."""
    chosen = {**BUILT_IN, **(extractors or {})}
    parts = [conform(chosen[kind](df)) for kind, df in records.items() if kind in chosen]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
