"""SQL tasks of an orchestrator as lineage: tables from the task's SQL,
namespace from its connection, schemas from the catalog snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators import emit
from tributary.operators.catalog import collect_schemas
from tributary.operators.naming import identify_warehouses
from tributary.operators.orchestrator import next_schedule, task_events, task_metadata
from tributary.operators.sqltables import statement_tables
from tributary.functions.ids import uuid_from
from tributary.functions.timefmt import iso_utc_text

SQL_EXTRACTORS = ["postgres", "snowflake", "bigquery"]
PRODUCER = "https://github.example/tributary/orchestrator"


def sql_task_tables(tasks: DataFrame, connections: DataFrame, columns: DataFrame) -> DataFrame:
    """(dag_id, task_id, dag_run_id, direction, namespace, name, fields) per table a SQL task touches."""
    meta = task_metadata(tasks).where(F.col("extractor").isin(SQL_EXTRACTORS)).select(
        "dag_id", "task_id", "dag_run_id", "extractor")
    t = tasks.join(meta, ["dag_id", "task_id", "dag_run_id"]).join(
        connections.select("conn_id", F.col("schema").alias("database"), "conn_type"), "conn_id", "left")
    default_schema = F.when(F.col("extractor") == "postgres", F.lit("public"))
    t = t.withColumn("default_schema", default_schema)
    texts = t.select("sql", "default_schema").where(F.col("sql").isNotNull()).distinct()
    found = statement_tables(texts).where(F.col("error").isNull())
    ns = identify_warehouses(connections).select("conn_id", "namespace")
    joined = (
        t.join(found, [t["sql"].eqNullSafe(found["sql"]), t["default_schema"].eqNullSafe(found["default_schema"])])
        .select("dag_id", "task_id", "dag_run_id", "conn_id", "database", "extractor", "direction", "table")
        .join(ns, "conn_id", "left")
    )
    parts = F.split("table", r"\.")
    qualified = F.when(F.size(parts) == 2, F.concat_ws(".", F.col("database"), F.col("table"))).otherwise(F.col("table"))
    qualified = F.when(F.col("extractor") == "snowflake", F.upper(qualified)).otherwise(qualified)
    rows = joined.where(F.col("namespace").isNotNull()).select(
        "dag_id", "task_id", "dag_run_id", "direction", "namespace", qualified.alias("name")).distinct()
    schemas = collect_schemas(columns).select(
        F.concat_ws(".", "table_catalog", "table_schema", "table_name").alias("name"), "fields")
    return rows.join(schemas, "name", "left")


def sql_task_events(tasks: DataFrame, connections: DataFrame, columns: DataFrame, all_tasks: bool = False) -> DataFrame:
    """START, COMPLETE and FAIL events of SQL tasks with the tables they
    read and write (schemas on outputs only, when catalogued); with
    ``all_tasks``, those of other tasks too."""
    tables = sql_task_tables(tasks, connections, columns)
    io = tables.groupBy("dag_id", "task_id", "dag_run_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("direction") == "input", F.struct(
            "namespace", "name")))).alias("ins"),
        F.sort_array(F.collect_set(F.when(F.col("direction") == "output", F.struct(
            "namespace", "name", "fields")))).alias("outs"))
    sql_meta = task_metadata(tasks).where(F.col("extractor").isin(SQL_EXTRACTORS)).select("dag_id", "task_id", "dag_run_id")
    ev = task_events(tasks if all_tasks else tasks.join(sql_meta, ["dag_id", "task_id", "dag_run_id"], "left_semi"))
    return ev.join(io, ["dag_id", "task_id", "dag_run_id"], "left")


def build_task_events(tasks: DataFrame, connections: DataFrame, columns: DataFrame, all_tasks: bool = False) -> DataFrame:
    """Complete JSON run events of SQL tasks, or of all, with parent, nominal time,
    documentation, SQL, source location (and its version), data-source and schema facets."""
    ev = sql_task_events(tasks, connections, columns, all_tasks)
    extra = tasks.select(
        "dag_id", "task_id", "dag_run_id", "sql", "dag_description", "schedule_interval", "execution_date",
        "repo_remote", "repo_commit", "dag_fileloc").dropDuplicates(["dag_id", "task_id", "dag_run_id"])
    base = F.regexp_replace(F.when(F.col("repo_remote").startswith("git@"), F.concat(
        F.lit("https://"), F.regexp_replace(F.substring("repo_remote", 5, 1 << 30), "^([^:]*):", "$1/"))).when(
        F.col("repo_remote").startswith("https://"), F.col("repo_remote")), r"\.git$", "")
    source_url = F.concat(base, F.lit("/blob/"), F.col("repo_commit"), F.lit("/"), F.col("dag_fileloc"))
    rows = ev.join(extra, ["dag_id", "task_id", "dag_run_id"]).select(
        "dag_id", "task_id", "dag_run_id", "event_type", "event_ts", "run_id", "job_namespace", "job_name",
        emit.facets(
            parent=emit.parent_facet(uuid_from(F.col("dag_id"), F.col("dag_run_id")), F.lit("default"), F.col("dag_id")),
            nominalTime=emit.facet_json(
                nominalStartTime=iso_utc_text(F.col("execution_date")),
                nominalEndTime=iso_utc_text(next_schedule(F.col("execution_date"), F.col("schedule_interval")))),
        ).alias("run_facets"),
        emit.facets(
            sql=emit.facet_json(query=F.col("sql")),
            documentation=emit.facet_json(description=F.col("dag_description")),
            sourceCodeLocation=F.when(source_url.isNotNull(), emit.facet_json(type=F.lit("git"), url=source_url, version=F.col("repo_commit"))),
        ).alias("job_facets"),
        F.transform(F.coalesce("ins", F.array()), lambda d: F.struct(
            d["namespace"].alias("namespace"), d["name"].alias("name"),
            emit.facets(dataSource=emit.datasource_facet(d["namespace"])).alias("facets"),
            emit.facets().alias("input_facets"))).alias("inputs"),
        F.transform(F.coalesce("outs", F.array()), lambda d: F.struct(
            d["namespace"].alias("namespace"), d["name"].alias("name"),
            emit.facets(dataSource=emit.datasource_facet(d["namespace"]),
                        schema=emit.schema_facet(d["fields"])).alias("facets"),
            emit.facets().alias("output_facets"))).alias("outputs"),
    )
    return emit.build_events(rows, PRODUCER).select(
        "dag_id", "task_id", "dag_run_id", "run_id", "event_type", "event_ts", "payload")
