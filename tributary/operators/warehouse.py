"""Exported warehouse query jobs and table metadata as lineage records.

Every export column holds one JSON object; each is parsed once with a
fixed schema.  Repeated job records (exact copies) collapse by job id in a
map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REF_T = "struct<projectId: string, datasetId: string, tableId: string>"
JOB_REF_T = "projectId string, jobId string, location string"
STATUS_T = "state string, errorResult struct<reason: string, message: string>"
CONFIG_T = f"query struct<query: string, destinationTable: {REF_T}, writeDisposition: string>"
STATS_T = (
    "creationTime string, startTime string, endTime string, "
    "query struct<statementType: string, cacheHit: boolean, totalBytesBilled: string, "
    f"totalBytesProcessed: string, referencedTables: array<{REF_T}>, "
    "queryPlan: array<struct<name: string, id: string, recordsWritten: string, shuffleOutputBytes: string>>>"
)
FIELDS_T = "fields array<struct<name: string, type: string, mode: string, description: string>>"
DDL_TYPES = ["CREATE_VIEW", "CREATE_TABLE", "ALTER_TABLE"]


def ref_text(ref: Column) -> Column:
    """projectId.datasetId.tableId of a table reference."""
    return F.concat(ref["projectId"], F.lit("."), ref["datasetId"], F.lit("."), ref["tableId"])


def parse_jobs(jobs: DataFrame) -> DataFrame:
    """One row per distinct job id with the parsed fields used downstream."""
    parsed = jobs.select(
        F.from_json("jobReference", JOB_REF_T)["jobId"].alias("job_id"),
        F.from_json("status", STATUS_T).alias("status"),
        F.from_json("configuration", CONFIG_T).alias("conf"),
        F.from_json("statistics", STATS_T).alias("stats"),
    )
    one = parsed.groupBy("job_id").agg(
        F.any_value("status").alias("status"), F.any_value("conf").alias("conf"),
        F.any_value("stats").alias("stats"))
    q = F.col("stats.query")
    plan = q["queryPlan"]
    last = F.try_element_at(plan, F.lit(-1))
    rows = last["recordsWritten"].try_cast("bigint")
    size = last["shuffleOutputBytes"].try_cast("bigint")
    both = rows.isNotNull() & size.isNotNull()
    has_plan = F.coalesce(F.size(plan) > 0, F.lit(False))
    ddl = F.coalesce(q["statementType"].isin(DDL_TYPES), F.lit(False))
    cache_hit = F.coalesce(q["cacheHit"], F.lit(False))
    error = F.when(~has_plan & ~ddl & ~cache_hit,
                   F.when(F.coalesce(F.col("status.state"), F.lit("")) != "DONE", F.lit("running job"))
                   .otherwise(F.lit("missing queryPlan")))
    return one.select(
        "job_id",
        has_plan.alias("has_plan"), ddl.alias("ddl"), q["cacheHit"].alias("cache_hit"),
        q["totalBytesBilled"].try_cast("bigint").alias("billed"),
        F.when(both, rows).alias("last_rows"), F.when(both, size).alias("last_size"),
        error.alias("error"),
        F.col("status.errorResult").isNotNull().alias("failed"),
        q["referencedTables"].alias("refs"),
        F.col("conf.query.destinationTable").alias("dest"),
        q["statementType"].alias("statement_type"),
        F.col("conf.query.query").alias("sql"),
        F.col("stats.startTime").try_cast("bigint").alias("start_ms"),
        F.col("stats.endTime").try_cast("bigint").alias("end_ms"),
    )


def warehouse_job_stats(jobs: DataFrame) -> DataFrame:
    """Per job: cached, billed bytes, and rows and size of its last stage."""
    j = parse_jobs(jobs)
    has_plan = F.col("has_plan")
    cached = (
        F.when(has_plan, F.lit(False))
        .when(F.col("ddl"), F.lit(False))
        .when(F.coalesce(F.col("cache_hit"), F.lit(False)), F.lit(True))
    )
    return j.select(
        "job_id", cached.alias("cached"),
        F.when(has_plan, F.col("billed")).alias("billed_bytes"),
        F.when(has_plan, F.col("last_rows")).alias("rows"),
        F.when(has_plan, F.col("last_size")).alias("size"),
        "error",
    )


def parse_tables(tables: DataFrame) -> DataFrame:
    """Table metadata: reference parts, name and top-level fields."""
    ref = F.from_json("tableReference", "projectId string, datasetId string, tableId string")
    fields = F.from_json("schema", FIELDS_T)["fields"]
    return tables.select(
        ref["projectId"].alias("project_id"), ref["datasetId"].alias("dataset_id"),
        ref["tableId"].alias("table_id"), ref_text(ref).alias("table"),
        fields.alias("fields"), F.col("numRows").alias("num_rows"), F.col("numBytes").alias("num_bytes"),
    )


def warehouse_table_schemas(tables: DataFrame) -> DataFrame:
    """Per table, its top-level schema fields in order."""
    t = parse_tables(tables)
    empty = F.array().cast("array<struct<name:string,type:string,description:string>>")
    return t.select(
        "table", F.col("fields").isNotNull().alias("has_schema"),
        F.coalesce(F.transform("fields", lambda f: F.struct(f["name"].alias("name"), f["type"].alias("type"),
                                                            f["description"].alias("description"))),
                   empty).alias("fields"),
    )


def _schema_presence(tables: DataFrame) -> DataFrame:
    t = parse_tables(tables)
    return t.select("project_id", "dataset_id", "table_id", F.col("fields").isNotNull().alias("has_schema"))


def warehouse_job_lineage(jobs: DataFrame, tables: DataFrame) -> DataFrame:
    """Per job without error, tables read and written with schema presence
    and output statistics."""
    j = parse_jobs(jobs).where(F.col("error").isNull())
    ins = j.select("job_id", F.explode("refs").alias("r")).select(
        "job_id", F.lit("input").alias("direction"), F.col("r.projectId").alias("project_id"),
        F.col("r.datasetId").alias("dataset_id"), F.col("r.tableId").alias("table_id"),
        F.lit(None).cast("bigint").alias("row_count"), F.lit(None).cast("bigint").alias("size"),
    ).dropDuplicates(["job_id", "project_id", "dataset_id", "table_id"])
    outs = j.where(F.col("dest").isNotNull()).select(
        "job_id", F.lit("output").alias("direction"), F.col("dest.projectId").alias("project_id"),
        F.col("dest.datasetId").alias("dataset_id"), F.col("dest.tableId").alias("table_id"),
        F.col("last_rows").alias("row_count"), F.col("last_size").alias("size"),
    )
    keys = ["project_id", "dataset_id", "table_id"]
    return ins.unionByName(outs).join(_schema_presence(tables), keys, "left").select(
        "job_id", "direction",
        F.concat(F.col("project_id"), F.lit("."), F.col("dataset_id"), F.lit("."), F.col("table_id")).alias("table"),
        F.coalesce(F.col("has_schema"), F.lit(False)).alias("has_schema"), "row_count", "size",
    )


def warehouse_cost_by_table(jobs: DataFrame) -> DataFrame:
    """Billed bytes and job counts attributed to every referenced table."""
    j = parse_jobs(jobs)
    per = j.select("job_id", "cache_hit", "billed", "failed",
                   F.explode(F.array_distinct(F.transform("refs", ref_text))).alias("table"))
    return per.where(F.col("table").isNotNull()).groupBy("table").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count_if(F.coalesce(F.col("cache_hit"), F.lit(False))).alias("n_cached"),
        F.sum(F.coalesce(F.col("billed"), F.lit(0))).cast("bigint").alias("billed_bytes"),
        F.count_if("failed").alias("n_errors"),
    )


def warehouse_jobs_to_lineage(jobs: DataFrame, tables: DataFrame) -> DataFrame:
    """Per job: inputs, output, schemas found, output statistics, error."""
    j = parse_jobs(jobs)
    ok = F.col("error").isNull()
    present = _schema_presence(tables).where("has_schema")
    n_schemas = (
        j.where(ok).select("job_id", F.explode(F.array_distinct("refs")).alias("r"))
        .select("job_id", F.col("r.projectId").alias("project_id"), F.col("r.datasetId").alias("dataset_id"),
                F.col("r.tableId").alias("table_id"))
        .join(present, ["project_id", "dataset_id", "table_id"], "left_semi")
        .groupBy("job_id").agg(F.count(F.lit(1)).alias("n_input_schemas"))
    )
    inputs = F.array_sort(F.array_distinct(F.filter(F.transform("refs", ref_text), lambda x: x.isNotNull())))
    output = F.when(ok, ref_text(F.col("dest")))
    return j.join(n_schemas, "job_id", "left").select(
        "job_id",
        F.when(ok, F.coalesce(inputs, F.array().cast("array<string>"))).otherwise(F.array().cast("array<string>")).alias("inputs"),
        output.alias("output"),
        F.coalesce(F.col("n_input_schemas"), F.lit(0)).cast("int").alias("n_input_schemas"),
        F.when(output.isNotNull(), F.col("last_rows")).alias("output_rows"),
        F.when(output.isNotNull(), F.col("last_size")).alias("output_bytes"),
        F.when(ok, F.col("billed")).alias("billed_bytes"),
        "error",
    )


WAREHOUSE_PRODUCER = "https://github.example/tributary/warehouse"


def warehouse_job_events(jobs: DataFrame, tables: DataFrame) -> DataFrame:
    """One COMPLETE run event per job with its datasets and facets.

    Each table's schema facet is attached where that table is known; a job
    with an error carries the error facet and no datasets.
    """
    from tributary.functions.ids import uuid_from
    from tributary.operators import emit

    j = parse_jobs(jobs)
    t = parse_tables(tables).select("project_id", "dataset_id", "table_id", "fields")
    ok = F.col("error").isNull()
    ins = (
        j.where(ok).select("job_id", F.explode(F.array_distinct("refs")).alias("r"))
        .select("job_id", F.col("r.projectId").alias("project_id"), F.col("r.datasetId").alias("dataset_id"),
                F.col("r.tableId").alias("table_id"))
        .join(t, ["project_id", "dataset_id", "table_id"], "left")
        .select("job_id", F.struct(
            F.lit("bigquery").alias("namespace"),
            F.concat_ws(".", "project_id", "dataset_id", "table_id").alias("name"),
            emit.facets(dataSource=emit.datasource_facet(F.lit("bigquery")),
                        schema=emit.schema_facet(F.col("fields"))).alias("facets"),
            emit.facets().alias("input_facets")).alias("d"))
        .groupBy("job_id").agg(F.array_sort(F.collect_list("d"), _by_name).alias("inputs"))
    )
    dest = j.where(ok & F.col("dest").isNotNull()).select(
        "job_id", F.col("dest.projectId").alias("project_id"), F.col("dest.datasetId").alias("dataset_id"),
        F.col("dest.tableId").alias("table_id"), "last_rows", "last_size").join(
        t, ["project_id", "dataset_id", "table_id"], "left").select(
        "job_id", F.array(F.struct(
            F.lit("bigquery").alias("namespace"),
            F.concat_ws(".", "project_id", "dataset_id", "table_id").alias("name"),
            emit.facets(dataSource=emit.datasource_facet(F.lit("bigquery")),
                        schema=emit.schema_facet(F.col("fields"))).alias("facets"),
            emit.facets(outputStatistics=emit.facet_json(rowCount=F.col("last_rows"), size=F.col("last_size")))
            .alias("output_facets"))).alias("outputs"))
    run_facets = emit.facets(
        bigQuery_job=F.when(ok, emit.facet_json(cached=F.coalesce(F.col("cache_hit"), F.lit(False)),
                                                billedBytes=F.col("billed"))),
        bigQuery_error=F.when(~ok, emit.facet_json(clientError=F.col("error"))),
    )
    rows = j.join(ins, "job_id", "left").join(dest, "job_id", "left").select(
        "job_id", F.lit("COMPLETE").alias("event_type"),
        F.timestamp_millis(F.coalesce("end_ms", "start_ms")).alias("event_ts"),
        uuid_from(F.col("job_id")).alias("run_id"), F.lit("bigquery").alias("job_namespace"),
        F.col("job_id").alias("job_name"), run_facets.alias("run_facets"),
        emit.facets(sql=emit.facet_json(query=F.col("sql"))).alias("job_facets"),
        "inputs", "outputs",
    )
    return emit.build_events(rows, WAREHOUSE_PRODUCER)


def _by_name(a, b):
    return F.when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1).otherwise(0)
