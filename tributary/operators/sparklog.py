"""Spark event logs mined as a table: runs, scans, schemas, output
statistics and run facets of SQL executions across applications.

Each log line is parsed once with a fixed schema.  Plans are recursive, so
plan nodes keep their children as raw JSON and the tree is expanded one
level per step of a driver loop (one step per plan depth, never per row).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import pyhelpers
from tributary.functions.text import snake_case
from tributary.session import checkpoint_root, spread_partitions

LINE_T = (
    "Event string, `Spark Version` string, `App Name` string, executionId bigint, rootExecutionId bigint, "
    "physicalPlanDescription string, sparkPlanInfo string, time bigint, errorMessage string, "
    "`Job ID` bigint, `Stage IDs` array<bigint>, Properties map<string,string>, "
    "`Job Result` struct<Result: string, Exception: struct<Message: string>>, "
    "`Stage ID` bigint, `Stage Attempt ID` bigint, `Task End Reason` struct<Reason: string>, "
    "`Task Info` struct<Index: bigint, Attempt: bigint>, "
    "`Task Metrics` struct<`Output Metrics`: struct<`Bytes Written`: bigint, `Records Written`: bigint>>, "
    "`Spark Properties` map<string,string>, "
    "`Stage Infos` array<struct<`Stage ID`: bigint, "
    "`RDD Info`: array<struct<`RDD ID`: bigint, Name: string, `Parent IDs`: array<bigint>>>>>, "
    "_corrupt_record string"
)
NODE_T = "nodeName string, simpleString string, metadata map<string,string>, children array<string>"

# Root commands that the output rules name, and leaf scans they recognise.
KNOWN_COMMANDS = [
    "InsertIntoHadoopFsRelationCommand", "InsertIntoDataSourceCommand", "InsertIntoHiveTable",
    "InsertIntoDataSourceDirCommand", "InsertIntoHiveDirCommand", "CreateTableCommand",
    "CreateDataSourceTableCommand", "CreateDataSourceTableAsSelectCommand", "CreateHiveTableAsSelectCommand",
    "OptimizedCreateHiveTableAsSelectCommand", "CreateTableLikeCommand", "SaveIntoDataSourceCommand",
    "LoadDataCommand", "AlterTableAddColumnsCommand", "AlterTableRenameCommand", "DropTableCommand",
    "TruncateTableCommand",
]
KNOWN_V2_ROOTS = ["AppendData", "OverwriteByExpression", "OverwritePartitionsDynamic", "ReplaceData",
                  "CreateTableAsSelect", "ReplaceTableAsSelect"]
KNOWN_LEAF_PREFIXES = ["Scan ", "BatchScan", "HiveTableRelation"]

# Environment properties copied into the run facets.
ENV_ALLOW_LIST = [
    "orgId", "spark.databricks.clusterUsageTags.clusterOwnerOrgId", "spark.databricks.notebook.path",
    "spark.databricks.job.type", "spark.databricks.job.id", "spark.databricks.job.runId", "user", "userId",
    "spark.databricks.clusterUsageTags.clusterName", "spark.databricks.clusterUsageTags.azureSubscriptionId",
]

# Lines that are not standard JSON land in _corrupt_record.
STRICT_JSON = {
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

SQL_START = "SQLExecutionStart"
SQL_END = "SQLExecutionEnd"


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def parse_log(lines: DataFrame, spread: bool = False) -> DataFrame:
    """Parseable log records with their app, line number and event kind.

    Each line is parsed once (inside a generator, so filters cannot
    re-evaluate the parse); ``spread`` spreads an input that has fewer
    partitions than cores before parsing.
    """
    if spread:
        lines = spread_partitions(lines)
    rec = F.from_json("line", LINE_T, STRICT_JSON)
    return (
        lines.select("app_id", "line_no", F.inline(F.array(F.struct(rec.alias("r")))))
        .where(F.col("r").isNotNull() & F.col("r._corrupt_record").isNull())
        .select("app_id", "line_no", F.col("r.Event").alias("event"), "r")
    )


def executions(log: DataFrame) -> DataFrame:
    """SQL execution starts: app, execution, its root, start time, plan."""
    return log.where(F.col("event").endswith(SQL_START)).select(
        "app_id", "line_no", F.col("r.executionId").alias("execution_id"),
        F.coalesce(F.col("r.rootExecutionId"), F.col("r.executionId")).alias("root_id"),
        F.col("r.time").alias("start_ms"), F.col("r.physicalPlanDescription").alias("plan"),
        F.col("r.sparkPlanInfo").alias("plan_info"),
    )


def sql_jobs(log: DataFrame) -> DataFrame:
    """Job starts tied to an SQL execution id."""
    return log.where(F.col("event") == "SparkListenerJobStart").select(
        "app_id", "line_no", F.col("r.`Job ID`").alias("job_id"),
        F.col("r.Properties")["spark.sql.execution.id"].try_cast("bigint").alias("execution_id"),
        F.col("r.`Stage IDs`").alias("stage_ids"), F.col("r.Properties").alias("properties"),
    )


def _root_map(ex: DataFrame) -> DataFrame:
    return ex.select("app_id", "execution_id", "root_id").distinct()


def _fold_to_root(df: DataFrame, ex: DataFrame) -> DataFrame:
    """Add root_id to rows keyed by (app_id, execution_id); own id when unknown."""
    return df.join(_root_map(ex), ["app_id", "execution_id"], "left").withColumn(
        "root_id", F.coalesce("root_id", "execution_id"))


def root_nodes(ex: DataFrame) -> DataFrame:
    """Root plan node of each execution, skipping adaptive and codegen wrappers."""
    cur = ex.select("app_id", "execution_id", F.from_json("plan_info", NODE_T).alias("n"))
    wrapper = (F.col("n.nodeName") == "AdaptiveSparkPlan") | F.col("n.nodeName").startswith("WholeStageCodegen")
    done = cur.where(~F.coalesce(wrapper, F.lit(False)))
    todo = _cut(cur.where(F.coalesce(wrapper, F.lit(False))))
    while not todo.isEmpty():
        nxt = todo.select("app_id", "execution_id",
                          F.from_json(F.try_element_at(F.col("n.children"), F.lit(1)), NODE_T).alias("n"))
        done = done.unionByName(nxt.where(~F.coalesce(wrapper, F.lit(False))))
        todo = _cut(nxt.where(F.coalesce(wrapper, F.lit(False))))
    return done.select("app_id", "execution_id", F.col("n.nodeName").alias("root_node"))


def plan_nodes(ex: DataFrame) -> DataFrame:
    """Every node of every execution's plan, with its metadata and child count."""
    level = ex.select("app_id", "execution_id", F.from_json("plan_info", NODE_T).alias("n")).where(
        F.col("n").isNotNull())
    level = _cut(level)
    levels = []
    while not level.isEmpty():
        levels.append(level.select(
            "app_id", "execution_id", F.col("n.nodeName").alias("node_name"),
            F.col("n.metadata").alias("metadata"),
            F.coalesce(F.size("n.children"), F.lit(0)).alias("n_children")))
        level = _cut(level.select("app_id", "execution_id", F.explode("n.children").alias("c")).select(
            "app_id", "execution_id", F.from_json("c", NODE_T).alias("n")).where(F.col("n").isNotNull()))
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def spark_runs(log: DataFrame) -> DataFrame:
    """One run per root SQL execution: name, times and state."""
    ex = executions(log)
    apps = log.where(F.col("event") == "SparkListenerApplicationStart").groupBy("app_id").agg(
        F.min_by(F.col("r.`App Name`"), "line_no").alias("app_name"))
    ends = log.where(F.col("event").endswith(SQL_END)).select(
        "app_id", F.col("r.executionId").alias("execution_id"), F.col("r.time").alias("end_ms"),
        F.coalesce(F.col("r.errorMessage") != "", F.lit(False)).alias("err"))
    ends = _fold_to_root(ends, ex)
    end_state = ends.groupBy("app_id", "root_id").agg(F.bool_or("err").alias("end_failed"))
    own_end = ends.where(F.col("execution_id") == F.col("root_id")).groupBy("app_id", "root_id").agg(
        F.max("end_ms").alias("end_ms"))
    jobs = _fold_to_root(sql_jobs(log).where(F.col("execution_id").isNotNull()), ex)
    job_ends = log.where(F.col("event") == "SparkListenerJobEnd").select(
        "app_id", F.col("r.`Job ID`").alias("job_id"),
        (F.col("r.`Job Result`.Result") == "JobFailed").alias("job_failed"))
    failed_jobs = jobs.join(job_ends, ["app_id", "job_id"]).groupBy("app_id", "root_id").agg(
        F.bool_or("job_failed").alias("job_failed"))
    roots = ex.where(F.col("execution_id") == F.col("root_id")).groupBy("app_id", "execution_id").agg(
        F.min_by("start_ms", "line_no").alias("start_ms"))
    names = root_nodes(ex.where(F.col("execution_id") == F.col("root_id")))
    names = names.groupBy("app_id", "execution_id").agg(F.any_value("root_node").alias("root_node"))
    r = (
        roots.join(names, ["app_id", "execution_id"], "left").join(apps, "app_id", "left")
        .join(own_end.withColumnRenamed("root_id", "execution_id"), ["app_id", "execution_id"], "left")
        .join(end_state.withColumnRenamed("root_id", "execution_id"), ["app_id", "execution_id"], "left")
        .join(failed_jobs.withColumnRenamed("root_id", "execution_id"), ["app_id", "execution_id"], "left")
    )
    state = (
        F.when(F.coalesce("end_failed", F.lit(False)) | F.coalesce("job_failed", F.lit(False)), "FAIL")
        .when(F.col("end_ms").isNotNull(), "COMPLETE").otherwise("RUNNING")
    )
    return r.select(
        "app_id", "execution_id",
        F.concat(snake_case(F.col("app_name")), F.lit("."), snake_case(F.col("root_node"))).alias("job_name"),
        F.timestamp_millis("start_ms").alias("started_at"), F.timestamp_millis("end_ms").alias("ended_at"),
        state.alias("state"),
    )


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])))
def read_schema_fields(schemas: pd.Series) -> pd.Series:
    """Arrow-batched parse of logged ReadSchema strings."""
    return schemas.map(pyhelpers.split_read_schema)


def spark_schemas(log: DataFrame) -> DataFrame:
    """Read schemas of scanned locations, flagged partial."""
    nodes = plan_nodes(executions(log))
    rs = F.col("metadata")["ReadSchema"]
    scans = nodes.where(rs.startswith("struct<")).select(
        "app_id", "execution_id", F.col("metadata")["Location"].alias("location"), rs.alias("read_schema"))
    first = scans.groupBy("app_id", "execution_id", "location").agg(F.min("read_schema").alias("read_schema"))
    return first.select("app_id", "execution_id", "location",
                        read_schema_fields(F.col("read_schema")).alias("fields"), F.lit(True).alias("partial"))


def spark_output_stats(log: DataFrame) -> DataFrame:
    """Records and bytes written per root execution, one successful attempt
    per task index."""
    ex = executions(log)
    jobs = _fold_to_root(sql_jobs(log).where(F.col("execution_id").isNotNull()), ex)
    stages = jobs.select("app_id", "root_id", F.explode("stage_ids").alias("stage_id")).distinct()
    tasks = log.where((F.col("event") == "SparkListenerTaskEnd")
                      & (F.col("r.`Task End Reason`.Reason") == "Success")).select(
        "app_id", "line_no", F.col("r.`Stage ID`").alias("stage_id"),
        F.col("r.`Stage Attempt ID`").alias("stage_attempt"), F.col("r.`Task Info`.Index").alias("task_index"),
        F.col("r.`Task Metrics`.`Output Metrics`.`Records Written`").alias("records"),
        F.col("r.`Task Metrics`.`Output Metrics`.`Bytes Written`").alias("bytes"))
    once = tasks.groupBy("app_id", "stage_id", "stage_attempt", "task_index").agg(
        F.min_by(F.struct("records", "bytes"), "line_no").alias("m"))
    per_run = once.join(stages, ["app_id", "stage_id"]).groupBy("app_id", "root_id").agg(
        F.sum(F.coalesce("m.records", F.lit(0))).alias("row_count"),
        F.sum(F.coalesce("m.bytes", F.lit(0))).alias("size"))
    runs = jobs.select("app_id", "root_id").distinct()
    return runs.join(per_run, ["app_id", "root_id"], "left").select(
        "app_id", F.col("root_id").alias("execution_id"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))


def spark_unknown_nodes(log: DataFrame) -> DataFrame:
    """Roots and leaves of plans that no naming rule recognises."""
    ex = executions(log)
    roots = root_nodes(ex)
    known_root = F.col("root_node").isin([f"Execute {c}" for c in KNOWN_COMMANDS] + KNOWN_V2_ROOTS)
    unknown_roots = roots.where(~F.coalesce(known_root, F.lit(False)) & F.col("root_node").isNotNull()).select(
        "app_id", "execution_id", F.lit("root").alias("role"), F.col("root_node").alias("node"))
    leaves = plan_nodes(ex).where(F.col("n_children") == 0)
    name = F.col("node_name")
    known_leaf = F.lit(False)
    for p in KNOWN_LEAF_PREFIXES:
        known_leaf = known_leaf | name.startswith(p)
    known_leaf = known_leaf | (name == "LocalTableScan")
    unknown_leaves = leaves.where(~F.coalesce(known_leaf, F.lit(False)) & name.isNotNull()).select(
        "app_id", "execution_id", F.lit("leaf").alias("role"), name.alias("node"))
    return unknown_roots.unionByName(unknown_leaves).distinct()


def spark_run_facets(log: DataFrame) -> DataFrame:
    """Per root execution: error, Spark version, plan and allowed environment."""
    ex = executions(log)
    versions = log.where(F.col("event") == "SparkListenerLogStart").groupBy("app_id").agg(
        F.min_by(F.col("r.`Spark Version`"), "line_no").alias("spark_version"))
    roots = ex.where(F.col("execution_id") == F.col("root_id")).groupBy("app_id", "execution_id").agg(
        F.min_by("plan", "line_no").alias("plan"))
    ends = _fold_to_root(log.where(F.col("event").endswith(SQL_END)).select(
        "app_id", "line_no", F.col("r.executionId").alias("execution_id"), F.col("r.errorMessage").alias("msg")), ex)
    end_err = ends.where(F.coalesce(F.col("msg") != "", F.lit(False))).groupBy("app_id", "root_id").agg(
        F.min_by("msg", "line_no").alias("end_error"))
    jobs = _fold_to_root(sql_jobs(log).where(F.col("execution_id").isNotNull()), ex)
    job_ends = log.where((F.col("event") == "SparkListenerJobEnd")
                         & (F.col("r.`Job Result`.Result") == "JobFailed")).select(
        "app_id", F.col("line_no").alias("end_line"), F.col("r.`Job ID`").alias("job_id"),
        F.col("r.`Job Result`.Exception.Message").alias("job_error"))
    job_err = jobs.join(job_ends, ["app_id", "job_id"]).groupBy("app_id", "root_id").agg(
        F.min_by("job_error", "end_line").alias("job_error"))
    first_job = jobs.groupBy("app_id", "root_id").agg(F.min_by("properties", "line_no").alias("props"))
    allowed = F.array(*[F.lit(k) for k in ENV_ALLOW_LIST])
    env = F.map_filter(F.coalesce("props", F.create_map().cast("map<string,string>")),
                       lambda k, v: F.array_contains(allowed, k) & v.isNotNull())
    r = (
        roots.join(versions, "app_id", "left")
        .join(end_err.withColumnRenamed("root_id", "execution_id"), ["app_id", "execution_id"], "left")
        .join(job_err.withColumnRenamed("root_id", "execution_id"), ["app_id", "execution_id"], "left")
        .join(first_job.withColumnRenamed("root_id", "execution_id"), ["app_id", "execution_id"], "left")
    )
    return r.select("app_id", "execution_id", "spark_version", "plan",
                    F.coalesce("end_error", "job_error").alias("error_message"), env.alias("env"))


# Root command -> (how its target is named, lifecycle change).  OVERWRITE
# applies only when the command ran in overwrite mode.
OUTPUT_RULES = [
    ("Execute InsertIntoHadoopFsRelationCommand", "path", "OVERWRITE_IF_OVERWRITE"),
    ("Execute InsertIntoDataSourceDirCommand", "path", "OVERWRITE_IF_OVERWRITE"),
    ("Execute InsertIntoHiveDirCommand", "path", "OVERWRITE_IF_OVERWRITE"),
    ("Execute InsertIntoHiveTable", "table", "OVERWRITE_IF_OVERWRITE"),
    ("Execute InsertIntoDataSourceCommand", "table", "OVERWRITE_IF_OVERWRITE"),
    ("Execute SaveIntoDataSourceCommand", "path", "OVERWRITE_IF_OVERWRITE"),
    ("Execute CreateTableCommand", "table", "CREATE"),
    ("Execute CreateDataSourceTableCommand", "table", "CREATE"),
    ("Execute CreateDataSourceTableAsSelectCommand", "table", "CREATE"),
    ("Execute CreateHiveTableAsSelectCommand", "table", "CREATE"),
    ("Execute OptimizedCreateHiveTableAsSelectCommand", "table", "OVERWRITE_IF_OVERWRITE"),
    ("Execute CreateTableLikeCommand", "table", "CREATE"),
    ("Execute LoadDataCommand", "table", None),
    ("Execute AlterTableAddColumnsCommand", "table", None),
    ("Execute AlterTableRenameCommand", "table", "RENAME"),
    ("Execute DropTableCommand", "table", "DROP"),
    ("Execute TruncateTableCommand", "table", "TRUNCATE"),
    ("AppendData", "table", None),
    ("OverwriteByExpression", "table", "OVERWRITE"),
    ("OverwritePartitionsDynamic", "table", "OVERWRITE"),
    ("ReplaceData", "table", None),
    ("CreateTableAsSelect", "table", "CREATE"),
    ("ReplaceTableAsSelect", "table", "OVERWRITE"),
]

LOCATION_PATHS = r"^[A-Za-z]+\((\d+) paths\)\[(.*)\]$"


def app_settings(log: DataFrame) -> DataFrame:
    """Per application: name, warehouse folder and first metastore."""
    props = log.where(F.col("event") == "SparkListenerEnvironmentUpdate").select(
        "app_id", "line_no", F.col("r.`Spark Properties`").alias("p"))
    env = props.groupBy("app_id").agg(F.min_by("p", "line_no").alias("p"))
    apps = log.where(F.col("event") == "SparkListenerApplicationStart").groupBy("app_id").agg(
        F.min_by(F.col("r.`App Name`"), "line_no").alias("app_name"))
    return apps.join(env, "app_id", "full").select(
        "app_id", "app_name", F.col("p")["spark.sql.warehouse.dir"].alias("warehouse"),
        F.split(F.col("p")["spark.hadoop.hive.metastore.uris"], ",")[0].alias("metastore"))


def _file_root(path: Column) -> Column:
    """The table root of a file or partition folder: without file name and key=value folders."""
    last = F.regexp_extract(path, r"([^/]+)$", 1)
    is_file = last.contains(".") & ~last.contains("=")
    folder = F.when(is_file, F.regexp_replace(path, r"/[^/]+$", "")).otherwise(path)
    return F.regexp_replace(folder, r"(/[^/=]+=[^/]*)+/?$", "")


# A scan that names its table: file formats, Hive and catalog (V2) tables.
TABLE_SCAN = r"^(?:Scan \w+|BatchScan) ([^\s/()]+\.[^\s/()]+)\s*$"


def _table_dataset(parts: Column) -> tuple[Column, Column, Column]:
    """(namespace, name) of a table given as [.., database, table], and whether it is known.

    That is ``database.table`` of the application's metastore, or without one
    its default folder in the warehouse; reads and writes give the same."""
    from tributary.operators.naming import path_namespace_name

    database, table = F.try_element_at(parts, F.lit(-2)), F.try_element_at(parts, F.lit(-1))
    has_metastore = F.col("metastore").isNotNull()
    host = F.regexp_extract("metastore", r"^[^:/]+://([^/]*)", 1)
    namespace, name = path_namespace_name(F.concat("warehouse", F.lit("/"), database, F.lit(".db/"), table))
    known = F.size(parts) >= 2
    return (F.when(known, F.when(has_metastore, F.concat(F.lit("hive://"), host)).otherwise(namespace)),
            F.when(known, F.when(has_metastore, F.concat(database, F.lit("."), table)).otherwise(name)), known)


def spark_inputs(log: DataFrame) -> DataFrame:
    """Datasets each run read, with a flag when the logged path list was cut short.

    Scans of named tables give the table where the application has a
    metastore or the log has no paths; other file scans give table folders,
    and JDBC scans the remote table."""
    from tributary.operators.naming import clean_jdbc_url, path_namespace_name

    ex = executions(log)
    nodes = _fold_to_root(plan_nodes(ex), ex).join(app_settings(log).drop("app_name"), "app_id", "left")
    loc = F.col("metadata")["Location"]
    table = F.regexp_extract("node_name", TABLE_SCAN, 1)
    by_table = (table != "") & (F.col("metastore").isNotNull() | loc.isNull())
    table_ns, table_name, _ = _table_dataset(F.split(table, r"\."))
    tables = nodes.where(by_table).select(
        "app_id", "root_id", table_ns.alias("namespace"), table_name.alias("name"),
        F.lit("table").alias("source"), F.lit(False).alias("incomplete")).where("name is not null")
    files = nodes.where(loc.isNotNull() & ~by_table).select(
        "app_id", "root_id", F.regexp_extract(loc, LOCATION_PATHS, 1).try_cast("int").alias("n_paths"),
        F.split(F.regexp_extract(loc, LOCATION_PATHS, 2), ", ").alias("paths"))
    files = files.select(
        "app_id", "root_id", F.explode("paths").alias("path"),
        (F.array_contains("paths", "...") | (F.size("paths") < F.col("n_paths"))).alias("incomplete"))
    files = files.where((F.col("path") != "...") & (F.col("path") != ""))
    ns, name = path_namespace_name(_file_root(F.col("path")))
    file_rows = files.select("app_id", "root_id", ns.alias("namespace"), name.alias("name"),
                             F.lit("file").alias("source"), "incomplete")
    jdbc_table = F.regexp_extract("node_name", r"JDBCRelation\((.*?)\)", 1)
    jdbc = nodes.where(F.col("node_name").contains("JDBCRelation")).select(
        "app_id", "root_id", clean_jdbc_url(F.col("metadata")["url"]).alias("namespace"),
        F.when(jdbc_table != "", jdbc_table).otherwise(F.lit("COMPLEX")).alias("name"),
        F.lit("jdbc").alias("source"), F.lit(False).alias("incomplete"))
    return (
        file_rows.unionByName(jdbc).unionByName(tables)
        .groupBy("app_id", F.col("root_id").alias("execution_id"), "namespace", "name", "source")
        .agg(F.bool_or("incomplete").alias("incomplete"))
    )


def spark_outputs(log: DataFrame) -> DataFrame:
    """The dataset each root execution wrote and its lifecycle change; a renamed table has its new name and the previous one."""
    from tributary.operators.naming import path_namespace_name

    spark = log.sparkSession
    ex = executions(log).where(F.col("execution_id") == F.col("root_id"))
    roots = root_nodes(ex)
    info = ex.select("app_id", "execution_id", F.from_json("plan_info", NODE_T).alias("n"), "plan")
    simple = F.col("n.simpleString")
    args = F.regexp_extract(F.col("plan"), r"Arguments: ([^\n]*)", 1)
    rules = spark.createDataFrame(OUTPUT_RULES, "root_node string, target string, lifecycle string")
    r = roots.join(F.broadcast(rules), "root_node").join(info, ["app_id", "execution_id"]).join(
        app_settings(log), "app_id", "left")
    path = F.trim(F.split(F.regexp_replace(simple, r"^\S+\s+\S+\s*", ""), ",")[0])
    path = F.when(path != "", path).otherwise(F.trim(F.split(args, ",")[0]))
    quoted = r"(`[^`]+`(?:\.`[^`]+`)*)"
    idents = F.concat(F.regexp_extract_all(F.coalesce(simple, F.lit("")), F.lit(quoted), 1), F.regexp_extract_all(args, F.lit(quoted), 1))
    names = F.transform(F.array_distinct(idents), lambda ident: F.split(F.regexp_replace(ident, "`", ""), r"\."))
    old, new = F.get(names, F.lit(0)), F.get(names, F.lit(1))
    renamed = (F.col("lifecycle") == "RENAME") & new.isNotNull()
    # a new name without a database stays in that of the old one
    new = F.when(F.size(new) > 1, new).otherwise(F.concat(F.slice(old, 1, F.size(old) - 1), new))
    table_ns, table_name, has_table = _table_dataset(F.when(renamed, new).otherwise(old))
    old_name = F.when(renamed, _table_dataset(old)[1])
    p_ns, p_name = path_namespace_name(path)
    is_path = F.col("target") == "path"
    overwrite = F.lower(F.coalesce(args, simple)).contains("overwrite")
    lifecycle = F.when(F.col("lifecycle") == "OVERWRITE_IF_OVERWRITE",
                       F.when(overwrite, F.lit("OVERWRITE"))).otherwise(F.col("lifecycle"))
    return r.select(
        "app_id", "execution_id", "root_node",
        F.when(is_path, p_ns).when(has_table, table_ns).alias("namespace"),
        F.when(is_path, p_name).when(has_table, table_name).alias("name"),
        lifecycle.alias("lifecycle"), old_name.alias("previous_name"),
    )


def spark_rdd_lineage(log: DataFrame) -> DataFrame:
    """Jobs outside SQL executions: the file-backed ancestors of the job's
    final RDD and a job name chained from the RDD names."""
    from tributary.operators.naming import path_namespace_name

    jobs = log.where((F.col("event") == "SparkListenerJobStart")
                     & F.col("r.Properties")["spark.sql.execution.id"].isNull())
    infos = F.col("r.`Stage Infos`")
    rdds = jobs.select("app_id", F.col("r.`Job ID`").alias("job_id"), F.explode(infos).alias("s")).select(
        "app_id", "job_id", F.explode("s.`RDD Info`").alias("d")).select(
        "app_id", "job_id", F.col("d.`RDD ID`").alias("rdd_id"), F.col("d.Name").alias("rdd_name"),
        F.col("d.`Parent IDs`").alias("parents")).dropDuplicates(["app_id", "job_id", "rdd_id"])
    per_job = rdds.groupBy("app_id", "job_id").agg(
        F.array_sort(F.collect_list(F.struct("rdd_id", "rdd_name", "parents"))).alias("chain"))
    def is_path(n: Column) -> Column:
        return n.contains("://") | n.startswith("/")

    names = F.transform(F.reverse("chain"), lambda d: F.when(
        is_path(d["rdd_name"]), F.regexp_extract(d["rdd_name"], r"([^/]+)/?$", 1)).otherwise(
        snake_case(F.regexp_replace(d["rdd_name"], r"RDD$", ""))))
    collapsed = F.filter(names, lambda n, i: (i == 0) | (n != F.try_element_at(names, i)))
    settings = app_settings(log).select("app_id", "app_name")
    files = rdds.where(is_path(F.col("rdd_name")) & (F.size("parents") == 0))
    ns, name = path_namespace_name(_file_root(F.col("rdd_name")))
    out = files.select("app_id", "job_id", ns.alias("namespace"), name.alias("name")).distinct()
    return out.join(per_job, ["app_id", "job_id"]).join(settings, "app_id", "left").select(
        "app_id", "job_id",
        F.concat(snake_case(F.col("app_name")), F.lit("."), F.array_join(collapsed, "_")).alias("job_name"),
        "namespace", "name")


SPARK_PRODUCER = "https://github.example/tributary/spark"


def spark_log_events(log: DataFrame) -> DataFrame:
    """START and COMPLETE or FAIL events of each root execution, with its
    inputs, outputs (lifecycle change, written records and bytes) and
    run facets (Spark version, error)."""
    from tributary.functions.ids import uuid_from
    from tributary.operators import emit

    runs = spark_runs(log)
    facets = spark_run_facets(log).select("app_id", "execution_id", "spark_version", "error_message")
    ins = spark_inputs(log).groupBy("app_id", "execution_id").agg(F.collect_list(F.struct(
        "namespace", "name", emit.facets(dataSource=emit.datasource_facet(F.col("namespace"))).alias("facets"),
        emit.facets().alias("input_facets"))).alias("inputs"))
    stats = spark_output_stats(log)
    outs = spark_outputs(log).where(F.col("name").isNotNull()).join(stats, ["app_id", "execution_id"], "left")
    outs = outs.groupBy("app_id", "execution_id").agg(F.collect_list(F.struct(
        "namespace", "name",
        emit.facets(dataSource=emit.datasource_facet(F.col("namespace")),
                    lifecycleStateChange=emit.facet_json(
                        lifecycleStateChange=F.col("lifecycle"),
                        previousIdentifier=F.when(F.col("previous_name").isNotNull(), F.struct(
                            F.col("previous_name").alias("name"), F.col("namespace").alias("namespace"))))).alias("facets"),
        emit.facets(outputStatistics=emit.facet_json(rowCount=F.col("row_count"), size=F.col("size")))
        .alias("output_facets"))).alias("outputs"))
    r = runs.join(facets, ["app_id", "execution_id"], "left").join(ins, ["app_id", "execution_id"], "left").join(
        outs, ["app_id", "execution_id"], "left")
    end_type = F.when(F.col("state") == "FAIL", "FAIL").when(F.col("state") == "COMPLETE", "COMPLETE")
    rows = r.select(
        "app_id", "execution_id", "job_name", "inputs", "outputs", "spark_version", "error_message",
        F.explode(F.filter(F.array(
            F.struct(F.lit("START").alias("event_type"), F.col("started_at").alias("event_ts")),
            F.struct(end_type.alias("event_type"), F.col("ended_at").alias("event_ts"))),
            lambda e: e["event_type"].isNotNull())).alias("e"))
    rows = rows.select(
        "app_id", "execution_id", F.col("e.event_type").alias("event_type"), F.col("e.event_ts").alias("event_ts"),
        uuid_from(F.col("app_id"), F.col("execution_id")).alias("run_id"), F.lit("spark").alias("job_namespace"),
        "job_name",
        emit.facets(spark_version=emit.facet_json(version=F.col("spark_version")),
                    **{"spark.exception": F.when(F.col("e.event_type") == "FAIL",
                                                 emit.facet_json(message=F.col("error_message")))}).alias("run_facets"),
        emit.facets().alias("job_facets"),
        F.coalesce("inputs", F.array().cast(emit.INPUT_T)).cast(emit.INPUT_T).alias("inputs"),
        F.coalesce("outputs", F.array().cast(emit.OUTPUT_T)).cast(emit.OUTPUT_T).alias("outputs"),
    )
    return emit.build_events(rows, SPARK_PRODUCER).select(
        "app_id", "execution_id", "run_id", "event_type", "event_ts", "job_name",
        F.size("inputs").alias("n_inputs"), F.size("outputs").alias("n_outputs"), "payload")
