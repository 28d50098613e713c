"""dbt artifacts (manifest, run results, catalog) of many invocations at once.

Each artifact file is parsed once with a fixed schema; maps keep the file's
key order, which column order relies on.  Every join carries the artifact
set (the directory the files came from), so invocations that reuse node ids
stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.timefmt import iso_timestamp

META_T = "struct<dbt_schema_version: string, dbt_version: string, generated_at: string, invocation_id: string, adapter_type: string>"
COLUMN_T = "struct<name: string, description: string, data_type: string>"
NODE_T = (
    "struct<unique_id: string, resource_type: string, database: string, schema: string, name: string, "
    f"alias: string, compiled_sql: string, columns: map<string,{COLUMN_T}>, "
    "test_metadata: struct<name: string, kwargs: struct<column_name: string>>>"
)
MANIFEST_T = f"metadata {META_T}, nodes map<string,{NODE_T}>, sources map<string,{NODE_T}>, parent_map map<string,array<string>>"
TIMING_T = "struct<name: string, started_at: string, completed_at: string>"
RESULTS_T = (
    f"metadata {META_T}, args struct<which: string>, "
    f"results array<struct<unique_id: string, status: string, timing: array<{TIMING_T}>>>"
)
ENTRY_T = (
    "struct<unique_id: string, columns: map<string,struct<name: string, type: string, index: int>>, "
    "stats: map<string,struct<id: string, value: string>>>"
)
CATALOG_T = f"metadata {META_T}, nodes map<string,{ENTRY_T}>, sources map<string,{ENTRY_T}>"
COMMANDS = ["run", "test", "build"]


def _version(meta: Column) -> Column:
    return F.regexp_extract(meta["dbt_schema_version"], r"v(\d+)\.json$", 1).try_cast("int")


def _files(files: DataFrame, name: str, schema: str) -> DataFrame:
    """Parsed artifacts of one kind, one row per artifact set."""
    return (
        files.where(F.col("file_name") == name)
        .groupBy("artifact_set").agg(F.any_value("content").alias("content"), F.any_value("project").alias("project"))
        .select("artifact_set", "project", F.from_json("content", schema).alias("doc"))
    )


class DbtArtifacts:
    """Parsed artifacts of many invocations plus per-set facts."""

    def __init__(self, files: DataFrame):
        self.manifests = _files(files, "manifest.json", MANIFEST_T).select(
            "artifact_set", F.col("doc").alias("m"))
        self.results = _files(files, "run_results.json", RESULTS_T).select(
            "artifact_set", "project", F.col("doc").alias("r"))
        self.catalogs = _files(files, "catalog.json", CATALOG_T).select("artifact_set", F.col("doc").alias("c"))
        sets = files.select("artifact_set", "project").groupBy("artifact_set").agg(
            F.any_value("project").alias("project"))
        mv = _version(F.col("m.metadata"))
        rv = _version(F.col("r.metadata"))
        cv = _version(F.col("c.metadata"))
        info = (
            sets.join(self.manifests, "artifact_set", "left")
            .join(self.results.drop("project"), "artifact_set", "left")
            .join(self.catalogs, "artifact_set", "left")
            .select(
                "artifact_set", "project",
                mv.alias("manifest_version"), rv.alias("results_version"), cv.alias("catalog_version"),
                F.col("r.args.which").alias("command"),
                F.col("r.metadata.generated_at").alias("generated_at"),
                F.col("m.metadata.adapter_type").alias("adapter"),
                F.map_keys("m.nodes").alias("_node_keys"),
                F.size("r.results").alias("_n_results"),
            )
        )
        accepted = F.coalesce((F.col("manifest_version") >= 2) & (F.col("results_version") >= 2)
                              & F.col("command").isin(COMMANDS), F.lit(False))
        self.sets = info.withColumn("accepted", accepted).withColumn(
            "catalog_used", accepted & F.coalesce(F.col("catalog_version") >= 1, F.lit(False)))

    def accepted(self, commands: list[str]) -> DataFrame:
        return self.sets.where(F.col("accepted") & F.col("command").isin(commands)).select(
            "artifact_set", "project", "command", "generated_at", "adapter", "catalog_used")

    def nodes(self, which: str = "nodes") -> DataFrame:
        """(artifact_set, unique_id, node) of manifest nodes or sources."""
        return self.manifests.select("artifact_set", F.explode(f"m.{which}").alias("unique_id", "node"))

    def all_nodes(self) -> DataFrame:
        return self.nodes("nodes").unionByName(self.nodes("sources"))

    def parents(self) -> DataFrame:
        return self.manifests.select("artifact_set", F.explode("m.parent_map").alias("unique_id", "parents"))

    def run_results(self) -> DataFrame:
        return self.results.select("artifact_set", F.explode("r.results").alias("res")).select(
            "artifact_set", F.col("res.unique_id").alias("unique_id"), F.col("res.status").alias("status"),
            F.col("res.timing").alias("timing"))


def dataset_name(node: Column) -> Column:
    """database.schema.name of a node (not its alias)."""
    return F.concat(node["database"], F.lit("."), node["schema"], F.lit("."), node["name"])


def read_dbt(files: DataFrame) -> DataFrame:
    """Per artifact set: versions, command, acceptance and contents."""
    a = DbtArtifacts(files)
    s = a.sets
    warn = F.col("accepted") & (
        F.coalesce(F.col("manifest_version") > 4, F.lit(False))
        | F.coalesce(F.col("results_version") > 4, F.lit(False))
        | F.coalesce(F.col("catalog_version") > 1, F.lit(False)))
    keys = F.col("_node_keys")
    return s.select(
        "artifact_set", "manifest_version", "results_version", "catalog_version", "command", "accepted",
        warn.alias("warning"), "catalog_used",
        F.size(F.filter(keys, lambda k: k.startswith("model."))).cast("int").alias("n_models"),
        F.size(F.filter(keys, lambda k: k.startswith("test."))).cast("int").alias("n_tests"),
        F.col("_n_results").cast("int").alias("n_results"),
    )


def _executed_models(a: DbtArtifacts, commands: list[str]) -> DataFrame:
    return (
        a.run_results().where(F.col("unique_id").startswith("model."))
        .join(a.accepted(commands), "artifact_set")
    )


def dbt_model_inputs(files: DataFrame) -> DataFrame:
    """Models and sources each executed model reads."""
    a = DbtArtifacts(files)
    models = _executed_models(a, ["run", "build"]).where(F.col("status") != "skipped").select(
        "artifact_set", "unique_id").distinct()
    nodes = a.all_nodes()
    parent_rows = a.parents().join(models, ["artifact_set", "unique_id"], "left_semi").select(
        "artifact_set", "unique_id", F.explode("parents").alias("parent"))
    model_nodes = nodes.select("artifact_set", "unique_id", dataset_name(F.col("node")).alias("model"))
    inputs = nodes.select("artifact_set", F.col("unique_id").alias("parent"),
                          dataset_name(F.col("node")).alias("input"))
    return (
        parent_rows.where(F.col("parent").startswith("model.") | F.col("parent").startswith("source."))
        .join(inputs, ["artifact_set", "parent"])
        .join(model_nodes, ["artifact_set", "unique_id"])
        .select("artifact_set", "model", "input").distinct()
    )


def dbt_schemas(files: DataFrame) -> DataFrame:
    """Schema fields per model or source: catalog columns with manifest
    descriptions, else manifest columns."""
    a = DbtArtifacts(files)
    acc = a.accepted(COMMANDS).select("artifact_set", "catalog_used")
    models = a.nodes("nodes").where(F.col("unique_id").startswith("model.")).withColumn("kind", F.lit("nodes"))
    sources = a.nodes("sources").withColumn("kind", F.lit("sources"))
    nodes = models.unionByName(sources).join(acc, "artifact_set")
    cat = a.catalogs.select("artifact_set", F.col("c.nodes").alias("nodes"), F.col("c.sources").alias("sources"))
    cat_entries = (
        cat.select("artifact_set", F.explode("nodes").alias("unique_id", "entry"), F.lit("nodes").alias("kind"))
        .unionByName(cat.select("artifact_set", F.explode("sources").alias("unique_id", "entry"),
                                F.lit("sources").alias("kind")))
    )
    joined = nodes.join(cat_entries, ["artifact_set", "unique_id", "kind"], "left")
    from_catalog = F.col("catalog_used") & F.col("entry").isNotNull()
    mcols = F.map_values(F.col("node.columns"))
    desc = F.map_from_entries(F.transform(F.filter(mcols, lambda c: c["name"].isNotNull()),
                                          lambda c: F.struct(c["name"], c["description"])))
    cat_fields = F.transform(F.map_values(F.col("entry.columns")), lambda c: F.struct(
        c["name"].alias("name"), c["type"].alias("type"),
        F.try_element_at(desc, c["name"]).alias("description")))
    man_fields = F.transform(mcols, lambda c: F.struct(
        c["name"].alias("name"), c["data_type"].alias("type"), c["description"].alias("description")))
    empty = F.array().cast("array<struct<name:string,type:string,description:string>>")
    return joined.select(
        "artifact_set", "unique_id", from_catalog.alias("from_catalog"),
        F.coalesce(F.when(from_catalog, cat_fields).otherwise(man_fields), empty).alias("fields"),
    )


def _first_nonzero(stats: Column, keys: list[str]) -> Column:
    out = F.lit(None).cast("double")
    for k in reversed(keys):
        v = F.try_element_at(stats, F.lit(k))["value"].try_cast("double")
        out = F.when(v.isNotNull() & (v != 0), v).otherwise(out)
    return out


def dbt_output_stats(files: DataFrame) -> DataFrame:
    """Output row count and size per catalogued model."""
    a = DbtArtifacts(files)
    acc = a.accepted(COMMANDS).where("catalog_used").select("artifact_set", "adapter")
    entries = a.catalogs.select("artifact_set", F.explode("c.nodes").alias("unique_id", "entry")).where(
        F.col("unique_id").startswith("model.")).join(acc, "artifact_set")
    stats = F.col("entry.stats")
    rows = _first_nonzero(stats, ["num_rows", "row_count", "rows"])
    size = _first_nonzero(stats, ["num_bytes", "bytes", "size"])
    size = F.when((F.col("adapter") == "redshift") & size.isNotNull(), rows * F.lit(1048576.0)).otherwise(size)
    return entries.where(rows.isNotNull()).select(
        "artifact_set", "unique_id", rows.cast("bigint").alias("row_count"), size.cast("bigint").alias("size"))


def _execute_timing(timing: Column) -> Column:
    return F.try_element_at(F.filter(timing, lambda t: t["name"] == "execute"), F.lit(1))


def model_run_rows(a: DbtArtifacts) -> DataFrame:
    """START/COMPLETE/FAIL rows of executed models (no rows when skipped)."""
    res = _executed_models(a, ["run", "build"])
    nodes = a.nodes("nodes").select("artifact_set", "unique_id", "node")
    res = res.join(nodes, ["artifact_set", "unique_id"])
    ex = _execute_timing(F.col("timing"))
    status = F.col("status")
    def row(kind: str, t: Column) -> Column:
        return F.struct(F.lit(kind).alias("event_type"), t.alias("t"))

    rows = (
        F.when(status == "success", F.array(row("START", ex["started_at"]), row("COMPLETE", ex["completed_at"])))
        .when(status == "error", F.array(row("START", ex["started_at"]), row("FAIL", ex["completed_at"])))
    )
    job = F.concat(F.col("node.database"), F.lit("."), F.col("node.schema"), F.lit("."),
                   F.regexp_replace("unique_id", r"^model\.", ""),
                   F.when(F.col("command") == "build", F.lit(".build.run")).otherwise(F.lit("")))
    return res.where(rows.isNotNull()).select(
        "artifact_set", "project", "unique_id", "node", "command", "status",
        F.inline(rows), job.alias("job_name"))


def dbt_run_events(files: DataFrame) -> DataFrame:
    """Run events of executed dbt models."""
    rows = model_run_rows(DbtArtifacts(files))
    return rows.select(
        "artifact_set", "unique_id", "event_type", iso_timestamp(F.col("t")).alias("event_ts"),
        F.lit("dbt").alias("job_namespace"), "job_name",
        F.when(F.col("event_type") != "FAIL", dataset_name(F.col("node"))).alias("output"),
    )


def test_results(a: DbtArtifacts) -> DataFrame:
    """Test results of accepted test/build sets attached to the last model
    or source among their parents."""
    tests = a.run_results().where(F.col("unique_id").startswith("test.")).join(
        a.accepted(["test", "build"]), "artifact_set")
    parents = a.parents().select(
        "artifact_set", "unique_id",
        F.try_element_at(F.filter("parents", lambda p: p.startswith("model.") | p.startswith("source.")), F.lit(-1))
        .alias("model"))
    test_nodes = a.nodes("nodes").select("artifact_set", "unique_id", F.col("node").alias("test_node"))
    return (
        tests.join(parents, ["artifact_set", "unique_id"]).where(F.col("model").isNotNull())
        .join(test_nodes, ["artifact_set", "unique_id"], "left")
        .select(
            "artifact_set", "project", "command", "generated_at", F.col("unique_id").alias("test_id"), "model",
            F.coalesce(F.col("test_node.test_metadata.name"), F.col("test_node.name")).alias("assertion"),
            F.col("test_node.test_metadata.kwargs.column_name").alias("column"),
            F.coalesce(F.col("status") == "pass", F.lit(False)).alias("success"),
        )
    )


def dbt_assertions(files: DataFrame) -> DataFrame:
    """Each test result as an assertion on the model or source it tests."""
    return test_results(DbtArtifacts(files)).select(
        "artifact_set", "test_id", "model", "assertion", "column", "success")


def dbt_test_events(files: DataFrame) -> DataFrame:
    """One START and COMPLETE pair per tested model or source."""
    a = DbtArtifacts(files)
    per = test_results(a).groupBy("artifact_set", "model").agg(
        F.any_value("command").alias("command"), F.any_value("generated_at").alias("generated_at"),
        F.count(F.lit(1)).cast("int").alias("n_assertions"),
        F.count_if(~F.col("success")).cast("int").alias("n_failed"))
    nodes = a.all_nodes().select("artifact_set", F.col("unique_id").alias("model"), "node")
    per = per.join(nodes, ["artifact_set", "model"], "left")
    job = F.concat(F.col("node.database"), F.lit("."), F.col("node.schema"), F.lit("."),
                   F.regexp_replace("model", r"^model\.", ""),
                   F.when(F.col("command") == "build", F.lit(".build.test")).otherwise(F.lit("")))
    return per.select(
        "artifact_set", F.col("model").alias("unique_id"),
        F.explode(F.array(F.lit("START"), F.lit("COMPLETE"))).alias("event_type"),
        iso_timestamp(F.col("generated_at")).alias("event_ts"), F.lit("dbt").alias("job_namespace"),
        job.alias("job_name"), dataset_name(F.col("node")).alias("input"), "n_assertions", "n_failed",
    )


def dbt_invocation_events(files: DataFrame) -> DataFrame:
    """START and COMPLETE of the enclosing run of each dbt invocation."""
    a = DbtArtifacts(files)
    res = a.results.where(F.col("r.args.which").isin(COMMANDS))
    starts = F.transform(
        F.flatten(F.transform(F.coalesce("r.results", F.array()), lambda x: F.coalesce(x["timing"], F.array().cast(f"array<{TIMING_T}>")))),
        lambda t: iso_timestamp(t["started_at"]))
    earliest = F.array_min(F.filter(starts, lambda t: t.isNotNull()))
    generated = iso_timestamp(F.col("r.metadata.generated_at"))
    command = F.col("r.args.which")
    n_child = F.when(command.isin("run", "build"), F.size(F.filter(
        F.coalesce("r.results", F.array()),
        lambda x: x["unique_id"].startswith("model.") & x["status"].isin("success", "error")))).otherwise(F.lit(0))
    return res.select(
        "artifact_set",
        F.inline(F.array(
            F.struct(F.lit("START").alias("event_type"), F.coalesce(earliest, generated).alias("event_ts")),
            F.struct(F.lit("COMPLETE").alias("event_type"), generated.alias("event_ts")))),
        F.lit("dbt").alias("job_namespace"),
        F.concat(F.lit("dbt-run-"), F.col("project")).alias("job_name"),
        n_child.cast("int").alias("n_child_events"),
    )


def dbt_test_health(files: DataFrame) -> DataFrame:
    """Test outcomes per project and tested node across invocations."""
    t = test_results(DbtArtifacts(files))
    gen = iso_timestamp(F.col("generated_at"))
    return t.groupBy("project", F.col("model").alias("unique_id")).agg(
        F.count_distinct("artifact_set").alias("n_invocations"),
        F.count(F.lit(1)).alias("n_results"),
        F.count_if(~F.col("success")).alias("n_failed"),
        F.max(F.when(~F.col("success"), gen)).alias("last_failure_at"),
    )


DBT_PRODUCER = "https://github.example/tributary/dbt"


def _adapter_namespaces(connections: DataFrame) -> DataFrame:
    """Dataset namespace per adapter type: that of the type's first named connection."""
    from tributary.operators.naming import identify_warehouses

    ns = identify_warehouses(connections).where(F.col("namespace").isNotNull()).join(
        connections.select("conn_id", "conn_type"), "conn_id")
    return ns.groupBy(F.col("conn_type").alias("adapter")).agg(F.min_by("namespace", "conn_id").alias("namespace"))


def _cmp_names(a, b):
    return F.when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1).otherwise(0)


def dbt_artifact_events(files: DataFrame, connections: DataFrame) -> DataFrame:
    """Complete run events of many invocations: model runs (inputs with
    schemas, output with schema and statistics), test runs carrying their
    assertions, and the enclosing invocation run as their parent."""
    from tributary.functions.ids import uuid_from
    from tributary.operators import emit

    a = DbtArtifacts(files)
    sets = a.sets.select("artifact_set", "project", "command", "generated_at", "adapter",
                         F.col("_node_keys").alias("_k")).drop("_k")
    namespaces = _adapter_namespaces(connections)
    sets = sets.join(namespaces, "adapter", "left").withColumn("namespace", F.coalesce("namespace", F.col("adapter")))
    versions = a.results.select("artifact_set", F.col("r.metadata.dbt_version").alias("dbt_version"))
    parent_run = uuid_from(F.col("artifact_set"), F.lit("invocation"))
    schemas = dbt_schemas(files).select("artifact_set", "unique_id", "fields")
    stats = dbt_output_stats(files)
    nodes = a.all_nodes().select("artifact_set", "unique_id", dataset_name(F.col("node")).alias("ds_name"))

    def ds_struct(ns, name, fields, out_stats=None, input_side=True):
        base = emit.facets(dataSource=emit.datasource_facet(ns), schema=emit.schema_facet(fields))
        if input_side:
            return F.struct(ns.alias("namespace"), name.alias("name"), base.alias("facets"),
                            emit.facets().alias("input_facets"))
        return F.struct(ns.alias("namespace"), name.alias("name"), base.alias("facets"),
                        emit.facets(outputStatistics=out_stats).alias("output_facets"))

    # model inputs with schemas
    models = model_run_rows(a)
    parents = a.parents().select("artifact_set", "unique_id", F.explode("parents").alias("parent")).where(
        F.col("parent").startswith("model.") | F.col("parent").startswith("source."))
    ins = (
        parents.join(models.select("artifact_set", "unique_id").distinct(), ["artifact_set", "unique_id"], "left_semi")
        .join(nodes.withColumnRenamed("unique_id", "parent"), ["artifact_set", "parent"])
        .join(schemas.withColumnRenamed("unique_id", "parent"), ["artifact_set", "parent"], "left")
        .join(sets.select("artifact_set", "namespace"), "artifact_set")
        .select("artifact_set", "unique_id", ds_struct(F.col("namespace"), F.col("ds_name"), F.col("fields")).alias("d"))
        .groupBy("artifact_set", "unique_id").agg(F.array_sort(F.collect_list("d"), _cmp_names).alias("inputs"))
    )
    m = (
        models.join(sets.select("artifact_set", "namespace"), "artifact_set")
        .join(schemas, ["artifact_set", "unique_id"], "left").join(stats, ["artifact_set", "unique_id"], "left")
        .join(ins, ["artifact_set", "unique_id"], "left").join(versions, "artifact_set", "left")
    )
    out_stats = emit.facet_json(rowCount=F.col("row_count"), size=F.col("size"))
    model_rows = m.select(
        "artifact_set", "unique_id", "event_type", iso_timestamp(F.col("t")).alias("event_ts"),
        uuid_from(F.col("artifact_set"), F.col("unique_id"), F.lit("run")).alias("run_id"),
        F.lit("dbt").alias("job_namespace"), "job_name",
        emit.facets(parent=emit.parent_facet(parent_run, F.lit("dbt"), F.concat(F.lit("dbt-run-"), F.col("project"))),
                    dbt_version=emit.facet_json(version=F.col("dbt_version"))).alias("run_facets"),
        emit.facets(sql=emit.facet_json(query=F.col("node.compiled_sql"))).alias("job_facets"),
        F.coalesce("inputs", F.array().cast(emit.INPUT_T)).alias("inputs"),
        F.when(F.col("event_type") != "FAIL", F.array(ds_struct(
            F.col("namespace"), dataset_name(F.col("node")), F.col("fields"), out_stats, input_side=False)))
        .otherwise(F.array().cast(emit.OUTPUT_T)).alias("outputs"),
    )
    # test runs: one START and COMPLETE per tested node, carrying its assertions
    tr = test_results(a)
    tests = (
        tr.groupBy("artifact_set", "model").agg(
            F.any_value("command").alias("command"), F.any_value("generated_at").alias("generated_at"),
            F.any_value("project").alias("project"),
            F.collect_list(F.struct("test_id", "assertion", "success", "column")).alias("asserts"))
        .join(a.all_nodes().select("artifact_set", F.col("unique_id").alias("model"), "node"), ["artifact_set", "model"], "left")
        .join(sets.select("artifact_set", "namespace"), "artifact_set")
        .join(schemas.withColumnRenamed("unique_id", "model"), ["artifact_set", "model"], "left")
    )
    assertions = F.to_json(F.struct(F.transform(F.array_sort(F.col("asserts"), lambda x, y: F.when(
        x["test_id"] < y["test_id"], -1).when(x["test_id"] > y["test_id"], 1).otherwise(0)), lambda x: F.struct(
        x["assertion"].alias("assertion"), x["success"].alias("success"), x["column"].alias("column")))
        .alias("assertions")))
    test_job = F.concat(F.col("node.database"), F.lit("."), F.col("node.schema"), F.lit("."),
                        F.regexp_replace("model", r"^model\.", ""),
                        F.when(F.col("command") == "build", F.lit(".build.test")).otherwise(F.lit("")))
    test_rows = tests.select(
        "artifact_set", F.col("model").alias("unique_id"),
        F.explode(F.array(F.lit("START"), F.lit("COMPLETE"))).alias("event_type"),
        iso_timestamp(F.col("generated_at")).alias("event_ts"),
        uuid_from(F.col("artifact_set"), F.col("model"), F.lit("test")).alias("run_id"),
        F.lit("dbt").alias("job_namespace"), test_job.alias("job_name"),
        emit.facets(parent=emit.parent_facet(parent_run, F.lit("dbt"), F.concat(F.lit("dbt-run-"), F.col("project"))))
        .alias("run_facets"),
        emit.facets().alias("job_facets"),
        F.array(F.struct(
            F.col("namespace"), dataset_name(F.col("node")).alias("name"),
            emit.facets(dataSource=emit.datasource_facet(F.col("namespace")), schema=emit.schema_facet(F.col("fields")),
                        dataQualityAssertions=assertions).alias("facets"),
            emit.facets().alias("input_facets"))).alias("inputs"),
        F.array().cast(emit.OUTPUT_T).alias("outputs"),
    )
    inv = dbt_invocation_events(files).select(
        "artifact_set", F.lit(None).cast("string").alias("unique_id"), "event_type", "event_ts",
        uuid_from(F.col("artifact_set"), F.lit("invocation")).alias("run_id"), "job_namespace", "job_name",
        emit.facets().alias("run_facets"), emit.facets().alias("job_facets"),
        F.array().cast(emit.INPUT_T).alias("inputs"), F.array().cast(emit.OUTPUT_T).alias("outputs"))
    def typed(df: DataFrame) -> DataFrame:
        return df.withColumn("inputs", F.col("inputs").cast(emit.INPUT_T)).withColumn(
            "outputs", F.col("outputs").cast(emit.OUTPUT_T))

    rows = typed(model_rows).unionByName(typed(test_rows)).unionByName(typed(inv))
    return emit.build_events(rows, DBT_PRODUCER).select(
        "artifact_set", "unique_id", "run_id", "event_type", "event_ts", "job_name",
        F.size("inputs").alias("n_inputs"), F.size("outputs").alias("n_outputs"), "payload")
