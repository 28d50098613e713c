"""One identity for datasets that several tools name differently.

Each rule is evidence that two names mean one dataset. Names and evidence form
a graph, and its connected components are the datasets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.components import checkpointed, connected_components
from tributary.operators.events import run_event_rows
from tributary.operators.graph import edges_for_runs, run_io_with_state

DATASET = ["namespace", "name"]
#: Schemes under which tools open one and the same object store.
S3_SCHEMES = "^s3[an]://"


def common_spelling(namespace: Column, name: Column) -> tuple[Column, Column]:
    """The namespace and name under which a dataset is known, whatever client or region a tool wrote.

    s3a and s3n are clients of s3. A Snowflake account may carry its region, and
    unquoted names there ignore case.
    """
    snowflake = namespace.startswith("snowflake://")
    plain = F.regexp_replace(namespace, S3_SCHEMES, "s3://")
    return F.when(snowflake, F.regexp_replace(namespace, r"^(snowflake://[^./]+)\..*$", "$1")).otherwise(plain), F.when(snowflake, F.upper(name)).otherwise(name)


def _node(namespace: str, name: str) -> Column:
    return F.concat(F.col(namespace), F.lit("\n"), F.col(name))


def identity_links(datasets: DataFrame, renames: DataFrame) -> DataFrame:
    """(a, b, evidence): names that mean one dataset, and why.

    `datasets` has distinct namespace and name; `renames` also old_namespace and
    old_name. A folder database/schema/table stands for the table of that name,
    if only one namespace has such a table.
    """
    namespace, name = common_spelling(F.col("namespace"), F.col("name"))
    spelled = datasets.select(*DATASET, namespace.alias("to_namespace"), name.alias("to_name"))
    spelling = spelled.select(_node(*DATASET).alias("a"), _node("to_namespace", "to_name").alias("b"), F.lit("same store or account").alias("evidence")).where("a != b")
    known = spelled.select(F.col("to_namespace").alias("namespace"), F.col("to_name").alias("name")).distinct()
    is_folder = F.col("name").startswith("/")
    folders = known.where(is_folder).select(_node(*DATASET).alias("a"), F.lower(F.array_join(F.slice(F.split("name", "/"), -3, 3), ".")).alias("table")).where(
        F.size(F.split("table", r"\.")) == 3)
    tables = known.where(~is_folder & ~F.col("namespace").startswith("kafka://")).groupBy(F.lower("name").alias("table")).agg(
        F.count(F.lit(1)).alias("n"), F.min(_node(*DATASET)).alias("b")).where("n = 1")
    folder = folders.join(tables, "table").select("a", "b", F.lit("folder named after the table").alias("evidence"))
    renamed = renames.select(_node("old_namespace", "old_name").alias("a"), _node(*DATASET).alias("b"), F.lit("renamed").alias("evidence")).where("a != b")
    return spelling.unionByName(folder).unionByName(renamed).distinct()


def dataset_identities(datasets: DataFrame, renames: DataFrame) -> DataFrame:
    """Every name that some evidence ties to another, with the dataset it means and the evidence that names it.

    A dataset is known by the name of a table if it has one, else by its
    smallest name.
    """
    links = checkpointed(identity_links(datasets, renames))
    members = checkpointed(connected_components(links))
    by_rank = F.struct(F.col("node").contains("\n/").alias("is_folder"), "node")
    chosen = members.groupBy("component").agg(F.min_by("node", by_rank).alias("dataset"))
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), "evidence").groupBy("node").agg(F.array_sort(F.collect_set("evidence")).alias("evidence"))

    def half(column: str, part: int) -> Column:
        return F.split(column, "\n", 2)[part]

    return members.join(chosen, "component").join(ends, "node").select(
        half("node", 0).alias("namespace"), half("node", 1).alias("name"),
        half("dataset", 0).alias("dataset_namespace"), half("dataset", 1).alias("dataset_name"), "evidence")


def named_datasets(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct datasets of events, and those that events say were renamed."""
    previous = "previousIdentifier struct<namespace: string, name: string>"

    def listed(side: str) -> Column:
        return F.coalesce(F.transform(side, lambda d: F.struct(
            d["namespace"].alias("namespace"), d["name"].alias("name"),
            F.from_json(d["facets"]["lifecycleStateChange"], previous)["previousIdentifier"].alias("old"))), F.array().cast(
            "array<struct<namespace: string, name: string, old: struct<namespace: string, name: string>>>"))

    rows = parsed.where("is_object").select(F.inline(F.concat(listed("ev.inputs"), listed("ev.outputs")))).where("namespace is not null and name is not null").distinct()
    rows = checkpointed(rows)
    renames = rows.where("old.name is not null").select(*DATASET, F.coalesce("old.namespace", "namespace").alias("old_namespace"), F.col("old.name").alias("old_name"))
    return rows.select(*DATASET).distinct(), renames


def unified_edges(parsed: DataFrame, identities: DataFrame) -> DataFrame:
    """Lineage between datasets, whatever tools named them: which jobs' completed runs read one and wrote the other.

    `parsed` has a column tool. Columns: source and target (namespace and name),
    tools, n_jobs, n_runs and last_seen.
    """
    runs, io = run_io_with_state(parsed)
    tools = run_event_rows(parsed, {"tool": F.col("tool")}).groupBy("run_id").agg(F.min("tool").alias("tool"))
    known = identities.select(*DATASET, "dataset_namespace", "dataset_name")
    io = io.join(known, DATASET, "left").select(
        "run_id", "direction", F.coalesce("dataset_namespace", "namespace").alias("namespace"), F.coalesce("dataset_name", "name").alias("name")).distinct()
    done = runs.where("state = 'COMPLETE'").join(tools, "run_id").select("run_id", "tool", "job_namespace", "job_name", "last_event_ts")
    ends = {"src_namespace": "source_namespace", "src_name": "source_name", "dst_namespace": "target_namespace", "dst_name": "target_name"}
    edges = edges_for_runs(done, io).withColumnsRenamed(ends).where("source_namespace != target_namespace or source_name != target_name")
    by_job = edges.groupBy(*ends.values(), "tool", "job_namespace", "job_name").agg(F.count(F.lit(1)).alias("n"), F.max("last_event_ts").alias("last"))
    return by_job.groupBy(*ends.values()).agg(
        F.array_sort(F.collect_set("tool")).alias("tools"), F.count(F.lit(1)).alias("n_jobs"), F.sum("n").alias("n_runs"), F.max("last").alias("last_seen"))
