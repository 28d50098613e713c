"""Lineage graphs: edges, closures, run hierarchies and components.

Recursive walks are loops of joins with a visited set, driven by the Spark
driver one level at a time (the loop runs over levels, never over rows).
Each level is checkpointed to the shared checkpoint folder so that plans
stay short and a lost executor recomputes one level only.

Both sides of the joins here grow with the events, so they carry a ``merge``
hint: a broadcast would gather one side on the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.components import connected_components
from tributary.operators.events import fold_run_rows, run_datasets, run_event_rows
from tributary.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a loop level in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_io_with_state(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(runs with job and state, run inputs and outputs) of distinct events."""
    runs = fold_run_rows(run_event_rows(parsed))
    io = run_datasets(parsed, require_job=True)
    return runs, io


def edges_for_runs(runs: DataFrame, io: DataFrame) -> DataFrame:
    """(run, src, job, dst) for every input x output pair of each run."""
    ins = io.where(F.col("direction") == "input").select(
        "run_id", F.col("namespace").alias("src_namespace"), F.col("name").alias("src_name"))
    outs = io.where(F.col("direction") == "output").select(
        "run_id", F.col("namespace").alias("dst_namespace"), F.col("name").alias("dst_name"))
    return runs.join(ins.hint("merge"), "run_id").join(outs.hint("merge"), "run_id")


def lineage_edges(parsed: DataFrame, states: tuple[str, ...] = ("COMPLETE", "FAIL")) -> DataFrame:
    """Input -> job -> output edges of runs whose final state is in ``states``."""
    runs, io = run_io_with_state(parsed)
    chosen = runs.where(F.col("state").isin(list(states))).select(
        "run_id", "job_namespace", "job_name", "last_event_ts")
    return (
        edges_for_runs(chosen, io)
        .groupBy("src_namespace", "src_name", "job_namespace", "job_name", "dst_namespace", "dst_name")
        .agg(F.count(F.lit(1)).alias("n_runs"), F.max("last_event_ts").alias("last_seen"))
    )


def completed_edges(parsed: DataFrame) -> DataFrame:
    """Edges of completed runs (a COMPLETE and no FAIL or ABORT), with the
    latest COMPLETE time; the stored lineage graph."""
    runs, io = run_io_with_state(parsed)
    done = runs.where(F.col("state") == "COMPLETE").select(
        "run_id", "job_namespace", "job_name", "completed_at")
    return (
        edges_for_runs(done, io)
        .groupBy("src_namespace", "src_name", "job_namespace", "job_name", "dst_namespace", "dst_name")
        .agg(F.count(F.lit(1)).alias("n_runs"), F.max("completed_at").alias("last_seen"))
    )


def dataset_nodes(parsed: DataFrame) -> DataFrame:
    """Each dataset named by a run event, with its first and last appearance."""
    from tributary.sources.lineage import event_ts

    ds = F.concat(
        F.coalesce(F.transform("ev.inputs", lambda d: F.struct(d["namespace"].alias("namespace"), d["name"].alias("name"))),
                   F.array().cast("array<struct<namespace:string,name:string>>")),
        F.coalesce(F.transform("ev.outputs", lambda d: F.struct(d["namespace"].alias("namespace"), d["name"].alias("name"))),
                   F.array().cast("array<struct<namespace:string,name:string>>")),
    )
    return (
        parsed.where("is_object").select(event_ts().alias("event_ts"), F.inline(ds))
        .where(F.col("namespace").isNotNull() & F.col("name").isNotNull())
        .groupBy("namespace", "name")
        .agg(F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen"))
    )


@dataclass
class Closure:
    """Result of a bounded walk: the reached rows and whether the bound cut it."""

    rows: DataFrame
    truncated: bool


def reach(edges: DataFrame, seeds: DataFrame, max_depth: int | None = None,
          start_depth: int = 0) -> Closure:
    """Walk ``edges`` (src, dst) from ``seeds`` (key, node) breadth-first.

    Returns (key, node, depth) at the minimum depth for every node reachable
    from each seed; a node is expanded once per key, so cycles end the walk.
    ``truncated`` tells whether ``max_depth`` stopped a walk that could
    still reach new nodes.
    """
    e = edges.select("src", "dst").distinct()
    e = _cut(e)
    frontier = _cut(seeds.select("key", "node").distinct().withColumn("depth", F.lit(start_depth)))
    levels = [frontier]
    depth = start_depth
    truncated = False
    while not frontier.isEmpty():
        # the visited set is the union of the stored levels: one write per level
        visited = levels[0]
        for lv in levels[1:]:
            visited = visited.unionByName(lv)
        nxt = (
            frontier.join(e.hint("merge"), frontier["node"] == e["src"])
            .select("key", F.col("dst").alias("node")).distinct()
            .join(visited.select("key", "node").hint("merge"), ["key", "node"], "left_anti")
        )
        if max_depth is not None and depth - start_depth >= max_depth:
            truncated = not nxt.isEmpty()
            break
        depth += 1
        frontier = _cut(nxt.withColumn("depth", F.lit(depth)))
        levels.append(frontier)
    visited = levels[0]
    for lv in levels[1:]:
        visited = visited.unionByName(lv)
    return Closure(visited, truncated)


def _dataset_id(ns: str, name: str):
    return F.struct(F.col(ns).alias("namespace"), F.col(name).alias("name"))


def lineage_closure(parsed: DataFrame, max_depth: int = 10) -> Closure:
    """Everything downstream of each source dataset, at minimum depth.

    Sources are datasets on some edge with no incoming edge from another
    dataset.  Edges come from completed runs.
    """
    runs, io = run_io_with_state(parsed)
    done = runs.where(F.col("state") == "COMPLETE").select("run_id", "job_namespace", "job_name")
    e = edges_for_runs(done, io).select(
        _dataset_id("src_namespace", "src_name").alias("src"),
        _dataset_id("dst_namespace", "dst_name").alias("dst"),
    ).distinct()
    e = _cut(e)
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    has_incoming = e.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("node")).distinct()
    seeds = nodes.join(has_incoming.hint("merge"), "node", "left_anti").select(F.col("node").alias("key"), "node")
    res = reach(e, seeds, max_depth=max_depth)
    rows = res.rows.select(
        F.col("key.namespace").alias("seed_namespace"), F.col("key.name").alias("seed_name"),
        F.col("node.namespace").alias("node_namespace"), F.col("node.name").alias("node_name"),
        F.col("depth").cast("int").alias("depth"),
    )
    return Closure(rows, res.truncated)


def upstream_lineage(parsed: DataFrame) -> DataFrame:
    """Every dataset that each dataset was made from, at minimum depth.

    A dataset is made from the inputs of the completed runs that wrote it, and
    from what those were made from. ``is_origin`` marks sources that no other
    dataset went into.
    """
    runs, io = run_io_with_state(parsed)
    made = _cut(edges_for_runs(runs.where(F.col("state") == "COMPLETE").select("run_id"), io).select(
        _dataset_id("dst_namespace", "dst_name").alias("src"), _dataset_id("src_namespace", "src_name").alias("dst"),
    ).where(F.col("src") != F.col("dst")).distinct())
    targets = made.select(F.col("src").alias("key"), F.col("src").alias("node")).distinct()
    derived = targets.select("node", F.lit(True).alias("derived"))
    return reach(made, targets).rows.where(F.col("key") != F.col("node")).join(derived.hint("merge"), "node", "left").select(
        "key.namespace", "key.name", F.col("node.namespace").alias("source_namespace"), F.col("node.name").alias("source_name"),
        F.col("depth").cast("int").alias("depth"), F.col("derived").isNull().alias("is_origin"))


def job_dependencies(parsed: DataFrame) -> DataFrame:
    """Pairs of jobs of which one's completed runs wrote a dataset that the other's runs read.

    Datasets are matched by job first and runs counted afterwards, so a dataset
    with many writes and reads makes no row for each pair of them.
    """
    runs, io = run_io_with_state(parsed)
    dataset = ["namespace", "name"]
    used = _cut(io.join(runs.select("run_id", "job_namespace", "job_name", "state", "last_event_ts").hint("merge"), "run_id"))

    def side(rows: DataFrame, job: str) -> DataFrame:
        return rows.select(*dataset, "run_id", "last_event_ts", F.col("job_namespace").alias(f"{job}_namespace"), F.col("job_name").alias(f"{job}_name"))

    up, down = ["upstream_namespace", "upstream_name"], ["downstream_namespace", "downstream_name"]
    written = side(used.where("direction = 'output' and state = 'COMPLETE'"), "upstream")
    read = side(used.where("direction = 'input'"), "downstream")
    links = written.select(*dataset, *up).distinct().join(read.select(*dataset, *down).distinct().hint("merge"), dataset).where(
        (F.col(up[0]) != F.col(down[0])) | (F.col(up[1]) != F.col(down[1])))
    links = _cut(links)
    n_datasets = links.groupBy(*up, *down).agg(F.count(F.lit(1)).alias("n_datasets"))
    writers = links.join(written.hint("merge"), [*dataset, *up]).select(*up, *down, "run_id").distinct()
    readers = links.join(read.hint("merge"), [*dataset, *down]).select(*up, *down, "run_id", "last_event_ts").distinct()
    return (
        n_datasets.join(writers.groupBy(*up, *down).agg(F.count(F.lit(1)).alias("n_upstream_runs")).hint("merge"), [*up, *down])
        .join(readers.groupBy(*up, *down).agg(F.count(F.lit(1)).alias("n_downstream_runs"), F.max("last_event_ts").alias("last_seen")).hint("merge"), [*up, *down])
    )


def dataset_impact(parsed: DataFrame) -> DataFrame:
    """For each job whose latest run failed, every dataset downstream of
    what the job writes, with distance (its own outputs at depth 1)."""
    runs, io = (_cut(rows) for rows in run_io_with_state(parsed))
    latest = (
        runs.where(F.col("started_at").isNotNull())
        .groupBy("job_namespace", "job_name")
        .agg(F.max(F.struct("started_at", "run_id", "state")).alias("l"))
        .where(F.col("l.state") == "FAIL")
        .select("job_namespace", "job_name")
    )
    done = runs.where(F.col("state") == "COMPLETE").select("run_id", "job_namespace", "job_name")
    e = edges_for_runs(done, io).select(
        _dataset_id("src_namespace", "src_name").alias("src"),
        _dataset_id("dst_namespace", "dst_name").alias("dst"),
    )
    targets = (
        io.where(F.col("direction") == "output")
        .join(runs.select("run_id", "job_namespace", "job_name").hint("merge"), "run_id")
        .join(latest.hint("merge"), ["job_namespace", "job_name"], "left_semi")
        .select(F.struct("job_namespace", "job_name").alias("key"),
                _dataset_id("namespace", "name").alias("node"))
    )
    res = reach(e, targets, start_depth=1)
    return res.rows.select(
        F.col("key.job_namespace").alias("job_namespace"), F.col("key.job_name").alias("job_name"),
        F.col("node.namespace").alias("namespace"), F.col("node.name").alias("name"),
        F.col("depth").cast("int").alias("depth"),
    )


def run_hierarchy(parsed: DataFrame) -> DataFrame:
    """Root schedule run and depth of every run, by pointer jumping.

    Each round doubles the distance covered, so chains of length L need
    about log2(L) rounds.  Nodes on or leading into a cycle never reach a
    root and get null root and depth.
    """
    from tributary.operators.events import parent_run_id
    from tributary.sources.lineage import distinct_events

    events = distinct_events(
        parsed, {"run_id": F.col("ev.run.runId"), "parent": parent_run_id(F.col("ev.run.facets"))},
        require_job=False,
    )
    parents = events.groupBy("run_id").agg(
        F.max(F.when(F.col("parent").isNotNull(), F.struct("msg_id", "parent"))).getField("parent")
        .alias("parent_run_id"))
    nodes = (
        parents.select("run_id").union(
            parents.where(F.col("parent_run_id").isNotNull()).select(F.col("parent_run_id").alias("run_id")))
        .distinct()
        .join(parents, "run_id", "left")
    )
    nodes = _cut(nodes)
    # state: node, anc (current pointer), d (links to anc), root when resolved
    state = nodes.select(
        "run_id", "parent_run_id",
        F.col("parent_run_id").alias("anc"),
        F.when(F.col("parent_run_id").isNull(), 0).otherwise(1).alias("d"),
        F.when(F.col("parent_run_id").isNull(), F.col("run_id")).alias("root"),
    )
    state = _cut(state)
    unresolved = state.where(F.col("root").isNull()).count()
    while unresolved > 0:
        look = state.select(F.col("run_id").alias("a_id"), F.col("anc").alias("a_anc"),
                            F.col("d").alias("a_d"), F.col("root").alias("a_root"))
        todo = state.where(F.col("root").isNull())
        done = state.where(F.col("root").isNotNull())
        step = todo.join(look, todo["anc"] == look["a_id"], "left").select(
            "run_id", "parent_run_id",
            F.when(F.col("a_root").isNotNull(), F.col("anc")).otherwise(F.col("a_anc")).alias("anc"),
            (F.col("d") + F.col("a_d")).alias("d"),
            F.col("a_root").alias("root"),
        )
        state = _cut(done.unionByName(step))
        left = state.where(F.col("root").isNull()).count()
        if left == unresolved:
            break
        unresolved = left
    return state.select(
        "run_id", "parent_run_id", "root",
        F.when(F.col("root").isNotNull(), F.col("d")).cast("int").alias("depth"),
    ).withColumnRenamed("root", "root_run_id")


def lineage_components(parsed: DataFrame) -> DataFrame:
    """Connected islands of datasets and jobs, ignoring edge direction.

    The component name is its smallest node text.
    """
    ok = parsed.where("is_object")
    job = F.concat(F.lit("job:"), F.col("ev.job.namespace"), F.lit("/"), F.col("ev.job.name"))

    def ds(arr: str):
        return F.coalesce(F.transform(arr, lambda d: F.when(
            d["namespace"].isNotNull() & d["name"].isNotNull(),
            F.concat(d["namespace"], F.lit("/"), d["name"]))), F.array().cast("array<string>"))

    mentions = ok.select(
        F.when(F.col("ev.job.namespace").isNotNull() & F.col("ev.job.name").isNotNull(), job).alias("job"),
        F.concat(ds("ev.inputs"), ds("ev.outputs")).alias("ds"),
    )
    links = mentions.select("job", F.explode("ds").alias("dataset")).where(
        F.col("job").isNotNull() & F.col("dataset").isNotNull()).distinct()
    links = _cut(links)
    nodes = (
        mentions.where(F.col("job").isNotNull()).select(F.col("job").alias("node"), F.lit("job").alias("kind"))
        .union(mentions.select(F.explode("ds").alias("node"), F.lit("dataset").alias("kind"))
               .where(F.col("node").isNotNull()))
        .distinct()
    )
    nodes = _cut(nodes)
    found = connected_components(links.select(F.col("job").alias("a"), F.col("dataset").alias("b")))
    label = nodes.select("node").join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    label = _cut(label)
    sizes = label.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (
        label.join(nodes, "node").join(sizes, "label")
        .select("node", "kind", F.col("label").alias("component"), "component_size")
    )


def failure_causes(parsed: DataFrame) -> DataFrame:
    """For each job whose latest run failed, the jobs upstream of it whose latest run failed too.

    One job feeds another if any of its runs wrote what any run of the other
    read. depth is the fewest steps between them; a cause that no other failing
    job feeds is a root. The walk goes from job to dataset to job, so a dataset
    with many writers and readers makes no row for each pair of them.
    """
    runs, io = run_io_with_state(parsed)
    job = F.struct(F.lit("job").alias("kind"), F.col("job_namespace").alias("namespace"), F.col("job_name").alias("name"))
    dataset = F.struct(F.lit("dataset").alias("kind"), "namespace", "name")
    used = io.join(runs.select("run_id", job.alias("job")).hint("merge"), "run_id").select("direction", "job", dataset.alias("dataset"))
    upstream = _cut(used.select(
        F.when(F.col("direction") == "input", F.col("job")).otherwise(F.col("dataset")).alias("src"),
        F.when(F.col("direction") == "input", F.col("dataset")).otherwise(F.col("job")).alias("dst")).distinct())
    latest = runs.where("started_at is not null").groupBy(job.alias("job")).agg(F.max(F.struct("started_at", "run_id", "state")).alias("last"))
    failing = _cut(latest.where("last.state = 'FAIL'").select("job", F.col("last.run_id").alias("run_id")))
    walked = reach(upstream, failing.select(F.col("job").alias("key"), F.col("job").alias("node"))).rows
    pairs = _cut(walked.where(F.col("key") != F.col("node")).join(failing.withColumnRenamed("job", "node").hint("merge"), "node"))
    fed = pairs.select(F.col("key").alias("node"), F.lit(True).alias("fed")).distinct()
    return pairs.join(fed.hint("merge"), "node", "left").select(
        F.col("key.namespace").alias("job_namespace"), F.col("key.name").alias("job_name"),
        F.col("node.namespace").alias("cause_namespace"), F.col("node.name").alias("cause_name"),
        (F.col("depth") / 2).cast("int").alias("depth"), F.col("run_id").alias("cause_run_id"), F.col("fed").isNull().alias("is_root"))
