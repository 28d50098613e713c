"""Run-event analytics: decoding, validation, folds, facets and audits.

All functions take the output of ``tributary.sources.lineage.parse_messages``
(one row per received message, with the parsed ``ev`` struct) unless stated
otherwise.  Identical payload texts count once wherever the result counts
events; set-valued results need no dedup, since ``distinct`` absorbs copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.ids import is_uuid_like
from tributary.functions.timefmt import millis_between
from tributary.operators.quantiles import approx_distinct, carry_forward, join_groups
from tributary.sources.lineage import (
    EVENT_TYPES,
    STANDARD_FACETS,
    TERMINAL_TYPES,
    distinct_events,
    event_ts,
    facet_names,
    list_size,
    state_of,
)


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


# --------------------------------------------------------------------------
# decoding and validation
# --------------------------------------------------------------------------

def read_events(parsed: DataFrame) -> DataFrame:
    """Typed top-level fields of every message; corrupt payloads flagged."""
    ok = F.col("is_object")

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return parsed.select(
        "msg_id",
        keep(F.col("ev.eventType")).alias("event_type"),
        keep(F.col("ev.eventTime")).alias("event_time"),
        keep(F.col("ev.producer")).alias("producer"),
        keep(F.col("ev.schemaURL")).alias("schema_url"),
        keep(F.col("ev.run.runId")).alias("run_id"),
        keep(F.col("ev.job.namespace")).alias("job_namespace"),
        keep(F.col("ev.job.name")).alias("job_name"),
        keep(facet_names(F.col("ev.run.facets"))).alias("run_facet_names"),
        keep(facet_names(F.col("ev.job.facets"))).alias("job_facet_names"),
        keep(list_size(F.col("ev.inputs"))).alias("n_inputs"),
        keep(list_size(F.col("ev.outputs"))).alias("n_outputs"),
        F.when(~ok, F.col("payload")).alias("corrupt_record"),
    )


def _well_formed_facet(raw: Column) -> Column:
    """A facet value that is an object holding string _producer and _schemaURL."""
    v = F.try_parse_json(raw)
    is_obj = F.ltrim(raw).startswith("{")

    def is_string(path: str) -> Column:
        return F.coalesce(
            F.schema_of_variant(F.try_variant_get(v, path, "variant")) == F.lit("STRING"),
            F.lit(False),
        )

    return F.coalesce(is_obj & is_string("$._producer") & is_string("$._schemaURL"), F.lit(False))


def _all_facet_values() -> Column:
    """Every facet value of an event: run, job, and each dataset's facets."""
    def vals(m: Column) -> Column:
        return F.coalesce(F.map_values(m), _empty_strings())

    inputs = F.coalesce(
        F.flatten(F.transform(F.col("ev.inputs"), lambda d: F.concat(vals(d["facets"]), vals(d["inputFacets"])))),
        _empty_strings(),
    )
    outputs = F.coalesce(
        F.flatten(F.transform(F.col("ev.outputs"), lambda d: F.concat(vals(d["facets"]), vals(d["outputFacets"])))),
        _empty_strings(),
    )
    return F.concat(vals(F.col("ev.run.facets")), vals(F.col("ev.job.facets")), inputs, outputs)


def event_errors(with_facets: bool) -> Column:
    """Schema violations of ``ev``, in a fixed order."""
    run_id = F.col("ev.run.runId")
    etype = F.col("ev.eventType")
    checks = [
        ("missing_run_id", run_id.isNull()),
        ("bad_run_id", run_id.isNotNull() & ~is_uuid_like(run_id)),
        ("missing_job", F.col("ev.job.namespace").isNull() | F.col("ev.job.name").isNull()),
        ("bad_event_type", etype.isNotNull() & ~etype.isin(EVENT_TYPES)),
        ("bad_event_time", event_ts().isNull()),
        ("missing_producer", F.col("ev.producer").isNull()),
    ]
    if with_facets:
        checks.append(("bad_facet", F.exists(_all_facet_values(), lambda v: ~_well_formed_facet(v))))
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )


def validate_events(parsed: DataFrame) -> DataFrame:
    """Per parseable message, its violations; lenient and strict validity."""
    return (
        parsed.where("is_object")
        .select("msg_id", event_errors(with_facets=True).alias("errors"),
                F.col("ev.eventType").isNotNull().alias("_has_type"),
                F.col("ev.schemaURL").isNotNull().alias("_has_schema"))
        .select(
            "msg_id", "errors",
            (F.size("errors") == 0).alias("valid"),
            ((F.size("errors") == 0) & F.col("_has_type") & F.col("_has_schema")).alias("strict_valid"),
        )
    )


def ingest_events(parsed: DataFrame) -> DataFrame:
    """Distinct parseable payloads as typed, validated event rows."""
    ev = distinct_events(
        parsed,
        {
            "event_type": F.col("ev.eventType"),
            "event_ts": event_ts(),
            "run_id": F.col("ev.run.runId"),
            "job_namespace": F.col("ev.job.namespace"),
            "job_name": F.col("ev.job.name"),
            "producer": F.col("ev.producer"),
            "schema_url": F.col("ev.schemaURL"),
            "n_inputs": list_size(F.col("ev.inputs")),
            "n_outputs": list_size(F.col("ev.outputs")),
            "errors": event_errors(with_facets=False),
        },
        require_job=False, require_run=False,
    )
    return ev.select(
        "msg_id", "event_type", "event_ts", "run_id", "job_namespace", "job_name",
        "producer", "schema_url", "n_inputs", "n_outputs", "errors",
        (F.size("errors") == 0).alias("is_valid"),
    )


# --------------------------------------------------------------------------
# run folds
# --------------------------------------------------------------------------

def run_event_rows(parsed: DataFrame, extra: dict[str, Column] | None = None,
                   require_job: bool = True) -> DataFrame:
    """Distinct events with run, job, type and time (plus ``extra``)."""
    cols = {
        "run_id": F.col("ev.run.runId"),
        "job_namespace": F.col("ev.job.namespace"),
        "job_name": F.col("ev.job.name"),
        "event_type": F.col("ev.eventType"),
        "event_ts": event_ts(),
    }
    cols.update(extra or {})
    return distinct_events(parsed, cols, require_job=require_job)


def fold_run_rows(events: DataFrame, extra_aggs: list[Column] | None = None) -> DataFrame:
    """One row per run from distinct event rows (see ``run_event_rows``)."""
    t = F.col("event_type")
    first_job = F.min_by(F.struct("job_namespace", "job_name"), "msg_id")
    folded = events.groupBy("run_id").agg(
        first_job.alias("_job"),
        F.min(F.when(t == "START", F.col("event_ts"))).alias("started_at"),
        F.max(F.when(t.isin(TERMINAL_TYPES), F.col("event_ts"))).alias("ended_at"),
        F.max(F.when(t == "COMPLETE", F.col("event_ts"))).alias("completed_at"),
        F.bool_or(t == "FAIL").alias("_fail"),
        F.bool_or(t == "ABORT").alias("_abort"),
        F.bool_or(t == "COMPLETE").alias("_complete"),
        F.max("event_ts").alias("last_event_ts"),
        F.count(F.lit(1)).alias("n_events"),
        *(extra_aggs or []),
    )
    return folded.select(
        "run_id",
        F.col("_job.job_namespace").alias("job_namespace"),
        F.col("_job.job_name").alias("job_name"),
        state_of(F.coalesce("_fail", F.lit(False)), F.coalesce("_abort", F.lit(False)),
                 F.coalesce("_complete", F.lit(False))).alias("state"),
        "started_at", "ended_at", "completed_at", "last_event_ts", "n_events",
        *[c for c in folded.columns if c.startswith("x_")],
    )


def fold_runs(parsed: DataFrame) -> DataFrame:
    """One row per run: first START, last terminal, duration, final state."""
    runs = fold_run_rows(run_event_rows(parsed))
    return runs.select(
        "run_id", "job_namespace", "job_name", "state", "started_at", "ended_at",
        millis_between(F.col("started_at"), F.col("ended_at")).alias("duration_ms"),
        "n_events",
    )


def parent_run_id(run_facets: Column) -> Column:
    """run.facets.parent.run.runId, else the same under the alias parentRun."""
    return F.coalesce(
        F.get_json_object(run_facets["parent"], "$.run.runId"),
        F.get_json_object(run_facets["parentRun"], "$.run.runId"),
    )


def run_history(parsed: DataFrame) -> DataFrame:
    """fold_runs plus the parent run from the latest event that names one."""
    events = run_event_rows(parsed, {"parent": parent_run_id(F.col("ev.run.facets"))})
    latest_parent = F.max(F.when(F.col("parent").isNotNull(), F.struct("msg_id", "parent")))
    runs = fold_run_rows(events, [latest_parent.getField("parent").alias("x_parent")])
    return runs.select(
        "run_id", "job_namespace", "job_name", "state", "started_at", "ended_at",
        millis_between(F.col("started_at"), F.col("ended_at")).alias("duration_ms"),
        "n_events", F.col("x_parent").alias("parent_run_id"),
    )


def run_datasets(parsed: DataFrame, require_job: bool = False) -> DataFrame:
    """Every (run, direction, dataset) listed by any event of the run."""
    cond = F.col("is_object") & F.col("ev.run.runId").isNotNull()
    if require_job:
        cond = cond & F.col("ev.job.namespace").isNotNull() & F.col("ev.job.name").isNotNull()
    base = parsed.where(cond).select(
        F.col("ev.run.runId").alias("run_id"),
        F.concat(
            F.coalesce(F.transform("ev.inputs", lambda d: F.struct(F.lit("input").alias("direction"),
                                                                   d["namespace"].alias("namespace"),
                                                                   d["name"].alias("name"))),
                       F.array().cast("array<struct<direction:string,namespace:string,name:string>>")),
            F.coalesce(F.transform("ev.outputs", lambda d: F.struct(F.lit("output").alias("direction"),
                                                                    d["namespace"].alias("namespace"),
                                                                    d["name"].alias("name"))),
                       F.array().cast("array<struct<direction:string,namespace:string,name:string>>")),
        ).alias("ds"),
    )
    return (
        base.select("run_id", F.inline("ds"))
        .where(F.col("namespace").isNotNull() & F.col("name").isNotNull())
        .distinct()
    )


def job_run_summary(parsed: DataFrame) -> DataFrame:
    """Per job, runs by final state and distinct datasets its runs read."""
    runs = fold_run_rows(run_event_rows(parsed)).select("run_id", "job_namespace", "job_name", "state")
    by_state = runs.groupBy("job_namespace", "job_name").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("state") == "COMPLETE").alias("n_complete"),
        F.count_if(F.col("state") == "FAIL").alias("n_fail"),
        F.count_if(F.col("state") == "ABORT").alias("n_abort"),
        F.count_if(F.col("state") == "RUNNING").alias("n_running"),
    )
    inputs = run_datasets(parsed, require_job=True).where(F.col("direction") == "input")
    read = (
        inputs.join(runs.select("run_id", "job_namespace", "job_name"), "run_id")
        .select("job_namespace", "job_name", "namespace", "name").distinct()
        .groupBy("job_namespace", "job_name").agg(F.count(F.lit(1)).alias("n_input_datasets"))
    )
    return by_state.join(read, ["job_namespace", "job_name"], "left").select(
        "job_namespace", "job_name", "n_runs", "n_complete", "n_fail", "n_abort", "n_running",
        F.coalesce("n_input_datasets", F.lit(0)).cast("bigint").alias("n_input_datasets"),
    )


def completed_durations(parsed: DataFrame) -> DataFrame:
    """Runs with a COMPLETE, no FAIL or ABORT, readable start and completion."""
    runs = fold_run_rows(run_event_rows(parsed))
    return runs.where(
        (F.col("state") == "COMPLETE") & F.col("started_at").isNotNull() & F.col("completed_at").isNotNull()
    ).select(
        "run_id", "job_namespace", "job_name",
        millis_between(F.col("started_at"), F.col("completed_at")).alias("duration_ms"),
    )


def job_duration_stats(parsed: DataFrame) -> DataFrame:
    """Exact duration statistics per job over completed runs.

    Medians and 95th percentiles are exact order statistics computed over
    range partitions, so a job with a large share of all runs is not
    gathered into one task.
    """
    from tributary.operators.quantiles import exact_quantiles

    d = F.col("duration_ms")
    durations = completed_durations(parsed)
    keys = ["job_namespace", "job_name"]
    stats = durations.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_runs"), F.min(d).alias("min_ms"), F.max(d).alias("max_ms"),
        F.avg(d.cast("double")).alias("mean_ms"))
    q = exact_quantiles(durations, keys, "duration_ms", [0.5, 0.95]).groupBy(*keys).agg(
        F.max(F.when(F.col("quantile") == "0.5", F.col("value"))).cast("bigint").alias("p50_ms"),
        F.max(F.when(F.col("quantile") == "0.95", F.col("value"))).cast("bigint").alias("p95_ms"))
    return stats.join(q, keys).select(*keys, "n_runs", "min_ms", "p50_ms", "p95_ms", "max_ms", "mean_ms")


def job_duration_quantiles_approx(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th/90th/99th percentile durations per job (GK sketch).

    ``accuracy`` 10000 bounds the rank error by n/10000, inside the 1% asked.
    """
    d = F.col("duration_ms")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    out = completed_durations(parsed).groupBy("job_namespace", "job_name").agg(
        F.count(F.lit(1)).alias("n_runs"), q.alias("q"))
    return out.select(
        "job_namespace", "job_name", "n_runs",
        F.col("q")[0].cast("bigint").alias("p50_ms"),
        F.col("q")[1].cast("bigint").alias("p90_ms"),
        F.col("q")[2].cast("bigint").alias("p99_ms"),
    )


# --------------------------------------------------------------------------
# facets
# --------------------------------------------------------------------------

def _facet_entries() -> Column:
    """All facet members of ``ev`` as (entity_type, entity_key, name, payload)."""
    run_id = F.col("ev.run.runId")
    t = "array<struct<entity_type:string,entity_key:string,facet_name:string,payload:string>>"

    def entries(m: Column, etype: str, key: Column) -> Column:
        return F.coalesce(
            F.transform(F.map_entries(m), lambda e: F.struct(
                F.lit(etype).alias("entity_type"), key.alias("entity_key"),
                e["key"].alias("facet_name"), e["value"].alias("payload"))),
            F.array().cast(t),
        )

    def dataset_entries(arr: str, facet_field: str, etype: str) -> Column:
        return F.coalesce(F.flatten(F.transform(F.col(arr), lambda d: F.concat(
            entries(d["facets"], "dataset", F.concat_ws("/", d["namespace"], d["name"])),
            entries(d[facet_field], etype,
                    F.concat(run_id, F.lit("|"), F.concat_ws("/", d["namespace"], d["name"]))),
        ))), F.array().cast(t))

    return F.concat(
        entries(F.col("ev.run.facets"), "run", run_id),
        entries(F.col("ev.job.facets"), "job", F.concat_ws("/", F.col("ev.job.namespace"), F.col("ev.job.name"))),
        dataset_entries("ev.inputs", "inputFacets", "input"),
        dataset_entries("ev.outputs", "outputFacets", "output"),
    )


def event_facets(parsed: DataFrame) -> DataFrame:
    """Every facet that an event gives an entity, with the event's time, rank, message and run, and the facet's place in the event."""
    t = F.col("ev.eventType")
    rank = F.when(t == "START", 0).when(t.isin(TERMINAL_TYPES), 1).otherwise(2)
    facets = F.transform(_facet_entries(), lambda facet, place: facet.withField("place", place))
    events = distinct_events(
        parsed, {"event_ts": event_ts(), "run_id": F.col("ev.run.runId"), "rank": rank, "facets": facets}, require_time=True)
    return events.select("event_ts", "rank", "msg_id", "run_id", F.inline("facets")).where(F.col("payload").isNotNull())


def latest_facets(parsed: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Latest version of each facet per entity, replaced whole; with ``as_of``, of the events up to that time."""
    rows = event_facets(parsed)
    if as_of is not None:
        rows = rows.where(F.col("event_ts") <= as_of)
    latest = rows.groupBy("entity_type", "entity_key", "facet_name").agg(
        F.max(F.struct("event_ts", "rank", "msg_id", "place", "payload", "run_id")).alias("m"))
    return latest.select(
        "entity_type", "entity_key", "facet_name",
        F.col("m.payload").alias("payload"), F.col("m.run_id").alias("run_id"),
        F.col("m.event_ts").alias("event_ts"),
    )


def _is_object_text(raw: Column) -> Column:
    return F.coalesce(raw.isNotNull() & F.ltrim(raw).startswith("{"), F.lit(False))


def parent_facet_table(parsed: DataFrame) -> DataFrame:
    """The parent-run facet (or its alias parentRun) as typed rows."""
    facets = F.col("ev.run.facets")
    use_parent = _is_object_text(facets["parent"])
    use_alias = ~use_parent & _is_object_text(facets["parentRun"])
    raw = F.when(use_parent, facets["parent"]).when(use_alias, facets["parentRun"])
    parsed_facet = F.from_json(raw, "run struct<runId: string>, job struct<namespace: string, name: string>")
    events = distinct_events(
        parsed,
        {"run_id": F.col("ev.run.runId"),
         "alias": F.when(use_parent, "parent").when(use_alias, "parentRun"),
         "f": parsed_facet},
        require_job=False, require_run=False,
    )
    return events.where(F.col("alias").isNotNull()).select(
        "msg_id", "run_id",
        F.col("f.run.runId").alias("parent_run_id"),
        F.col("f.job.namespace").alias("parent_job_namespace"),
        F.col("f.job.name").alias("parent_job_name"),
        "alias",
    )


def audit_facets(parsed: DataFrame) -> DataFrame:
    """Per producer: badly named custom facets, branch-pinned schema URLs,
    and schema versions in use."""
    names = _facet_entries()
    events = distinct_events(
        parsed,
        {"producer": F.col("ev.producer"), "schema_url": F.col("ev.schemaURL"), "facets": names},
        require_job=False, require_run=False,
    )
    standard = F.array(*[F.lit(n) for n in STANDARD_FACETS])
    facet_rows = events.select("producer", F.inline("facets"))
    bad_keys = facet_rows.where(
        ~F.array_contains(standard, F.col("facet_name"))
        & ~F.col("facet_name").rlike(r"^[A-Za-z0-9]+_[A-Za-z0-9_]+$")
    ).select("producer", F.lit("bad_custom_key").alias("finding"), F.col("facet_name").alias("value"))
    facet_urls = facet_rows.select(
        "producer", F.get_json_object("payload", "$._schemaURL").alias("url"))
    urls = events.select("producer", F.col("schema_url").alias("url")).unionByName(facet_urls)
    branch = urls.where(F.col("url").contains("/main/") | F.col("url").contains("/master/")).select(
        "producer", F.lit("branch_schema_url").alias("finding"), F.col("url").alias("value"))
    version = F.regexp_extract("schema_url", r"/spec/(\d+-\d+-\d+)/", 1)
    versions = events.where(F.col("schema_url").rlike(r"/spec/\d+-\d+-\d+/")).select(
        "producer", F.lit("schema_version").alias("finding"), version.alias("value"))
    return (
        bad_keys.unionByName(branch).unionByName(versions)
        .groupBy("producer", "finding", "value").agg(F.count(F.lit(1)).alias("n"))
    )


# --------------------------------------------------------------------------
# audits and monitoring
# --------------------------------------------------------------------------

def audit_runs(parsed: DataFrame) -> DataFrame:
    """Runs whose events break the lifecycle, one row per violation."""
    events = distinct_events(
        parsed, {"run_id": F.col("ev.run.runId"), "event_type": F.col("ev.eventType"), "event_ts": event_ts()},
        require_job=False,
    )
    timed = events.where(F.col("event_ts").isNotNull()).select("run_id", "msg_id", "event_ts")
    prev = carry_forward(timed, ["run_id"], ["msg_id"], ["event_ts"], inclusive=False)
    out_of_order = (
        prev.select("run_id", (F.col("event_ts_filled").isNotNull()
                               & (F.col("event_ts") <= F.col("event_ts_filled"))).alias("bad"))
        .groupBy("run_id").agg(F.count_if("bad").alias("n_bad"))
    )
    counts = events.groupBy("run_id").agg(
        F.count_if(F.col("event_type") == "START").alias("n_start"),
        F.count_if(F.col("event_type").isin(TERMINAL_TYPES)).alias("n_term"),
    )
    joined = counts.join(out_of_order, "run_id", "left")
    n_bad = F.coalesce(F.col("n_bad"), F.lit(0))
    def finding(name: str, n) -> Column:
        return F.struct(F.lit(name).alias("violation"), n.cast("bigint").alias("n"))

    checks = F.array(
        F.when(F.col("n_start") == 0, finding("missing_start", F.lit(0))),
        F.when(F.col("n_start") > 1, finding("repeated_start", F.col("n_start"))),
        F.when(F.col("n_term") == 0, finding("missing_terminal", F.lit(0))),
        F.when(F.col("n_term") > 1, finding("repeated_terminal", F.col("n_term"))),
        F.when(n_bad > 0, finding("time_not_increasing", n_bad)),
    )
    return joined.select("run_id", F.inline(F.filter(checks, lambda x: x.isNotNull())))


def producer_health(parsed: DataFrame) -> DataFrame:
    """Per producer: volume, invalid events, open runs and late arrivals."""
    etype = F.col("ev.eventType")
    invalid = (
        F.col("ev.run.runId").isNull() | F.col("ev.job.namespace").isNull() | F.col("ev.job.name").isNull()
        | (etype.isNotNull() & ~etype.isin(EVENT_TYPES)) | event_ts().isNull()
    )
    events = distinct_events(
        parsed,
        {"producer": F.col("ev.producer"), "run_id": F.col("ev.run.runId"), "invalid": invalid,
         "terminal": F.coalesce(etype.isin(TERMINAL_TYPES), F.lit(False)), "event_ts": event_ts()},
        require_job=False, require_run=False, with_received=True,
    )
    closed = events.where("run_id IS NOT NULL").groupBy("run_id").agg(F.bool_or("terminal").alias("closed"))
    late = F.col("event_ts").isNotNull() & (F.col("received_at") > F.col("event_ts") + F.expr("INTERVAL 1 HOUR"))
    per_event = events.groupBy("producer").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if("invalid").alias("n_invalid"),
        F.count_if(late).alias("n_late"),
    )
    per_run = (
        events.where("run_id IS NOT NULL").select("producer", "run_id").distinct()
        .join(closed, "run_id")
        .groupBy("producer").agg(
            F.count(F.lit(1)).alias("n_runs"), F.count_if(~F.col("closed")).alias("n_open_runs"))
    )
    return join_groups(per_event, per_run, ["producer"], "left").select(
        "producer", "n_events", "n_invalid",
        F.coalesce("n_runs", F.lit(0)).cast("bigint").alias("n_runs"),
        F.coalesce("n_open_runs", F.lit(0)).cast("bigint").alias("n_open_runs"),
        "n_late",
    )


def late_arrivals(parsed: DataFrame) -> DataFrame:
    """Arrival lag per topic and day, with terminals that beat their START."""
    rows = parsed.where("is_object").select(
        "msg_id", "topic", "received_at", event_ts().alias("event_ts"),
        F.col("ev.eventType").alias("event_type"), F.col("ev.run.runId").alias("run_id"),
    )
    first_start = (
        rows.where((F.col("event_type") == "START") & F.col("run_id").isNotNull())
        .groupBy("run_id").agg(F.min("msg_id").alias("start_msg"))
    )
    timed = rows.where(F.col("event_ts").isNotNull()).join(first_start, "run_id", "left")
    lag = (F.unix_micros("received_at") - F.unix_micros("event_ts")) / F.lit(1e6)
    early = F.col("event_type").isin(TERMINAL_TYPES) & (F.col("msg_id") < F.col("start_msg"))
    return (
        timed.select("topic", F.to_date("received_at").alias("day"), lag.alias("lag_s"),
                     F.coalesce(early, F.lit(False)).alias("early"))
        .groupBy("topic", "day").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("lag_s") > 3600).alias("n_late"),
            F.max("lag_s").alias("max_lag_s"),
            F.count_if("early").alias("n_before_start"),
        )
    )


# --------------------------------------------------------------------------
# datasets over time
# --------------------------------------------------------------------------

def _output_entries(extra: dict[str, Column]) -> Column:
    return F.transform(F.col("ev.outputs"), lambda d, i: F.struct(
        i.alias("pos"), d["namespace"].alias("namespace"), d["name"].alias("name"),
        *[fn(d).alias(n) for n, fn in extra.items()]))


def dataset_history(parsed: DataFrame) -> DataFrame:
    """Per dataset, ordered lifecycle changes, versions and schemas."""
    extra = {
        "lc": lambda d: d["facets"]["lifecycleStateChange"],
        "ver": lambda d: d["facets"]["version"],
        "sch": lambda d: d["facets"]["schema"],
    }
    events = distinct_events(
        parsed, {"event_ts": event_ts(), "outs": _output_entries(extra)},
        require_job=False, require_run=False, require_time=True,
    )
    rows = events.select("event_ts", "msg_id", F.inline("outs")).where(
        F.col("lc").isNotNull() | F.col("ver").isNotNull() | F.col("sch").isNotNull())
    first = rows.groupBy("namespace", "name", "msg_id").agg(
        F.min_by(F.struct("event_ts", "lc", "ver", "sch"), "pos").alias("r"))
    flat = first.select(
        "namespace", "name", "msg_id", F.col("r.event_ts").alias("event_ts"),
        F.get_json_object("r.lc", "$.lifecycleStateChange").alias("lifecycle"),
        F.get_json_object("r.ver", "$.datasetVersion").alias("version"),
        F.from_json("r.sch", "fields array<struct<name: string>>")["fields"]["name"].alias("schema_fields"),
        F.get_json_object("r.lc", "$.previousIdentifier.name").alias("previous_name"),
    )
    filled = carry_forward(flat, ["namespace", "name"], ["event_ts", "msg_id"], ["version", "schema_fields"],
                           inclusive=False)
    return filled.select(
        "namespace", "name", "event_ts", "msg_id", "lifecycle", "version", "schema_fields", "previous_name",
        F.col("version_filled").alias("prev_version"), F.col("schema_fields_filled").alias("prev_schema_fields"),
    )


def schema_changes(parsed: DataFrame) -> DataFrame:
    """Each time a dataset's written schema differs from its previous one."""
    fields_t = "fields array<struct<name: string, type: string>>"
    extra = {"fields": lambda d: F.from_json(d["facets"]["schema"], fields_t)["fields"]}
    events = distinct_events(
        parsed, {"event_ts": event_ts(), "outs": _output_entries(extra)},
        require_job=False, require_run=False, require_time=True,
    )
    rows = events.select("event_ts", "msg_id", F.inline("outs")).where(F.col("fields").isNotNull())
    names = F.transform("fields", lambda f: f["name"])
    firsts = F.filter("fields", lambda f, i: F.array_position(names, f["name"]) == i + 1)
    rec = rows.select(
        "namespace", "name", "event_ts", "msg_id", "pos",
        F.map_from_entries(F.transform(firsts, lambda f: F.struct(f["name"], f["type"]))).alias("m"),
    )
    rec = rec.groupBy("namespace", "name", "msg_id").agg(
        F.min_by(F.struct("event_ts", "m"), "pos").alias("r")).select(
        "namespace", "name", "msg_id", F.col("r.event_ts").alias("event_ts"), F.col("r.m").alias("m"))
    with_prev = carry_forward(rec, ["namespace", "name"], ["event_ts", "msg_id"], ["m"], inclusive=False) \
        .withColumnRenamed("m_filled", "p").where(F.col("p").isNotNull())
    now_k, prev_k = F.map_keys("m"), F.map_keys("p")
    both = F.array_intersect(now_k, prev_k)
    out = with_prev.select(
        "namespace", "name", "event_ts", "msg_id",
        F.array_sort(F.array_except(now_k, prev_k)).alias("added"),
        F.array_sort(F.array_except(prev_k, now_k)).alias("removed"),
        F.array_sort(F.filter(both, lambda k: ~F.col("m")[k].eqNullSafe(F.col("p")[k]))).alias("retyped"),
    )
    return out.where((F.size("added") + F.size("removed") + F.size("retyped")) > 0)


def dataset_freshness(parsed: DataFrame) -> DataFrame:
    """Per dataset, the last successful write, its job and its staleness."""
    outs = F.transform("ev.outputs", lambda d: F.struct(d["namespace"].alias("namespace"), d["name"].alias("name")))
    events = distinct_events(
        parsed,
        {"run_id": F.col("ev.run.runId"), "job_namespace": F.col("ev.job.namespace"),
         "job_name": F.col("ev.job.name"), "event_type": F.col("ev.eventType"),
         "event_ts": event_ts(), "outs": outs},
        require_time=True,
    )
    bad_runs = events.where(F.col("event_type").isin("FAIL", "ABORT")).select("run_id").distinct()
    newest = events.agg(F.max("event_ts")).scalar()
    writes = (
        events.where(F.col("event_type") == "COMPLETE")
        .join(bad_runs, "run_id", "left_anti")
        .select("run_id", "job_namespace", "job_name", "event_ts", "msg_id", F.inline("outs"))
        .where(F.col("namespace").isNotNull() & F.col("name").isNotNull())
    )
    per_ds = writes.groupBy("namespace", "name").agg(
        F.max(F.struct("event_ts", "msg_id", "job_namespace", "job_name")).alias("w"),
        F.count_distinct("run_id").alias("n_writes"),
    )
    return per_ds.select(
        "namespace", "name", F.col("w.event_ts").alias("last_write"),
        F.col("w.job_namespace").alias("last_writer_namespace"),
        F.col("w.job_name").alias("last_writer_name"),
        "n_writes",
        ((F.unix_micros(newest) - F.unix_micros("w.event_ts")) / F.lit(3.6e9)).alias("stale_hours"),
    )


def attach_versions(parsed: DataFrame) -> DataFrame:
    """Each run's inputs with the dataset version current at the run's start.

    An as-of join: version records and run inputs are unioned per dataset
    and the latest version at or before each start is carried forward.
    """
    ins = F.transform("ev.inputs", lambda d: F.struct(d["namespace"].alias("namespace"), d["name"].alias("name")))
    outs = F.transform("ev.outputs", lambda d: F.struct(
        d["namespace"].alias("namespace"), d["name"].alias("name"),
        F.get_json_object(d["facets"]["version"], "$.datasetVersion").alias("version")))
    events = distinct_events(
        parsed,
        {"run_id": F.col("ev.run.runId"), "event_type": F.col("ev.eventType"), "event_ts": event_ts(),
         "ins": ins, "outs": outs},
        require_job=False, require_time=True,
    )
    starts = events.where(F.col("event_type") == "START").groupBy("run_id").agg(F.min("event_ts").alias("start"))
    probes = (
        events.select("run_id", F.inline("ins")).where(F.col("namespace").isNotNull() & F.col("name").isNotNull())
        .distinct().join(starts, "run_id")
        .select("namespace", "name", F.col("start").alias("ts"), F.lit(1).alias("kind"),
                F.lit(None).cast("bigint").alias("msg_id"), F.lit(None).cast("string").alias("version"), "run_id")
    )
    records = (
        events.where(F.col("event_type") == "COMPLETE")
        .select("event_ts", "msg_id", F.inline("outs")).where(F.col("version").isNotNull())
        .select("namespace", "name", F.col("event_ts").alias("ts"), F.lit(0).alias("kind"), "msg_id",
                "version", F.lit(None).cast("string").alias("run_id"))
    )
    filled = carry_forward(records.unionByName(probes), ["namespace", "name"], ["ts", "kind", "msg_id"],
                           ["version"], inclusive=True)
    return filled.where(F.col("kind") == 1).select(
        "run_id", "namespace", "name", F.col("version_filled").alias("version"))


def distinct_datasets_approx(parsed: DataFrame) -> DataFrame:
    """Approximate distinct datasets and jobs per namespace.

    Theta sketches give all counts in one pass: exact up to some ten
    thousand names, and within about one percent above.
    """
    ok = parsed.where("is_object")
    ds = F.concat(
        F.coalesce(F.transform("ev.inputs", lambda d: F.struct(d["namespace"].alias("ns"), d["name"].alias("n"))),
                   F.array().cast("array<struct<ns:string,n:string>>")),
        F.coalesce(F.transform("ev.outputs", lambda d: F.struct(d["namespace"].alias("ns"), d["name"].alias("n"))),
                   F.array().cast("array<struct<ns:string,n:string>>")),
    )
    mentions = ok.select(
        "payload_key",
        F.concat(
            F.transform(ds, lambda d: F.struct(d["ns"].alias("namespace"), F.lit("dataset").alias("kind"),
                                               d["n"].alias("name"))),
            F.array(F.struct(F.col("ev.job.namespace").alias("namespace"), F.lit("job").alias("kind"),
                             F.col("ev.job.name").alias("name"))),
        ).alias("m"),
    ).select("payload_key", F.inline("m")).where(F.col("namespace").isNotNull())
    n_events = mentions.select("namespace", "payload_key").distinct().groupBy("namespace").agg(
        F.count(F.lit(1)).alias("n_events"))
    named = mentions.where(F.col("name").isNotNull())
    counted = named.groupBy("namespace").agg(
        approx_distinct(F.when(F.col("kind") == "dataset", F.col("name"))).alias("approx_datasets"),
        approx_distinct(F.when(F.col("kind") == "job", F.col("name"))).alias("approx_jobs"),
    )
    return n_events.join(counted, "namespace", "left").select(
        "namespace", F.coalesce("approx_datasets", F.lit(0).cast("bigint")).alias("approx_datasets"),
        F.coalesce("approx_jobs", F.lit(0).cast("bigint")).alias("approx_jobs"), "n_events")


# Typed fields of the standard facets, where they live, and the names
# collectors also use for them.
FACET_FIELDS = {
    "nominalTime": ("run", "nominalStartTime string, nominalEndTime string"),
    "parent": ("run", "run struct<runId: string>, job struct<namespace: string, name: string>"),
    "documentation": ("job", "description string"),
    "sql": ("job", "query string"),
    "sourceCode": ("job", "language string, sourceCode string"),
    "sourceCodeLocation": ("job", "type string, url string, repoUrl string, path string, version string, "
                                  "tag string, branch string"),
    "schema": ("dataset", "fields array<struct<name: string, type: string, description: string>>"),
    "dataSource": ("dataset", "name string, uri string"),
    "version": ("dataset", "datasetVersion string"),
    "storage": ("dataset", "storageLayer string, fileFormat string"),
    "lifecycleStateChange": ("dataset", "lifecycleStateChange string, "
                                        "previousIdentifier struct<name: string, namespace: string>"),
    "dataQualityMetrics": ("input", "rowCount bigint, bytes bigint, columnMetrics map<string,struct<"
                                    "nullCount: bigint, distinctCount: bigint, sum: double, count: double, "
                                    "min: double, max: double, quantiles: map<string,double>>>"),
    "dataQualityAssertions": ("input", "assertions array<struct<assertion: string, success: boolean, column: string>>"),
    "outputStatistics": ("output", "rowCount bigint, size bigint"),
}
FACET_ALIASES = {"parent": ["parentRun"], "sourceCode": ["source"], "storage": ["tableProvider"]}


def facet_table(parsed: DataFrame, key: str) -> DataFrame:
    """One typed row per occurrence of a standard facet (or its alias) in
    distinct events: msg_id, run_id, entity key, the name used, and the
    facet's fields.  The spec's name wins when both names are present."""
    entity, ddl = FACET_FIELDS[key]
    names = [key] + FACET_ALIASES.get(key, [])
    entries = _facet_entries()
    wanted = "dataset" if entity == "dataset" else entity
    events = distinct_events(parsed, {"run_id": F.col("ev.run.runId"), "facets": entries},
                             require_job=False, require_run=False)
    rows = events.select("msg_id", "run_id", F.inline("facets")).where(
        (F.col("entity_type") == wanted) & F.col("facet_name").isin(names)
        & F.coalesce(F.ltrim("payload").startswith("{"), F.lit(False)))
    rank = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("facet_name"))
    first = rows.withColumn("_rank", rank).groupBy("msg_id", "run_id", "entity_key").agg(
        F.min_by(F.struct(F.col("facet_name").alias("alias"), "payload"), "_rank").alias("f"))
    return first.select("msg_id", "run_id", "entity_key", F.col("f.alias").alias("alias"),
                        F.from_json(F.col("f.payload"), ddl).alias("facet")).select(
        "msg_id", "run_id", "entity_key", "alias", "facet.*")


def run_sla_misses(parsed: DataFrame) -> DataFrame:
    """Runs that ended after their nominal end time, and open runs whose
    nominal end has passed by the newest event time, with the delay.

    The nominal window comes from the run's nominalTime facet, taken from
    the latest event (largest msg_id) that carries one.
    """
    nominal_end = iso_timestamp_of(F.get_json_object(F.col("ev.run.facets")["nominalTime"], "$.nominalEndTime"))
    events = run_event_rows(parsed, {"nominal_end": nominal_end})
    latest = F.max(F.when(F.col("nominal_end").isNotNull(), F.struct("msg_id", "nominal_end"))).getField("nominal_end")
    runs = fold_run_rows(events, [latest.alias("x_nominal_end")])
    newest = events.agg(F.max("event_ts")).scalar()
    finished = F.col("ended_at").isNotNull()
    late_end = F.when(finished, F.col("ended_at")).otherwise(newest)
    delay = (F.unix_micros(late_end) - F.unix_micros("x_nominal_end")) / F.lit(1e6)
    return runs.where(F.col("x_nominal_end").isNotNull() & (late_end > F.col("x_nominal_end"))).select(
        "run_id", "job_namespace", "job_name", "state", F.col("x_nominal_end").alias("nominal_end"), "ended_at",
        (~finished).alias("still_open"), delay.alias("delay_s"))


def iso_timestamp_of(text: Column) -> Column:
    from tributary.functions.timefmt import iso_timestamp

    return iso_timestamp(text)
