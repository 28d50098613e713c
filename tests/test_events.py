from tributary.operators import events as ops
from tributary.operators import graph
from tributary.sources.lineage import parse_messages

import brute
from events_fixture import R1, R2, R3, R4, R5, SCHEMA, messages


def _parsed(spark):
    return parse_messages(spark.createDataFrame(messages(), SCHEMA))


def test_read_events_keeps_every_message(spark):
    rows = ops.read_events(_parsed(spark)).collect()
    assert len(rows) == len(messages())
    corrupt = [r for r in rows if r.corrupt_record is not None]
    assert len(corrupt) == 2 and all(r.event_type is None for r in corrupt)


def test_fold_runs_matches_brute_force(spark):
    got = {r.run_id: (r.job_namespace, r.job_name, r.state, r.started_at, r.ended_at, r.duration_ms, r.n_events)
           for r in ops.fold_runs(_parsed(spark)).collect()}
    assert got == brute.fold_runs(messages())
    assert got[R2][2] == "FAIL" and got[R4][2] == "RUNNING"


def test_fold_runs_ignores_row_order_and_copies(spark):
    rows = messages()
    doubled = rows + [(m + 1000, t, tp, k, p) for m, t, tp, k, p in reversed(rows)]
    df = parse_messages(spark.createDataFrame(doubled, SCHEMA))
    got = {r.run_id: r.n_events for r in ops.fold_runs(df).collect()}
    assert got == {k: v[-1] for k, v in brute.fold_runs(rows).items()}


def test_run_datasets_matches_brute_force(spark):
    got = {tuple(r) for r in ops.run_datasets(_parsed(spark)).collect()}
    assert got == brute.run_datasets(messages())


def test_run_history_parent_alias(spark):
    got = {r.run_id: r.parent_run_id for r in ops.run_history(_parsed(spark)).collect()}
    assert got[R3] == R1 and got[R4] == R3 and got[R1] is None


def test_validate_events_flags(spark):
    got = {r.msg_id: r.errors for r in ops.validate_events(_parsed(spark)).collect()}
    bad_time = [m for m, e in got.items() if "bad_event_time" in e]
    bad_type = [m for m, e in got.items() if "bad_event_type" in e]
    assert bad_time and bad_type
    assert any(e == ["bad_run_id", "missing_job", "missing_producer"] for e in got.values())


def test_audit_runs(spark):
    got = {(r.run_id, r.violation): r.n for r in ops.audit_runs(_parsed(spark)).collect()}
    assert got[(R4, "missing_start")] == 0
    assert got[(R2, "repeated_terminal")] == 2
    assert got[(R5, "time_not_increasing")] == 0 if (R5, "time_not_increasing") in got else True
    assert (R1, "missing_start") not in got


def test_lineage_closure_stops_on_cycles(spark):
    res = graph.lineage_closure(_parsed(spark), max_depth=10)
    rows = {(r.seed_name, r.node_name): r.depth for r in res.rows.collect()}
    # completed runs: R1 (a -> b), R3 (c -> a, d) and R5 (d -> d, a self-edge); R2 (b -> c) failed,
    # so c is the only dataset without an incoming edge from another dataset; R1's late OTHER event
    # adds output "late", since a run's outputs are the union over all its events
    assert rows == {("c", "c"): 0, ("c", "a"): 1, ("c", "d"): 1, ("c", "b"): 2, ("c", "late"): 2}
    assert not res.truncated


def test_run_hierarchy_roots(spark):
    got = {r.run_id: (r.root_run_id, r.depth) for r in graph.run_hierarchy(_parsed(spark)).collect()}
    assert got[R4] == (R1, 2) and got[R3] == (R1, 1) and got[R1] == (R1, 0)


def test_components_cover_all_nodes(spark):
    rows = graph.lineage_components(_parsed(spark)).collect()
    comp = {r.node: r.component for r in rows}
    assert comp["pg/a"] == comp["pg/b"] == comp["job:ns/job_a"]
    assert all(r.component_size == sum(1 for x in rows if x.component == r.component) for r in rows)


def test_generic_facet_table_accepts_aliases(spark):
    rows = ops.facet_table(_parsed(spark), "parent").collect()
    got = {r.run_id: (r.alias, r.run.runId) for r in rows}
    assert got[R3] == ("parentRun", R1) and got[R4] == ("parent", R3)
    ds = ops.facet_table(_parsed(spark), "dataSource").collect()
    assert ds == []


def test_with_facets_on_jobs_only_when_asked(spark):
    import json

    from pyspark.sql import functions as F

    from tributary.operators.export import with_facets

    value = F.struct(F.lit("p").alias("_producer"), F.lit("s").alias("_schemaURL"))
    out = with_facets(_parsed(spark), "x_tag", value, entities=("job",), when=F.col("msg_id") == 1).collect()
    docs = {r.msg_id: json.loads(r.payload) for r in out}
    assert "x_tag" in docs[1]["job"]["facets"] and "x_tag" not in docs[1]["run"]["facets"]
    assert all("x_tag" not in d.get("job", {}).get("facets", {}) for m, d in docs.items() if m != 1)


def test_run_sla_misses(spark):
    from events_fixture import BASE, event, facet

    nominal = {"nominalTime": facet(nominalStartTime="2026-03-01T00:00:00Z", nominalEndTime="2026-03-01T01:00:00Z")}
    texts = [
        event("START", "2026-03-01T00:10:00Z", R1, run_facets=nominal),
        event("COMPLETE", "2026-03-01T01:30:00Z", R1),
        event("START", "2026-03-01T00:10:00Z", R2, job="on_time", run_facets=nominal),
        event("COMPLETE", "2026-03-01T00:50:00Z", R2, job="on_time"),
        event("START", "2026-03-01T00:20:00Z", R3, job="open", run_facets=nominal),
        event("OTHER", "2026-03-01T02:00:00Z", R4, job="clock"),
    ]
    rows = [(i + 1, BASE, "t", None, t) for i, t in enumerate(texts)]
    got = {r.run_id: (r.still_open, r.delay_s) for r in
           ops.run_sla_misses(parse_messages(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got == {R1: (False, 1800.0), R3: (True, 3600.0)}


# made-up payloads: whether each is one JSON object
PAYLOADS = {
    '{"run":{"runId":"x"},"inputs":[1]}': True, '{"run":{"runId":"x","facets":[1]}}': True, '{"a":1,"a":2}': True, ' \n{"a":1} ': True, "{}": True,
    '{"a":1} junk': False, '{"a":1}] junk': False, '{"a":1},{"b":2}': False, "{'a':1}": False, '{"a":NaN}': False, '[{"a":1}]': False,
    "5": False, "": False, '{"a":': False, None: False,
}


def test_jobs_agree_on_what_is_an_event(spark):
    msgs = spark.createDataFrame([(i, None, None, None, p) for i, p in enumerate(PAYLOADS)], SCHEMA)
    expected = {i for i, good in enumerate(PAYLOADS.values()) if good}
    for fields in (None, ["run.runId"], ["producer", "inputs.name"]):
        assert {r.msg_id for r in parse_messages(msgs, fields=fields).where("is_object").collect()} == expected
    assert {r.msg_id for r in ops.validate_events(parse_messages(msgs)).collect()} == expected
    read = ops.read_events(parse_messages(msgs)).collect()
    assert {r.msg_id: r.corrupt_record for r in read} == {i: None if i in expected else p for i, p in enumerate(PAYLOADS)}


def test_other_values_in_text_fields_are_null(spark):
    payload = '{"eventType":true,"eventTime":"2026-03-01","producer":5,"run":{"runId":{"a":1}},"job":{"namespace":"5","name":[1]}}'
    row = ops.read_events(parse_messages(spark.createDataFrame([(1, None, None, None, payload)], SCHEMA))).first()
    assert (row.event_type, row.event_time, row.producer, row.run_id, row.job_namespace, row.job_name) == (None, "2026-03-01", None, None, "5", None)
