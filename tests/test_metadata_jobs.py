"""Jobs over task, catalog, validation and warehouse tables against plain Python over the whole tables."""

from __future__ import annotations

import json
from collections import defaultdict

import duckdb
import pytest

from tributary.operators import export
from tributary.plans import catalog, event_log, orchestrators, warehouse
from tributary.session import scratch_path

import brute


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def _rows(folder, table, columns):
    connection = duckdb.connect()
    connection.execute("set timezone = 'UTC'")
    return connection.execute(f"select {columns} from read_parquet('{folder}/{table}.parquet')").fetchall()


def test_task_events_and_their_events_table(spark, folder):
    ends = {"success": "COMPLETE", "skipped": "COMPLETE", "failed": "FAIL", "upstream_failed": "FAIL"}
    expected = set()
    for dag, task, run, state, start, end, due in _rows(
            folder, "airflow_tasks", "dag_id, task_id, dag_run_id, state, start_date::timestamp, end_date::timestamp, execution_date::timestamp"):
        expected.add((dag, task, run, "START", start or due, f"{dag}.{task}", dag, due))
        if state in ends:
            expected.add((dag, task, run, ends[state], end or start or due, f"{dag}.{task}", dag, due))
    path = scratch_path(spark, "events")
    rows = orchestrators.task_events(spark, folder, path).collect()
    assert {(r.dag_id, r.task_id, r.dag_run_id, r.event_type, r.event_ts, r.job_name, r.parent_job_name, r.nominal_start) for r in rows} == expected
    stored = [json.loads(r.payload) for r in export.events_table(spark, path).collect()]
    assert sorted((e["run"]["runId"], e["eventType"]) for e in stored) == sorted((r.run_id, r.event_type) for r in rows)
    parents = {(r.run_id, r.parent_job_name) for r in rows}
    assert {(e["run"]["runId"], e["run"]["facets"]["parent"]["job"]["name"]) for e in stored} == parents
    assert all("nominalTime" in e["run"]["facets"] for e in stored)


def test_pipeline_and_warehouse_events_reach_the_events_table(spark, folder):
    path = scratch_path(spark, "events")
    steps = orchestrators.dagster_log_to_events(spark, folder, path)
    jobs = warehouse.warehouse_jobs_to_events(spark, folder, path).collect()
    stored = export.events_table(spark, path)
    assert stored.where("tool = 'pipelines'").count() == steps.count()
    events = {e["job"]["name"]: e for e in (json.loads(r.payload) for r in stored.where("tool = 'warehouse'").collect())}
    assert set(events) == {r.job_id for r in jobs}
    for r in jobs:
        event = events[r.job_id]
        assert [d["name"] for d in event["inputs"]] == r.inputs and [d["name"] for d in event["outputs"]] == ([r.output] if r.output else [])
        assert sum("schema" in d["facets"] for d in event["inputs"]) == r.n_input_schemas and ("bigQuery_error" in event["run"]["facets"]) == (r.error is not None)


def test_datasets_of_a_catalog(spark, folder):
    tables = defaultdict(set)
    for key, at, *field in _rows(folder, "catalog_columns", "table_catalog || '.' || table_schema || '.' || table_name, snapshot_at, ordinal_position, column_name, coalesce(udt_name, data_type)"):
        tables[key].add((at, *field))
    expected = {}
    for name, columns in tables.items():
        last = max(at for at, *_ in columns)
        expected[name] = [tuple(field) for at, _, *field in sorted(columns) if at == last]
    got = {r.name: list(zip(r.field_names, r.field_types, strict=True)) for r in catalog.build_datasets(spark, folder).collect()}
    assert got == expected


def test_schema_changes(spark, folder):
    records, seen = defaultdict(list), set()
    for msg_id, payload in sorted(_rows(folder, "lineage_msgs", "msg_id, payload")):
        try:
            event = json.loads(payload)
        except ValueError:
            continue
        if payload in seen or not isinstance(event, dict) or not brute.iso(event.get("eventTime")):
            continue
        seen.add(payload)
        for d in event.get("outputs") or []:
            fields = ((d.get("facets") or {}).get("schema") or {}).get("fields")
            if fields is not None:
                types = {}
                for f in fields:
                    types.setdefault(f["name"], f.get("type"))
                records[d["namespace"], d["name"]].append((brute.iso(event["eventTime"]), msg_id, types))
    expected = set()
    for dataset, found in records.items():
        found.sort(key=lambda x: x[:2])
        for (_, _, old), (at, msg_id, new) in zip(found, found[1:], strict=False):
            change = [sorted(new.keys() - old.keys()), sorted(old.keys() - new.keys()), sorted(k for k in new.keys() & old.keys() if new[k] != old[k])]
            if any(change):
                expected.add((*dataset, at, msg_id, *map(tuple, change)))
    got = {(r.namespace, r.name, r.event_ts, r.msg_id, tuple(r.added), tuple(r.removed), tuple(r.retyped)) for r in event_log.schema_changes(spark, folder).collect()}
    assert got == expected
