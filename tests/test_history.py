"""Histories of facets, owners, volumes, outages and failures against brute force; all events are made up for the tests."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import brute
import pytest
from pyspark.sql import functions as F

from tributary.operators import graph, history
from tributary.operators.events import latest_facets
from tributary.operators.timeline import periods
from tributary.sources.lineage import parse_messages

START = datetime(2026, 3, 1)


def _dataset(pick, side):
    facets, of_run = {}, {}
    if pick.random() < 0.5:
        # the same value in either order of members, or null
        facets["version"] = pick.choice([{"datasetVersion": "1", "by": 2}, {"by": 2, "datasetVersion": "1"}, {"datasetVersion": "2"}, None])
    if side == "outputs" and pick.random() < 0.7:
        of_run["outputStatistics"] = {"rowCount": pick.choice([0, 5, 10, None]), "size": pick.choice([7, None])}
    if side == "inputs" and pick.random() < 0.5:
        checks = [{"assertion": pick.choice("xy"), "success": pick.random() < 0.5, **({"column": "c"} if pick.random() < 0.5 else {})} for _ in range(2)]
        pick.choice([facets, of_run])["dataQualityAssertions"] = {"assertions": checks}
    return {"namespace": "n", "name": pick.choice("abcde"), "facets": facets, f"{side[:-1]}Facets": of_run}


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    payloads = ["{", "[]"]
    for k in range(400):
        run = pick.randrange(120)
        time = START + timedelta(minutes=pick.randrange(200))
        payloads.append(json.dumps({
            "eventType": pick.choice(["START", "START", "COMPLETE", "COMPLETE", "COMPLETE", "FAIL", "OTHER"]),
            "eventTime": "soon" if k % 29 == 0 else time.isoformat(), "producer": pick.choice(["p1", "p2", None]),
            "run": {"runId": f"r{run}", "facets": {"mark": {"v": pick.randrange(2)}}}, "job": {"namespace": "j", "name": f"job{run % 7}"},
            "inputs": [_dataset(pick, "inputs") for _ in range(pick.randrange(3))], "outputs": [_dataset(pick, "outputs") for _ in range(pick.randrange(3))]}))
    payloads += payloads[:40]
    return [(k, None, None, None, text) for k, text in enumerate(payloads)]


@pytest.fixture(scope="module")
def parsed(spark, rows):
    return parse_messages(spark.createDataFrame([(r[0], r[4]) for r in rows], "msg_id long, payload string"))


@pytest.fixture(scope="module")
def runs(rows):
    """Per run: job, state, start, last completion, last time, producers, inputs and outputs."""
    out = {}
    for msg_id, doc in brute.parsed_events(rows):
        run = out.setdefault(doc["run"]["runId"], {"job": doc["job"]["name"], "types": set(), "start": [], "done": [], "times": [], "producers": set(), "inputs": set(), "outputs": set()})
        time = brute.iso(doc["eventTime"])
        run["types"].add(doc["eventType"])
        run["producers"] |= {doc["producer"]} - {None}
        for side in ("inputs", "outputs"):
            run[side] |= {d["name"] for d in doc[side]}
        if time:
            run["times"].append(time)
            run["start"] += [time] * (doc["eventType"] == "START")
            run["done"] += [time] * (doc["eventType"] == "COMPLETE")
    return out


def _series(items):
    """Longest stretches of items with equal first members."""
    found = []
    for item in items:
        if found and found[-1][0][0] == item[0]:
            found[-1].append(item)
        else:
            found.append([item])
    return found


def _facets(rows, upto=datetime.max):
    """All values by entity, facet and time, the last of each time."""
    values = {}
    for msg_id, doc in brute.parsed_events(rows):
        time, run = brute.iso(doc["eventTime"]), doc["run"]["runId"]
        if time is None or time > upto:
            continue
        rank = {"START": 0, "COMPLETE": 1, "FAIL": 1}.get(doc["eventType"], 2)
        found = [("run", run, doc["run"]["facets"])]
        for side, kind in (("inputs", "input"), ("outputs", "output")):
            for d in doc[side]:
                found += [("dataset", f"n/{d['name']}", d["facets"]), (kind, f"{run}|n/{d['name']}", d[f"{kind}Facets"])]
        for place, (kind, key, facets) in enumerate(found):
            for name, value in facets.items():
                if value is not None:
                    at = values.setdefault((kind, key, name), {})
                    at[time] = max(at.get(time, ((-1, 0, 0), None)), ((rank, msg_id, place), value), key=lambda x: x[0])
    return {entity: [(value, time) for time, (_, value) in sorted(at.items())] for entity, at in values.items()}


def test_facet_history(parsed, rows):
    expected = set()
    for entity, values in _facets(rows).items():
        series = _series(values)
        for one, after in zip(series, [*series[1:], None], strict=True):
            expected.add((*entity, one[0][1], after and after[0][1], json.dumps(one[0][0], sort_keys=True)))
    found = history.facet_history(parsed).cache()
    got = [(r.entity_type, r.entity_key, r.facet_name, r.valid_from, r.valid_to, json.dumps(json.loads(r.payload), sort_keys=True)) for r in found.collect()]
    assert set(got) == expected and len(got) == len(expected) > 300
    for minute in (0, 37, 120, 500):
        moment = START + timedelta(minutes=minute)
        held = {(r.entity_type, r.entity_key, r.facet_name): json.loads(r.payload) for r in history.facets_as_of(found, moment).collect()}
        assert held == {entity: values[-1][0] for entity, values in _facets(rows, moment).items()}
        latest = latest_facets(parsed, F.lit(moment)).collect()
        assert held == {(r.entity_type, r.entity_key, r.facet_name): json.loads(r.payload) for r in latest}


def _writes(runs, name):
    """(written_at, run id, run) of completed runs that wrote the dataset, in order."""
    return sorted((max(run["done"]), run_id, run) for run_id, run in runs.items() if name in run["outputs"] and run["done"] and "FAIL" not in run["types"])


def test_dataset_owners(parsed, runs):
    expected = set()
    for name in "abcde":
        series = _series([(run["job"], at, run["producers"]) for at, _, run in _writes(runs, name)])
        for k, (one, after) in enumerate(zip(series, [*series[1:], None], strict=True), 1):
            expected.add((name, k, one[0][0], one[0][1], after and after[0][1], len(one), tuple(sorted(set().union(*(x[2] for x in one))))))
    got = {(r.name, r.period, r.job_name, r.owned_from, r.owned_to, r.n_runs, tuple(r.producers)) for r in history.dataset_owners(parsed).collect()}
    assert got == expected and len(got) > 20


def test_dataset_volumes(parsed, rows, runs):
    stats = {}
    for _, doc in brute.parsed_events(rows):
        for d in doc["outputs"]:
            of = d["outputFacets"].get("outputStatistics")
            if of and of["rowCount"] is not None:
                stats[doc["run"]["runId"], d["name"]] = of
    expected = set()
    for name in "abcde":
        before = []
        for at, run_id, _ in _writes(runs, name):
            if (run_id, name) in stats:
                of = stats[run_id, name]
                usual = sum(before) / len(before) if before else None
                expected.add((name, run_id, at, of["rowCount"], of["size"], usual, of["rowCount"] / usual if usual else None))
                before.append(of["rowCount"])
    got = {(r.name, r.run_id, r.written_at, r.row_count, r["size"], r.usual_rows, r.ratio) for r in history.dataset_volumes(parsed).collect()}
    assert got == expected and len(got) > 20


def test_job_outages(parsed, runs):
    expected = set()
    for job in {run["job"] for run in runs.values()}:
        ended = sorted((min(run["start"]), run_id, "FAIL" in run["types"]) for run_id, run in runs.items()
                       if run["job"] == job and run["start"] and run["types"] & {"FAIL", "COMPLETE"})
        series = _series([(failed, at, run_id) for at, run_id, failed in ended])
        outages = [(one, after) for one, after in zip(series, [*series[1:], None], strict=True) if one[0][0]]
        expected |= {(job, k, one[0][1], after and after[0][1], len(one), one[0][2]) for k, (one, after) in enumerate(outages, 1)}
    got = {(r.job_name, r.outage, r.failed_from, r.recovered_at, r.n_failed, r.first_run_id) for r in history.job_outages(parsed).collect()}
    assert got == expected and len(got) > 5


def test_dataset_usage(parsed, runs):
    expected = set()
    for name in "abcde":
        writes = [at for at, _, _ in _writes(runs, name)]
        reads = [run for run in runs.values() if name in run["inputs"] - run["outputs"]]
        last = max((max(run["times"]) for run in reads if run["times"]), default=None)
        if writes:
            expected.add((name, len(writes), max(writes), len({run["job"] for run in reads}), last, sum(last is None or at > last for at in writes)))
    got = {(r.name, r.n_writes, r.last_write, r.n_reading_jobs, r.last_read, r.n_unread_writes) for r in history.dataset_usage(parsed).collect()}
    assert got == expected


def test_bad_data_readers(parsed, rows, runs):
    checks = {}
    for _, doc in brute.parsed_events(rows):
        for d in doc["inputs"] if brute.iso(doc["eventTime"]) else []:
            found = d["inputFacets"].get("dataQualityAssertions") or d["facets"].get("dataQualityAssertions") or {"assertions": []}
            for check in found["assertions"]:
                checks.setdefault((d["name"], check["assertion"], check.get("column")), []).append((brute.iso(doc["eventTime"]), not check["success"]))
    expected = set()
    for run_id, run in runs.items():
        for (name, *check), results in checks.items():
            past = [x for x in results if run["start"] and name in run["inputs"] and x[0] <= min(run["start"])]
            if past and max(past)[1]:
                expected.add((run_id, run["job"], name, *check, max(past)[0]))
    got = {(r.run_id, r.job_name, r.name, r.assertion, r.column_name, r.checked_at) for r in history.bad_data_readers(parsed).collect()}
    assert got == expected and len(got) > 20


def test_failure_causes(spark):
    pick = random.Random(8)
    runs = []
    for k in range(60):
        runs.append((f"r{k:02}", f"job{pick.randrange(14)}", pick.choice(["FAIL", "COMPLETE"]), [f"d{pick.randrange(14)}"], [f"d{pick.randrange(14)}"] * (k % 3 > 0)))
    rows = []
    for k, (run, job, end, reads, writes) in enumerate(runs):
        for kind in ("START", end):
            named = [[{"namespace": "n", "name": x} for x in side] for side in (reads, writes)]
            rows.append((len(rows), json.dumps({"eventType": kind, "eventTime": (START + timedelta(minutes=k)).isoformat(), "run": {"runId": run},
                                                "job": {"namespace": "j", "name": job}, "inputs": named[0], "outputs": named[1]})))
    failing = {job: run for run, job, end, *_ in runs if end == "FAIL" and run == max(r for r, j, *_ in runs if j == job)}
    feeds = {(a[1], b[1]) for a in runs for b in runs if set(a[4]) & set(b[3])}
    pairs = {}
    for job in failing:
        depth, level, seen = 0, {job}, {job}
        while level:
            depth += 1
            level = {a for a, b in feeds if b in level} - seen
            seen |= level
            pairs |= {(job, a): depth for a in level if a in failing}
    fed = {job for job, _ in pairs}
    expected = {(job, cause, depth, failing[cause], cause not in fed) for (job, cause), depth in pairs.items()}
    got = graph.failure_causes(parse_messages(spark.createDataFrame(rows, "msg_id long, payload string"))).collect()
    assert {(r.job_name, r.cause_name, r.depth, r.cause_run_id, r.is_root) for r in got} == expected and len(got) == len(expected) > 5


def test_a_large_group_spreads_over_ranges(spark):
    rows = spark.range(20_000).select(F.lit(None).cast("string").alias("key"), "id", F.floor(F.col("id") / 7000).alias("value"))
    got = periods(rows, ["key"], ["id"], ["value"], [F.count(F.lit(1)).alias("n")]).orderBy("period").collect()
    assert [(r.key, r.period, r.value, r.starts, r.next_starts, r.n) for r in got] == [
        (None, 1, 0, 0, 7000, 7000), (None, 2, 1, 7000, 14000, 7000), (None, 3, 2, 14000, None, 6000)]


def test_lists_with_other_values_keep_their_datasets(spark):
    text = json.dumps({"eventType": "START", "run": {"runId": "r"}, "job": {"namespace": "j", "name": "x"},
                       "inputs": [1, {"namespace": "n", "name": "a", "facets": {"f": {"v": 1}}}, None], "outputs": []})
    from tributary.operators.events import read_events, run_datasets

    parsed = parse_messages(spark.createDataFrame([(1, text)], "msg_id long, payload string"))
    assert [(r.n_inputs, r.n_outputs) for r in read_events(parsed).collect()] == [(3, 0)]
    assert [(r.direction, r.name) for r in run_datasets(parsed).collect()] == [("input", "a")]
