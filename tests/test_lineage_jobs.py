"""Upstream lineage and job dependencies against brute force; the events are made up for the tests."""

import json
import random

from tributary.operators import graph
from tributary.sources.lineage import parse_messages


def _event(run, job, kind, reads, writes, minute):
    def named(datasets):
        return [{"namespace": "n", "name": x} for x in datasets]

    return json.dumps({"eventType": kind, "eventTime": f"2026-03-01T00:{minute:02}:00Z", "run": {"runId": run},
                       "job": {"namespace": "j", "name": job}, "inputs": named(reads), "outputs": named(writes)})


def test_upstream_and_dependencies(spark):
    pick = random.Random(1)
    runs = [(f"r{i}", f"job{pick.randrange(8)}", pick.choice(["COMPLETE", "COMPLETE", "FAIL", "START"]),
             pick.sample("abcdefghij", pick.randrange(3)), pick.sample("abcdefghij", pick.randrange(3)), i) for i in range(40)]
    rows = [(i, _event(*run)) for i, run in enumerate(runs)] + [(99, "{"), (100, _event(*runs[0]))]
    parsed = parse_messages(spark.createDataFrame(rows, "msg_id long, payload string"))

    made = {(b, a) for _, _, kind, reads, writes, _ in runs if kind == "COMPLETE" for a in reads for b in writes if a != b}
    derived, expected = {b for b, _ in made}, set()
    for start in derived:
        depth, level, seen = 0, {start}, {start}
        while level:
            depth += 1
            level = {a for b, a in made if b in level} - seen
            seen |= level
            expected |= {(start, a, depth, a not in derived) for a in level}
    got = {(r.name, r.source_name, r.depth, r.is_origin) for r in graph.upstream_lineage(parsed).collect()}
    assert got == expected and len(expected) > 20

    pairs = {}
    for run, job, kind, _, writes, _ in runs:
        for other, reader, _, reads, _, minute in runs:
            if kind == "COMPLETE" and job != reader and set(writes) & set(reads):
                found = pairs.setdefault((job, reader), (set(), set(), set(), set()))
                for into, new in zip(found, (set(writes) & set(reads), {run}, {other}, {minute}), strict=True):
                    into |= new
    got = {(r.upstream_name, r.downstream_name): (r.n_datasets, r.n_upstream_runs, r.n_downstream_runs, r.last_seen.minute)
           for r in graph.job_dependencies(parsed).collect()}
    assert got == {key: (len(a), len(b), len(c), max(d)) for key, (a, b, c, d) in pairs.items()}
