"""Made-up run-event messages for tests, with the dirt real feeds carry:
redeliveries, corrupt text, unknown types, missing fields, odd times,
late terminals, aliases and cycles.  None of it is real data."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

UTC = timezone.utc
BASE = datetime(2026, 3, 1, tzinfo=UTC)

R1 = "11111111-1111-4111-8111-111111111111"
R2 = "22222222-2222-4222-8222-222222222222"
R3 = "33333333-3333-4333-8333-333333333333"
R4 = "44444444-4444-4444-8444-444444444444"
R5 = "55555555-5555-4555-8555-555555555555"


def facet(**fields):
    return {"_producer": "https://example.test/p", "_schemaURL": "https://example.test/s/1-0-0/F.json", **fields}


def ds(ns, name, **facets):
    return {"namespace": ns, "name": name, "facets": facets}


def event(etype, t, run, ns="ns", job="job_a", inputs=None, outputs=None, run_facets=None, producer="p1", **extra):
    ev = {"eventTime": t, "producer": producer,
          "schemaURL": "https://example.test/spec/1-0-2/RunEvent.json",
          "run": {"runId": run, "facets": run_facets or {}},
          "job": {"namespace": ns, "name": job, "facets": {}},
          "inputs": inputs if inputs is not None else [], "outputs": outputs if outputs is not None else []}
    if etype is not None:
        ev["eventType"] = etype
    ev.update(extra)
    return json.dumps(ev)


def messages():
    a, b, c, d = ds("pg", "a"), ds("pg", "b"), ds("pg", "c"), ds("pg", "d")
    p = [
        event("START", "2026-03-01T00:00:00Z", R1, inputs=[a]),
        event("COMPLETE", "2026-03-01T00:01:00.500Z", R1, outputs=[b]),
        event("OTHER", "2026-03-01T00:05:00Z", R1, outputs=[ds("pg", "late")]),
        event("START", "2026-03-01T01:00", R2, job="job_b", inputs=[b]),
        event("COMPLETE", "2026-03-01T01:00:30+01:00", R2, job="job_b", outputs=[c]),
        event("FAIL", "2026-03-01T01:02:00Z", R2, job="job_b"),
        event("START", "2026-03-02", R3, job="job_c", inputs=[c, ds("pg", None)],
              run_facets={"parentRun": facet(run={"runId": R1}, job={"namespace": "ns", "name": "job_a"})}),
        event("COMPLETE", "garbage", R3, job="job_c", outputs=[a, d]),
        event("RUNNING", "2026-03-02T00:00:00Z", R4, job="job_d", inputs=None),
        event(None, "2026-03-02T00:00:00Z", R4, job="job_d", outputs=[d],
              run_facets={"parent": facet(run={"runId": R3}, job={"namespace": "ns", "name": "job_c"})}),
        event("COMPLETE", "2026-03-03T00:00:00Z", R5, job="job_e", inputs=[d], outputs=[d]),
        event("START", "2026-03-03T00:10:00Z", R5, job="job_e", inputs=[d]),
        '{"eventType": "START", "run": {"runId": "x"',
        "[1, 2, 3]",
        json.dumps({"eventType": "START", "eventTime": "2026-03-01T00:00:00Z", "run": {"runId": "no-job"}}),
    ]
    rows = []
    msg_id = 0
    for i, text in enumerate(p):
        copies = 2 if i in (0, 4, 10) else 1
        for _ in range(copies):
            msg_id += 1
            rows.append((msg_id, BASE + timedelta(minutes=msg_id), "lineage.test", None, text))
    return rows


SCHEMA = "msg_id bigint, received_at timestamp, topic string, msg_key string, payload string"
