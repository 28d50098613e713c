import json
import os
import uuid

from tributary.operators import dbt, events
from tributary.sources.dbt_files import read_artifact_dirs
from tributary.sources.lineage import parse_messages, read_event_files


def _folder():
    path = f"/tmp/tributary-src-{uuid.uuid4().hex}"
    os.makedirs(path)
    return path


def test_read_event_files_lines_and_ids(spark):
    d = _folder()
    # made-up events for the test
    lines = [json.dumps({"eventType": "START", "eventTime": "2026-03-01T00:00:00Z", "producer": "p",
                         "run": {"runId": "11111111-1111-4111-8111-111111111111"},
                         "job": {"namespace": "n", "name": "j"}}), "{not json", ""]
    with open(f"{d}/part-0.jsonl", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    msgs = read_event_files(spark, d)
    rows = events.read_events(parse_messages(msgs)).collect()
    assert len(rows) == 2 and sum(r.corrupt_record is not None for r in rows) == 1
    again = {r.msg_id for r in read_event_files(spark, d).collect()}
    assert again == {r.msg_id for r in rows}


def test_read_artifact_dirs(spark):
    d = _folder()
    target = f"{d}/proj/target"
    os.makedirs(target)
    # made-up dbt artifacts for the test
    manifest = {"metadata": {"dbt_schema_version": "https://schemas.example/dbt/manifest/v3.json"},
                "nodes": {"model.p.a": {"unique_id": "model.p.a", "database": "db", "schema": "s", "name": "a"}},
                "sources": {}, "parent_map": {"model.p.a": []}}
    results = {"metadata": {"dbt_schema_version": "https://schemas.example/dbt/run-results/v3.json",
                            "generated_at": "2026-03-01T00:00:00Z"},
               "args": {"which": "run"}, "results": [{"unique_id": "model.p.a", "status": "success", "timing": []}]}
    json.dump(manifest, open(f"{target}/manifest.json", "w"), indent=2)
    json.dump(results, open(f"{target}/run_results.json", "w"), indent=2)
    files = read_artifact_dirs(spark, f"{d}/*/target/*.json", project="p")
    info = dbt.read_dbt(files).collect()
    assert len(info) == 1 and info[0].accepted and info[0].n_models == 1 and info[0].artifact_set.endswith("/target")
