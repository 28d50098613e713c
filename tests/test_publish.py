import json

from pyspark.sql import functions as F

from events_fixture import SCHEMA, messages
from tributary.operators import export, http_publish
from tributary.operators.extractors import apply_extractors, conform
from tributary.sources.lineage import parse_messages


def _events(spark):
    d = export.distinct_payloads(parse_messages(spark.createDataFrame(messages(), SCHEMA)))
    return d.select("msg_id", "run_id", "payload", F.lit(None).cast("timestamp").alias("event_ts"))


def test_publish_http_records_every_delivery(spark):
    def make_sender():
        # an in-process receiver made up for the test: accepts everything except one run
        def send(body):
            doc = json.loads(body)
            if doc["run"]["runId"].startswith("2222"):
                return 500, "HTTP 500 made-up failure"
            return 200, None
        return send

    rows = http_publish.publish_http(_events(spark), make_sender).collect()
    assert len(rows) == _events(spark).count()
    assert all(r.delivered == (r.status == 200) for r in rows)
    assert {r.error for r in rows if not r.delivered} == {"HTTP 500 made-up failure"}


def test_unreachable_endpoint_becomes_rows(spark):
    rows = http_publish.publish_http(_events(spark).limit(2), http_publish.http_sender("http://127.0.0.1:9", timeout=0.5)).collect()
    assert rows and all(not r.delivered and r.status is None and r.error for r in rows)


def test_kafka_messages_are_canonical(spark):
    rows = export.kafka_messages(parse_messages(spark.createDataFrame(messages(), SCHEMA)), "lineage.events").collect()
    for r in rows:
        doc = json.loads(r.value)
        assert r.key is None and r.topic == "lineage.events"
        assert list(doc) == sorted(doc)


def test_with_facets_round_trip(spark):
    value = F.struct(F.lit("p").alias("_producer"), F.lit("s").alias("_schemaURL"), F.col("msg_id").alias("msgId"))
    parsed = parse_messages(spark.createDataFrame(messages(), SCHEMA))
    out = {r.msg_id: json.loads(r.payload) for r in export.with_facets(parsed, "acme_receipt", value).collect()}
    src = {r.msg_id: json.loads(r.payload) for r in export.distinct_payloads(parsed).collect()}
    for mid, doc in out.items():
        before = src[mid]
        assert doc["run"]["facets"]["acme_receipt"]["msgId"] == mid
        for side in ("inputs", "outputs"):
            if before.get(side) is None:
                assert doc.get(side) is None
            else:
                assert all(d["facets"]["acme_receipt"]["msgId"] == mid for d in doc[side])
        stripped = json.loads(json.dumps(doc))
        stripped["run"]["facets"].pop("acme_receipt")
        if "facets" not in before["run"]:
            stripped["run"].pop("facets")  # the facets object was created for the new facet
        for side in ("inputs", "outputs"):
            for d in stripped.get(side) or []:
                d["facets"].pop("acme_receipt")
        assert stripped["run"] == before["run"] and stripped.get("job") == before.get("job")


def test_user_extractor_overrides_builtin(spark):
    recs = {"query_log": spark.createDataFrame([("q1", "tag", "SELECT * FROM t")], "query_id string, client_tag string, sql string")}

    def mine(df):
        return df.select(F.col("query_id").alias("record_id"), F.lit("mine").alias("kind"))

    got = apply_extractors(recs, {"query_log": mine}).collect()
    assert [(r.record_id, r.kind, r.inputs) for r in got] == [("q1", "mine", None)]
    assert conform(recs["query_log"]).columns[:2] == ["record_id", "kind"]


def test_reconcile_pairs_and_wildcards(spark):
    from tributary.operators.reconcile import reconcile_events

    # made-up expected and actual events for the test
    exp = [(1, json.dumps({"eventType": "START", "eventTime": "is_datetime", "job": {"name": "j"},
                           "inputs": [{"name": "a", "x": 1}, {"name": "b"}], "run": {"runId": "any"}})),
           (2, json.dumps({"eventType": "COMPLETE", "job": {"name": "j"}, "outputs": [{"name": "o"}]})),
           (3, json.dumps({"eventType": "START", "job": {"name": "missing"}}))]
    act = [(10, json.dumps({"eventType": "START", "eventTime": "2026-03-01T00:00:00Z", "job": {"name": "j"},
                            "inputs": [{"name": "b"}, {"name": "a", "x": 2}], "run": {"runId": "r1"}, "extra": 1})),
           (11, json.dumps({"eventType": "COMPLETE", "job": {"name": "j"}, "outputs": [{"name": "o"}, {"name": "p"}]}))]
    e = spark.createDataFrame(exp, "event_key long, payload string")
    a = spark.createDataFrame(act, "event_key long, payload string")
    got = {(r.pair, r.path, r.problem) for r in reconcile_events(e, a).collect()}
    assert ("j|START|1", "inputs[a].x", "value differs") in got
    assert ("j|COMPLETE|1", "outputs#len", "length differs") in got
    assert ("missing|START|1", "eventType", "no actual event") in got
    assert not any(p[1] in ("eventTime", "run.runId") for p in got)


def test_leaves_are_made_for_few_documents_at_once():
    import pandas as pd

    from tributary.operators.reconcile import json_leaves

    made = list(json_leaves.func(iter([pd.Series(['{"a": 1}'] * 250)])))
    assert [len(part) for part in made] == [100, 100, 50]
