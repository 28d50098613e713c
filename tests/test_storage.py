import uuid

from pyspark.sql import functions as F

from events_fixture import SCHEMA, messages
from tributary.plans import storage
from tributary.operators import events as ops
from tributary.sources.lineage import parse_messages


def _root():
    return f"/tmp/tributary-test-{uuid.uuid4().hex}"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_store_events_is_repeatable(spark):
    out = _root()
    msgs = spark.createDataFrame(messages(), SCHEMA)
    storage.store_events(msgs, out)
    first = _rows(spark.read.parquet(f"{out}/events").select("msg_id", "event_type", "event_date"))
    storage.store_events(msgs, out)
    assert _rows(spark.read.parquet(f"{out}/events").select("msg_id", "event_type", "event_date")) == first
    assert spark.read.parquet(f"{out}/quarantine").count() == 2
    facets = spark.read.parquet(f"{out}/events").where(F.size(F.map_keys("run.facets")) > 0).select("run.facets").first()
    assert facets is not None


def test_run_history_any_split_and_reload(spark):
    msgs = messages()
    want = _rows(ops.run_history(parse_messages(spark.createDataFrame(msgs, SCHEMA))))
    one = _root()
    storage.load_messages(spark.createDataFrame(msgs, SCHEMA), one, 1)
    assert _rows(storage.run_history(spark, one).select(*[c for c in ["run_id", "job_namespace", "job_name", "state", "started_at", "ended_at", "duration_ms", "n_events", "parent_run_id"]])) == want
    split = _root()
    cut = len(msgs) // 2
    storage.load_messages(spark.createDataFrame(msgs[cut:], SCHEMA), split, 1)
    storage.load_messages(spark.createDataFrame(msgs[:cut], SCHEMA), split, 2)
    storage.load_messages(spark.createDataFrame(msgs, SCHEMA), split, 3)
    got = _rows(storage.run_history(spark, split).select("run_id", "job_namespace", "job_name", "state", "started_at",
                                                          "ended_at", "duration_ms", "n_events", "parent_run_id"))
    assert got == want
