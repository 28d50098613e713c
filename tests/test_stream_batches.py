"""What streaming jobs do with one batch."""

import threading

import pandas as pd
import pytest

from tributary.sources import lineage
from tributary.streaming import store


def test_objects_are_told_without_reading_the_event(spark):
    # made-up payloads for the test, some of them broken
    payloads = ['{"run": {"runId": "r"}}', ' {"a": 1, "a": 2} ', "{}", "[{}]", "{} {}", '{"a": ', "{'a': 1}", '{"a": NaN}', "", "text", None]
    messages = spark.createDataFrame(list(enumerate(payloads)), "msg_id long, payload string")
    told = [r.is_object for r in lineage.flag_objects(messages).orderBy("msg_id").collect()]
    assert told == [True] * 3 + [False] * 8
    assert told == [r.is_object for r in lineage.parse_messages(messages).orderBy("msg_id").collect()]


def test_tables_of_a_batch_are_written_side_by_side(spark, tmp_path, monkeypatch):
    both, write = threading.Barrier(2, timeout=60), store.write_batch

    def meet(*args):
        both.wait()
        write(*args)

    monkeypatch.setattr(store, "write_batch", meet)
    store.write_tables({"a": spark.range(3), "b": spark.range(5)}, str(tmp_path), 7)
    assert [store.read_batches(spark, str(tmp_path), table, "id long").where("batch = 7").count() for table in "ab"] == [3, 5]


def test_a_table_that_cannot_be_written_fails_the_batch(spark, tmp_path):
    broken = spark.range(3).selectExpr("raise_error('no room') as id")
    with pytest.raises(Exception, match="no room"):
        store.write_tables({"a": spark.range(3), "b": broken}, str(tmp_path), 0)


class _State:
    """One run's state, as the pairing uses it."""

    hasTimedOut, exists, get = False, False, None

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutDuration(self, _):
        pass
