"""Relay: forward every incoming run event unchanged to several sinks.

A batch is done only when every sink accepted it; a failing sink fails the
batch, which is retried to all sinks.  File sinks are keyed by batch id, so
a retry rewrites rather than duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.sources.lineage import flag_objects
from tributary.streaming.store import read_batches, write_batch

Sink = Callable[[DataFrame, int], None]


def file_sink(root: str) -> Sink:
    """A sink writing each batch's (msg_id, payload) rows under ``root``."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df.select("msg_id", "payload"), root, "events", batch_id)
    return write


class FanOut:
    """``foreachBatch`` handler sending each batch to every sink."""

    def __init__(self, sinks: dict[str, Sink], reject_root: str):
        self.sinks = sinks
        self.reject_root = reject_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = flag_objects(batch.select("msg_id", "payload")).persist()
        try:
            forwarded = parsed.where("is_object").select("msg_id", "payload")
            for sink in self.sinks.values():
                sink(forwarded, batch_id)
            write_batch(parsed.where(~F.col("is_object")).select("msg_id", "payload"),
                        self.reject_root, "rejected", batch_id)
        finally:
            parsed.unpersist()


def fan_out(messages: DataFrame, sinks: dict[str, Sink], reject_root: str, checkpoint: str,
            available_now: bool = True) -> StreamingQuery:
    writer = messages.writeStream.foreachBatch(FanOut(sinks, reject_root)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def delivered(spark: SparkSession, sink_roots: dict[str, str]) -> DataFrame:
    """(sink, msg_id, payload) of everything the file sinks hold."""
    out = None
    for name, root in sink_roots.items():
        rows = read_batches(spark, root, "events", "msg_id bigint, payload string").select(
            F.lit(name).alias("sink"), "msg_id", "payload")
        out = rows if out is None else out.unionByName(rows)
    return out
