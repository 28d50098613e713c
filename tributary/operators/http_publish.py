"""Backfill run events to a lineage HTTP endpoint from the executors.

Events are partitioned by run and sorted by event time, so each run's
events are sent in order; every partition opens one connection and sends
one POST per event.  Failures become rows (status, error) instead of
failing the job.
"""

from __future__ import annotations

import http.client
import sys
import urllib.parse
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tributary.functions import pyhelpers

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATUS_T = "msg_id long, run_id string, status int, delivered boolean, error string"
Sender = Callable[[str], tuple[int | None, str | None]]


def http_sender(url: str, api_key: str | None = None, params: dict[str, str] | None = None,
                timeout: float = 5.0) -> Callable[[], Sender]:
    """A factory of senders that POST to ``url`` + '/api/v1/lineage' over
    one connection per partition."""
    parts = urllib.parse.urlsplit(url.rstrip("/") + "/api/v1/lineage")
    query = urllib.parse.urlencode(params or {})
    path = parts.path + (f"?{query}" if query else "")
    headers = {"Content-Type": "application/json"}
    if api_key:
        headers["Authorization"] = f"Bearer {api_key}"

    def make() -> Sender:
        conn_cls = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
        conn = conn_cls(parts.netloc, timeout=timeout)

        def send(body: str):
            try:
                conn.request("POST", path, body=body.encode("utf-8"), headers=headers)
                resp = conn.getresponse()
                resp.read()
                ok = 200 <= resp.status < 300
                return resp.status, None if ok else f"HTTP {resp.status} {resp.reason}"
            except Exception as exc:
                conn.close()
                return None, f"{type(exc).__name__}: {exc}"
        return send
    return make


def publish_http(events: DataFrame, make_sender: Callable[[], Sender]) -> DataFrame:
    """Send each event (msg_id, run_id, event_ts, payload) once; one status row per event."""
    ordered = events.repartition("run_id").sortWithinPartitions("run_id", "event_ts", "msg_id")

    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = make_sender()
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                status, error = send(pyhelpers.canonical_json(r.payload) or r.payload)
                rows.append((r.msg_id, r.run_id, status, status is not None and 200 <= status < 300, error))
            yield pd.DataFrame(rows, columns=["msg_id", "run_id", "status", "delivered", "error"]).astype(
                {"status": "Int32"})

    return ordered.select("msg_id", "run_id", "event_ts", "payload").mapInPandas(deliver, STATUS_T)
