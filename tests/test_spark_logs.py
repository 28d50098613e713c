"""Spark log jobs over an event log written by a real Spark application."""

import os
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

from tributary.operators import sparklog
from tributary.sources.event_logs import read_event_logs


@pytest.fixture(scope="module")
def log(spark):
    root = f"/tmp/tributary-eventlog-{uuid.uuid4().hex}"
    os.makedirs(f"{root}/logs")
    script = Path(__file__).with_name("make_event_log.py")
    subprocess.run([sys.executable, str(script), f"{root}/logs", f"{root}/out"], check=True, timeout=600,
                   capture_output=True)
    return sparklog.parse_log(read_event_logs(spark, f"{root}/logs")), root


def test_runs_and_names(log):
    parsed, _ = log
    runs = sparklog.spark_runs(parsed).collect()
    assert runs and all(r.state == "COMPLETE" for r in runs)
    assert all(r.job_name.startswith("my_xml_based_application.") for r in runs)


def test_outputs_inputs_and_counts(log):
    parsed, root = log
    outs = {r.name: r for r in sparklog.spark_outputs(parsed).collect() if r.name}
    assert any(n.endswith("/out/numbers") for n in outs) and any(n.endswith("/out/threes") for n in outs)
    ins = {r.name for r in sparklog.spark_inputs(parsed).collect()}
    assert any(n.endswith("/out/numbers") for n in ins)
    stats = sparklog.spark_output_stats(parsed).collect()
    assert sum(r.row_count for r in stats) == 1000 + sum(1 for i in range(1000) if i % 7 == 3)
