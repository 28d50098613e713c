"""Joins between tables that grow with the events are shuffled: a broadcast would gather one side on the Spark driver.

All events are made up for the tests.
"""

import pytest
from events_fixture import SCHEMA, messages

from tributary.operators import graph
from tributary.sources.lineage import parse_messages


def _broadcasts(df):
    df.collect()
    return "Broadcast" in df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def parsed(spark):
    return parse_messages(spark.createDataFrame(messages(), SCHEMA))


def test_lineage_edges_are_joined_by_shuffles(parsed):
    assert not _broadcasts(graph.lineage_edges(parsed))


@pytest.fixture()
def stored(monkeypatch):
    """Whether each table that a job stored on its way was made by a broadcast."""
    seen, cut = [], graph._cut

    def watched(df):
        seen.append(_broadcasts(df))
        return cut(df)

    monkeypatch.setattr(graph, "_cut", watched)
    return seen


def test_job_dependencies_are_joined_by_shuffles(parsed, stored):
    assert not _broadcasts(graph.job_dependencies(parsed))
    assert stored and not any(stored)


def test_dataset_impact_is_walked_by_shuffles(parsed, stored):
    assert not _broadcasts(graph.dataset_impact(parsed))
    assert stored and not any(stored)
