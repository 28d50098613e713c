"""Tables, schemas, unknown plan nodes and run facets of made-up Spark logs."""

import json

import pytest

from tributary.operators import sparklog


def _start(execution, node, plan="", children=(), **metadata):
    info = {"nodeName": node, "simpleString": node, "metadata": metadata, "children": list(children)}
    return {"Event": "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart", "executionId": execution, "rootExecutionId": execution,
            "time": 1_770_000_000_000 + execution, "physicalPlanDescription": plan, "sparkPlanInfo": info}


def _node(node, **metadata):
    return {"nodeName": node, "simpleString": node, "metadata": metadata, "children": []}


def _log(spark, **properties):
    location = "InMemoryFileIndex(1 paths)[hdfs://nn/wh/mart.db/t0]"
    events = [
        {"Event": "SparkListenerApplicationStart", "App Name": "App"},
        {"Event": "SparkListenerEnvironmentUpdate", "Spark Properties": {"spark.sql.warehouse.dir": "hdfs://nn/wh", **properties}},
        _start(1, "Execute CreateDataSourceTableAsSelectCommand", "Arguments: `spark_catalog`.`mart`.`t0`, ErrorIfExists"),
        _start(2, "Execute AlterTableRenameCommand", "Arguments: `spark_catalog`.`mart`.`t0`, `t1`, false"),
        _start(3, "Project", children=[_node("Scan parquet spark_catalog.mart.t0", Location=location), _node("Scan hive spark_catalog.mart.h"),
                                       _node("BatchScan spark_catalog.mart.v"), _node("BatchScan parquet hdfs://nn/x/y", Location="InMemoryFileIndex(1 paths)[hdfs://nn/x/y]")]),
        _start(4, "Execute DropTableCommand", "Arguments: `t9`, true"),
    ]
    return _parsed(spark, events)


def _parsed(spark, events):
    rows = [("app", n, json.dumps(event)) for n, event in enumerate(events)]
    return sparklog.parse_log(spark.createDataFrame(rows, "app_id string, line_no bigint, line string"))


METASTORE = {"spark.hadoop.hive.metastore.uris": "thrift://meta:9083"}


@pytest.mark.parametrize(("properties", "namespace", "prefix"), [({}, "hdfs://nn", "/wh/mart.db/"), (METASTORE, "hive://meta:9083", "mart.")])
def test_written_and_read_tables_have_one_name(spark, properties, namespace, prefix):
    log = _log(spark, **properties)
    written = {r.execution_id: (r.namespace, r.name, r.lifecycle, r.previous_name) for r in sparklog.spark_outputs(log).collect()}
    assert written == {
        1: (namespace, f"{prefix}t0", "CREATE", None), 2: (namespace, f"{prefix}t1", "RENAME", f"{prefix}t0"), 4: (None, None, "DROP", None),
    }
    read = {(r.namespace, r.name) for r in sparklog.spark_inputs(log).collect()}
    assert read == {(namespace, f"{prefix}{t}") for t in ("t0", "h", "v")} | {("hdfs://nn", "/x/y")}


def test_events_name_the_previous_table(spark):
    events = [json.loads(r.payload) for r in sparklog.spark_log_events(_log(spark)).where("execution_id = 2").collect()]
    assert events
    for event in events:
        facet = event["outputs"][0]["facets"]["lifecycleStateChange"]
        assert facet["previousIdentifier"] == {"name": "/wh/mart.db/t0", "namespace": "hdfs://nn"}


def test_schemas_unknown_nodes_and_run_facets(spark):
    location = "InMemoryFileIndex(1 paths)[/data/a]"
    log = _parsed(spark, [
        {"Event": "SparkListenerLogStart", "Spark Version": "3.5.1"},
        _start(1, "AdaptiveSparkPlan", "the plan", children=[{**_node("Oddity"), "children": [
            _node("Scan parquet", Location=location, ReadSchema="struct<id:bigint,at:struct<x:int,y:string>>"), _node("MysteryRelation")]}]),
        {"Event": "SparkListenerJobStart", "Job ID": 7, "Stage IDs": [1], "Properties": {"spark.sql.execution.id": "1", "user": "ann", "secret": "x"}},
        {"Event": "SparkListenerJobEnd", "Job ID": 7, "Job Result": {"Result": "JobFailed", "Exception": {"Message": "disk full"}}},
    ])
    schemas = [(r.execution_id, r.location, [tuple(f) for f in r.fields], r.partial) for r in sparklog.spark_schemas(log).collect()]
    assert schemas == [(1, location, [("id", "long"), ("at", "struct")], True)]
    assert {(r.role, r.node) for r in sparklog.spark_unknown_nodes(log).collect()} == {("root", "Oddity"), ("leaf", "MysteryRelation")}
    facets = sparklog.spark_run_facets(log).first()
    assert (facets.spark_version, facets.plan, facets.error_message, facets.env) == ("3.5.1", "the plan", "disk full", {"user": "ann"})
    assert sparklog.spark_runs(log).first().state == "FAIL"
