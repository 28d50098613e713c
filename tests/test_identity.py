"""Datasets that tools name differently; all events are made up for the tests."""

import json

from tributary.operators import identity
from tributary.sources.lineage import parse_messages


def _message(number, tool, reads, writes, **facets):
    def listed(names, **own):
        return [{"namespace": ns, "name": name, "facets": own} for ns, name in names]

    return number, tool, json.dumps({
        "eventType": "COMPLETE", "eventTime": f"2026-03-01T00:{number:02}:00Z", "run": {"runId": f"r{number}"}, "job": {"namespace": tool, "name": f"job{number % 3}"},
        "inputs": listed(reads), "outputs": listed(writes, **facets)})


def test_one_node_for_each_dataset_across_tools(spark):
    orders, folder = ("pg://h:5432", "shop.public.orders"), ("s3a://lake", "/shop/public/orders")
    report, region = ("snowflake://acct", "A.MART.REPORT"), ("snowflake://acct.eu-west-1", "a.mart.report")
    old, new = ("hdfs://nn", "/old"), ("hdfs://nn", "/new")
    twice = [("pg://h:5432", "dw.public.items"), ("redshift://h", "dw.public.items")]
    rows = [
        _message(1, "spark", [("s3://lake", "/raw")], [folder]), _message(2, "dbt", [orders], [report]), _message(3, "warehouse", [region], [new],
                 lifecycleStateChange={"lifecycleStateChange": "RENAME", "previousIdentifier": {"namespace": old[0], "name": old[1]}}),
        _message(4, "collectors", [folder], [report]), _message(5, "queries", [old], twice), _message(6, "queries", [("s3://lake", "/dw/public/items")], [orders]), (7, "spark", "{")]
    parsed = parse_messages(spark.createDataFrame(rows, "msg_id long, tool string, payload string"))
    found = identity.dataset_identities(*identity.named_datasets(parsed)).cache()
    names = {(r.namespace, r.name): ((r.dataset_namespace, r.dataset_name), r.evidence) for r in found.collect()}
    store, table = "same store or account", "folder named after the table"
    assert names == {
        orders: (orders, [table]), folder: (orders, [store]), ("s3://lake", "/shop/public/orders"): (orders, [table, store]),
        report: (report, [store]), region: (report, [store]), new: (new, ["renamed"]), old: (new, ["renamed"])}
    edges = identity.unified_edges(parsed, found).collect()
    assert {(r.source_name, r.target_name, tuple(r.tools), r.n_jobs, r.n_runs) for r in edges} == {
        ("/raw", orders[1], ("spark",), 1, 1), (orders[1], report[1], ("collectors", "dbt"), 2, 2), (report[1], "/new", ("warehouse",), 1, 1),
        ("/new", "dw.public.items", ("queries",), 1, 1), ("/dw/public/items", orders[1], ("queries",), 1, 1)}
    assert len(edges) == 6
