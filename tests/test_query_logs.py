from datetime import datetime

import pytest

from tributary.operators.query_lineage import query_log_lineage
from tributary.operators.sqltables import query_log_tables

LOG = "query_id string, sql string, default_schema string"

# made-up statements: tables read, tables written
STATEMENTS = {
    "SELECT * FROM a": ("a", ""),
    "SELECT 1": ("", ""),
    "/* FROM\nhidden */ SELECT * FROM a -- FROM b\n, c": ("a c", ""),
    "SELECT ' FROM x; it''s -- no' AS t, b FROM a /* JOIN d */": ("a", ""),
    "WITH Foo AS (SELECT * FROM a) SELECT * FROM foo, b": ("a b", ""),
    "WITH p (x, y) AS (SELECT 1, 2 FROM a), q AS (SELECT * FROM p) SELECT * FROM q JOIN c ON q.x = c.x": ("a c", ""),
    "SELECT * FROM a, (SELECT max(x) FROM b WHERE y IN (SELECT y FROM d)) x, c": ("a b c d", ""),
    "SELECT * FROM a LEFT JOIN b USING (id), c WHERE a.x IS DISTINCT FROM b.x ORDER BY p, q": ("a b c", ""),
    "SELECT * FROM (a JOIN b ON a.x = b.x)": ("a b", ""),
    "SELECT substring(a FROM 2), EXTRACT(day FROM ts) FROM a, UNNEST(a.items) i": ("a", ""),
    "SELECT x FROM a UNION ALL (SELECT x FROM `p-1`.d.b)": ("a p-1.d.b", ""),
    "INSERT INTO t (x, y) SELECT x, y FROM a": ("a", "t"),
    "INSERT OVERWRITE TABLE t SELECT * FROM a": ("a", "t"),
    "MERGE INTO t USING s ON t.id = s.id WHEN MATCHED THEN UPDATE SET x = s.x WHEN NOT MATCHED THEN INSERT (id) VALUES (s.id)": ("s", "t"),
    "MERGE INTO t x USING (SELECT * FROM s) y ON x.id = y.id WHEN MATCHED THEN DELETE": ("s", "t"),
    "UPDATE t SET x = 1 FROM a WHERE a.id = t.id": ("a", "t"),
    "DELETE FROM t USING a WHERE a.id = t.id": ("a", "t"),
    "CREATE OR REPLACE TABLE t AS SELECT * FROM a": ("a", "t"),
    "CREATE TABLE t USING parquet AS SELECT * FROM a": ("a", "t"),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(sql, sql, None) for sql in STATEMENTS]
    return query_log_tables(spark.createDataFrame(rows, LOG)).collect()


@pytest.mark.parametrize("sql", STATEMENTS)
def test_tables_of_statement(found, sql):
    rows = [r for r in found if r.query_id == sql]
    assert not [r.error for r in rows if r.error]
    got = tuple(" ".join(sorted(r.table for r in rows if r.direction == way)) for way in ("input", "output"))
    assert got == STATEMENTS[sql]


def test_scripts_errors_and_default_schema(spark):
    rows = [("script", "INSERT INTO t SELECT * FROM a; SELECT * FROM x.b;", "main"), ("script", "INSERT INTO t SELECT * FROM a; SELECT * FROM x.b;", "main"),
            ("no as", "WITH c (SELECT 1) SELECT * FROM c", None), ("open", "SELECT (1 FROM a", None), ("null", None, None), ("empty", " ", None)]
    got = {tuple(r) for r in query_log_tables(spark.createDataFrame(rows, LOG)).collect()}
    assert got == {
        ("script", 0, "input", "main.a", None), ("script", 0, "output", "main.t", None), ("script", 1, "input", "x.b", None),
        ("no as", 0, None, None, "malformed CTE: missing AS"), ("open", 0, None, None, "parentheses do not match"),
    }


def test_lineage_keeps_catalogued_tables(spark):
    queries = spark.createDataFrame(
        [("q", "c", None, "s", "INSERT INTO t SELECT * FROM a, unknown", ["w1"]), ("r", "c", None, "s", "SELECT * FROM a", ["w1", "w2"])],
        "query_id string, conn_id string, database string, default_schema string, sql string, query_ids array<string>")
    columns = spark.createDataFrame(
        [("db", "s", name, "id", 1, "int", "int4", datetime(2026, 3, 1)) for name in ("a", "t")],
        "table_catalog string, table_schema string, table_name string, column_name string, ordinal_position int, data_type string, udt_name string, snapshot_at timestamp")
    # a made-up connection
    connections = spark.createDataFrame(
        [("c", "postgres", "h", 5432, "db", None, None, None, None, None)],
        "conn_id string, conn_type string, host string, port int, schema string, login string, password string, extra string, uri string, method string")
    got = {(r.query_id, r.direction, r.name, r.fields is not None, r.external_query_id)
           for r in query_log_lineage(queries, columns, connections).collect()}
    assert got == {("q", "input", "db.s.a", False, "w1"), ("q", "output", "db.s.t", True, "w1"), ("r", "input", "db.s.a", False, None)}
