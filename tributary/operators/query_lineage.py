"""Query logs as task lineage: catalogued input tables, output tables
with schemas, the SQL, and the warehouse query id when there is one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.catalog import collect_schemas
from tributary.functions.ids import uuid_from
from tributary.operators import emit
from tributary.operators.naming import identify_warehouses
from tributary.operators.sqltables import query_log_tables


def query_log_lineage(queries: DataFrame, columns: DataFrame, connections: DataFrame) -> DataFrame:
    """One row per (query, direction, dataset) of tables found in the catalog.

    The query's database overrides its connection's; names are completed to
    database.schema.table before the catalog lookup.  Only outputs carry a
    schema.  ``external_query_id`` is set when the query has exactly one
    warehouse query id.
    """
    q = queries.dropDuplicates(["query_id"]).select("query_id", "conn_id", "database", "sql", "query_ids")
    tables = query_log_tables(queries).where(F.col("error").isNull())
    conns = connections.select("conn_id", F.col("schema").alias("conn_database"))
    ns = identify_warehouses(connections).select("conn_id", "namespace")
    t = tables.join(q, "query_id").join(conns, "conn_id", "left").join(ns, "conn_id", "left")
    db = F.coalesce(F.col("database"), F.col("conn_database"))
    parts = F.split("table", r"\.")
    full = F.when(F.size(parts) == 2, F.concat_ws(".", db, F.col("table"))).otherwise(F.col("table"))
    t = t.withColumn("name", full)
    catalog = collect_schemas(columns).select(
        F.concat_ws(".", "table_catalog", "table_schema", "table_name").alias("name"), "fields")
    found = t.join(catalog, "name")
    return found.select(
        "query_id", "direction", "namespace", "name",
        F.when(F.col("direction") == "output", F.col("fields")).alias("fields"),
        F.col("sql").alias("sql"),
        F.when(F.size("query_ids") == 1, F.col("query_ids")[0]).alias("external_query_id"),
    ).distinct()


QUERY_PRODUCER = "https://github.example/tributary/queries"


def query_log_events(queries: DataFrame, columns: DataFrame, connections: DataFrame) -> DataFrame:
    """One complete JSON run event per logged query that reads or writes a catalogued table.

    The event is COMPLETE, or FAIL for a query with an error; the job is the
    client's tag. Tables of connections without a naming rule are left out.
    """
    tables = query_log_lineage(queries, columns, connections).where("namespace is not null")

    def side(direction: str, extra: str) -> Column:
        facets = emit.facets(dataSource=emit.datasource_facet(F.col("namespace")), schema=emit.schema_facet(F.col("fields")))
        dataset = F.struct("namespace", "name", facets.alias("facets"), emit.facets().alias(extra))
        return F.collect_list(F.when(F.col("direction") == direction, dataset))

    touched = tables.groupBy("query_id").agg(side("input", "input_facets").alias("inputs"), side("output", "output_facets").alias("outputs"))
    rows = touched.join(queries.dropDuplicates(["query_id"]), "query_id").select(
        "query_id", F.when(F.col("error_message").isNull(), "COMPLETE").otherwise("FAIL").alias("event_type"), F.col("submitted_at").alias("event_ts"),
        uuid_from(F.col("query_id")).alias("run_id"), F.lit("queries").alias("job_namespace"), F.col("client_tag").alias("job_name"),
        emit.facets().alias("run_facets"), emit.facets(sql=emit.facet_json(query=F.col("sql"))).alias("job_facets"), "inputs", "outputs")
    return emit.build_events(rows, QUERY_PRODUCER)
