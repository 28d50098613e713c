"""Identity resolution: canonical dataset and job names for recorded
locations, so that records from different tools join on equal names.

All operators are projections over native string expressions; none
shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.ids import is_uuid
from tributary.functions.text import snake_case

OPTIONS_T = "map<string,string>"

# scheme ':' then optionally '//' authority, then a path
LOCATION_PATTERN = r"^([A-Za-z][A-Za-z0-9+.\-]*):(//([^/]*))?(.*)$"


def options_map(options: Column) -> Column:
    """The JSON options object as a string map (empty when absent)."""
    return F.coalesce(F.from_json(options, OPTIONS_T), F.create_map().cast(OPTIONS_T))


def clean_path(path: Column) -> Column:
    """Collapse repeated slashes and drop a trailing slash (except for '/')."""
    collapsed = F.regexp_replace(path, "/{2,}", "/")
    return F.when((collapsed != "/") & collapsed.endswith("/"),
                  F.regexp_replace(collapsed, "/$", "")).otherwise(collapsed)


def path_namespace_name(location: Column) -> tuple[Column, Column]:
    """(namespace, name) of a file, object-store or filesystem location."""
    has_scheme = location.rlike(LOCATION_PATTERN)
    scheme = F.regexp_extract(location, LOCATION_PATTERN, 1)
    has_authority = F.regexp_extract(location, LOCATION_PATTERN, 2) != ""
    authority = F.regexp_extract(location, LOCATION_PATTERN, 3)
    path = F.regexp_extract(location, LOCATION_PATTERN, 4)
    namespace = (
        F.when(~has_scheme, F.lit("file"))
        .when(has_authority & (authority != ""), F.concat(scheme, F.lit("://"), authority))
        .otherwise(scheme)
    )
    name = clean_path(F.when(has_scheme, path).otherwise(location))
    return namespace, name


def identify_paths(refs: DataFrame, location_col: str = "raw") -> DataFrame:
    """Namespace and name for each location."""
    ns, name = path_namespace_name(F.col(location_col))
    return refs.select("ref_id", ns.alias("namespace"), name.alias("name"))


# Digits after a colon are a port, unless an '@' shows that they begin a password.
_PORT = r"\d+(?:$|;|,(?![^:@/?;]*@)|\?(?![^=@]*@)|/(?![^@?;=]*@))"
# A password ends at the '@' that only a host follows.
_PASSWORD = r"\S*?@(?=[^@/,]*(?:[,/?;]|$))"
_JDBC_USER_INFO = rf"(?<=[/,])[^/:@,;?&\s\[]+:(?!{_PORT}){_PASSWORD}"
_JDBC_LOGIN = r"(?i)(?:user|username|password)="
# A value in braces ends with them; any other may hold a comma, unless another parameter follows it.
_VALUE = r"(?:\{{(?:[^}}]|\}}\}})*\}}|(?:(?!,\s*[\w.]+=)[^{ends}])*)"
_IN_PARENTHESES, _AFTER_SIGN = _VALUE.format(ends=")"), _VALUE.format(ends=";&")


def clean_jdbc_url(url: Column) -> Column:
    """A JDBC URL without 'jdbc:' and without any credentials."""
    u = F.regexp_replace(url, r"^jdbc:", "")
    # in parentheses: a parameter alone, the last of several, or one before others
    u = F.regexp_replace(u, rf"\({_JDBC_LOGIN}{_IN_PARENTHESES}\)", "")
    u = F.regexp_replace(u, rf"(?:,\s*{_JDBC_LOGIN}{_IN_PARENTHESES})+(?=\))", "")
    u = F.regexp_replace(u, rf"(?<=[(,]){_JDBC_LOGIN}{_IN_PARENTHESES},(?=[^()]*\))", "")
    u = F.regexp_replace(u, rf"(?<=[?;&,:]){_JDBC_LOGIN}{_AFTER_SIGN}[;&,]?", "")
    u = F.regexp_replace(u, rf"(?<=:)(?!\d+/)[^/:@;?&,\s]+/{_PASSWORD}", "@")
    return F.regexp_replace(u, _JDBC_USER_INFO, "")


def identify_jdbc(refs: DataFrame) -> DataFrame:
    """JDBC sources named by their cleaned URL and table option."""
    table = options_map(F.col("options"))["dbtable"]
    return refs.select(
        "ref_id",
        clean_jdbc_url(F.col("raw")).alias("namespace"),
        F.when(F.coalesce(table, F.lit("")) != "", table).otherwise(F.lit("COMPLEX")).alias("name"),
    )


# scheme, user info, host, port, path, query, fragment; a password may hold any sign,
# and ends at the first '@' that only a host follows; digits before a '/' are a port,
# unless an '@' with a host and a path follows
URI_PATTERN = (
    r"^([^:/?#]+)://(?:([^/?#]*|[^/:?#@]*:(?!\d*(?:$|[?#](?![^=@]*@)|/(?![^@?#]*@[^@/?#]*/))).*?)@(?=[^@/?#]*(?:[/?#]|$)))?"
    r"(\[[^\]]*\]|[^/:?#]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$"
)
# query keys that hold secrets, and the snowflake keys that are kept
SECRET_KEY_PARTS = ["aws_access_key_id", "aws_secret_access_key", "extra__snowflake__"]
KEPT_SNOWFLAKE_KEYS = ["extra__snowflake__warehouse", "extra__snowflake__account", "extra__snowflake__database"]


def _uri_part(uri: Column, i: int) -> Column:
    return F.regexp_extract(uri, URI_PATTERN, i)


def redact_connection_uri(uri: Column) -> Column:
    """Connection URI without user info or secret query parameters."""
    scheme = F.regexp_replace(_uri_part(uri, 1), r"^postgresql", "postgres")
    host = F.lower(_uri_part(uri, 3))
    port = _uri_part(uri, 4)
    authority = F.when(port != "", F.concat(host, F.lit(":"), port)).otherwise(host)
    path = _uri_part(uri, 5)
    query = _uri_part(uri, 6)
    frag = _uri_part(uri, 7)
    # a '#' within the password starts no fragment
    frag_present = (frag != "") | uri.endswith("#")
    pairs = F.filter(F.split(query, "&"), lambda p: p != "")

    def key(p: Column) -> Column:
        return F.try_url_decode(F.split_part(p, F.lit("="), F.lit(1)))

    def value(p: Column) -> Column:
        return F.try_url_decode(F.regexp_extract(p, r"^[^=]*=?(.*)$", 1))

    def secret(k: Column) -> Column:
        hit = F.lit(False)
        for part in SECRET_KEY_PARTS:
            hit = hit | k.contains(part)
        return hit & ~k.isin(KEPT_SNOWFLAKE_KEYS)

    kept = F.filter(pairs, lambda p: ~secret(key(p)))
    encoded = F.transform(kept, lambda p: F.concat(F.url_encode(key(p)), F.lit("="), F.url_encode(value(p))))
    q = F.array_join(encoded, "&")
    out = F.concat(
        scheme, F.lit("://"), authority, path,
        F.when(F.size(encoded) > 0, F.concat(F.lit("?"), q)).otherwise(F.lit("")),
        F.when(frag_present, F.concat(F.lit("#"), frag)).otherwise(F.lit("")),
    )
    return F.when(uri.rlike(URI_PATTERN), out)


def redact_validation_uri(uri: Column) -> Column:
    """Data-source URL reduced to scheme, lower-cased host and path."""
    out = F.concat(_uri_part(uri, 1), F.lit("://"), F.lower(_uri_part(uri, 3)), _uri_part(uri, 5))
    return F.when(uri.rlike(URI_PATTERN), out)


def redact_connections(connections: DataFrame, validations: DataFrame) -> DataFrame:
    """Credential-free URIs of connection records and validation sources."""
    conn = connections.select(
        F.lit("connection").alias("source"), F.col("conn_id").alias("id"),
        redact_connection_uri(F.col("uri")).alias("safe_uri"))
    val = validations.where(F.col("datasource_url").isNotNull()).select(
        F.lit("validation").alias("source"), F.col("validation_id").alias("id"),
        redact_validation_uri(F.col("datasource_url")).alias("safe_uri"))
    return conn.unionByName(val)


def identify_warehouses(connections: DataFrame) -> DataFrame:
    """Dataset namespace of each warehouse connection, or why it has none."""
    t, host, port, method = F.col("conn_type"), F.col("host"), F.col("port"), F.col("method")
    account = F.get_json_object(F.col("extra"), "$.extra__snowflake__account")
    spark_port = F.coalesce(
        port.cast("string"),
        F.when(method.isin("http", "odbc"), F.lit("443")).when(method == "thrift", F.lit("10001")),
    )
    spark_ok = method.isin("http", "odbc", "thrift")
    namespace = (
        F.when(t.isin("postgres", "redshift") & port.isNotNull(),
               F.concat(t, F.lit("://"), host, F.lit(":"), port.cast("string")))
        .when(t == "snowflake", F.concat(F.lit("snowflake://"), account))
        .when(t == "bigquery", F.lit("bigquery"))
        .when((t == "spark") & F.coalesce(spark_ok, F.lit(False)),
              F.concat(F.lit("spark://"), host, F.lit(":"), spark_port))
    )
    reason = (
        F.when(t.isin("postgres", "redshift"), F.when(port.isNull(), F.lit("missing port")))
        .when(t.isin("snowflake", "bigquery"), F.lit(None))
        .when(t == "spark", F.when(~F.coalesce(spark_ok, F.lit(False)), F.lit("unsupported method")))
        .otherwise(F.lit("unsupported type"))
    )
    return connections.select("conn_id", namespace.alias("namespace"), reason.cast("string").alias("reason"))


def qualify_tables(refs: DataFrame) -> DataFrame:
    """Split recorded table names into database, schema and table."""
    opts = options_map(F.col("options"))
    dialect, default_schema = opts["dialect"], opts["default_schema"]
    parts = F.split(F.regexp_replace(F.col("raw"), "`", ""), r"\.", -1)
    n = F.size(parts)
    snow = F.coalesce(dialect == "snowflake", F.lit(False))

    def case(c: Column) -> Column:
        return F.when(snow, F.upper(c)).otherwise(c)

    database = F.when(n == 3, parts[0])
    schema = F.when(n == 1, default_schema).when(n == 2, parts[0]).when(n == 3, parts[1])
    table = F.when(n <= 3, F.element_at(parts, -1))
    ok = n <= 3
    return refs.select(
        "ref_id",
        F.when(ok, case(database)).alias("database"),
        F.when(ok, case(schema)).alias("schema"),
        F.when(ok, case(table)).alias("table"),
        F.when(ok, F.concat_ws(".", case(database), case(schema), case(table))).alias("qualified_name"),
        F.when(~ok, F.lit("too many parts")).alias("error"),
    )


def identify_topics(refs: DataFrame) -> DataFrame:
    """Topics a streaming source reads or writes, with the broker namespace."""
    opts = options_map(F.col("options"))
    subscribed = F.coalesce(F.transform(F.split(opts["subscribe"], ","), lambda x: F.trim(x)),
                            F.array().cast("array<string>"))
    single = F.when(opts["topic"].isNotNull(), F.array(opts["topic"])).otherwise(F.array().cast("array<string>"))
    assigned = F.coalesce(F.json_object_keys(opts["assign"]), F.array().cast("array<string>"))
    first_broker = F.split(opts["kafka.bootstrap.servers"], ",")[0]
    return (
        refs.select("ref_id", F.explode(F.concat(subscribed, single, assigned)).alias("topic"),
                    F.when(first_broker.isNotNull(), F.concat(F.lit("kafka://"), first_broker)).alias("namespace"))
        .where(F.col("topic").isNotNull() & (F.col("topic") != ""))
        .dropDuplicates(["ref_id", "topic"])
    )


def identify_catalog_tables(refs: DataFrame) -> DataFrame:
    """Catalog tables (Hive, Iceberg, Delta, JDBC catalogs) named as datasets."""
    opts = options_map(F.col("options"))
    provider = opts["provider"]
    parts = F.split(F.col("raw"), r"\.", -1)
    db_table = F.concat_ws(".", F.element_at(parts, -2), F.element_at(parts, -1))
    metastore = F.split(opts["metastore_uris"], ",")[0]
    hive_host = F.regexp_extract(metastore, r"^[^:/]+://([^/]*)", 1)
    ice_ns, ice_name = path_namespace_name(F.concat(opts["warehouse"], F.lit("/"), db_table))
    delta_ns, delta_name = path_namespace_name(opts["location"])
    has_location = F.coalesce(opts["location"], F.lit("")) != ""
    namespace = (
        F.when(provider == "hive", F.concat(F.lit("hive://"), hive_host))
        .when(provider == "iceberg", ice_ns)
        .when((provider == "delta") & has_location, delta_ns)
        .when(provider == "jdbc", clean_jdbc_url(opts["url"]))
    )
    name = (
        F.when(provider == "hive", db_table)
        .when(provider == "iceberg", ice_name)
        .when((provider == "delta") & has_location, delta_name)
        .when(provider == "jdbc", db_table)
    )
    return refs.select("ref_id", namespace.alias("namespace"), name.alias("name"),
                       provider.alias("provider")).where(F.col("namespace").isNotNull())


def identify_synapse(refs: DataFrame) -> DataFrame:
    """Synapse tables named by server, database and unquoted table."""
    raw = F.col("raw")
    server = F.regexp_extract(raw, r"jdbc:([^;]*)", 1)
    has_server = raw.contains("jdbc:")
    database = F.regexp_extract(raw, r"database=([^;]*)", 1)
    has_db = raw.contains("database=")
    table = options_map(F.col("options"))["dbTable"]
    quoted = table.startswith('"') & table.endswith('"')
    unquoted = F.when(quoted, F.regexp_replace(table, '"', "")).otherwise(table)
    name = F.when(unquoted.startswith("("), F.lit("COMPLEX")).otherwise(unquoted)
    return refs.where(has_server & has_db).select(
        "ref_id", F.concat(server, F.lit(";database="), database, F.lit(";")).alias("namespace"),
        name.alias("name"))


def name_jobs(refs: DataFrame) -> DataFrame:
    """Job names in each tool's style."""
    opts = options_map(F.col("options"))
    style, parent = opts["style"], opts["parent"]
    name = (
        F.when(style.isin("airflow", "dagster"), F.concat(parent, F.lit("."), F.col("raw")))
        .when(style == "spark", F.concat(snake_case(parent), F.lit("."), snake_case(F.col("raw"))))
    )
    return refs.select("ref_id", name.alias("job_name"))


def link_sources(refs: DataFrame) -> DataFrame:
    """Browsable source links from repository remotes, commits and paths."""
    opts = options_map(F.col("options"))
    remote = F.col("raw")
    base = (
        F.when(remote.startswith("git@"),
               F.concat(F.lit("https://"), F.regexp_replace(F.substring(remote, 5, 1 << 30), "^([^:]*):", "$1/")))
        .when(remote.startswith("https://"), remote)
    )
    base = F.regexp_replace(base, r"\.git$", "")
    url = F.concat(base, F.lit("/blob/"), opts["commit"], F.lit("/"), opts["path"])
    return refs.select("ref_id", url.alias("source_url"), base.isNull().alias("rejected"))


API_MARKER = "/api/v1/namespaces/"
API_PATTERN = r"/api/v1/namespaces/([^/]*)/jobs/([^/]*)/runs/([^/?#]*)"


def resolve_parent_refs(refs: DataFrame) -> DataFrame:
    """Parent run, job and namespace from tokens or lineage API URLs."""
    raw = F.col("raw")
    is_url = raw.contains(API_MARKER)
    url_ok = raw.rlike(API_PATTERN)
    u_ns = F.regexp_extract(raw, API_PATTERN, 1)
    u_job = F.regexp_extract(raw, API_PATTERN, 2)
    u_run = F.regexp_extract(raw, API_PATTERN, 3)
    parts = F.split(raw, "/", -1)
    token_ok = (F.size(parts) == 3) & F.forall(parts, lambda p: p != "")
    url_parent = url_ok & is_uuid(u_run)
    has = F.when(is_url, url_parent).otherwise(token_ok)
    ns = F.when(is_url, F.when(u_ns == "", "default").otherwise(u_ns)).otherwise(parts[0])
    job = F.when(is_url, F.when(u_job == "", "default").otherwise(u_job)).otherwise(parts[1])
    run = F.when(is_url, u_run).otherwise(parts[2])
    return refs.select(
        "ref_id",
        F.when(has, ns).alias("parent_namespace"),
        F.when(has, job).alias("parent_job"),
        F.when(has, run).alias("parent_run_id"),
        F.coalesce(has, F.lit(False)).alias("has_parent"),
    )
