"""Decode run-event JSON messages into typed columns.

The envelope is fixed, so it is parsed with one explicit schema; facets are
open JSON objects and stay as raw JSON text in ``map<string,string>``
columns, so unknown facets survive a round trip.  Whether a payload is one
JSON object is decided by ``json_object``, whatever fields a job reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.ids import payload_key
from tributary.session import spread_partitions
from tributary.functions.timefmt import iso_timestamp

FACETS = "map<string,string>"

# The run-event envelope; facets are raw JSON per facet name.
EVENT_SCHEMA = (
    "eventType string, eventTime string, producer string, schemaURL string, "
    f"run struct<runId: string, facets: {FACETS}>, "
    f"job struct<namespace: string, name: string, facets: {FACETS}>, "
    f"inputs array<struct<namespace: string, name: string, facets: {FACETS}, inputFacets: {FACETS}>>, "
    f"outputs array<struct<namespace: string, name: string, facets: {FACETS}, outputFacets: {FACETS}>>"
)

# Fields that hold text; any other JSON value in them counts as absent.
TEXT_FIELDS = ["eventType", "eventTime", "producer", "schemaURL", "run.runId", "job.namespace", "job.name"]

EVENT_TYPES = ["START", "COMPLETE", "ABORT", "FAIL", "OTHER"]
TERMINAL_TYPES = ["COMPLETE", "FAIL", "ABORT"]
STANDARD_FACETS = [
    "nominalTime", "parent", "documentation", "sql", "sourceCode", "sourceCodeLocation",
    "schema", "dataSource", "version", "storage", "lifecycleStateChange",
    "dataQualityMetrics", "dataQualityAssertions", "outputStatistics",
]


def event_schema(fields: list[str] | None = None) -> T.StructType:
    """EVENT_SCHEMA, or only the dotted ``fields`` of it.  A narrow schema lets
    the JSON reader skip, rather than build, the parts a job does not use."""
    full = T._parse_datatype_string(EVENT_SCHEMA)
    if fields is None:
        return full
    return _prune(full, [f.split(".") for f in fields])


def _prune(dt: T.DataType, paths: list[list[str]]) -> T.DataType:
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_prune(dt.elementType, paths), dt.containsNull)
    if not isinstance(dt, T.StructType) or any(len(p) == 0 for p in paths):
        return dt
    kept = []
    for f in dt.fields:
        sub = [p[1:] for p in paths if p and p[0] == f.name]
        if sub:
            kept.append(T.StructField(f.name, _prune(f.dataType, sub), True))
    return T.StructType(kept)


def json_object(payload: Column) -> Column:
    """The payload as a variant ``[object, "end"]``, or null unless it is exactly one JSON object.

    Standard JSON only: no single quotes, NaN, or text after the object.  The
    parser stops at the end of the first value, so the payload is read as the
    first entry of a list whose last entry must be reached.
    """
    v = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"end"]')))
    is_object = payload.rlike(r"^\s*\{")
    return F.when(is_object, v)


def _ends(parsed: Column) -> Column:
    """Whether ``json_object`` reached the end of the payload."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == "end", F.lit(False))


def flag_objects(msgs: DataFrame) -> DataFrame:
    """Add ``is_object`` as ``parse_messages`` does, for jobs that read nothing of the event."""
    msgs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return msgs.withColumn("is_object", _ends(json_object(F.col("payload"))))


def parse_messages(msgs: DataFrame, payload_col: str = "payload", fields: list[str] | None = None,
                   spread: bool = False) -> DataFrame:
    """Add ``ev`` (the parsed event), ``is_object`` and ``payload_key``.

    One row per message; nothing is dropped.  Members of a wrong type are null
    in ``ev`` and do not make the event malformed; of members that repeat, the
    last counts.  The payload is parsed once per row: the parse sits in a
    generator, so filters on ``ev`` cannot be pushed below it and re-evaluate
    it.  With ``spread``, an input read in fewer partitions than the cluster
    has cores (a few large files) is spread first so that parsing uses every
    core; inputs that already have enough partitions are never reshuffled.
    """
    if spread:
        msgs = spread_partitions(msgs)
    msgs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    schema = event_schema(fields)
    payload = F.col(payload_col)
    parsed = F.struct(F.from_json(payload, schema).alias("ev"), json_object(payload).alias("_json"),
                      payload_key(payload).alias("payload_key"))
    ev = F.col("ev")
    for path in TEXT_FIELDS:
        if _holds(schema, path.split(".")):
            kind = F.schema_of_variant(F.try_variant_get("_json", f"$[0].{path}", "variant"))
            ev = ev.withField(path, F.when(kind == "STRING", F.col(f"ev.{path}")))
    for name in ("inputs", "outputs"):
        if name in schema.names:
            ev = ev.withField(name, F.coalesce(F.col(f"ev.{name}"), _mixed_list(name, schema[name].dataType.elementType)))
    return (
        msgs.select("*", F.inline(F.array(parsed)))
        .select(*msgs.columns, ev.alias("ev"), "payload_key",
                _ends(F.col("_json")).alias("is_object"))
    )


def _mixed_list(name: str, entry: T.StructType) -> Column:
    """A list that also holds values other than objects, which the typed parse gives up; such values become null."""
    entries = F.try_variant_get("_json", f"$[0].{name}", "array<variant>")
    return F.transform(entries, lambda v: F.when(F.schema_of_variant(v).startswith("OBJECT"), F.from_json(F.to_json(v), entry)))


def _holds(schema: T.DataType, path: list[str]) -> bool:
    return not path or (isinstance(schema, T.StructType) and path[0] in schema.names and _holds(schema[path[0]].dataType, path[1:]))


def event_ts(ev: str = "ev") -> Column:
    """eventTime read as ISO-8601 (UTC when no zone)."""
    return iso_timestamp(F.col(f"{ev}.eventTime"))


def list_size(arr: Column) -> Column:
    """Entries in a list; an absent or null list counts 0."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def facet_names(facets: Column) -> Column:
    """Sorted distinct member names of a facets object; empty when absent."""
    return F.coalesce(F.array_sort(F.array_distinct(F.map_keys(facets))), F.array().cast("array<string>"))


def state_of(has_fail: Column, has_abort: Column, has_complete: Column) -> Column:
    """Final run state by the failure-first priority."""
    return (
        F.when(has_fail, "FAIL")
        .when(has_abort, "ABORT")
        .when(has_complete, "COMPLETE")
        .otherwise("RUNNING")
    )


def distinct_events(parsed: DataFrame, cols: dict[str, Column], require_job: bool = True,
                    require_run: bool = True, require_time: bool = False,
                    with_received: bool = False) -> DataFrame:
    """One row per distinct payload text that parses as a JSON object.

    ``cols`` maps output names to expressions over ``ev``; they are
    evaluated before the shuffle, so only the digest and the selected
    fields move.  ``msg_id`` is the smallest id carrying the text.  Copies
    collapse in the map-side partial aggregate, so a payload redelivered
    many times does not load a single task.
    """
    cond = F.col("is_object")
    if require_run:
        cond = cond & F.col("ev.run.runId").isNotNull()
    if require_job:
        cond = cond & F.col("ev.job.namespace").isNotNull() & F.col("ev.job.name").isNotNull()
    base = parsed.where(cond).select(
        "payload_key", "msg_id",
        *([F.col("received_at")] if with_received else []),
        *[c.alias(n) for n, c in cols.items()],
    )
    if require_time:
        base = base.where(F.col("event_ts").isNotNull())
    # Fields of one payload are equal in every copy, so those that can be
    # grouping keys join the digest in the key; only msg_id (and the arrival
    # time) are aggregated, which keeps the aggregation hash-based.
    keyable = [n for n in cols if not _has_map(base.schema[n].dataType)]
    carried = [n for n in cols if n not in keyable]
    aggs = [F.min("msg_id").alias("msg_id")]
    if with_received:
        aggs.append(F.min_by("received_at", "msg_id").alias("received_at"))
    aggs += [F.any_value(n).alias(n) for n in carried]
    return base.groupBy("payload_key", *keyable).agg(*aggs)


def _has_map(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return True
    if isinstance(dt, T.ArrayType):
        return _has_map(dt.elementType)
    if isinstance(dt, T.StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    return False


def read_event_files(spark, path: str, stream: bool = False, multiline: bool = False) -> DataFrame:
    """Messages from JSON-lines files (one event per line, or one event per
    file with ``multiline``), shaped like the message table.

    ``msg_id`` is a digest of the file path and the text, never a
    generated row number, so rereading the same files gives the same ids.
    ``received_at`` is the file's modification time.
    """
    reader = spark.readStream if stream else spark.read
    df = reader.format("text").option("wholetext", str(multiline).lower()).load(path)
    df = df.select(F.col("value").alias("payload"), F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_modification_time").alias("received_at"))
    return df.where(F.trim("payload") != "").select(
        F.xxhash64("file_path", "payload").alias("msg_id"), "received_at",
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("string").alias("msg_key"), "payload")
