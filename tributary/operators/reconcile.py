"""Compare expected and actual run events and list every mismatching path.

Events are paired by (job name, event type), or by position when ordered;
each expected document is flattened to (path, value) leaves and joined to
the actual leaves.  Expected objects match as subsets; lists must have
equal length and pair items by "name", else by index.  The expected
values "any" and "is_datetime" are wildcards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import pyhelpers
from tributary.functions.timefmt import iso_timestamp

LEAVES_T = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("value", T.StringType())]))


# Documents whose leaves a Python worker holds at once; as Python objects they take many times the size of the text.
DOCUMENTS_AT_ONCE = 100


@F.pandas_udf(LEAVES_T)
def json_leaves(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        for start in range(0, len(texts), DOCUMENTS_AT_ONCE):
            yield texts.iloc[start:start + DOCUMENTS_AT_ONCE].map(pyhelpers.flatten_json)


def _keyed(events: DataFrame, ordered: bool) -> DataFrame:
    j = F.from_json("payload", "eventType string, job struct<name: string>")
    e = events.select("event_key", "payload", j.alias("j"))
    if ordered:
        from tributary.operators.quantiles import ranked

        return ranked(e.withColumn("_all", F.lit(1)), ["_all"], "event_key").withColumn(
            "pair", F.col("_rank").cast("string")).drop("_all", "_rank")
    from tributary.operators.quantiles import ranked

    keyed = e.withColumn("_job", F.col("j.job.name")).withColumn("_type", F.col("j.eventType"))
    return ranked(keyed, ["_job", "_type"], "event_key").withColumn(
        "pair", F.concat_ws("|", F.col("_job"), F.col("_type"), F.col("_rank").cast("string"))).drop(
        "_job", "_type", "_rank")


def reconcile_events(expected: DataFrame, actual: DataFrame, ordered: bool = False) -> DataFrame:
    """(pair, path, expected, actual, problem) for every mismatch.

    Both inputs have ``event_key`` (ordering) and ``payload`` (JSON).
    """
    exp = _keyed(expected, ordered).select("pair", F.col("event_key").alias("expected_key"),
                                           F.inline(json_leaves(F.col("payload"))))
    act = _keyed(actual, ordered).select("pair", F.col("event_key").alias("actual_key"),
                                         F.inline(json_leaves(F.col("payload"))).alias("path", "actual"))
    matched = exp.join(act, ["pair", "path"], "left")
    wildcard = F.col("value") == F.lit('"any"')
    dt_ok = (F.col("value") == F.lit('"is_datetime"')) & iso_timestamp(
        F.regexp_replace(F.col("actual"), '^"|"$', "")).isNotNull()
    problem = (
        F.when(F.col("actual").isNull() & ~wildcard, F.lit("missing"))
        .when(wildcard | dt_ok, F.lit(None))
        .when(F.col("path").endswith("#len") & (F.col("value") != F.col("actual")), F.lit("length differs"))
        .when(F.col("value") != F.col("actual"), F.lit("value differs"))
    )
    has_actual = act.select("pair").distinct().withColumn("found", F.lit(True))
    out = matched.join(has_actual, "pair", "left").select(
        "pair", "expected_key", "path", F.col("value").alias("expected"), "actual",
        F.when(F.col("found").isNull(), F.lit("no actual event")).otherwise(problem).alias("problem"))
    return out.where(F.col("problem").isNotNull())
