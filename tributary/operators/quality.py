"""Data-quality measures computed on a user's table.

A profile is a single aggregate over the table (map-side partial
aggregation, then one small final merge); a check suite compiles to the
same single aggregate.  Exact quantiles use the distributed order
statistics in ``tributary.operators.quantiles``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tributary.operators.quantiles import approx_accuracy, approx_distinct, exact_quantiles, quantile_text


#: Types whose values a sketch takes as they are.
SKETCHED_TYPES = {"int", "bigint", "float", "double", "string"}


def _numeric(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, NumericType)


def _profile(df: DataFrame, columns: list[str], approx: bool) -> DataFrame:
    aggs: list[Column] = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
        aggs.append((approx_distinct(col if dict(df.dtypes)[c] in SKETCHED_TYPES else col.cast("string")) if approx else F.count_distinct(col)).alias(f"d{i}"))
        if _numeric(df, c):
            aggs += [F.sum(col.cast("double")).alias(f"s{i}"), F.min(col.cast("double")).alias(f"lo{i}"),
                     F.max(col.cast("double")).alias(f"hi{i}")]
        else:
            aggs += [F.lit(None).cast("double").alias(f"s{i}"), F.lit(None).cast("double").alias(f"lo{i}"),
                     F.lit(None).cast("double").alias(f"hi{i}")]
    row = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("null_count"),
                 F.col(f"d{i}").cast("bigint").alias("distinct"), F.col(f"s{i}").alias("sum"),
                 F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(columns)
    ])
    return row.select("row_count", F.inline(rows))


def profile_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """Row count and per-column null, distinct, sum, count, min and max."""
    p = _profile(df, columns, approx=False)
    return p.select("column", "row_count", "null_count", F.col("distinct").alias("distinct_count"),
                    "sum", F.col("row_count").alias("count"), "min", "max")


def profile_table_approx(df: DataFrame, columns: list[str]) -> DataFrame:
    """As profile_table, with distinct counts from sketches: exact while few, about one percent off when many."""
    p = _profile(df, columns, approx=True)
    return p.select("column", "row_count", "null_count", F.col("distinct").alias("approx_distinct"),
                    "sum", F.col("row_count").alias("count"), "min", "max")


def _stack(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])))


def profile_quantiles(df: DataFrame, columns: list[str], qs: list[float]) -> DataFrame:
    """Exact quantiles of numeric columns, keyed by the quantile's text."""
    found = exact_quantiles(_stack(df, columns), ["column"], "value", qs)
    grid = df.sparkSession.createDataFrame(
        [(c, quantile_text(q)) for c in columns for q in qs], "column string, quantile string")
    return grid.join(found, ["column", "quantile"], "left").select("column", "quantile", "value")


def profile_quantiles_approx(df: DataFrame, columns: list[str], qs: list[float],
                             rank_error: float = 0.01) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches, merged map-side)."""
    acc = approx_accuracy(rank_error)
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, acc).alias(f"q{i}")
                   for i, c in enumerate(columns)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(quantile_text(q)).alias("quantile"),
                 F.col(f"q{i}")[j].alias("value"))
        for i, c in enumerate(columns) for j, q in enumerate(qs)])))


@dataclass
class Assertion:
    """One data-quality assertion; ``low``/``high`` are inclusive, None is open."""

    kind: str
    column: str | None = None
    low: float | None = None
    high: float | None = None
    values: list[str] = field(default_factory=list)
    q: float = 0.5


def check_table(df: DataFrame, suite: list[Assertion]) -> DataFrame:
    """Evaluate a suite in one aggregate; one row per assertion with the
    observed value and whether it passed."""
    measures: list[Column] = []
    quantile_asks: list[tuple[int, Assertion]] = []
    for i, a in enumerate(suite):
        c = F.col(a.column) if a.column else None
        if a.kind == "row_count_between":
            m = F.count(F.lit(1))
        elif a.kind == "not_null":
            m = F.count_if(c.isNull())
        elif a.kind == "distinct_count_between":
            m = F.count_distinct(c)
        elif a.kind == "sum_between":
            m = F.sum(c.cast("double"))
        elif a.kind == "min_between":
            m = F.min(c.cast("double"))
        elif a.kind == "max_between":
            m = F.max(c.cast("double"))
        elif a.kind == "values_in_set":
            m = F.count_distinct(F.when(~c.isin(a.values), c))
        elif a.kind == "quantiles_between":
            quantile_asks.append((i, a))
            m = F.lit(None)
        else:
            raise ValueError(f"unknown assertion {a.kind}")
        measures.append(m.cast("double").alias(f"m{i}"))
    observed = df.agg(*measures)
    for i, a in quantile_asks:
        qv = exact_quantiles(df.select(F.col(a.column).cast("double").alias("v"), F.lit(1).alias("k")),
                             ["k"], "v", [a.q]).select(F.col("value").alias(f"qv{i}"))
        observed = observed.withColumn(f"m{i}", qv.scalar())
    rows = []
    for i, a in enumerate(suite):
        obs = F.col(f"m{i}")
        if a.kind in ("not_null", "values_in_set"):
            ok = obs == 0
        else:
            ok = F.lit(True)
            if a.low is not None:
                ok = ok & (obs >= F.lit(a.low))
            if a.high is not None:
                ok = ok & (obs <= F.lit(a.high))
        rows.append(F.struct(F.lit(i + 1).alias("position"), F.lit(a.kind).alias("assertion"),
                             F.lit(a.column).cast("string").alias("column"), obs.alias("observed"),
                             F.coalesce(obs.isNotNull() & ok, F.lit(False)).alias("success")))
    return observed.select(F.inline(F.array(*rows)))
