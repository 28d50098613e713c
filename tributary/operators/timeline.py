"""Running scans over the ordered rows of each group, without gathering a group into one task.

Rows are range-partitioned by group and order and stored once. A scan then
works within each range, and takes what it needs of earlier ranges from one
summary row for each of them. So a group that holds most of a table spreads
over many tasks, and one that lies in a single range costs nothing more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.quantiles import join_groups
from tributary.session import checkpoint_root


def in_ranges(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """`df` dealt over ranges of keys and order, with the number of each row's range in `_range`."""
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)


def running(ranges: DataFrame, keys: list[str], order: list[str], totals: dict[str, Column] | None = None,
            latest: dict[str, Column] | None = None) -> DataFrame:
    """Add what the rows before each row come to, in `order` within its group.

    `ranges` is the result of `in_ranges` for the same keys and order, which no
    two rows of a group should share. A column of `totals` is the sum of an
    expression over all earlier rows (0 for the first), one of `latest` its last
    value that is not null.
    """
    totals, latest = totals or {}, latest or {}
    position = F.struct(*order)
    here = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranges.groupBy(*keys, "_range").agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(F.max_by(value, F.when(value.isNotNull(), position)).alias(name) for name, value in latest.items()))
    carried = ends.select(
        *keys, "_range", *(F.sum(name).over(earlier).alias(f"_carried_{name}") for name in totals),
        *(F.last(name, ignorenulls=True).over(earlier).alias(f"_carried_{name}") for name in latest))
    local = ranges.select(
        "*", *(F.sum(value).over(here).alias(f"_local_{name}") for name, value in totals.items()),
        *(F.last(value, ignorenulls=True).over(here).alias(f"_local_{name}") for name, value in latest.items()))
    both = join_groups(local, carried, [*keys, "_range"])
    zero = F.lit(0)
    return both.select(
        *ranges.columns, *((F.coalesce(f"_local_{name}", zero) + F.coalesce(f"_carried_{name}", zero)).alias(name) for name in totals),
        *(F.coalesce(f"_local_{name}", f"_carried_{name}").alias(name) for name in latest))


def periods(df: DataFrame, keys: list[str], order: list[str], value: list[str], aggregates: list[Column] | None = None) -> DataFrame:
    """One row for each longest series of rows of a group that agree in `value`; nulls agree with each other.

    Columns: the keys, period (from 1 on), the columns `value`, `aggregates` over
    the series' rows, starts and next_starts: the first column of `order` where
    this series and the next one begin, null after the last.
    """
    held = F.struct(*value)
    marked = running(in_ranges(df, keys, order), keys, order, latest={"_before": held})
    changes = (~F.col("_before").eqNullSafe(held)).cast("long")
    numbered = running(marked.withColumn("_changes", changes).drop("_before"), keys, order, totals={"_earlier": F.col("_changes")})
    series = numbered.groupBy(*keys, (F.col("_earlier") + F.col("_changes")).cast("int").alias("period")).agg(
        F.min(order[0]).alias("starts"), F.any_value(held).alias("_held"), *(aggregates or []))
    series = series.select(*keys, "period", "_held.*", *(name for name in series.columns if name not in (*keys, "period", "_held"))).checkpoint(eager=True)
    following = series.select(*keys, (F.col("period") - 1).alias("period"), F.col("starts").alias("next_starts"))
    return join_groups(series, following, [*keys, "period"], "left")
