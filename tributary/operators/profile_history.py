"""The quality profile of a growing table, kept current from what each load adds.

A load is summed up per day and column: counts, smallest and largest value, and
two sketches that can be merged, one for distinct values (theta) and one for
ranks (KLL). The sums are stored, so no load reads earlier rows, and the profile
after any day is a merge of its days' sums, in whatever order they were loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.streaming.store import read_batches, write_batch

#: Entries of the sketch of distinct values, as a power of two: about one percent off, exact below that many.
DISTINCT_SIZE = 13
#: Size of the sketch of ranks: about 0.4 percent of all rows off.
RANK_SIZE = 800
_INFINITE = float("inf")
STATE = ("day date, column string, row_count bigint, null_count bigint, nan_count bigint, infinite_count bigint, min double, max double, "
         "distinct_values binary, ranks binary")


def day_state(rows: DataFrame, day: str, columns: list[str]) -> DataFrame:
    """The mergeable profile of each day in `rows`, for each of the numeric `columns`; rows without a day are left out."""
    # adding zero makes -0 and 0 one value
    values = F.array(*(F.struct(F.lit(name).alias("column"), (F.col(name).cast("double") + F.lit(0.0)).alias("value")) for name in columns))
    each = rows.where(F.col(day).isNotNull()).select(F.to_date(day).alias("day"), F.inline(values))
    # the sketch of ranks takes no NaN; infinity stands in for it
    ranked = F.when(F.isnan("value"), F.lit(_INFINITE)).otherwise(F.col("value"))
    return each.groupBy("day", "column").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("value").isNull()).alias("null_count"),
        F.count_if(F.isnan("value")).alias("nan_count"), F.count_if(F.col("value") == _INFINITE).alias("infinite_count"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.theta_sketch_agg("value", DISTINCT_SIZE).alias("distinct_values"), F.kll_sketch_agg_double(ranked, RANK_SIZE).alias("ranks"))


def load_days(rows: DataFrame, day: str, columns: list[str], store: str, load_id: int) -> None:
    """Add newly loaded rows to the stored profile; a load that is repeated under its number counts once."""
    write_batch(day_state(rows, day, columns), store, "profile", load_id)


def profile_history(spark: SparkSession, store: str) -> DataFrame:
    """What the whole table looked like after each day, per column.

    The scan over a column's days holds one small row for each day, whatever the
    size of the table. The median is a value of the table; NaN counts as larger
    than any number.
    """
    upto = Window.partitionBy("column").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    daily = read_batches(spark, store, "profile", STATE).groupBy("day", "column").agg(*_merged())
    known = F.col("row_count") - F.col("null_count")
    value = F.when(known > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5)))
    is_nan = (value == _INFINITE) & ((F.col("infinite_count") == 0) | (F.ceil(known / 2) > known - F.col("nan_count")))
    median = F.when(is_nan, float("nan")).otherwise(value)
    return daily.select("day", "column", *(total.over(upto).alias(name) for name, total in zip(_MEASURES, _merged(named=False), strict=True))).select(
        "day", "column", "row_count", "null_count", "min", "max",
        F.coalesce(F.theta_sketch_estimate("distinct_values"), F.lit(0)).cast("bigint").alias("approx_distinct"), median.alias("approx_median"))


_MEASURES = ["row_count", "null_count", "nan_count", "infinite_count", "min", "max", "distinct_values", "ranks"]


def _merged(named: bool = True) -> list[Column]:
    """Each measure over several days or loads."""
    merges = [F.sum, F.sum, F.sum, F.sum, F.min, F.max, lambda name: F.theta_union_agg(name, DISTINCT_SIZE), lambda name: F.kll_merge_agg_double(name, RANK_SIZE)]
    columns = [merge(name) for merge, name in zip(merges, _MEASURES, strict=True)]
    return [column.alias(name) for column, name in zip(columns, _MEASURES, strict=True)] if named else columns
