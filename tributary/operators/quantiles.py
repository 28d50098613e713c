"""Exact order statistics without gathering a group into one task.

Rows are range-partitioned by group and order, so a large group spreads over
many partitions.  Per-partition counts give each partition's offset within its
group; a row's rank in its group is that offset plus its position inside the
partition.  Partition ids are fixed by checkpointing the range-partitioned data
once.  Quantiles need only each distinct value with its count, so a value that
fills much of a table is one row.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import checkpoint_root


def join_groups(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join on columns of equal names; a null key is a group like any other."""
    other = right.withColumnsRenamed({name: f"_right_{name}" for name in on})
    same = reduce(and_, (F.col(name).eqNullSafe(F.col(f"_right_{name}")) for name in on))
    return left.join(other, same, how).drop(*(f"_right_{name}" for name in on))


def quantile_text(q: float) -> str:
    """The quantile as written: shortest decimal text (0.5, 0.25, 0.95)."""
    return repr(float(q))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs: list[float],
                    partitions: int | None = None) -> DataFrame:
    """(keys..., quantile, value) with the smallest value v such that at
    least q of the group's non-null values are <= v.

    Groups without non-null values get no row.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    ranged = values.repartitionByRange(n_parts, *keys, "_v").withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)

    counts = ranged.groupBy(*keys, "_pid").agg(F.sum("_c").alias("_c"))
    w_off = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_pid", "_c", F.coalesce(F.sum("_c").over(w_off), F.lit(0)).alias("_off"))
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    targets = totals.select(
        *keys, F.explode(F.array(*[
            F.struct(F.lit(quantile_text(q)).alias("quantile"),
                     F.greatest(F.lit(1), F.ceil(F.lit(q) * F.col("_n"))).cast("bigint").alias("_k"))
            for q in qs])).alias("t"),
    ).select(*keys, "t.quantile", "t._k")
    # the target rank falls in exactly one partition of its group
    hit = join_groups(targets, offsets, keys).where((F.col("_k") > F.col("_off")) & (F.col("_k") <= F.col("_off") + F.col("_c")))
    hit = hit.select(*keys, "_pid", "quantile", (F.col("_k") - F.col("_off")).alias("_local"))
    w_upto = Window.partitionBy(*keys, "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    positioned = join_groups(ranged, hit.select(*keys, "_pid").distinct(), [*keys, "_pid"], "left_semi") \
        .withColumn("_upto", F.sum("_c").over(w_upto))
    # and there on exactly one value
    return (join_groups(positioned, hit, [*keys, "_pid"])
            .where((F.col("_local") <= F.col("_upto")) & (F.col("_local") > F.col("_upto") - F.col("_c")))
            .select(*keys, "quantile", F.col("_v").alias("value")))


def ranked(df: DataFrame, keys: list[str], order: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``_rank``: the 1-based position of each row in ``order``
    within its group of ``keys`` (ties broken arbitrarily), computed without
    gathering a group into one task."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    r = df.repartitionByRange(n_parts, *keys, order).withColumn("_pid", F.spark_partition_id())
    r = r.checkpoint(eager=True)
    counts = r.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_c"))
    w_off = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_pid", F.coalesce(F.sum("_c").over(w_off), F.lit(0)).alias("_off"))
    w_pos = Window.partitionBy(*keys, "_pid").orderBy(order)
    return (join_groups(r.withColumn("_local", F.row_number().over(w_pos)), offsets, [*keys, "_pid"])
            .withColumn("_rank", F.col("_off") + F.col("_local")).drop("_pid", "_local", "_off"))


def approx_distinct(column: Column) -> Column:
    """How many distinct non-null values there are: exact while few, about one percent off when many."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, 14)).cast("bigint")


def approx_accuracy(rank_error: float) -> int:
    """percentile_approx accuracy whose rank error is within ``rank_error`` * n."""
    return max(100, int(math.ceil(1.0 / rank_error)) * 10)


def carry_forward(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  inclusive: bool = True, partitions: int | None = None) -> DataFrame:
    """Add ``<value>_filled``: the last non-null value of each column, in
    ``order`` within each group of ``keys``, at or before the row
    (strictly before when ``inclusive`` is False).

    A group is range-partitioned by its order, so a large group spreads
    over many tasks: each partition fills locally, and the last non-null
    value of every earlier partition of the group is carried in.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    r = df.repartitionByRange(n_parts, *keys, *order).withColumn("_pid", F.spark_partition_id())
    r = r.checkpoint(eager=True)
    upto = 0 if inclusive else -1
    w_local = Window.partitionBy(*keys, "_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    local = r.select("*", *[F.last(v, ignorenulls=True).over(w_local).alias(f"_l{i}") for i, v in enumerate(values)])
    position = F.struct(*order)
    tails = r.groupBy(*keys, "_pid").agg(*[
        F.max_by(F.col(v), F.when(F.col(v).isNotNull(), position)).alias(f"_t{i}") for i, v in enumerate(values)])
    w_carry = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*keys, "_pid", *[F.last(f"_t{i}", ignorenulls=True).over(w_carry).alias(f"_c{i}")
                                          for i in range(len(values))])
    out = join_groups(local, carry, [*keys, "_pid"], "left")
    return out.select(*df.columns, *[F.coalesce(f"_l{i}", f"_c{i}").alias(f"{v}_filled")
                                     for i, v in enumerate(values)])


def prefix_count(df: DataFrame, keys: list[str], order: list[str], flag: str, out: str,
                 partitions: int | None = None) -> DataFrame:
    """Add ``out``: how many earlier rows (in ``order``, within ``keys``)
    have ``flag`` true.  Spread like ``carry_forward``: local running counts
    plus the totals of earlier partitions of the group."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    r = df.repartitionByRange(n_parts, *keys, *order).withColumn("_pid", F.spark_partition_id())
    r = r.checkpoint(eager=True)
    hit = F.coalesce(F.col(flag).cast("long"), F.lit(0))
    w_local = Window.partitionBy(*keys, "_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = r.withColumn("_l", F.coalesce(F.sum(hit).over(w_local), F.lit(0)))
    totals = r.groupBy(*keys, "_pid").agg(F.sum(hit).alias("_t"))
    w_carry = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "_pid", F.coalesce(F.sum("_t").over(w_carry), F.lit(0)).alias("_c"))
    joined = join_groups(local, carry, [*keys, "_pid"], "left")
    return joined.select(*df.columns, (F.col("_l") + F.coalesce("_c", F.lit(0))).alias(out))
