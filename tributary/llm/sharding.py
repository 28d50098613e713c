"""Reproducible shuffle of a table into shards by a Feistel permutation, in DataFrame operations only.

Rows are numbered in a fixed order, and a keyed permutation of 0 .. n - 1 gives
each row number its place; place p is slot p // shards of shard p % shards. So
shards differ by one row at most, and where a row stands, or which row stands
at a place, can be computed from n and the seed alone, without a table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.quantiles import prefix_count

ROUNDS = 6
#: Steps of a cycle walk that every row may take; the few that need more take them in a second loop.
_SHORT_WALK = 3


def _sides(n: int) -> tuple[int, int]:
    """The smallest near-square grid with n cells or more; fewer cells than a side's length lie outside 0 .. n - 1."""
    high = math.isqrt(max(n, 1) - 1) + 1
    return high, -(-max(n, 1) // high)


def _feistel(cell: Column, n: int, seed: int, back: bool) -> Column:
    """Permute the cells of the grid: each round shifts one coordinate by a hash of the other."""
    high, low = _sides(n)
    sign = -1 if back else 1

    def turn(at: Column, k: Column) -> Column:
        left = F.pmod(at["left"] + sign * F.pmod(F.xxhash64(at["right"], k, F.lit(seed)), F.lit(high)), F.lit(high))
        right = F.pmod(at["right"] + sign * F.pmod(F.xxhash64(at["left"], k, F.lit(seed)), F.lit(low)), F.lit(low))
        even = k % 2 == 0
        return F.struct(F.when(even, left).otherwise(at["left"]).alias("left"), F.when(even, at["right"]).otherwise(right).alias("right"))

    rounds = range(ROUNDS - 1, -1, -1) if back else range(ROUNDS)
    start = F.struct(F.floor(cell / low).cast("long").alias("left"), (cell % low).cast("long").alias("right"))
    return F.aggregate(F.array(*map(F.lit, rounds)), start, turn, lambda at: at["left"] * low + at["right"])


def _walk(cell: Column, n: int, seed: int, back: bool) -> Column:
    """Permute until the cell is one of 0 .. n - 1; it then is so for no other start."""
    high, low = _sides(n)
    outside = high * low - n

    def walk(at: Column, most: int) -> Column:
        steps = F.sequence(F.lit(1), F.lit(most))
        return F.aggregate(steps, at, lambda at, _: F.when(at < n, at).otherwise(_feistel(at, n, seed, back)))

    first = _feistel(cell.cast("long"), n, seed, back)
    if outside <= 0:
        return first
    near = walk(first, min(outside, _SHORT_WALK))
    # a walk passes each cell outside once at most
    return F.transform(F.array(near), lambda at: F.when(at < n, at).otherwise(walk(at, outside)))[0]


def place_of(row_number: Column, n: int, seed: int = 0) -> Column:
    """The place, 0 .. n - 1, of a row number, 0 .. n - 1."""
    return _walk(row_number, n, seed, back=False)


def row_at(place: Column, n: int, seed: int = 0) -> Column:
    """The row number at a place: the inverse of `place_of`."""
    return _walk(place, n, seed, back=True)


def assign_shards(rows: DataFrame, order: list[str], shards: int = 16, seed: int = 0) -> DataFrame:
    """`rows` with row_number, shard and slot; columns of these names are replaced.

    Row numbers follow the columns `order`, nulls first, so the result is the
    same however the table is partitioned. Rows equal in all of them are
    interchangeable: name enough columns to tell others apart. Numbering spreads
    over ranges of rows, and no task needs the whole table.
    """
    rows = rows.drop("row_number", "shard", "slot", "_row")
    numbered = prefix_count(rows.withColumn("_row", F.lit(True)), [], order, "_row", "row_number").drop("_row")
    placed = numbered.withColumn("_row", place_of(F.col("row_number"), rows.count(), seed))
    return placed.withColumns({"shard": (F.col("_row") % shards).cast("int"), "slot": F.floor(F.col("_row") / shards).cast("long")}).drop("_row")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write one folder per shard below `path`, its files in slot order, each holding a stretch of slots."""
    stretch = F.floor(F.col("slot") / rows_per_file)
    ordered = sharded.withColumn("stretch", stretch).repartition("shard", "stretch").sortWithinPartitions("shard", "stretch", "slot")
    ordered.write.partitionBy("shard", "stretch").parquet(path)
