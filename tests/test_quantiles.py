import math
import random

from tributary.operators.quality import Assertion, check_table, profile_quantiles, profile_quantiles_approx
from tributary.operators.quantiles import exact_quantiles


def _disc(values, q):
    """Smallest v with at least q of the values <= v."""
    vals = sorted(values)
    k = max(1, math.ceil(q * len(vals)))
    return vals[k - 1]


def test_exact_quantiles_match_sorting(spark):
    rnd = random.Random(7)
    rows = []
    # one hot group holding most rows, ties, nulls and a group of a single value
    rows += [("hot", float(rnd.randint(0, 50))) for _ in range(3000)]
    rows += [("cold", float(rnd.random())) for _ in range(40)]
    rows += [("cold", None) for _ in range(5)]
    rows += [("one", 4.0)]
    rows += [("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.01, 0.25, 0.5, 0.95, 1.0]
    got = {(r.g, r.quantile): r.value for r in exact_quantiles(df, ["g"], "v", qs, partitions=7).collect()}
    for g in ("hot", "cold", "one"):
        vals = [v for k, v in rows if k == g and v is not None]
        for q in qs:
            assert got[(g, repr(q))] == _disc(vals, q), (g, q)
    assert not any(k[0] == "empty" for k in got)


def test_profile_quantiles_keys_and_nulls(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None)], "a double, b double")
    got = {(r.column, r.quantile): r.value for r in profile_quantiles(df, ["a", "b"], [0.5, 0.25]).collect()}
    assert got == {("a", "0.5"): 2.0, ("a", "0.25"): 1.0, ("b", "0.5"): None, ("b", "0.25"): None}


def test_approx_quantiles_within_rank_error(spark):
    vals = [float(i) for i in range(10000)]
    df = spark.createDataFrame([(v,) for v in vals], "a double")
    for r in profile_quantiles_approx(df, ["a"], [0.25, 0.5, 0.95]).collect():
        exact_rank = math.ceil(float(r.quantile) * len(vals))
        assert abs((vals.index(r.value) + 1) - exact_rank) <= 0.01 * len(vals)


def test_check_table_suite(spark):
    df = spark.createDataFrame(
        [(1.0, "A", 0.05), (2.0, "N", 0.0), (3.0, "x", None), (None, "R", 0.2)], "q double, f string, d double")
    suite = [Assertion("row_count_between", None, 1, None), Assertion("not_null", "q"),
             Assertion("values_in_set", "f", values=["A", "N", "R"]), Assertion("max_between", "d", 0, 0.1),
             Assertion("quantiles_between", "q", 1, 2, q=0.5), Assertion("sum_between", "q", None, 5)]
    got = {r.position: (r.observed, r.success) for r in check_table(df, suite).collect()}
    assert got == {1: (4.0, True), 2: (1.0, False), 3: (1.0, False), 4: (0.2, False), 5: (2.0, True), 6: (6.0, False)}


def test_carry_forward_matches_sequential_fill(spark):
    from tributary.operators.quantiles import carry_forward

    rnd = random.Random(3)
    rows = []
    for i in range(2000):
        g = "hot" if i % 10 else f"g{i % 7}"
        v = None if rnd.random() < 0.7 else f"v{i}"
        rows.append((g, rnd.randint(0, 300), i, v))
    df = spark.createDataFrame(rows, "g string, t int, i int, v string")
    for inclusive in (True, False):
        got = {(r.g, r.i): r.v_filled for r in carry_forward(df, ["g"], ["t", "i"], ["v"], inclusive, partitions=9).collect()}
        want = {}
        for g in {r[0] for r in rows}:
            last = None
            for _, t, i, v in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])):
                if inclusive and v is not None:
                    last = v
                want[(g, i)] = last
                if not inclusive and v is not None:
                    last = v
        assert got == want, inclusive


def test_null_keys_are_a_group_over_many_partitions(spark):
    from tributary.operators import quantiles

    rows = [(None if i % 2 else "k", i, i if i % 10 < 2 else None, True) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, at int, v int, flag boolean")
    counted = quantiles.prefix_count(df, ["k"], ["at"], "flag", "before", partitions=7).collect()
    assert {r.at: r.before for r in counted} == {i: i // 2 for i in range(400)}
    filled = quantiles.carry_forward(df, ["k"], ["at"], ["v"], partitions=7).collect()
    assert {r.at: r.v_filled for r in filled} == {i: i // 10 * 10 + i % 2 for i in range(400)}
    assert {r.at: r._rank for r in quantiles.ranked(df, ["k"], "at", partitions=7).collect()} == {i: i // 2 + 1 for i in range(400)}
    medians = quantiles.exact_quantiles(df, ["k"], "at", [0.5], partitions=7).collect()
    assert {r.k: r.value for r in medians} == {"k": 198, None: 199}


def test_approximate_distinct_counts(spark):
    from pyspark.sql import functions as F
    from tributary.operators import quality

    df = spark.range(200_000).select(F.col("id").alias("many"), (F.col("id") % 99).cast("decimal(9,2)").alias("few"), F.lit(None).cast("string").alias("none"))
    got = {r.column: r.approx_distinct for r in quality.profile_table_approx(df, df.columns).collect()}
    assert got["few"] == 99 and got["none"] == 0 and abs(got["many"] - 200_000) < 0.05 * 200_000
