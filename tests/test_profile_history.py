"""The stored profile of a growing table against a plain one, for loads in any order and split; all values are made up for the tests."""

import math
import random
from datetime import date, timedelta

from tributary.operators.profile_history import load_days, profile_history
from tributary.session import scratch_path


def test_profile_after_each_day(spark):
    pick = random.Random(2)
    odd = [None, float("nan"), 0.0, -0.0, 7.0]
    rows = [(date(2026, 1, 1) + timedelta(days=pick.randrange(12)), pick.choice(odd) if k % 3 else pick.random() * 1000, None if k % 100 else 1.0) for k in range(6000)]
    rows += [(None, 5.0, 5.0), (date(2025, 1, 1), None, None), (date(2025, 1, 2), float("nan"), None)]
    pick.shuffle(rows)
    store, schema = scratch_path(spark, "profile"), "day date, a double, b double"
    # four loads, each with rows of most days, and one of them twice
    for load in (3, 1, 0, 2, 1):
        load_days(spark.createDataFrame(rows[load::4], schema), "day", ["a", "b"], store, load)
    got = {(r.day, r.column): r for r in profile_history(spark, store).collect()}
    days = {day for day, *_ in rows if day}
    assert set(got) == {(day, column) for day in days for column in "ab"}
    for (day, column), found in got.items():
        held = [row["ab".index(column) + 1] for row in rows if row[0] and row[0] <= day]
        values = sorted((x for x in held if x is not None), key=lambda x: (math.isnan(x), x))
        distinct = len({"nan" if math.isnan(x) else x for x in values})
        assert (found.row_count, found.null_count) == (len(held), held.count(None))
        assert [str(x) for x in (found.min, found.max)] == [str(x + 0.0) if x is not None else "None" for x in (values[:1] + values[-1:] or [None, None])]
        assert found.approx_distinct == distinct if distinct < 100 else abs(found.approx_distinct - distinct) <= 0.05 * distinct
        if not values:
            assert found.approx_median is None
            continue
        same = [k for k, x in enumerate(values, 1) if x == found.approx_median or (math.isnan(x) and math.isnan(found.approx_median))]
        middle, slack = math.ceil(len(values) / 2), max(1, 0.01 * len(values))
        assert same and same[0] - slack <= middle <= same[-1] + slack
