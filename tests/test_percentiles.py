"""Exact percentiles of groups: hand-made cases and a comparison with numpy."""

import random

import numpy as np
import pytest

from wayfarer.operators.clean import action_medians
from wayfarer.operators.percentiles import group_percentiles, percentiles_of_counts
from wayfarer.operators.profile import describe_numeric, long_values
from wayfarer.operators.summary import median_per_action


def test_small_groups(spark):
    rows = [("even", 4.0), ("even", 1.0), ("even", 2.0), ("even", 10.0), ("ties", 7.0), ("ties", 7.0), ("ties", 7.0),
            ("one", 3.0), (None, 1.0), (None, 2.0), ("odd", float("nan")), ("odd", 5.0), ("none", None), ("odd", None)]
    df = spark.createDataFrame(rows, "action string, secs_elapsed double")
    medians = {r[0]: r[1] for r in action_medians(df).collect()}
    assert medians == {"even": 3.0, "ties": 7.0, "one": 3.0, None: 1.5, "odd": 5.0}
    whole = {r["action"]: tuple(r)[1:] for r in median_per_action(df.selectExpr("'u' as user_id", "*")).collect()}
    assert whole["none"] == (1, 0, None) and whole[None] == (2, 2, 1.5) and whole["even"] == (4, 4, 3.0)


def test_a_group_spread_over_many_ranges(spark):
    # Made-up values: many ties at small whole numbers, a continuous tail and both signs.
    chance = random.Random(1)
    values = {g: [float(chance.choice([0, 0, 0, 1, 2, 3, 5, 8])) if i % 3 else chance.gauss(0, 1000) for i in range(n)]
              for g, n in (("hot", 20_000), ("small", 7), ("single", 1))}
    df = spark.createDataFrame([(g, v) for g, x in values.items() for v in x], "g string, v double").repartition(7)
    shares = [0.0, 0.01, 0.25, 0.5, 0.51, 0.75, 0.99, 1.0]
    got = {r["g"]: r["percentiles"] for r in group_percentiles(df, ["g"], "v", shares).collect()}
    assert got == {g: pytest.approx(list(np.percentile(x, [100 * s for s in shares]))) for g, x in values.items()}


def test_counts_stand_for_rows(spark):
    counts = spark.createDataFrame([(1.0, 10**12), (2.0, 10**12), (9.0, 1)], "v double, n long")
    assert percentiles_of_counts(counts, [], "v", [0.25, 0.5, 1.0]).first()["percentiles"] == [1.0, 2.0, 9.0]


def test_describe_without_rows(spark):
    empty = long_values(spark.createDataFrame([], "age double"), ["age"], "t")
    assert [tuple(r) for r in describe_numeric(empty, [("t", "age")]).collect()] == [("t", "age", 0) + (None,) * 7]
