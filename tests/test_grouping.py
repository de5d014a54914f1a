"""The rows of a user meet before they are grouped, except those of very busy users."""

import re

import pytest
from pyspark.sql import functions as F

from wayfarer.operators import activity, clean, summary
from wayfarer.operators.grouping import per_user


@pytest.mark.parametrize("rollup", [clean.fill_counts, summary.distinct_counts_per_user, activity.activity_counts,
                                    summary.most_frequent_per_user])
def test_users_meet_before_they_are_grouped(sessions_df, rollup):
    plan = rollup(sessions_df([("u", "a"), ("v", "b")]))._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [user_id" in plan


def test_busy_users_count_like_all_others(sessions_df):
    rows = sessions_df([("busy", "a")] * 5 + [("busy", "b"), ("calm", "a"), (None, "a"), (None, "a"), (None, "b")])
    found = per_user(rows, lambda part: part.groupBy("user_id", "action").agg(F.count("*").alias("n")), busy_rows=2)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("busy", "a", 5), ("busy", "b", 1), ("calm", "a", 1), (None, "a", 2), (None, "b", 1)], key=str)


def test_more_rows_are_dealt_to_more_tasks(spark):
    rows = spark.range(40).select(F.col("id").cast("string").alias("user_id"))
    plan = per_user(rows, lambda part: part, rows_per_task=2)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[user_id#\d+\], 20\b", plan)
