"""Drift, blended runs, cutoffs and frequent values on cases worked out by hand."""

import pytest
from pyspark.sql import functions as F
from wayfarer.operators.encode import frequent_values
from wayfarer.plans.score_jobs import blend_model_runs, blended_scores, write_submission


def test_blend_is_the_mean_of_the_runs_at_hand(spark, changed_tables):
    scores = spark.createDataFrame([("a", [0.2] * 12), ("a", [0.5] * 12), ("b", [0.1] * 12)], "id string, probabilities array<double>")
    assert {r["id"]: r["probabilities"][3] for r in blended_scores(scores).collect()} == {"a": 0.35, "b": 0.1}
    one_run = changed_tables(prediction_scores=lambda rows: rows.where("run_id = 2"))
    ranks = [sorted(job(spark, one_run).select("id", "rank", "country").collect()) for job in (blend_model_runs, write_submission)]
    assert ranks[0] == ranks[1] and ranks[0]


@pytest.mark.parametrize("least", [3.0, 200.0, 2001.0])
def test_frequent_values_equal_full_counts_among_many_rare_ones(spark, least):
    rows = spark.range(200_000, numPartitions=6).select(
        F.when(F.col("id") % 100 == 0, "often").when(F.col("id") % 1000 == 1, "just").when(F.col("id") % 7 == 0, None)
        .otherwise(F.col("id").cast("string")).alias("x"), F.lit("same").alias("y"))
    counts = rows.where("x is not null").groupBy("x").count().where(F.col("count") >= least)
    assert frequent_values(rows, {"x": least, "y": 1.0}) == {"x": sorted(r["x"] for r in counts.collect()), "y": ["same"]}
