"""Hand-computed cases for score ranking and evaluation metrics."""

import math

import pytest
from pyspark.sql import functions as F

from wayfarer.functions import scores as S
from wayfarer.operators import metrics


def _scores(spark, rows):
    return spark.createDataFrame(rows, "run_id long, id string, probabilities array<double>")


def test_ties_argmax_takes_first_rank_takes_last(spark):
    df = _scores(spark, [(1, "a", [0.4, 0.4, 0.2] + [0.0] * 9)])
    assert metrics.argmax_class(df).first()["country"] == "AU"
    top = metrics.top_k_classes(df, 2).orderBy("rank").collect()
    assert [r["country"] for r in top] == ["CA", "AU"]
    labelled = df.withColumn("true_pos", F.lit(2))
    assert metrics.top_k_accuracy(labelled, 1).first()["hits"] == 1
    assert metrics.top1_accuracy(labelled).first()["hits"] == 0


def test_ndcg_gains(spark):
    probs = [0.5, 0.2, 0.1, 0.05, 0.04, 0.03, 0.02, 0.02, 0.01, 0.01, 0.01, 0.01]
    df = _scores(spark, [(1, "a", probs)]).withColumn("true_pos", F.lit(1))
    gains = []
    for pos in (1, 2, 6):
        rank = S.rank_of_true(F.col("probabilities"), F.lit(pos))
        gains.append(df.select(S.ndcg_gain(rank, 5).alias("g")).first()["g"])
    assert gains == pytest.approx([1.0, 1 / math.log2(3), 0.0])


def test_unknown_label_is_a_miss(spark):
    df = _scores(spark, [(1, "a", [1.0] + [0.0] * 11)])
    labels = spark.createDataFrame([("a", "XX")], "id string, country_destination string")
    out = metrics.evaluate(metrics.with_truth(df, labels)).first()
    assert (out["top1"], out["top5"], out["ndcg5"]) == (0.0, 0.0, 0.0)


def test_log_loss_clip(spark):
    df = _scores(spark, [(1, "a", [0.0] + [1 / 11] * 11)])
    labels = spark.createDataFrame([("a", "AU")], "id string, country_destination string")
    weights = spark.createDataFrame([("AU", 1.0)], "country string, weight double")
    out = metrics.weighted_log_loss(metrics.with_truth(df, labels), weights).first()
    assert out["loss_sum"] == pytest.approx(23.025851, abs=1e-6)


def test_prior_baseline(spark):
    df = spark.createDataFrame([(c,) for c in "aaabc"], "country_destination string")
    out = metrics.prior_baseline(df).orderBy("k").collect()
    assert (out[0]["classes"], out[0]["accuracy"]) == ("a", 0.6)
    assert (out[1]["classes"], out[1]["accuracy"]) == ("a,b", 0.8)


def test_classification_report_weighted_average(spark):
    rows = [(1, "a", [0.9] + [0.01] * 11), (1, "b", [0.9] + [0.01] * 11),
            (1, "c", [0.01, 0.9] + [0.01] * 10)]
    labels = spark.createDataFrame([("a", "AU"), ("b", "CA"), ("c", "CA")],
                                   "id string, country_destination string")
    rep = {r["country"]: r for r in metrics.classification_report(
        metrics.with_truth(_scores(spark, rows), labels)).collect()}
    assert rep["AU"]["precision"] == pytest.approx(0.5) and rep["AU"]["recall"] == 1.0
    assert rep["CA"]["precision"] == 1.0 and rep["CA"]["recall"] == pytest.approx(0.5)
    assert rep["weighted avg"]["support"] == 3
