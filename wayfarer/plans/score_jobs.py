"""Jobs over stored model scores: top-k lists, accuracy, NDCG, loss, reports, submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.scores import CLASSES
from wayfarer.operators import encode, metrics
from wayfarer.session import new_table_path
from wayfarer.sources import tables
from wayfarer.sources.csv import write_submission_csv
from wayfarer.sources.sinks import write_and_read


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.usable(tables.prediction_scores(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_truth(_scores(spark, data_dir), tables.train_accounts(spark, data_dir))


def argmax_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.argmax_class(_scores(spark, data_dir))


def top5_destinations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return metrics.top_k_classes(_scores(spark, data_dir), k)


def top1_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top1_accuracy(_labelled(spark, data_dir))


def top5_accuracy(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return metrics.top_k_accuracy(_labelled(spark, data_dir), k)


def ndcg_at_5(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return metrics.ndcg_at_k(_labelled(spark, data_dir), k)


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.evaluate(_labelled(spark, data_dir))


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    weights = encode.class_weights(tables.train_accounts(spark, data_dir))
    return metrics.weighted_log_loss(_labelled(spark, data_dir), weights)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_labelled(spark, data_dir))


def prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.prior_baseline(tables.train_accounts(spark, data_dir))


def submission_rows(spark: SparkSession, data_dir: str, run: int | None = None, k: int = 5
                    ) -> DataFrame:
    """(id, rank, country) for one stored run (default the latest) over test accounts."""
    scores = _scores(spark, data_dir)
    if run is None:
        run = tables.prediction_scores(spark, data_dir).agg(F.max("run_id")).first()[0]
    chosen = scores.where(F.col("run_id") == F.lit(run))
    test_ids = tables.test_accounts(spark, data_dir).select(F.col("id").alias("_id"))
    chosen = chosen.join(test_ids, chosen["id"] == test_ids["_id"], "left_semi")
    return metrics.top_k_classes(chosen, k).select("id", "rank", "country")


def write_submission(spark: SparkSession, data_dir: str, run: int | None = None,
                     output: str | None = None) -> DataFrame:
    """Build one run's submission, write it as a headed id,country CSV and return its rows."""
    rows = write_and_read(spark, submission_rows(spark, data_dir, run), "submission_rows")
    write_submission_csv(rows, output or new_table_path(spark, "submission_csv"))
    return rows


def blended_scores(scores: DataFrame) -> DataFrame:
    """(id, probabilities): the plain mean over an id's runs for each class, to nine decimals."""
    means = F.array(*[F.round(F.avg(F.col("probabilities")[i]), 9) for i in range(len(CLASSES))])
    return scores.groupBy("id").agg(means.alias("probabilities"))


def blend_model_runs(spark: SparkSession, data_dir: str, output: str | None = None, report: str | None = None,
                     k: int = 5) -> DataFrame:
    """Rank destinations by the mean of all stored runs and write them as a headed id,country CSV.

    Also writes a table ``report`` with the ranking quality of the blend and of every run on labelled accounts.
    """
    scores = _scores(spark, data_dir)
    blend = write_and_read(spark, blended_scores(scores), "blended_scores")
    test_ids = tables.test_accounts(spark, data_dir).select("id")
    rows = metrics.top_k_classes(blend.join(test_ids, "id", "left_semi"), k, keys=("id",))
    rows = write_and_read(spark, rows, "blended_submission")
    write_submission_csv(rows, output or new_table_path(spark, "blended_submission_csv"))
    blend_quality(spark, data_dir, blend, k).write.parquet(report or new_table_path(spark, "blend_quality"))
    return rows


def blend_quality(spark: SparkSession, data_dir: str, blend: DataFrame, k: int = 5) -> DataFrame:
    """(run, rows, ndcg) of every stored run and of 'blend' on labelled accounts."""
    runs = _scores(spark, data_dir).select(F.col("run_id").cast("string").alias("run_id"), "id", "probabilities")
    every = runs.unionByName(blend.select(F.lit("blend").alias("run_id"), "id", "probabilities"))
    return metrics.ndcg_at_k(metrics.with_truth(every, tables.train_accounts(spark, data_dir)), k).withColumnRenamed(
        "run_id", "run")


def compare_distributions(spark: SparkSession, data_dir: str, run: int | None = None) -> DataFrame:
    """Class shares of one run's submission rows beside the training label shares."""
    sub = submission_rows(spark, data_dir, run)
    pred = sub.groupBy("country").agg(F.count(F.lit(1)).alias("predicted_count"))
    train = (tables.train_accounts(spark, data_dir)
             .where(F.col("country_destination").isin(list(CLASSES)))
             .groupBy(F.col("country_destination").alias("country"))
             .agg(F.count(F.lit(1)).alias("train_count")))
    classes = spark.createDataFrame([(c,) for c in CLASSES], "country string")
    joined = (classes.join(F.broadcast(pred), "country", "left")
                     .join(F.broadcast(train), "country", "left")
                     .fillna(0, ["predicted_count", "train_count"]))
    from pyspark.sql import Window
    everything = Window.partitionBy()
    return joined.select(
        "country", F.col("predicted_count").cast("bigint").alias("predicted_count"),
        F.coalesce(F.try_divide(F.col("predicted_count"), F.sum("predicted_count").over(everything)),
                   F.lit(0.0)).alias("predicted_share"),
        F.col("train_count").cast("bigint").alias("train_count"),
        F.coalesce(F.try_divide(F.col("train_count"), F.sum("train_count").over(everything)),
                   F.lit(0.0)).alias("train_share"))


# Reference SQL (DuckDB). Positions are 1-based; classes in score-array order.

_SCORES_SQL = """
classes AS (SELECT * FROM (VALUES (1, 'AU'), (2, 'CA'), (3, 'DE'), (4, 'ES'), (5, 'FR'),
            (6, 'GB'), (7, 'IT'), (8, 'NDF'), (9, 'NL'), (10, 'PT'), (11, 'US'), (12, 'other'))
            t(pos, country)),
sc AS (SELECT DISTINCT ON (run_id, id) run_id, id, probabilities FROM prediction_scores
       WHERE probabilities IS NOT NULL),
cells AS (SELECT run_id, id, unnest(probabilities) AS p,
                 generate_subscripts(probabilities, 1) AS pos FROM sc),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY p DESC, pos DESC) AS r,
                  row_number() OVER (PARTITION BY run_id, id ORDER BY p DESC, pos ASC) AS a
           FROM cells)
"""

_LABELLED_SQL = _SCORES_SQL + """,
lab AS (SELECT s.run_id, s.id, s.probabilities, t.country_destination AS label, c.pos AS true_pos
        FROM sc s JOIN train_accounts t ON s.id = t.id LEFT JOIN classes c ON c.country = t.country_destination),
per_row AS (
  SELECT l.run_id, l.id, l.label, l.true_pos,
         (SELECT country FROM classes WHERE pos = (SELECT r2.pos FROM ranked r2 WHERE r2.run_id = l.run_id AND r2.id = l.id AND r2.a = 1)) AS pred,
         (SELECT count(*) FROM ranked r3 WHERE r3.run_id = l.run_id AND r3.id = l.id
            AND r3.p > l.probabilities[l.true_pos]) AS above,
         (SELECT r4.r FROM ranked r4 WHERE r4.run_id = l.run_id AND r4.id = l.id AND r4.pos = l.true_pos) AS rank,
         l.probabilities[l.true_pos] AS pt
  FROM lab l)
"""

ARGMAX_DESTINATION_SQL = "WITH " + _SCORES_SQL + """
SELECT r.run_id, r.id, c.country, r.p AS probability FROM ranked r JOIN classes c USING (pos) WHERE a = 1
"""

TOP5_DESTINATIONS_SQL = "WITH " + _SCORES_SQL + """
SELECT r.run_id, r.id, r.r::INT AS rank, c.country, r.p AS probability
FROM ranked r JOIN classes c USING (pos) WHERE r <= 5
"""

TOP1_ACCURACY_SQL = "WITH " + _LABELLED_SQL + """
SELECT run_id, count(*) AS "rows", count(*) FILTER (WHERE pred = label AND true_pos IS NOT NULL) AS hits,
       count(*) FILTER (WHERE pred = label AND true_pos IS NOT NULL) / count(*) AS top1
FROM per_row GROUP BY run_id
"""

TOP5_ACCURACY_SQL = "WITH " + _LABELLED_SQL + """
SELECT run_id, count(*) AS "rows", count(*) FILTER (WHERE true_pos IS NOT NULL AND above < 5) AS hits,
       count(*) FILTER (WHERE true_pos IS NOT NULL AND above < 5) / count(*) AS topk
FROM per_row GROUP BY run_id
"""

NDCG_AT_5_SQL = "WITH " + _LABELLED_SQL + """
SELECT run_id, count(*) AS "rows",
       avg(CASE WHEN true_pos IS NOT NULL AND rank <= 5 THEN 1 / log2(rank + 1) ELSE 0 END) AS ndcg
FROM per_row GROUP BY run_id
"""

EVALUATE_HOLDOUT_SQL = "WITH " + _LABELLED_SQL + """
SELECT run_id, count(*) AS "rows",
       avg(CASE WHEN pred = label AND true_pos IS NOT NULL THEN 1.0 ELSE 0.0 END) AS top1,
       avg(CASE WHEN true_pos IS NOT NULL AND above < 5 THEN 1.0 ELSE 0.0 END) AS top5,
       avg(CASE WHEN true_pos IS NOT NULL AND rank <= 5 THEN 1 / log2(rank + 1) ELSE 0 END) AS ndcg5
FROM per_row GROUP BY run_id
"""

WEIGHTED_LOG_LOSS_SQL = "WITH " + _LABELLED_SQL + """,
w AS (SELECT country_destination AS country, sum(count(*)) OVER () / count(*) AS weight
      FROM train_accounts WHERE country_destination IS NOT NULL GROUP BY country_destination)
SELECT run_id, count(*) AS "rows", sum(-w.weight * ln(greatest(least(pt, 1.0), 1e-10))) AS loss_sum,
       sum(-w.weight * ln(greatest(least(pt, 1.0), 1e-10))) / sum(w.weight) AS loss_mean
FROM per_row JOIN w ON w.country = per_row.label
WHERE true_pos IS NOT NULL GROUP BY run_id
"""

CLASSIFICATION_REPORT_SQL = "WITH " + _LABELLED_SQL + """,
cls AS (SELECT run_id, label AS country FROM per_row WHERE label IS NOT NULL
        UNION SELECT run_id, pred FROM per_row WHERE pred IS NOT NULL),
m AS (SELECT c.run_id, c.country,
        (SELECT count(*) FROM per_row p WHERE p.run_id = c.run_id AND p.label = c.country) AS support,
        (SELECT count(*) FROM per_row p WHERE p.run_id = c.run_id AND p.pred = c.country) AS predicted,
        (SELECT count(*) FROM per_row p WHERE p.run_id = c.run_id AND p.pred = c.country
           AND p.label = c.country) AS correct
      FROM cls c),
s AS (SELECT run_id, country,
        CASE WHEN predicted = 0 THEN 0.0 ELSE correct / predicted END AS precision,
        CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS recall, support FROM m),
f AS (SELECT run_id, country, precision, recall,
        CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
        support FROM s)
SELECT * FROM f
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM f GROUP BY run_id
"""

PRIOR_BASELINE_SQL = """
WITH c AS (SELECT country_destination AS label, count(*) AS n FROM train_accounts
           WHERE country_destination IS NOT NULL GROUP BY 1),
r AS (SELECT label, n, row_number() OVER (ORDER BY n DESC, label) AS k FROM c)
SELECT a.k::INT AS k, string_agg(b.label, ',' ORDER BY b.k) AS classes,
       sum(b.n) / (SELECT sum(n) FROM c) AS accuracy
FROM r a JOIN r b ON b.k <= a.k WHERE a.k <= 5 GROUP BY a.k
"""

_SUBMISSION_SQL = _SCORES_SQL + """,
sub AS (SELECT r.id, r.r::INT AS rank, c.country FROM ranked r JOIN classes c USING (pos)
        WHERE r.r <= 5 AND r.run_id = (SELECT max(run_id) FROM sc)
          AND r.id IN (SELECT id FROM test_accounts))
"""

WRITE_SUBMISSION_SQL = "WITH " + _SUBMISSION_SQL + "SELECT * FROM sub"

COMPARE_DISTRIBUTIONS_SQL = "WITH " + _SUBMISSION_SQL + """,
pc AS (SELECT country, count(*) AS n FROM sub GROUP BY country),
tc AS (SELECT country_destination AS country, count(*) AS n FROM train_accounts
       WHERE country_destination IN (SELECT country FROM classes) GROUP BY 1)
SELECT c.country, coalesce(pc.n, 0) AS predicted_count,
       coalesce(coalesce(pc.n, 0) / nullif((SELECT sum(n) FROM pc), 0), 0) AS predicted_share,
       coalesce(tc.n, 0) AS train_count,
       coalesce(coalesce(tc.n, 0) / nullif((SELECT sum(n) FROM tc), 0), 0) AS train_share
FROM classes c LEFT JOIN pc USING (country) LEFT JOIN tc USING (country)
"""

BLEND_MODEL_RUNS_SQL = """
WITH c AS (SELECT id, unnest(probabilities) AS p, generate_subscripts(probabilities, 1) AS pos FROM prediction_scores
           WHERE probabilities IS NOT NULL AND id IN (SELECT id FROM test_accounts)),
m AS (SELECT id, pos, round(avg(p), 9) AS p FROM c GROUP BY id, pos),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY p DESC, pos DESC) AS rank FROM m)
SELECT id, rank::INT AS rank,
       ['AU', 'CA', 'DE', 'ES', 'FR', 'GB', 'IT', 'NDF', 'NL', 'PT', 'US', 'other'][pos] AS country, p AS probability
FROM r WHERE rank <= 5
"""
