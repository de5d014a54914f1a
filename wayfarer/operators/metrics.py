"""Ranking and accuracy metrics over class-probability arrays.

All metrics are per-row array expressions followed by one grouped aggregate:
no explode and no shuffle beyond the final (run_id) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions import scores as S

LOG_CLIP = 1e-10


def usable(scores: DataFrame, probs: str = "probabilities") -> DataFrame:
    return scores.where(F.col(probs).isNotNull())


def argmax_class(scores: DataFrame, probs: str = "probabilities") -> DataFrame:
    """The likeliest class of each row, earliest position on a tie, and its value."""
    pos = S.argmax_position(F.col(probs))
    return scores.select("run_id", "id", S.class_at(pos).alias("country"),
                         F.element_at(probs, pos).alias("probability"))


def top_k_classes(scores: DataFrame, k: int = 5, probs: str = "probabilities",
                  keys: tuple[str, ...] = ("run_id", "id")) -> DataFrame:
    """k rows per scored row, best first; equal values put the later class first.

    Sorting happens inside each row's array, so rows never leave their
    partition.
    """
    best = F.slice(S.ranked(F.col(probs)), 1, k)
    exploded = scores.select(*keys, F.posexplode(best).alias("_r", "_e"))
    return exploded.select(*keys, (F.col("_r") + 1).cast("int").alias("rank"),
                           S.class_at(F.col("_e.pos")).alias("country"),
                           F.col("_e.p").alias("probability"))


def with_truth(scores: DataFrame, labels: DataFrame, label: str = "country_destination"
               ) -> DataFrame:
    """Join scores to labelled rows by id, adding the true class position (null if unknown)."""
    truth = labels.select(F.col("id").alias("_id"), F.col(label).alias("label"))
    joined = scores.join(truth, scores["id"] == truth["_id"]).drop("_id")
    return joined.withColumn("true_pos", S.position_of(F.col("label")))


def top1_accuracy(df: DataFrame, probs: str = "probabilities") -> DataFrame:
    hit = F.coalesce(S.argmax_position(F.col(probs)) == F.col("true_pos"), F.lit(False))
    return (df.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_if(hit).cast("bigint").alias("hits"))
              .withColumn("top1", F.col("hits") / F.col("rows")))


def top_k_accuracy(df: DataFrame, k: int = 5, probs: str = "probabilities") -> DataFrame:
    hit = S.top_k_hit(F.col(probs), F.col("true_pos"), k)
    return (df.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_if(hit).cast("bigint").alias("hits"))
              .withColumn("topk", F.col("hits") / F.col("rows")))


def ndcg_at_k(df: DataFrame, k: int = 5, probs: str = "probabilities") -> DataFrame:
    gain = S.ndcg_gain(S.rank_of_true(F.col(probs), F.col("true_pos")), k)
    return df.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"), F.avg(gain).alias("ndcg"))


def evaluate(df: DataFrame, group: str = "run_id", probs: str = "probabilities",
             k: int = 5) -> DataFrame:
    """rows, top1, top-k accuracy and NDCG@k per group in one aggregate."""
    p = F.col(probs)
    top1 = F.coalesce(S.argmax_position(p) == F.col("true_pos"), F.lit(False))
    topk = S.top_k_hit(p, F.col("true_pos"), k)
    gain = S.ndcg_gain(S.rank_of_true(p, F.col("true_pos")), k)
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(top1.cast("double")).alias("top1"),
        F.avg(topk.cast("double")).alias("top5"), F.avg(gain).alias("ndcg5"))


def weighted_log_loss(df: DataFrame, weights: DataFrame, probs: str = "probabilities"
                      ) -> DataFrame:
    """Sum and weighted mean of -w ln(clip(p_true)) per run; unknown labels are left out.

    ``weights`` has one row per class, so it is broadcast.
    """
    known = df.where(F.col("true_pos").isNotNull())
    w = F.broadcast(weights.select(F.col("country").alias("_c"), "weight"))
    joined = known.join(w, known["label"] == w["_c"])
    p = F.greatest(F.least(F.element_at(probs, F.col("true_pos")), F.lit(1.0)), F.lit(LOG_CLIP))
    loss = -F.col("weight") * F.log(p)
    return (joined.groupBy("run_id")
                  .agg(F.count(F.lit(1)).alias("rows"), F.sum(loss).alias("loss_sum"),
                       F.sum("weight").alias("_w"))
                  .select("run_id", "rows", "loss_sum",
                          (F.col("loss_sum") / F.col("_w")).alias("loss_mean")))


def classification_report(df: DataFrame, probs: str = "probabilities") -> DataFrame:
    """Per-class precision, recall, F1 and support of the top-1 prediction, plus
    the support-weighted average per run. Undefined ratios are 0."""
    pred = S.class_at(S.argmax_position(F.col(probs)))
    pairs = (df.select("run_id", F.col("label").alias("truth"), pred.alias("pred"))
               .groupBy("run_id", "truth", "pred").agg(F.count(F.lit(1)).alias("n")))
    per_class = (pairs.select("run_id", F.inline(F.array(
                    F.struct(F.col("truth").alias("country"), F.col("n").alias("support"),
                             F.lit(0).cast("long").alias("predicted"),
                             F.when(F.col("truth") == F.col("pred"), F.col("n")).otherwise(0)
                             .alias("correct")),
                    F.struct(F.col("pred").alias("country"), F.lit(0).cast("long").alias("support"),
                             F.col("n").alias("predicted"), F.lit(0).cast("long").alias("correct")))))
                 .where(F.col("country").isNotNull())
                 .groupBy("run_id", "country")
                 .agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"),
                      F.sum("correct").alias("correct")))
    precision = F.coalesce(F.try_divide(F.col("correct"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("correct"), F.col("support")), F.lit(0.0))
    scored = per_class.select("run_id", "country", precision.alias("precision"),
                              recall.alias("recall"), F.col("support").cast("bigint").alias("support"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    scored = scored.withColumn("f1", f1)
    avg = scored.groupBy("run_id").agg(
        F.lit("weighted avg").alias("country"),
        *[F.coalesce(F.try_divide(F.sum(F.col(m) * F.col("support")), F.sum("support")),
                     F.lit(0.0)).alias(m) for m in ("precision", "recall", "f1")],
        F.sum("support").cast("bigint").alias("support"))
    cols = ["run_id", "country", "precision", "recall", "f1", "support"]
    return scored.select(*cols).unionByName(avg.select(*cols))


def prior_baseline(labels: DataFrame, label: str = "country_destination", max_k: int = 5
                   ) -> DataFrame:
    """Accuracy of always guessing the k commonest classes, k = 1..max_k.

    Works on the per-class counts (one row per class), so the ordered window is tiny.
    """
    counts = (labels.where(F.col(label).isNotNull()).groupBy(label)
                    .agg(F.count(F.lit(1)).alias("n")))
    w = Window.orderBy(F.desc("n"), F.asc(label))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(Window.partitionBy())
    ranked = counts.select(
        F.row_number().over(w).cast("int").alias("k"),
        F.array_join(F.collect_list(label).over(upto), ",").alias("classes"),
        (F.sum("n").over(upto) / total).alias("accuracy"))
    return ranked.where(F.col("k") <= max_k)
