"""The session summary derived from counts of the log instead of its cleaned rows.

``activity_counts`` holds all that the summary needs of a user: how often each value stands with
each action, and the times. Counts of parts of a log add up, and the fills of the
cleaning cascade are applied to them as they would be to rows. So the log is read once for these
counts and once for the median time per action, and a hot user is no larger than its distinct values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.clean import (FILL_CONSTANTS, IMPUTED_COLUMNS, OVERRIDE_RULES, medians_from_counts, mode_of,
                                      with_named_actions)
from wayfarer.operators.grouping import per_user
from wayfarer.operators.percentiles import value_counts
from wayfarer.operators.summary import CATEGORY_COLUMNS, summary_of_values
from wayfarer.session import materialize

KEYS = ["user_id", "action", "action_type", "action_detail", "device_type"]
UNTIMED = "secs_elapsed"
COUNTS_PER_TASK = 400_000


def activity_counts(named: DataFrame, *more_keys: str) -> DataFrame:
    """How often each user logged the same thing, with the sum and extremes of the times and the rows without one.

    ``named`` are rows whose missing actions are named.
    """
    secs = F.col("secs_elapsed")
    return per_user(named, lambda rows: rows.groupBy(*KEYS, *more_keys).agg(
        F.count("*").alias("count"), F.sum(secs).alias("secs_sum"), F.max(secs).alias("secs_max"),
        F.min(secs).alias("secs_min"), F.count_if(secs.isNull()).alias("untimed")))


def add_up(counts: DataFrame, *more_keys: str) -> DataFrame:
    """One row per key again after counts of several parts of a log were put together."""
    return counts.groupBy(*KEYS, *more_keys).agg(
        F.sum("count").alias("count"), F.sum("secs_sum").alias("secs_sum"), F.max("secs_max").alias("secs_max"),
        F.min("secs_min").alias("secs_min"), F.sum("untimed").alias("untimed"))


def filled_by_user(counts: DataFrame, *more_keys: str) -> DataFrame:
    """The counts, a missing type or detail replaced by the commonest value that the user has with the same action.

    Only the users' actions that lack a value are looked at again; all other counts stay as they are.
    """
    keys = ["user_id", "action", *more_keys]
    lacks = _any(F.col(c).isNull() for c in IMPUTED_COLUMNS)
    lacking = counts.where(lacks)
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), "count") for c in IMPUTED_COLUMNS])
    own = (counts.join(lacking.select(*keys).distinct(), keys, "left_semi").select(*keys, F.inline(values))
                 .where(F.col("value").isNotNull()).groupBy(*keys, "column_name", "value").agg(F.sum("count").alias("count"))
                 .groupBy(*keys).agg(*[mode_of(F.col("value"), F.col("count"), F.col("column_name") == c).alias(f"{c}_own")
                                       for c in IMPUTED_COLUMNS]))
    filled = lacking.join(own, keys, "left").withColumns({c: F.coalesce(c, f"{c}_own") for c in IMPUTED_COLUMNS})
    return counts.where(~lacks).unionByName(filled.select(*counts.columns))


def action_totals(filled: DataFrame, *more_keys: str) -> DataFrame:
    """(action, column_name, value, count) over all users; rows without a time count as a missing ``secs_elapsed``."""
    keys = ["action", *more_keys]
    rows = filled.groupBy(*keys, *IMPUTED_COLUMNS).agg(F.sum("count").alias("rows"), F.sum("untimed").alias("untimed"))
    of = {c: (F.col(c), "rows") for c in IMPUTED_COLUMNS} | {UNTIMED: (F.lit(None).cast("string"), "untimed")}
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), value.alias("value"), F.col(n).alias("count"))
                       for c, (value, n) in of.items()])
    return (rows.select(*keys, F.inline(values)).groupBy("action", "column_name", "value", *more_keys)
                .agg(F.sum("count").alias("count")).where("count > 0"))


def action_fills(totals: DataFrame, seconds: DataFrame) -> DataFrame:
    """(action, action_type, action_detail, secs_elapsed): what takes the place of values still missing."""
    per_value = totals.groupBy("action", "column_name", "value").agg(F.sum("count").alias("count"))
    modes = per_value.groupBy("action").agg(*[
        mode_of(F.col("value"), F.col("count"), F.col("column_name") == c).alias(c) for c in IMPUTED_COLUMNS])
    medians = medians_from_counts(seconds).withColumnRenamed("secs_elapsed__fill", UNTIMED)
    return modes.join(medians, "action", "left")


def _forced(place: int) -> Column:
    return reduce(lambda so_far, rule: so_far.when(F.col("action") == rule[0], rule[1][place]),
                  OVERRIDE_RULES.items(), F.when(F.lit(False), None))


def _any(conditions) -> Column:
    return reduce(Column.__or__, conditions)


def summary_of_counts(filled: DataFrame, fills: DataFrame, *tasks: int) -> DataFrame:
    """The session summary of the users in ``filled``, given the fills of all actions; ``tasks`` may tell in how many tasks."""
    waits = _any(F.col(c).isNull() for c in IMPUTED_COLUMNS) | (F.col("untimed") > 0)
    per_action = fills.select(F.col("action").alias("of"), *[F.col(c).alias(f"{c}_fill") for c in (*IMPUTED_COLUMNS, UNTIMED)])
    # Only counts that lack something meet the fills, so a common action brings few of its rows together.
    joined = filled.where(waits).join(per_action, F.col("action") == F.col("of"), "left")
    median = F.when(F.col("untimed") > 0, F.col(f"{UNTIMED}_fill"))
    settled = joined.withColumns({c: F.coalesce(c, f"{c}_fill") for c in IMPUTED_COLUMNS} | {
        "secs_sum": F.when(median.isNull(), F.col("secs_sum")).otherwise(
            F.coalesce("secs_sum", F.lit(0.0)) + F.col("untimed") * median),
        "secs_max": F.greatest("secs_max", median), "secs_min": F.least("secs_min", median)}).select(*filled.columns)
    every = filled.where(~waits).unionByName(settled).repartition(*tasks, "user_id").withColumns({
        c: F.coalesce(_forced(i), c, F.lit(FILL_CONSTANTS[c])) for i, c in enumerate(IMPUTED_COLUMNS)})

    # The counts of actions also tell how long they took.
    times = ("secs_sum", "secs_max", "secs_min")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), *[
        (F.col(t) if c == "action" else F.lit(None).cast("double")).alias(t) for t in times]) for c in CATEGORY_COLUMNS])
    values = every.select("user_id", "count", F.inline(values)).groupBy("user_id", "column_name", "value").agg(
        F.sum("count").alias("n"), F.sum("secs_sum").alias("secs_sum"), F.max("secs_max").alias("secs_max"),
        F.min("secs_min").alias("secs_min"))
    return summary_of_values(values)


def summarise_log(raw: DataFrame) -> DataFrame:
    """Seventeen activity features per user of a raw log, as ``session_summary`` gives them for the cleaned one."""
    named = with_named_actions(raw)
    return summarise_counts(materialize(filled_by_user(materialize(activity_counts(named)))),
                            value_counts(named, ["action"], "secs_elapsed"))


def summarise_counts(filled: DataFrame, seconds: DataFrame) -> DataFrame:
    """The summary of the users in ``filled``, all fills taken from them and from their times, counted per action."""
    # Counts take over twenty times as much in memory as on disk, by which Spark would size the tasks.
    tasks = max(filled.count() // COUNTS_PER_TASK, filled.sparkSession.sparkContext.defaultParallelism)
    return summary_of_counts(filled, action_fills(action_totals(filled), seconds), tasks)
