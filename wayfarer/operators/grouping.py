"""Results per user, computed where the rows of the user have been brought together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUSY_ROWS = 1_000_000
ROWS_PER_TASK = 1_000_000


def per_user(rows: DataFrame, result: Callable[[DataFrame], DataFrame], key: str = "user_id", busy_rows: int = BUSY_ROWS,
             rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``result`` of all rows, where it treats each user apart.

    A log is in order of time, so the part of it that a task reads holds most users, with few rows each. Grouped there, nearly
    every row would stay a group of its own in memory. The rows of a user therefore meet first, in as many tasks as leave each
    about ``rows_per_task`` rows, however long the log. Only those of users with more than ``busy_rows`` rows are grouped where
    they are read, which leaves little of them.
    """
    tasks = max(-(-rows.count() // rows_per_task), rows.sparkSession.sparkContext.defaultParallelism)
    busy = F.broadcast(rows.groupBy(F.col(key).alias("_busy")).count().where(F.col("count") > busy_rows).select("_busy"))
    same = F.col(key).eqNullSafe(F.col("_busy"))
    return result(rows.join(busy, same, "left_anti").repartition(tasks, key)).unionByName(result(rows.join(busy, same, "left_semi")))
