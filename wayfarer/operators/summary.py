"""Per-user rollups of the session log.

The seventeen-feature summary is one expansion and two small aggregations:
every row is unpivoted into (user_id, column, value), partially aggregated
map-side to one row per distinct value, then folded per user. Modes, distinct
counts (a null counting as one value) and the duration statistics all come
from that one table, so a hot user costs no more than its distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.devices import family_flags
from wayfarer.operators.clean import mode_of, value_counts_by
from wayfarer.operators.grouping import per_user
from wayfarer.operators.percentiles import group_percentiles

CATEGORY_COLUMNS = ("action", "action_type", "action_detail", "device_type")
UNIQUE_NAMES = {
    "action": "unique_actions",
    "action_type": "unique_action_types",
    "action_detail": "unique_action_details",
    "device_type": "unique_device_types",
}
NUMERIC_SUMMARY_COLUMNS = ("action_count", "duration", "avg_duration", "max_duration",
                           "min_duration", "unique_actions", "unique_action_types",
                           "unique_action_details", "unique_device_types", "apple_device",
                           "desktop_device", "tablet_device", "mobile_device")
SUMMARY_COLUMNS = ("user_id", "action_count", "duration", "avg_duration", "max_duration",
                   "min_duration", "action", "action_type", "action_detail", "device_type",
                   "unique_actions", "unique_action_types", "unique_action_details",
                   "unique_device_types", "apple_device", "desktop_device", "tablet_device",
                   "mobile_device")
SUMMARY_SCHEMA = (
    "user_id string, action_count bigint, duration double, avg_duration double, max_duration double, "
    "min_duration double, action string, action_type string, action_detail string, device_type string, "
    "unique_actions bigint, unique_action_types bigint, unique_action_details bigint, unique_device_types bigint, "
    "apple_device int, desktop_device int, tablet_device int, mobile_device int")


def _per_value(df: DataFrame, cols: tuple[str, ...], key: str, secs: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in cols])
    first = F.col("column_name") == F.lit(cols[0])
    return (df.select(key, secs, F.inline(pairs))
              .groupBy(key, "column_name", "value")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.when(first, F.col(secs))).alias("secs_sum"),
                   F.max(F.when(first, F.col(secs))).alias("secs_max"),
                   F.min(F.when(first, F.col(secs))).alias("secs_min")))


def session_summary(cleaned: DataFrame, key: str = "user_id", secs: str = "secs_elapsed",
                    cols: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """Seventeen activity features per user from a cleaned log.

    action_count, duration (null-skipping sum, 0 if none), avg_duration
    (duration over all rows), max/min_duration, the commonest value of each
    category column (lowest on a tie), distinct counts with null as a value,
    and four device-family flags of the commonest device.
    """
    return summary_of_values(_per_value(cleaned, cols, key, secs), key, cols)


def summary_of_values(values: DataFrame, key: str = "user_id", cols: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """The summary from one row per user, column and value with its count ``n``; rows of the first column have the times."""
    is_first = F.col("column_name") == F.lit(cols[0])
    agg = values.groupBy(key).agg(
        F.sum(F.when(is_first, F.col("n"))).alias("action_count"),
        F.coalesce(F.sum("secs_sum"), F.lit(0.0)).alias("duration"),
        F.max("secs_max").alias("max_duration"),
        F.min("secs_min").alias("min_duration"),
        *[mode_of(F.col("value"), F.col("n"), F.col("column_name") == F.lit(c)).alias(c)
          for c in cols],
        *[F.count_if(F.col("column_name") == F.lit(c)).alias(UNIQUE_NAMES[c]) for c in cols],
    )
    return agg.select(
        key, F.col("action_count").cast("bigint").alias("action_count"), "duration",
        (F.col("duration") / F.col("action_count")).alias("avg_duration"),
        "max_duration", "min_duration", *cols,
        *[F.col(UNIQUE_NAMES[c]).cast("bigint").alias(UNIQUE_NAMES[c]) for c in cols],
        *family_flags(F.col("device_type")),
    )


def action_count_per_user(df: DataFrame, key: str = "user_id") -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("action_count")))


def total_duration_per_user(df: DataFrame, key: str = "user_id",
                            secs: str = "secs_elapsed") -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.coalesce(F.sum(secs), F.lit(0.0)).alias("duration")))


def duration_extremes_per_user(df: DataFrame, key: str = "user_id",
                               secs: str = "secs_elapsed") -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.max(secs).alias("max_duration"), F.min(secs).alias("min_duration")))


def avg_duration_per_user(df: DataFrame, key: str = "user_id",
                          secs: str = "secs_elapsed") -> DataFrame:
    """Null-skipping sum over all rows, rows without a time included in the divisor."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg((F.coalesce(F.sum(secs), F.lit(0.0)) / F.count(F.lit(1))).alias("avg_duration")))


def most_frequent_per_user(df: DataFrame, key: str = "user_id",
                           cols: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """The commonest value of each column per user, lowest on a tie."""
    def modes(rows: DataFrame) -> DataFrame:
        return value_counts_by(rows, [key], cols).groupBy(key).agg(
            *[mode_of(F.col("value"), F.col("count"), F.col("column_name") == F.lit(c)).alias(c) for c in cols])

    return per_user(df.where(F.col(key).isNotNull()).select(key, *cols), modes, key)


def distinct_counts_per_user(df: DataFrame, key: str = "user_id",
                             cols: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """Distinct values per column and user, a null counting as one more value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in cols])

    def counts(rows: DataFrame) -> DataFrame:
        return rows.select(key, F.inline(pairs)).distinct().groupBy(key).agg(
            *[F.count_if(F.col("column_name") == F.lit(c)).cast("bigint").alias(UNIQUE_NAMES[c]) for c in cols])

    return per_user(df.where(F.col(key).isNotNull()).select(key, *cols), counts, key)


def action_value_counts(df: DataFrame, key: str = "user_id", col: str = "action") -> DataFrame:
    return (df.where(F.col(key).isNotNull() & F.col(col).isNotNull())
              .groupBy(key, col).agg(F.count(F.lit(1)).alias("count")))


def median_per_action(df: DataFrame, key: str = "action", secs: str = "secs_elapsed"
                      ) -> DataFrame:
    """Exact median per action, with the row and timed counts."""
    rows = df.where(F.col("user_id").isNotNull())
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.count(secs).alias("timed"))
    medians = group_percentiles(rows, [key], secs, [0.5]).withColumnRenamed(key, "_key")
    return counts.join(medians, F.col(key).eqNullSafe(F.col("_key")), "left").select(
        key, "rows", "timed", F.col("percentiles")[0].alias("median_secs"))


def approx_median_per_action(df: DataFrame, key: str = "action", secs: str = "secs_elapsed",
                             accuracy: int = 10000) -> DataFrame:
    """Approximate median per action from fixed-size quantile sketches.

    ``percentile_approx`` merges bounded summaries, so a hot action costs the
    same memory as a cold one; rank error is about 1 / accuracy.
    """
    return (df.where(F.col("user_id").isNotNull()).groupBy(key)
              .agg(F.count(secs).alias("timed"),
                   F.percentile_approx(secs, 0.5, accuracy).alias("approx_median")))


def approx_distinct_actions_per_user(df: DataFrame, key: str = "user_id", col: str = "action",
                                     rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct actions per user, with the exact row count."""
    return (df.where(F.col(key).isNotNull() & F.col(col).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("action_count"),
                   F.approx_count_distinct(col, rsd).alias("approx_actions")))
