"""Profiling jobs over the raw tables and the per-account session features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import accounts as acc
from wayfarer.operators import profile
from wayfarer.plans.account_jobs import _ENRICHED_SQL, enriched_accounts
from wayfarer.sources import tables

PROFILED_TABLES = ("web_sessions", "train_accounts", "test_accounts")
SHAPED_TABLES = ("web_sessions", "train_accounts", "test_accounts", "destinations",
                 "prediction_scores")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [profile.table_shape(tables.stored_table(spark, data_dir, t), t) for t in SHAPED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [profile.null_profile(tables.stored_table(spark, data_dir, t), t) for t in PROFILED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def value_counts(spark: SparkSession, data_dir: str, table: str = "web_sessions",
                 column: str = "action") -> DataFrame:
    return profile.value_counts(tables.read_table(spark, data_dir, table), column)


DESCRIBED = (("web_sessions", "secs_elapsed"), ("train_accounts", "age"),
             ("train_accounts", "signup_flow"), ("test_accounts", "age"),
             ("test_accounts", "signup_flow"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    by_table: dict[str, list[str]] = {}
    for t, c in DESCRIBED:
        by_table.setdefault(t, []).append(c)
    values = [profile.long_values(tables.read_table(spark, data_dir, t), cols, t) for t, cols in by_table.items()]
    return profile.describe_numeric(reduce(DataFrame.unionByName, values), list(DESCRIBED))


def percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.percentiles(enriched_accounts(spark, data_dir), ["duration", "avg_duration"], [50, 51, 75])


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_percentiles(tables.sessions(spark, data_dir), "secs_elapsed",
                                      [25, 50, 75, 90, 99])


def histogram(spark: SparkSession, data_dir: str, bins: int = 10,
              upper: float | None = None) -> DataFrame:
    return profile.histogram(tables.accounts(spark, data_dir), "age", bins, upper)


SCREENED_FEATURES = ("signup_flow", "action_count", "duration", "avg_duration", "max_duration",
                     "min_duration", "unique_actions", "unique_action_types",
                     "unique_action_details", "unique_device_types")


def age_correlation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = acc.cap_age(enriched_accounts(spark, data_dir)).where(F.col("age").isNotNull())
    return profile.correlation_screen(rows, "age", list(SCREENED_FEATURES))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` session rows in a fixed order (a top-n, not a full sort)."""
    s = tables.sessions(spark, data_dir)
    order = [F.col("secs_elapsed").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("logged_at", "user_id", "action", "action_type",
                                            "action_detail", "device_type")]
    return s.orderBy(*order).limit(n)


TABLE_SHAPE_SQL = """
SELECT 'web_sessions' AS table_name, count(*) AS row_count, 7 AS column_count FROM web_sessions
UNION ALL SELECT 'train_accounts', count(*), 16 FROM train_accounts
UNION ALL SELECT 'test_accounts', count(*), 15 FROM test_accounts
UNION ALL SELECT 'destinations', count(*), 7 FROM destinations
UNION ALL SELECT 'prediction_scores', count(*), 4 FROM prediction_scores
"""


def _null_sql(table: str, cols: list[str], doubles: set[str]) -> str:
    parts = []
    for c in cols:
        cond = f"{c} IS NULL OR isnan({c})" if c in doubles else f"{c} IS NULL"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS \"rows\", "
                     f"count(*) FILTER (WHERE {cond}) AS nulls FROM {table}")
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = "\nUNION ALL ".join([
    _null_sql("web_sessions", tables.SESSION_COLUMNS, {"secs_elapsed"}),
    _null_sql("train_accounts", tables.ACCOUNT_COLUMNS, {"age"}),
    _null_sql("test_accounts", tables.ACCOUNT_COLUMNS[:-1], {"age"}),
])

VALUE_COUNTS_SQL = """
SELECT action AS value, count(*) AS count FROM web_sessions WHERE action IS NOT NULL
GROUP BY action ORDER BY count DESC, value
"""


def _describe_sql(table: str, c: str) -> str:
    x = f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END"
    return (f"SELECT '{table}' AS table_name, '{c}' AS column_name, count({x}) AS count, "
            f"avg({x}) AS mean, CASE WHEN count({x}) >= 2 THEN stddev_samp({x}) END AS std, "
            f"min({x}) AS min, quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, "
            f"quantile_cont({x}, 0.75) AS p75, max({x}) AS max FROM {table}")


DESCRIBE_NUMERIC_SQL = "\nUNION ALL ".join(_describe_sql(t, c) for t, c in DESCRIBED)

PREVIEW_ROWS_SQL = """
SELECT * FROM web_sessions
ORDER BY secs_elapsed DESC NULLS LAST, logged_at NULLS LAST, user_id NULLS LAST, action NULLS LAST,
         action_type NULLS LAST, action_detail NULLS LAST, device_type NULLS LAST
LIMIT 5
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT age::DOUBLE AS v FROM train_accounts WHERE age IS NOT NULL AND NOT isnan(age)
           UNION ALL SELECT age FROM test_accounts WHERE age IS NOT NULL AND NOT isnan(age)),
r AS (SELECT min(v) AS lo, max(v) AS hi, CASE WHEN min(v) = max(v) THEN 1 ELSE 10 END AS nb FROM v),
b AS (SELECT i::INT AS bin, lo + (i - 1) * (hi - lo) / nb AS lower,
             CASE WHEN i = nb THEN hi ELSE lo + i * (hi - lo) / nb END AS upper
      FROM r, range(1, nb + 1) t(i) WHERE lo IS NOT NULL),
c AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((v - lo) / ((hi - lo) / nb)) + 1, nb) END::INT AS bin,
             count(*) AS n FROM v, r GROUP BY 1)
SELECT b.bin, b.lower, b.upper, coalesce(c.n, 0) AS count FROM b LEFT JOIN c USING (bin)
"""

PERCENTILES_SQL = "WITH " + _ENRICHED_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {p} AS p, quantile_cont({c}, {p / 100}) AS value FROM enriched"
    for c in ("duration", "avg_duration") for p in (50, 51, 75))
