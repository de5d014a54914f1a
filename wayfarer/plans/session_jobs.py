"""Jobs over the session log: cleaning, imputation steps and per-user rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import activity, clean, summary
from wayfarer.sources import tables
from wayfarer.sources.sinks import write_and_read


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a user, null actions named 'message'."""
    raw = tables.sessions(spark, data_dir)
    return clean.fill_constants(clean.drop_null_users(raw), {"action": "message"})


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.fill_constants(tables.sessions(spark, data_dir))


def impute_mode_by_user_action(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean.drop_null_users(tables.sessions(spark, data_dir))
    return clean.impute_mode_by_user_action(rows)


def impute_mode_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean.drop_null_users(tables.sessions(spark, data_dir))
    return clean.impute_mode_by_action(rows)


def tied_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.tied_modes(clean.drop_null_users(tables.sessions(spark, data_dir)))


def override_action_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.override_rules(tables.sessions(spark, data_dir))


def impute_duration_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.impute_duration_median(_base(spark, data_dir))


def cleaned_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned log as a lazy plan (not written)."""
    return clean.clean_sessions(tables.sessions(spark, data_dir))


def clean_sessions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean the log and write it as a table; returns a scan of the written table."""
    return write_and_read(spark, cleaned_sessions(spark, data_dir), "clean_sessions", output)


def summary_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seventeen-feature session summary, from counts of the log."""
    return activity.summarise_log(tables.sessions(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean, summarise and write the summary keyed (and clustered) by user_id."""
    return write_and_read(spark, summary_of(spark, data_dir), "session_summary", output,
                          sort_within=["user_id"])


def action_count_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.action_count_per_user(tables.sessions(spark, data_dir))


def total_duration_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.total_duration_per_user(tables.sessions(spark, data_dir))


def duration_extremes_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.duration_extremes_per_user(tables.sessions(spark, data_dir))


def avg_duration_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.avg_duration_per_user(tables.sessions(spark, data_dir))


def most_frequent_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.most_frequent_per_user(tables.sessions(spark, data_dir))


def distinct_counts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.distinct_counts_per_user(tables.sessions(spark, data_dir))


def action_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.action_value_counts(tables.sessions(spark, data_dir))


def median_duration_per_action(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.median_per_action(tables.sessions(spark, data_dir))


def approx_median_duration_per_action(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.approx_median_per_action(tables.sessions(spark, data_dir))


def approx_distinct_actions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.approx_distinct_actions_per_user(tables.sessions(spark, data_dir))


def untyped_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions among rows without a type, with their share of the action's rows."""
    rows = clean.drop_null_users(tables.sessions(spark, data_dir)).where(F.col("action").isNotNull())
    per_action = rows.groupBy("action").agg(
        F.count_if(F.col("action_type").isNull()).alias("rows"),
        F.count(F.lit(1)).alias("_all"))
    return (per_action.where(F.col("rows") > 0)
                      .select("action", F.col("rows").cast("bigint").alias("rows"),
                              (F.col("rows") / F.col("_all")).alias("share")))


def activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged actions per weekday (Monday 0) and hour of day, with their share of all actions."""
    from pyspark.sql import Window
    rows = clean.drop_null_users(tables.sessions(spark, data_dir)).where(
        F.col("logged_at").isNotNull())
    per = rows.groupBy(F.weekday("logged_at").alias("weekday"),
                       F.hour("logged_at").alias("hour")).agg(F.count(F.lit(1)).alias("actions"))
    return per.select("weekday", "hour", "actions",
                      (F.col("actions") / F.sum("actions").over(Window.partitionBy())).alias("share"))


# Reference SQL (DuckDB) for the jobs above, over views named as the raw tables.

FILL_CONSTANTS_SQL = """
SELECT user_id, coalesce(action, 'message') AS action,
       coalesce(action_type, 'missing') AS action_type,
       coalesce(action_detail, 'missing') AS action_detail,
       device_type, secs_elapsed, logged_at
FROM web_sessions
"""

_USER_MODES_SQL = """
srows AS (SELECT * FROM web_sessions WHERE user_id IS NOT NULL),
tc AS (SELECT user_id, action, action_type AS v, count(*) AS n FROM srows
       WHERE action_type IS NOT NULL GROUP BY ALL),
tm AS (SELECT user_id, action, arg_min(v, (-n, v)) AS v FROM tc GROUP BY ALL),
dc AS (SELECT user_id, action, action_detail AS v, count(*) AS n FROM srows
       WHERE action_detail IS NOT NULL GROUP BY ALL),
dm AS (SELECT user_id, action, arg_min(v, (-n, v)) AS v FROM dc GROUP BY ALL),
lvl1 AS (
  SELECT r.user_id, r.action, coalesce(r.action_type, tm.v) AS action_type,
         coalesce(r.action_detail, dm.v) AS action_detail, r.device_type, r.secs_elapsed,
         r.logged_at
  FROM srows r
  LEFT JOIN tm ON r.user_id = tm.user_id AND r.action IS NOT DISTINCT FROM tm.action
  LEFT JOIN dm ON r.user_id = dm.user_id AND r.action IS NOT DISTINCT FROM dm.action)
"""

IMPUTE_MODE_BY_USER_ACTION_SQL = "WITH " + _USER_MODES_SQL + "SELECT * FROM lvl1"

_ACTION_MODES_SQL = _USER_MODES_SQL + """,
atc AS (SELECT action, action_type AS v, count(*) AS n FROM lvl1
        WHERE action_type IS NOT NULL GROUP BY ALL),
atm AS (SELECT action, arg_min(v, (-n, v)) AS v FROM atc GROUP BY ALL),
adc AS (SELECT action, action_detail AS v, count(*) AS n FROM lvl1
        WHERE action_detail IS NOT NULL GROUP BY ALL),
adm AS (SELECT action, arg_min(v, (-n, v)) AS v FROM adc GROUP BY ALL),
lvl2 AS (
  SELECT l.user_id, l.action, coalesce(l.action_type, atm.v) AS action_type,
         coalesce(l.action_detail, adm.v) AS action_detail, l.device_type, l.secs_elapsed,
         l.logged_at
  FROM lvl1 l
  LEFT JOIN atm ON l.action IS NOT DISTINCT FROM atm.action
  LEFT JOIN adm ON l.action IS NOT DISTINCT FROM adm.action)
"""

IMPUTE_MODE_BY_ACTION_SQL = "WITH " + _ACTION_MODES_SQL + "SELECT * FROM lvl2"

TIED_MODES_SQL = """
WITH c AS (SELECT user_id, action, action_type, count(*) AS count FROM web_sessions
           WHERE user_id IS NOT NULL AND action_type IS NOT NULL GROUP BY ALL),
t AS (SELECT *, max(count) OVER (PARTITION BY user_id, action) AS top FROM c)
SELECT user_id, action, action_type, count,
       count(*) OVER (PARTITION BY user_id, action) AS ties
FROM t WHERE count = top
"""

OVERRIDE_ACTION_RULES_SQL = """
SELECT user_id, action,
       CASE WHEN action = 'similar_listings_v2' THEN 'data'
            WHEN action IN ('lookup', 'track_page_view') THEN action
            ELSE action_type END AS action_type,
       CASE WHEN action = 'similar_listings_v2' THEN 'similar_listings'
            WHEN action IN ('lookup', 'track_page_view') THEN action
            ELSE action_detail END AS action_detail,
       device_type, secs_elapsed, logged_at
FROM web_sessions
"""

IMPUTE_DURATION_MEDIAN_SQL = """
WITH srows AS (SELECT user_id, coalesce(action, 'message') AS action, action_type, action_detail,
                     device_type, secs_elapsed, logged_at
              FROM web_sessions WHERE user_id IS NOT NULL),
m AS (SELECT action, median(secs_elapsed) AS med FROM srows GROUP BY action)
SELECT r.user_id, r.action, r.action_type, r.action_detail, r.device_type,
       coalesce(r.secs_elapsed, m.med) AS secs_elapsed, r.logged_at
FROM srows r JOIN m USING (action)
"""

CLEAN_SESSIONS_SQL = """
WITH web AS (SELECT user_id, coalesce(action, 'message') AS action, action_type, action_detail,
                    device_type, secs_elapsed, logged_at
             FROM web_sessions WHERE user_id IS NOT NULL),
""" + _ACTION_MODES_SQL.replace("FROM web_sessions WHERE user_id IS NOT NULL", "FROM web") + """,
med AS (SELECT action, median(secs_elapsed) AS med FROM web GROUP BY action)
SELECT l.user_id, l.action,
       CASE WHEN l.action = 'similar_listings_v2' THEN 'data'
            WHEN l.action IN ('lookup', 'track_page_view') THEN l.action
            ELSE coalesce(l.action_type, 'missing') END AS action_type,
       CASE WHEN l.action = 'similar_listings_v2' THEN 'similar_listings'
            WHEN l.action IN ('lookup', 'track_page_view') THEN l.action
            ELSE coalesce(l.action_detail, 'missing') END AS action_detail,
       l.device_type, coalesce(l.secs_elapsed, med.med) AS secs_elapsed, l.logged_at
FROM lvl2 l JOIN med USING (action)
"""

SESSION_SUMMARY_SQL = """
WITH cleaned AS (""" + CLEAN_SESSIONS_SQL + """),
num AS (SELECT user_id, count(*) AS action_count, coalesce(sum(secs_elapsed), 0) AS duration,
               max(secs_elapsed) AS max_duration, min(secs_elapsed) AS min_duration,
               count(DISTINCT action) + max(CASE WHEN action IS NULL THEN 1 ELSE 0 END) AS unique_actions,
               count(DISTINCT action_type) + max(CASE WHEN action_type IS NULL THEN 1 ELSE 0 END) AS unique_action_types,
               count(DISTINCT action_detail) + max(CASE WHEN action_detail IS NULL THEN 1 ELSE 0 END) AS unique_action_details,
               count(DISTINCT device_type) + max(CASE WHEN device_type IS NULL THEN 1 ELSE 0 END) AS unique_device_types
        FROM cleaned GROUP BY user_id),
m AS (SELECT user_id, c, arg_min(v, (-n, v)) AS v FROM (
        SELECT user_id, 'a' AS c, action AS v, count(*) AS n FROM cleaned WHERE action IS NOT NULL GROUP BY ALL
        UNION ALL SELECT user_id, 't', action_type, count(*) FROM cleaned WHERE action_type IS NOT NULL GROUP BY ALL
        UNION ALL SELECT user_id, 'd', action_detail, count(*) FROM cleaned WHERE action_detail IS NOT NULL GROUP BY ALL
        UNION ALL SELECT user_id, 'v', device_type, count(*) FROM cleaned WHERE device_type IS NOT NULL GROUP BY ALL)
      GROUP BY ALL),
p AS (SELECT user_id, max(v) FILTER (WHERE c = 'a') AS action, max(v) FILTER (WHERE c = 't') AS action_type,
             max(v) FILTER (WHERE c = 'd') AS action_detail, max(v) FILTER (WHERE c = 'v') AS device_type
      FROM m GROUP BY user_id)
SELECT num.user_id, action_count, duration, duration / action_count AS avg_duration,
       max_duration, min_duration, p.action, p.action_type, p.action_detail, p.device_type,
       unique_actions, unique_action_types, unique_action_details, unique_device_types,
       CASE WHEN p.device_type IN ('Mac Desktop', 'iPhone', 'iPad Tablet', 'iPodtouch') THEN 1 ELSE 0 END AS apple_device,
       CASE WHEN p.device_type IN ('Mac Desktop', 'Windows Desktop', 'Chromebook', 'Linux Desktop') THEN 1 ELSE 0 END AS desktop_device,
       CASE WHEN p.device_type IN ('Android App Unknown Phone/Tablet', 'iPad Tablet', 'Tablet') THEN 1 ELSE 0 END AS tablet_device,
       CASE WHEN p.device_type IN ('Android Phone', 'iPhone', 'Windows Phone', 'Blackberry', 'Opera Phone') THEN 1 ELSE 0 END AS mobile_device
FROM num LEFT JOIN p USING (user_id)
"""

ACTION_COUNT_PER_USER_SQL = """
SELECT user_id, count(*) AS action_count FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOTAL_DURATION_PER_USER_SQL = """
SELECT user_id, coalesce(sum(secs_elapsed), 0) AS duration FROM web_sessions
WHERE user_id IS NOT NULL GROUP BY user_id
"""

DURATION_EXTREMES_PER_USER_SQL = """
SELECT user_id, max(secs_elapsed) AS max_duration, min(secs_elapsed) AS min_duration
FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""

AVG_DURATION_PER_USER_SQL = """
SELECT user_id, coalesce(sum(secs_elapsed), 0) / count(*) AS avg_duration
FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""

MOST_FREQUENT_PER_USER_SQL = """
WITH srows AS (SELECT * FROM web_sessions WHERE user_id IS NOT NULL),
m AS (SELECT user_id, c, arg_min(v, (-n, v)) AS v FROM (
        SELECT user_id, 'a' AS c, action AS v, count(*) AS n FROM srows WHERE action IS NOT NULL GROUP BY ALL
        UNION ALL SELECT user_id, 't', action_type, count(*) FROM srows WHERE action_type IS NOT NULL GROUP BY ALL
        UNION ALL SELECT user_id, 'd', action_detail, count(*) FROM srows WHERE action_detail IS NOT NULL GROUP BY ALL
        UNION ALL SELECT user_id, 'v', device_type, count(*) FROM srows WHERE device_type IS NOT NULL GROUP BY ALL)
      GROUP BY ALL),
u AS (SELECT DISTINCT user_id FROM srows)
SELECT u.user_id, max(v) FILTER (WHERE c = 'a') AS action, max(v) FILTER (WHERE c = 't') AS action_type,
       max(v) FILTER (WHERE c = 'd') AS action_detail, max(v) FILTER (WHERE c = 'v') AS device_type
FROM u LEFT JOIN m USING (user_id) GROUP BY u.user_id
"""

DISTINCT_COUNTS_PER_USER_SQL = """
SELECT user_id,
       count(DISTINCT action) + max(CASE WHEN action IS NULL THEN 1 ELSE 0 END) AS unique_actions,
       count(DISTINCT action_type) + max(CASE WHEN action_type IS NULL THEN 1 ELSE 0 END) AS unique_action_types,
       count(DISTINCT action_detail) + max(CASE WHEN action_detail IS NULL THEN 1 ELSE 0 END) AS unique_action_details,
       count(DISTINCT device_type) + max(CASE WHEN device_type IS NULL THEN 1 ELSE 0 END) AS unique_device_types
FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""

ACTION_VALUE_COUNTS_SQL = """
SELECT user_id, action, count(*) AS count FROM web_sessions
WHERE user_id IS NOT NULL AND action IS NOT NULL GROUP BY ALL
"""

MEDIAN_DURATION_PER_ACTION_SQL = """
SELECT action, count(*) AS "rows", count(secs_elapsed) AS timed, median(secs_elapsed) AS median_secs
FROM web_sessions WHERE user_id IS NOT NULL GROUP BY action
"""

UNTYPED_ACTION_COUNTS_SQL = """
SELECT action, count(*) FILTER (WHERE action_type IS NULL) AS "rows",
       count(*) FILTER (WHERE action_type IS NULL) / count(*) AS share
FROM web_sessions WHERE user_id IS NOT NULL AND action IS NOT NULL
GROUP BY action HAVING count(*) FILTER (WHERE action_type IS NULL) > 0
"""

ACTIVITY_BY_HOUR_SQL = """
SELECT (isodow(logged_at) - 1)::INT AS weekday, hour(logged_at)::INT AS hour, count(*) AS actions,
       count(*) / sum(count(*)) OVER () AS share
FROM web_sessions WHERE user_id IS NOT NULL AND logged_at IS NOT NULL GROUP BY 1, 2
"""
