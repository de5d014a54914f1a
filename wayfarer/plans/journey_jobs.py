"""Jobs that follow accounts over time: visits, retention, the way to a booking and its lead time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import parse_strict_date
from wayfarer.operators import clean
from wayfarer.sources import tables

FUNNEL = ("search", "view_listing", "request_booking")


def user_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's actions cut into visits at every pause of more than ``gap_minutes``.

    Pauses are found within each day of a user and between neighbouring days, so even a user
    with a large part of the log is spread over as many tasks as there are days.
    """
    rows = clean.fill_constants(clean.drop_null_users(tables.sessions(spark, data_dir)), {"action": "message"})
    times = rows.groupBy("user_id", F.to_date("logged_at").alias("day"), "logged_at").agg(
        F.count("*").alias("actions"), F.min("action").alias("action"))
    user = Window.partitionBy("user_id").orderBy("day")
    in_day = Window.partitionBy("user_id", "day").orderBy("logged_at")
    days = times.groupBy("user_id", "day").agg(F.max("logged_at").alias("last")).select(
        "user_id", "day", F.lag("last").over(user).alias("day_before"))
    before = F.coalesce(F.lag("logged_at").over(in_day), F.col("day_before"))
    pause = before.isNull() | (F.col("logged_at") > before + F.make_dt_interval(mins=F.lit(gap_minutes)))
    cut = times.join(days, ["user_id", "day"]).withColumn("starts", pause.cast("long"))
    earlier = cut.groupBy("user_id", "day").agg(F.sum("starts").alias("starts")).select(
        "user_id", "day", (F.sum("starts").over(user) - F.col("starts")).alias("earlier"))
    numbered = cut.join(earlier, ["user_id", "day"]).withColumn(
        "visit", F.col("earlier") + F.sum("starts").over(in_day))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"), F.sum("actions").alias("actions"),
        F.min_by("action", "logged_at").alias("first_action"), F.max_by("action", "logged_at").alias("last_action"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new accounts active in each week after sign-up, by month of account creation.

    Only weeks that lie wholly within the log count, and only accounts created within it.
    """
    active_days = tables.sessions(spark, data_dir).select("user_id", F.to_date("logged_at").alias("day")).distinct()
    span = active_days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    accounts = tables.accounts(spark, data_dir).select(
        "id", "split", parse_strict_date(F.col("date_account_created")).alias("created"))
    accounts = accounts.where(F.col("created") >= span.select("first").scalar()).withColumn(
        "weeks", F.floor((F.datediff(span.select("last").scalar(), "created") + 1) / 7).cast("int")).where("weeks > 0")
    cohort = F.trunc("created", "month").alias("cohort")
    observed = accounts.groupBy("created", "weeks").agg(F.count("*").alias("accounts")).select(
        cohort, "accounts", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("week"))
    observed = observed.groupBy("cohort", "week").agg(F.sum("accounts").alias("observed"))
    week = F.floor(F.datediff("day", "created") / 7).cast("int").alias("week")
    active = accounts.join(active_days, F.col("id") == F.col("user_id")).select("id", "split", cohort, "weeks", week)
    active = active.where("week >= 0 and week < weeks").distinct().groupBy("cohort", "week").agg(
        F.count("*").alias("active"))
    return observed.join(active, ["cohort", "week"], "left").fillna(0, ["active"]).withColumn(
        "active_share", F.col("active") / F.col("observed"))


def booking_funnel(spark: SparkSession, data_dir: str, actions: tuple[str, ...] = FUNNEL) -> DataFrame:
    """How many labelled accounts get from activity over each of ``actions``, in order, to a booking.

    The log is read once. For each day of a user it is worked out how far the day brings somebody who starts
    it at any given stage; then the days are put together. So a user with a large part of the log is spread over tasks.
    """
    names, stages = F.array(*map(F.lit, actions)), F.sequence(F.lit(0), F.lit(len(actions)))
    named = F.col("action").isin(*actions)
    # Actions at the same time count in any order. All other rows only tell that the user was active that day.
    moments = tables.sessions(spark, data_dir).where(F.col("user_id").isNotNull()).groupBy(
        "user_id", F.to_date("logged_at").alias("day"), F.when(named, F.col("logged_at")).alias("at")).agg(
        F.collect_set(F.when(named, F.col("action"))).alias("done"))

    def after_moment(stage, moment):
        return F.aggregate(F.sequence(F.lit(0), F.lit(len(actions) - 1)), stage, lambda s, i: F.when(
            (s == i) & F.array_contains(moment["done"], names[i]), i + 1).otherwise(s))

    days = moments.groupBy("user_id", "day").agg(F.array_sort(F.collect_list(F.struct("at", "done"))).alias("moments"))
    days = days.select("user_id", "day", F.transform(stages, lambda s: F.aggregate("moments", s, after_moment)).alias("leads"))
    users = days.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("day", "leads"))).alias("days")).select(
        "user_id", F.aggregate("days", F.lit(0), lambda s, day: day["leads"][s]).alias("reached"))

    accounts = tables.train_accounts(spark, data_dir).select(F.col("id").alias("user_id"), "country_destination")
    booked = (F.col("reached") == len(actions)) & (F.col("country_destination") != "NDF")
    counts = [("active", F.count("*")), *[(a, F.count_if(F.col("reached") > i)) for i, a in enumerate(actions)],
              ("booked", F.count_if(booked))]
    rows = F.array(*[F.struct(F.lit(i).alias("stage"), F.lit(name).alias("name"), n.alias("accounts"),
                              (F.try_divide(n, counts[i - 1][1]) if i else F.lit(None).cast("double")).alias("share_of_previous"))
                     for i, (name, n) in enumerate(counts)])
    return accounts.join(users, "user_id").agg(rows.alias("rows")).select(F.inline("rows"))


def booking_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from account creation to first booking per destination, negative if the booking came first.

    Works on counts per number of days, so the exact median never gathers single accounts.
    """
    created, booked = (parse_strict_date(F.col(c)) for c in ("date_account_created", "date_first_booking"))
    per_day = tables.train_accounts(spark, data_dir).where("country_destination <> 'NDF'").groupBy(
        "country_destination", F.datediff(booked, created).alias("days")).agg(F.count("*").alias("n"))
    dated = F.when(F.col("days").isNotNull(), F.col("n"))
    undated = F.when(F.col("days").isNull(), F.col("n"))
    some = F.sum(dated)
    return per_day.groupBy("country_destination").agg(
        F.coalesce(some, F.lit(0)).alias("bookings"), F.coalesce(F.sum(undated), F.lit(0)).alias("undated"),
        (F.sum(F.col("days") * F.col("n")) / some).alias("avg_days"),
        F.percentile("days", 0.5, F.col("n")).alias("median_days"),
        (F.sum(F.when(F.col("days") < 0, F.col("n")).when(F.col("days") >= 0, 0)) / some).alias("before_account_share"))


# Reference SQL (DuckDB) for the jobs above, over views named as the raw tables.

USER_VISITS_SQL = """
WITH r AS (SELECT user_id, coalesce(action, 'message') AS action, logged_at,
                  lag(logged_at) OVER (PARTITION BY user_id ORDER BY logged_at) AS before
           FROM web_sessions WHERE user_id IS NOT NULL),
v AS (SELECT *, sum(CASE WHEN before IS NULL OR logged_at > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY logged_at) AS visit FROM r)
SELECT user_id, visit::BIGINT AS visit, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS actions,
       arg_min(action, (logged_at, action)) AS first_action,
       arg_min(action, (-epoch_us(logged_at), action)) AS last_action
FROM v GROUP BY user_id, visit
"""

_DATE = "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({0} AS DATE) END"

WEEKLY_RETENTION_SQL = f"""
WITH a AS (SELECT id, 'train' AS split, {_DATE.format('date_account_created')} AS created FROM train_accounts
           UNION ALL SELECT id, 'test', {_DATE.format('date_account_created')} FROM test_accounts),
span AS (SELECT min(logged_at)::DATE AS lo, max(logged_at)::DATE AS hi FROM web_sessions),
w AS (SELECT id, split, created, unnest(range(0, (hi - created + 1) // 7)) AS week
      FROM a, span WHERE created BETWEEN lo AND hi),
s AS (SELECT DISTINCT user_id, logged_at::DATE AS day FROM web_sessions),
seen AS (SELECT DISTINCT id, split, (day - created) // 7 AS week FROM a JOIN s ON id = user_id WHERE day >= created)
SELECT date_trunc('month', created)::DATE AS cohort, w.week::INT AS week, count(*) AS observed,
       count(seen.id) AS active, count(seen.id) / count(*) AS active_share
FROM w LEFT JOIN seen USING (id, split, week) GROUP BY 1, 2
"""

BOOKING_FUNNEL_SQL = """
WITH s AS (SELECT id, country_destination, action, logged_at FROM train_accounts JOIN web_sessions ON id = user_id),
a AS (SELECT id, min(logged_at) AS t FROM s WHERE action = 'search' GROUP BY id),
b AS (SELECT id, min(logged_at) AS t FROM s JOIN a USING (id)
      WHERE action = 'view_listing' AND logged_at >= t GROUP BY id),
c AS (SELECT id, any_value(country_destination) AS country FROM s JOIN b USING (id)
      WHERE action = 'request_booking' AND logged_at >= t GROUP BY id),
n AS (SELECT 0 AS stage, 'active' AS name, count(DISTINCT id) AS accounts FROM s
      UNION ALL SELECT 1, 'search', count(*) FROM a UNION ALL SELECT 2, 'view_listing', count(*) FROM b
      UNION ALL SELECT 3, 'request_booking', count(*) FROM c
      UNION ALL SELECT 4, 'booked', count(*) FROM c WHERE country <> 'NDF')
SELECT stage, name, accounts, accounts / nullif(lag(accounts) OVER (ORDER BY stage), 0) AS share_of_previous FROM n
"""

BOOKING_LEAD_TIME_SQL = f"""
WITH d AS (SELECT country_destination,
                  {_DATE.format('date_first_booking')} - {_DATE.format('date_account_created')} AS days
           FROM train_accounts WHERE country_destination <> 'NDF')
SELECT country_destination, count(days) AS bookings, count(*) - count(days) AS undated, avg(days) AS avg_days,
       median(days) AS median_days, count(*) FILTER (WHERE days < 0) / nullif(count(days), 0) AS before_account_share
FROM d GROUP BY country_destination
"""
