"""Jobs over the account tables, alone or enriched with the session summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions import bins
from wayfarer.functions.devices import family_flags
from wayfarer.operators import accounts as acc
from wayfarer.operators import calendar as cal
from wayfarer.operators import encode
from wayfarer.plans.session_jobs import SESSION_SUMMARY_SQL, summary_of
from wayfarer.session import materialize
from wayfarer.sources import tables


def stack_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.accounts(spark, data_dir)


def parse_account_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = acc.parse_dates(tables.accounts(spark, data_dir))
    return parsed.select("id", "date_account_created", "date_first_booking", "valid")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.parse_dates(tables.accounts(spark, data_dir))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = acc.date_parts(_parsed(spark, data_dir))
    return parts.select("id", "year_account_created", "month_account_created",
                        "weekday_account_created", "year_first_booking", "month_first_booking",
                        "weekday_first_booking")


def _span(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.date_span(_parsed(spark, data_dir), list(acc.DATE_COLUMNS))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.holidays(_span(spark, data_dir))


def business_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.calendar(_span(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = _parsed(spark, data_dir)
    return parsed.select("id", *cal.day_flags(F.col("date_account_created"), "account_created"),
                         *cal.day_flags(F.col("date_first_booking"), "first_booking"))


def fill_booking_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = acc.fill_booking_parts(_parsed(spark, data_dir))
    return filled.select("id", "year_first_booking", "month_first_booking",
                         "weekday_first_booking")


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest parsed date per date column, and how many texts failed."""
    raw = tables.accounts(spark, data_dir)
    rows = []
    for c in acc.DATE_COLUMNS:
        parsed = acc.parse_strict_date(F.col(c))
        rows.append(F.struct(F.lit(c).alias("column_name"), F.min(parsed).alias("earliest"),
                             F.max(parsed).alias("latest"),
                             F.count_if(acc.unparsed(F.col(c))).cast("bigint").alias("unparsed")))
    return raw.agg(F.array(*rows).alias("r")).select(F.inline("r"))


def cap_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.cap_age(tables.accounts(spark, data_dir)).select("id", "age")


def impute_age_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.impute_age(acc.cap_age(tables.accounts(spark, data_dir))).select("id", "age")


def age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.accounts(spark, data_dir).select(
        "id", bins.bin_age(F.col("age")).alias("age_group"))


def fill_affiliate_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.fill_affiliate_tracked(tables.accounts(spark, data_dir)).select(
        "id", "first_affiliate_tracked")


def merge_mobile_browsers(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.merge_mobile_browsers(tables.accounts(spark, data_dir)).select("id", "first_browser")


def binary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.binary_flags(tables.accounts(spark, data_dir)).select(
        "id", "signup_flow_simple", "not_English")


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    inactive = acc.inactive_accounts(tables.accounts(spark, data_dir),
                                     tables.sessions(spark, data_dir))
    return inactive.select("id", "split", "date_account_created")


def enriched_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account with its raw columns and the (filled) session summary."""
    return acc.attach_summary(tables.accounts(spark, data_dir), summary_of(spark, data_dir))


def attach_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [c for c in acc.summary_columns() if c != "user_id"]
    return enriched_accounts(spark, data_dir).select("id", "split", *cols)


def activity_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = acc.activity_counts(tables.accounts(spark, data_dir), tables.sessions(spark, data_dir))
    return counted.select("id", "action_count",
                          bins.bin_activity(F.col("action_count")).alias("action_count_quartile"))


def duration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_accounts(spark, data_dir)
    return enriched.select(
        "id", bins.bin_duration(F.col("duration"), bins.DURATION_EDGE).alias("duration_group"),
        bins.bin_duration(F.col("avg_duration"), bins.AVG_DURATION_EDGE).alias("avg_duration_group"))


def device_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    devices = (tables.sessions(spark, data_dir).where(F.col("device_type").isNotNull())
               .select("device_type").distinct())
    return devices.select("device_type", *family_flags(F.col("device_type")))


def collapse_rare_values(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = materialize(acc.merge_mobile_browsers(enriched_accounts(spark, data_dir)))
    model = encode.fit_rare_values(enriched.where(F.col("split") == "train"))
    return model.transform(enriched).select("id", *encode.RARE_SHARES)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = tables.accounts(spark, data_dir)
    vocab = encode.fit_vocabulary(accounts.where(F.col("split") == "train"))
    return encode.one_hot_long(accounts, vocab)


CONTINUOUS_COLUMNS = ("age", "signup_flow", "action_count", "duration", "avg_duration",
                      "max_duration", "min_duration", "unique_actions", "unique_action_types",
                      "unique_action_details", "unique_device_types", "apple_device",
                      "desktop_device", "tablet_device", "mobile_device")


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = materialize(acc.impute_age(acc.cap_age(enriched_accounts(spark, data_dir))))
    model = encode.fit_min_max(enriched.where(F.col("split") == "train"), list(CONTINUOUS_COLUMNS))
    return model.transform(enriched).select("id", *CONTINUOUS_COLUMNS)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.encode_labels(tables.train_accounts(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.class_weights(tables.train_accounts(spark, data_dir))


def class_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    train = tables.train_accounts(spark, data_dir)
    return encode.class_weight_totals(train, encode.class_weights(train))


def rebalance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    train = tables.train_accounts(spark, data_dir)
    return encode.rebalance_classes(train).select("id", "country_destination", "copy")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.holdout_split(tables.train_accounts(spark, data_dir)).select("id", "split")


def _booked():
    return F.coalesce(F.col("country_destination") != F.lit("NDF"), F.lit(False))


def booking_rate_by_signup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, bookings and the commonest booked destination per creation month."""
    from wayfarer.operators.clean import mode_of
    train = tables.train_accounts(spark, data_dir)
    dated = train.select(F.trunc(acc.parse_strict_date(F.col("date_account_created")), "month")
                         .alias("month"), "country_destination").where(F.col("month").isNotNull())
    per_label = dated.groupBy("month", "country_destination").agg(F.count(F.lit(1)).alias("n"))
    booked = _booked()
    return per_label.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("accounts"),
        F.sum(F.when(booked, F.col("n")).otherwise(0)).cast("bigint").alias("booked"),
        mode_of(F.col("country_destination"), F.col("n"), booked).alias("top_destination"),
    ).select("month", "accounts", "booked", (F.col("booked") / F.col("accounts")).alias("booking_rate"),
             "top_destination")


def destination_mix_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import Window
    train = tables.train_accounts(spark, data_dir).where(
        F.col("language").isNotNull() & F.col("country_destination").isNotNull())
    mix = train.groupBy("language", F.col("country_destination").alias("country")).agg(
        F.count(F.lit(1)).alias("accounts"))
    total = F.sum("accounts").over(Window.partitionBy("language"))
    return mix.select("language", "country", "accounts", (F.col("accounts") / total).alias("share"))


def booking_rate_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = acc.activity_counts(tables.train_accounts(spark, data_dir),
                                  tables.sessions(spark, data_dir))
    level = bins.bin_activity(F.col("action_count")).alias("action_count_quartile")
    return (counted.groupBy(level).agg(
                F.count(F.lit(1)).alias("accounts"),
                F.count_if(_booked()).cast("bigint").alias("booked"),
                F.avg("action_count").alias("avg_actions"))
            .select("action_count_quartile", "accounts", "booked",
                    (F.col("booked") / F.col("accounts")).alias("booking_rate"), "avg_actions"))


def booking_rate_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = acc.attach_summary(tables.train_accounts(spark, data_dir),
                                  summary_of(spark, data_dir))
    per = enriched.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(_booked()).cast("bigint").alias("booked"),
        F.count_if(F.col("country_destination") == "US").alias("_us"))
    return per.select("device_type", "accounts", "booked",
                      (F.col("booked") / F.col("accounts")).alias("booking_rate"),
                      F.when(F.col("booked") > 0, F.col("_us") / F.col("booked"))
                      .otherwise(0.0).alias("us_share"))


# Reference SQL (DuckDB) for the jobs above.

_ACCOUNTS_SQL = """
accts AS (
  SELECT id, 'train' AS split, date_account_created, timestamp_first_active, date_first_booking,
         gender, age, signup_method, signup_flow, language, affiliate_channel, affiliate_provider,
         first_affiliate_tracked, signup_app, first_device_type, first_browser, country_destination
  FROM train_accounts
  UNION ALL
  SELECT id, 'test', date_account_created, timestamp_first_active, date_first_booking,
         gender, age, signup_method, signup_flow, language, affiliate_channel, affiliate_provider,
         first_affiliate_tracked, signup_app, first_device_type, first_browser, NULL
  FROM test_accounts)
"""

_PARSED_SQL = _ACCOUNTS_SQL + """,
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_account_created, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(date_account_created AS DATE) END AS dac,
    CASE WHEN regexp_full_match(date_first_booking, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(date_first_booking AS DATE) END AS dfb
  FROM accts)
"""

STACK_ACCOUNTS_SQL = "WITH " + _ACCOUNTS_SQL + "SELECT * FROM accts"

PARSE_ACCOUNT_DATES_SQL = "WITH " + _PARSED_SQL + """
SELECT id, dac AS date_account_created, dfb AS date_first_booking,
       NOT ((date_account_created IS NOT NULL AND dac IS NULL)
            OR (date_first_booking IS NOT NULL AND dfb IS NULL)) AS valid
FROM parsed
"""

DATE_PARTS_SQL = "WITH " + _PARSED_SQL + """
SELECT id, year(dac)::INT AS year_account_created, month(dac)::INT AS month_account_created,
       isodow(dac)::INT - 1 AS weekday_account_created,
       year(dfb)::INT AS year_first_booking, month(dfb)::INT AS month_first_booking,
       isodow(dfb)::INT - 1 AS weekday_first_booking
FROM parsed
"""

_CALENDAR_SQL = _PARSED_SQL + """,
span AS (SELECT least(min(dac), min(dfb)) AS lo, greatest(max(dac), max(dfb)) AS hi FROM parsed),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM span
         WHERE lo IS NOT NULL),
fixed AS (SELECT d, (month(d) = 1 AND day(d) = 1) OR (month(d) = 7 AND day(d) = 4)
                 OR (month(d) = 11 AND day(d) = 11) OR (month(d) = 12 AND day(d) = 25)
                 OR (month(d) = 6 AND day(d) = 19 AND year(d) >= 2021) AS f
          FROM (SELECT day AS d FROM days UNION SELECT (day + 1)::DATE FROM days
                UNION SELECT (day - 1)::DATE FROM days)),
flags AS (
  SELECT day, isodow(day) - 1 AS wd,
    ((f0.f AND isodow(day) <= 5) OR (isodow(day) = 5 AND f1.f) OR (isodow(day) = 1 AND fm.f)
     OR (isodow(day) = 1 AND month(day) IN (1, 2) AND day(day) BETWEEN 15 AND 21)
     OR (isodow(day) = 1 AND month(day) = 5 AND day(day) >= 25)
     OR (isodow(day) = 1 AND month(day) = 9 AND day(day) <= 7)
     OR (isodow(day) = 1 AND month(day) = 10 AND day(day) BETWEEN 8 AND 14)
     OR (isodow(day) = 4 AND month(day) = 11 AND day(day) BETWEEN 22 AND 28)) AS hol
  FROM days
  JOIN fixed f0 ON f0.d = day
  JOIN fixed f1 ON f1.d = (day + 1)::DATE
  JOIN fixed fm ON fm.d = (day - 1)::DATE),
cal AS (SELECT day, hol::INT AS is_holiday, (wd < 5 AND NOT hol)::INT AS is_business_day FROM flags)
"""

HOLIDAY_CALENDAR_SQL = "WITH " + _CALENDAR_SQL + "SELECT day AS holiday FROM cal WHERE is_holiday = 1"

BUSINESS_DAY_CALENDAR_SQL = "WITH " + _CALENDAR_SQL + "SELECT * FROM cal"

CALENDAR_FEATURES_SQL = "WITH " + _CALENDAR_SQL + """
SELECT p.id, coalesce(a.is_business_day, 0) AS business_day_account_created,
       coalesce(a.is_holiday, 0) AS holiday_account_created,
       coalesce(b.is_business_day, 0) AS business_day_first_booking,
       coalesce(b.is_holiday, 0) AS holiday_first_booking
FROM parsed p LEFT JOIN cal a ON a.day = p.dac LEFT JOIN cal b ON b.day = p.dfb
"""

FILL_BOOKING_DATE_PARTS_SQL = "WITH " + _PARSED_SQL + """,
lo AS (SELECT min(year(dfb)) AS y, min(month(dfb)) AS m FROM parsed)
SELECT id, coalesce(year(dfb), lo.y - 1)::INT AS year_first_booking,
       coalesce(month(dfb), lo.m - 1)::INT AS month_first_booking,
       coalesce(isodow(dfb), 0)::INT AS weekday_first_booking
FROM parsed, lo
"""

DATE_RANGE_SQL = "WITH " + _PARSED_SQL + """
SELECT 'date_account_created' AS column_name, min(dac) AS earliest, max(dac) AS latest,
       count(*) FILTER (WHERE date_account_created IS NOT NULL AND dac IS NULL) AS unparsed
FROM parsed
UNION ALL
SELECT 'date_first_booking', min(dfb), max(dfb),
       count(*) FILTER (WHERE date_first_booking IS NOT NULL AND dfb IS NULL)
FROM parsed
"""

CAP_AGE_SQL = "WITH " + _ACCOUNTS_SQL + """
SELECT id, CASE WHEN isnan(age) THEN NULL WHEN age > 80 THEN 80.0 ELSE age END AS age FROM accts
"""

IMPUTE_AGE_MEDIAN_SQL = "WITH " + _ACCOUNTS_SQL + """
SELECT id, coalesce(CASE WHEN isnan(age) THEN NULL WHEN age > 80 THEN 80.0 ELSE age END, 33.0) AS age
FROM accts
"""

AGE_GROUPS_SQL = "WITH " + _ACCOUNTS_SQL + """
SELECT id, (CASE WHEN age IS NULL OR isnan(age) THEN 0 WHEN age < 18 THEN 1 WHEN age <= 33 THEN 2
                 WHEN age <= 42 THEN 3 ELSE 4 END)::INT AS age_group
FROM accts
"""

FILL_AFFILIATE_TRACKED_SQL = "WITH " + _ACCOUNTS_SQL + """
SELECT id, coalesce(first_affiliate_tracked, 'untracked') AS first_affiliate_tracked FROM accts
"""

MERGE_MOBILE_BROWSERS_SQL = "WITH " + _ACCOUNTS_SQL + """
SELECT id, CASE WHEN first_browser IN ('Mobile Safari', 'Chrome Mobile', 'IE Mobile',
                                       'Mobile Firefox', 'Android Browser')
                THEN 'Mobile' ELSE first_browser END AS first_browser
FROM accts
"""

BINARY_FLAGS_SQL = "WITH " + _ACCOUNTS_SQL + """
SELECT id, (CASE WHEN signup_flow = 0 THEN 0 ELSE 1 END)::INT AS signup_flow_simple,
       (CASE WHEN language = 'en' THEN 0 ELSE 1 END)::INT AS not_English
FROM accts
"""

INACTIVE_USERS_SQL = "WITH " + _ACCOUNTS_SQL + """
SELECT id, split, date_account_created FROM accts
WHERE id NOT IN (SELECT user_id FROM web_sessions WHERE user_id IS NOT NULL)
"""

ACTIVITY_BINS_SQL = "WITH " + _ACCOUNTS_SQL + """,
c AS (SELECT user_id, count(*) AS n FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT id, coalesce(n, 0) AS action_count,
       (CASE WHEN coalesce(n, 0) = 0 THEN 0 WHEN n <= 17 THEN 1 WHEN n <= 43 THEN 2
             WHEN n <= 97 THEN 3 ELSE 4 END)::INT AS action_count_quartile
FROM accts LEFT JOIN c ON c.user_id = accts.id
"""

DEVICE_FLAGS_SQL = """
SELECT device_type,
  (device_type IN ('Mac Desktop', 'iPhone', 'iPad Tablet', 'iPodtouch'))::INT AS apple_device,
  (device_type IN ('Mac Desktop', 'Windows Desktop', 'Chromebook', 'Linux Desktop'))::INT AS desktop_device,
  (device_type IN ('Android App Unknown Phone/Tablet', 'iPad Tablet', 'Tablet'))::INT AS tablet_device,
  (device_type IN ('Android Phone', 'iPhone', 'Windows Phone', 'Blackberry', 'Opera Phone'))::INT AS mobile_device
FROM (SELECT DISTINCT device_type FROM web_sessions WHERE device_type IS NOT NULL)
"""

ONE_HOT_ENCODE_SQL = "WITH " + _ACCOUNTS_SQL + """,
long AS (
  UNPIVOT (SELECT id, split, gender, signup_method, language, affiliate_channel, affiliate_provider,
                  first_affiliate_tracked, signup_app, first_device_type, first_browser FROM accts)
  ON gender, signup_method, language, affiliate_channel, affiliate_provider,
     first_affiliate_tracked, signup_app, first_device_type, first_browser
  INTO NAME column_name VALUE level),
vocab AS (SELECT column_name, level,
                 row_number() OVER (PARTITION BY column_name ORDER BY level)::INT AS position
          FROM (SELECT DISTINCT column_name, level FROM long WHERE split = 'train')),
ids AS (SELECT id, c AS column_name FROM accts, (SELECT unnest(['gender', 'signup_method',
        'language', 'affiliate_channel', 'affiliate_provider', 'first_affiliate_tracked',
        'signup_app', 'first_device_type', 'first_browser']) AS c))
SELECT ids.id, ids.column_name, v.level, v.position
FROM ids LEFT JOIN long l ON l.id = ids.id AND l.column_name = ids.column_name
LEFT JOIN vocab v ON v.column_name = l.column_name AND v.level = l.level
"""

ENCODE_LABELS_SQL = """
SELECT country_destination AS country,
       (row_number() OVER (ORDER BY country_destination) - 1)::INT AS label_index, count(*) AS count
FROM train_accounts WHERE country_destination IS NOT NULL GROUP BY country_destination
"""

CLASS_WEIGHTS_SQL = """
SELECT country_destination AS country, count(*) AS n,
       sum(count(*)) OVER () / count(*) AS weight
FROM train_accounts WHERE country_destination IS NOT NULL GROUP BY country_destination
"""

CLASS_WEIGHT_TOTALS_SQL = """
WITH w AS (""" + CLASS_WEIGHTS_SQL + """),
t AS (SELECT w.country, sum(w.weight) AS total_weight FROM train_accounts a
      JOIN w ON a.country_destination = w.country GROUP BY w.country),
n AS (SELECT count(*) AS n FROM train_accounts WHERE country_destination IS NOT NULL)
SELECT country, total_weight, abs(total_weight - n) <= 1e-9 * n AS equals_n FROM t, n
"""

BOOKING_RATE_BY_SIGNUP_MONTH_SQL = """
WITH d AS (
  SELECT date_trunc('month', CASE WHEN regexp_full_match(date_account_created,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_account_created AS DATE) END)::DATE AS month,
         country_destination AS c
  FROM train_accounts),
m AS (SELECT month, count(*) AS accounts,
             count(*) FILTER (WHERE c IS NOT NULL AND c <> 'NDF') AS booked
      FROM d WHERE month IS NOT NULL GROUP BY month),
t AS (SELECT month, arg_min(c, (-n, c)) AS top_destination FROM (
        SELECT month, c, count(*) AS n FROM d
        WHERE month IS NOT NULL AND c IS NOT NULL AND c <> 'NDF' GROUP BY ALL) GROUP BY month)
SELECT m.month, accounts, booked, booked / accounts AS booking_rate, t.top_destination
FROM m LEFT JOIN t USING (month)
"""

DESTINATION_MIX_BY_LANGUAGE_SQL = """
SELECT language, country_destination AS country, count(*) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY language) AS share
FROM train_accounts WHERE language IS NOT NULL AND country_destination IS NOT NULL
GROUP BY language, country_destination
"""

BOOKING_RATE_BY_ACTIVITY_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id),
a AS (SELECT coalesce(n, 0) AS n, country_destination AS dest
      FROM train_accounts t LEFT JOIN c ON c.user_id = t.id),
b AS (SELECT (CASE WHEN n = 0 THEN 0 WHEN n <= 17 THEN 1 WHEN n <= 43 THEN 2
                   WHEN n <= 97 THEN 3 ELSE 4 END)::INT AS action_count_quartile, n, dest FROM a)
SELECT action_count_quartile, count(*) AS accounts,
       count(*) FILTER (WHERE dest IS NOT NULL AND dest <> 'NDF') AS booked,
       count(*) FILTER (WHERE dest IS NOT NULL AND dest <> 'NDF') / count(*) AS booking_rate,
       avg(n) AS avg_actions
FROM b GROUP BY action_count_quartile
"""

_ENRICHED_SQL = _ACCOUNTS_SQL + """,
summ AS (""" + SESSION_SUMMARY_SQL + """),
enriched AS (
  SELECT a.*, s.user_id IS NULL AS absent,
    CASE WHEN s.user_id IS NULL THEN 0 ELSE s.action_count END AS action_count,
    CASE WHEN s.user_id IS NULL THEN 0 ELSE s.duration END AS duration,
    CASE WHEN s.user_id IS NULL THEN 0 ELSE s.avg_duration END AS avg_duration,
    CASE WHEN s.user_id IS NULL THEN 0 ELSE s.max_duration END AS max_duration,
    CASE WHEN s.user_id IS NULL THEN 0 ELSE s.min_duration END AS min_duration,
    CASE WHEN s.user_id IS NULL THEN 'missing' ELSE s.action END AS action,
    CASE WHEN s.user_id IS NULL THEN 'missing' ELSE s.action_type END AS action_type,
    CASE WHEN s.user_id IS NULL THEN 'missing' ELSE s.action_detail END AS action_detail,
    CASE WHEN s.user_id IS NULL THEN 'missing' ELSE s.device_type END AS device_type,
    CASE WHEN s.user_id IS NULL THEN 0 ELSE s.unique_actions END AS unique_actions,
    CASE WHEN s.user_id IS NULL THEN 0 ELSE s.unique_action_types END AS unique_action_types,
    CASE WHEN s.user_id IS NULL THEN 0 ELSE s.unique_action_details END AS unique_action_details,
    CASE WHEN s.user_id IS NULL THEN 0 ELSE s.unique_device_types END AS unique_device_types,
    CASE WHEN s.user_id IS NULL THEN 0 ELSE s.apple_device END AS apple_device,
    CASE WHEN s.user_id IS NULL THEN 0 ELSE s.desktop_device END AS desktop_device,
    CASE WHEN s.user_id IS NULL THEN 0 ELSE s.tablet_device END AS tablet_device,
    CASE WHEN s.user_id IS NULL THEN 0 ELSE s.mobile_device END AS mobile_device
  FROM accts a LEFT JOIN summ s ON s.user_id = a.id)
"""

ATTACH_SESSION_SUMMARY_SQL = "WITH " + _ENRICHED_SQL + """
SELECT id, split, action_count, duration, avg_duration, max_duration, min_duration, action,
       action_type, action_detail, device_type, unique_actions, unique_action_types,
       unique_action_details, unique_device_types, apple_device::INT AS apple_device,
       desktop_device::INT AS desktop_device, tablet_device::INT AS tablet_device,
       mobile_device::INT AS mobile_device
FROM enriched
"""

DURATION_BINS_SQL = "WITH " + _ENRICHED_SQL + """
SELECT id, (CASE WHEN duration = 0 THEN 0 WHEN duration <= 877166.25 THEN 1 ELSE 2 END)::INT AS duration_group,
       (CASE WHEN avg_duration = 0 THEN 0 WHEN avg_duration <= 16553.7889474 THEN 1 ELSE 2 END)::INT
         AS avg_duration_group
FROM enriched
"""

COLLAPSE_RARE_VALUES_SQL = "WITH " + _ENRICHED_SQL + """,
m AS (SELECT id, split, CASE WHEN first_browser IN ('Mobile Safari', 'Chrome Mobile', 'IE Mobile',
        'Mobile Firefox', 'Android Browser') THEN 'Mobile' ELSE first_browser END AS first_browser,
        language, affiliate_provider, action, action_type, action_detail, device_type FROM enriched),
t AS (SELECT count(*) AS n FROM m WHERE split = 'train'),
long AS (UNPIVOT (SELECT * FROM m WHERE split = 'train') ON first_browser, language,
         affiliate_provider, action, action_type, action_detail, device_type
         INTO NAME c VALUE v),
kept AS (SELECT c, v FROM long, t GROUP BY c, v, t.n
         HAVING count(*) >= (CASE WHEN c = 'language' THEN 0.001 ELSE 0.005 END) * t.n)
SELECT id,
  CASE WHEN first_browser IS NULL OR first_browser IN (SELECT v FROM kept WHERE c = 'first_browser')
       THEN first_browser ELSE 'Other' END AS first_browser,
  CASE WHEN language IS NULL OR language IN (SELECT v FROM kept WHERE c = 'language')
       THEN language ELSE 'Other' END AS language,
  CASE WHEN affiliate_provider IS NULL OR affiliate_provider IN (SELECT v FROM kept WHERE c = 'affiliate_provider')
       THEN affiliate_provider ELSE 'other' END AS affiliate_provider,
  CASE WHEN action IS NULL OR action IN (SELECT v FROM kept WHERE c = 'action')
       THEN action ELSE 'Other' END AS action,
  CASE WHEN action_type IS NULL OR action_type IN (SELECT v FROM kept WHERE c = 'action_type')
       THEN action_type ELSE 'Other' END AS action_type,
  CASE WHEN action_detail IS NULL OR action_detail IN (SELECT v FROM kept WHERE c = 'action_detail')
       THEN action_detail ELSE 'Other' END AS action_detail,
  CASE WHEN device_type IS NULL OR device_type IN (SELECT v FROM kept WHERE c = 'device_type')
       THEN device_type ELSE 'Other' END AS device_type
FROM m
"""


def _scaled(c: str, expr: str) -> str:
    return (f"CASE WHEN {expr} IS NULL THEN NULL WHEN r.hi_{c} = r.lo_{c} THEN 0.0 "
            f"ELSE ({expr} - r.lo_{c}) / (r.hi_{c} - r.lo_{c}) END AS {c}")


_AGE_EXPR = "coalesce(CASE WHEN isnan(age) THEN NULL WHEN age > 80 THEN 80.0 ELSE age END, 33.0)"

MIN_MAX_SCALE_SQL = "WITH " + _ENRICHED_SQL + """,
x AS (SELECT id, split, """ + _AGE_EXPR + " AS age, " + ", ".join(
    f"{c}::DOUBLE AS {c}" for c in CONTINUOUS_COLUMNS[1:]) + """ FROM enriched),
r AS (SELECT """ + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in CONTINUOUS_COLUMNS) + """
      FROM x WHERE split = 'train')
SELECT id, """ + ", ".join(_scaled(c, "x." + c) for c in CONTINUOUS_COLUMNS) + """
FROM x, r
"""

BOOKING_RATE_BY_DEVICE_SQL = "WITH " + _ENRICHED_SQL + """
SELECT device_type, count(*) AS accounts,
       count(*) FILTER (WHERE country_destination IS NOT NULL AND country_destination <> 'NDF') AS booked,
       booked / count(*) AS booking_rate,
       CASE WHEN booked > 0 THEN count(*) FILTER (WHERE country_destination = 'US') / booked ELSE 0.0 END
         AS us_share
FROM enriched WHERE split = 'train' GROUP BY device_type
"""

HOLDOUT_SPLIT_SQL = """
SELECT id, CASE WHEN ('0x' || substr(md5('2:' || id), 1, 8))::UBIGINT / 4294967296.0 < 0.2
                THEN 'holdout' ELSE 'train' END AS split
FROM train_accounts
"""

REBALANCE_CLASSES_SQL = """
WITH c AS (SELECT country_destination, count(*) AS n FROM train_accounts
           WHERE country_destination IS NOT NULL GROUP BY 1),
m AS (SELECT country_destination, sum(n) OVER () / (count(*) OVER () * n) AS m FROM c),
r AS (SELECT t.id, t.country_destination,
             (floor(m.m) + CASE WHEN ('0x' || substr(md5('7:' || t.id), 1, 8))::UBIGINT / 4294967296.0
                                     < m.m - floor(m.m) THEN 1 ELSE 0 END)::INT AS copies
      FROM train_accounts t JOIN m USING (country_destination))
SELECT id, country_destination, copy::INT AS copy FROM r, range(1, copies + 1) t(copy)
"""

INGEST_ACCOUNTS_SQL = "WITH " + _PARSED_SQL + """
SELECT id, split, dac AS date_account_created, timestamp_first_active, dfb AS date_first_booking,
       gender, age, signup_method, signup_flow, language, affiliate_channel, affiliate_provider,
       first_affiliate_tracked, signup_app, first_device_type, first_browser, country_destination
FROM parsed WHERE dac IS NOT NULL AND (date_first_booking IS NULL OR dfb IS NOT NULL)
"""


def destination_distance_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per destination beside its distance and language distance from the home market.

    Only labels present in the destinations table count (no-booking and 'other'
    have no geography); a destination without bookings stays, with 0.
    """
    from pyspark.sql import Window
    dest = tables.read_table(spark, data_dir, "destinations")
    booked = (tables.train_accounts(spark, data_dir).groupBy("country_destination")
              .agg(F.count(F.lit(1)).alias("bookings")))
    joined = dest.join(booked, "country_destination", "left").fillna(0, ["bookings"])
    return joined.select(
        F.col("country_destination").alias("country"), "bookings",
        (F.col("bookings") / F.sum("bookings").over(Window.partitionBy())).alias("share"),
        "distance_km", "destination_language",
        F.col("language_levenshtein_distance").alias("language_distance"))


def booking_rate_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled accounts that book, and the US share of bookings, per age group."""
    train = tables.train_accounts(spark, data_dir)
    per = train.groupBy(bins.bin_age(F.col("age")).alias("age_group")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(_booked()).cast("bigint").alias("booked"),
        F.count_if(F.col("country_destination") == "US").alias("_us"))
    return per.select("age_group", "accounts", "booked",
                      (F.col("booked") / F.col("accounts")).alias("booking_rate"),
                      F.when(F.col("booked") > 0, F.col("_us") / F.col("booked"))
                      .otherwise(0.0).alias("us_share"))


DESTINATION_DISTANCE_MIX_SQL = """
SELECT d.country_destination AS country, count(t.id) AS bookings,
       count(t.id) / sum(count(t.id)) OVER () AS share, d.distance_km, d.destination_language,
       d.language_levenshtein_distance AS language_distance
FROM destinations d LEFT JOIN train_accounts t USING (country_destination)
GROUP BY d.country_destination, d.distance_km, d.destination_language, d.language_levenshtein_distance
"""

BOOKING_RATE_BY_AGE_GROUP_SQL = """
WITH a AS (SELECT (CASE WHEN age IS NULL OR isnan(age) THEN 0 WHEN age < 18 THEN 1 WHEN age <= 33 THEN 2
                        WHEN age <= 42 THEN 3 ELSE 4 END)::INT AS age_group, country_destination AS c
           FROM train_accounts)
SELECT age_group, count(*) AS accounts, count(*) FILTER (WHERE c IS NOT NULL AND c <> 'NDF') AS booked,
       booked / count(*) AS booking_rate,
       CASE WHEN booked > 0 THEN count(*) FILTER (WHERE c = 'US') / booked ELSE 0.0 END AS us_share
FROM a GROUP BY age_group
"""
