"""Declared schemas of the raw tables and a reader that never infers types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SESSIONS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("action_type", T.StringType()),
    T.StructField("action_detail", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("secs_elapsed", T.DoubleType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

_ACCOUNT_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("date_account_created", T.StringType()),
    T.StructField("timestamp_first_active", T.LongType()),
    T.StructField("date_first_booking", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("signup_method", T.StringType()),
    T.StructField("signup_flow", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("affiliate_channel", T.StringType()),
    T.StructField("affiliate_provider", T.StringType()),
    T.StructField("first_affiliate_tracked", T.StringType()),
    T.StructField("signup_app", T.StringType()),
    T.StructField("first_device_type", T.StringType()),
    T.StructField("first_browser", T.StringType()),
]
TEST_ACCOUNTS_SCHEMA = T.StructType(list(_ACCOUNT_FIELDS))
TRAIN_ACCOUNTS_SCHEMA = T.StructType(
    list(_ACCOUNT_FIELDS) + [T.StructField("country_destination", T.StringType())])

DESTINATIONS_SCHEMA = T.StructType([
    T.StructField("country_destination", T.StringType()),
    T.StructField("lat_destination", T.DoubleType()),
    T.StructField("lng_destination", T.DoubleType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("destination_km2", T.DoubleType()),
    T.StructField("destination_language", T.StringType()),
    T.StructField("language_levenshtein_distance", T.DoubleType()),
])

PREDICTION_SCORES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("probabilities", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "web_sessions": SESSIONS_SCHEMA,
    "train_accounts": TRAIN_ACCOUNTS_SCHEMA,
    "test_accounts": TEST_ACCOUNTS_SCHEMA,
    "destinations": DESTINATIONS_SCHEMA,
    "prediction_scores": PREDICTION_SCORES_SCHEMA,
}

SESSION_COLUMNS = [f.name for f in SESSIONS_SCHEMA.fields]
ACCOUNT_COLUMNS = [f.name for f in TRAIN_ACCOUNTS_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw Parquet table with its declared schema.

    Declaring the schema skips footer-based inference and fixes the types the
    operators depend on; Catalyst still prunes columns and pushes filters into
    the scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw Parquet table with the columns that its files have, declared or not."""
    return spark.read.parquet(table_path(data_dir, name))


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_sessions")


def train_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_accounts")


def test_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_accounts")


def prediction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model scores; the table holds one row per (run_id, id)."""
    return read_table(spark, data_dir, "prediction_scores")


def stack_accounts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Labelled and unlabelled accounts in one table, tagged by ``split``.

    Columns are matched by name; test rows get a null label.
    """
    tagged_train = train.withColumn("split", F.lit("train"))
    tagged_test = test.withColumn("split", F.lit("test"))
    stacked = tagged_train.unionByName(tagged_test, allowMissingColumns=True)
    return stacked.select("id", "split", *[c for c in ACCOUNT_COLUMNS if c != "id"])


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack_accounts(train_accounts(spark, data_dir), test_accounts(spark, data_dir))

