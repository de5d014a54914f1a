"""Ingestion with quarantine: rows that fail validation are kept aside with a reason,
never silently dropped. Kept plus quarantined rows always equal the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.dates import parse_strict_date
from wayfarer.session import new_table_path
from wayfarer.sources import tables
from wayfarer.sources.sinks import write_table


def split_sessions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): rows with and without a user id, columns unchanged."""
    has_user = F.col("user_id").isNotNull()
    return raw.where(has_user), raw.where(~has_user)


def ingest_sessions(spark: SparkSession, data_dir: str, output: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Read the log with its declared schema, quarantine user-less rows, write the rest.

    Nothing is filled, trimmed or de-duplicated. Returns a scan of the kept table.
    """
    kept, bad = split_sessions(tables.sessions(spark, data_dir))
    output = output or new_table_path(spark, "sessions")
    quarantine = quarantine or new_table_path(spark, "sessions_quarantine")
    write_table(bad, quarantine)
    write_table(kept, output)
    return spark.read.schema(tables.SESSIONS_SCHEMA).parquet(output)


ACCOUNT_OUTPUT_COLUMNS = ("id", "split", "date_account_created", "timestamp_first_active",
                          "date_first_booking", "gender", "age", "signup_method", "signup_flow",
                          "language", "affiliate_channel", "affiliate_provider",
                          "first_affiliate_tracked", "signup_app", "first_device_type",
                          "first_browser", "country_destination")


def split_accounts(stacked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept with parsed dates, quarantined raw rows with a ``reason``)."""
    created = parse_strict_date(F.col("date_account_created"))
    booked = parse_strict_date(F.col("date_first_booking"))
    bad_created = created.isNull()
    bad_booked = F.col("date_first_booking").isNotNull() & booked.isNull()
    reason = F.concat_ws("; ", F.when(bad_created, F.lit("date_account_created does not parse")),
                         F.when(bad_booked, F.lit("date_first_booking does not parse")))
    is_bad = bad_created | bad_booked
    kept = (stacked.where(~is_bad)
            .withColumns({"date_account_created": created, "date_first_booking": booked})
            .select(*ACCOUNT_OUTPUT_COLUMNS))
    quarantined = stacked.where(is_bad).withColumn("reason", reason)
    return kept, quarantined


def ingest_accounts(spark: SparkSession, data_dir: str, output: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Stack both account tables (split tag), parse dates strictly, quarantine failures.

    Returns a scan of the written, parsed accounts table.
    """
    kept, bad = split_accounts(tables.accounts(spark, data_dir))
    output = output or new_table_path(spark, "accounts")
    quarantine = quarantine or new_table_path(spark, "accounts_quarantine")
    write_table(bad, quarantine)
    write_table(kept, output)
    return spark.read.schema(kept.schema).parquet(output)


INGEST_SESSIONS_SQL = "SELECT * FROM web_sessions WHERE user_id IS NOT NULL"
