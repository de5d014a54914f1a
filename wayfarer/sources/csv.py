"""CSV scan, exports of the session log and the submission sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wayfarer.session import new_table_path
from wayfarer.sources.tables import SESSIONS_SCHEMA

# How exports are written: quotes are doubled inside quoted fields, outer blanks stay, and times have all six decimals.
EXPORT_FORMAT = {"quote": '"', "escape": '"', "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
RAW = "raw_record"


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read headered CSV; with no schema, types are inferred (an extra pass over the data)."""
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def write_submission_csv(rows: DataFrame, path: str) -> str:
    """Write (id, rank, country) rows as id,country CSV, each id's rows together, best first.

    A table that was written and read again may be split between the rows of an
    id, so they are brought together first.
    """
    (rows.repartition("id").sortWithinPartitions("id", "rank").select("id", "country")
         .write.mode("overwrite").option("header", True).csv(path))
    return path


def read_session_exports(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """Every record of exported CSV files of the session log, with what is wrong with it.

    ``problem`` is 'fields' for a record with too few or too many fields, 'number' for one with a number or time that
    cannot be read, and null for sound ones. Damaged records have nulls in all columns of the log; their raw text
    is set aside in the table ``quarantine``. An empty field is a missing value; all other text stays as it is.
    """
    schema = StructType([*SESSIONS_SCHEMA, StructField(RAW, StringType())])
    records = spark.read.options(header=True, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord=RAW,
                                 **EXPORT_FORMAT).schema(schema).csv(path)
    texts = ", ".join(f"{c} string" for c in (*SESSIONS_SCHEMA.names, "unfit"))
    fields = F.from_csv(RAW, texts, {"columnNameOfCorruptRecord": "unfit", **EXPORT_FORMAT})
    problem = F.when(F.col(RAW).isNotNull(), F.when(fields["unfit"].isNotNull(), "fields").otherwise("number"))
    path = new_table_path(spark, "session_exports")
    records.withColumn("problem", problem).write.parquet(path)
    loaded = spark.read.parquet(path)
    loaded.where(F.col("problem").isNotNull()).select(RAW, "problem").write.parquet(
        quarantine or new_table_path(spark, "session_exports_quarantine"))
    sound = [F.when(F.col("problem").isNull() & (F.col(f.name).cast("string") != ""), F.col(f.name)).alias(f.name)
             for f in SESSIONS_SCHEMA]
    return loaded.select(*sound, "problem")
