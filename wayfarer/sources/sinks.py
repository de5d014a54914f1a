"""Table writers. Every written table lands under a caller-given path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.session import new_table_path


def write_table(df: DataFrame, path: str, sort_within: list[str] | None = None,
                partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet; ``sort_within`` clusters each file by a key for fast lookups."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, name: str, path: str | None = None,
                   sort_within: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` as a table (cutting its lineage) and return a scan of it."""
    path = path or new_table_path(spark, name)
    write_table(df, path, sort_within=sort_within)
    return spark.read.schema(df.schema).parquet(path)
