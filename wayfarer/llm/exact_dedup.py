"""Exact deduplication by a tree of merges over sorted runs of text digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.units import WHITE
from wayfarer.session import new_table_path

KEY = ["digest", "check", "n_bytes"]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     runs: int = 64, fan_in: int = 8) -> DataFrame:
    """For every row, which row of equal text stays.

    Texts are equal when they agree after each stretch of white space became one space; a
    null text counts as empty. Rows are dealt to ``runs`` runs by their id. Each run is sorted
    by digest and holds one entry per distinct text: its smallest id and its number of rows.
    Then ``fan_in`` neighbouring runs at a time are merged, round after round, until one run is
    left. So a text that fills a third of the corpus reaches any task as at most ``fan_in``
    entries. An entry is merged only if SHA-256, a second 64-bit hash and the length agree.

    Returns ``id_col``, keep_id, group_size, kept and text_sha256. Exactly one row of a group is
    kept, also when rows repeat an id; a null id stays only if its group has no other. An empty
    table gives an empty result, and further columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE, " ")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("text").alias("check"),
        F.octet_length("text").alias("n_bytes"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(runs)).cast("int").alias("run"))
    path = new_table_path(spark, "text_digests")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)

    # Nulls sort first, so the flag in front lets a null id lose against any other.
    first = F.struct(F.col("id").isNull().alias("missing"), "id", "row")
    sorted_runs = rows.groupBy("run", *KEY).agg(F.min(first).alias("first"), F.count("*").alias("size"))
    merged, left = sorted_runs, runs
    while left > 1:
        merged = merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")).groupBy(
            "run", *KEY).agg(F.min("first").alias("first"), F.sum("size").alias("size"))
        left = -(-left // fan_in)

    # The way back: from the last run to the first runs, then to the rows of each run.
    known = sorted_runs.select("run", *KEY).join(merged.drop("run"), KEY)
    return rows.join(known, ["run", *KEY]).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"),
        F.col("size").alias("group_size"), (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the equal texts in ``documents`` stays."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
