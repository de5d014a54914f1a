"""From raw documents to token files: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.llm.decontamination import remove_leaks
from wayfarer.llm.jaccard_join import without_near_duplicates
from wayfarer.llm.mixing import mix_documents
from wayfarer.llm.token_files import token_checksums, write_token_files
from wayfarer.llm.toxicity import without_toxic
from wayfarer.llm.units import tokenizer_file
from wayfarer.session import new_table_path


def clean_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return remove_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the files and returns what they hold: start, length and checksum of each document."""
    path = write_token_files(docs, new_table_path(spark, "token_files"), tokenizer_file(None, "byte_bpe_50k.json"))
    return token_checksums(spark, path)


STAGES = [
    ("toxicity", clean_language),
    ("near duplicates", one_of_each_group),
    ("decontaminate", without_benchmark_passages),
    ("mix", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_table_path(spark, f"pipeline_{name.replace(' ', '_')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
