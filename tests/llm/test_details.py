"""Details of the corpus operators: short benchmark items, shards, unused fields and blocks of pages."""

import json
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wayfarer.llm import chat_format, decontamination, jaccard_join, main_text, mixing


def test_short_benchmark_items_are_found(spark, docs):
    items = {8: "one two three four five six seven eight", 9: "nine men went to mow a meadow once more"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id int, text string")
    texts = [f"before it {items[8]} and after", f"{items[9]}", "one two three and four others went to a meadow once"]
    found = decontamination.benchmark_leaks(docs(texts), benchmark).collect()
    assert sorted((r["id"], r["item"], r["n_matched"]) for r in found) == [(0, 8, 8), (1, 9, 9)]


def test_mixed_rows_lie_in_their_shards(docs):
    table = docs([f"text {i} " * (i % 9 + 1) for i in range(300)])
    planned = Counter((r["id"], s) for r in mixing.plan_mix(table, shards=5).collect() for s in r["shards"])
    written = Counter(map(tuple, mixing.mix_documents(table, shards=5).select("doc_id", F.spark_partition_id()).collect()))
    assert written == planned


def test_fields_that_no_layout_uses_are_ignored(spark):
    # A conversation made up for this test.
    record = {"id": 7, "messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Hello"}]}
    rows = [(1, json.dumps(record)), (2, json.dumps({"id": 7}))]
    found = dict(chat_format.format_conversations(spark.createDataFrame(rows, "conv_id int, record string")).select(
        "conv_id", "formatted").collect())
    assert chat_format.read_turns(found[1]) == [("user", "Hi"), ("assistant", "Hello")] and found[2] is None


def test_blocks_are_parted_and_headings_stay():
    keep_all = main_text.BoostedTrees(rounds=0).fit(np.zeros((1, 1)), np.zeros(1))
    html = "<article><p>One.</p>Two <h2 id='related'>Th<b>re</b>e</h2><ins>Four</ins><br>five</article>"
    assert main_text.main_texts([html], keep_all) == ["One. Two Three Four five"]


def test_near_duplicates_with_repeated_ids(docs):
    text, other = (" ".join(f"{word}{i}" for i in range(60)) for word in ("first", "second"))
    table = docs([text, f"{text} more", other, None, " "]).unionByName(docs([text])).unionByName(
        docs(["", other + " end"])).unionByName(docs([None, None, text]).withColumn("doc_id", F.lit(None).cast("long")))
    # Id 0 comes twice with one text and once with an empty one; id 1 has near copies of two groups.
    kept = jaccard_join.without_near_duplicates(table)
    assert kept.columns == table.columns
    found = Counter((r["doc_id"], r["text"]) for r in kept.collect())
    assert found == Counter([(0, text), (0, ""), (1, other + " end"), (3, None), (4, " "), (None, None), (None, None), (None, text)])
    assert jaccard_join.without_near_duplicates(table.limit(0)).count() == 0
