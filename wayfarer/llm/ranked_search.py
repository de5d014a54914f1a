"""Ranked lexical search that reads impact-sorted lists and never looks a document up."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.llm.units import SLICE_BYTES, slices
from wayfarer.session import new_table_path

# Bytes as they stand in terms: ASCII letters in lower case, digits and all of non-ASCII; the rest parts terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))

# Query text that is searched for in one pass over the documents. It bounds the terms a task holds.
BLOCK_BYTES = 1_000_000


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, a few megabytes of it at a time."""
    text, start = text.translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def count_terms(docs: DataFrame, id_col: str, text_col: str, numbers: dict[bytes, int]) -> DataFrame:
    """Per row: its id, its number of terms, and which of ``numbers`` it holds how often."""
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("id", id_type),
                           T.StructField("n_terms", T.LongType()), T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("counts", T.ArrayType(T.LongType()))])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sizes, found = [], []
            for text in part.column("text"):
                held: Counter = Counter()
                for piece in terms(text.as_py() or b""):
                    held.update(map(numbers.get, piece))
                sizes.append(held.total())
                held.pop(None, None)
                found.append(held)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("id"), pa.array(sizes, pa.int64()),
                 pa.array([list(x) for x in found], pa.list_(pa.int32())),
                 pa.array([list(x.values()) for x in found], pa.list_(pa.int64()))],
                ["row", "id", "n_terms", "terms", "counts"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(count, schema)


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, first_read: int = 256
                  ) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums over ``lists``, and these sums; ties go to the lower number.

    A list holds document numbers and their gains, highest gain first. All lists are read from
    the top, in longer and longer blocks. What was read of a document is the lower end of its
    score; the next gain of every list in which it was not met yet may still be added to that. A document is
    given up once its upper end is below the k-th best lower end. Reading goes on until the
    two ends of all others meet, so scores and ties are exact.
    """
    low = np.zeros(n_docs, np.int64)
    met = np.zeros((len(lists), n_docs), bool)
    alive = np.arange(n_docs)
    start, end = 0, first_read
    while True:
        for seen, (docs, gains) in zip(met, lists):
            low[docs[start:end]] += gains[start:end]
            seen[docs[start:end]] = True
        ahead = np.array([gains[end] if end < len(gains) else 0 for _, gains in lists], np.int64)
        unread = np.flatnonzero(ahead)
        high = low[alive] + ahead[unread] @ ~met[np.ix_(unread, alive)]
        bar = np.partition(low[alive], -k)[-k] if len(alive) > k else 0
        alive, high = alive[high >= max(bar, 1)], high[high >= max(bar, 1)]
        if (low[alive] == high).all():
            best = alive[np.lexsort((alive, -low[alive]))[:k]]
            return best, low[best]
        start, end = end, 3 * end


def search_part(part: pa.Table, weights: np.ndarray, scale: tuple[int, int], queries: list[list[int]], k: int
                ) -> pa.Table:
    """The best ``k`` documents of one part of the collection for every query that has any."""
    part = part.sort_by([("id", "ascending"), ("row", "ascending")])
    docs, n_all = scale
    sizes, length = (part.column(c).to_numpy() for c in ("size", "n_terms"))
    doc = np.repeat(np.arange(len(part)), sizes)
    term, tf = (np.concatenate([x.flatten().to_numpy() for x in part.column(c).chunks]) for c in ("terms", "counts"))
    dampening = 100 - 50 + (50 * length * docs) // n_all
    gain = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * dampening[doc]))
    order = np.lexsort((-gain, term))
    order = order[gain[order] > 0]
    doc, term, gain = doc[order], term[order], gain[order]
    edges = np.searchsorted(term, np.arange(len(weights) + 1))
    found = []
    for number, query in enumerate(queries):
        lists = [(doc[edges[t]:edges[t + 1]], gain[edges[t]:edges[t + 1]]) for t in query if edges[t] < edges[t + 1]]
        if lists:
            best, scores = best_of_lists(lists, len(part), k)
            found.append((np.full(len(best), number), best, scores))
    query, best, scores = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(3))
    return pa.table({"query": pa.array(query, pa.int32()), "id": part.column("id").take(pa.array(best)),
                     "row": part.column("row").take(pa.array(best)), "score": pa.array(scores, pa.int64())})


def _search_block(docs: DataFrame, items: DataFrame, k: int, id_col: str, text_col: str, part_docs: int) -> DataFrame:
    spark = docs.sparkSession
    asked = items.collect()
    held = [{t for piece in terms((r["text"] or "").encode()) for t in piece} for r in asked]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*held)))}
    path = new_table_path(spark, "term_counts")
    count_terms(docs, id_col, text_col, numbers).write.parquet(path)
    counted = spark.read.parquet(path)
    rows, with_terms, n_all = counted.agg(F.count("*"), F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * holders.get(t, 0) + 1)))
                        for t in range(len(numbers))], np.int64)
    queries = [sorted(numbers[t] for t in x) for x in held]
    scale, id_type = (with_terms, n_all or 1), counted.schema["id"].dataType

    def search(part: pa.Table) -> pa.Table:
        return search_part(part, weights, scale, queries, k)

    parts = max(1, -(-rows // part_docs))
    found = counted.where(F.size("terms") > 0).select(
        F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"), "row", "id", "n_terms", "terms", "counts",
        F.size("terms").alias("size"))
    found = found.groupBy("part").applyInArrow(search, T.StructType([
        T.StructField("query", T.IntegerType()), T.StructField("id", id_type), T.StructField("row", T.LongType()),
        T.StructField("score", T.LongType())]))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("id"), "row")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(asked)], T.StructType([
        T.StructField("query", T.IntegerType()), T.StructField("item", items.schema["item"].dataType)]))
    return found.join(F.broadcast(names), "query").select("item", "rank", "id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", part_docs: int = 8192) -> DataFrame:
    """The ``k`` documents of highest score for the text of every item.

    Terms are stretches of letters, digits and non-ASCII characters, A-Z in lower case. Rare terms
    weigh more, repeats count less and less, and long documents are discounted; scores are
    whole numbers. Documents are dealt to parts of about ``part_docs``. Each part sorts its lists by gain and is
    searched by ``best_of_lists``, under weights that hold for the whole collection; then the
    best of all parts are ranked. So a word that stands in every document is spread
    over all parts. Items are taken in blocks of about BLOCK_BYTES, each with a pass over all documents.

    Returns ``item_col``, rank from 1, ``id_col`` and score, equal scores by ascending id, a null id first. Only
    scores above 0 appear, so null and empty texts match nothing. Rows that repeat an id are documents of
    their own; items equal in id and text are asked once. Empty tables give an empty result, and further columns are ignored.
    """
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
    blocks = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, [
        _search_block(docs, asked.where(block == i), k, id_col, text_col, part_docs) for i in range(blocks)])
    return found.withColumnsRenamed({"item": item_col, "id": id_col})


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return ranked_search(docs, items)


# Reference SQL (DuckDB) for ranked_documents.
RANKED_DOCUMENTS_SQL = """
WITH words AS (
  SELECT 'doc' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark),
t AS (SELECT kind, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\\x{80}-\\x{10FFFF}]+')) AS term
      FROM words),
c AS (SELECT id AS doc_id, term, count(*) AS tf FROM t WHERE kind = 'doc' GROUP BY ALL),
d AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM c GROUP BY doc_id),
s AS (SELECT count(*) AS docs, sum(n)::BIGINT AS n_all FROM d),
w AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM c, s GROUP BY term, docs),
q AS (SELECT DISTINCT id AS item_id, term FROM t WHERE kind = 'item'),
r AS (SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // n_all))))::BIGINT AS score
      FROM q JOIN c USING (term) JOIN d USING (doc_id) JOIN w USING (term), s GROUP BY item_id, doc_id),
k AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM r WHERE score > 0)
SELECT item_id, rank::INT AS rank, doc_id, score FROM k WHERE rank <= 50
"""
