"""Finding benchmark passages in training documents with spaced seeds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wayfarer.llm.units import slices

# Word positions that each seed compares. The positions between them may differ.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 6, 7), (0, 1, 4, 5, 7), (0, 3, 5, 6, 7))
SPAN = 8
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                    0x85EBCA77C2B2AE63], np.uint64)
# Benchmark text that one pass over the documents searches for; more text takes more passes.
PASS_BYTES = 8_000_000


class Vocabulary(dict):
    """Numbers of the benchmark's words; any other word is 0."""

    def __missing__(self, word: bytes) -> int:
        return 0


def words_of(text: bytes) -> list[bytes]:
    """Words between white space, A-Z lower-cased and without ASCII punctuation."""
    return text.lower().translate(None, PUNCTUATION).split()


def seeds(ids: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """A hash of the selected words at each position."""
    n = max(0, len(ids) - SPAN + 1)
    return sum((ids[at:at + n] * factor for at, factor in zip(mask, FACTORS)), np.zeros(n, np.uint64))


class SeedTable:
    """The seeds of all benchmark items, and the check of what surrounds a hit."""

    def __init__(self, texts: list[bytes], min_matched: int):
        self.min_matched = min_matched
        words = [words_of(t) for t in texts]
        self.vocabulary = Vocabulary((w, i) for i, w in enumerate(dict.fromkeys(w for x in words for w in x), 1))
        self.items = [np.array([self.vocabulary[w] for w in x], np.uint64) for x in words]
        self.tables = []
        for mask in MASKS:
            found = [seeds(x, mask) for x in self.items]
            hashes = np.concatenate([*found, np.zeros(0, np.uint64)])
            item = np.repeat(np.arange(len(found)), [len(x) for x in found])
            at = np.concatenate([*map(np.arange, map(len, found)), np.zeros(0, np.int64)])
            order = np.argsort(hashes, kind="stable")
            # Most positions of a document fail at this bitmap, before any search.
            bits = np.zeros(1 << 22, bool)
            bits[(hashes >> np.uint64(42)).astype(np.int64)] = True
            self.tables.append((mask, bits, hashes[order], item[order], at[order]))

    def overlaps(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """Item, first word in the text, number of words and equal words of each overlap."""
        ids = np.fromiter(map(self.vocabulary.__getitem__, words_of(text)), np.uint64)
        lines = set()
        for mask, bits, hashes, item, at in self.tables:
            found = seeds(ids, mask)
            hits = np.flatnonzero(bits[(found >> np.uint64(42)).astype(np.int64)])
            first, last = (np.searchsorted(hashes, found[hits], side) for side in ("left", "right"))
            for hit, a, b in zip(hits[last > first], first[last > first], last[last > first]):
                lines.update(zip(item[a:b].tolist(), (hit - at[a:b]).tolist()))
        best: dict[int, tuple[int, int, int]] = {}
        for item, shift in lines:
            passage = self.items[item]
            start, end = max(0, shift), min(len(ids), shift + len(passage))
            equal = ids[start:end] == passage[start - shift:end - shift]
            # The stretch with the most equal words, each different one costing two.
            score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -2))])
            gains = score - np.minimum.accumulate(score)
            stop = int(gains.argmax())
            begin = int(score[:stop + 1].argmin())
            matched = int(equal[begin:stop].sum())
            if matched >= min(self.min_matched, -(-3 * len(passage) // 4)) and matched > best.get(item, (0, 0, 0))[2]:
                best[item] = start + begin, stop - begin, matched
        return [(item, *found) for item, found in best.items()]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", min_matched: int = 10) -> DataFrame:
    """Passages of ``benchmark`` items inside documents, also with some words replaced.

    Seeds are hashes of five words out of eight, so they survive replaced words in between. A
    document's seeds are looked up among those of the benchmark, and around each hit both texts
    are compared word by word. A passage counts if at least ``min_matched`` words are equal, or three
    quarters of a shorter item, and over two thirds of any part of it. The benchmark is sent to tasks in passes of PASS_BYTES of
    text, each over all documents, so it may be of any size.

    Returns one row per document and item with its longest passage: id, text_hash, item id,
    first_word, n_words, n_matched. Null and short texts (under eight words) match nothing;
    repeated rows and items each give their own rows; null ids stay null.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text")).where(
        "text is not null")
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_BYTES)
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (benchmark, item_col)))
    schema = f"id {kind}, text_hash long, item {item_kind}, first_word long, n_words long, n_matched long"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                        F.xxhash64(text_col).alias("text_hash")).where("text is not null")
    found = spark.createDataFrame([], schema)
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        names = pa.array([r.item for r in part], to_arrow_type(benchmark.schema[item_col].dataType))
        shared = spark.sparkContext.broadcast([bytes(r.text) for r in part])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = SeedTable(shared.value, min_matched)
            for batch in slices(batches, "text"):
                rows = [(i, *x) for i, t in enumerate(batch.column("text")) for x in table.overlaps(t.as_py())]
                at, item, *spans = (pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 5))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(at), batch.column("text_hash").take(at), names.take(item), *spans],
                    ["id", "text_hash", "item", "first_word", "n_words", "n_matched"])

        found = found.unionByName(texts.mapInArrow(search, schema))
    return found


def remove_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without benchmark passages, with all their columns."""
    leaks = benchmark_leaks(docs, benchmark, id_col, text_col).select(
        F.col("id").alias("_leak_id"), F.col("text_hash").alias("_leak_hash")).distinct()
    return docs.join(leaks, docs[id_col].eqNullSafe(F.col("_leak_id")) &
                     (F.xxhash64(docs[text_col]) == F.col("_leak_hash")), "left_anti")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage in ``documents``."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_leaks(docs, items).select(
        F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "first_word", "n_words", "n_matched")
