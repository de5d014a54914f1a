"""Token ids in Parquet files that can be read by document and by column."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.units import Codes, slices, tokenizer_file
from wayfarer.session import new_table_path

# White space that the tokenizer may join with the white space around it.
ANY_WHITE = re.compile("[\\s᠎​⁠﻿]")

# How a byte-level vocabulary writes a blank and a line feed.
BLANKS = "\u0120\u010a"
# Stands for a word whose text has to be encoded as a whole.
WHOLE = np.array([-1], np.int32)


def split_units(text: str) -> list[str]:
    """The words of a text; a line feed stays in front of its word and blanks are left out.

    No token spans the end of a word and the white space after it, so words can be encoded one
    by one. The first word of a text is marked by the blank that it does not have there.
    """
    units = text.replace("\n", " \n").split(" ")
    units[0] = " " + units[0]
    return units


# How the files are laid out. Ids use the dictionary encoding while a column chunk's dictionary
# fits, else delta encoding; small pages with an index let a reader skip to a few documents.
LAYOUT = {
    "compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20), "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10), "parquet.page.row.count.limit": "2000",
}


def encoder(model: bytes) -> Callable[[list[str]], list[np.ndarray]]:
    """A function that encodes whole texts; each distinct unit is encoded once and remembered."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(model.decode())

    def ids(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    # Tokens that begin with white space, by id.
    opens = np.zeros(tokenizer.get_vocab_size(), bool)
    opens[[i for token, i in tokenizer.get_vocab().items() if token[0] in BLANKS]] = True

    def learn(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Where white space meets white space a word cannot be encoded alone: -1 marks those.
        odd = {i for i, u in enumerate(units) if u in ("", " ", "\n")}
        # Other white space is rare, so all units are searched for it at once.
        joined = "\0".join(units)
        if ANY_WHITE.search(joined.replace(" ", "").replace("\n", "")):
            odd.update(i for i, u in enumerate(units)
                       if ANY_WHITE.search(u[1:]) or ANY_WHITE.match(u) and u[0] not in " \n")
        plain = units if not odd else [u for i, u in enumerate(units) if i not in odd]
        plain = ["\n" + u[1:] if u[0] == " " else u if u[0] == "\n" else " " + u for u in plain]
        # Many words are encoded in one call and told apart by the white space in front of each.
        groups = [plain[i:i + 256] for i in range(0, len(plain), 256)]
        values, sizes = [], []
        for group, x in zip(groups, ids(["".join(g) for g in groups])):
            x = np.array(x, np.int32)
            at = np.flatnonzero(opens[x])
            fits = len(at) == len(group)
            values.append(x if fits else np.repeat(WHOLE, len(group)))
            sizes.append(np.diff(at, append=len(x)) if fits else np.ones(len(group), np.int64))
        values, sizes = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (values, sizes))
        if odd:
            places = np.array(sorted(odd))
            before = np.concatenate([[0], np.cumsum(sizes)])[places - np.arange(len(places))]
            values = np.insert(values, before, WHOLE[0])
            sizes = np.insert(sizes, places - np.arange(len(places)), 1)
        # The line feed before the first word of a text was only put there for this.
        first = np.array([i for i, u in enumerate(units) if u[:1] == " " and i not in odd], int)
        starts = (np.cumsum(sizes) - sizes)[first]
        first, starts = first[values[starts] != WHOLE[0]], starts[values[starts] != WHOLE[0]]
        sizes[first] -= 1
        return np.delete(values, starts).astype(np.int32), sizes

    codes = Codes(learn)

    def encode(texts: list[str]) -> list[np.ndarray]:
        units = [split_units(t) for t in texts]
        flat, sizes = codes.gather(codes([u for x in units for u in x]))
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, units)])]
        found = [flat[a:b] for a, b in zip(ends, ends[1:])]
        return [np.asarray(ids([t])[0], np.int32) if (x < 0).any() else x for t, x in zip(texts, found)]

    return encode


_encoders: dict[int, Callable] = {}


def write_token_files(docs: DataFrame, path: str, model: bytes, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> str:
    """Encode every whole text and write the ids in ascending order of ``id_col``.

    Each row holds doc_id, part (its range of ids, in order), offset (tokens before it in that
    part), n_tokens and ids, where ``end_id`` closes each document. A null text is empty, a null
    id comes first, rows that repeat an id all stay, and an empty table gives a readable table
    without rows. Strings of special tokens inside a text are handled as the tokenizer does by
    default.
    """
    key = zlib.crc32(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_to_ids = _encoders.get(key) or _encoders.setdefault(key, encoder(model))
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            found = texts_to_ids(batch.column("text").to_pylist())
            n = np.fromiter(map(len, found), np.int64, len(found)) + 1
            ends = np.cumsum(n)
            ids = np.full(ends[-1], end_id, np.int32)
            for x, end in zip(found, ends):
                ids[end - 1 - len(x):end - 1] = x
            edges = pa.array(np.concatenate([[0], ends]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(n), part, np.int32)), pa.array(before + ends - n),
                 pa.array(n.astype(np.int32)), pa.ListArray.from_arrays(edges, pa.array(ids))],
                ["doc_id", "part", "offset", "n_tokens", "ids"])
            before += int(ends[-1])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        encode, f"doc_id {kind}, part int, offset long, n_tokens int, ids array<int>"
    ).write.options(**LAYOUT).parquet(path)
    return path


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document starts among all tokens; reads no ids."""
    rows = spark.read.parquet(path).select("doc_id", "part", "offset", "n_tokens")
    return rows.join(_part_starts(rows), "part").select(
        "doc_id", (F.col("part_start") + F.col("offset")).alias("start"), "n_tokens")


def _part_starts(rows: DataFrame) -> DataFrame:
    """One row per written part: the number of tokens in the parts before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Start, length and CRC-32 of each document's ids, all from the written files.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("offset"),
                 pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "part", "offset", "n_tokens", "ids_crc32"])

    table = spark.read.parquet(path)
    kind = table.schema["doc_id"].dataType.simpleString()
    rows = table.select("doc_id", "part", "offset", "ids").mapInArrow(
        checksums, f"doc_id {kind}, part int, offset long, n_tokens long, ids_crc32 long")
    return rows.join(_part_starts(table), "part").select(
        "doc_id", (F.col("part_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                        output: str | None = None) -> DataFrame:
    """Write the tokens of ``documents`` and return what the files hold for each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = write_token_files(docs, output or new_table_path(spark, "token_files"),
                             tokenizer_file(tokenizer, "byte_bpe_50k.json"))
    return token_checksums(spark, path)
