"""Exact token counts of every prefix of a text."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.units import Fresh, slices, tokenizer_file

# A unit is a word with the spaces before it. No piece holds a space after another character,
# so the pieces of a text are those of its units.
UNIT = re.compile(" *[^ ]+| +")
SPACE = "▁"


def words(text: str) -> list[str]:
    """The units of a text with one more space in front, as the library reads it."""
    text = text.replace(SPACE, " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return UNIT.findall(" " + text)
    return (" " + text.replace(" ", "\0 ")).split("\0") if "\0" not in text else UNIT.findall(" " + text)


class PrefixCounter:
    """Counts the pieces of every prefix by dynamic programming over its last piece.

    The pieces of a prefix are its last piece and the pieces of what stands before it. A piece
    can follow another exactly if the library splits their joined text into these two, so one
    candidate fits, and its count is that of the shorter prefix and one.
    """

    def __init__(self, model: bytes, limit: int = 1_000_000):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(self.model.get_piece_size())
                 if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i))]
        self.pieces = {self.model.id_to_piece(i).replace(SPACE, " ") for i in plain}
        if any(" " in p.lstrip(" ") for p in self.pieces):
            raise ValueError("the pieces of this model span several words")
        # In front of the text this character parts it from the space that the library adds.
        letters = set("".join(self.pieces))
        self.wall = next(c for c in "\n\r\t\x01" if c not in letters)
        self.skip = len(self.model.encode(self.wall))
        self.longest = max(map(len, self.pieces))
        self.follows: dict[tuple[str, str], bool] = {}
        self.recent: tuple[str, list[str], list[int]] = ("", [""], [0])
        self.number, self.steps = Fresh(), []
        self.limit = limit

    def _fits(self, last: str, piece: str) -> bool:
        known = self.follows.get((last, piece))
        if known is None:
            found = self.model.encode(self.wall + last + piece, out_type=str)[self.skip:]
            known = [x.replace(SPACE, " ") for x in found] == ([last, piece] if last else [piece])
            if len(self.follows) > self.limit:
                self.follows.clear()
            self.follows[last, piece] = known
        return known

    def unit_steps(self, unit: str) -> bytes:
        """By how many pieces each further character changes the count, as signed bytes.

        What the unit shares with the one before it is taken over from there.
        """
        before, lasts, counts = self.recent
        shared = 0
        for a, b in zip(before, unit):
            if a != b:
                break
            shared += 1
        del lasts[shared + 1:], counts[shared + 1:]
        pieces, longest, follows = self.pieces, self.longest, self.follows
        for end in range(shared + 1, len(unit) + 1):
            for start in range(max(0, end - longest), end):
                piece = unit[start:end]
                if piece in pieces:
                    fits = follows.get((lasts[start], piece))
                    if fits or fits is None and self._fits(lasts[start], piece):
                        lasts.append(piece)
                        counts.append(counts[start] + 1)
                        break
            else:  # not in the vocabulary: one piece for each of its bytes
                lasts.append("")
                counts.append(counts[end - 1] + len(unit[end - 1].encode()))
        self.recent = unit, lasts, counts
        return bytes([(b - a) & 255 for a, b in zip(counts, counts[1:])])

    def text_steps(self, texts: list[str]) -> list[bytes]:
        """As unit_steps, for whole texts as the library encodes them: with a space in front."""
        if len(self.number) > self.limit:
            self.number, self.steps = Fresh(), []
        codes = [list(map(self.number.__getitem__, words(t))) for t in texts]
        if new := self.number.new:
            found = {u: self.unit_steps(u) for u in sorted(new)}
            self.steps += map(found.__getitem__, new)
            self.number.new = []
        found = (b"".join(map(self.steps.__getitem__, x)) for x in codes)
        return [bytes([(s[0] + s[1]) & 255]) + s[2:] if t else b"" for t, s in zip(texts, found)]


_counters: dict[int, PrefixCounter] = {}


def prefix_token_counts(docs: DataFrame, model: bytes, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Every whole text's number of bytes and tokens, and ``steps`` for all its prefixes.

    ``steps`` has a signed byte for each character: how many tokens the text up to and with it
    has more than the text before it. Its running sum is the exact token count of each prefix,
    so `tokens_of_prefix` and `longest_prefix` answer questions about truncation and budgets
    without encoding again. Nothing is added at the begin or end, and special strings inside a
    text are plain text. A null text is empty and has no tokens; null and repeated ids stay as
    they are, each row giving one; an empty table gives no rows.
    """
    key = zlib.crc32(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(key) or _counters.setdefault(key, PrefixCounter(model))
        for batch in slices(batches, "text"):
            steps = counter.text_steps(batch.column("text").to_pylist())
            totals = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), batch.column("n_bytes"), pa.array(totals, pa.int64()),
                 pa.array(steps, pa.binary())], [id_col, "n_bytes", "n_tokens", "steps"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")
                       ).mapInArrow(count, f"{id_col} {kind}, n_bytes long, n_tokens long, steps binary")


def tokens_of_prefix(steps: Column, n_chars: int) -> Column:
    """Token count of the first ``n_chars`` characters, from the stored steps."""
    @F.pandas_udf("long")
    def count(values: pd.Series) -> pd.Series:
        return values.map(lambda s: int(np.frombuffer(s[:n_chars], np.int8).sum(dtype=np.int64)))
    return count(steps)


def longest_prefix(steps: Column, budget: int) -> Column:
    """Characters in the longest prefix of at most ``budget`` tokens, from the stored steps."""
    @F.pandas_udf("long")
    def cut(values: pd.Series) -> pd.Series:
        def one(s: bytes) -> int:
            fits = np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= budget)
            return int(fits[-1]) + 1 if len(fits) else 0
        return values.map(one)
    return cut(steps)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = prefix_token_counts(docs, tokenizer_file(tokenizer, "piece_bpe_32k.model"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
