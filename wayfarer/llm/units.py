"""Word patterns and tokenizer files shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space is the six ASCII characters; everything else belongs to a word.
WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Text handled at once inside a task. It bounds a task's memory, not its input.
SLICE_BYTES = 4_000_000


def tokenizer_file(path: str | None, name: str) -> bytes:
    """The bytes of a tokenizer file: ``path``, or ``name`` in the folder TOKENIZER_DIR.

    Tasks get the bytes with their function, so executors need no such file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def slices(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about SLICE_BYTES of the column ``text`` at most.

    A longer single text is a slice of its own. Empty batches are dropped.
    """
    import pyarrow.compute as pc
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)] if len(sizes) else [0]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def hash_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, or all if there are no more, picked by a hash of ``key``."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit(11)), F.lit(1_000_000)) < round(share * 1_000_000))


class Fresh(dict):
    """Numbers each key at its first lookup and notes it in ``new``."""

    def __init__(self):
        self.new: list = []

    def __missing__(self, key):
        self[key] = number = len(self)
        self.new.append(key)
        return number


class Codes:
    """Numbers distinct strings as they come and keeps a flat array of values for each.

    ``learn`` turns a list of new strings into all their values in a row and how many each has. The
    table is emptied when it outgrows ``limit`` strings. That bounds a task's memory and never changes a
    result; it costs little time, because most strings of a large table are rare ones that don't come again.
    """

    def __init__(self, learn: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 500_000):
        self.learn, self.limit = learn, limit
        self.clear()

    def clear(self) -> None:
        self.code = Fresh()
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.values = np.zeros(0, np.int32)

    def __call__(self, units: list) -> np.ndarray:
        """The code of each unit; codes hold until the next call."""
        if len(self.code) > self.limit:
            self.clear()
        codes = np.fromiter(map(self.code.__getitem__, units), np.int64, len(units))
        if self.code.new:
            values, sizes = self.learn(self.code.new)
            self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.values = np.concatenate([self.values, values])
            self.code.new = []
        return codes

    def gather(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of all codes in a row, and how many each code gave."""
        sizes = self.sizes[codes]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[codes] - ends + sizes, sizes)
        return self.values[at], sizes
