"""Toxicity scores that see through disguised spelling."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.units import hash_sample, slices
from wayfarer.session import materialize

# Letters that a sign often stands for.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "¡": "i"}
LETTERS = " abcdefghijklmnopqrstuvwxyz"
# Log-probabilities of the channel: a letter stays, becomes a sign, is repeated, or gets a mark or a blank after it.
STAYS, SIGN, REPEATED, MARK, BLANK = np.log([0.88, 0.04, 0.03, 0.03, 0.02])
# Words worth decoding: signs or digits between letters, or a letter three times in a row.
DISGUISED = re.compile(r"[^\W\d_].*[\d\W_].*[^\W\d_]|[\d@$!|+(€¡].*[^\W\d_]{2}|[^\W\d_]{2}.*[\d@$|+(€]|([^\W\d_])\1\1", re.S)
# Short pieces in a row, among which may be a word written with blanks inside.
PIECES = re.compile(r"(?<!\S)\S{1,4}(?:\s+\S{1,4}(?!\S))+")
# A piece looks broken off if fewer words than this share end after its last two letters.
BROKEN = 0.02
EDGES = ".,;:!?\"'()|*#%&$ "
GRAMS = (4, 5, 6)
NONE: frozenset[str] = frozenset()


def letter_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often each three letters follow each other in all texts; other characters count as blanks."""
    codes = np.zeros(256, np.int64)
    for i, c in enumerate(LETTERS[1:], 1):
        codes[ord(c)] = codes[ord(c.upper())] = i

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 ** 3, np.int64)
        for batch in slices(batches, "text"):
            x = codes[np.frombuffer(b"  ".join(t or b"" for t in batch.column("text").to_pylist()), np.uint8)]
            total += np.bincount(x[:-2] * 729 + x[1:-1] * 27 + x[2:], minlength=27 ** 3) if len(x) > 2 else 0
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["gram", "n"])

    rows = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "gram long, n long")
    found = np.zeros(27 ** 3)
    for r in rows.groupBy("gram").agg(F.sum("n").alias("n")).collect():
        found[r.gram] = r.n
    return found.reshape(27, 27, 27)


class Decoder:
    """Finds the likeliest plain text behind a disguised one, by Viterbi search over its letters.

    A blank either parts two words or was put inside one, whichever suits the letters around it. Between
    two single characters it is taken for one put inside, unless the letters speak against that.
    """

    def __init__(self, counts: np.ndarray):
        self.logp = np.log((counts + 0.1) / (counts + 0.1).sum(axis=2, keepdims=True))

    def is_broken(self, piece: str) -> bool:
        """Whether words hardly ever end as this piece does."""
        a, b = (LETTERS.find(c) for c in f"  {piece}"[-2:])
        return a >= 0 and b > 0 and self.logp[a, b, 0] < np.log(BROKEN)

    def __call__(self, text: str) -> str:
        # Best score and path for each state, the last two letters. 0 is the blank in front. A path
        # is its last letters and the path before them, so long texts take no longer per letter.
        states: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        before = ""
        for at, c in enumerate(text):
            moves: dict[tuple[int, int], tuple[float, tuple]] = {}

            def move(state: tuple[int, int], score: float, path: tuple) -> None:
                if state not in moves or moves[state][0] < score:
                    moves[state] = score, path

            plain = LETTERS.find(c) if c != " " else -1
            spelled = at > 0 and text[max(0, at - 2):at - 1] in ("", " ") and text[at + 2:at + 3] in ("", " ")
            parts, inside = (BLANK, STAYS) if spelled else (STAYS, BLANK)
            for (a, b), (score, path) in states.items():
                if plain > 0:
                    move((b, plain), score + STAYS + self.logp[a, b, plain], (path, c))
                for letter in LEET.get(c, ""):
                    i = LETTERS.index(letter)
                    move((b, i), score + SIGN + self.logp[a, b, i], (path, letter))
                if c == before:
                    move((a, b), score + REPEATED, path)
                if c == " ":
                    move((b, 0), score + parts + self.logp[a, b, 0], (path, c))
                    move((a, b), score + inside, path)
                elif not c.isalpha():
                    move((a, b), score + MARK - (6 if c in LEET else 1), path)
                elif plain < 0:  # a letter outside the model keeps its place
                    move((b, 0), score + STAYS - 3, (path, c))
            states, before = moves, c
        path = max(((score + self.logp[a, b, 0], path) for (a, b), (score, path) in states.items()), key=lambda x: x[0])[1]
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))


class Words(dict):
    """For each word the features it has, once restored."""

    def __init__(self, decoder: Decoder, features: frozenset[str] | None, limit: int = 300_000):
        self.decoder, self.features, self.limit = decoder, features, limit
        self.broken: dict[str, bool] = {}

    def __missing__(self, word: str) -> frozenset[str]:
        if len(self) > self.limit:
            self.clear()
        plain = word.strip(EDGES)
        if DISGUISED.search(plain):
            plain = self.decoder(plain)
        grams = {plain[i:i + k] for k in GRAMS for i in range(len(plain) - k + 1)}
        grams.add(f"={plain}")  # the word as a whole
        found = grams if self.features is None else grams & self.features
        self[word] = found = frozenset(found) if found else NONE
        return found

    def of(self, text: str) -> list[frozenset[str]]:
        """Features of each distinct word of a text, for words that have any."""
        text = text.lower()
        words = set(text.split())
        broken = {w for w in words if len(w) < 5 and self.is_broken(w)}
        for run in PIECES.findall(text) if broken else ():
            pieces = run.split()
            if not broken.isdisjoint(pieces[:-1]):
                words.update(self.decoder(" ".join(pieces)).split())
        return [x for x in map(self.__getitem__, words) if x]

    def is_broken(self, piece: str) -> bool:
        if piece not in self.broken:
            if len(self.broken) > self.limit:
                self.broken.clear()
            self.broken[piece] = self.decoder.is_broken(piece.strip(EDGES))
        return self.broken[piece]


def _signature(text: str, seed: int) -> int:
    """Smallest hash of three words in a row; near copies mostly share it."""
    words = text.lower().split()
    return min((xxhash.xxh3_64_intdigest(" ".join(words[i:i + 3]), seed) for i in range(max(1, len(words) - 2))),
               default=0) >> 1


class ToxicityModel:
    """What scoring needs: letter statistics, telling words and letter groups, and a score for each number of hits."""

    def __init__(self, counts: np.ndarray, features: frozenset[str], scores: list[float]):
        self.counts, self.features, self.scores = counts, features, scores
        self._words: Words | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_words": None}

    def hits(self, text: str) -> int:
        """Distinct words of the restored text that tell, as a whole or by a letter group."""
        if self._words is None:
            self._words = Words(Decoder(self.counts), self.features)
        return len(self._words.of(text))

    def score(self, text: Column) -> Column:
        """Probability of the label for a text column; null is empty."""
        model = self

        @F.pandas_udf("double")
        def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in parts:
                yield texts.map(lambda t: model.scores[min(model.hits(t or ""), len(model.scores) - 1)]).astype(float)

        return score(text)


def train(docs: DataFrame, labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
          id_col: str = "doc_id", most: int = 8_000) -> ToxicityModel:
    """Learn from about ``most`` labelled rows, picked by a hash of their id.

    Letter statistics come from all ``docs``. Labelled texts are restored, and letter groups that
    occur in toxic texts far beyond chance, and mostly there, become features. Near copies count
    once, so that the other words of a copied toxic text do not look telling. A text without any
    telling word scores below one half, however many labelled texts are toxic; without toxic rows
    every text gets the same low score.
    """
    counts = letter_counts(docs, text_col)
    sign = F.pandas_udf(lambda t, seed=1: t.map(lambda x: _signature(x, seed)), "long")
    other = F.pandas_udf(lambda t, seed=2: t.map(lambda x: _signature(x, seed)), "long")
    rows = hash_sample(labelled.where(F.col(label_col).isNotNull()), id_col, most).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), (F.col(label_col) == 1).cast("int").alias("toxic"))
    sample = materialize(rows.withColumn("s1", sign("text")).withColumn("s2", other("text")))
    sample = materialize(sample.dropDuplicates(["s1"]).dropDuplicates(["s2"]).drop("s1", "s2"))

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, seen, toxic = Words(Decoder(counts), None, 50_000), Counter(), Counter()

        def flush() -> pd.DataFrame:
            return pd.DataFrame({"gram": [*seen], "t": [toxic[g] for g in seen], "n": [*seen.values()]})

        for frame in batches:
            for text, label in zip(frame["text"], frame["toxic"]):
                found = set().union(*words.of(text))
                seen.update(found)
                toxic.update(found if label else ())
                if len(seen) > 300_000:
                    yield flush()
                    seen, toxic = Counter(), Counter()
        yield flush()

    size, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (toxic + 0.5) / (size + 1)
    if not toxic:
        return ToxicityModel(counts, frozenset(), [min(share, 0.49)])
    p = F.col("t") / F.col("n")
    surprise = F.col("n") * (p * F.log(p / share) + F.when(p < 1, (1 - p) * F.log((1 - p) / (1 - share))).otherwise(0))
    telling = sample.mapInPandas(grams, "gram string, t long, n long").groupBy("gram").agg(
        F.sum("t").alias("t"), F.sum("n").alias("n")).where((p > 0.8) & (surprise > 14))
    features = frozenset(r.gram for r in telling.select("gram").collect())

    model = ToxicityModel(counts, features, [])
    hits = F.pandas_udf(lambda t: t.map(lambda x: min(model.hits(x), 4)), "int")
    seen = {r.hits: r for r in sample.select(hits("text").alias("hits"), "toxic").groupBy("hits").agg(
        F.sum("toxic").alias("t"), F.count("*").alias("n")).collect()}
    scores = [(seen[k].t + share) / (seen[k].n + 1) if k in seen else 0.0 for k in range(5)]
    scores[0] = min(scores[0], 0.49)
    return ToxicityModel(counts, features, np.maximum.accumulate(scores).tolist())


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a row is kept from training: one in ``parts``, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == 0


def toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> ToxicityModel:
    """Train on the labelled documents that are not held out."""
    labels = labels.select(F.col("doc_id").alias("_labelled"), F.col("toxic").alias("_toxic"))
    known = docs.join(labels, docs[id_col] == F.col("_labelled")).where(~held_out(docs[id_col], 5))
    return train(docs, known.select(docs[id_col].alias("doc_id"), docs["text"], F.col("_toxic").alias("toxic")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half, with all their columns."""
    return docs.where(toxicity_model(docs, labels).score(docs["text"]) < 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = docs.select("doc_id", toxicity_model(docs, labels).score(F.col("text")).alias("score"))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id"), 5), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
