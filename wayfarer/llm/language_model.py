"""Document likelihoods under a small gated recurrent language model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.toxicity import held_out
from wayfarer.llm.units import Fresh, slices
from wayfarer.session import new_table_path

END = b""  # the end of a text; no word is empty
TRAITS = 4  # numbers that describe the letters of a text, to tell languages apart
GROUPS, BINS = 8, 32
COMMON = 100_000  # words that every task knows; all others are looked up with a join
RARE = 0  # the class of all other words
COPY_TOKENS = 2_000_000  # what a copy of the model should at least learn from
PIECE = 250_000  # weights in one row when copies are averaged


def word_table(texts: DataFrame) -> DataFrame:
    """How often each word occurs, and the mean traits of the texts around it."""
    letters = np.random.default_rng(5).normal(size=(256, TRAITS)).astype(np.float32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, total = Fresh(), np.zeros((1 + TRAITS, 0))

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(codes.new, pa.binary()), pa.array(total[0].astype(np.int64)),
                                               *[pa.array(t.astype(np.float32)) for t in total[1:]]],
                                              ["word", "n", *[f"t{k}" for k in range(TRAITS)]])

        for batch in slices(batches, "text"):
            found, traits, sizes = [], [], []
            for text in batch.column("text").to_pylist():
                text = (text or b"").lower()
                words = text.split()
                share = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(1, len(text))
                found += words
                found.append(END)
                sizes.append(len(words) + 1)
                traits.append(share @ letters)
            ids = np.fromiter(map(codes.__getitem__, found), np.int64, len(found))
            total = np.pad(total, ((0, 0), (0, len(codes) - total.shape[1])))
            total[0] += np.bincount(ids, minlength=len(codes))
            for k, trait in enumerate(np.array(traits).T, 1):
                total[k] += np.bincount(ids, np.repeat(trait, sizes), len(codes))
            if len(codes) > 1_000_000:
                yield flush()
                codes, total = Fresh(), np.zeros((1 + TRAITS, 0))
        yield flush()

    columns = [f"t{k}" for k in range(TRAITS)]
    rows = texts.mapInArrow(count, "word binary, n long, " + ", ".join(f"{c} float" for c in columns))
    return rows.groupBy("word").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in columns])


class Vocabulary(dict):
    """Numbers of the common words; any other word is 0."""

    def __missing__(self, word: bytes) -> int:
        return 0


class Classes:
    """Common words in classes of like frequency and surroundings, for the factored output.

    Words are numbered class by class, so that the words of a class lie side by side.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray, traits: np.ndarray, tokens: int, distinct: int):
        # Words come in order of frequency. Roots of counts keep the classes of frequent words small.
        order = np.cumsum(np.sqrt(counts)) / max(1, np.sqrt(counts).sum())
        bins = np.minimum((order * BINS).astype(int), BINS - 1)
        group = self._groups(traits, counts)
        # 0 is for rare words, 1 for the end, then one class for each bin and group.
        classes = np.array([1 if w == END else 2 + b * GROUPS + g for w, b, g in zip(words, bins, group)], int)
        by_class = np.argsort(classes, kind="stable")
        self.words, classes, counts = [words[i] for i in by_class], classes[by_class], counts[by_class]
        self.size = 2 + BINS * GROUPS
        mass = np.bincount(classes, counts, self.size)
        rare, rare_words = tokens - counts.sum(), distinct - len(words)
        self.rare_total = rare + 0.1 * (rare_words + 1)
        self.base_total = tokens + 0.1 * (distinct + 1)
        # By number of a word, where 0 stands for any rare one.
        self.of = np.concatenate([[RARE], classes]).astype(np.int16)
        self.share = np.concatenate([[0.0], np.log(counts / np.maximum(mass[classes], 1))])
        self.base = np.concatenate([[0.0], np.log10((counts + 0.1) / self.base_total)])
        mass[RARE] = self.rare_total
        self.bias = np.log((mass + 0.5) / (mass + 0.5).sum())

    @staticmethod
    def _groups(traits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Like surroundings, by k-means from spread starting points."""
        if not len(traits):
            return np.zeros(0, int)
        x = (traits - traits.mean(0)) / (traits.std(0) + 1e-9)
        centres = x[:1]
        for _ in range(GROUPS - 1):
            far = np.min([((x - c) ** 2).sum(1) for c in centres], axis=0) * np.sqrt(counts)
            centres = np.vstack([centres, x[far.argmax()]])
        for _ in range(15):
            group = np.argmin([((x - c) ** 2).sum(1) for c in centres], axis=0)
            centres = np.array([np.average(x[group == k], 0, counts[group == k]) if (group == k).any() else c
                                for k, c in enumerate(centres)])
        return group

    def numbers(self) -> Vocabulary:
        return Vocabulary((w, i) for i, w in enumerate(self.words, 1))


class GatedModel:
    """A gated recurrent unit that predicts the next word from all words before it.

    The output is factored: a softmax over the classes, times one over the words of the class,
    both on the state. ``of`` has the class of each word, in ascending order. ``bias`` and
    ``share`` are the log shares of the classes and of the words in their class to start from.
    """

    PER_WORD = ("reads", "words")  # weights with a row for each word, of which a window changes a part

    def __init__(self, of: np.ndarray, classes: int, hidden: int = 16, bias: np.ndarray | None = None,
                 share: np.ndarray | None = None):
        random = np.random.default_rng(3)
        scale = 1 / np.sqrt(hidden)
        self.hidden, self.classes, self.begin = hidden, classes, len(of)
        self.edges = np.searchsorted(of, np.arange(classes + 1))
        # The last word and class of the inputs stand for the begin of a text.
        self.of = np.append(of, classes).astype(np.int16)
        self.weights = {
            "inputs": random.normal(0, 0.3, (classes + 1, 3 * hidden)), "state": random.normal(0, scale, (hidden, 3 * hidden)),
            "output": random.normal(0, 0.1, (hidden, classes)), "bias": np.zeros(classes) if bias is None else bias,
            "project": random.normal(0, scale, (hidden, 3 * hidden)), "reads": np.zeros((len(of) + 1, hidden)),
            "words": np.column_stack([np.zeros((len(of), hidden)), np.zeros(len(of)) if share is None else share])}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def vector(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, vector: np.ndarray) -> GatedModel:
        at = 0
        for name, w in self.weights.items():
            self.weights[name] = vector[at:at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size
        return self

    def read(self, words: np.ndarray) -> np.ndarray:
        """What each word adds to the gates: a part of its class and one of its own."""
        return self.weights["inputs"][self.of[words]] + self.weights["reads"][words] @ self.weights["project"]

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading words that add ``x``, and what the gradient needs."""
        n = self.hidden
        s = h @ self.weights["state"]
        gates = 1 / (1 + np.exp(-(x[:, :2 * n] + s[:, :2 * n])))
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n:] + reset * s[:, 2 * n:])
        return new + update * (h - new), (h, gates, s[:, 2 * n:], new)

    def class_errors(self, states: np.ndarray, wanted: np.ndarray, learn: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of the class of each wanted word, and the gradient by the scores of all classes."""
        return self._softmax(states @ self.weights["output"] + self.weights["bias"], self.of[wanted], learn)

    @staticmethod
    def _softmax(scores: np.ndarray, wanted: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(wanted))
        scores -= scores.max(axis=1, keepdims=True)
        logp = scores[rows, wanted]
        np.exp(scores, out=scores)
        total = scores.sum(axis=1)
        if learn:
            scores /= total[:, None]
            scores[rows, wanted] -= 1
        return logp - np.log(total), scores

    def word_errors(self, states: np.ndarray, wanted: np.ndarray, learn: bool = True
                    ) -> tuple[np.ndarray, np.ndarray, list[tuple[slice, np.ndarray]]]:
        """Log probability of each wanted word in its class, and the gradients by states and word weights."""
        kinds = self.of[wanted]
        order, ends = np.argsort(kinds, kind="stable"), np.cumsum(np.bincount(kinds, minlength=self.classes))
        logp, down, parts = np.zeros(len(wanted), states.dtype), np.zeros_like(states), []
        states = np.column_stack([states, np.ones(len(states), states.dtype)])
        for kind in np.flatnonzero((np.diff(ends, prepend=0) > 0) & (np.diff(self.edges) > 1)):
            rows = order[ends[kind - 1] if kind else 0:ends[kind]]
            place = slice(self.edges[kind], self.edges[kind + 1])
            weights, h = self.weights["words"][place], states[rows]
            logp[rows], error = self._softmax(h @ weights.T, wanted[rows] - place.start, learn)
            if learn:
                down[rows] = error @ weights[:, :-1]
                parts.append((place, error.T @ h))
        return logp, down, parts

    def gradient(self, before: np.ndarray, target: np.ndarray, starts: np.ndarray, h: np.ndarray
                 ) -> tuple[float, dict, np.ndarray]:
        """Summed loss, its gradient and the last state for one window (steps by streams).

        The gradient of weights in PER_WORD is a list of places and their parts.
        """
        n, (steps, streams) = self.hidden, target.shape
        saved, states = [], np.empty((steps, streams, n), h.dtype)
        x = self.read(before.ravel()).reshape(steps, streams, 3 * n)
        for t in range(steps):
            h = h * ~starts[t][:, None]
            h, keep = self.step(x[t], h)
            saved.append(keep)
            states[t] = h
        flat, wanted = states.reshape(-1, n), target.ravel()
        logp, error = self.class_errors(flat, wanted)
        in_class, down, parts = self.word_errors(flat, wanted)
        loss = -float((logp + in_class).sum())
        found = {"output": flat.T @ error, "bias": error.sum(0), "state": np.zeros_like(self.weights["state"]),
                 "words": parts}
        down = (error @ self.weights["output"].T + down).reshape(steps, streams, n)
        inputs, back = np.empty((steps, streams, 3 * n), h.dtype), np.zeros((streams, n), h.dtype)
        for t in range(steps - 1, -1, -1):
            old, gates, inner, new = saved[t]
            back = back + down[t]
            update, reset = gates[:, :n], gates[:, n:]
            d_new = back * (1 - update) * (1 - new * new)
            part = inputs[t]
            part[:, :n] = back * (old - new) * update * (1 - update)
            part[:, n:2 * n] = d_new * inner * reset * (1 - reset)
            part[:, 2 * n:] = d_new
            into = part.copy()
            into[:, 2 * n:] *= reset
            found["state"] += old.T @ into
            back = (back * update + into @ self.weights["state"].T) * ~starts[t][:, None]
        # Sums by word, and from these by class, as words are numbered class by class.
        order = np.argsort(before.ravel(), kind="stable")
        words = before.ravel()[order]
        first = np.flatnonzero(np.diff(words, prepend=-1))
        words, sums = words[first], np.add.reduceat(inputs.reshape(-1, 3 * n)[order], first)
        first = np.flatnonzero(np.diff(self.of[words], prepend=-1))
        found["inputs"] = np.zeros_like(self.weights["inputs"])
        found["inputs"][self.of[words[first]]] = np.add.reduceat(sums, first)
        found["project"] = self.weights["reads"][words].T @ sums
        found["reads"] = [(words, sums @ self.weights["project"].T)]
        return loss, found, h

    def fit(self, tokens: np.ndarray, starts: np.ndarray, window: int = 16, rate: float = 0.01,
            word_rate: float = 0.1) -> GatedModel:
        """One pass over texts laid end to end, in parallel streams whose state goes on between windows."""
        streams = int(np.clip(len(tokens) // (window * 200), 8, 512))
        length = -(-len(tokens) // (streams * window)) * window
        before = np.where(starts, np.int32(self.begin), np.roll(tokens, 1))
        # The last stream is filled up from the begin.
        tokens, before, starts = (np.resize(x, streams * length).reshape(streams, length).T for x in (tokens, before, starts))
        mean = {k: np.zeros_like(v) for k, v in self.weights.items() if k not in self.PER_WORD}
        square = {k: np.zeros_like(v) for k, v in mean.items()}
        seen = {k: np.ones(len(self.weights[k]), np.float32) for k in self.PER_WORD}
        h, windows = np.zeros((streams, self.hidden), np.float32), length // window
        for i in range(windows):
            cut = slice(i * window, (i + 1) * window)
            _, found, h = self.gradient(before[cut], tokens[cut], starts[cut], h)
            slower = 1 - 0.9 * i / windows
            for k in mean:
                g = found[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= rate * slower * (mean[k] / (1 - 0.9 ** (i + 1))) / (
                    np.sqrt(square[k] / (1 - 0.99 ** (i + 1))) + 1e-7)
            # Words differ in how often they occur, so each has a step size of its own.
            for k in self.PER_WORD:
                for place, g in found[k]:
                    seen[k][place] += np.einsum("ij,ij->i", g, g) / g.shape[1]
                    g *= (word_rate * slower / np.sqrt(seen[k][place]))[:, None]
                    self.weights[k][place] -= g
        return self

    def likelihoods(self, tokens: np.ndarray, sizes: np.ndarray, window: int = 32) -> np.ndarray:
        """Log10 probability of each whole text's words; longer texts just take more windows."""
        order = np.argsort(-sizes, kind="stable")
        begin, left = (np.cumsum(sizes) - sizes)[order], sizes[order]
        total, h = np.zeros(len(sizes)), np.zeros((len(sizes), self.hidden), np.float32)
        before, x = np.full(len(sizes), self.begin), self.read(np.arange(self.begin + 1))
        for first in range(0, int(left[0]) if len(left) else 0, window):
            states, targets, owners = [], [], []
            for t in range(first, min(first + window, int(left[0]))):
                active = int(np.searchsorted(-left, -t, "left"))  # texts longer than t
                h, _ = self.step(x[before[:active]], h[:active])
                before = tokens[begin[:active] + t]
                states.append(h)
                targets.append(before)
                owners.append(np.arange(active))
            states, wanted, owner = map(np.concatenate, (states, targets, owners))
            logp = self.word_errors(states, wanted, learn=False)[0]
            for i in range(0, len(wanted), 2048):
                part = slice(i, i + 2048)
                logp[part] += self.class_errors(states[part], wanted[part], learn=False)[0]
            total += np.bincount(owner, logp, len(total))
        result = np.empty(len(sizes))
        result[order] = total / np.log(10)
        return result


def _numbered(batches: Iterator[pa.RecordBatch], numbers: Vocabulary) -> Iterator[tuple]:
    """For slices of texts: the batch, all words, their numbers and the words per text, ends included."""
    for batch in slices(batches, "text"):
        words, sizes = [], []
        for text in batch.column("text").to_pylist():
            found = (text or b"").lower().split()
            words += found
            words.append(END)
            sizes.append(len(found) + 1)
        yield batch, words, np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.array(sizes)


def _mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of each piece over all copies, weighted by their tokens."""
    total: dict[int, np.ndarray] = {}
    weight: dict[int, int] = {}
    for batch in batches:
        for piece, value, n in zip(*(column.to_pylist() for column in batch.columns)):
            total[piece] = total.get(piece, 0) + np.frombuffer(value, np.float32).astype(float) * n
            weight[piece] = weight.get(piece, 0) + n
    for piece, value in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int64()), pa.array(
            [(value / weight[piece]).astype(np.float32).tobytes()], pa.binary())], ["piece", "value"])


def train(texts: DataFrame, classes: Classes, tokens: int) -> GatedModel:
    """Fit the model on all texts, which hold ``tokens`` words, in two rounds over a part of them each.

    Every partition improves a copy of the model on its own texts; the mean of the copies,
    weighted by their tokens, starts the next round. Small partitions share a copy.
    """
    model = GatedModel(classes.of, classes.size, bias=classes.bias, share=classes.share)
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(classes)
    part = F.pmod(F.xxhash64("text"), F.lit(8))
    for rows in (texts.where(part == 0), texts.where(part > 0)):
        start = context.broadcast(model.vector())

        def improve(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            classes, found, starts = shared.value, [], []
            for _, _, ids, sizes in _numbered(batches, classes.numbers()):
                found.append(ids.astype(np.int32))
                starts.append(np.zeros(len(ids), bool))
                starts[-1][np.cumsum(sizes) - sizes] = True
            if found:
                tokens = np.concatenate(found)
                vector = GatedModel(classes.of, classes.size).load(start.value).fit(tokens, np.concatenate(starts)).vector()
                for i in range(0, len(vector), PIECE):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([i // PIECE], pa.int64()), pa.array([vector[i:i + PIECE].tobytes()], pa.binary()),
                         pa.array([len(tokens)], pa.int64())], ["piece", "value", "n"])

        copies = rows.coalesce(max(1, tokens // COPY_TOKENS)).mapInArrow(improve, "piece long, value binary, n long")
        mean = copies.repartition("piece").mapInArrow(_mean, "piece long, value binary").orderBy("piece").collect()
        if mean:
            model.load(np.frombuffer(b"".join(r.value for r in mean), np.float32))
    return model


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int = 10) -> DataFrame:
    """Log10 probability of every whole text under the model, and under plain word frequencies.

    Learns from the rows that `held_out` leaves, in full. A word's probability is that of its
    class times its own among the words of that class; the recurrent model predicts both from all
    words before it. All words beyond the COMMON most frequent are one class, in which each has its
    share of the class's occurrences; their counts come from a join, so no task holds the whole
    vocabulary. A null text is just its end, null ids are learned from,
    repeated ids each give a row, and without training rows all words are unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                        F.coalesce(held_out(F.col(id_col), parts), F.lit(False)).alias("held_out"))
    known = texts.where("not held_out").select("text")
    path = new_table_path(spark, "word_counts")
    word_table(known).write.parquet(path)
    counts = spark.read.parquet(path)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON).toPandas()
    n = common["n"].to_numpy(float)
    traits = common[[f"t{k}" for k in range(TRAITS)]].to_numpy(float) / np.maximum(n, 1)[:, None]
    classes = Classes([bytes(w) for w in common["word"]], n, traits, tokens, distinct)
    model = train(known, classes, tokens)
    shared = spark.sparkContext.broadcast((classes, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, model = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch, words, ids, sizes in _numbered(batches, classes.numbers()):
            owner = np.repeat(np.arange(len(sizes)), sizes)
            base = np.bincount(owner, classes.base[ids], len(sizes))
            rare = np.flatnonzero(ids == 0)
            edges = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=len(sizes)))])
            unknown = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array([words[i] for i in rare], pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(sizes))), batch.column("id"), batch.column("held_out"), pa.array(sizes),
                 pa.array(base), pa.array(model.likelihoods(ids, sizes)), unknown],
                ["row", "id", "held_out", "n_tokens", "base", "score", "rare"])
            row += len(sizes)

    kind = docs.schema[id_col].dataType.simpleString()
    path = new_table_path(spark, "text_scores")
    texts.mapInArrow(score, f"row long, id {kind}, held_out boolean, n_tokens long, base double, score double, "
                            "rare array<binary>").write.parquet(path)
    rows = spark.read.parquet(path)
    words = rows.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    c = F.coalesce("n", F.lit(0)) + 0.1
    rare = words.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(c / classes.base_total)).alias("rare_base"),
        F.sum(F.col("times") * F.log10(c / classes.rare_total)).alias("rare_score"),
        F.sum(F.when(F.col("n").isNull(), F.col("times")).otherwise(0)).alias("unknown"))
    zero = F.lit(0)
    return rows.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", zero)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rare_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", zero)).alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of every document."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
