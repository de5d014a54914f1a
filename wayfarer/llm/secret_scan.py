"""Secrets in texts: known forms, and any other token that looks drawn at random."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.session import new_table_path

# Known forms: pattern, the group whose length counts, and its least length. Where the pattern can state the length, it
# does; an assigned value has to be matched first, because a shorter one still ends the search for the next.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
KINDS = [*FORMS, RANDOM]

# Encodings of random bytes, the narrowest first: pattern, alphabet, and for ordinary writing the chance that a
# character fits the alphabet's letters and the chance that two characters are equal.
ENCODINGS = {
    "hex": (r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.35, 0.26),
    "base32": (r"^[A-Z2-7]+$", string.ascii_uppercase + "234567", 1.0, 0.065),
    "base36": (r"^[0-9a-z]+$", string.digits + string.ascii_lowercase, 1.0, 0.065),
    "base64": (r".", string.ascii_letters + string.digits + "+/", 1.0, 0.055),
}
FOUND = "array<struct<text: string, before: int>>"


def _matches(text: Column, kind: int, pattern: str) -> Column:
    """All matches from left to right, each with the number of characters since the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    before = F.transform(F.split(text, pattern, -1), F.char_length)
    pairs = F.filter(F.arrays_zip(found, before).cast(FOUND), lambda m: m["text"].isNotNull())
    pairs = F.transform(pairs, lambda m: F.struct(F.lit(kind).alias("kind"), m["text"].alias("text"),
                                                  m["before"].alias("before")))
    return F.when(text.rlike(pattern), pairs).otherwise(F.array().cast(
        "array<struct<kind: int, text: string, before: int>>"))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_random: int = 20) -> DataFrame:
    """One row per document with all that may be a secret in it, written as a table."""
    text = F.col(text_col)
    patterns = [p for p, _, _ in FORMS.values()] + [rf"[A-Za-z0-9+/_-]{{{min_random},}}"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.concat(*[_matches(text, i, p) for i, p in enumerate(patterns)]).alias("found"))
    path = new_table_path(docs.sparkSession, "secret_candidates")
    rows.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _normal_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``."""
    x = F.abs(z) / F.lit(2 ** 0.5)
    t = 1 / (1 + 0.3275911 * x)
    terms = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)
    tail = reduce(lambda total, a: (total + a) * t, reversed(terms), F.lit(0.0)) * F.exp(-x * x) / 2
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _per_encoding(value) -> Column:
    names = list(ENCODINGS)
    return reduce(lambda so_far, e: so_far.when(F.col("encoding") == e, F.lit(value(*ENCODINGS[e]))), names[1:],
                  F.when(F.col("encoding") == names[0], F.lit(value(*ENCODINGS[names[0]]))))


def test_randomness(tokens: DataFrame, limit: float = 3.6) -> DataFrame:
    """Adds ``encoding``, ``looks_random`` and ``p_writing`` to tokens by their column ``text``.

    Three tests ask whether the symbols of the token's encoding were drawn at random: how evenly
    all of them occur (chi-squared), how often the token crosses from the lower to the upper half
    of the alphabet (runs), and whether a symbol tells the next one (serial correlation). The token looks
    random if none differs from chance by more than ``limit`` standard deviations.
    ``p_writing`` is the chance that ordinary writing of this length has symbols as even as these.
    """
    encoding = reduce(lambda so_far, e: so_far.when(F.col("text").rlike(ENCODINGS[e][0]), e), ENCODINGS,
                      F.when(~F.col("text").rlike("[A-Za-z]"), None))
    coded = tokens.withColumn("encoding", encoding).withColumn(
        "symbols", F.when(F.col("encoding") == "hex", F.lower("text")).otherwise(F.translate("text", "-_", "+/")))
    coded = coded.withColumns({"n": F.char_length("symbols").cast("double"),
                               "alphabet": _per_encoding(lambda p, letters, fit, same: letters),
                               "size": _per_encoding(lambda p, letters, fit, same: float(len(letters))),
                               "letters": F.split("symbols", "")})

    n, size = F.col("n"), F.col("size")
    squares = F.aggregate(F.array_distinct("letters"), F.lit(0.0), lambda total, c: total + F.pow(
        n - F.char_length(F.replace(F.col("symbols"), c, F.lit(""))), F.lit(2.0)))
    values = F.transform("letters", lambda c: F.instr(F.col("alphabet"), c).cast("double"))
    coded = coded.withColumns({"chi": size * squares / n - n, "values": values})

    def step(so_far: Column, value: Column) -> Column:
        upper = (value > F.col("size") / 2).cast("double")
        return F.struct(value.alias("last"), upper.alias("was_upper"), (so_far["upper"] + upper).alias("upper"),
                        (so_far["runs"] + F.abs(upper - so_far["was_upper"])).alias("runs"),
                        (so_far["total"] + value).alias("total"), (so_far["squares"] + value * value).alias("squares"),
                        (so_far["products"] + value * so_far["last"]).alias("products"))

    # Each value is paired with the one before it, and the first with the last.
    last = F.element_at("values", -1)
    first_upper = (F.element_at("values", 1) > size / 2).cast("double")
    zero = F.lit(0.0)
    start = F.struct(last.alias("last"), first_upper.alias("was_upper"), zero.alias("upper"), F.lit(1.0).alias("runs"),
                     zero.alias("total"), zero.alias("squares"), zero.alias("products"))
    coded = coded.withColumn("s", F.aggregate("values", start, step))
    upper, free = F.col("s.upper"), size - 1
    both = 2 * upper * (n - upper)
    chi = (F.pow(F.col("chi") / free, F.lit(1 / 3)) - 1 + 2 / (9 * free)) / F.sqrt(2 / (9 * free))
    runs = F.try_divide(F.col("s.runs") - both / n - 1, F.sqrt(both * (both - n) / (n * n * (n - 1))))
    spread = n * F.col("s.squares") - F.col("s.total") * F.col("s.total")
    serial = F.try_divide(n * F.col("s.products") - F.col("s.total") * F.col("s.total"), spread)
    serial = (serial + 1 / (n - 1)) / (n / ((n - 1) * F.sqrt(n - 2)))
    even = reduce(lambda a, b: a & b, [F.coalesce(F.abs(z) <= limit, F.lit(False)) for z in (chi, runs, serial)])

    excess = n * _per_encoding(lambda p, letters, fit, same: len(letters) * same - 1)
    above = (free + excess - F.col("chi")) / F.sqrt(2 * free + 4 * excess)
    fits = F.pow(_per_encoding(lambda p, letters, fit, same: fit), n)
    return coded.withColumns({"looks_random": F.col("encoding").isNotNull() & even,
                              "p_writing": fits * _normal_tail(above)}).select(
        *tokens.columns, "encoding", "looks_random", "p_writing")


def discoveries(tokens: DataFrame, false_share: float = 0.01) -> DataFrame:
    """The tokens that look random and are too even for ordinary writing.

    Long tokens are judged among long ones and short ones among short ones: in each class of lengths, which double
    from one to the next, the level is the widest at which at most ``false_share`` of the tokens found
    are expected to be writing (Benjamini and Hochberg). Levels are tenths of powers of ten, so only their counts are sorted.
    """
    level = F.when(F.col("looks_random"), F.least(F.floor(-10 * F.log10("p_writing")), F.lit(300))).otherwise(0)
    graded = tokens.withColumns({"length_class": F.floor(F.log2(F.char_length("text"))),
                                 "level": F.coalesce(level, F.lit(300))})
    counts = graded.groupBy("length_class", "level").count()
    everyone = Window.partitionBy("length_class")
    found = F.sum("count").over(everyone.orderBy(F.desc("level")))
    kept = F.pow(F.lit(10.0), -F.col("level") / 10) <= false_share * found / F.sum("count").over(everyone)
    bars = counts.select("length_class", "level", kept.alias("kept")).where("kept and level > 0").groupBy(
        "length_class").agg(F.min("level").alias("bar"))
    # There are at most 31 classes of lengths.
    return graded.join(F.broadcast(bars), "length_class").where(F.col("level") >= F.col("bar")).select(*tokens.columns)


def spans(scanned: DataFrame, false_share: float = 0.01) -> DataFrame:
    """The secrets in scanned documents: row, id, kind, start, end and text, places in characters, end exclusive.

    Known forms always count; a random token counts only where it meets none of them.
    """
    hits = scanned.select("row", "id", F.posexplode("found").alias("nth", "hit")).select("row", "id", "nth", "hit.*")
    end = F.sum(F.col("before") + F.char_length("text")).over(Window.partitionBy("row", "kind").orderBy("nth"))
    hits = hits.withColumn("end", end).withColumn("start", F.col("end") - F.char_length("text")).drop("before", "nth")
    long_enough = reduce(lambda a, b: a | b, [
        (F.col("kind") == i) & (F.char_length(F.regexp_extract("text", pattern, group)) >= least)
        for i, (pattern, group, least) in enumerate(FORMS.values())])
    tokens = test_randomness(hits.where(F.col("kind") == KINDS.index(RANDOM)))
    both = hits.where(long_enough).unionByName(discoveries(tokens, false_share).select(*hits.columns))
    known = F.col("kind") < KINDS.index(RANDOM)
    in_order = Window.partitionBy("row").orderBy("start", "kind")
    before = F.max(F.when(known, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(known, F.col("start"))).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return both.withColumn("free", known | free).where("free").drop("free")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.01
                 ) -> DataFrame:
    """Every secret in the whole texts: ``id_col``, kind, start, end and text.

    Kinds are assigned passwords and tokens, access keys, long hex numbers, and other tokens of 20 or
    more characters that pass the randomness tests. Null and empty texts hold none. Rows that repeat an id are
    scanned each for itself; further columns are ignored.
    """
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    return spans(scan(docs, id_col, text_col), false_share).select(
        F.col("id").alias(id_col), kind.alias("kind"), "start", "end", "text")


def secret_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how many secrets of each kind it has, where, and a digest of the known forms' places."""
    scanned = scan(docs, id_col, text_col)
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    place = F.struct("start", "kind", F.concat_ws(":", kind, "start", "end").alias("place"))
    found = spans(scanned).groupBy("row").agg(F.array_sort(F.collect_list(place)).alias("found"))
    every = scanned.select("row", "id").join(found, "row", "left")

    def of(kinds: list[str]) -> Column:
        numbers = [KINDS.index(k) for k in kinds]
        return F.filter(F.coalesce("found", F.array()), lambda s: s["kind"].isin(numbers))

    return every.select(F.col("id").alias(id_col), *[F.size(of([k])).cast("long").alias(f"n_{k}") for k in FORMS],
                        F.sha2(F.array_join(of(list(FORMS))["place"], ","), 256).alias("base_sha256"),
                        F.array_join(of(KINDS)["place"], ",").alias("spans"),
                        F.size(of([RANDOM])).cast("long").alias("n_random"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document."""
    return secret_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
