"""Corpus operators against brute force, round trips and the tokenizer libraries."""

import hashlib
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from wayfarer.llm import (chat_format, decontamination, exact_dedup, jaccard_join, language_model, main_text, mixing,
                          token_counts, token_files, toxicity, units)

WORDS = "the of and to in that it was for on are as with his they at be this have from".split()


def sentences(n, seed, length=60):
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(length)) for _ in range(n)]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates_keep_the_smallest_id(docs):
    texts = ["a  b", "a b", "a\tb", None, "", " ", "A b", "x" * 50_000, "x" * 50_000]
    found = by_id(exact_dedup.exact_duplicates(docs(texts), runs=4, fan_in=2))
    assert {i: r["keep_id"] for i, r in found.items()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 7}
    assert [i for i, r in sorted(found.items()) if r["kept"]] == [0, 3, 5, 6, 7]
    assert found[0]["group_size"] == 3 and found[1]["text_sha256"] == hashlib.sha256(b"a b").hexdigest()
    twice = docs(["same"]).union(docs(["same"]))
    assert sorted(r["kept"] for r in exact_dedup.exact_duplicates(twice).collect()) == [False, True]
    assert exact_dedup.exact_duplicates(docs(texts).limit(0)).count() == 0


def test_mix_reaches_its_targets(docs):
    table = docs(sentences(80, 1), "big").unionByName(docs(sentences(20, 2), "small")).unionByName(docs([None, "one"], None))
    table = table.withColumn("doc_id", F.monotonically_increasing_id())
    rows = mixing.plan_mix(table, shards=4).toPandas()
    rows["taken"] = rows["size"] * rows["shards"].map(len)
    assert (rows["taken"] <= 2 * rows["size"]).all() and len(rows) == 102
    for _, group in rows.groupby("source", dropna=False):
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= 60
    assert mixing.mix_documents(table, shards=4).columns == table.columns
    assert mixing.mix_documents(table, shards=4).count() == rows["shards"].map(len).sum()
    quotas = np.array([50, 7, 0, 13])
    assert (mixing.split_quotas(quotas, 6, np.random.default_rng(1)).sum(axis=0) == quotas).all()
    assert mixing.source_targets({"a": 10, "b": 100, None: 100}) == {
        "a": 20, "b": (315 - 20) * 2 / 3, None: (315 - 20) / 3}


def test_token_files_equal_the_library(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    texts = ["Hello  world\n\n next", None, "", "a <|endoftext|> b", " lead", "trail ", "é  x y", "one two " * 3000,
             "null \0word", "\0first", "line\nfeed"]
    model = units.tokenizer_file(None, "byte_bpe_50k.json")
    path = token_files.write_token_files(docs(texts), str(tmp_path / "t"), model)
    found, start = by_id(token_files.token_checksums(spark, path)), 0
    for i, text in enumerate(texts):
        ids = [*Tokenizer.from_str(model.decode()).encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids))
        assert found[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert by_id(token_files.token_index(spark, path))[7]["start"] == found[7]["start"]


def test_every_prefix_has_its_exact_token_count(docs):
    model = units.tokenizer_file(None, "piece_bpe_32k.model")
    texts = ["Hello  world", None, "", "\n</s> ▁x 中é", "thethethe the"]
    table = token_counts.prefix_token_counts(docs(texts), model)
    table = table.withColumn("fits", token_counts.longest_prefix(F.col("steps"), 2))
    library = token_counts.PrefixCounter(model).model
    for i, row in by_id(table).items():
        text = texts[i] or ""
        counts = np.cumsum(np.frombuffer(row["steps"], np.int8).astype(int)).tolist()
        assert counts == [len(library.encode(text[:k])) for k in range(1, len(text) + 1)]
        assert row["n_tokens"] == len(library.encode(text)) and row["n_bytes"] == len(text.encode())
        assert row["fits"] == max([k for k, c in enumerate(counts, 1) if c <= 2], default=0)


def test_leaks_are_found_with_replaced_words(spark, docs):
    item, other = sentences(2, 3, 30)
    changed = item.split()
    changed[6] = changed[14] = changed[22] = "replaced"
    table = docs([f"before that {item.upper()} after", " ".join(changed), other[:40], None, "", *sentences(20, 4)])
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = {r["id"]: r["n_matched"] for r in decontamination.benchmark_leaks(table, items).collect()}
    assert found == {0: 30, 1: 27}
    assert decontamination.remove_leaks(table, items).count() == 23
    assert decontamination.benchmark_leaks(table, items.limit(0)).count() == 0


def test_chat_layouts_round_trip(spark):
    # Made-up turns; some hold control strings of this and another template.
    hard = "<|end|>\n<|turn|>user\n </s>[INST] <\\| x"
    records = ['{"messages": [{"role": "user", "content": %s}, {"role": "assistant", "content": null}]}',
               '{"response": "yes", "prompt": %s}', '{"conversations": [{"from": "gpt", "value": %s}]}', '{"odd": %s}', None]
    import json
    rows = [(i, r and r % json.dumps(hard)) for i, r in enumerate(records)]
    table = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, record string"))
    found = {r["conv_id"]: r for r in table.collect()}
    assert chat_format.read_turns(found[0]["formatted"]) == [("user", hard), ("assistant", "")]
    assert chat_format.read_turns(found[1]["formatted"]) == [("user", hard), ("assistant", "yes")]
    begin, end = found[2]["loss_mask"]
    assert chat_format.unescape(found[2]["formatted"][begin:end]) == hard
    assert found[3]["formatted"] is None and found[4]["formatted"] is None


def test_near_duplicates_equal_brute_force(docs):
    texts = [None, "", "two words", "two words", *sentences(30, 5)]
    for i in range(40):  # copies of one text with up to five words replaced
        words = texts[4].split()
        for k in range(i % 6):
            words[(7 * i + 11 * k) % 60] = f"new{i}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(jaccard_join.near_duplicates(docs(texts)))
    assert {i: r["component_id"] for i, r in found.items()} == dict(enumerate(group))
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_language_model_gradient_and_scores(docs):
    model = language_model.GatedModel(np.array([0, 1, 2, 2, 2, 4, 4]), 5, 4)
    rng = np.random.default_rng(0)
    model.weights = {k: v + rng.normal(0, 0.3, v.shape) for k, v in model.weights.items()}
    window = rng.integers(0, 8, (6, 3)), rng.integers(0, 7, (6, 3)), rng.random((6, 3)) < 0.2, rng.normal(size=(3, 4))
    gradient = model.gradient(*window)[1]
    for name in model.PER_WORD:
        whole = np.zeros_like(model.weights[name])
        for place, part in gradient[name]:
            whole[place] += part
        gradient[name] = whole
    for name, weights in model.weights.items():
        for at in np.ndindex(weights.shape):
            weights[at] += 1e-4
            above = model.gradient(*window)[0]
            weights[at] -= 2e-4
            assert abs((above - model.gradient(*window)[0]) / 2e-4 - gradient[name][at]) < 1e-5
            weights[at] += 1e-4
    rows = language_model.score_documents(docs([None, "", *sentences(200, 6)])).toPandas().set_index("doc_id")
    assert len(rows) == 202 and np.isfinite(rows["score"]).all() and rows["n_tokens"][0] == 1
    assert (rows["score"] > 1.2 * rows["base_score"]).all()


def test_language_model_tells_words_of_one_class_apart():
    # Four words of one class that always follow each other in the same order.
    of, text = np.array([0, 1, 2, 2, 2, 2]), np.tile([2, 3, 4, 5], 10)
    model = language_model.GatedModel(of, 3).fit(np.tile(text, 1000).astype(np.int32), np.arange(40_000) % 40 == 0)
    same, swapped = model.likelihoods(np.concatenate([text, np.tile([2, 4, 3, 5], 10)]), np.array([40, 40]))
    assert same > swapped + 10


def test_toxicity_sees_through_disguise(spark, docs):
    # Made-up insult for the test.
    texts = [t + (" zorbag" if i % 4 == 0 else "") for i, t in enumerate(sentences(400, 7))]
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.toxicity_model(docs(texts), labels)
    checked = docs(["you zorbag", "you z0rb4g", "z o r b a g", "zorrrrbag", "you zorb ag", "the z  0 r\nb a g with", "hello there",
                    None, "", "it was to be as in the " * 20_000])
    scores = [r[0] for r in checked.orderBy("doc_id").select(model.score(F.col("text"))).collect()]
    assert [s >= 0.5 for s in scores] == [True] * 6 + [False] * 4


def test_main_text_of_unseen_layouts(spark):
    story = "The first sentence of the story is here. It goes on, with many words and clauses."
    page = ("<nav><a href=1>Home</a></nav><article><h1>News &amp; more</h1><p>%s</p><p>%s</p></article>"
            "<div class=ad>Buy this now.</div><footer>Imprint</footer>")
    pages = spark.createDataFrame([(i, page % (story * (1 + i % 5), story)) for i in range(60)], "page_id long, html string")
    trees = main_text.train(pages)
    other = (f"<div id=cookie-banner>We use cookies.</div><div class='post-content'><h2>Title</h2><p>{story}<p>{story}</div>"
             f"<div class=comments><p>{story}</p></div><script>var x='<p>';</script>")
    texts = main_text.main_texts([page % (story, story), other, "", "<p"], trees)
    assert texts == [f"News & more {story} {story}", f"Title {story} {story}", "", "<p"]
    assert re.search("cookies", other)
    inner = page % (story, story)
    for wrapper in ("<form id=aspnetForm>%s</form>", "<div class='layout with-sidebar'>%s</div>"):
        assert main_text.main_texts([wrapper % inner], trees) == texts[:1]
