"""Ranked search against reference SQL and a plain sum over all documents."""

import os

import numpy as np
import pytest

from wayfarer.llm.ranked_search import RANKED_DOCUMENTS_SQL, best_of_lists, ranked_documents, ranked_search
from wayfarer.testing import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    expected = duckdb_result(RANKED_DOCUMENTS_SQL, data, ("documents", "benchmark"))
    assert_same_rows(ranked_documents(spark, data).toPandas(), expected)


@pytest.mark.parametrize("k", [1, 3, 60])
def test_reading_stops_only_when_scores_and_ties_are_settled(k):
    random = np.random.default_rng(5)
    for _ in range(60):
        gains = random.integers(0, 4, (random.integers(1, 7), 50)) * random.integers(1, 4)
        lists = []
        for row in gains:
            order = np.argsort(-row, kind="stable")
            order = order[row[order] > 0]
            lists.append((order, row[order]))
        best, scores = best_of_lists(lists, 50, k, first_read=2)
        total = gains.sum(axis=0)
        expected = [d for d in np.lexsort((np.arange(50), -total)) if total[d] > 0][:k]
        assert best.tolist() == expected and scores.tolist() == total[expected].tolist()


def test_odd_rows(spark, docs):
    items = spark.createDataFrame([(1, "Red, red FOX"), (1, "Red, red FOX"), (2, None), (3, "..."), (4, "absent")],
                                  "item_id int, text string")
    texts = [None, "", "red fox", "a red-fox", "RED", "green " * 50_000 + "fox", "red fox", "blue"]
    found = ranked_search(docs(texts), items, part_docs=2).collect()
    assert [r["doc_id"] for r in sorted(found, key=lambda r: r["rank"])] == [2, 3, 6, 4, 5]
    assert {r["item_id"] for r in found} == {1} and [r["rank"] for r in sorted(found)] == [1, 2, 3, 4, 5]
    assert ranked_search(docs([]), items).count() == 0
    assert ranked_search(docs(texts), items.limit(0)).count() == 0
    assert ranked_search(docs(["fox"]).unionByName(docs(["fox"])), items).count() == 2
