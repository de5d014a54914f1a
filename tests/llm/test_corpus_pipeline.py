"""The whole pipeline on a small table."""

import os

import corpus_pipeline


def test_pipeline_gives_every_kept_document_a_place(spark, data_root):
    result = corpus_pipeline.run(spark, os.path.join(data_root, "odd")).toPandas().sort_values("start")
    assert len(result) > 500
    assert (result["start"].to_numpy()[1:] == (result["start"] + result["n_tokens"]).to_numpy()[:-1]).all()
