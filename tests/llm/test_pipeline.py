"""The whole pipeline over a test folder: clean documents stay, marked ones go."""

import corpus_pipeline
from conftest import sf_dir
from reelhouse.llm.decontaminate import benchmark_leaks
from reelhouse.llm.labelled import read_table


def test_stages_keep_clean_documents(spark):
    path = sf_dir("sf0.1")
    documents, labels = read_table(spark, path, "documents"), read_table(spark, path, "labels")
    result = corpus_pipeline.run(spark, path)
    kept = {r.doc_id for r in result.select("doc_id").collect()}
    leaks = {r.doc_id for r in benchmark_leaks(spark, path).collect()}
    assert not kept & leaks
    toxic = {r.doc_id for r in labels.filter("toxic = 1").collect()}
    assert len(kept & toxic) < 0.3 * len(toxic)
    assert len(kept) > 0.75 * documents.count()
    assert result.filter("n_tokens != size(ids)").count() == 0
