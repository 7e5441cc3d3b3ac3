"""The whole way from documents to shards keeps clean texts once each."""

import corpus_pipeline
from pagepulse.llm.decontamination import find_passages
from tests.conftest import folder
from tests.llm.rows import table


def test_shards_hold_clean_texts_without_copies(spark):
    docs, items = table(spark, "documents"), table(spark, "benchmark")
    shards = corpus_pipeline.run(spark, folder("sf0.001"))
    kept = docs.join(shards.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) > docs.count() / 2 and len(set(texts)) == len(texts)
    assert all(any(c.isalpha() for c in t) for t in texts)
    assert find_passages(kept, items).count() == 0 < find_passages(docs, items).count()
    assert set(range(8)) == {r["shard"] for r in shards.select("shard").distinct().collect()}
