"""The stages one by one, over given documents and odd rows."""

import corpus_pipeline
from inkmeans.llm.tables import stored
from rows import no_documents, odd_documents


def test_stages_hand_on_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf01))
        assert docs.columns == columns
        left.append(docs.count())
    assert left[0] > left[1] > left[2] > left[3] > 0
    times = docs.groupBy("doc_id").count()
    assert times.count() <= left[3] and times.filter("count > 3").isEmpty()
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert encoded.filter("round_trip and n_tokens > 0").count() == left[4]


def test_stages_take_odd_and_no_rows(spark, sf01):
    for docs in (odd_documents(spark), no_documents(spark)):
        n = docs.count()
        for _, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, sf01)
            assert result.count() <= 3 * n
