"""The corpus pipeline on stored tables, with odd rows added."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf0001):
    first = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame([(10**6, None, "en", "made up", 0), (10**6 + 1, "", None, None, None), (10**6 + 2, "one more text", "en", None, 13),
                                 (10**6 + 2, "one more text", "en", None, 13)], first.schema)
    docs, kept = first.unionByName(odd), []
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, sf0001).persist()
        kept.append(after.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.columns == first.columns
            assert after.exceptAll(docs).count() == 0
        docs = after
    assert docs.filter("doc_id >= 1000000").count() == 1
    assert docs.filter("not lossless").count() == 0 and kept == sorted(kept, reverse=True)
    assert kept[-1] > 0.5 * first.count() and kept[3] == kept[4]


def test_documents_without_language_labels(spark, sf0001):
    docs = spark.createDataFrame([(k, text, None) for k, text in enumerate(["A clean text", "noch ein Text", None, "", "12 + 3"] * 3)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_without_language(spark, docs, sf0001)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 5, 6, 10, 11]
