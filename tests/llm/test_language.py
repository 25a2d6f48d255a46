"""Language labels: the path against a plain Viterbi search, spans, and held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from clientele.llm.language import (GRAM_BITS, SCRIPTS, LanguageModel, best_path, fit_languages, identify_languages, is_held_out,
                                    label_texts, language_job)


def plain_path(scores, penalty):
    total, back = scores[0].astype(float), []
    for row in scores[1:]:
        steps = total[:, None] - penalty * (1 - np.eye(len(row)))
        back.append(steps.argmax(axis=0))
        total = steps.max(axis=0) + row
    path = [int(total.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def test_joint_search_equals_one_document_at_a_time():
    rng = np.random.default_rng(8)
    counts = np.array([5, 0, 17, 1, 9])
    scores = rng.normal(0, 3, (counts.sum(), 3)).astype(np.float32)
    got, at = best_path(scores, counts, 4.0), 0
    for n in counts:
        assert n == 0 or got[at:at + n].tolist() == plain_path(scores[at:at + n], 4.0)
        at += n


def test_spans_scripts_and_odd_rows(spark):
    english, greek = "the house and the garden are green today ", "το σπίτι και ο κήπος είναι πράσινα σήμερα "
    german = "das haus und der garten sind heute wirklich schön "
    rows = [(k, t * 5, lang) for k, (t, lang) in enumerate([(english, "en"), (greek, "el"), (german, "de")] * 3)] + [(90, None, "en"), (91, english, None)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [english * 3 + greek + german * 2, None, "", "12 !?", "ΣΠΊΤΙ", "語" * 3, german * 3000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, language string")
    got = [r.language for r in identify_languages(docs, model).orderBy("doc_id").collect()]
    assert [s.lang for s in got[0].spans] == ["en", "el", "de"] and got[0].lang == "en" and 0.4 < got[0].score < 0.6
    assert texts[0][got[0].spans[1].start:got[0].spans[1].end] == greek.strip()
    assert all((g.lang, g.score, g.spans) == ("und", 0.0, []) for g in got[1:4])
    assert got[4].lang == "el" and got[5].lang in ("de", "el", "en") and (got[6].lang, len(got[6].spans)) == ("de", 1)
    assert identify_languages(docs.limit(0), model).count() == 0


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").filter(is_held_out(F.col("doc_id"))).select("doc_id", "lang")
    right = language_job(spark, sf001).join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_more_languages_than_a_byte_counts():
    rng = np.random.default_rng(9)
    scores = rng.normal(0, 3, (40, 200)).astype(np.float32)
    scores[10:20, 150] += 50
    got = best_path(scores, np.array([40]), 4.0)
    assert got.tolist() == plain_path(scores, 4.0) and got[15] == 150


def test_marks_without_letters_have_no_language():
    model = LanguageModel(["en"], np.zeros((1 << GRAM_BITS, 1), np.float32), np.ones((len(SCRIPTS), 1), bool))
    assert [row[:2] for row in label_texts(model, ["\u0301\u0300 \u0301", "12 ?!", "", "e\u0301"])] == [("und", 0.0)] * 3 + [("en", 1.0)]
