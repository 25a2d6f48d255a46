"""Toxicity scores on texts and marker words made up for the test."""

import random

import numpy as np

from clientele.llm.toxicity import fit_label_model, fit_toxicity, score_toxicity, signs_of


def test_signs_cover_whole_texts():
    assert signs_of("Abcdefg, ab! 12") == {"abcdefg", "ab", "~abcd", "~abcde", "~abcdef"}
    assert signs_of(None) == signs_of("") == set() and "last" in signs_of("word " * 50_000 + "LAST")


def ballots(rng, n=3000, voters=6):
    """Made-up votes: every voter marks most toxic documents and hardly any others, on its own."""
    toxic = (rng.random(n) < 0.2).astype(float)
    return (rng.random((n, voters)) < np.where(toxic[:, None] == 1, 0.6, 0.004)).astype(float), toxic


def test_repeated_voters_do_not_change_posteriors():
    votes, toxic = ballots(np.random.default_rng(3))
    weight = np.ones(len(votes))
    plain = fit_label_model(votes, weight, toxic).posteriors(votes)
    repeated = np.hstack([votes, votes[:, :3], votes[:, :1]])
    assert np.abs(fit_label_model(repeated, weight, toxic).posteriors(repeated) - plain).max() < 0.02
    assert ((plain >= 0.5) == toxic).mean() > 0.97


def test_insults_in_text_without_spaces(spark):
    rng = random.Random(6)
    plain, insult = [chr(0x3042 + k) for k in range(60)], "\u99ac\u9e7f"  # kana, and two characters that stand for an insult
    rows = []
    for k in range(600):
        text = [rng.choice(plain) for _ in range(rng.randint(20, 80))]
        if k % 5 == 0:
            text.insert(rng.randrange(len(text)), insult)
        rows.append((k, "".join(text), int(k % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.filter("doc_id < 400").select("doc_id", "toxic"))
    scored = score_toxicity(docs, model).collect()
    assert [r.doc_id for r in scored if (r.toxicity >= 0.5) != r.toxic] == []


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    markers = ["glorp", "snarfy", "snarfo", "snarfle"]  # stand for insults
    rows = []
    for k in range(900):
        words = [f"w{chr(97 + rng.randint(0, 25))}{chr(97 + rng.randint(0, 25))}" for _ in range(rng.randint(5, 60))]
        if k % 6 == 0:
            words[rng.randrange(len(words))] = rng.choice(markers)
        rows.append((k, " ".join(words), k % 6 == 0))
    docs = spark.createDataFrame([(k, t, 0.0) for k, t, _ in rows] + [(None, "glorp", 0.0), (5000, None, 0.0), (5001, "", 0.0), (3, rows[3][1], 0.0)],
                                 "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(k, int(toxic)) for k, _, toxic in rows if k % 5] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    got = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).collect()}
    assert all((got[k] >= 0.5) == toxic for k, _, toxic in rows)
    assert got[None] >= 0.5 and got[5000] == got[5001] < 0.5 and all(0 <= s <= 1 for s in got.values())
    assert fit_toxicity(docs, labels.limit(0)).score("glorp") < 0.01
    assert score_toxicity(docs.limit(0), model).count() == 0
