"""The classifier's gradients, and its accuracy on held-out documents."""

from __future__ import annotations

import random

import numpy as np

from shoplytics.llm.attentive_gru import AttentiveGRU
from shoplytics.llm.toxicity import score_texts, toxicity_scores, without_toxic

SCHEMA = "doc_id long, text string, score int"


def test_gradients_match_differences():
    model = AttentiveGRU({"bad": 1.0, "good": -1.0}, width=5, size=3, seed=1)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    vectors = model.inputs(["bad", "good", "other", "né"]).astype(np.float64)
    ids, labels = np.array([[0, 1, 2, 3, -1], [3, 3, 1, -1, -1], [2, 0, 0, 1, 2]]), np.array([1.0, 0.0, 1.0])
    _, grads, dvectors = model.gradients(vectors, ids, labels)
    for values, found in [*((model.p[k], g) for k, g in grads.items()), (vectors, dvectors)]:
        for at in list(np.ndindex(values.shape))[:12]:
            before = values[at]
            values[at] = before + 1e-5
            up = model.gradients(vectors, ids, labels)[0]
            values[at] = before - 1e-5
            down = model.gradients(vectors, ids, labels)[0]
            values[at] = before
            assert abs((up - down) / 2e-5 - found[at]) < 1e-6


def test_held_out_documents(spark):
    # Invented insults stand for toxic words.
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter", "sun") for b in ("ra", "ve", "do", "nil", "ost", "um")]
    insults = ["grobnik", "flarg", "zutt"]
    rows, labels = [(5000, None, 1), (5001, "", 1), (None, "grobnik flarg", 1)], []
    for i in range(900):
        text = draw.choices(words, k=draw.choice([5, 40, 300]))
        toxic = i % 3 == 0
        for _ in range(2 * toxic):
            text.insert(draw.randrange(len(text)), draw.choice(insults))
        rows.append((i, " ".join(text), 1))
        labels.append((i, 1, int(toxic)))
    docs, marks = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(docs, marks).collect()}
    assert len(got) == len(rows) and got[5000].predicted == got[5001].predicted == 0
    tested = [(i, toxic) for i, _, toxic in labels if got[i].held_out]
    assert 120 < len(tested) < 240
    assert np.mean([got[i].predicted == toxic for i, toxic in tested]) > 0.97
    none = marks.filter("toxic = 0")
    assert {r.score for r in toxicity_scores(docs, none).collect()} == {0.0}
    assert without_toxic(docs, none).count() == len(rows)
    assert toxicity_scores(spark.createDataFrame([], SCHEMA), marks).count() == 0


def test_all_words_count():
    model = AttentiveGRU({"bad": 3.0}, size=4)
    texts = [" ".join(["x"] * n + ["bad"]) for n in (0, 15, 16, 31, 32, 47, 48, 100)]
    assert all(s != score_texts(model, [t[:-3] + "xyz"])[0] for s, t in zip(score_texts(model, texts), texts))
