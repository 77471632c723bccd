"""Toxicity scores: accuracy on texts that were not learned from, and odd rows.  All texts are made up for the test."""

import random
import tracemalloc

import numpy as np

from adfunnel.llm.toxicity import ToxicityModel, ToxicitySettings, fit_toxicity, score_toxicity, train_machine


def _texts(n):
    rng = random.Random(3)
    plain = "the weather train garden music paper river bread window story winter market".split()
    for i in range(n):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = [*rng.choices(plain, k=8), *(["rotten"] if insult else []), *(["Martians"] if group else [])]
        rng.shuffle(words)
        yield i, " ".join(words), int(insult and group)


def test_held_out_accuracy_and_odd_rows(spark, docs_of):
    rows = list(_texts(800))
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i % 4] + [(None, 1), (1, None)], "doc_id long, toxic int")
    docs = docs_of([(i, text) for i, text, _ in rows])
    model = fit_toxicity(docs, labels)
    odd = docs_of([(9001, None), (9002, ""), (9003, "word " * 50_000), (9003, "word " * 50_000)])
    scored = score_toxicity(docs.union(odd), model).collect()
    assert len(scored) == 804 and all(0.0 <= r.score <= 1.0 for r in scored)
    found = {r.row.doc_id: r.toxic for r in scored}
    right = [found[i] == bool(toxic) for i, _, toxic in rows if i % 4 == 0]
    assert sum(right) >= 0.95 * len(right)
    assert not found[9001] and not found[9002]


def test_without_labels_the_score_is_zero(spark, docs_of):
    docs = docs_of([(1, "a text"), (2, None)])
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in score_toxicity(docs, model).collect()] == [0.0, 0.0]
    assert score_toxicity(docs_of([]), model).count() == 0


def test_what_two_words_mean_together_is_learned():
    rng = np.random.default_rng(5)
    pairs = rng.integers(0, 2, (2500, 2))
    texts = [np.unique([10 + a, 20 + b, *rng.integers(100, 400, 8)]) for a, b in pairs]
    label = (pairs[:, 0] == pairs[:, 1]).astype(float)
    model = train_machine(texts[:2000], label[:2000], ToxicitySettings(hash_bits=9))
    assert ((model.margins(texts[2000:]) > 0) == label[2000:]).mean() > 0.9


def test_margins_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(6)
    model = ToxicityModel(0.5, 0.3, rng.random(16) + 0.1, rng.normal(size=16), rng.normal(size=(16, 3)))
    texts = [np.array([], dtype=int), np.array([4]), np.array([1, 5, 9, 15])]
    for text, margin in zip(texts, model.margins(texts)):
        value = model.strength[text] / np.sqrt((model.strength[text] ** 2).sum()) if len(text) else []
        pairs = sum(model.factors[text[i]] @ model.factors[text[j]] * value[i] * value[j] for i in range(len(text)) for j in range(i))
        assert np.isclose(margin, 0.3 + sum(model.weight[text] * value) + pairs)


def test_fitting_takes_little_memory_on_the_driver(spark):
    # made-up texts for the test; the model itself has 12.6 MB of numbers
    docs = spark.range(200).selectExpr("id as doc_id", "concat('some words ', if(id % 3 = 0, 'bad', 'good'), ' w', id % 50) as text")
    labels = spark.range(200).selectExpr("id as doc_id", "int(id % 3 = 0) as toxic")
    tracemalloc.start()
    fit_toxicity(docs, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 75e6
