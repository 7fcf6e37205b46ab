"""The factorisation machine's shortcut, and how its sample is chosen."""

from __future__ import annotations

import numpy as np

from textstats.llm.quality_classifier import FactorisationMachine, fit_quality_model, score_quality, text_features


def test_scores_equal_the_sum_over_all_pairs_of_features():
    texts = [b"one two two three, FOUR", b"", b"a", "é".encode() * 40]
    machine = FactorisationMachine(seed=5)
    machine.bias[0] = 0.3
    machine.weight[:] = np.random.default_rng(1).normal(size=len(machine.weight))
    owner, feature, value = text_features(texts)
    for i, score in enumerate(machine.scores(texts)):
        f, v = feature[owner == i], value[owner == i].astype(float)
        total = 0.3 + (machine.weight[f] * v).sum()
        total += sum(machine.factor[f[a]] @ machine.factor[f[b]] * v[a] * v[b] for a in range(len(f)) for b in range(a))
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-5


def test_the_sample_is_chosen_from_labels_alone(spark):
    docs = spark.createDataFrame([(i, ("good " if i % 2 else "bad ") * (i + 1)) for i in range(60)] + [(None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(5000, 1), (3, None), (None, 1)], "doc_id long, label int")
    model = fit_quality_model(docs, labels, sample_rows=40)
    # The order in which rows arrive doesn't matter.
    assert model == fit_quality_model(docs.repartition(7), labels.repartition(5), sample_rows=40)
    assert model != fit_quality_model(docs, labels, sample_rows=20)
    untrained = fit_quality_model(docs.limit(0), labels)
    assert score_quality(docs, untrained).count() == 61 and score_quality(docs.limit(0), model).count() == 0
