"""Toxicity and quality classifiers: held-out accuracy on generated texts, and odd inputs."""

import random

import pytest
from pyspark.sql import functions as F

from freshlane.llm import quality, toxicity
from freshlane.llm.common import held_out, labelled_sample

KIND = "garden river letter window bread morning quiet stone music paper".split()
RUDE = "blorgface snarkpit grubwit".split()  # made-up insults


def labelled(count: int, seed: int) -> list[tuple[str, int]]:
    chance, out = random.Random(seed), []
    for i in range(count):
        words = chance.choices(KIND, k=40)
        if i % 4 == 0:
            words[chance.randrange(40)] = chance.choice(RUDE) + chance.choice(["", "s", "!"])
        out.append((" ".join(words), int(i % 4 == 0)))
    return out


def test_toxicity_on_unseen_texts(spark, documents):
    sample = spark.createDataFrame(labelled(400, 1), "text string, label int")
    model = toxicity.fit_ngram_model(sample)
    unseen = labelled(200, 2)
    docs = documents([t for t, _ in unseen] + [None, "", "x" * 300_000])
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, model.score).collect()}
    assert len(scores) == 203 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == label for i, (_, label) in enumerate(unseen)) >= 190
    kept = toxicity.keep_clean(docs, model)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}


def test_quality_on_unseen_texts(spark, documents):
    def text(chance, good):
        words = chance.choices(KIND, k=60)
        return ". ".join(" ".join(words[i : i + 10]).capitalize() for i in range(0, 60, 10)) if good else "\n".join(["buy $$$ now !!!"] * 20 + words[:5])

    chance = random.Random(3)
    rows = [(text(chance, i % 2), i % 2, None) for i in range(600)]
    model = quality.fit_quality_model(spark.createDataFrame(rows[:400], "text string, label int, n_chars int"))
    docs = documents([t for t, _, _ in rows[400:]] + [None, ""])
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(scores) == 202
    assert sum((scores[i] >= 0.5) == bool(label) for i, (_, label, _) in enumerate(rows[400:])) >= 190


def test_pairs_cost_one_pass():
    """The score equals the sum over all pairs of features, written out."""
    np = quality.np
    chance = np.random.default_rng(1)
    width = quality.WORD_BUCKETS + len(quality.STATISTICS)
    model = quality.FactorisationMachine(0.1, chance.normal(size=width), chance.normal(size=(width, 3)) / 3, np.zeros(11), np.ones(11))
    words, statistics = np.array([3, 8, 20]), chance.normal(size=11)
    at = [*words, *range(quality.WORD_BUCKETS, width)]
    x = [3**-0.5] * 3 + list(np.clip(statistics / np.ones(11), -5, 5))
    odds = 0.1 + sum(model.weights[i] * v for i, v in zip(at, x))
    odds += sum(model.vectors[at[i]] @ model.vectors[at[j]] * x[i] * x[j] for i in range(14) for j in range(i))
    assert model.score(words, statistics) == pytest.approx(1 / (1 + np.exp(-odds)))


@pytest.mark.parametrize("rows", [[], [("only one side", 1)] * 3])
def test_samples_without_both_classes(spark, documents, rows):
    sample = spark.createDataFrame(rows, "text string, label int")
    docs = documents(["a", None])
    for scores in (
        toxicity.score_texts(docs, toxicity.fit_ngram_model(sample).score),
        quality.score_quality(docs, quality.fit_quality_model(sample.selectExpr("*", "1 as n_chars"))),
    ):
        assert all(0 <= r.score <= 1 for r in scores.collect())


def test_held_out_labels_are_not_learnt(spark, documents):
    docs = documents(["t"] * 100)
    labels = spark.createDataFrame([(i, i % 2 if i % 7 else None) for i in range(100)] + [(1, 1)], "doc_id long, toxic int")
    sample = labelled_sample(docs, labels, "toxic", 50, ~held_out(F.col("doc_id")))
    ids = [r.doc_id for r in sample.collect()]
    outside = {r.doc_id for r in docs.where(held_out(F.col("doc_id"))).collect()}
    assert len(ids) == len(set(ids)) == 50 and not outside & set(ids) and outside
