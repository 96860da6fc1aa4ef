"""Toxicity scores from character n-grams.

A linear classifier over the n-grams present in a text, each scaled by its naive
Bayes log-count ratio: how much more often toxic texts hold it than others.
N-grams of spelling variants and word parts count, and no language is assumed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlane.llm.common import map_batches, mix, stage, texts

LENGTHS = (4, 5)


def ngrams(text: str) -> np.ndarray:
    """Distinct hashes of the character n-grams of a text, lower-cased, blanks as single spaces."""
    letters = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    found = []
    for length in LENGTHS:
        total = np.full(max(0, len(letters) - length + 1), length, np.uint64)
        for offset in range(length):
            total = total * np.uint64(0x100000001B3) + letters[offset : offset + len(total)]
        found.append(total)
    return mix(np.concatenate(found))


@dataclass
class NgramModel:
    """Known n-gram hashes in order, their weights (log-count ratio included) and the bias."""

    known: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.known >> np.uint64(44)] = True

    def features(self, text: str) -> np.ndarray:
        """Positions of the known n-grams that a text holds, each once."""
        found = ngrams(text)
        found = found[self.filter[found >> np.uint64(44)]]
        at = np.searchsorted(self.known, found)
        at[at == len(self.known)] = 0
        return np.unique(at[self.known[at] == found]) if len(self.known) else at[:0]

    def score(self, text: str) -> float:
        """Probability that a text is toxic; an empty text gets that of a text without known n-grams."""
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[self.features(text)].sum(), -40, 40))))


def fit_ngram_model(
    sample: DataFrame, rounds: int = 200, penalty: float = 1e-3, min_texts: int = 5, max_features: int = 6000
) -> NgramModel:
    """Fit on rows of text and label (0 or 1).

    The model knows the ``max_features`` n-grams that tell the labels apart best, among those
    that at least ``min_texts`` texts of the sample hold. Null texts must be empty ones here.
    The sample's size bounds what reaches the driver: counts of the n-grams kept and,
    for each text, which of them it holds. One-sided or empty samples give a constant score.
    """
    sample = stage(sample.select("text", "label"), "toxicity-sample")

    def count(rows: dict[str, list]) -> dict[str, object]:
        sides = []
        for side in (0, 1):
            found = [np.unique(ngrams(t)) for t, label in zip(rows["text"], rows["label"]) if label == side]
            sides.append(np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True))
        return {
            "gram": np.concatenate([sides[0][0], sides[1][0]]).view(np.int64),
            "clean": np.concatenate([sides[0][1], np.zeros(len(sides[1][0]), np.int64)]),
            "toxic": np.concatenate([np.zeros(len(sides[0][0]), np.int64), sides[1][1]]),
        }

    sizes = dict(sample.groupBy("label").count().collect())
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return NgramModel(np.empty(0, np.uint64), np.empty(0), float(np.log((toxic + 1) / (clean + 1))))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    chosen = (
        map_batches(sample, count, "gram long, clean long, toxic long")
        .groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("clean") + F.col("toxic") >= min_texts).withColumn("ratio", ratio)
        .orderBy(F.desc(F.abs("ratio") * F.sqrt(F.col("clean") + F.col("toxic"))), "gram").limit(max_features)
        .select("gram", "ratio").toPandas()
    )
    grams = chosen["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    ratios = chosen["ratio"].to_numpy()[order]
    model = NgramModel(grams[order], np.zeros(len(grams)), 0.0)
    held = map_batches(
        sample, lambda rows: {"label": rows["label"], "at": [model.features(t) for t in rows["text"]]},
        "label int, at array<int>",
    ).toPandas()
    label = held["label"].to_numpy(float)
    at = np.concatenate([np.asarray(a, np.int64) for a in held["at"]])
    row = np.repeat(np.arange(len(held)), [len(a) for a in held["at"]])
    scale = ratios[at]
    model.weights, model.bias = fit_logistic(row, at, scale, label, len(grams), rounds, penalty)
    model.weights *= ratios
    return model


def fit_logistic(
    row: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray, width: int, rounds: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows by accelerated gradient steps; a text's classes weigh alike."""
    weight = np.where(label > 0, 0.5 / label.sum(), 0.5 / (1 - label).sum())
    size = np.bincount(row, value**2, len(label)).max(initial=0.0) + 1
    step = 4 / size
    now, ahead = np.zeros(width + 1), np.zeros(width + 1)
    for turn in range(rounds):
        odds = np.bincount(row, value * ahead[column], len(label)) + ahead[-1]
        error = (1 / (1 + np.exp(-np.clip(odds, -40, 40))) - label) * weight
        slope = np.append(np.bincount(column, value * error[row], width) + penalty * ahead[:-1], error.sum())
        before, now = now, ahead - step * slope
        ahead = now + turn / (turn + 3) * (now - before)
    return now[:-1], float(now[-1])


def score_texts(docs: DataFrame, score: Callable[[str], float]) -> DataFrame:
    """doc_id and score of every whole text, one row for each input row; null texts count as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        texts(docs), lambda rows: {"doc_id": rows["doc_id"], "score": list(map(score, rows["text"]))},
        f"doc_id {kind}, score double",
    )


def keep_clean(docs: DataFrame, model: NgramModel, threshold: float = 0.5) -> DataFrame:
    """The rows, all columns included, whose text scores below the threshold; null is judged as empty and stays null."""

    def keep(rows: dict[str, list]) -> dict[str, object]:
        good = [model.score(text or "") < threshold for text in rows["text"]]
        return {name: [v for v, g in zip(values, good) if g] for name, values in rows.items()}

    return map_batches(docs, keep, docs.schema)
