"""Text quality scores from a factorisation machine.

Hashed words, structure statistics and the stated length are the features. Each
has a weight and a short vector; the dot product of two vectors is the weight of
that pair. All pairs together cost one pass over the features, because
sum over i<j of <v_i, v_j> x_i x_j = ((sum v_i x_i)^2 - sum v_i^2 x_i^2) / 2.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlane.llm.common import map_batches

WORD_BUCKETS = 1 << 14
RANK = 8
# Structure statistics, then metadata.
STATISTICS = (
    "capitals", "digits", "punctuation", "symbols", "blanks", "other_bytes", "distinct_words",
    "repeated_lines", "word_length", "log_words", "log_stated_length",
)
# Class of each byte: 0 small letters, then in the order of STATISTICS.
CLASS = np.zeros(256, np.uint8)
CLASS[65:91], CLASS[48:58], CLASS[128:] = 1, 2, 6
CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 3
CLASS[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 4
CLASS[[9, 10, 11, 12, 13, 32]] = 5


def features(text: str, stated_length: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Word buckets, each once, and the statistics of one text."""
    data = text.encode()
    words = data.split()
    distinct = set(words)
    buckets = {xxhash.xxh3_64_intdigest(w) & (WORD_BUCKETS - 1) for w in distinct}
    shares = np.bincount(CLASS[np.frombuffer(data, np.uint8)], minlength=7) / max(len(data), 1)
    lines = Counter(line for line in data.split(b"\n") if line.strip())
    length = len(text) if stated_length is None else max(stated_length, 0)
    statistics = np.array([
        *shares[1:], len(distinct) / max(len(words), 1), 1 - len(lines) / max(sum(lines.values()), 1),
        len(data) / max(len(words), 1) / 10, np.log1p(len(words)) / 10, np.log1p(length) / 10,
    ])
    return np.fromiter(buckets, np.int32, len(buckets)), np.minimum(statistics, 10)


@dataclass
class FactorisationMachine:
    """Bias, weights and pair vectors; the statistics' entries follow those of the word buckets."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def score(self, words: np.ndarray, statistics: np.ndarray) -> float:
        """Probability that a text is of high quality."""
        scaled = np.clip((statistics - self.mean) / self.spread, -5, 5)
        share = 1 / np.sqrt(max(len(words), 1))
        sums = self.vectors[words].sum(0) * share + scaled @ self.vectors[WORD_BUCKETS:]
        squares = (self.vectors[words] ** 2).sum(0) * share**2 + scaled**2 @ self.vectors[WORD_BUCKETS:] ** 2
        odds = self.bias + self.weights[words].sum() * share + scaled @ self.weights[WORD_BUCKETS:]
        odds += (sums**2 - squares).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(odds, -40, 40))))


def with_length(docs: DataFrame, other: str) -> DataFrame:
    """One other column, text and stated length; a missing length column counts as unknown."""
    length = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return docs.select(other, F.coalesce("text", F.lit("")).alias("text"), length.alias("n_chars"))


def fit_quality_model(sample: DataFrame, epochs: int = 12, batch: int = 128, seed: int = 7) -> FactorisationMachine:
    """Fit on rows of text, n_chars and label (0 or 1) by adaptive gradient steps.

    Only the sample's features reach the driver; the sample's size bounds them.
    An empty sample gives 0.5 for every text.
    """

    def convert(rows: dict[str, list]) -> dict[str, object]:
        both = [features(text, length) for text, length in zip(rows["text"], rows["n_chars"])]
        return {"label": rows["label"], "words": [w for w, _ in both], "statistics": [s for _, s in both]}

    held = map_batches(with_length(sample, "label"), convert, "label int, words array<int>, statistics array<double>").toPandas()
    width, random = WORD_BUCKETS + len(STATISTICS), np.random.default_rng(seed)
    parameters = np.zeros((width + 1, RANK + 1))
    parameters[:-1, 1:] = random.normal(0, 0.02, (width, RANK))
    if not len(held):
        return FactorisationMachine(0.0, parameters[:-1, 0], 0 * parameters[:-1, 1:], np.zeros(11), np.ones(11))
    label = held["label"].to_numpy(float)
    statistics = np.stack(held["statistics"])
    mean, spread = statistics.mean(0), statistics.std(0) + 1e-3
    scaled = np.clip((statistics - mean) / spread, -5, 5)
    words = [np.asarray(w, np.int64) for w in held["words"]]
    parameters[-1, 0] = np.log((label.sum() + 1) / (len(label) - label.sum() + 1))
    slopes = np.full(parameters.shape, 1e-6)
    own = np.arange(WORD_BUCKETS, width)
    for _ in range(epochs):
        order = random.permutation(len(label))
        for low in range(0, len(order), batch):
            rows = order[low : low + batch]
            column = np.concatenate([np.concatenate([words[r], own]) for r in rows])
            value = np.concatenate([np.append(np.full(len(words[r]), len(words[r]) ** -0.5 if len(words[r]) else 0), scaled[r]) for r in rows])
            begin = np.cumsum([0] + [len(words[r]) + len(own) for r in rows[:-1]])
            used = parameters[column] * value[:, None]
            sums = np.add.reduceat(used, begin)
            squares = np.add.reduceat(used[:, 1:] ** 2, begin).sum(1)
            odds = parameters[-1, 0] + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2
            error = (1 / (1 + np.exp(-np.clip(odds, -40, 40))) - label[rows]) / len(rows)
            row = np.repeat(np.arange(len(rows)), np.diff(np.append(begin, len(column))))
            change = np.column_stack([np.ones(len(column)), sums[row, 1:] - used[:, 1:]]) * (value * error[row])[:, None]
            touched, place = np.unique(column, return_inverse=True)
            slope = np.stack([np.bincount(place, change[:, f], len(touched)) for f in range(RANK + 1)], 1)
            slope += 1e-5 * parameters[touched]
            slopes[touched] += slope**2
            parameters[touched] -= 0.1 * slope / np.sqrt(slopes[touched])
            slopes[-1, 0] += error.sum() ** 2
            parameters[-1, 0] -= 0.1 * error.sum() / np.sqrt(slopes[-1, 0])
    return FactorisationMachine(parameters[-1, 0], parameters[:-1, 0], parameters[:-1, 1:], mean, spread)


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """doc_id and score of every whole text, one row for each input row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def convert(rows: dict[str, list]) -> dict[str, object]:
        scores = [shared.value.score(*features(text, length)) for text, length in zip(rows["text"], rows["n_chars"])]
        return {"doc_id": rows["doc_id"], "score": pa.array(scores, pa.float64())}

    return map_batches(with_length(docs, "doc_id"), convert, f"doc_id {kind}, score double")
