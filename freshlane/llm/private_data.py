"""Personal data in texts, found by weak supervision.

Addresses, network addresses, card and phone numbers that pass their format
test are always reported. Looser candidates (a card number with a mistyped
digit, a phone number without a country code, an address written with "(at)")
are judged by a classifier that needs no labelled data: pattern, gazetteer and
context labelers vote on every candidate of the corpus, expectation-maximisation
estimates how reliable each labeler is, and a logistic model of the candidate's
evidence (its votes and its own shape) is trained on the resulting probabilities.

Only counts of vote and shape combinations leave the tasks; their number is
bounded by the labelers and shapes, not by the corpus.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlane.llm.common import map_batches, texts

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NATIONAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{2,5}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
SPELT_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63})+")

# Gazetteers: first digits of the large card issuers, common endings of mail domains,
# and words that announce personal data or other numbers in English, German, French and Spanish.
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
DOMAIN_ENDINGS = ("com", "org", "net", "edu", "de", "fr", "es")
CUES = {
    "email": {"email", "e-mail", "mail", "contact", "kontakt", "correo", "courriel", "write"},
    "card": {"card", "visa", "mastercard", "karte", "carte", "tarjeta", "payment", "credit"},
    "phone": {"phone", "tel", "tel.", "call", "telefon", "teléfono", "téléphone", "mobile", "fax"},
}
OTHER_NUMBERS = {"isbn", "order", "no", "no.", "nr", "nr.", "id", "version", "serial", "invoice", "#"}

YES, NO, SILENT = 1, 0, -1
# How often each labeler is right: assumed at first, worth TRUST_VOTES votes, and the most that is ever believed,
# so that a cue can outweigh one wrong digit.
LABELERS = {"format": 0.97, "layout": 0.8, "gazetteer": 0.9, "context": 0.97, "edges": 0.9}
TRUST_VOTES = 20
Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Check digit test of card numbers."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def format_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Leftmost non-overlapping spans of each kind that pass its format test."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    at, free = text.find("@"), 0
    while at >= 0:
        before = text[free:at]
        start = at - (len(before) - len(before.rstrip(LOCAL_PART)))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found["email"].append((start, free))
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found["ip"].append(m.span())
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found["card"].append(m.span())
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found["phone"].append(m.span())
    return found


def candidates(text: str, known: dict[str, list[tuple[int, int]]]) -> Iterator[tuple[Span, tuple, tuple]]:
    """Known and looser spans, each with the votes of the labelers and its shape."""
    taken = {(kind, *span) for kind in KINDS for span in known[kind]}
    loose = [("card", *m.span()) for m in DIGITS.finditer(text) if 13 <= m.end() - m.start() - m[0].count(" ") - m[0].count("-") <= 19]
    loose += [("phone", *m.span()) for m in NATIONAL_PHONE.finditer(text)]
    if "at)" in text or "at]" in text:
        loose += [("email", *m.span()) for m in SPELT_ADDRESS.finditer(text)]
    covered = sorted(span for spans in known.values() for span in spans)
    for span in sorted(taken.union(loose)):
        kind, start, end = span
        valid = span in taken
        if kind == "ip" or not valid and any(a < end and start < b for a, b in covered):
            continue
        word = text[start:end]
        digits = re.sub("[^0-9]", "", word)
        before = text[max(0, start - 40) : start].lower().split()[-3:]
        groups = tuple(min(len(g), 9) for g in re.findall("[0-9]+", word)[:6])
        edges = text[start - 1 : start].strip(), text[end : end + 1].strip()
        votes = (
            YES if valid else NO if kind == "card" else SILENT,  # format test
            YES if kind == "card" and groups in ((9,), (4, 4, 4, 4), (4, 6, 5)) and len(digits) in (15, 16)
            or kind == "phone" and groups[-1:] == (4,) or kind == "email" else NO,  # usual layout
            (YES if digits.startswith(ISSUERS) else NO) if kind == "card"
            else (YES if word.lower().rstrip(")] ").endswith(DOMAIN_ENDINGS) else NO) if kind == "email" else SILENT,  # gazetteer
            YES if CUES[kind].intersection(w.strip(":,;") for w in before)
            else NO if OTHER_NUMBERS.intersection(w.strip(":,;") for w in before) else SILENT,  # context
            NO if any(e and e not in ".,;:!?()\"'|*&%$#" for e in edges) else SILENT,  # part of something longer
        )
        shape = (kind, str(min(len(digits), 20)), str(min(len(groups), 5)), "edge" if any(edges) else "free")
        yield span, votes, shape


@dataclass
class SpanModel:
    """Labeler reliabilities by kind, and the weights of the final classifier's features."""

    reliabilities: dict[str, np.ndarray] = field(default_factory=dict)
    weights: dict[str, float] = field(default_factory=dict)

    def probability(self, votes: tuple, shape: tuple) -> float:
        """How likely a candidate with these votes and this shape is personal data."""
        score = sum(self.weights.get(name, 0.0) for name in features(votes, shape))
        return float(1 / (1 + np.exp(-score)))


def features(votes: tuple, shape: tuple) -> list[str]:
    """Names of the features that a candidate switches on, the first being the kind's own bias."""
    kind, *rest = shape
    spoken = [f"{kind}/{name}/{vote}" for name, vote in zip(LABELERS, votes) if vote != SILENT]
    return [kind, *spoken, *(f"{kind}/{i}/{value}" for i, value in enumerate(rest))]


def estimate_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns each pattern's probability of being personal data and, for class 0
    and 1, how often each labeler votes no or yes when it speaks. Well-formed
    numbers being frequent says nothing for another one: in the result, the base rate counts only below one half.
    """
    trust = np.array(list(LABELERS.values()))
    spoken = votes != SILENT
    share = np.where(spoken.any(1), ((votes == YES).sum(1) + 0.5) / (spoken.sum(1) + 1.0), 0.5)
    reliability = np.zeros((2, votes.shape[1], 2))
    for _ in range(rounds):
        for side, weight in enumerate(((1 - share) * counts, share * counts)):
            for vote in (NO, YES):
                reliability[side, :, vote] = weight @ (votes == vote) + TRUST_VOTES * (trust if vote == side else 1 - trust)
        reliability /= reliability.sum(2, keepdims=True)
        reliability = np.clip(reliability, 1 - trust[:, None], trust[:, None])
        prior = np.clip((share @ counts + 1) / (counts.sum() + 2), 0.05, 0.95)
        odds = np.zeros(len(votes))
        for vote in (NO, YES):
            odds += (votes == vote) @ np.log(reliability[1, :, vote] / reliability[0, :, vote])
        share = 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -30, 30)))
    return 1 / (1 + np.exp(-odds - min(0.0, np.log(prior / (1 - prior))))), reliability


def fit_span_model(docs: DataFrame, rounds: int = 500) -> SpanModel:
    """Learn from the votes on all candidates of all texts; without candidates, nothing is added later."""

    def convert(rows: dict[str, list]) -> dict[str, object]:
        seen: Counter = Counter()
        for text in rows["text"]:
            if re.search("[0-9]|@|at[)\\]]", text):
                seen.update((votes, shape) for _, votes, shape in candidates(text, format_spans(text)))
        return {
            "votes": [list(v) for v, _ in seen], "shape": [list(s) for _, s in seen], "n": list(seen.values()),
        }

    counted = map_batches(texts(docs).select("text"), convert, "votes array<int>, shape array<string>, n long")
    rows = counted.groupBy("votes", "shape").agg(F.sum("n").alias("n")).collect()
    model = SpanModel()
    for kind in sorted({r["shape"][0] for r in rows}):
        own = sorted((r for r in rows if r["shape"][0] == kind), key=lambda r: (r["votes"], r["shape"]))
        counts = np.array([r["n"] for r in own], float)
        target, model.reliabilities[kind] = estimate_votes(np.array([r["votes"] for r in own]), counts)
        held = [set(features(r["votes"], r["shape"])) for r in own]
        names = sorted(set().union(*held))
        x = np.array([[name in some for name in names] for some in held], float)
        # Training starts from what the labelers' votes are worth, so that evidence too rare to learn from keeps its weight.
        worth = np.log(model.reliabilities[kind][1] / model.reliabilities[kind][0])
        known = {f"{kind}/{name}/{vote}": worth[i, vote] for i, name in enumerate(LABELERS) for vote in (NO, YES)}
        start = np.array([known.get(name, 0.0) for name in names])
        weights = start.copy()
        weight = np.sqrt(counts) / np.sqrt(counts).sum()
        for _ in range(rounds):
            error = target - 1 / (1 + np.exp(-x @ weights))
            weights += 0.5 * (x.T @ (error * weight) - 1e-4 * (weights - start))
        model.weights |= dict(zip(names, weights.tolist()))
    return model


def private_spans(text: str, model: SpanModel) -> tuple[dict[str, list[tuple[int, int]]], list[Span]]:
    """Spans that pass a format test, and all spans: those and what the classifier adds."""
    if not re.search("[0-9]|@|at[)\\]]", text):
        return {kind: [] for kind in KINDS}, []
    known = format_spans(text)
    spans = {(kind, *span) for kind in KINDS for span in known[kind]}
    spans.update(
        span for span, votes, shape in candidates(text, known)
        if span not in spans and model.probability(votes, shape) >= 0.5
    )
    return known, sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def spell(spans: list[Span]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_private_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Per document: format-tested spans by kind, and all spans.

    One row for each input row, repeated or not; null and empty texts have no spans.
    Positions count code points, the end being exclusive.
    """

    def convert(rows: dict[str, list]) -> dict[str, object]:
        found = [private_spans(text, model) for text in rows["text"]]
        known = [[(kind, *span) for kind in KINDS for span in base[kind]] for base, _ in found]
        return {
            "doc_id": rows["doc_id"],
            **{f"n_{kind}": [len(base[kind]) for base, _ in found] for kind in KINDS},
            "base_sha256": [hashlib.sha256(spell(spans).encode()).hexdigest() for spans in known],
            "spans": [spell(spans) for _, spans in found],
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_batches(texts(docs), convert, f"doc_id {kind}, {counts}, base_sha256 string, spans string")


def mask_private_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """The same rows and columns with each span replaced by its kind, as in ``<email>``; null stays null."""

    def mask(text: str | None) -> str | None:
        if not text:
            return text
        out, at = [], 0
        for kind, start, end in sorted(private_spans(text, model)[1], key=lambda s: (s[1], -s[2])):
            if end > at:
                out += [text[at:start], f"<{kind}>"] if start >= at else []
                at = end
        return "".join([*out, text[at:]])

    return map_batches(docs, lambda rows: rows | {"text": list(map(mask, rows["text"]))}, docs.schema)
