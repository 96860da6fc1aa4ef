"""Plain single-process versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict


def passes_luhn(number: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(number)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def private_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Every match of the four formats, in order of kind, then of start."""
    text, digits = text or "", lambda s: re.sub("[^0-9]", "", s)
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    )
    return [(kind, *m.span()) for kind, rule, good in rules for m in re.finditer(rule, text) if good(m[0])]


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Every match of the three credential formats, in order of start, then of kind."""
    text = text or ""
    letters = lambda word: "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)
    names = "|".join(map(letters, ("password", "passwd", "secret", "token", "api_?key")))
    rules = (
        (rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
    )
    found = [(m.start(), rank, m.end()) for rank, (rule, good) in enumerate(rules) for m in re.finditer(rule, text) if good(m)]
    return [(("assign", "access", "hex")[rank], start, end) for start, rank, end in sorted(found)]


def spelt(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_repeats(texts: list[str | None], length: int) -> list[tuple[int, int, str]]:
    """Words, removed words and kept text of each document."""
    split = [words(t) for t in texts]
    seen = Counter(tuple(w[i : i + length]) for w in split for i in range(len(w) - length + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for k in range(length)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    own = [w.translate(lower) for w in words(text)]
    return {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()


def near_copies(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest connected id of each document, from all pairs that share a shingle."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    holders = defaultdict(list)
    for i, own in sets.items():
        for s in own:
            holders[s].append(i)
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        shared = Counter(j for s in own for j in holders[s] if j > i)
        for j, both in shared.items():
            if 100 * both >= percent * (len(own) + len(sets[j]) - both):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(own), find(i)) for i, own in sets.items()}


def top_lists(vectors: dict[int, list | None], asked: list[int], k: int) -> list[tuple[int, int, int, int]]:
    """Query, rank, neighbour and score over whole vectors scaled by 64 and rounded down."""
    good = {
        i: [math.floor(64 * float(x)) for x in v] for i, v in vectors.items()
        if v and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for q in asked:
        if q in good:
            scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return out


def archived(pages: dict[int, str | None], least: int = 1000) -> dict[int, tuple[int, str, str, int | None]]:
    """Size, SHA-1, record type and reference of each page."""
    data = {i: (html or "").encode() for i, html in pages.items()}
    largest: dict[bytes, int] = {}
    for i, payload in data.items():
        if len(payload) >= least:
            largest[payload] = max(i, largest.get(payload, i))
    return {
        i: (len(p), hashlib.sha1(p).hexdigest(), *(("revisit", largest[p]) if largest.get(p, i) != i else ("response", None)))
        for i, p in data.items()
    }


def source_audit(rows: list[tuple], least: int, top: int) -> list[tuple[str, str, str, str, int, int]]:
    """Divergences of sources by exact fractions of whole numbers."""
    held, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for row in rows:
        text, lang, source = (value or "" for value in row)
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        groups[lang].add(source)
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = []

    def ranked(lang, source, part, values, limit=None):
        order = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:limit]
        out.extend((lang, source, part, item, value, rank) for rank, (item, value) in enumerate(order, 1))

    def apart(p, q):
        return (p - q) * (p - q) // (p + q)

    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(own):
            below = sum(own[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (own[t] + 2) // below for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            ranked(lang, s, "pair", [(o, sum(apart(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s])
            more = [t for t in kept if counts[lang, s][t] and p[s][t] > whole[t]]
            ranked(lang, s, "term", [(t, apart(p[s][t], whole[t])) for t in more], top)
    return out


def near_vectors(rows: list[tuple], least: float) -> dict[int, tuple[int, int]]:
    """Number of links and smallest connected id of each vector, from all pairs of a label."""
    good = [
        (i, label, v) for i, label, v in rows
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    ]
    links = {i: set() for i, _, _ in rows}
    for place, (i, label, v) in enumerate(good):
        for j, other, w in good[:place]:
            if label == other and len(v) == len(w):
                product = sum(a * b for a, b in zip(v, w))
                if product / math.sqrt(sum(a * a for a in v)) / math.sqrt(sum(b * b for b in w)) >= least:
                    links[i].add(j)
                    links[j].add(i)
    out = {}
    for start in sorted(links):
        waiting = [start] if start not in out else []
        while waiting:
            i = waiting.pop()
            if i not in out:
                out[i] = (len(links[i]), start)
                waiting += links[i]
    return out


def repaired(turns: list[tuple]) -> tuple:
    """Faults, cheapest edits and repaired text of one conversation of (turn, role, text)."""
    rows = sorted(
        ((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text) for turn, role, text in turns),
        key=lambda r: (r[0], r[1], r[2].encode(), r[3].encode()),
    )
    wanted, leads = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    best = {"": (0, "", "")}
    faults, seen = Counter(), set()

    def reach(found, state, cost, audit, text):
        if (cost, audit) < found.get(state, (math.inf, "", ""))[:2]:
            found[state] = (cost, audit, text)

    def with_inserts(found):
        for _ in range(2):
            for state, (cost, audit, text) in list(found.items()):
                reach(found, wanted[state], cost + 5, audit + "I", text + f"\n{leads[wanted[state]]}:")
        return found

    for _, _, role, text in rows:
        stripped = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "" if stripped[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults[fault] += 1
        after = {}
        for state, (cost, audit, so_far) in with_inserts(best).items():
            reach(after, state, cost + 2, audit + "D", so_far)
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role[:1] == wanted[state] or (role[:1] == "s" and state == ""):
                    reach(after, role[:1], cost + extra, audit + "K", so_far + f"\n{role}:{text}")
                reach(after, wanted[state], cost + 1 + extra, audit + "R", so_far + f"\n{leads[wanted[state]]}:{text}")
        best = after
    cost, audit, text = min(v for k, v in with_inserts(best).items() if k in ("", "a"))
    numbers = {number for known, number, _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [role[:1] for _, _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest(text[1:])
