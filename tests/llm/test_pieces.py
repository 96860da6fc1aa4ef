"""Subword encoding: exact round trips, and best segmentations by trying all."""

import math
import random

from freshlane.llm import pieces as subwords

TEXTS = [
    None, "", " ", "  two  blanks ", "Plain words.", "line\nbreaks\r\n\ttabs", "▁marker ▁▁ in text", "naïve Ünïcödé ﬁ",
    "emoji 🙂👩‍👩‍👧 and 𐍈", "\u0000 control \u0007", "汉字とかな", "a" * 5000, "word " * 40_000, "<s> </s> <unk> <0x41>",
]


def test_round_trip(documents, pieces):
    docs = documents(TEXTS * 2)
    rows = subwords.encode_checked(docs, pieces).collect()
    assert len(rows) == 2 * len(TEXTS) and all(r.restored and r.n_tokens == len(r.tokens) for r in rows)
    decoded = subwords.decode_tokens(subwords.encode_texts(docs, pieces), pieces)
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t or "" for i, t in enumerate(TEXTS * 2)}


def test_best_segmentation():
    """Of all ways to cut a word, the one with the highest total score is taken."""
    chance = random.Random(4)
    spellings = sorted({"".join(chance.choices("abc", k=chance.randint(1, 4))) for _ in range(30)} | {"a", "b"} - {"c"})
    count = len(spellings)
    own = subwords.Pieces(
        [s.encode() for s in spellings] + [bytes([b]) for b in range(256)],
        [chance.uniform(-9, -1) for _ in spellings] + [0.0] * 256, list(range(count, count + 256)), [True] * count + [False] * 256,
    )
    scores = dict(zip(spellings, own.scores))

    def best(word: str) -> float:
        known = max((scores[word[:n]] + best(word[n:]) for n in range(1, 5) if word[:n] in scores and n <= len(word)), default=-math.inf)
        return max(known, own.unknown_score + best(word[1:])) if word and word[0] not in scores else known if word else 0.0

    words = ["".join(chance.choices("abc", k=chance.randint(1, 9))) for _ in range(200)] + ["é", "abé"]
    for word, packed in zip(words, subwords.search_words([w.encode() for w in words], own)):
        ids = subwords.np.frombuffer(packed, subwords.np.int32).tolist()
        assert b"".join(own.spellings[i] for i in ids).decode() == word
        if all(i < count for i in ids):
            assert math.isclose(sum(own.scores[i] for i in ids), best(word))
        assert ids == subwords.best_pieces(word.encode(), own) or math.isclose(
            sum(own.scores[i] for i in ids), sum(own.scores[i] for i in subwords.best_pieces(word.encode(), own))
        )


def test_empty_table(documents, pieces):
    assert subwords.encode_checked(documents([]), pieces).count() == 0
