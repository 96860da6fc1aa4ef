"""Subword encoding and decoding with a SentencePiece vocabulary.

A text becomes the sequence of pieces with the highest total log score
(unigram segmentation). Pieces are found with a double-array trie over bytes,
the best sequence by Viterbi search. Characters that no piece covers become one
byte piece for each of their bytes, so decoding restores every text exactly.

Pieces never continue over the start of a word (checked when the vocabulary is
read), so the best sequence of a text is that of its words one after another,
and a task searches each distinct word once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from freshlane.llm.common import map_batches, texts

SPACE = "▁".encode()
# Words whose pieces a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000


@dataclass
class Pieces:
    """A vocabulary: the bytes and log score of each piece id, and the ids of byte pieces."""

    spellings: list[bytes]
    scores: list[float]
    bytes_ids: list[int]
    searchable: list[bool]
    base: list[int] = field(default_factory=list)
    check: list[int] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.base, self.check, self.leaf = double_array(
            {s: i for i, s in enumerate(self.spellings) if self.searchable[i] and s}
        )
        self.unknown_score = min(self.scores, default=0.0) - 10.0
        crossing = [s for i, s in enumerate(self.spellings) if self.searchable[i] and SPACE in s.lstrip(SPACE)]
        if crossing:
            raise ValueError(f"pieces that reach over the start of a word are not supported: {crossing[:3]}")
        lines = any(b"\n" in s and s != b"\n" for i, s in enumerate(self.spellings) if self.searchable[i])
        self.words = re.compile(r" *[^ ]+| +" if lines else r"\n| *[^ \n]+| +")
        self.known: dict[str, bytes] = {}
        padding = [0] * 300
        self.arrays = (
            np.array(self.base + padding), np.array(self.check + [-1] * 300),
            np.array(self.leaf + padding), np.array(self.scores),
        )


def load_pieces(path: str) -> Pieces:
    """Read a ``.model`` file.

    A merge-trained vocabulary stores the negated rank of each piece instead of
    a log score; its log scores then follow Zipf's law over that rank.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in ids]
    raw = [model.get_score(i) for i in ids]
    ranked = [score for i, score in enumerate(raw) if not special[i]]
    if ranked and min(ranked) <= -len(ranked) / 2:
        raw = [-math.log(2.0 - score) - math.log(math.log(len(ranked) + 2)) for score in raw]
    spellings, of_byte = [], {}
    for i in ids:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            of_byte[int(piece[3:5], 16)] = i
            spellings.append(bytes([int(piece[3:5], 16)]))
        else:
            spellings.append(b"" if special[i] else piece.encode())
    if len(of_byte) < 256:
        raise ValueError("the vocabulary has no byte pieces to fall back on")
    return Pieces(spellings, raw, [of_byte[b] for b in range(256)], [not s for s in special])


def double_array(entries: dict[bytes, int]) -> tuple[list[int], list[int], list[int]]:
    """Double-array trie of byte strings: base, check, and the value ending at each state or -1.

    From state s, byte c leads to t = base[s] + c + 1 if check[t] == s.
    """
    keys = sorted(entries)
    size = 1024
    base, check, leaf = [0] * size, [-1] * size, [-1] * size
    check[0] = 0
    free = 1
    todo = [(0, 0, len(keys), 0)]
    while todo:
        state, low, high, depth = todo.pop()
        if low < high and len(keys[low]) == depth:
            leaf[state] = entries[keys[low]]
            low += 1
        children, at = [], low
        while at < high:
            byte, start = keys[at][depth], at
            while at < high and keys[at][depth] == byte:
                at += 1
            children.append((byte, start, at))
        if not children:
            continue
        offset, tried = max(1, free - children[0][0] - 1), 0
        while True:
            if offset + 257 >= len(check):
                grow = len(check)
                base += [0] * grow
                check += [-1] * grow
                leaf += [-1] * grow
            if all(check[offset + byte + 1] == -1 for byte, _, _ in children):
                break
            offset, tried = offset + 1, tried + 1
        if tried > 64:  # the slots passed over are mostly taken: later searches start behind them
            free = offset + children[0][0] + 1
        base[state] = offset
        for byte, start, end in children:
            check[offset + byte + 1] = state
            todo.append((offset + byte + 1, start, end, depth + 1))
    return base, check, leaf


def best_pieces(word: bytes, pieces: Pieces) -> list[int]:
    """Ids of the segmentation with the highest total score; on equal scores, the longer last piece."""
    base, check, leaf, scores = pieces.base, pieces.check, pieces.leaf, pieces.scores
    length, size = len(word), len(check)
    best = [-math.inf] * (length + 1)
    came: list[tuple[int, int]] = [(0, -1)] * (length + 1)
    best[0] = 0.0
    start = 0
    while start < length:
        head = word[start]
        width = 1 if head < 0x80 else 2 if head < 0xE0 else 3 if head < 0xF0 else 4
        here, state, at, single = best[start], 0, start, False
        while at < length:
            following = base[state] + word[at] + 1
            if following >= size or check[following] != state:
                break
            state, at = following, at + 1
            piece = leaf[state]
            if piece >= 0:
                single = single or at == start + width
                if here + scores[piece] > best[at]:
                    best[at], came[at] = here + scores[piece], (start, piece)
        end = min(length, start + width)
        if not single and here + pieces.unknown_score > best[end]:
            best[end], came[end] = here + pieces.unknown_score, (start, -1)
        start = end
    ids: list[int] = []
    at = length
    while at:
        start, piece = came[at]
        ids += [piece] if piece >= 0 else [pieces.bytes_ids[b] for b in reversed(word[start:at])]
        at = start
    return ids[::-1]


def search_words(words: list[bytes], pieces: Pieces) -> list[bytes]:
    """:func:`best_pieces` of many words at once, as packed ids: all words advance in step."""
    base, check, leaf, scores = pieces.arrays
    count, lengths = len(words), np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max(initial=0))
    text = np.frombuffer(b"".join(w.ljust(width + 1, b"\0") for w in words), np.uint8).reshape(count, width + 1)
    best = np.full((count, width + 1), -np.inf)
    best[:, 0] = 0.0
    piece_to = np.full((count, width + 1), -1, np.int32)
    start_of = np.zeros((count, width + 1), np.int32)
    for start in range(width):
        row = np.flatnonzero((lengths > start) & (best[:, start] > -np.inf))
        state, at = np.zeros(len(row), np.int64), start
        while True:
            following = base[state] + text[row, at] + 1
            alive = (check[following] == state) & (lengths[row] > at)
            row, state, at = row[alive], following[alive], at + 1
            if not len(row):
                break
            piece = leaf[state]
            ends = np.flatnonzero(piece >= 0)
            r, p = row[ends], piece[ends]
            score = best[r, start] + scores[p]
            better = score > best[r, at]
            r = r[better]
            best[r, at], piece_to[r, at], start_of[r, at] = score[better], p[better], start
    out: list[bytes] = [b""] * count
    steps, row, at = [], np.flatnonzero(best[np.arange(count), lengths] > -np.inf), lengths.copy()
    whole = np.zeros(count, bool)
    whole[row] = True
    while len(row):
        steps.append((row, piece_to[row, at[row]]))
        at[row] = start_of[row, at[row]]
        row = row[at[row] > 0]
    if steps:
        rows = np.concatenate([r for r, _ in reversed(steps)])
        order = np.argsort(rows, kind="stable")
        ids = np.concatenate([p for _, p in reversed(steps)])[order]
        ends = np.cumsum(np.bincount(rows, minlength=count)) * 4
        packed, begin = ids.astype(np.int32).tobytes(), 0
        for i, end in enumerate(ends.tolist()):
            out[i], begin = packed[begin:end], end
    for i in np.flatnonzero(~whole):  # a character without a piece: spell it in bytes
        out[i] = np.array(best_pieces(words[i], pieces), np.int32).tobytes()
    return out


def encode_batch(batch: list[str], pieces: Pieces) -> list[bytes]:
    """Piece ids of each text as packed 32-bit integers; the first word is marked like the others."""
    split = [pieces.words.findall(" " + text if text else "") for text in batch]
    known = pieces.known
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    new = list(set().union(*split) - known.keys())
    plain = [w for w in new if len(w) <= 32 and "▁" not in w]
    for low in range(0, len(plain), 20_000):
        some = plain[low : low + 20_000]
        known.update(zip(some, search_words([w.encode().replace(b" ", SPACE) for w in some], pieces)))
    for word in set(new).difference(plain):
        first, *rest = word.split("▁")  # a marker in the text itself is spelt in bytes
        ids = best_pieces(first.encode().replace(b" ", SPACE), pieces)
        for part in rest:
            ids += [pieces.bytes_ids[b] for b in SPACE] + best_pieces(part.encode(), pieces)
        known[word] = np.array(ids, np.int32).tobytes()
    return [b"".join(map(known.__getitem__, words)) for words in split]


def decode(ids: Sequence[int], spoken: list[bytes]) -> str:
    """Text of piece ids, given :func:`spoken_forms`; the first word's marker is dropped."""
    return b"".join(map(spoken.__getitem__, ids))[1:].decode("utf-8", "replace")


def spoken_forms(pieces: Pieces) -> list[bytes]:
    """What each piece adds to a decoded text: word markers are spaces, special pieces nothing."""
    return [
        s.replace(SPACE, b" ") if pieces.searchable[i] else s for i, s in enumerate(pieces.spellings)
    ]


def encode_texts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """doc_id and tokens (piece ids) of every whole text; a null or empty text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def convert(rows: dict[str, list]) -> dict[str, object]:
        packed = encode_batch(rows["text"], shared.value)
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
        return {"doc_id": rows["doc_id"], "tokens": pa.ListArray.from_arrays(pa.array(ends), ids)}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(texts(docs), convert, f"doc_id {kind}, tokens array<int>")


def decode_tokens(tokens: DataFrame, pieces: Pieces) -> DataFrame:
    """doc_id and text restored from tokens; null tokens give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(spoken_forms(pieces))

    def convert(rows: dict[str, list]) -> dict[str, object]:
        return {"doc_id": rows["doc_id"], "text": [decode(ids or [], shared.value) for ids in rows["tokens"]]}

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return map_batches(tokens.select("doc_id", "tokens"), convert, f"doc_id {kind}, text string")


def encode_checked(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Tokens of every text with their number, and whether decoding them restores the text."""
    shared = docs.sparkSession.sparkContext.broadcast((pieces, spoken_forms(pieces)))

    def convert(rows: dict[str, list]) -> dict[str, object]:
        vocabulary, spoken = shared.value
        packed = [np.frombuffer(ids, np.int32) for ids in encode_batch(rows["text"], vocabulary)]
        ends = np.cumsum([0, *map(len, packed)], dtype=np.int32)
        return {
            "doc_id": rows["doc_id"],
            "tokens": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(packed))),
            "restored": [decode(ids.tolist(), spoken) == text for ids, text in zip(packed, rows["text"])],
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = map_batches(texts(docs), convert, f"doc_id {kind}, tokens array<int>, restored boolean")
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", "restored")
