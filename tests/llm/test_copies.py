"""Repeated passages, near copies and benchmark leaks against plain versions."""

import random

import pytest

from freshlane.llm import contamination, near_copies, repeated_passages
from tests.llm import plain


def prose(seed: int, length: int, vocabulary: int = 3000) -> list[str]:
    chance = random.Random(seed)
    return [f"W{chance.randrange(vocabulary)}" for _ in range(length)]


def edited(words: list[str], every: int, seed: int = 0) -> str:
    return " ".join(f"new{seed}x{i}" if i % every == every - 1 else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def texts():
    shared = prose(1, 60)
    long = prose(2, 30_000)
    out = [None, "", " \t\n", "one", "One", "a b c", "A  b\nc", "a b c d", "tie tie tie tie tie tie tie"]
    out += [" ".join(prose(10 + i, 80) + shared + prose(40 + i, 30)) for i in range(6)]
    out += [" ".join(prose(70, 200))] * 5 + [" ".join(prose(70, 60)), "x " * 100, "x " * 101]
    out += [edited(prose(80, 300), every, every) for every in (19, 29, 37, 43, 59, 97, 150, 301)]
    out += [" ".join(long), " ".join(long[:20_000] + prose(3, 100)), " ".join(prose(90, 34)), " ".join(prose(90, 35))]
    chain = prose(91, 400)
    return out + [" ".join(chain[i * 12 : i * 12 + 250]) for i in range(8)]


@pytest.mark.parametrize("length", [35, 3])
def test_repeated_passages(documents, texts, length):
    rows = repeated_passages.drop_repeated_passages(documents(texts), length).collect()
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows}
    assert found == dict(enumerate(plain.without_repeats(texts, length)))
    assert all(r.kept_sha256 == plain.digest(r.kept) for r in rows)


def test_few_other_windows_are_grouped(documents):
    """The sketch lets hardly any window through that is not repeated, however many texts there are."""
    shared = prose(1, 60)
    for count in (50, 400):
        docs = documents([" ".join(prose(100 + i, 700, 10**6) + shared * (i < 2)) for i in range(count)])
        bits = repeated_passages.sketch_bits(docs)
        suspects = repeated_passages.repeated_cells(docs, 35, bits)
        sent = repeated_passages.suspect_windows(docs.select("doc_id", "text"), suspects, 35, bits).count()
        assert 2 * 26 <= sent <= 2 * 94 + 0.04 * 700 * count


@pytest.mark.parametrize("size,percent", [(4, 80), (5, 80)])
def test_groups_of_near_copies(documents, texts, size, percent):
    rows = near_copies.group_near_copies(documents(texts), size, percent).collect()
    want = plain.near_copies(dict(enumerate(texts)), size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_group_of_near_copies(documents):
    """More members than a tile holds, some of them linked only through others."""
    base = prose(5, 300)
    texts = [edited(base, 90 + i % 40, i) for i in range(700)] + [" ".join(base)] * 50
    rows = near_copies.group_near_copies(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain.near_copies(dict(enumerate(texts)), 5, 80)


def test_one_of_each_group_stays(spark, documents):
    docs = documents(["same words in both of these", "same words in both of these", None, "", "another text of its own"])
    again = docs.where("doc_id = 4").unionByName(docs).unionByName(
        docs.where("doc_id = 0").selectExpr("cast(null as long) doc_id", "text", "label", "tokens", "member", "n_chars")
    )
    kept = near_copies.drop_near_copies(again)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [0, 2, 3, 4, None]


def test_benchmark_leaks(spark, documents):
    items = {i: " ".join(prose(200 + i, 6 + 5 * i)) for i in range(8)} | {8: "", 9: None, 10: "Two words", 11: "Two words"}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    inside = [" ".join(prose(300 + i, 2000) + items[i].upper().split() + prose(400 + i, 500)) for i in range(8)]
    broken = [" ".join(items[i].split()[: len(items[i].split()) // 2] + prose(500 + i, 50)) for i in range(8)]
    texts = [None, "", *inside, *broken, "only (two) words!", " ".join(w + "," for w in items[7].split()[:-4])]

    def shares(text, item):
        size = min(5, len(item.split()))
        strip = str.maketrans({c: " " for c in contamination.string.punctuation})
        words = (text or "").lower().translate(strip).split()
        own = plain.shingles(item.lower(), size)
        return len(own & {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}) / len(own)

    want = {
        (d, i): shares(text, item) for d, text in enumerate(texts) for i, item in items.items()
        if item and shares(text, item) >= 0.8
    }
    docs = documents(texts)
    found = {(r.doc_id, r.item_id): r.containment for r in contamination.find_leaks(docs, table).collect()}
    assert found == want and len(want) >= 10
    kept = contamination.keep_uncontaminated(docs, table)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in want}


def test_empty_tables(spark, documents):
    docs, items = documents([]), spark.createDataFrame([], "item_id long, text string")
    assert repeated_passages.drop_repeated_passages(docs).count() == 0
    assert near_copies.group_near_copies(docs).count() == 0
    assert contamination.find_leaks(docs, items).count() == 0
    assert contamination.keep_uncontaminated(documents(["a text"]), items).count() == 1


def test_links_below_the_usual_threshold(documents):
    """Overlaps around 60 % are found when half is enough."""
    texts = [" ".join(prose(1000 + i // 2, 300)[(i % 2) * 70 : 300]) for i in range(200)]
    rows = near_copies.group_near_copies(documents(texts), 5, 50).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain.near_copies(dict(enumerate(texts)), 5, 50)


def test_shared_passages_make_no_neighbourhoods(documents):
    """Documents that have most of their passages in common with some others, but few with any one of them."""
    pool = [" ".join(prose(2000 + i, 60)) for i in range(60)]
    texts = [" ".join(random.Random(i).sample(pool, 8) + prose(3000 + i, 120)) for i in range(600)]
    described = near_copies.describe_sets(documents(texts), 5).withColumnRenamed("doc_id", "member")
    hoods = near_copies.neighbourhoods(described.select("member", "tokens", "sketch"), near_copies.matches_for(80))
    assert hoods.count() < 30
