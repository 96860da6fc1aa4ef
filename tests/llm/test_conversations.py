"""Repair of conversations against a plain search for the cheapest edits."""

import random
from collections import defaultdict

import pytest

from freshlane.llm import conversations
from tests.llm import plain

SCHEMA = "conv_id long, turn int, role string, text string, edit string, task int"


def made_up_turns(seed: int, length: int) -> list[tuple]:
    """Turns made up for the test: missing, repeated and cut ones, odd roles and numbers."""
    chance = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", None, "", "User", "unnamed"]
    texts = ["Yes.", "No!", "Why?", "cut sho", "one.\n", " \t", "", None, "ünd so.", "a. b"]
    out = []
    for turn in range(length):
        role = ("user", "assistant")[turn % 2] if chance.random() < 0.7 else chance.choice(roles)
        text = f"Turn {turn}." if chance.random() < 0.6 else chance.choice(texts)
        out += [(None if chance.random() < 0.05 else turn + chance.randrange(2), role, text)] * chance.choice((1, 1, 1, 1, 2, 0))
    return out


@pytest.mark.parametrize("partitions", [None, 7])
def test_cheapest_repair(spark, partitions):
    rows = [(i, *turn) for i in range(300) for turn in made_up_turns(i, i % 9)]
    # Two conversations so long that several tasks share them; one never lets costs settle early.
    rows += [(150, *turn) for turn in made_up_turns(9, 3000)] + [(1000, i, "system", "cut") for i in range(700)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows] + [(None, 1, "user", "Lost.", "x", 1)], SCHEMA)
    edits = conversations.repair_conversations(table.repartition(5), partitions)
    found = {r[0]: tuple(r)[1:] for r in conversations.summarise(edits).collect()}
    given = defaultdict(list)
    for conv_id, *turn in rows:
        given[conv_id].append(tuple(turn))
    assert found == {conv_id: plain.repaired(turns) for conv_id, turns in given.items()}


def test_repaired_turns_alternate(spark):
    turns = [(1, 0, "system", "Help."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Cut sho"), (1, 5, "user", "Bye.")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    edits = conversations.repair_conversations(table).orderBy("place").collect()
    assert [(r.edit, r.new_role, r.new_text) for r in edits] == [
        ("K", "system", "Help."), ("R", "user", "Hello."), ("D", None, None), ("R", "assistant", "Bye."),
    ]


def test_fix_up_passes_agree_with_one_pass():
    turns = [(role[:1], None) for _, role, _ in made_up_turns(3, 500) if role]
    speculative = conversations.start_costs(turns, conversations.AT_END)
    for end in ((0, 3, 1, 7), (5, 0, 0, 5), (0, 10, 5, 0)):
        assert conversations.start_costs(turns, end, conversations.AT_END, speculative) == conversations.start_costs(turns, end)


def test_no_turns(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversations.summarise(conversations.repair_conversations(table)).count() == 0
