"""Repair of the structure of conversations, by the cheapest edits.

A conversation should be an optional system turn, then user and assistant turns in
alternation, ending with the assistant. Blank and repeated turns must go, truncated ones
cost extra to keep. Turns are kept, given another role, deleted, or inserted; the
cheapest sequence of edits wins, and of equal ones the first in the alphabet.

Costs to the end of a conversation are four numbers a turn, one for each state of the
grammar, worked out backwards. A conversation may be too long for one task, so its turns
are sorted across tasks and each task's share is a chunk:

1. Every chunk starts from a speculative vector of costs, as if the conversation ended there.
2. Fix-up passes hand each chunk the true vector of the next one. Such vectors soon differ
   from the speculative ones by a constant only; from there on all earlier costs keep their
   differences, so the pass stops there. Passes end when no chunk changes.
3. Chunks are traced from each state they may be entered in, which settles where the next
   one is entered; then all chunks write their edits at once.

Only a task's first and last conversation can reach into another task, so what the driver
sees is at most two short records a task.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlane.llm.common import sorted_groups
from freshlane.session import checkpoint_root

BLANKS = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
EDIT_COSTS = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}
# States: nothing yet, after system, after user, after assistant. The role that may come next, and where it leads.
EXPECTED = ("user", "user", "assistant", "user")
LEADS_TO = (2, 2, 3, 2)
# Costs at the end: a user turn lacks its answer, a lone system turn lacks both.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
ROW = "conv_id long, turn long, role string, fault string, place long, edit string, new_role string, new_text string"

Costs = tuple[int, int, int, int]


def next_state(state: int, initial: str) -> int | None:
    """Where keeping a turn with this initial leads, if it may stand here."""
    if initial == EXPECTED[state][0]:
        return LEADS_TO[state]
    return 1 if initial == "s" and state == 0 else None


def choices(initial: str, fault: str | None, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in alphabetical order: edit, cost and next state."""
    found = [(DELETE, DELETE_COST, state)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        kept = next_state(state, initial)
        if kept is not None:
            found.append((KEEP, extra, kept))
        found.append((REROLE, REROLE_COST + extra, LEADS_TO[state]))
    return found


@lru_cache(None)
def step_back(initial: str, fault: str | None, after: Costs) -> tuple[Costs, int]:
    """Costs before a turn from those after it, less their minimum, and that minimum."""
    costs = [min(cost + after[to] for _, cost, to in choices(initial, fault, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT_COST + costs[LEADS_TO[state]]) for state, cost in enumerate(costs)]
    least = min(costs)
    return tuple(cost - least for cost in costs), least


@lru_cache(None)
def step_ahead(initial: str, fault: str | None, after: Costs, state: int) -> tuple[str, int]:
    """The cheapest edits up to and including a turn, first in the alphabet, and the state they lead to."""
    before, least = step_back(initial, fault, after)
    edits = ""
    while True:
        left = before[state] + least
        options = choices(initial, fault, state) + [(INSERT, INSERT_COST, LEADS_TO[state])]
        for edit, cost, to in sorted(options):
            if left == cost + (before[to] + least if edit == INSERT else after[to]):
                edits, state = edits + edit, to
                break
        if edit != INSERT:
            return edits, state


def start_costs(turns: list[tuple[str, str | None]], end: Costs, old_end: Costs | None = None, old_start: Costs | None = None) -> Costs:
    """Costs at a chunk's start up to a constant; known once they agree with those from ``old_end``."""
    costs, old = end, old_end
    for initial, fault in reversed(turns):
        if costs == old:
            return old_start
        costs = step_back(initial, fault, costs)[0]
        old = old and step_back(initial, fault, old)[0]
    return costs


def trace(turns: list[tuple[str, str | None]], end: Costs, state: int) -> tuple[list[str], int]:
    """Edits of each turn, insertions before it included, and the state after the chunk."""
    after = [end]
    for initial, fault in reversed(turns[1:]):
        after.append(step_back(initial, fault, after[-1])[0])
    edits = []
    for (initial, fault), costs in zip(turns, reversed(after)):
        edit, state = step_ahead(initial, fault, costs, state)
        edits.append(edit)
    return edits, state


def faults(text: Column, again: Column) -> Column:
    """The first fault of a turn: blank, duplicate, truncated or none."""
    end = F.rtrim(text, F.lit(BLANKS))
    return (
        F.when(F.length(end) == 0, "blank").when(again, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    )


def sorted_turns(conversations: DataFrame, partitions: int | None) -> DataFrame:
    """Turns with the first turn that says the same, in order of conversation, turn, role and text across all tasks."""
    turns = conversations.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("said", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    # Nulls come first, so a null turn is told apart from the smallest number.
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeated = turns.groupBy("conv_id", "said").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    marked = turns.join(repeated.drop("n"), ["conv_id", "said"], "left").withColumn(
        "later", F.coalesce(place > F.col("first"), F.lit(False))
    )
    # Equal turns share the start of their text, so they stay in one task.
    keys = [F.col("conv_id"), F.col("turn"), F.col("role"), F.left("text", F.lit(32))]
    spread = marked.repartitionByRange(partitions, *keys) if partitions else marked.repartitionByRange(*keys)
    return spread.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "turn", "role", "text", "said", "later")


def with_faults(rows: DataFrame) -> DataFrame:
    """Sorted turns with their task and first fault, duplicates of the same number aside."""
    return rows.select("*", F.spark_partition_id().alias("task"), faults(F.col("text"), F.col("later")).alias("fault"))


def neighbour_faults(said: list[str], found: list[str | None]) -> list[str | None]:
    """Faults, with equal turns of the same number made duplicates of the first of them."""
    return [
        "duplicate" if i and said[i] == said[i - 1] and fault != "blank" else fault for i, fault in enumerate(found)
    ]


def turn_kinds(chunk: pa.Table) -> list[tuple[str, str | None]]:
    """Initial of the role, if it can matter, and fault of every turn of a chunk."""
    found = neighbour_faults(chunk.column("said").to_pylist(), chunk.column("fault").to_pylist())
    initials = (role[:1] for role in chunk.column("role").to_pylist())
    return [(initial if initial in "sua" else "", fault) for initial, fault in zip(initials, found)]


def each_chunk(
    rows: DataFrame, work: Callable[[pa.Table, int, int], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Rows from a function of a chunk, its task and its conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in sorted_groups(batches, ["conv_id"]):
            yield from work(chunk, chunk.column("task")[0].as_py(), chunk.column("conv_id")[0].as_py())

    return rows.mapInArrow(run, schema)


def split_conversations(rows: DataFrame) -> dict[int, list[int]]:
    """Tasks of each conversation that reaches over several, in order: at most one conversation for each border."""
    ends = rows.groupBy("task").agg(F.min("conv_id").alias("low"), F.max("conv_id").alias("high")).orderBy("task").collect()
    tasks: dict[int, list[int]] = {}
    for row in ends:
        for conv_id in {row.low, row.high}:
            tasks.setdefault(conv_id, []).append(row.task)
    return {conv_id: held for conv_id, held in tasks.items() if len(held) > 1}


def settle(rows: DataFrame, split: dict[int, list[int]]) -> dict[tuple[int, int], tuple[Costs, int]]:
    """Costs after each chunk of the split conversations, and the state it is entered in."""
    narrow = rows.where(F.col("conv_id").isin(list(split))).select("conv_id", "task", "role", "said", "fault")
    chunks = [(conv_id, task) for conv_id, tasks in split.items() for task in tasks]
    follower = {(conv_id, a): (conv_id, b) for conv_id, tasks in split.items() for a, b in zip(tasks, tasks[1:])}
    ends: dict[tuple[int, int], Costs] = {}
    starts: dict[tuple[int, int], Costs] = {}
    waiting = dict.fromkeys(chunks, AT_END)
    while waiting:
        def rerun(chunk: pa.Table, task: int, conv_id: int, ends=ends, starts=starts, waiting=waiting) -> Iterator[pa.RecordBatch]:
            key = conv_id, task
            if key in waiting:
                found = start_costs(turn_kinds(chunk), waiting[key], ends.get(key), starts.get(key))
                yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "task": task, "costs": list(found)}])

        found = each_chunk(narrow, rerun, "conv_id long, task long, costs array<long>").collect()
        ends = ends | waiting
        starts = starts | {(row.conv_id, row.task): tuple(row.costs) for row in found}
        waiting = {key: starts[after] for key, after in follower.items() if ends[key] != starts[after]}

    def trace_all(chunk: pa.Table, task: int, conv_id: int) -> Iterator[pa.RecordBatch]:
        kinds = turn_kinds(chunk)
        left = [trace(kinds, ends[conv_id, task], state)[1] for state in range(4)]
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "task": task, "left": left}])

    left = {(row.conv_id, row.task): row.left for row in each_chunk(narrow, trace_all, "conv_id long, task long, left array<long>").collect()}
    settled = {}
    for conv_id, tasks in split.items():
        state = 0
        for task in tasks:
            settled[conv_id, task] = ends[conv_id, task], state
            state = left[conv_id, task][state]
    return settled


def repair_conversations(conversations: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every edit of every conversation, in order of ``place``.

    conv_id, turn, role and fault describe the turn as given; edit is K (keep), R (another
    role), D (delete) or I (insert, without a turn); new_role and new_text are what stands
    afterwards, null for deleted turns.

    Rows without a conversation are left out. Turns are taken by number, null first; equal
    numbers by role and text. A null role or
    text is read as one space: such a text is blank, such a role belongs to nobody. Roles
    count by their initial. A turn is a duplicate if an earlier one has the same role and
    text. ``partitions`` is the number of tasks that share the turns (default: Spark's own).
    """
    checkpoint_root(conversations.sparkSession)
    # A checkpoint keeps the tasks' shares and their order, which a written table would not.
    rows = with_faults(sorted_turns(conversations, partitions).checkpoint())
    split = split_conversations(rows)
    settled = settle(rows, split) if split else {}
    last = {conv_id: tasks[-1] for conv_id, tasks in split.items()}

    def write(chunk: pa.Table, task: int, conv_id: int) -> Iterator[pa.RecordBatch]:
        kinds = turn_kinds(chunk)
        end, state = settled.get((conv_id, task), (AT_END, 0))
        edits, after = trace(kinds, end, state)
        places = count(task << 33)
        out = []
        texts, roles, turns = (chunk.column(name) for name in ("text", "role", "turn"))

        def add(edit: str, turn=None, role=None, fault=None, new_role=None, new_text=None) -> None:
            out.append((conv_id, turn, role, fault, next(places), edit, new_role, new_text))

        for i, (group, (_, fault)) in enumerate(zip(edits, kinds)):
            for edit in group:
                wanted = EXPECTED[state]
                role = roles[i].as_py()
                if edit == INSERT:
                    add(edit, new_role=wanted, new_text="")
                elif edit == DELETE:
                    add(edit, turns[i].as_py(), role, fault)
                    continue
                else:
                    add(edit, turns[i].as_py(), role, fault, role if edit == KEEP else wanted, texts[i].as_py())
                state = next_state(state, role[:1]) if edit == KEEP else LEADS_TO[state]
            if len(out) >= 1000:
                yield batch_of(out)
                out.clear()
        if last.get(conv_id, task) == task:
            while AT_END[after]:
                add(INSERT, new_role=EXPECTED[after], new_text="")
                after = LEADS_TO[after]
        if out:
            yield batch_of(out)

    return each_chunk(rows, write, ROW)


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    names = [field.split()[0] for field in ROW.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def summarise(edits: DataFrame) -> DataFrame:
    """One row a conversation: what was wrong with it, and cost, list of edits and digest of its repair.

    ``gaps`` counts numbers missing between the first and the last turn, ``illegal`` the
    neighbours that may not follow each other. Turns stream through the task of their
    conversation one by one, since a digest has to be computed in order.
    """
    in_order = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.result())
                    current = Summary(conv_id)
                current.add(*row)
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.result()])

    return in_order.select("conv_id", "turn", "role", "fault", "edit", "new_role", "new_text").mapInArrow(
        run,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )


class Summary:
    """Running totals of one conversation."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.numbers = 0
        self.first = self.last = self.before = None
        self.audit = io.StringIO()
        self.digest = hashlib.sha256()
        self.line_break = b""

    def add(self, turn: int | None, role: str | None, fault: str | None, edit: str, new_role: str | None, new_text: str | None) -> None:
        self.audit.write(edit)
        self.cost += EDIT_COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if edit != DELETE:
            self.digest.update(self.line_break + f"{new_role}:{new_text}".encode())
            self.line_break = b"\n"
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1

    def result(self) -> dict[str, object]:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {
            "conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
            "audit": self.audit.getvalue(), "repaired_sha256": self.digest.hexdigest(),
        }
