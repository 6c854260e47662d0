"""Cheapest repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation may open with a system turn, and then user and assistant
take turns, the assistant last. Turns can be kept, given the other role, deleted,
or put in where one is missing; every edit has a cost, and the repair with the
least total cost is wanted.

What matters about a turn is only its role and its fault, so a conversation is a
short word over nine letters, its signature. An automaton is built over the
signatures from their ends, and ends that leave the same choices open share one
node, whichever conversation they come from. A node holds, for each state of the
grammar, the cost still to come and the first edits of the best repair from
there on. Both are worked out once per node, so a conversation costs one look-up
for each turn on the way to its start, and one on the way back that reads off
the edits.

A conversation may hold a large share of all turns. Its signature takes one byte
a turn; turns are looked for among earlier ones by a join, and texts stream past
their edits in order, so no task holds a conversation's texts.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.shared import written

SPACE = " \t\n\x0b\x0c\r"
COST = {"D": 4, "I": 3, "K": 0, "R": 3}
# Extra cost of a text that breaks off and stays.
CUT_OFF = 3
# States of the grammar: at the start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# State after a turn that is put in or given another role: a user's, or the assistant's answer to one.
FILLED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Letters of signatures: role (s, u, a, other) times two, plus one if the text is cut off; LOST must go.
LETTERS = {"s": 0, "u": 2, "a": 4}
OTHER, LOST = 6, 8
_ORDER = ["turn", "role", "head", "hash_a", "hash_b"]
_PLAN = (
    "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


class RepairAutomaton:
    """Best repairs of all ends of signatures seen so far."""

    def __init__(self):
        self.nodes: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.steps: dict[tuple[int, int], int] = {}
        self.end = self._node({START: (0, "", None), ASSISTANT: (0, "", None)})

    def _node(self, choices: dict[int, tuple]) -> int:
        """Number of the node with these choices (cost, edits, next state) and those that open with new turns."""
        for _ in FILLED:
            for state, filled in enumerate(FILLED):
                if filled in choices:
                    cost, edits, then = choices[filled]
                    # At equal cost the edits that come first in the alphabet win.
                    choices[state] = min(choices.get(state, (1 << 30,)), (cost + COST["I"], "I" + edits, then))
        least = min(cost for cost, _, _ in choices.values())
        node = tuple((choices[s][0] - least, *choices[s][1:]) for s in range(len(FILLED)))
        if node not in self.numbers:
            self.numbers[node] = len(self.nodes)
            self.nodes.append(node)
        return self.numbers[node]

    def before(self, letter: int, rest: int) -> int:
        """The node of an end that has one more ``letter`` in front of that of node ``rest``."""
        found = self.steps.get((letter, rest))
        if found is None:
            costs = [cost for cost, _, _ in self.nodes[rest]]
            choices = {s: (COST["D"] + costs[s], "D", s) for s in range(len(FILLED))}
            if letter != LOST:
                extra = CUT_OFF * (letter & 1)
                for state, then in FOLLOWS.get("sua?"[letter >> 1], {}).items():
                    choices[state] = min(choices[state], (extra + costs[then], "K", then))
                for state, then in enumerate(FILLED):
                    choices[state] = min(choices[state], (COST["R"] + extra + costs[then], "R", then))
            found = self.steps[letter, rest] = self._node(choices)
        return found

    def best(self, signature: bytes) -> tuple[int, str]:
        """Cost and edits of the best repair."""
        path, node = array("L"), self.end
        for letter in reversed(signature):
            node = self.before(letter, node)
            path.append(node)
        cost, audit, state = 0, [], START
        for letter, node in zip(signature, reversed(path), strict=True):
            _, edits, state = self.nodes[node][state]
            audit.append(edits)
            if letter & 1 and edits[-1] != "D":
                cost += CUT_OFF
        audit = "".join(audit) + self.nodes[self.end][state][1]
        return cost + sum(audit.count(edit) * price for edit, price in COST.items()), audit


class _Conversation:
    """What is known of a conversation while its turns go by in order."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.signature = bytearray()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = 0
        self.first = self.last = None
        self.turns = 0
        self.before = None

    def add(self, turn, role: str, fault: str | None, same: tuple) -> None:
        initial = role[:1]
        if self.before is not None:
            self.illegal += self.before[0] + initial not in ("su", "ua", "au")
            if fault != "blank" and self.before[1:] == (turn, same):
                fault = "duplicate"
        self.before = (initial, turn, same)
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first = turn if self.first is None else self.first
            self.last = turn
        lost = fault in ("blank", "duplicate")
        self.signature.append(LOST if lost else LETTERS.get(initial, OTHER) + (fault == "truncated"))

    def row(self, automaton: RepairAutomaton) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return self.conv_id, gaps, *self.faults.values(), self.illegal, *automaton.best(bytes(self.signature))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton, current, rows = RepairAutomaton(), None, []

    def packed() -> pa.RecordBatch:
        names = [c.split()[0] for c in _PLAN.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "fault", "hash_a", "hash_b"))
        for conv_id, turn, role, fault, hash_a, hash_b in zip(*columns, strict=True):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    rows.append(current.row(automaton))
                current = _Conversation(conv_id)
            if role is not None:
                current.add(turn, role, fault, (hash_a, hash_b))
        if rows:
            yield packed()
            rows = []
    if current is not None:
        rows.append(current.row(automaton))
        yield packed()


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with what orders them: number, role, text (its start, then hashes). Null role and text are one space."""
    found = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    return found.select(
        "*", F.substring("text", 1, 24).alias("head"), F.xxhash64("role", "text").alias("hash_a"),
        F.xxhash64("text", F.lit(1), "role").alias("hash_b"),
    )


def repair_plans(conversations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    ``conversations`` has ``conv_id, turn, role, text``. Turns are taken by number,
    those without one first, equal ones by role and text. Returns ``conv_id``;
    ``gaps``, numbers missing between the first and the last; ``blank``,
    ``duplicate`` (role and text occurred before) and ``truncated`` (no mark at the
    end) turns, of which only the first fault counts; ``illegal`` neighbours; the
    ``cost``; and ``audit``, the initials of the edits Keep, Rerole, Delete and
    Insert. Conversations of which only ``known`` has the ``conv_id`` are empty.
    """
    turns = _turns(conversations)
    body = F.rtrim("text", F.lit(SPACE))
    number = F.coalesce("turn", F.lit(-(1 << 63)))
    firsts = written(turns.groupBy("conv_id", "hash_a", "hash_b").agg(F.min(number).alias("first")), "first-turns")
    fault = (
        F.when(body == "", "blank")
        .when(F.col("first") < number, "duplicate")
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    marked = turns.join(firsts, ["conv_id", "hash_a", "hash_b"]).select("conv_id", *_ORDER, fault.alias("fault"))
    if known is not None:
        marked = marked.unionByName(known.select("conv_id").where("conv_id IS NOT NULL").distinct(), allowMissingColumns=True)
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER).mapInArrow(_plan, _PLAN.format(id=id_type))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns, from each conversation's edits followed by its turns in order."""
    current, audit, at, state, place = None, "", 0, START, 0
    out: tuple[list, ...] = ([], [], [], [])
    id_type = pa.int64()

    def put(role: str, text: str) -> None:
        nonlocal place
        for column, value in zip(out, (current, place, role, text), strict=True):
            column.append(value)
        place += 1

    def fill() -> None:
        nonlocal at, state
        while audit[at : at + 1] == "I":
            state = FILLED[state]
            put(ROLES[state], "")
            at += 1

    def packed() -> pa.RecordBatch:
        types = (id_type, pa.int64(), pa.string(), pa.string())
        made = pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(out, types, strict=True)], names=["conv_id", "place", "role", "text"]
        )
        for column in out:
            column.clear()
        return made

    for batch in batches:
        id_type = batch.column("conv_id").type
        columns = (batch.column(c) for c in ("conv_id", "audit", "role", "text"))
        for conv_id, edits, role, text in zip(*columns, strict=True):
            if edits.is_valid:
                fill()
                current, audit, at, state, place = conv_id.as_py(), edits.as_py(), 0, START, 0
                continue
            fill()
            edit = audit[at]
            at += 1
            if edit == "K":
                state = FOLLOWS[role.as_py()[0]][state]
                put(role.as_py(), text.as_py())
            elif edit == "R":
                state = FILLED[state]
                put(ROLES[state], text.as_py())
        yield packed()
    fill()
    yield packed()


def repaired(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits in ``plans``: ``conv_id, place, role, text``.

    Each conversation lies in one partition, in order.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    edits = plans.select("conv_id", "audit")
    both = edits.unionByName(_turns(conversations), allowMissingColumns=True)
    return (
        both.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER)
        .select("conv_id", "audit", "role", "text")
        .mapInArrow(_apply, f"conv_id {id_type}, place long, role string, text string")
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each conversation's repaired turns, which come in order."""
    current, sha, id_type = None, None, pa.int64()
    ids, digests = [], []

    def packed() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(digests, pa.string())], ["conv_id", "sha"])
        ids.clear()
        digests.clear()
        return made

    def finish() -> None:
        if sha is not None:
            ids.append(current)
            digests.append(sha.hexdigest())

    for batch in batches:
        id_type = batch.column("conv_id").type
        for conv_id, place, role, text in zip(*batch.columns, strict=True):
            if place.as_py() == 0:
                finish()
                current, sha = conv_id.as_py(), hashlib.sha256()
            else:
                sha.update(b"\n")
            sha.update(f"{role.as_py()}:{text.as_py()}".encode())
        yield packed()
    finish()
    yield packed()


def repair_digests(conversations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``repair_plans`` with ``repaired_sha256``, the digest of each repaired conversation.

    It covers the turns as ``role:text``, joined by line breaks.
    """
    plans = written(repair_plans(conversations, known), "repair-plans")
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    digests = repaired(conversations, plans).mapInArrow(_digest, f"conv_id {id_type}, sha string")
    empty = hashlib.sha256().hexdigest()
    return plans.join(digests, "conv_id", "left").select(
        *plans.columns, F.coalesce("sha", F.lit(empty)).alias("repaired_sha256")
    )
