"""Repair of the structure of conversations by the cheapest edits of their messages.

A conversation is sound if it is empty, or if it begins with a system message or
none and then alternates between user and assistant, the assistant last. The
cheapest edits are found by iterative-deepening A*: a depth-first search tries
edits in ASCII order of their letters under a bound on the cost, which grows
until a path is accepted. A table keeps, for each state that has failed, what it
costs at least from there on, so no state fails twice under the same bound.

Texts never go to the search, and they are never held: the edits of a
conversation go ahead of its messages in the stream that applies them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: Rows solved at a time, from the end of a conversation: the search then grows with its length, not with the square.
STRETCH = 64

# What was said last: nothing, or a message of the system, the user or the assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_TURN = [_USER, _USER, _ASSISTANT, _USER]
_NAMES = ["", "system", "user", "assistant"]
#: What follows the last row to close a conversation, and its cost.
_CLOSING = ["", INSERT * 2, INSERT, ""]

#: A row is one letter: who speaks (0 others), plus 4 if the text breaks off; or one that has to go.
_GONE = 8
_LETTERS = "osuaOSUA-"


def _moves(row: int, state: int) -> list[tuple[str, int, int, int]]:
    """The edits at a row in ASCII order, with their cost, the rows they use up, and what was then said last."""
    moves = [(DELETE, DELETE_COST, 1, state), (INSERT, INSERT_COST, 0, _TURN[state])]
    if row != _GONE:
        who, extra = row % 4, TRUNCATED_COST * (row >= 4)
        if who and (who == _TURN[state] or (who == _SYSTEM and state == _START)):
            moves.append((KEEP, extra, 1, who))
        moves.append((REROLE, REROLE_COST + extra, 1, _TURN[state]))
    return moves


_MOVES = {letter: [_moves(row, state) for state in range(4)] for row, letter in enumerate(_LETTERS)}
#: What any way past a row costs at least.
_LEAST = {letter: min(cost for of in moves for _, cost, used, _ in of if used) for letter, moves in _MOVES.items()}


def _search(rows: str, least: list[int], start: int, stop: int) -> tuple[str, int] | None:
    """The first path from node `start` to row `stop` that costs no more than `least` says, and the node it ends in.

    Node 4 * row + state is a row still to edit and what was said last. Failed
    nodes are entered in `least` with the lowest cost that was out of reach.
    """
    path = [(start, least[start], iter(_MOVES[rows[start // 4]][start % 4]), "")]
    while path:
        node, left, moves, _ = path[-1]
        for letter, cost, used, state in moves:
            after = node // 4 * 4 + 4 * used + state
            if cost + least[after] <= left:
                if after >= 4 * stop:
                    return "".join(step[3] for step in path) + letter, after
                path.append((after, left - cost, iter(_MOVES[rows[after // 4]][state]), letter))
                break
        else:
            path.pop()
            least[node] = min(cost + least[node // 4 * 4 + 4 * used + state] for _, cost, used, state in _MOVES[rows[node // 4]][node % 4])
    return None


@lru_cache(maxsize=1 << 15)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits of a conversation; of equally cheap ones, the first in ASCII order."""
    least = [0] * 4 * len(rows) + [INSERT_COST * len(closing) for closing in _CLOSING]
    borders = [*range(0, len(rows), STRETCH), len(rows)]
    for start, stop in zip(borders[-2::-1], borders[:0:-1], strict=True):
        floor = min(least[4 * stop : 4 * stop + 4])
        for at in range(stop - 1, start - 1, -1):
            floor += _LEAST[rows[at]]
            least[4 * at : 4 * at + 4] = [floor] * 4
        for state in range(4 if start else 1):
            while _search(rows, least, 4 * start + state, stop) is None:
                pass
    node, edits = _START, []
    for stop in borders[1:]:
        letters, node = _search(rows, least, node, stop)
        edits.append(letters)
    return least[0], "".join(edits) + _CLOSING[node % 4]


def _messages(messages: DataFrame) -> DataFrame:
    """The columns that matter, with one space for a null role or text."""
    return messages.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))


_ORDER = ["turn", "role", "text"]
_BLANKS = " \t\n\x0b\x0c\r"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(messages: DataFrame) -> DataFrame:
    """Per conversation of `messages` (conv_id, turn, role, text): its faults, and the cheapest edits that repair it.

    Messages follow each other by turn (null first, then by role and text); a
    null role or text is one space. gaps: turns missing between the first and
    the last. The first fault of each message counts: blank, duplicate (role and
    text seen before) or truncated (no `.`, `!` or `?` at the end). illegal:
    neighbours whose roles may not follow each other. audit has a letter for
    each edit: K keep, R give the role that is due, D delete (blank and
    duplicate messages must go), I insert an empty message; cost is their sum.
    """
    trimmed = F.rtrim("text", F.lit(_BLANKS))
    who = F.coalesce(*(F.when(F.col("role").startswith(name[0]), k) for k, name in enumerate(_NAMES) if name), F.lit(0))
    said = F.when(trimmed == "", 2).when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), 1).otherwise(0)
    sorted_rows = _messages(messages).repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER)
    rows = sorted_rows.select("conv_id", "turn", who.cast("byte").alias("who"), said.cast("byte").alias("said"),
                              F.xxhash64("role", "text").alias("same"), F.xxhash64("text", "role").alias("as"))
    kind = messages.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            # a conversation is judged once the next one begins
            if not len(batch):
                continue
            new = _begins(batch.column(0))
            if held and batch.column(0)[0] != held[-1].column(0)[-1]:
                new = np.append(0, new)
            if len(new):
                whole = pa.Table.from_batches([*held, batch.slice(0, new[-1])])
                held = []
                if len(whole):
                    yield _report(whole)
                batch = batch.slice(new[-1])
            held.append(batch)
        if held:
            yield _report(pa.Table.from_batches(held))

    return rows.mapInArrow(run, f"conv_id {kind}, {REPORT}")


def _begins(ids: pa.Array) -> np.ndarray:
    """Where, after the first row, a value differs from the one before it; nulls are alike."""
    if len(ids) < 2:
        return np.zeros(0, np.int64)
    codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.flatnonzero(codes[1:] != codes[:-1]) + 1


def _report(rows: pa.Table) -> pa.RecordBatch:
    """Faults and edits of whole conversations."""
    ids = rows.column(0).combine_chunks()
    who, said, same, other = (rows.column(k).to_numpy() for k in range(2, 6))
    first = np.append(0, _begins(ids))
    conversation = np.repeat(np.arange(len(first)), np.diff(first, append=len(ids)))
    order = np.lexsort((other, same, conversation))
    repeated = np.zeros(len(ids), bool)
    alike = np.all([x[order][1:] == x[order][:-1] for x in (conversation, same, other)], axis=0)
    repeated[order[1:][alike]] = True
    blank, repeated, broken = said == 2, repeated & (said != 2), (said == 1) & ~repeated

    within = np.append(False, conversation[1:] == conversation[:-1])[: len(ids)]
    before = np.append(0, who[:-1])
    legal = ((who == _USER) & ((before == _SYSTEM) | (before == _ASSISTANT))) | ((who == _ASSISTANT) & (before == _USER))
    letters = np.where(blank | repeated, _GONE, who + 4 * broken)
    text = np.frombuffer(_LETTERS.encode(), np.uint8)[letters].tobytes().decode()
    edits = [cheapest_edits(text[start:stop]) for start, stop in zip(first, np.append(first[1:], len(ids)), strict=True)]

    turn = rows.column(1)
    known = turn.is_valid().to_numpy()
    turns = turn.fill_null(0).to_numpy()
    steps = np.where(within & known & np.append(False, known[:-1])[: len(ids)], turns - np.append(0, turns[:-1])[: len(ids)] - 1, 0)
    sums = [np.add.reduceat(x.astype(np.int64), first) for x in (np.maximum(steps, 0), blank, repeated, broken, within & ~legal)]
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(first)), *map(pa.array, sums), pa.array([cost for cost, _ in edits], pa.int64()), pa.array([letters for _, letters in edits], pa.string())],
        names=["conv_id", *(field.split()[0] for field in REPORT.split(", "))])


def apply_repairs(messages: DataFrame, plans: DataFrame, with_text: bool = True) -> DataFrame:
    """The messages of the repaired conversations: conv_id, position, edit, role, text, is_last and digest.

    `plans` has conv_id and audit, as `plan_repairs` gives them for the same
    messages. digest is the SHA-256 of the conversation up to and including the
    message, as lines `role:text`; with is_last it is that of the whole. Without
    `with_text`, only the last message of each conversation is returned, and
    no texts.
    """
    kind = messages.schema["conv_id"].dataType.simpleString()
    edits = plans.select("conv_id", F.lit(0).alias("after"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = edits.unionByName(_messages(messages).withColumn("after", F.lit(1)))
    rows = both.repartition("conv_id").sortWithinPartitions("conv_id", "after", *_ORDER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit = _Audit("")
        for batch in batches:
            out = []
            for conv_id, after, _, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if after:
                    done = audit.edit(role, text)
                else:
                    audit = _Audit(text)
                    done = audit.inserted()
                out += [(conv_id, *row) for row in done if with_text or row[4]]
            if out:
                columns = list(zip(*out, strict=True))
                if not with_text:
                    columns[4] = [None] * len(out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], batch.column(0).type), *map(pa.array, columns[1:4]), pa.array(columns[4], pa.string()), *map(pa.array, columns[5:])],
                    names=["conv_id", "position", "edit", "role", "text", "is_last", "digest"])

    return rows.mapInArrow(run, f"conv_id {kind}, position long, edit string, role string, text string, is_last boolean, digest string")


class _Audit:
    """The edits of one conversation, applied to its messages as they come."""

    def __init__(self, letters: str):
        self.letters, self.at, self.position, self.said = letters, 0, 0, _START
        self.last = len(letters.rstrip(DELETE)) - 1
        self.state = hashlib.sha256()

    def _say(self, letter: str, role: str | None, text: str) -> tuple:
        if role is None:
            self.said = _TURN[self.said]
            role = _NAMES[self.said]
        else:
            self.said = next(k for k, name in enumerate(_NAMES) if name and role[0] == name[0])
        self.state.update(f"{chr(10) if self.position else ''}{role}:{text}".encode())
        row = (self.position, letter, role, text, self.at == self.last, self.state.hexdigest())
        self.position += 1
        self.at += 1
        return row

    def inserted(self) -> list[tuple]:
        """The messages inserted before the next one."""
        rows = []
        while self.letters[self.at : self.at + 1] == INSERT:
            rows.append(self._say(INSERT, None, ""))
        return rows

    def edit(self, role: str, text: str) -> list[tuple]:
        """What becomes of the next message, and the messages inserted after it."""
        letter = self.letters[self.at]
        if letter == DELETE:
            self.at += 1
            return self.inserted()
        return [self._say(letter, role if letter == KEEP else None, text), *self.inserted()]


def repair_report(messages: DataFrame) -> DataFrame:
    """The plan of every conversation, with repaired_sha256, the digest of its repaired messages (null if none is left)."""
    plans = stored(plan_repairs(messages), "repair-plans")
    whole = apply_repairs(messages, plans, with_text=False).select(F.col("conv_id").alias("repaired_id"), F.col("digest").alias("repaired_sha256"))
    return plans.join(whole, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id")
