"""Repairs the order of roles in conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or nothing at all. Every way to edit a conversation into a
sound one is a path through a graph, whose nodes tell how many turns are read,
how many edits are written and which role came last. An edit weighs one large
integer: its cost in the high digits and its letter in the low ones, at the
place where it stands in the list of edits. The smallest sum is then the
cheapest repair, and among equally cheap ones that whose letters come first in
ASCII order; nothing else decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame

from lexis.llm.conversations import by_conversation, in_order

WHITE_SPACE = " \t\n\v\f\r"
# A turn that is cut off may stay, at a price.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# Digits of the letters of edits (Delete, Insert, Keep, Rerole), in ASCII order; zero fills the places after the last edit.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
# Which role (by its initial) may follow which.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
# Any node reaches what another one of the same turn does by two inserts and a deletion at most.
MOST_BEHIND = 2 * INSERT + DELETE
IN_MEMORY = 32 << 20

SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
EDITS = "conv_id long, place long, edit string, role string, text string"


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cost of the cheapest repair and the letters of its edits.

    ``turns`` are the initial of each role and its fault: blank, duplicate, truncated or none. The integers grow
    with the number of turns, so time grows with its square, by a very small factor.
    """
    width = 2 * len(turns) + 3
    high = 3 * width

    def weight(cost: int, letter: str, place: int) -> int:
        return (cost << high) + (DIGITS[letter] << high - 3 * (place + 1))

    def offer(nodes: dict, place: int, last: str, value: int) -> None:
        if value < nodes.get((place, last), value + 1):
            nodes[place, last] = value

    def with_inserts(nodes: dict) -> dict:
        for _ in range(2):
            for (place, last), value in list(nodes.items()):
                offer(nodes, place + 1, "a" if last == "u" else "u", value + weight(INSERT, "I", place))
        limit = min(nodes.values()) + (MOST_BEHIND + 1 << high)
        return {node: value for node, value in nodes.items() if value < limit}

    nodes = with_inserts({(0, ""): 0})
    for initial, fault in turns:
        after: dict = {}
        for (place, last), value in nodes.items():
            offer(after, place + 1, last, value + weight(DELETE, "D", place))
            if fault in ("blank", "duplicate"):
                continue
            extra = CUT_OFF if fault == "truncated" else 0
            if initial and initial in FOLLOWS[last]:
                offer(after, place + 1, initial, value + weight(extra, "K", place))
            offer(after, place + 1, "a" if last == "u" else "u", value + weight(extra + REROLE, "R", place))
        nodes = with_inserts(after)
    best = min(value for (_, last), value in nodes.items() if last in COMPLETE)
    letters = format(best & (1 << high) - 1, f"0{width}o").rstrip("0")
    return best >> high, letters.translate({ord(str(digit)): letter for letter, digit in DIGITS.items()})


@dataclass
class Conversation:
    """One conversation's turns: small facts in memory, texts in a file once they are many."""

    conv_id: int | None
    roles: list[str] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    faults: list[str] = field(default_factory=list)
    gaps: int = 0

    def read(self, rows: Iterator[tuple], texts: SpooledTemporaryFile) -> None:
        seen, numbers, first, last = set(), 0, None, None
        for _, turn, role, text in rows:
            role, data = role or "", (text or "").encode()
            said = (text or "").strip(WHITE_SPACE)
            key = hashlib.blake2b(role.encode() + b"\0" + data, digest_size=16).digest()
            fault = "blank" if not said else "duplicate" if key in seen else "truncated" if said[-1] not in ".!?" else ""
            seen.add(key)
            self.roles.append(role)
            self.sizes.append(texts.write(data))
            self.faults.append(fault)
            if turn is not None:
                numbers += turn != last
                first, last = turn if first is None else first, turn
        self.gaps = last - first + 1 - numbers if numbers else 0

    def edits(self, audit: str, texts: SpooledTemporaryFile) -> Iterator[tuple[str, str, bytes]]:
        """(letter, role, text) of every edit in order; a deleted turn is given as it was."""
        texts.seek(0)
        turns, last = zip(self.roles, self.sizes), ""
        for letter in audit:
            role, data = "", b""
            if letter != "I":
                role, size = next(turns)
                data = texts.read(size)
            if letter in "IR":
                role = "assistant" if last == "u" else "user"
            last = last if letter == "D" else role[0]
            yield letter, role, data


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, int, str, Iterator]]:
    for conv_id, rows in by_conversation(batches):
        with SpooledTemporaryFile(max_size=IN_MEMORY) as texts:
            found = Conversation(conv_id)
            found.read(rows, texts)
            cost, audit = cheapest_edits([(role[:1], fault) for role, fault in zip(found.roles, found.faults)])
            yield found, cost, audit, found.edits(audit, texts)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, most_rows: int = 4096, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(waiting) == most_rows or size > most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*waiting), schema.types)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*waiting), schema.types)], schema=schema)


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in schema.split(", "))])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit that repairs a conversation: conv_id, place, edit, role, text.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Rows whose edit is not ``D`` are the
    repaired conversation, in the order of place (from 0). Inserted turns have an empty text. A null role or text is
    taken as empty, so a null text is deleted as blank; a repeated turn is deleted as a duplicate. A null conv_id
    is a conversation of its own.
    """

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (found.conv_id, place, letter, role, data.decode())
            for found, _, _, repaired in _repaired(batches)
            for place, (letter, role, data) in enumerate(repaired)
        )
        yield from _in_batches(rows, _arrow(EDITS))

    return in_order(turns).mapInArrow(edits, EDITS)


def summarise_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how it is repaired, one row each.

    Takes the same rows as ``repair_conversations``. gaps counts missing turn numbers; blank, duplicate and
    truncated count turns by their first fault; illegal counts neighbours whose roles may not follow each other.
    cost and audit are the cost and the letters of the cheapest repair, and repaired_sha256 is the digest of the
    repaired turns, written ``role:text`` on lines of their own.
    """

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for found, cost, audit, repaired in _repaired(batches):
                digest, between = hashlib.sha256(), b""
                for letter, role, data in repaired:
                    if letter != "D":
                        digest.update(between + role.encode() + b":")
                        digest.update(data)
                        between = b"\n"
                initials = [role[:1] for role in found.roles]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                counts = [found.faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
                yield found.conv_id, found.gaps, *counts, illegal, cost, audit, digest.hexdigest()

        yield from _in_batches(rows(), _arrow(SUMMARY))

    return in_order(turns).mapInArrow(summary, SUMMARY)
