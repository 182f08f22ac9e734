"""Repairs the order of speakers in conversations at the lowest cost, by generalised LR parsing.

A sound conversation is empty, or has an optional system turn and then pairs of a user's turn and the assistant's answer. The
parser reads the turns in order and follows every way to mend them at once: a turn may be kept, given another speaker or
deleted, and empty turns may be inserted. The ways share a stack. Those that end in the same top can only go on alike, so they
are merged and the cheapest stays; of equally cheap ones, the one whose edits come first in ASCII order.

Edits are written as letters: K(eep), R(erole), D(elete), I(nsert). The letters and the grammar tell each turn's new speaker.

What meets in one task for a conversation are a few bytes for each turn, never its texts: the letters of its edits, which the
result has anyway, take as much room. The texts of repaired turns are fetched by key.

Defined results: turns go by number, NULL first, and those of equal number by role and then by a hash of their text. A turn
without a text is blank. One without a role can't keep it. Rows that are equal in all columns are copies of each other. Conversations
are told apart by ``conv_id``; NULL is one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import map_batches, stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Stack tops of the grammar, and where the turn of a system, user or assistant leads. A pair is reduced with its answer.
START, SYSTEM, USER, PAIRS = range(4)
SHIFTS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIRS}, PAIRS: {"u": USER}}
COMPLETE = (START, PAIRS)
SPEAKERS = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")


class Way(NamedTuple):
    """Cost of a way to mend the turns so far, and its edits since the ways parted."""

    cost: int
    edits: str


def _offer(tops: dict[int, Way], top: int, way: Way) -> None:
    if top not in tops or way < tops[top]:
        tops[top] = way


def _with_insertions(tops: dict[int, Way]) -> dict[int, Way]:
    """Adds what empty turns of users and assistants lead to."""
    waiting = list(tops)
    while waiting:
        top = waiting.pop(0)
        for speaker, after in SHIFTS[top].items():
            way = Way(tops[top].cost + INSERT_COST, tops[top].edits + INSERT)
            if speaker in SPEAKERS and (after not in tops or way < tops[after]):
                tops[after] = way
                waiting.append(after)
    return tops


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of turns, given as role initials and faults."""
    tops, settled = _with_insertions({START: Way(0, "")}), []
    for initial, fault in turns:
        later: dict[int, Way] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for top, (cost, edits) in tops.items():
            _offer(later, top, Way(cost + DELETE_COST, edits + DELETE))
            if fault in (None, "truncated"):
                for speaker, after in SHIFTS[top].items():
                    if speaker == initial:
                        _offer(later, after, Way(cost + extra, edits + KEEP))
                    elif speaker in SPEAKERS:
                        _offer(later, after, Way(cost + extra + REROLE_COST, edits + REROLE))
        tops = _with_insertions(later)
        shared = commonprefix([w.edits for w in tops.values()])
        settled.append(shared)
        tops = {top: Way(w.cost, w.edits[len(shared) :]) for top, w in tops.items()}
    best = min(tops[top] for top in COMPLETE if top in tops)
    return best.cost, "".join(settled) + best.edits


def speakers(turns: list[str], edits: str) -> list[tuple[int | None, str | None]]:
    """The repaired conversation: for each turn the place it had, and its new role or None where it keeps its own."""
    top, place, out = START, 0, []
    for edit in edits:
        if edit != DELETE:
            speaker = turns[place] if edit == KEEP else next(s for s in SHIFTS[top] if s in SPEAKERS)
            out.append((None if edit == INSERT else place, None if edit == KEEP else SPEAKERS[speaker]))
            top = SHIFTS[top][speaker]
        place += edit != INSERT
    return out


def _examine(turns: list[dict]) -> dict:
    """Faults and repair of one conversation, from its distinct turns in order."""
    seen, rows = set(), []
    for turn in turns:
        for _ in range(turn["copies"]):
            text = turn["key"]["role"], turn["key"]["text_hash"]
            fault = "blank" if turn["last"] is None else "duplicate" if text in seen else None if turn["last"] in ".!?" else "truncated"
            seen.add(text)
            rows.append(((text[0] or "")[:1] or " ", fault, turn["key"]))
    initials = [r[0] for r in rows]
    cost, edits = cheapest_edits([r[:2] for r in rows])
    repaired = [{"position": i, "key": None if place is None else rows[place][2], "role": role}
                for i, (place, role) in enumerate(speakers(initials, edits))]
    counts = {fault: sum(r[1] == fault for r in rows) for fault in FAULTS}
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return counts | {"illegal": illegal, "cost": cost, "audit": edits, "repaired": repaired}


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation and the turns of the repaired ones.

    The report has ``conv_id``, missing turn numbers (``gaps``), the turns by their first fault (``blank``, ``duplicate``, ``truncated``),
    neighbours that can't follow each other (``illegal``), and the repair's ``cost`` and edits (``audit``).
    Turns have ``conv_id``, ``position`` from 0, ``role`` and ``text``.
    """
    types = {c: conversations.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    key = F.struct("turn", "role", F.xxhash64("text").alias("text_hash")).alias("key")
    last = F.nullif(F.right(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r")), F.lit(1)), F.lit("")).alias("last")
    # Copies are counted before they meet.
    turns = stored(conversations.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).cast("int").alias("copies")).select("conv_id", key, "text", last, "copies"), "turns")
    number = F.col("key.turn")
    gaps = F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).cast("long").alias("gaps")
    whole = turns.groupBy("conv_id").agg(gaps, F.sort_array(F.collect_list(F.struct("key", "last", "copies"))).alias("turns"))

    key_type = f"struct<turn: {types['turn']}, role: string, text_hash: bigint>"
    counts = ", ".join(f"{c} long" for c in (*FAULTS, "illegal", "cost"))
    schema = f"conv_id {types['conv_id']}, gaps long, {counts}, audit string, repaired array<struct<position: int, key: {key_type}, role: string>>"
    fields = ("conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired")

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_examine(turns) for turns in batch.column("turns").to_pylist()]
            inner = batch.schema.field("turns").type.value_type.field("key").type
            repaired = pa.list_(pa.struct([("position", pa.int32()), ("key", inner), ("role", pa.string())]))
            kinds = {"audit": pa.string(), "repaired": repaired}
            new = (pa.array([f[c] for f in found], kinds.get(c, pa.int64())) for c in fields[2:])
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *new], list(fields))

    examined = stored(map_batches(whole, examine, schema), "conversation-repairs")
    edited = examined.select("conv_id", F.inline("repaired")).withColumn("row", F.struct("conv_id", "key"))
    texts = turns.select(F.struct("conv_id", "key").alias("row"), "text")
    repaired = edited.join(texts, "row", "left").select("conv_id", "position", F.coalesce("role", "key.role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return examined.drop("repaired"), repaired
