"""Repair of conversations for chat training: the cheapest edits after which roles alternate.

A model learns from ``user, assistant, user, assistant ...``, with at most one
system turn in front.  Turns may be kept (K), given the other role (R), deleted
(D), or inserted empty (I).  Depth-first branch-and-bound finds the cheapest
edits: prefixes wait on an explicit stack, lower bounds on the cost of the
remaining turns cut those that cannot win, and a table of the best prefix per
place and last role cuts those that another one dominates.

Turns are read in the order of ``turn``, nulls first; turns that share a number
are ordered by role and a hash of the text.  Tasks hold about 200 bytes for each
turn of one conversation, but never its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
WHITE_SPACE = " \t\n\v\f\r"
REPAIRS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

# The last edits of a prefix: the edits before, the latest letter, their number.
Path = tuple["Path", str, int] | None


def _following(last: str) -> str:
    """Initial of the role that must follow the role with initial ``last``."""
    return "a" if last == "u" else "u"


def suffix_bounds(roles: list[str], faults: list[str]) -> dict[str, list[int]]:
    """What the turns from each place on cost at least, by the role before them ("" at the start).

    A system turn counts as if an assistant turn stood in its place, which is
    why the bound may lie below the real cost.
    """
    user, done, start = [INSERT], [0], [0]
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        after_user, after_done, at_start = DELETE + user[-1], DELETE + done[-1], DELETE + start[-1]
        if fault not in ("blank", "duplicate"):
            late = CUT_SHORT * (fault == "truncated")
            after_user = min(after_user, late + RELABEL * (role != "a") + done[-1])
            after_done = min(after_done, late + RELABEL * (role != "u") + user[-1])
            if role == "s":
                at_start = min(at_start, late + done[-1])
        user.append(min(after_user, INSERT + after_done))
        done.append(min(after_done, INSERT + after_user))
        start.append(min(at_start, done[-1]))
    return {"u": user[::-1], "a": done[::-1], "s": done[::-1], "": start[::-1]}


def _earlier(one: Path, other: Path) -> bool:
    """Whether the letters of ``one`` come before those of ``other``, compared from where they part."""
    a, b = [], []
    while one is not other:
        if other is None or one is not None and one[2] >= other[2]:
            a.append(one[1])
            one = one[0]
        else:
            b.append(other[1])
            other = other[0]
    return a[::-1] < b[::-1]


def cheapest_edits(roles: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones the first by letters.

    ``roles`` are initials; ``faults`` are ``blank``, ``duplicate``,
    ``truncated`` or empty.  Blank and duplicate turns are always deleted.
    """
    bounds = suffix_bounds(roles, faults)
    stack: list[tuple[int, int, str, Path]] = [(0, 0, "", None)]
    reached: dict[tuple[int, str], tuple[int, Path]] = {}
    best: tuple[int, Path] | None = None

    def wins(cost: int, path: Path, over: tuple[int, Path] | None) -> bool:
        return over is None or cost < over[0] or cost == over[0] and _earlier(path, over[1])

    while stack:
        cost, at, last, path = stack.pop()
        if best and cost + bounds[last][at] > best[0] or not wins(cost, path, reached.get((at, last))):
            continue
        reached[at, last] = cost, path
        if at == len(roles) and last in ("", "a"):
            if wins(cost, path, best):
                best = cost, path
            if cost == bounds[""][0]:
                break  # nothing is cheaper, and equally cheap edits with earlier letters were tried before
            continue
        needed = _following(last)
        edits = [(cost + INSERT, "I", at, needed)]
        if at < len(roles):
            edits.append((cost + DELETE, "D", at + 1, last))
            if faults[at] not in ("blank", "duplicate"):
                late = cost + CUT_SHORT * (faults[at] == "truncated")
                edits.append((late + RELABEL, "R", at + 1, needed))
                if roles[at] == needed or roles[at] == "s" and not last:
                    edits.append((late, "K", at + 1, roles[at]))
        # The most promising edit ends on top of the stack.
        edits.sort(key=lambda e: (e[0] + bounds[e[3]][e[2]], e[1]), reverse=True)
        length = path[2] + 1 if path else 1
        stack += [(spent, place, role, (path, letter, length)) for spent, letter, place, role in edits]
    letters, path = [], best[1]
    while path:
        letters.append(path[1])
        path = path[0]
    return best[0], "".join(reversed(letters))


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns by conversation, each conversation in one partition and in reading order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "digest")


def _prepared(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    read = turns.select(F.col("conv_id").cast("long"), F.lit(1).alias("kind"), F.col("turn").cast("long"), role, text)
    return read.withColumn("digest", F.md5("text"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _repair_of(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
    """The row of ``plan_repairs`` for one conversation."""
    roles, faults, seen = [], [], set()
    first = latest = None
    distinct = 0
    for _, turn, role, end, digest in turns:
        if turn is not None and turn != latest:
            first, latest, distinct = turn if first is None else first, turn, distinct + 1
        known = (role, digest) in seen
        seen.add((role, digest))
        roles.append(role[:1])
        faults.append("blank" if not end else "duplicate" if known else "" if end in ".!?" else "truncated")
    gaps = latest - first + 1 - distinct if distinct else 0
    illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
    return conv_id, gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, *cheapest_edits(roles, faults)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: what is wrong and the cheapest edits.

    Each turn counts under its first fault: ``blank`` (no visible character),
    ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (the
    last visible character does not end a sentence).  ``gaps`` are missing turn
    numbers, ``illegal`` neighbouring roles that may not follow each other.
    ``audit`` has a letter per edit.  Null roles and texts count as empty; rows
    without a ``conv_id`` form one conversation.  Repeated rows are duplicate
    turns.  An empty table gives an empty result; other columns are ignored.
    """

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = REPAIRS.replace(" long", "").replace(" string", "").split(", ")
        kinds = pa.schema([(name, pa.string() if name == "audit" else pa.int64()) for name in names])
        plans = []
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            plans.append(_repair_of(conv_id, rows))
            if len(plans) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*plans), kinds)], schema=kinds)
                plans = []
        if plans:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*plans), kinds)], schema=kinds)

    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1).alias("end")
    narrow = _prepared(turns).select("conv_id", "kind", "turn", "role", end, "digest")
    return _in_order(narrow).drop("kind").mapInArrow(plan, REPAIRS)


def repair_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text``, places from 0.

    ``repairs`` is what ``plan_repairs`` returned for the same turns.  Rows come
    in order, with each conversation in one partition; tasks hold one batch of
    texts at a time.  Conversations that lose all their turns are absent.
    """

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, last, place = None, iter(()), "", 0
        for batch in _batches_and_end(batches):
            out = []

            def add(role: str, text: str) -> None:
                nonlocal last, place
                out.append((conv_id, place, role, text))
                last, place = role[:1], place + 1

            def next_edit() -> str | None:
                """The next edit that uses a turn, after adding the turns to be inserted before it."""
                while (letter := next(edits, None)) == "I":
                    add(ROLES[_following(last)], "")
                return letter

            for own, kind, _, role, text in _rows([batch]) if batch else [(None, 0, None, "", "")]:
                if kind == 0:  # a new conversation begins with its edits
                    next_edit()
                    conv_id, edits, last, place = own, iter(text), "", 0
                    continue
                letter = next_edit()
                if letter != "D":
                    add(role if letter == "K" else ROLES[_following(last)], text)
            if out:
                columns = zip((pa.int64(), pa.int64(), pa.string(), pa.string()), zip(*out), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for kind, values in columns], ["conv_id", "place", "role", "text"])

    heads = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit("").alias("digest"))
    return _in_order(heads.unionByName(_prepared(turns))).drop("digest").mapInArrow(edit, "conv_id long, place long, role string, text string")


def _batches_and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None, when what is left of the last conversation is due."""
    yield from batches
    yield None


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the ``role:text`` lines of each conversation that ``repair_turns`` returned."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            digest = sha256()
            for _, place, role, text in rows:
                digest.update(f"{'\n' if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return repaired.mapInArrow(fold, "conv_id long, sha256 string")
