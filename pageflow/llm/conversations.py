"""Repair of conversations whose turns were lost, emptied, cut short or repeated.

A sound conversation is empty, or has an optional system turn and then user and assistant
turns in alternation, ending with the assistant. Broken ones are aligned with every such
sequence of roles that could be cheapest; the alignment's edits are the repair.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, CUT_SHORT = 4, 3, 3, 3
#: Turns aligned at once; longer conversations are aligned piece by piece.
PIECE = 24
ROLES = {"s": "system", "u": "user", "a": "assistant"}
FOLLOWER = {"": "u", "s": "u", "u": "a", "a": "u"}
WHITE = " \t\n\x0b\x0c\r"

AUDIT_SCHEMA = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                "illegal bigint, cost bigint, audit string")


def role_sequences(before: str, last: str, length: int) -> Iterator[str]:
    """Initials of the allowed roles that follow ``before`` over ``length`` turns and end with ``last``."""
    if length == 0:
        if before == last:
            yield ""
        return
    for start in ["s", ""] if before == "" else [""]:
        roles = start
        while len(roles) < length:
            roles += FOLLOWER[roles[-1:] or before]
        if roles[-1] == last:
            yield roles


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits from ``turns`` to ``target``, the least in ASCII among equals, if
    they cost at most ``limit``.

    Each turn is its role's initial (upper case: cut short), ``o`` for another role or
    ``x`` if it must go. The table of costs is filled only within the band of diagonals
    that ``limit`` can pay for.
    """
    n, m = len(turns), len(target)
    least = DELETE * max(n - m, 0) + INSERT * max(m - n, 0)
    if least > limit:
        return None
    spare = (limit - least) // (DELETE + INSERT)
    low, high = min(0, n - m) - spare, max(0, n - m) + spare
    never = limit + 1
    costs = [[never] * (m + 2) for _ in range(n + 2)]  # from turn i and target role j to both ends

    def steps(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        turn = turns[i:i + 1]
        if turn:
            yield "D", i + 1, j, DELETE
        if j < m and target[j] != "s":
            yield "I", i, j + 1, INSERT
        if j < m and turn and turn != "x":
            late = CUT_SHORT if turn.isupper() else 0
            if turn.lower() == target[j]:
                yield "K", i + 1, j + 1, late
            elif target[j] != "s":
                yield "R", i + 1, j + 1, REROLE + late

    for i in range(n, -1, -1):
        for j in range(min(m, i - low), max(0, i - high) - 1, -1):
            costs[i][j] = 0 if (i, j) == (n, m) else min(
                (costs[a][b] + price for _, a, b, price in steps(i, j)), default=never)
    if costs[0][0] > limit:
        return None
    i, j, audit = 0, 0, ""
    while (i, j) != (n, m):
        edit, i, j = next((e, a, b) for e, a, b, price in steps(i, j) if costs[a][b] + price == costs[i][j])
        audit += edit
    return costs[0][0], audit


@lru_cache(maxsize=200_000)
def cheapest(turns: str, before: str, last: str) -> tuple[int, str] | None:
    """The cheapest edits that carry on after role ``before`` and end with role ``last``.

    Lengths are tried from the likeliest on; the best cost so far limits the others."""
    gone = turns.count("x")
    stay = len(turns) - gone

    def bound(length: int) -> int:
        return DELETE * (gone + max(stay - length, 0)) + INSERT * max(length - stay, 0)

    best = None
    for length in sorted(range(2 * len(turns) + 4), key=bound):
        if best and bound(length) > best[0]:
            break
        for target in role_sequences(before, last, length):
            found = align(turns, target, best[0] if best else DELETE * len(turns) + INSERT * length)
            best = min(best or found, found) if found else best
    return best


def repair(pieces: Iterator[str]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation given in pieces.

    Between pieces only the last role matters, so the best edits up to each are kept. Of
    two equally dear edit lists for the same turns none begins the other, so that the
    least of a whole consists of least parts."""
    best, piece = {"": (0, "")}, next(pieces, "")
    while True:
        following = next(pieces, None)
        reached = {}
        for last in ("", "a") if following is None else FOLLOWER:
            ways = [(cost + found[0], audit + found[1]) for before, (cost, audit) in best.items()
                    if (found := cheapest(piece, before, last))]
            if ways:
                reached[last] = min(ways)
        if following is None:
            return min(reached.values())
        best, piece = reached, following


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Sorted rows as (conversation, its rows), read as a stream."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return groupby(rows, key=lambda row: row[0])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 100
        if size > 4_000_000:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def _audit(rows: Iterator[tuple]) -> tuple:
    """The figures of one conversation from its turns (id, number, role's initial, fault) in order."""
    found, first, last, before = Counter(), None, None, None

    def pieces():
        nonlocal first, last, before
        piece = ""
        for _, turn, initial, fault in rows:
            if turn is not None and turn != last:
                first, last = turn if first is None else first, turn
                found["numbers"] += 1
            found[fault] += 1
            found["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if len(piece) == PIECE:
                yield piece
                piece = ""
            role = initial if initial in ROLES else "o"
            piece += "x" if fault in ("blank", "duplicate") else role.upper() if fault else role
        yield piece

    cost, audit = repair(pieces())
    gaps = 0 if first is None else last - first + 1 - found["numbers"]
    return gaps, found["blank"], found["duplicate"], found["truncated"], found["illegal"], cost, audit


def _edit(audit: str, rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits."""
    before = ""
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(rows)[2:4]
        if edit == "D":
            continue
        before = role[:1] if edit == "K" else FOLLOWER[before]
        yield role if edit == "K" else ROLES[before], text


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault: no text,
    role and text of an earlier turn, or an end without ``.``, ``!`` or ``?``. ``gaps``
    counts the turn numbers missing in between, ``illegal`` the neighbours whose roles
    must not follow each other. ``audit`` has a letter for each edit of the cheapest
    repair, in order: Keep, Delete (4; blank and duplicate turns must go), Rerole (3) or
    Insert an empty turn (3); a truncated turn that stays adds 3 to ``cost``. Equally
    cheap repairs go by ASCII order. NULL roles and texts count as a space, other
    columns are ignored, and turns with equal numbers go by role and text.

    Only a few bytes of each turn are shuffled. A conversation is read as a stream, so
    that its length is bounded by its ``audit`` alone.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])

    def audits(batches):
        return _batches(((conversation, *_audit(rows)) for conversation, rows in _by_conversation(batches)), schema)

    rows = _filled(turns)
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    narrow = rows.select("conv_id", "turn", "role", F.substring("text", 1, 32).alias("head"), F.md5("text").alias("same"),
                         end.alias("end")).repartition("conv_id")
    copy = "row_number() over (partition by conv_id, role, same order by turn nulls first) > 1"
    fault = (F.when(F.col("end") == "", "blank").when(F.expr(copy), "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated"))
    return (narrow.withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "head", "same",
                                  F.desc_nulls_first("fault"))
            .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
            .mapInArrow(audits, AUDIT_SCHEMA))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits in ``audits`` (from :func:`audit_conversations` for the
    same ``turns``): ``conv_id``, ``place`` from 1, ``role``, ``text``. Conversations left
    without turns are absent. Each partition holds whole conversations in order."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edit(batches):
        return _batches(((conversation, place, *turn) for conversation, rows in _by_conversation(batches)
                         for place, turn in enumerate(_edit(next(rows)[4], rows), 1)), schema)

    rows = _filled(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select("conv_id", *(F.lit(None).alias(c) for c in ("turn", "role", "text")), "audit")
    return (heads.union(rows).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role",
                                  F.substring("text", 1, 32), F.md5("text"))
            .mapInArrow(edit, "conv_id bigint, place bigint, role string, text string"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the ``role:text`` lines of each of :func:`repaired_turns`' conversations."""
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def digest(batches):
        def digests():
            for conversation, rows in _by_conversation(batches):
                whole = hashlib.sha256()
                for _, place, role, text in rows:
                    whole.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
                yield conversation, whole.hexdigest()
        return _batches(digests(), schema)

    return repaired.mapInArrow(digest, "conv_id bigint, sha256 string")
