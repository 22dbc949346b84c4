"""Conversation repair against an exhaustive search; all turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from pageflow.llm.conversations import audit_conversations, conversation_digests, repaired_turns

NEXT = {("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def search(rows):
    """Cheapest (cost, audit, repaired turns) by trying all edits in order of cost, then of text.
    ``rows`` are (role, text, fault)."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, out
        if (i, last) in done:
            continue
        done.add((i, last))
        for new, role in (("u", "user"), ("a", "assistant")):
            if (last, new) in NEXT:
                heapq.heappush(heap, (cost + 3, audit + "I", i, new, (*out, (role, ""))))
        if i == len(rows):
            continue
        role, text, fault = rows[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
        if fault in ("blank", "duplicate"):
            continue
        late = 3 if fault else 0
        if (last, role[:1]) in NEXT | {("", "s")}:
            heapq.heappush(heap, (cost + late, audit + "K", i + 1, role[:1], (*out, (role, text))))
        for new, name in (("u", "user"), ("a", "assistant")):
            if (last, new) in NEXT:
                heapq.heappush(heap, (cost + 3 + late, audit + "R", i + 1, new, (*out, (name, text))))


def expected(turns):
    """Audit and digest of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns),
                  key=lambda row: (row[0] is not None, row))
    seen, judged = set(), []
    for _, role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = ("blank" if not words else "duplicate" if (role, text) in seen else
                 "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(f == kind for _, _, f in judged) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, audit, out = search(judged)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() if out else None
    return (gaps, *faults, illegal, cost, audit), digest


def test_repairs_are_the_cheapest_and_least(spark):
    rng = random.Random(3)
    texts = ["Good day.", "Good day.", "So it is!", "cut off", "Why?\n", "", " \t", "é ", "end. ", None]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
             rng.choice(texts) if rng.random() < .5 else f"{rng.random()}.", "other")
            for c in range(150) for _ in range(rng.randint(1, 9))]
    # A conversation longer than the pieces that are aligned at once, and one without an id.
    rows += [(900, t, rng.choice(["user", "assistant"]), f"{t}{rng.choice('.?x')}", "long") for t in range(200)]
    rows += [(None, 0, "assistant", "Alone.", "odd")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(5)
    audits = audit_conversations(turns).checkpoint()
    repaired = repaired_turns(turns, audits)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    found = {r.conv_id: (tuple(r)[1:], digests.get(r.conv_id)) for r in audits.collect()}
    by_conversation = defaultdict(list)
    for c, turn, role, text, _ in rows:
        by_conversation[c].append((turn, role, text))
    assert found == {c: expected(turns) for c, turns in by_conversation.items()}
    assert "I" in found[None][0][-1]


def test_no_turns_give_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    audits = audit_conversations(turns)
    assert audits.count() == 0
    assert repaired_turns(turns, audits).count() == 0
