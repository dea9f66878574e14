"""Conversation repair against a search of all edits.  All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from itertools import product

from tilewise.llm import conversations


def cheapest(turns):
    """(cost, audit, repaired) of ``(role, text, fault)`` turns, by a search in order of cost and letters."""
    heap, seen = [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, done = heapq.heappop(heap)
        initials = "".join(role[:1] for role, _ in done)
        if not re.fullmatch("(s?(ua)*u?)?", initials) or (at, initials) in seen:
            continue
        seen.add((at, initials))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in done)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, (*done, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, done))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*done, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, (*done, (other, text))))


def first_faults(turns):
    out, seen = [], set()
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\f\r")
        out.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def expected(rows):
    rows = sorted(((t is not None, t or 0, r or " ", " " if x is None else x) for t, r, x in rows))
    turns = [(r, x) for _, _, r, x in rows]
    faults = first_faults(turns)
    numbers = [t for known, t, _, _ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    cost, audit, text = cheapest([(*t, f) for t, f in zip(turns, faults)])
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_edits_of_every_short_signature():
    role = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}
    every = ["".join(s) for n in range(5) for s in product("suaoUAx", repeat=n)]
    path = conversations.SharedEndings()
    for signature in sorted(every, key=lambda s: s[::-1]):
        turns = [(role.get(c.lower(), "user"), "", "blank" if c == "x" else "truncated" if c.isupper() else None) for c in signature]
        assert path.edits(signature) == cheapest(turns)[:2], signature


def test_report_equals_a_search_of_all_edits(spark):
    rng = random.Random(4)
    rows = [(conv, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             rng.choice(["Yes.", "No!", "Why?", "and then", " ", "", None, f"Point {rng.randrange(99)}. ", "é"]))
            for conv in range(120) for _ in range(rng.randrange(1, 8))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in range(125)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in conversations.repair_report(turns, ids).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert set(found) == set(range(125))
    for conv in range(125):
        own = [r[1:] for r in rows if r[0] == conv]
        assert found[conv] == (expected(own) if own else nothing), own


def test_long_conversations_null_ids_text_ids_and_no_rows(spark):
    long = [("a", i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(12_001)]
    turns = spark.createDataFrame([*long, (None, 0, "user", "Hello."), (None, 1, "assistant", "Hi.")],
                                  "conv_id string, turn int, role string, text string")
    found = {r.conv_id: r for r in conversations.repair_report(turns).collect()}
    assert (found["a"].cost, found["a"].audit) == (2, "K" * 12_001 + "I")
    assert (found[None].cost, found[None].audit) == (0, "KK")
    assert conversations.repair_report(turns.limit(0)).count() == 0
