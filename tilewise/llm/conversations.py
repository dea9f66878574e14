"""Repair of damaged conversations, so that every one can be used for training.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Every turn gets its first fault: ``blank`` (white space
only), ``duplicate`` (its role and text came earlier) or ``truncated`` (it does not end
in ``.``, ``!`` or ``?``).  The cheapest edits that make a conversation sound are

* K, keep a turn (0);
* R, give it the role user or assistant (2);
* D, delete it (3; blank and duplicate turns must go);
* I, insert an empty user or assistant turn (2);

with 1 more for every truncated turn that stays.  Of equally cheap edits the first in
alphabetical order are taken.

Only the roles' initials and the faults matter for the edits, one letter per turn: the
conversation's signature.  What remains to be done depends on the rest of a signature
alone, so signatures are sorted by their reverse and share their endings as the nodes of
an automaton.  Cost and best edit are worked out once for every node and state of the
grammar, however many conversations pass through it; a task holds one path of nodes.

Turns are ordered by ``turn`` (nulls first), then role and text, and read as a stream; of a
conversation only the signature, a byte per turn, is held as a whole.  Null roles and texts
count as one space.  A conversation without turns stays empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewise.llm import tables
from tilewise.session import discard, materialize

KEEP, RENAME, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
WHITE = " \t\n\x0b\f\r"

# States of the grammar: nothing yet, after system, after user, after assistant.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_WANTED = ("u", "u", "a", "u")  # the role that a renamed or inserted turn gets
_SOUND = (0, 3)
_ROLES = {"u": "user", "a": "assistant"}
_NEVER = 1 << 60


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault): every turn with its first fault, or null."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.rtrim("text", F.lit(WHITE))
    return rows.withColumn("nth", F.row_number().over(same)).select(
        "conv_id", "turn", "role", "text",
        F.when(end == "", "blank").when(F.col("nth") > 1, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))


def signatures(faulty: DataFrame) -> DataFrame:
    """Per conversation its signature, the number of each fault, of missing turn numbers and of illegal neighbours.

    A signature has the role's initial for each turn (``o`` for other roles), as a
    capital for truncated turns, and ``x`` for turns that must go.
    """
    rows = faulty.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    names = ["signature", "gaps", "blank", "duplicate", "truncated", "illegal"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, letters, faults, illegal, initial, numbers = None, None, {}, 0, "", None

        def summary() -> pa.RecordBatch:
            low, high, distinct = numbers or (0, -1, 0)
            values = ["".join(letters), high - low + 1 - distinct,
                      *(faults.get(k, 0) for k in ("blank", "duplicate", "truncated")), illegal]
            return pa.RecordBatch.from_arrays([own, *(pa.array([v]) for v in values)], ["conv_id", *names])

        for batch in batches:
            done = []
            conv = batch.column(0)
            for i, (key, turn, role, fault) in enumerate(zip(*(batch.column(k).to_pylist() for k in (0, 1, 2, 4)))):
                if letters is None or key != own[0].as_py():
                    if letters is not None:
                        done.append(summary())
                    own, letters, faults, illegal, initial, numbers = conv.slice(i, 1), [], {}, 0, "", None
                illegal += bool(letters) and initial + role[:1] not in ("su", "ua", "au")
                initial = role[:1]
                letter = initial if initial in ("s", "u", "a") else "o"
                letters.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
                faults[fault] = faults.get(fault, 0) + 1
                if turn is not None:
                    low, last, distinct = numbers or (turn, None, 0)
                    numbers = low, turn, distinct + (turn != last)
            yield from done
        if letters is not None:
            yield summary()

    kind = dict(faulty.dtypes)["conv_id"]
    return tables.map_batches(rows, run, f"conv_id {kind}, signature string, "
                              + ", ".join(f"{n} bigint" for n in names[1:]))


def cheapest_edits(found: DataFrame) -> DataFrame:
    """(signature, cost, audit) for every distinct ``signature`` of ``found``."""
    back = F.reverse("signature")
    distinct = found.select("signature").distinct()
    ordered = distinct.repartitionByRange(back).sortWithinPartitions(back)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SharedEndings()
        for batch in batches:
            column = batch.column(0).to_pylist()
            costs, audits = zip(*map(path.edits, column)) if column else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                ["signature", "cost", "audit"])

    return tables.map_batches(ordered, run, "signature string, cost bigint, audit string")


class SharedEndings:
    """The automaton's nodes from the end of the latest signature to its start.

    A node holds, for each state of the grammar, the cost of the best edits of all
    that follows and the first of them.  Signatures in the order of their reverse
    find the nodes of the ending that they share with the one before.
    """

    def __init__(self) -> None:
        self.letters: list[str] = []
        self.nodes = [_node(None, None)]

    def edits(self, signature: str) -> tuple[int, str]:
        """Cost and letters of the best edits of a whole conversation."""
        shared = 0
        for old, new in zip(self.letters, reversed(signature)):
            if old != new:
                break
            shared += 1
        del self.letters[shared:], self.nodes[shared + 1:]
        for letter in reversed(signature[:len(signature) - shared]):
            self.letters.append(letter)
            self.nodes.append(_node(letter, self.nodes[-1]))
        audit, at, state = [], len(signature), 0
        while (edit := self.nodes[at][state][1]) != "":
            audit.append(edit)
            letter = self.letters[at - 1].lower() if edit == "K" else _WANTED[state]
            state = state if edit == "D" else _NEXT[state][letter]
            at -= edit != "I"
        return self.nodes[-1][0][0], "".join(audit)


def _node(letter: str | None, after: list[tuple[int, str]] | None) -> list[tuple[int, str]]:
    """(cost, first edit) by state, where ``letter`` comes first and ``after`` is the node behind it."""
    best = [(_NEVER, "~")] * 4
    for state in range(4):
        if letter is None:
            options = [(0, "")] if state in _SOUND else []
        else:
            options = [(after[state][0] + DELETE, "D")]
            if letter != "x":
                more = TRUNCATED * letter.isupper()
                options.append((after[_NEXT[state][_WANTED[state]]][0] + RENAME + more, "R"))
                if letter.lower() in _NEXT[state]:
                    options.append((after[_NEXT[state][letter.lower()]][0] + KEEP + more, "K"))
        best[state] = min(options, default=best[state])
    for _ in range(3):  # an insertion stays at this node; more than three never pay
        for state in range(4):
            best[state] = min(best[state], (best[_NEXT[state][_WANTED[state]]][0] + INSERT, "I"))
    return best


def repaired(faulty: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of the edited turns; ``audits`` has conv_id and audit.

    The rows of a conversation follow each other in one partition.
    """
    none = F.lit(None).cast("string")
    rows = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast(dict(faulty.dtypes)["turn"]).alias("turn"),
                         none.alias("role"), F.col("audit").alias("text"))
    rows = rows.union(faulty.select("conv_id", F.lit(1), "turn", "role", "text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place = "", 0, 0, 0
        for batch in batches:
            source, out = [], []

            def put(i: int, role: str, text: str) -> None:
                nonlocal state, place
                source.append(i)
                out.append((place, role, text))
                state, place = _NEXT[state][role[:1]], place + 1

            def insert(i: int) -> None:
                nonlocal at
                while audit[at:at + 1] == "I":
                    put(i, _ROLES[_WANTED[state]], "")
                    at += 1

            for i, (kind, role, text) in enumerate(zip(*(batch.column(k).to_pylist() for k in (1, 3, 4)))):
                if kind == 0:
                    audit, at, state, place = text, 0, 0, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        put(i, role if edit == "K" else _ROLES[_WANTED[state]], text)
                insert(i)  # what comes before the next turn, or at the end
            if out:
                places, roles, texts = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(source)), pa.array(places, pa.int64()), pa.array(roles), pa.array(texts)],
                    ["conv_id", "place", "role", "text"])

    kind = dict(faulty.dtypes)["conv_id"]
    return tables.map_batches(rows, run, f"conv_id {kind}, place bigint, role string, text string")


def _digests(edited: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of the ``role:text`` lines that ``repaired`` returned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest = None, None
        done = lambda: pa.RecordBatch.from_arrays([own, pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])
        for batch in batches:
            for i, (place, role, text) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                if place == 0:
                    if digest:
                        yield done()
                    own, digest = batch.column(0).slice(i, 1), hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        if digest:
            yield done()

    return tables.map_batches(edited, run, f"conv_id {dict(edited.dtypes)['conv_id']}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults, the cost and letters of its cheapest edits and a digest of the edited turns.

    ``conversations`` may name (``conv_id``) more conversations than have turns.
    """
    ids = (turns if conversations is None else conversations).select("conv_id").distinct()
    faulty = materialize(with_faults(turns), "turns")
    found = materialize(signatures(faulty), "signatures")
    audited = materialize(found.join(cheapest_edits(found), "signature"), "audits")
    digests = _digests(repaired(faulty, audited.select("conv_id", "audit")))
    for more in (audited, digests):
        ids = ids.join(more.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    counts = [F.coalesce(n, F.lit(0)).alias(n) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    out = ids.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                     F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
    discard(found)
    return out
