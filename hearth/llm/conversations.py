"""Finds faults in conversations and repairs their turns at the least cost.

A repaired conversation is empty, or an optional system turn followed by turns
that alternate from user to assistant. Turns can be kept, given another role,
deleted or inserted, each at a price. All repairs of a conversation form a
lattice: a node stands for how many turns are dealt with and what role came last,
an arc for one edit. An auction finds the cheapest way through it (see
:func:`cheapest_edits`).

Texts pass through Spark's sort as a stream. A task holds about 40 bytes for each
turn of the conversation it works on, never its texts.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.session import checkpoint_root

SPACE = " \t\n\x0b\x0c\r"
ROLES = ("system", "user", "assistant")
#: Kinds of turns: whether it must go, whether it is cut off, and its role's initial among "sua" (3: none of them).
MUST_GO, CUT_OFF = 8, 4
DELETE, INSERT, REROLE, CUT = 2, 5, 1, 5
#: The role that an inserted or changed turn gets after nothing, a system, a user and an assistant turn.
_NEXT = (2, 2, 3, 2)
_LEGAL = {(0, 1), (1, 2), (2, 1)}


def _edits(kind: int | None, last: int) -> list[tuple[str, int, int, int]]:
    """Edits possible at a node, in order of their letters: letter, cost, turns dealt with, role left last (1 to 3; 0: none)."""
    out = [("I", INSERT, 0, _NEXT[last])]
    if kind is None:
        return out
    out.insert(0, ("D", DELETE, 1, last))
    if not kind & MUST_GO:
        extra, role = (CUT if kind & CUT_OFF else 0), (kind & 3) + 1
        if role == _NEXT[last] or role == 1 and last == 0:
            out.append(("K", extra, 1, role))
        out.append(("R", REROLE + extra, 1, _NEXT[last]))
    return out


_EDITS = {(kind, last): _edits(kind, last) for kind in (None, *range(16)) for last in range(4)}


def cheapest_edits(kinds: Sequence[int]) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rerole) of the cheapest repair; of equal ones, the first in the alphabet.

    An auction for shortest paths: every node has a price that never exceeds an
    arc's cost plus the price at its far end. A path grows from its last node along
    the arc that attains this bound; where none does, the node's price rises to the
    bound and the path shrinks by one. Once a path arrives, the prices on it are the
    true distances. Starting from the last nodes and keeping all prices, each path
    soon meets one that has arrived. In the end every arc whose cost equals the
    difference of its prices lies on a cheapest way, and the letters are read off those.
    """
    n = len(kinds)
    price = array("q", bytes(32 * (n + 1)))
    arrived = bytearray(4 * (n + 1))
    arrived[4 * n] = arrived[4 * n + 3] = 1
    for origin in range(4 * n + 3, -1, -1):
        path = [origin]
        while not arrived[path[-1]]:
            node = path[-1]
            at, last = divmod(node, 4)
            bound, far = min((cost + price[4 * (at + step) + role], 4 * (at + step) + role)
                             for _, cost, step, role in _EDITS[kinds[at] if at < n else None, last])
            if price[node] < bound:
                price[node] = bound
                if len(path) > 1:
                    path.pop()
            else:
                path.append(far)
        for node in path:
            arrived[node] = 1
    letters, node = [], 0
    while node != 4 * n and node != 4 * n + 3:
        at, last = divmod(node, 4)
        for letter, cost, step, role in _EDITS[kinds[at] if at < n else None, last]:
            far = 4 * (at + step) + role
            if price[node] == cost + price[far]:
                letters.append(letter)
                node = far
                break
    return price[0], "".join(letters)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _ordered(rows: DataFrame, *first: str) -> DataFrame:
    """Brings the turns of each conversation together, in the order of turn, role and a digest of the text, nulls first."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "digest")


def _turns(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text",
                        F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and its cheapest repair.

    ``gaps`` counts turn numbers left out between the first and the last. The first
    fault of a turn counts: ``blank`` (null or only white space), ``duplicate`` (an
    earlier turn has the same role and text) or ``truncated`` (no ``.``, ``!`` or ``?``
    at the end). ``illegal`` counts neighbours whose roles can't follow each other.
    ``cost`` and ``audit`` come from :func:`cheapest_edits`. Turns without a number
    come first; turns of one number follow role and text digest. Null ids form one
    conversation. Other columns are ignored, and an empty table gives no rows.
    """
    rows = _turns(turns)
    said = F.rtrim(F.coalesce(F.col("text"), F.lit("")), F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = rows.select("conv_id", "turn", "role", "digest", role.alias("initial"), (said == "").alias("blank"),
                       (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("open")).repartition("conv_id")
    # The partitioning by conversation serves this window too.
    copy = F.expr("row_number() OVER (PARTITION BY conv_id, role, digest ORDER BY turn)") > 1
    fault = F.when(F.col("blank"), 1).when(copy, 2).when(F.col("open"), 3).otherwise(0)
    rows = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "digest").select("conv_id", "turn", "initial", "fault")
    schema = pa.schema([(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conv, group in groupby(_rows(batches), itemgetter(0)):
            kinds, faults = bytearray(), [0, 0, 0, 0]
            low = high = before = None
            distinct = illegal = 0
            for _, turn, role, fault in group:
                if turn is not None and turn != high:
                    low, high, distinct = turn if low is None else low, turn, distinct + 1
                illegal += before is not None and (before, role) not in _LEGAL
                before = role
                faults[fault] += 1
                kinds.append(role | (MUST_GO if fault in (1, 2) else CUT_OFF if fault == 3 else 0))
            done.append((conv, high - low + 1 - distinct if distinct else 0, *faults[1:], illegal, *cheapest_edits(kinds)))
            if len(done) == 1000 or len(kinds) > 100_000:
                yield pa.record_batch([list(c) for c in zip(*done)], schema=schema)
                done = []
        if done:
            yield pa.record_batch([list(c) for c in zip(*done)], schema=schema)

    return rows.mapInArrow(audit, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns left and added by the edits of ``audits``: ``conv_id``, ``position`` from 0, ``role``, ``text``.

    ``audits`` is what :func:`audit_conversations` returns for the same turns.
    The rows of a conversation come one after another, in order, in one partition.
    Inserted turns have an empty text.
    """
    rows = _turns(turns).withColumn("audit", F.lit(None).cast("string"))
    plans = audits.select("conv_id", "audit").withColumns({"turn": F.lit(None).cast("long"), "role": F.lit(None).cast("string"),
                                                           "text": F.lit(None).cast("string"), "digest": F.lit(None).cast("binary")})
    rows = rows.withColumn("is_turn", F.lit(True)).unionByName(plans.withColumn("is_turn", F.lit(False)))
    rows = _ordered(rows, "is_turn").select("conv_id", "is_turn", "audit", "role", "text")
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for conv, group in groupby(_rows(batches), itemgetter(0)):
            position = last = 0
            letters = iter(next(group)[2])
            turn = next(group, None)
            for letter in letters:
                if letter != "D":
                    last = ROLES.index(_kept(turn[3])) + 1 if letter == "K" else _NEXT[last]
                    done.append((conv, position, turn[3] if letter == "K" else ROLES[last - 1], "" if letter == "I" else turn[4]))
                    size += len(done[-1][3])
                    position += 1
                if letter != "I":
                    turn = next(group, None)
                if size > 1 << 22 or len(done) > 10_000:
                    yield pa.record_batch([list(c) for c in zip(*done)], schema=schema)
                    done, size = [], 0
        if done:
            yield pa.record_batch([list(c) for c in zip(*done)], schema=schema)

    return rows.mapInArrow(apply, "conv_id long, position long, role string, text string")


def _kept(role: str) -> str:
    """The known role that a kept turn's role stands for, by its initial."""
    return next(r for r in ROLES if r[0] == role[0])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines of ``role:text``; takes :func:`repair_conversations`' rows in their order."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conv, group in groupby(_rows(batches), itemgetter(0)):
            total = hashlib.sha256()
            for _, position, role, text in group:
                total.update(f"{chr(10) if position else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            done.append((conv, total.hexdigest()))
            if len(done) == 1000:
                yield pa.record_batch([list(c) for c in zip(*done)], schema=schema)
                done = []
        if done:
            yield pa.record_batch([list(c) for c in zip(*done)], schema=schema)

    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`audit_conversations` with ``repaired_sha256``, the digest of the repaired conversation (of no bytes if nothing is left)."""
    checkpoint_root(turns.sparkSession)
    audits = audit_conversations(turns).checkpoint()
    digests = conversation_digests(repair_conversations(turns, audits)).withColumnRenamed("conv_id", "_id")
    joined = audits.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())))
