"""Conversation repair against a search through all edits. All turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from hearth.llm.conversations import audit_conversations, cheapest_edits, conversation_digests, repair_conversations, repair_report

TURNS = "conv_id long, turn long, role string, text string, cost string"


def search(turns):
    """Uniform-cost search over whole repairs, in order of cost and then letters: cost, letters, repaired lines."""
    queue = [(0, "", 0, "", ())]
    while queue:
        cost, letters, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, lines

        def push(price, letter, step, role, text):
            if re.fullmatch("s?(ua)*u?", roles + role[:1]):
                heapq.heappush(queue, (cost + price, letters + letter, at + step, roles + role[:1], lines + ((f"{role}:{text}",) if role else ())))

        for role in ("user", "assistant"):
            push(5, "I", 0, role, "")
        if at < len(turns):
            role, text, fault = turns[at]
            push(2, "D", 1, "", "")
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                if role[:1] in ("s", "u", "a"):
                    push(extra, "K", 1, role, text)
                for other in ("user", "assistant"):
                    push(1 + extra, "R", 1, other, text)


def expected(rows):
    seen, turns = set(), []
    for turn, role, text in rows:
        said = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role or "", text, fault))
    numbers = [t for t, _, _ in rows if t is not None]
    initials = [(r or " ")[:1] for r, _, _ in turns]
    cost, letters, lines = search(turns)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(sum(f == k for _, _, f in turns) for k in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(7)
    texts = ["Yes.", "No!", "Why?", "Well", "", " \n", "Ærlig talt.", "Late ", "Done. \t"]
    out = {}
    for conv in range(150):
        turn, rows = 0, []
        for at in range(rng.randrange(1, 8)):
            turn += rng.choice([1, 1, 1, 1, 3])
            role = rng.choice(["user", "assistant"][at % 2:] + ["user", "assistant", "system", "tool"][:1 + conv % 4])
            rows.append((turn, role, rng.choice(texts[:3]) + str(at) + "." if rng.random() < 0.6 else rng.choice(texts)))
        out[conv] = rows
    out[150] = [(None, "user", "Hi."), (None, "user", "Hi."), (None, None, None)]
    out[151] = [(1, "", "Hi."), (2, "user", "Where?")]
    return out


def test_repairs_equal_a_full_search(spark, conversations):
    rows = [(c, t, r, x, "named like a result") for c, turns in conversations.items() for t, r, x in turns]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {c: expected(turns) for c, turns in conversations.items()}


def test_long_conversation(spark):
    kinds = [1, 2] * 50_000
    assert cheapest_edits(kinds) == (0, "K" * 100_000)
    # Each pair of two user turns needs one turn changed or more.
    assert cheapest_edits([1, 1] * 2000) == (2000, "KR" * 2000)
    text = "word " * 500_000 + "."
    turns = spark.createDataFrame([(1, i, "user" if i % 2 == 0 else "assistant", f"{i} {text}", "") for i in range(8)], TURNS)
    assert repair_report(turns).first().audit == "K" * 8


def test_repeated_rows_null_ids_and_empty_tables(spark):
    turns = spark.createDataFrame([(None, 0, "user", "Hi.", "")] * 30 + [(None, 1, "assistant", "Ho.", "")], TURNS)
    found = audit_conversations(turns)
    row = found.first()
    assert (row.conv_id, row.duplicate, row.illegal, row.cost, row.audit) == (None, 29, 29, 58, "K" + "D" * 29 + "K")
    assert [tuple(r) for r in repair_conversations(turns, found).collect()] == [(None, 0, "user", "Hi."), (None, 1, "assistant", "Ho.")]
    none = spark.createDataFrame([], TURNS)
    assert repair_report(none).count() == conversation_digests(repair_conversations(none, audit_conversations(none))).count() == 0
