"""Repairs held against a search through all edits; the damaged conversations are made up for the test."""

import hashlib
import heapq
import random

from degreegrid.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, fault string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """``(cost, edits, turns)`` by trying edits in the order of cost, then of their letters."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, out = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, out
        if (i, last, audit) in done:
            continue
        done.add((i, last, audit))
        for role in ("user", "assistant"):
            if role[0] in FOLLOWS[last] and cost < 3 * len(rows):
                heapq.heappush(queue, (cost + 2, audit + "I", i, role[0], (*out, (role, ""))))
        if i == len(rows):
            continue
        role, text, fault = rows[i]
        heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last, out))
        if fault in ("blank", "duplicate"):
            continue
        cut = fault == "truncated"
        if role[:1] and role[:1] in FOLLOWS[last]:
            heapq.heappush(queue, (cost + cut, audit + "K", i + 1, role[0], (*out, (role, text))))
        for new in ("user", "assistant"):
            if new[0] in FOLLOWS[last]:
                heapq.heappush(queue, (cost + 2 + cut, audit + "R", i + 1, new[0], (*out, (new, text))))


def expected(conversation):
    rows = sorted(((t, r or "", x or "") for t, r, x in conversation), key=lambda v: (v[0] is not None, v[0] or 0, v[1], v[2]))
    seen, faulty = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faulty.append((role, text, fault))
    cost, audit, out = cheapest(faulty)
    turns = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for r, _, _ in faulty]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(sum(f == kind for _, _, f in faulty) for kind in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest(),
    )


def reports(spark, conversations):
    rows = [(c, t, r, x, "clash") for c, turns in conversations.items() for t, r, x in turns]
    random.Random(1).shuffle(rows)
    found = repair_report(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(found) == len({r.conv_id for r in found})
    return {r.conv_id: tuple(r)[1:] for r in found}


def test_equals_a_search_through_all_edits(spark):
    rng = random.Random(3)
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "and then", "  ", "", None, "Why? \n", "é", " "]
    conversations = {
        c: [
            (rng.choice([None, *range(9)]), rng.choices(roles, [6, 6, 2, 1, 1, 1])[0], rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.")
            for _ in range(rng.randint(1, 6))
        ]
        for c in range(250)
    }
    # Rows delivered twice, next to each other in the order of turns.
    for turns in list(conversations.values())[::3]:
        turns += [turns[0]] * rng.randint(1, 2)
    conversations[None] = [(0, "user", "Hello."), (1, "user", "Hello.")]
    assert reports(spark, conversations) == {c: expected(turns) for c, turns in conversations.items()}


def test_long_conversation_over_many_batches(spark):
    limit = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        turns = [(i, "ua"[i % 2] + "x", f"{i}.") for i in range(3000)]
        found = reports(spark, {1: turns + [(3000, "user", "Last one.")], 2: [(0, "system", "Be kind." * 20_000)]})
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", limit)
    assert found[1][:7] == (0, 0, 0, 0, 0, 2, "K" * 3001 + "I")
    assert found[2][5:7] == (3, "D")


def test_empty_table(spark):
    assert reports(spark, {}) == {}
