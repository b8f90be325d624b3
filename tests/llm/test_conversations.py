"""Repair of conversations against a search through all edits."""

import hashlib
import itertools
import random
import re

import pytest

from tidemark.llm.conversations import audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def brute_force(rows):
    """Audit of one conversation, by trying every edit of every turn.  ``rows``: (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    best = None
    inserts = ["", "u", "a", "ua", "au"]
    options = []
    for (_, role, text), fault in zip(rows, faults):
        late = fault == "truncated"
        own = [("D", 3, [])]
        if fault in (None, "truncated"):
            own += [("K", late, [(role, text)]), ("R", 2 + late, [("user", text)]), ("R", 2 + late, [("assistant", text)])]
        options.append(own)
    name = {"u": "user", "a": "assistant"}
    for added in itertools.product(inserts, repeat=len(rows) + 1):
        if sum(map(len, added)) > 4:
            continue
        for chosen in itertools.product(*options):
            turns, audit, cost = [], "", 0
            for place, extra in enumerate(added):
                turns += [(name[x], "") for x in extra]
                audit, cost = audit + "I" * len(extra), cost + 2 * len(extra)
                if place < len(rows):
                    edit, price, left = chosen[place]
                    turns, audit, cost = turns + left, audit + edit, cost + price
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in turns)):
                found = (cost, audit, "\n".join(f"{role}:{text}" for role, text in turns))
                best = min(best or found, found)
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [role[:1] for _, role, _ in rows]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(x) for x in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), best[0], best[1],
            hashlib.sha256(best[2].encode()).hexdigest())


def test_audit_matches_all_possible_edits(spark):
    # made-up turns: few roles and texts, so that faults and ties are frequent
    draw = random.Random(3)
    made = {}
    for conversation in range(90):
        turns = sorted((draw.choice([None, *range(6)]) for _ in range(draw.randint(1, 3))), key=lambda x: (x is not None, x))
        rows = [(t, draw.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), draw.choice(["Yes.", "No", "Go!", "", " \n", "A?  "]))
                for t in turns]
        made[conversation] = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    rows = [(c, *r, "x") for c, own in made.items() for r in own]
    draw.shuffle(rows)
    got = {r[0]: tuple(r)[1:] for r in audit_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {c: brute_force(own) for c, own in made.items()}


def test_repaired_turns(spark):
    # made-up chats: one with a lost answer and a repeated question, one with nothing but blanks, one without an id
    rows = [(1, 0, "system", "Be brief.", "a"), (1, 1, "user", "Why?", "a"), (1, 2, "user", "Why?", "a"), (1, 4, "user", "So?", "a"),
            (1, 5, "assistant", "Yes.", "a"), (2, 0, "user", None, "a"), (None, None, None, "Hello!", "a"), (None, 3, "assistant", "Hi.", "a")]
    found = {}
    for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "place").collect():
        found.setdefault(r.conv_id, []).append((r.edit, r.turn, r.role, r.text))
    assert found == {
        1: [("K", 0, "system", "Be brief."), ("K", 1, "user", "Why?"), ("I", None, "assistant", ""), ("K", 4, "user", "So?"),
            ("K", 5, "assistant", "Yes.")],
        None: [("R", None, "user", "Hello!"), ("K", 3, "assistant", "Hi.")]}


def test_long_conversation_with_long_texts(spark):
    texts = ["word " * 50_000 + f"{i}." for i in range(4)] + [f"{i}." for i in range(4, 30_000)]
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", text, None) for i, text in enumerate(texts)]
    (r,) = audit_conversations(spark.createDataFrame(rows + rows[:2], SCHEMA)).collect()
    joined = "\n".join(f"{role}:{text}" for _, _, role, text, _ in rows)
    assert (r.cost, r.duplicate, r.gaps) == (6, 2, 0)
    assert r.audit.count("D") == 2 and r.repaired_sha256 == hashlib.sha256(joined.encode()).hexdigest()


@pytest.mark.parametrize("operator", [audit_conversations, repair_conversations])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
