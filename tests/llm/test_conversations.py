"""Conversation repair against a search over all edits; the chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from cograph.llm import conversations

WELL_FORMED = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """``(cost, audit, lines)`` of the cheapest edits, by trying all in order of cost and then of their initials.

    ``turns`` are ``(role, text, fault)``.
    """
    queue = [(0, "", 0, "", ())]
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and WELL_FORMED.fullmatch(roles):
            return cost, audit, "\n".join(lines)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, roles + role[0], (*lines, role + ":")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + role[:1], (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, audit + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))


def expected(rows):
    """The summary of every conversation, from its rows ``(conversation, turn, role, text)``."""
    found = {}
    grouped = defaultdict(list)
    for name, turn, role, text in rows:
        grouped[name].append((turn, " " if role is None else role, " " if text is None else text))
    for name, turns in grouped.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0]))
        seen, marked = set(), []
        for _, role, text in turns:
            end = text.strip(" \t\n\v\f\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
            seen.add((role, text))
            marked.append((role, text, fault))
        numbers = {t[0] for t in turns} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        initials = [role[:1] for _, role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit, text = cheapest(marked)
        counts = [sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")]
        found[name] = (gaps, *counts, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())
    return found


def summaries(spark, rows, partitions):
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, kind string, symbol int")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = conversations.summarise(conversations.repair(turns)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
    assert len(got) == len({r.conversation for r in got})
    return {r.conversation: tuple(r)[1:] for r in got}


@pytest.mark.parametrize("partitions", [1, 7])
def test_repairs_equal_a_search_over_all_edits(spark, partitions):
    rng = random.Random(partitions)
    roles, texts = ["user", "assistant", "system", "user", "assistant", None, "tool"], ["Yes.", "No!", "Why?", "and", "", " \t", None, "é 🙂"]
    rows = []
    for name in [None, *range(150)]:
        for turn in range(rng.randint(1, 7)):
            number = None if name and name % 5 == 0 and turn == 0 else turn + (turn > 3)
            text = rng.choice(texts) if rng.random() < 0.4 else f"{turn}."
            rows.append((name, number, rng.choice(roles), text))
    assert summaries(spark, rows, partitions) == expected(rows)


def test_a_conversation_over_many_partitions_is_repaired_as_a_whole(spark):
    rng = random.Random(5)
    rows = [(1, t, rng.choice(["user", "assistant"]), f"{t}" + rng.choice(["", ".", ".", "."])) for t in range(3000)]
    rows += [(0, 1, "user", "Hi."), (2, 1, "user", "Hi.")]
    one, many = summaries(spark, rows, 1), summaries(spark, rows, 9)
    assert one == many and len(one[1][6]) >= 3000


def test_no_turns_give_no_rows(spark):
    assert summaries(spark, [], 3) == {}
