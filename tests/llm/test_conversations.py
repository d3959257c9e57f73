"""Conversation repair against a search through all lists of edits.

All turns are made up for the test."""

import heapq
import random
import re

from textsieve.llm import conversations

SOUND = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """Least (cost, edits) by best-first search over (rows done, roles so far)."""
    seen, faults = set(), []
    for _, role, text in rows:
        core = (text or "").strip(" \t\n\r\f\v")
        faults.append("gone" if not core or (role, text) in seen else "cut" if core[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, roles, out = heapq.heappop(heap)
        if i == len(rows) and SOUND.fullmatch(roles):
            return cost, edits, list(out)
        state = (i, roles[-1:], len(roles) == 0)
        if (state, len(edits) > 0 and edits[-1] == "I") in done:
            continue
        done.add((state, len(edits) > 0 and edits[-1] == "I"))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]]
        new = {"u": "user", "a": "assistant"}
        for r in follows.replace("s", ""):
            heapq.heappush(heap, (cost + 3, edits + "I", i, roles + r, (*out, (new[r], ""))))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, roles, out))
            if faults[i] == "gone":
                continue
            extra = 3 if faults[i] else 0
            if (role or "?")[:1] in follows:
                heapq.heappush(heap, (cost + extra, edits + "K", i + 1, roles + role[0], (*out, (role, text))))
            for r in follows.replace("s", ""):
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", i + 1, roles + r, (*out, (new[r], text))))


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    convs = {}
    for conv in [None, *range(250)]:
        n = rng.choice([1, 2, 3, 5, 8, 13, 80])
        rows = [(i, rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
                 rng.choice(["Yes.", f"No {i}.", f"Why {i}?", f"cut {i}", f"Well {i}! ", " ", None])) for i in range(n)]
        convs[conv] = rows
    convs[1000] = [(i, "tool", f"Never settled {i}.") for i in range(300)]
    rows = [(conv, *r, "extra") for conv, rows in convs.items() for r in rows]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string").repartition(5)
    repaired, report = conversations.repair(turns)
    found = {r.conv_id: r for r in report.collect()}
    out = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        out.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv, rows in convs.items():
        cost, edits, left = cheapest(rows)
        assert (found[conv].cost, found[conv].audit) == (cost, edits)
        assert out.get(conv, []) == left


def test_odd_turns(spark):
    rows = [(1, None, "user", "First."), (1, 4, "user", "Second."), (1, 4, "user", "Second."), (1, 7, None, None), (2, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired, report = conversations.repair(turns)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (2, 1, 1, 0, 3, 11, "KRDD"), 2: (0, 1, 0, 0, 0, 4, "D")}
    assert [(r.role, r.text, r.edit) for r in repaired.orderBy("place").collect()] == [("user", "First.", "K"), ("assistant", "Second.", "R")]
    assert [x.count() for x in conversations.repair(turns.limit(0))] == [0, 0]
