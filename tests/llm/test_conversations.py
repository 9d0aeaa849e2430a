"""Conversation repair against a shortest-path search; all turns are made up for the test."""

from __future__ import annotations

import heapq
import random

from motionkit.llm.conversation_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, rows int"


def shortest_path(initials: str, faults: str) -> tuple[int, str]:
    """Least cost, then least edits, by exploring states in that order."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(faults) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        new = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, edits + "I", at, new))
        if at < len(faults):
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last))
            if faults[at] in "-t":
                more = 5 * (faults[at] == "t")
                heapq.heappush(heap, (cost + more + 1, edits + "R", at + 1, new))
                if last + initials[at] in ("s", "u", "su", "ua", "au"):
                    heapq.heappush(heap, (cost + more, edits + "K", at + 1, initials[at]))


def test_cheapest_edits_equal_shortest_paths():
    rng = random.Random(1)
    for size in [rng.randint(0, 9) for _ in range(3000)] + [rng.randint(60, 250) for _ in range(30)]:
        initials = "".join(rng.choice("suaau x") for _ in range(size))
        faults = "".join(rng.choice("---tbd") for _ in range(size))
        assert cheapest_edits(initials, faults) == shortest_path(initials, faults), (initials, faults)


def test_a_very_long_conversation_is_solved():
    cost, edits = cheapest_edits("uua" * 3000, "--t" * 3000)
    assert len(edits) >= 9000 and cost > 0


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Yes. \n"),     # sound
        (2, None, "user", "Hi?"), (2, 3, "user", "Hi?"), (2, 6, "assistant", "and then"),         # repeated, cut off
        (3, 0, "user", " \t"), (3, 0, None, None),                                                 # blank
        (4, 5, "assistant", "Well."), (4, 7, "user", "So?"), (4, 7, "user", "Why?"),               # wrong order
        (None, 1, "user", "Hi!"),
    ]
    turns = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA)
    listed = spark.createDataFrame([(i, 0, None, None, 7) for i in (1, 2, 3, 4, 5, None)], SCHEMA)
    found = {r.conv_id: r for r in repair_conversations(turns, listed).collect()}
    values = {i: tuple(r)[1:8] for i, r in found.items()}
    assert values == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 6, "DDD"), 3: (0, 2, 0, 0, 1, 4, "DD"),
                      4: (1, 0, 0, 0, 1, 3, "DKR"), 5: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 2, "D")}
    assert [tuple(t) for t in found[4].repaired] == [("user", "So?"), ("assistant", "Why?")]
    assert found[5].repaired == [] and len(found[1].repaired) == 3
    assert repair_conversations(turns.limit(0), turns.limit(0)).count() == 0
