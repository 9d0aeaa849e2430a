"""Repair the structure of conversations by the cheapest edits.

A sound conversation is empty, or is an optional system turn followed by pairs of a user and an
assistant turn. Roles count by their first letter. Each turn is kept (free), given the role
user or assistant (1) or deleted (2), and an empty turn may be inserted anywhere (5). Turns
that are blank or repeat an earlier one must be deleted; leaving one that is cut off costs 5 more.

The search is an iterative-deepening A*: depth first, trying edits in the ASCII order of their
initials, under a cost bound that rises until a path is accepted. The first accepted path is
therefore the least of the cheapest. States that failed are remembered with the cost they are
now known to need, which prunes them later, also under the next bounds.

The edits depend on roles and faults alone, so conversations of the same pattern are solved
once in a task. A conversation is one sequence: its turns are brought together in one row.

Turns are taken in the order of ``turn``, null first, ties by role and text. Null roles and
texts count as empty. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionkit.llm.common import SPACE_CLASS, send_with_tasks

send_with_tasks(__name__)

#: Costs of the edits, and of leaving a turn that is cut off.
RENAME, DELETE, INSERT, LEAVE_CUT_OFF = 1, 2, 5, 5
#: Turns that a long conversation is searched by.
STRETCH = 64
#: Patterns whose solution a task keeps.
PATTERNS = 10_000
#: Faults of a turn as the search sees them.
SOUND, BLANK, REPEATED, CUT_OFF = "-", "b", "d", "t"
#: The roles that may follow: at the start, after a system, a user and an assistant turn.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}


def _edits(initial: str, fault: str, last: str) -> Iterator[tuple[int, str, int, str]]:
    """Edits possible at a turn, or at the end (no fault), as (cost, initial, turns used, last role then)."""
    new = "a" if last == "u" else "u"
    if fault:
        yield DELETE, "D", 1, last
    yield INSERT, "I", 0, new
    if fault in (SOUND, CUT_OFF):
        more = LEAVE_CUT_OFF if fault == CUT_OFF else 0
        if initial and initial in FOLLOWERS[last]:
            yield more, "K", 1, initial
        yield RENAME + more, "R", 1, new


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, of several the least in ASCII order.

    ``initials`` and ``faults`` have one character for each turn.
    """
    size = len(faults)
    needed = [0] * (size + 1)  # the least that the turns from here on can cost
    failed = {(size, "s"): 2 * INSERT, (size, "u"): INSERT}

    def at_least(at: int, last: str) -> int:
        return failed.get((at, last), needed[at])

    def options(at: int, last: str) -> Iterator[tuple[int, str, int, str]]:
        return _edits(initials[at], faults[at], last) if at < size else _edits("", "", last)

    def search(start: int, before: str, stop: int) -> tuple[int, str]:
        """Cost from a state to the end, and the edits up to ``stop``, from where costs are known."""
        while True:
            bound = at_least(start, before)
            # for each edit of the path: state, cost so far, edits left to try, least cost seen from here
            path = [[start, before, 0, options(start, before), None]]
            edits: list[str] = []
            while path:
                at, last, spent, left, least = path[-1]
                if at == stop and (stop < size or last in ("", "a")):
                    return bound, "".join(edits)
                for cost, edit, used, then in left:
                    total = cost + at_least(at + used, then)
                    if spent + total <= bound:
                        edits.append(edit)
                        path.append([at + used, then, spent + cost, options(at + used, then), None])
                        break
                    path[-1][4] = least = total if least is None else min(least, total)
                else:
                    path.pop()
                    failed[at, last] = max(at_least(at, last), least)
                    if path:
                        edits.pop()
                        above = path[-1]
                        total = spent - above[2] + failed[at, last]
                        above[4] = total if above[4] is None else min(above[4], total)

    # from the end of a long conversation to its start, so that no search has far to go
    stop = size
    for start in [*range(size - STRETCH, 0, -STRETCH), 0]:
        for at in range(stop - 1, start - 1, -1):
            needed[at] = needed[at + 1] + (DELETE if faults[at] != SOUND else 0)
        if start:
            costs = {(start, last): search(start, last, stop)[0] for last in FOLLOWERS}
            failed.update(costs)
            needed[start] = min(costs.values())
            stop = start
    return search(0, "", size)


def repaired_turns(edits: str, initials: str) -> list[tuple[int | None, str | None]]:
    """The turns that edits leave: the position of the old turn (null if new) and the new role (null if kept)."""
    out, at, last = [], 0, ""
    for edit in edits:
        new = "a" if last == "u" else "u"
        if edit == "K":
            last = initials[at]
            out.append((at, None))
        elif edit != "D":
            last = new
            out.append((None if edit == "I" else at, ROLE_NAMES[new]))
        at += edit != "I"
    return out


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    solve = lru_cache(maxsize=PATTERNS)(cheapest_edits)
    left = pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())]))
    for batch in batches:
        patterns = list(zip(batch.column("initials").to_pylist(), batch.column("faults").to_pylist()))
        solved = [solve(*pattern) for pattern in patterns]
        turns = [[{"at": at, "role": role} for at, role in repaired_turns(edits, initials)]
                 for (_, edits), (initials, _) in zip(solved, patterns)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([cost for cost, _ in solved], pa.int64()), pa.array([edits for _, edits in solved]),
             pa.array(turns, left)], [*batch.schema.names, "cost", "audit", "left"])


def _fault(text: Column, repeated: Column) -> Column:
    """The first fault of a turn."""
    end = F.regexp_extract(text, rf"([^\x20\x09-\x0D]){SPACE_CLASS}*\z", 1)
    return F.when(end == "", BLANK).when(repeated, REPEATED).when(end.isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and the repaired turns of every conversation.

    ``turns`` has conv_id, turn, role and text; ``conversations`` lists each conv_id to report
    on, with turns or without. Columns: conv_id; gaps, the numbers missing between the least and
    the greatest turn; blank, duplicate and truncated, turns by their first fault; illegal,
    neighbours whose roles may not follow each other; cost; audit, the initials of the edits;
    and repaired, an array of (role, text).
    """
    given = turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                                             F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    rows = given.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    # where each (role, text) stands first: a map lookup costs less than searching all earlier turns
    numbered = F.transform("rows", lambda row, at: F.struct(F.xxhash64(row["role"], row["text"]).alias("key"), at.alias("at")))
    rows = rows.withColumn("_order", F.array_sort(numbered))
    first = F.transform("_order", lambda item, at: F.struct(
        item["at"].alias("at"), ((at > 0) & (F.get("_order", at - 1)["key"] == item["key"])).alias("repeated")))
    rows = rows.withColumn("_repeated", F.transform(F.array_sort(first), lambda item: item["repeated"]))
    initial = F.transform("rows", lambda row: F.when(row["role"] == "", "-").otherwise(F.substring(row["role"], 1, 1)))
    faults = F.transform("rows", lambda row, at: _fault(row["text"], F.get("_repeated", at)))
    marked = rows.select("conv_id", "rows", F.array_join(initial, "").alias("initials"), F.array_join(faults, "").alias("faults"))
    solved = marked.mapInArrow(_solve, marked.schema.simpleString()[7:-1] + ",cost:bigint,audit:string,"
                                       "left:array<struct<at:int,role:string>>")

    numbers = F.array_compact(F.transform("rows", lambda row: row["turn"]))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    pairs = F.transform(F.sequence(F.lit(1), F.char_length("initials")), lambda at: F.col("initials").substr(at, F.lit(2)))
    illegal = F.filter(pairs, lambda pair: (F.char_length(pair) == 2) & ~pair.isin("su", "ua", "au"))

    def count(fault: str) -> Column:
        return F.char_length(F.regexp_replace("faults", f"[^{fault}]", ""))

    def turn(left: Column) -> Column:
        old = F.get("rows", left["at"])
        return F.struct(F.coalesce(left["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    values = {"gaps": gaps, "blank": count(BLANK), "duplicate": count(REPEATED), "truncated": count(CUT_OFF),
              "illegal": F.size(illegal), "cost": F.col("cost")}
    found = solved.select(F.col("conv_id").alias("_id"), *[value.cast("long").alias(name) for name, value in values.items()],
                          "audit", F.transform("left", turn).alias("repaired"))
    wanted = conversations.select("conv_id").distinct()
    joined = wanted.join(found, wanted["conv_id"].eqNullSafe(found["_id"]), "left")
    return joined.select("conv_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in values],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired", F.array().cast("array<struct<role:string,text:string>>")).alias("repaired"))
