"""Repair of damaged conversations by the cheapest edits that give a proper order of roles.

A proper conversation is an optional system turn followed by user and assistant
in turn. Turns can be deleted, kept, given another role, and empty ones can be
inserted, each at a price. Iterative-deepening A* looks for the answer: a
depth-first search tries the edits in alphabetical order under a cost bound that
rises until a path fits. What failed is remembered as a bound on the cost from
there, so no search repeats it. The first path found is the cheapest, and the
first in the alphabet among equally cheap ones.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
"""Added where a turn that breaks off is not deleted."""
NEXT_STATE = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
"""By the last role's initial, the roles that may follow."""
COMPLETE = ("", "a")
STRETCH = 16
"""Turns searched at a time; costs are settled from the last stretch to the first."""
LOG = {
    "place": pa.int32(), "edit": pa.string(), "fault": pa.string(), "turn": pa.int64(), "old_role": pa.string(), "role": pa.string(), "text": pa.string(),
}
REPORT = {name: pa.int64() for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {
    "audit": pa.string(), "repaired_sha256": pa.string(),
}


def _edits(turn: tuple[str, str] | None, state: str) -> list[tuple[str, int, int, str]]:
    """Edits possible before a turn ``(initial, fault)`` or at the end: letter, cost, turns used, next state."""
    filler = "a" if state == "u" else "u"
    insert = ("I", COSTS["I"], 0, filler)
    if turn is None:
        return [insert]
    initial, fault = turn
    delete = ("D", COSTS["D"], 1, state)
    if fault in ("blank", "duplicate"):
        return [delete, insert]
    extra = TRUNCATED_COST if fault == "truncated" else 0
    keep = [("K", COSTS["K"] + extra, 1, NEXT_STATE[state, initial])] if (state, initial) in NEXT_STATE else []
    return [delete, insert, *keep, ("R", COSTS["R"] + extra, 1, filler)]


def cheapest_edits(turns: Sequence[tuple[str, str]]) -> str:
    """The initials of the cheapest edits: Delete, Insert, Keep, Rerole.

    Long conversations are searched in stretches. The last ones come first, so that
    the cost of what follows is known exactly and the work grows with the length.
    """
    count, states = len(turns), ("", "s", "u", "a")
    least = [dict.fromkeys(states, 0) for _ in range(count + 1)]  # no path from here costs less
    options = {(turn, state): _edits(turn, state) for turn in {*turns, None} for state in states}

    def search(first: int, start: str, goal: int) -> tuple[str, str]:
        """Path from a place to the ``goal``, from where all costs are known, and the state there."""
        while True:
            path, stack = [], [(first, start, least[first][start], 0)]
            while stack:
                at, state, budget, tried = stack.pop()
                if at == goal and (at < count or state in COMPLETE):
                    return "".join(path), state
                edits = options[turns[at] if at < count else None, state]
                for k in range(tried, len(edits)):
                    letter, cost, used, following = edits[k]
                    if cost + least[at + used][following] <= budget:
                        stack += [(at, state, budget, k + 1), (at + used, following, budget - cost, 0)]
                        path.append(letter)
                        break
                else:  # no path within the budget: remember what one would cost at least
                    least[at][state] = max(least[at][state], min(cost + least[at + used][following] for _, cost, used, following in edits))
                    if path:
                        path.pop()

    goals = [*range(STRETCH, count, STRETCH), count]
    for first, goal in reversed(list(pairwise([0, *goals]))):
        sure = min(least[goal].values())
        for at in range(goal - 1, first - 1, -1):
            sure += COSTS["D"] if turns[at][1] else 0  # a faulty turn costs no less than its deletion
            least[at] = dict.fromkeys(states, sure)
        for state in states if first else ():
            search(first, state, goal)
    found, first, state = [], 0, ""
    for goal in goals:
        path, state = search(first, state, goal)
        found.append(path)
        first = goal
    return "".join(found)


def _applied(edits: str, turns: list, rows: Iterator[tuple]) -> Iterator[tuple]:
    """A log entry for each edit; inserted turns have an empty text and deleted ones no new role."""
    state, at = "", 0
    for place, edit in enumerate(edits):
        filler = "assistant" if state == "u" else "user"
        if edit == "I":
            yield place, edit, None, None, None, filler, ""
        else:
            turn, role, text = next(rows)
            yield place, edit, turns[at][1] or None, turn, role, {"D": None, "K": role, "R": filler}[edit], text
            filler, at = role if edit == "K" else filler, at + 1
        state = state if edit == "D" else filler[:1]


def _log_entries(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows come by conversation: first each turn without its text, then each turn with it."""
    turns: list[tuple[str, str]] = []
    for (conv_id, _, with_text), group in groupby(rows, key=lambda row: row[:3]):
        if with_text:
            texts = (row[5:] for row in group)
            yield from ((conv_id, *entry) for entry in _applied(cheapest_edits(turns), turns, texts))
            continue
        seen: set[str] = set()
        turns = []
        for _, _, _, known_by, fault, _, role, _ in group:
            turns.append((role[:1], "duplicate" if fault != "blank" and known_by in seen else fault))
            seen.add(known_by)


def _report_entries(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One entry for each conversation, summed up from its log."""
    number = 0

    def conversation(entry: tuple) -> int:
        nonlocal number
        number += entry[1] == 0  # the first place of the next one
        return number

    for _, own in groupby(_log_entries(rows), key=conversation):
        counts, audit, digest, turns, last = Counter(), [], hashlib.sha256(), [], None
        for conv_id, _, edit, fault, turn, old_role, role, text in own:
            audit.append(edit)
            counts[fault] += 1
            counts["cost"] += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
            if edit != "I":
                counts["illegal"] += last is not None and last + old_role[:1] not in ("su", "ua", "au")
                last = old_role[:1]
                if turn is not None and turn not in turns[-1:]:
                    turns.append(turn)
            if edit != "D":
                digest.update(f"{chr(10) if counts['written'] else ''}{role}:{text}".encode())
                counts["written"] += 1
        gaps = turns[-1] - turns[0] + 1 - len(turns) if turns else 0
        yield conv_id, gaps, *(counts[name] for name in list(REPORT)[1:6]), "".join(audit), digest.hexdigest()


def _repaired(conversations: DataFrame, entries: Callable[[Iterator[tuple]], Iterator[tuple]], columns: dict[str, pa.DataType]) -> DataFrame:
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    blank, closed = ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    turns = turns.select(
        "conv_id", F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).alias("lone"), "turn", "role", "text",
        F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256).alias("known_by"),
        F.when(blank, "blank").when(~closed, "truncated").otherwise("").alias("fault"),
    )
    copies = turns.withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True))))
    rows = copies.select("conv_id", "lone", "with_text", "known_by", "fault", "turn", "role", F.when(F.col("with_text"), F.col("text")).alias("text"))
    ordered = rows.repartition("conv_id", "lone").sortWithinPartitions("conv_id", "lone", "with_text", "turn", "role", "known_by")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *columns.items()])
            held = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
            for made in batched(entries(held), 1024):
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*made, strict=True), schema.types, strict=True)], schema=schema)

    names = {pa.int32(): "int", pa.int64(): "long", pa.string(): "string"}
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, ", ".join([f"conv_id {kind}", *(f"{name} {names[t]}" for name, t in columns.items())]))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order, with the role and text that result.

    Turns are taken in the order of ``turn``, nulls first. A turn is ``blank``
    without visible text, a ``duplicate`` if an earlier one has its role and text,
    and ``truncated`` if it does not end with a full stop, question or exclamation
    mark; the first of these is its ``fault``. Blank and duplicate turns are
    deleted. A null role or text is a single space. Rows without a ``conv_id`` are
    conversations of one turn. Deleted turns have a null ``role``. Other columns
    play no part, and an empty table has no edits.

    A task holds about 200 bytes for each turn of one conversation, not its texts.
    """
    return _repaired(conversations, _log_entries, LOG)


def repair_reports(conversations: DataFrame) -> DataFrame:
    """One row per conversation that sums up its repair; see ``repair_conversations``.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbouring roles that cannot follow each other, ``audit``
    holds the initials of the edits and ``repaired_sha256`` the digest of the
    result, a line ``role:text`` for each turn.
    """
    return _repaired(conversations, _report_entries, REPORT)
