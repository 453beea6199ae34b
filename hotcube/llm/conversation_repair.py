"""Repairing the structure of chat transcripts with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user turn and an
assistant turn. Turns of a broken one are kept, given another role or deleted, and empty
turns are inserted, at fixed costs. The cheapest series of edits is found by
depth-first branch and bound over the turns.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cost of each edit, and of a turn that stays although its text breaks off.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: Which role a new or reroled turn gets after the last one ("" before the first), by initials.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Which turns may be kept after the last one.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_LEGAL = {"su", "ua", "au"}
_NAMES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\v\f\r"


def _lower_bounds(roles: list[str], faults: list[str]) -> list[int]:
    """The least that the turns from each place on can cost.

    Blank and repeated turns must go, and a truncated one costs at least its surcharge.
    Among the others, each pair of neighbours that may not meet needs an edit of one
    of the two or between them; pairs that share no turn need one each.
    """
    bounds, after, after_fault, free = [0], None, "", True
    for role, fault in zip(reversed(roles), reversed(faults)):
        cost = bounds[-1]
        if fault in ("blank", "duplicate"):
            bounds.append(cost + DELETE)
            continue
        cost += TRUNCATED if fault else 0
        clash = free and after is not None and role + after not in _LEGAL
        if clash:
            # Deleting a truncated turn saves its surcharge.
            cost += DELETE - TRUNCATED if fault or after_fault else min(DELETE, INSERT, REROLE)
        after, after_fault, free = role, fault, not clash
        bounds.append(cost)
    return bounds[::-1]


def _first_guess(roles: list[str], faults: list[str]) -> int:
    """What a fair series of edits costs: each turn that does not fit is mended with a look at the next one."""
    cost, last = 0, ""
    stay = [i for i, fault in enumerate(faults) if fault not in ("blank", "duplicate")]
    cost += DELETE * (len(roles) - len(stay))
    for i, after in zip(stay, [*stay[1:], None]):
        role, added = roles[i], _NEXT[last]
        if role and role in _FOLLOWS[last]:
            last = role
        elif faults[i]:
            cost += DELETE - TRUNCATED
        elif role in _NAMES and (after is None or roles[after] != _NEXT[added]):
            # The missing turn goes in before it.
            cost, last = cost + INSERT, role
        else:
            cost, last = cost + REROLE, added
        cost += TRUNCATED if faults[i] else 0
    return cost + INSERT * {"": 0, "a": 0, "u": 1, "s": 2}[last]


def cheapest_edits(roles: list[str], faults: list[str]) -> tuple[int, str]:
    """(cost, edits) for turns of these role initials and faults ("" for none).

    Edits are letters in order: D deletes a turn, I inserts one, K keeps and R reroles one. Of
    equally cheap series the first in ASCII order is taken. Edits are tried in that order, so a
    series found later must be cheaper, as must a second way to the same place and last role.
    """
    n, bounds = len(roles), _lower_bounds(roles, faults)
    best, found = _first_guess(roles, faults) + 1, ""
    cheapest: dict[tuple[int, str], int] = {}
    path: list[str] = []
    stack = [(0, "", 0, 0, "")]
    while stack:
        place, last, cost, depth, edit = stack.pop()
        if cost + bounds[place] >= best or cheapest.get((place, last), math.inf) <= cost:
            continue
        cheapest[place, last] = cost
        del path[max(depth - 1, 0) :]
        path.append(edit)
        if place == n and last in ("", "a"):
            best, found = cost, "".join(path)
            continue
        # The last one pushed is tried first.
        if place < n and faults[place] not in ("blank", "duplicate"):
            stays = cost + (TRUNCATED if faults[place] else 0)
            stack.append((place + 1, _NEXT[last], stays + REROLE, depth + 1, "R"))
            if roles[place] and roles[place] in _FOLLOWS[last]:
                stack.append((place + 1, roles[place], stays, depth + 1, "K"))
        stack.append((place, _NEXT[last], cost + INSERT, depth + 1, "I"))
        if place < n:
            stack.append((place + 1, last, cost + DELETE, depth + 1, "D"))
    return best, found


def _faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn: blank, duplicate of an earlier one, or truncated."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(_SPACE)
        faults.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def _repaired(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    out, last, rest = [], "", iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        last = role[:1] if edit == "K" else _NEXT[last]
        out.append((role if edit == "K" else _NAMES[last], text))
    return out


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the lowest and the
    highest; how many turns are ``blank``, a ``duplicate`` or ``truncated`` (without an
    end mark); ``illegal``, the neighbours whose roles may not meet; the ``cost`` of the
    cheapest edits and their letters in ``audit``; and the ``repaired`` turns.

    Turns go by number, those without one first, then by role and text. A NULL text is
    blank, and a NULL role fits nowhere. Repeated rows are duplicates. Rows without a
    ``conv_id`` are one conversation. Other columns are ignored; no rows give none. A conversation is one
    record, so its turns meet in one row.
    """
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def repair(batches):
        for batch in batches:
            rows = []
            for conv_id, found in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                numbers = {t["turn"] for t in found} - {None}
                found = [(t["role"], t["text"]) for t in found]
                roles, faults = [role[:1] for role, _ in found], _faults(found)
                cost, audit = cheapest_edits(roles, faults)
                rows.append(
                    {
                        "conv_id": conv_id,
                        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
                        "illegal": sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:])),
                        "cost": cost,
                        "audit": audit,
                        "repaired": [{"role": r, "text": t} for r, t in _repaired(found, audit)],
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema)

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    a_turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema(
        [("conv_id", pa.int64()), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired", pa.list_(a_turn))]
    )
    return whole.select(F.col("conv_id").cast("long"), "turns").mapInArrow(
        repair,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired array<struct<role: string, text: string>>",
    )
