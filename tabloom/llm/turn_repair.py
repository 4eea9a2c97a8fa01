"""Cheapest repairs of conversations whose turns were lost, emptied, cut, repeated or mislabelled.

A repaired conversation holds nothing, or an optional system turn and then pairs of a user and an
assistant turn. Repairs are derived from the end: the item (i, state) stands for "the rows from i
on can follow a conversation in this state", and each edit deduces one such item from another.
Items wait in an agenda ordered by cost and are final when first taken from it (Knuth's
generalisation of shortest paths), until the one for the whole conversation is.
"""

from __future__ import annotations

import heapq
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Costs of the edits; a cut text that stays costs CUT_TEXT more.
DELETE, INSERT, REROLE, CUT_TEXT = 3, 2, 2, 1
# States of a conversation: nothing yet, after system, after user, after assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (NOTHING, ASSISTANT)
# The one role that an inserted or relabelled turn can take in each state.
WRITTEN = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
# state -> the states that a written turn leads from.
BEFORE_WRITTEN = {FOLLOWS[state, role[0]]: [s for s, r in WRITTEN.items() if FOLLOWS[s, r[0]] == FOLLOWS[state, role[0]]]
                  for state, role in WRITTEN.items()}
_WORD = re.compile(r"[^\x20\x09-\x0D]")
_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"

RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "turns array<struct<role: string, text: string>>")


def faults(rows: list[tuple[str, str]]) -> list[str]:
    """For each (role, text) its first fault: blank, duplicate, truncated or none ('')."""
    seen, found = set(), []
    for row in rows:
        if not _WORD.search(row[1]):
            fault = "blank"
        elif row in seen:
            fault = "duplicate"
        else:
            fault = "" if row[1].rstrip(_SPACE)[-1] in ".!?" else "truncated"
        seen.add(row)
        found.append(fault)
    return found


def lightest_repair(initials: list[str], found: list[str]) -> tuple[int, str]:
    """The least cost of a repair and its edits in order: D(elete), I(nsert), K(eep), R(elabel).

    Among equally cheap repairs the edits that come first in ASCII order win. Each letter leads
    from an item to one other item, so comparing first letters is enough.
    """
    n = len(initials)
    agenda = [(0, 0, "", state) for state in COMPLETE]  # cost, rows repaired, first edit, state
    final: dict[tuple[int, int], str] = {}
    while True:
        cost, done, edit, state = heapq.heappop(agenda)
        if (done, state) in final:
            continue
        final[done, state] = edit
        if (done, state) == (n, NOTHING):
            break
        for before in BEFORE_WRITTEN.get(state, ()):
            heapq.heappush(agenda, (cost + INSERT, done, "I", before))
        if done == n:
            continue
        row = n - 1 - done
        heapq.heappush(agenda, (cost + DELETE, done + 1, "D", state))
        if found[row] in ("", "truncated"):
            stays = cost + (CUT_TEXT if found[row] else 0)
            for before in BEFORE_WRITTEN.get(state, ()):
                heapq.heappush(agenda, (stays + REROLE, done + 1, "R", before))
            for (before, initial), after in FOLLOWS.items():
                if after == state and initial == initials[row]:
                    heapq.heappush(agenda, (stays, done + 1, "K", before))
    edits, done, state = [], n, NOTHING
    while edit := final[done, state]:
        edits.append(edit)
        if edit == "K":
            state = FOLLOWS[state, initials[n - done]]
        elif edit != "D":
            state = FOLLOWS[state, WRITTEN[state][0]]
        done -= edit != "I"
    return cost, "".join(edits)


def apply_edits(rows: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired (role, text) turns."""
    out, state, left = [], NOTHING, iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = WRITTEN[state]
        out.append((role, text))
        state = FOLLOWS[state, role[0]]
    return out


def _repaired(turns) -> dict:
    rows = [(t["role"] or "", t["text"] or "") for t in turns]
    numbers = {t["turn"] for t in turns if t["turn"] is not None}
    initials, found = [role[:1] for role, _ in rows], faults(rows)
    cost, audit = lightest_repair(initials, found)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit,
        "turns": [{"role": role, "text": text} for role, text in apply_edits(rows, audit)],
    }


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its key, what was wrong, and its cheapest repair.

    gaps counts missing turn numbers; blank, duplicate (same role and text as an earlier row) and
    truncated (not ending in . ! or ?) count rows by their first fault; illegal counts neighbours
    whose roles can't follow each other. cost and audit describe the edits, `turns` is the repaired
    conversation. Rows are taken by turn number, missing numbers first, then by role and text. NULL
    roles and texts count as empty, rows with a NULL key form one conversation, and other columns
    are ignored. A conversation is one row of the result, so it has to fit into a row; its rows
    are put together by Spark, once.
    """
    row = F.struct(F.col(f"`{turn}`").cast("long").alias("turn"), F.col(f"`{role}`").alias("role"), F.col(f"`{text}`").alias("text"))
    whole = turns.groupBy(F.col(f"`{key}`").alias(key)).agg(F.sort_array(F.collect_list(row)).alias("_rows"))

    @F.pandas_udf(RESULT)
    def repair(conversations: pd.Series) -> pd.DataFrame:
        columns = [part.split()[0] for part in RESULT.split(", ")[:8]]
        return pd.DataFrame([_repaired(rows) for rows in conversations], columns=columns)

    return whole.select(F.col(f"`{key}`"), repair("_rows").alias("_repair")).select(F.col(f"`{key}`"), "_repair.*")
