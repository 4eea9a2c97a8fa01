"""Conversation repair against a search of all edits, on made-up chat turns."""

import random
import re

from tabloom.llm import turn_repair


def cheapest(initials, found):
    """The least (cost, edits) over every way to edit the rows into a complete conversation."""
    best = [(3 * len(initials), "D" * len(initials))]

    def edit(i, roles, cost, edits):
        if cost > best[0][0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            best[0] = min(best[0], (cost, edits))
        for role in "ua":
            edit(i, roles + role, cost + 2, edits + "I")
        if i < len(initials):
            edit(i + 1, roles, cost + 3, edits + "D")
            if found[i] in ("", "truncated"):
                cut = found[i] == "truncated"
                if initials[i]:
                    edit(i + 1, roles + initials[i], cost + cut, edits + "K")
                for role in "ua":
                    edit(i + 1, roles + role, cost + 2 + cut, edits + "R")

    edit(0, "", 0, "")
    return best[0]


def test_repairs_are_the_cheapest_and_first_in_order():
    draw = random.Random(1)
    for _ in range(600):
        n = draw.randint(0, 5)
        initials = draw.choices(["s", "u", "a", "u", "a", "x", ""], k=n)
        found = draw.choices(["", "", "", "truncated", "blank", "duplicate"], k=n)
        assert turn_repair.lightest_repair(initials, found) == cheapest(initials, found)


def test_repair_of_whole_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 3, "user", "Why"), (1, 3, "user", "Why"),
        (2, 0, "system", "Be brief."), (2, 1, "assistant", "Yes?"),
        (3, None, None, None), (4, 2, "user", "B?"), (4, None, "user", "A."), (None, 1, "user", " \t"),
    ]
    turns = spark.createDataFrame([(*row, "x", 5) for row in rows], "conv_id long, turn long, role string, text string, cost string, _rows int")
    out = {r["conv_id"]: r for r in turn_repair.repair_conversations(turns).collect()}
    faults = lambda r: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"])
    assert faults(out[1]) == (1, 0, 1, 1, 1, 6, "KKDD")
    assert faults(out[2]) == (0, 0, 0, 0, 1, 2, "KIK") and [tuple(t) for t in out[2]["turns"]] == [
        ("system", "Be brief."), ("user", ""), ("assistant", "Yes?")]
    assert faults(out[3]) == (0, 1, 0, 0, 0, 3, "D") and out[3]["turns"] == []
    assert faults(out[4]) == (0, 0, 0, 0, 1, 2, "KR") and out[4]["turns"][1]["role"] == "assistant"
    assert faults(out[None]) == (0, 1, 0, 0, 0, 3, "D")
    assert turn_repair.repair_conversations(turns.limit(0)).count() == 0


def test_a_long_conversation_is_repaired(spark):
    """Made-up turns: 20,000 good ones with one lost in the middle."""
    turns = spark.range(20_001).where("id != 10000").selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    row = turn_repair.repair_conversations(turns).collect()[0]
    assert (row["gaps"], row["cost"], len(row["audit"])) == (1, 4, 20_002) and row["audit"].count("I") == 2
