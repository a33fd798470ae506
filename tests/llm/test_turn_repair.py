"""Conversation repair, against an exhaustive search in plain Python."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest

from fleetwatch.llm.turn_repair import Lattice, best_way, repair_report
from fleetwatch.llm.tables import read_table

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SPACE = " \t\n\v\f\r"


def cheapest(roles: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and letters of the best repair, by dynamic programming over all of them from the last turn on."""
    then = {"": "u", "s": "u", "u": "a", "a": "u"}
    ahead = {"": (0, ""), "s": (10, "II"), "u": (5, "I"), "a": (0, "")}
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        extra, now = 5 * (fault == "t"), {}
        for last in then:
            ways = [(2 + ahead[last][0], "D" + ahead[last][1])]
            if fault not in ("b", "d"):
                ways.append((1 + extra + ahead[then[last]][0], "R" + ahead[then[last]][1]))
                if role == then[last] or role == "s" and last == "":
                    ways.append((extra + ahead[role][0], "K" + ahead[role][1]))
            now[last] = min(ways)
        for _ in range(3):
            for last in then:
                cost, letters = now[then[last]]
                now[last] = min(now[last], (5 + cost, "I" + letters))
        ahead = now
    return ahead[""]


def expected(turns: list[tuple]) -> tuple:
    """The report's row for the turns (turn, role, text) of one conversation, in order."""
    seen, roles, faults = set(), [], []
    for _, role, text in turns:
        body = (text or "").rstrip(SPACE)
        roles.append((role or " ")[:1] if (role or " ")[:1] in ("s", "u", "a") else "x")
        faults.append("b" if not body else "d" if (role, text) in seen else " " if body[-1] in ".!?" else "t")
        seen.add((role, text))
    cost, audit = cheapest(roles, faults)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    left, at, state = [], 0, ""
    for letter in audit:
        new = {"": "user", "s": "user", "u": "assistant", "a": "user"}[state]
        if letter == "I":
            left.append(f"{new}:")
        else:
            _, role, text = turns[at]
            at += 1
            if letter == "D":
                continue
            new = role if letter == "K" else new
            left.append(f"{new}:{text}")
        state = new[0]
    return gaps, *(faults.count(x) for x in "bdt"), illegal, cost, audit, sha256("\n".join(left).encode()).hexdigest()


def compare(spark, conversations: dict[int, list[tuple]]) -> None:
    rows = [(c, *turn, "clashing column") for c, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    report = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256)
             for r in report.collect()}
    assert found == {c: expected(turns) for c, turns in conversations.items()}


def test_auction_finds_the_cheapest_and_alphabetically_least_way():
    rng = random.Random(7)
    for _ in range(400):
        n = rng.randint(0, 12)
        roles, faults = "".join(rng.choices("suax", k=n)), "".join(rng.choices("   btd", k=n))
        letters, end, cost = best_way(roles, faults, 0, (0, 10, 5, 0))
        whole = letters + "I" * (0, 2, 1, 0)[end]
        assert (cost + (0, 10, 5, 0)[end], whole) == cheapest(list(roles), list(faults))


def test_prices_never_exceed_an_arc_and_the_next_price():
    lattice = Lattice("suxaau", " t b  ", (0, 10, 5, 0))
    lattice.letters(0)
    for node in range(28):
        for _, cost, to in lattice.arcs(node):
            assert lattice.price.get(node, 0) <= cost + lattice.price.get(to, 0)


def test_odd_and_long_conversations(spark):
    # Turns made up for this test.
    rng = random.Random(3)
    long = [(k, rng.choice(["user", "assistant", "user", "assistant", "system", None]),
             rng.choice([f"Turn {k}.", f"Turn {k}!", f"cut off {k}", "Yes.", "", None])) for k in range(1500)]
    compare(spark, {
        1: [(0, "system", "Be brief."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "")], 3: [(0, "system", "Only this.")], 4: [(None, "user", "Untimed."), (None, "user", "Zero?"), (5, None, "Who?")],
        5: [(7, "user", "Same."), (7, "user", "Same."), (9, "user", "Same."), (12, "assistant", " \t\n")],
        6: [(0, "tool", "Result é."), (1, "assistant", "Fin。")],
        7: [(k, "user", "x" * 100_000 + ("." if k % 2 else "")) for k in range(2)],
        8: long, 9: [(k, ("user", "assistant")[k % 2], f"{k}.") for k in range(300)],
        10: [(k, "user", "Again.") for k in range(200)],
    })


def test_empty_table_and_missing_conversation(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
    assert repair_report(spark.createDataFrame([(None, 0, "user", "Hi.", "")], SCHEMA)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_stored_conversations(spark, folder):
    turns = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "conversations")
    conversations: dict[int, list[tuple]] = {}
    for r in turns.orderBy("conv_id", "turn").collect():
        conversations.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    compare(spark, conversations)
