"""Repair the structure of conversations with the cheapest edits, and account for every edit.

A sound conversation may open with a system turn, and then user and assistant
turns alternate, from a user to an assistant.  The ways to edit a conversation
form a lattice of arcs with whole-number costs, from (turn, role before it) on.
An auction finds the cheapest way: it holds a price for each node and a path
from the start.  The path grows along an arc that costs just the difference of
its prices, and where there is none, the last node's price rises and the path
loses it.  The prices left at the end show every arc that a cheapest way can
use, and the way with the alphabetically least letters is traced along those.

No conversation has to fit in one task.  Its turns are cut into blocks of one
letter a turn.  Only narrow rows, one a block, pass through one task in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from math import inf
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import ship_code, stored

BLOCK = 64
KEEP, RENAME, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: What came last: nothing yet, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The only role that a renamed or inserted turn can take after each of these.
FOLLOWING = (USER, USER, ASSISTANT, USER)
NAMES = ("", "system", "user", "assistant")
#: After the last turn: the cost of inserting what is missing.
AT_END = (0, 2 * INSERT, INSERT, 0)
_END = -1


class Lattice:
    """The ways through one block of turns, to an end that costs ``ends[role]`` more after each role.

    ``roles`` holds the first letter of each turn's role, ``faults`` a letter
    for its first fault: ``b``lank, ``d``uplicate, ``t``runcated, or a space.
    Nodes are numbered 4 * turn + role.
    """

    def __init__(self, roles: str, faults: str, ends: tuple[float, ...]) -> None:
        self.roles, self.faults, self.ends = roles, faults, ends
        self.floor = min(ends)
        self.price: dict[int, float] = {_END: 0}

    def arcs(self, node: int) -> list[tuple[str, float, int]]:
        """Letter, cost and next node of each edit, in the order of the letters."""
        turn, last = divmod(node, 4)
        if turn == len(self.roles):
            return [("", self.ends[last], _END)]
        onward, then = 4 * (turn + 1), FOLLOWING[last]
        found = [("D", DELETE, onward + last), ("I", INSERT, 4 * turn + then)]
        if self.faults[turn] not in "bd":
            extra = TRUNCATED if self.faults[turn] == "t" else 0
            role = " sua".find(self.roles[turn])
            if role == then or role == SYSTEM and last == START:
                found.append(("K", KEEP + extra, onward + role))
            found.append(("R", RENAME + extra, onward + then))
        return found

    def cost(self, entry: int) -> float:
        """Least cost from before the first turn to the end, by auction.  There must be a way."""
        price, path = self.price, [entry]
        while path[-1] != _END:
            node = path[-1]
            least, onward = min((cost + price.get(to, self.floor), to) for _, cost, to in self.arcs(node))
            if price.get(node, self.floor) < least:
                price[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(onward)
        return price[entry] if entry in price else self.floor

    def letters(self, entry: int) -> tuple[str, int]:
        """The alphabetically least of the cheapest ways from ``entry``, and the role it ends after."""
        self.cost(entry)
        price, closed = self.price, set()
        trail = [(entry, "", iter(self.arcs(entry)))]
        while trail[-1][0] != _END:
            node = trail[-1][0]
            for letter, cost, to in trail[-1][2]:
                if to not in closed and price.get(node, self.floor) == cost + price.get(to, self.floor):
                    trail.append((to, letter, iter(self.arcs(to) if to != _END else ())))
                    break
            else:
                closed.add(trail.pop()[0])
        return "".join(letter for _, letter, _ in trail), trail[-2][0] % 4


@lru_cache(maxsize=1 << 14)
def crossing_costs(roles: str, faults: str) -> list[float]:
    """Least cost of a block from each role before it to each role at its end, infinite where there is no way."""
    found = [inf] * 16
    opening = any(r == "s" and f not in "bd" for r, f in zip(roles, faults, strict=True))
    for end in range(4):
        lattice = Lattice(roles, faults, tuple(0 if k == end else inf for k in range(4)))
        for entry in range(4):
            if end in (USER, ASSISTANT) or entry == end or end == SYSTEM and entry == START and opening:
                found[4 * entry + end] = lattice.cost(entry)
    return found


@lru_cache(maxsize=1 << 16)
def best_way(roles: str, faults: str, entry: int, ends: tuple[float, ...]) -> tuple[str, int, float]:
    """Letters of the best way through a block, the role it ends after, and its cost."""
    lattice = Lattice(roles, faults, ends)
    letters, end = lattice.letters(entry)
    return letters, end, lattice.cost(entry) - ends[end]


class Repairs(NamedTuple):
    """What :func:`plan_repairs` found."""

    #: One row per conversation.
    audits: DataFrame
    #: One row per edit: ``conv_id``, ``block``, ``step``, ``edit``, ``row``, ``new_role``.
    edits: DataFrame
    #: The turns as numbered: ``row``, ``role``, ``text``.
    turns: DataFrame


def _blocks(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The numbered turns, and one row per block of a conversation's turns.  Hot conversations are split throughout."""
    visible = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\v\f\r"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", F.xxhash64("text")]
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(turns.select("conv_id", "turn", "role", "text").repartitionByRange(partitions, *order).sortWithinPartitions(*order)
                  .withColumn("row", F.monotonically_increasing_id()), "turn-repair")
    fault = F.when(visible == "", "b").when(F.right(visible, F.lit(1)).isin(".", "!", "?"), " ").otherwise("t")
    marks = stored(rows.select("conv_id", "turn", "row", F.coalesce("role", F.lit(" ")).alias("role"), fault.alias("fault"),
                               F.md5("text").alias("digest")), "turn-repair")
    same = ["conv_id", "role", "digest"]
    again = (marks.where("fault <> 'b'").groupBy(*same).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select(*same, "first"))
    spans = marks.groupBy("conv_id", "turn").agg(F.min("row").alias("row")).groupBy("conv_id").agg(
        F.min("row").alias("start"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    repeated = (F.col("fault") != "b") & (F.col("row") > F.col("first"))
    letter = F.struct("row", initial.alias("role"), F.when(repeated, "d").otherwise(F.col("fault")).alias("fault"))
    blocks = (marks.join(again, same, "left").join(spans, "conv_id")
              .groupBy("conv_id", "gaps", F.expr(f"(row - start) div {BLOCK}").alias("block"))
              .agg(F.array_sort(F.collect_list(letter)).alias("turns")))
    return rows, blocks.select("conv_id", "gaps", "block", F.col("turns.row").alias("rows"),
                               F.array_join("turns.role", "").alias("roles"), F.array_join("turns.fault", "").alias("faults"))


def _cross(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame["costs"] = [crossing_costs(r, f) if b else None
                          for b, r, f in zip(frame["block"], frame["roles"], frame["faults"], strict=True)]
        yield frame


def _look_ahead(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From each conversation's last block to its first, the cost from each block's end to the conversation's."""
    conversation, ahead = None, AT_END
    for frame in frames:
        ends, last = [], []
        for conv_id, costs in zip(frame["conv_id"], frame["costs"], strict=True):
            last.append(conv_id != conversation)
            if conv_id != conversation:
                conversation, ahead = conv_id, AT_END
            ends.append([float(x) for x in ahead])
            if costs is not None:
                ahead = tuple(min(costs[4 * k + j] + ahead[j] for j in range(4)) for k in range(4))
        yield frame.drop(columns="costs").assign(ends=ends, last=last)


def _ways(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each role that may come before a block, the best way through it."""
    for frame in frames:
        ways = []
        for block, roles, faults, ends in zip(frame["block"], frame["roles"], frame["faults"], frame["ends"], strict=True):
            least = min(ends)
            relative = tuple(x - least for x in ends)
            ways.append([best_way(roles, faults, entry, relative) for entry in (range(4) if block else [START])])
        yield frame.drop(columns="ends").assign(
            letters=[[w[0] for w in way] for way in ways], exits=[[w[1] for w in way] for way in ways],
            costs=[[int(w[2]) for w in way] for way in ways])


def _follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From each conversation's first block to its last, the way taken, edit by edit."""
    conversation, state, before = None, START, ""
    for frame in frames:
        found = []
        for r in frame.itertuples():
            if r.conv_id != conversation:
                conversation, state, before = r.conv_id, START, ""
            letters, cost, end = r.letters[state], r.costs[state], r.exits[state]
            if r.last:
                missing = AT_END[end] // INSERT
                letters, cost = letters + "I" * missing, cost + INSERT * missing
            pairs = before + r.roles
            illegal = sum(pairs[k:k + 2] not in ("su", "ua", "au") for k in range(len(pairs) - 1))
            turn, names, rows = 0, [], []
            for letter in letters:
                if letter == "K":
                    state = " sua".find(r.roles[turn])
                elif letter != "D":
                    state = FOLLOWING[state]
                names.append(NAMES[state] if letter in "IR" else None)
                rows.append(None if letter == "I" else r.rows[turn])
                turn += letter != "I"
            before = r.roles[-1]
            found.append((r.conv_id, r.gaps, r.block, *(r.faults.count(x) for x in "bdt"), illegal, cost, letters, rows, names))
        yield pd.DataFrame(found, columns=["conv_id", "gaps", "block", "blank", "duplicate", "truncated", "illegal", "cost",
                                           "audit", "rows", "names"])


def plan_repairs(turns: DataFrame) -> Repairs:
    """Find the cheapest edits that give every conversation a sound structure.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns count in the order of ``turn``, nulls first, and ties
    by role and then by a hash of the text.  A turn's first fault counts: it is
    ``blank`` (no text but ASCII white space), ``duplicate`` (role and text
    came earlier) or ``truncated`` (its last visible character is none of
    ``.!?``).  A turn is kept (K, free), renamed to user or assistant (R, 1) or
    deleted (D, 2; a must for blank and duplicate ones), and an empty turn can
    be inserted anywhere (I, 5).  A truncated turn that stays costs 5 more.

    ``audits`` has, per conversation, ``gaps`` (missing turn numbers), the
    number of turns with each fault, ``illegal`` (neighbouring roles that may
    not follow each other), the ``cost`` and the edits' letters as ``audit``:
    of the cheapest ways the alphabetically least.  A null text is blank, and a
    null role is unlike any other.  Rows without a ``conv_id`` belong to none
    and are left out.  An empty table gives empty results.
    """
    ship_code()
    rows, blocks = _blocks(turns.where("conv_id is not null"))
    base = "conv_id long, gaps long, block long, rows array<long>, roles string, faults string"
    crossed = blocks.withColumn("conv_id", F.col("conv_id").cast("long")).mapInPandas(_cross, f"{base}, costs array<double>")
    seen = (crossed.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("block"))
            .mapInPandas(_look_ahead, f"{base}, ends array<double>, last boolean"))
    ways = seen.repartition("conv_id", "block").mapInPandas(
        _ways, f"{base}, last boolean, letters array<string>, exits array<int>, costs array<long>")
    taken = stored(ways.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInPandas(
        _follow, "conv_id long, gaps long, block long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, rows array<long>, names array<string>"), "turn-repair")
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    audits = taken.groupBy("conv_id", "gaps").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "audit")))["audit"], "").alias("audit"))
    edits = taken.select("conv_id", "block", F.posexplode(F.arrays_zip(
        F.split("audit", "").alias("edit"), F.col("rows").alias("row"), F.col("names").alias("new_role"))).alias("step", "e"))
    return Repairs(audits, edits.select("conv_id", "block", "step", "e.*"), rows.select("row", "role", "text"))


def repaired_turns(repairs: Repairs) -> DataFrame:
    """The turns of every conversation after its repair: ``conv_id``, ``block``, ``step``, ``role``, ``text``.

    ``block`` and ``step`` give their order.
    """
    place = ["conv_id", "block", "step"]
    stay = repairs.edits.where("edit in ('K', 'R')").join(repairs.turns, "row").select(
        *place, F.coalesce("new_role", "role").alias("role"), "text")
    return stay.unionByName(repairs.edits.where("edit = 'I'").select(*place, F.col("new_role").alias("role"), F.lit("").alias("text")))


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of :func:`repaired_turns`, written as lines ``role:text``.

    The turns pass through in order, a batch at a time, and are never gathered.
    """
    ship_code()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, digest = None, sha256()
        for frame in frames:
            done = []
            for conv_id, role, text in zip(frame["conv_id"], frame["role"], frame["text"], strict=True):
                if conv_id != conversation:
                    if conversation is not None:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, sha256(f"{role}:{text}".encode())
                else:
                    digest.update(f"\n{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if conversation is not None:
            yield pd.DataFrame([(conversation, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "block", "step")
    return ordered.select("conv_id", "role", "text").mapInPandas(run, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The audit of every conversation, with a hash of its repaired form."""
    repairs = plan_repairs(turns)
    hashes = conversation_hashes(repaired_turns(repairs))
    return repairs.audits.join(hashes, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
