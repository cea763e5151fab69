"""Repair of damaged dialogues as a search for the lightest derivation.

An item says that the last rows of a dialogue can be repaired when a given
role stands before them. Each edit deduces an item from one with a row less,
or the same rows, and makes it dearer. Items leave the agenda in the
order of cost, rows and edits, so the first that covers the dialogue is its
cheapest repair, and the first in alphabetical order among equally cheap ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filing_analytics.llm.common import running_sums, saved

# Turns, and characters of text, after which a long dialogue continues in another part.
PART_TURNS, PART_CHARS = 1000, 8 << 20
DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3
# Roles by their first letters; START stands before the first turn.
START, ROLES = "-", {"u": "user", "a": "assistant"}
# What may stand before a role: one system turn opens a dialogue, then users and assistants take turns.
BEFORE = {"s": START, "u": START + "sa", "a": "u"}
# What a repaired dialogue may end with.
ENDS = START + "a"
SPACES = " \t\n\v\f\r"
TURN = "struct<number: long, turn: long, role: string, text: string>"
FACTS = ["blank", "duplicate", "truncated", "illegal"]
SUMMARY = "low long, high long, numbers long, blank long, duplicate long, truncated long, illegal long"
REPAIRED = "repaired array<struct<role: string, text: string>>"


def lightest_repairs(rows: Sequence[tuple[str, str]], ends: Iterable[str], goal: str | None = None) -> dict[str, tuple[int, str]]:
    """``{before: (cost, edits)}``: the cheapest way to repair ``rows`` after each role, ending in one of ``ends``.

    A row is the first letter of its role and its fault. The search stops once
    the repair after ``goal`` is known. Edits are D (delete), I (insert), K
    (keep) and R (change the role).
    """
    agenda, known, best = [(0, 0, "", end) for end in ends], set(), {}
    heapify(agenda)
    while agenda:
        cost, covered, edits, role = heappop(agenda)
        if (covered, role) in known:
            continue
        known.add((covered, role))
        if covered == len(rows):
            best[role] = (cost, edits)
            if role == goal:
                break
        else:
            own, fault = rows[-1 - covered]
            heappush(agenda, (cost + DELETE, covered + 1, "D" + edits, role))
            if fault not in ("blank", "duplicate") and (role == own or role in ROLES) and role != START:
                edit, price = ("K", 0) if role == own else ("R", REROLE)
                price += UNFINISHED if fault == "truncated" else 0
                for before in BEFORE[role]:
                    heappush(agenda, (cost + price, covered + 1, edit + edits, before))
        if role in ROLES:
            for before in BEFORE[role]:
                heappush(agenda, (cost + INSERT, covered, "I" + edits, before))
    return best


def edited(turns: Sequence[dict], edits: str, before: str) -> list[tuple[str, str]]:
    """Role and text of each turn after the ``edits``, with the role ``before`` in front."""
    rows, found = iter(turns), []
    for edit in edits:
        turn = None if edit == "I" else next(rows)
        if edit == "D":
            continue
        before = turn["role"][:1] if edit == "K" else "a" if before == "u" else "u"
        found.append((turn["role"] if edit == "K" else ROLES[before], turn["text"] if turn else ""))
    return found


def _signature(role: str, text: str) -> str:
    return hashlib.md5(f"{len(role)}:{role}:{text}".encode(errors="surrogatepass")).hexdigest()


def faults(turns: Sequence[dict], seen: Iterable[str] = ()) -> list[str]:
    """The first fault of each turn, or an empty string; ``seen`` are signatures of turns in earlier parts."""
    earlier, before, found = set(), set(seen), []
    for turn in turns:
        row, ending = (turn["role"], turn["text"]), turn["text"].rstrip(SPACES)[-1:]
        again = row in earlier or bool(before) and _signature(*row) in before
        found.append("blank" if not ending else "duplicate" if again else "" if ending in ".!?" else "truncated")
        earlier.add(row)
    return found


def _is_illegal(first: str, second: str) -> bool:
    return first[:1] + second[:1] not in ("su", "ua", "au")


def _summary(turns: Sequence[dict], found: Sequence[str]) -> list:
    """Lowest and highest turn number, how many there are, and how often each fault occurs."""
    numbers = {int(t["turn"]) for t in turns if pd.notna(t["turn"])}
    illegal = sum(_is_illegal(a["role"], b["role"]) for a, b in zip(turns, turns[1:]))
    return [min(numbers, default=None), max(numbers, default=None), len(numbers), *(found.count(f) for f in FACTS[:3]), illegal]


def _whole(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Dialogues of one part, repaired at once."""
    for batch in batches:
        rows = []
        for conv, part, turns in zip(batch["conv_id"], batch["part"], batch["turns"]):
            found = faults(turns)
            cost, edits = lightest_repairs([(t["role"][:1], f) for t, f in zip(turns, found)], ENDS, START)[START]
            rows.append((conv, part, *_summary(turns, found), cost, edits, edited(turns, edits, START)))
        yield _frame(rows, [*_names(SUMMARY), "cost", "audit", "repaired"])


def _names(columns: str) -> list[str]:
    return [c.split()[0] for c in columns.split(", ")]


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    # As objects, so that a missing turn number doesn't make floats of the others.
    return pd.DataFrame(rows, columns=["conv_id", "part", *columns], dtype=object)


def _choices(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each part of a long dialogue, its cheapest repairs between any two roles."""
    for batch in batches:
        rows = []
        for conv, part, turns, seen in zip(batch["conv_id"], batch["part"], batch["turns"], batch["seen"]):
            found = faults(turns, seen if seen is not None else ())
            initials = [(t["role"][:1], f) for t, f in zip(turns, found)]
            ways = [(before, end, *way) for end in START + "sua" for before, way in lightest_repairs(initials, end).items()]
            rows.append((conv, part, *_summary(turns, found), turns[0]["role"], turns[-1]["role"], turns[0]["turn"], turns[-1]["turn"], ways))
        yield _frame(rows, [*_names(SUMMARY), "first_role", "last_role", "first_turn", "last_turn", "ways"])


def _joined(left: dict, right: dict) -> dict:
    """Cheapest repairs of two neighbouring runs of parts, deduced from those of each."""
    best: dict = {}
    for (before, role), (cost, edits, parts) in left.items():
        for (after, end), (more, later, further) in right.items():
            if role == after:
                way = (cost + more, edits + later, parts + further)
                best[before, end] = min(best.get((before, end), way), way)
    return best


def _choose(parts: pd.DataFrame) -> pd.DataFrame:
    """The repair of a long dialogue: for each part the role before it and its edits."""
    parts = parts.sort_values("part")
    ways = [{(w["before"], w["end"]): (w["cost"], w["audit"], ((w["before"], w["audit"]),)) for w in own} for own in parts["ways"]]
    while len(ways) > 1:
        ways = [_joined(*ways[i:i + 2]) if i + 1 < len(ways) else ways[i] for i in range(0, len(ways), 2)]
    cost, _, chosen = min(ways[0][START, end] for end in ENDS if (START, end) in ways[0])
    shared = sum(pd.notna(a) and a == b for a, b in zip(parts["last_turn"], parts["first_turn"].iloc[1:]))
    broken = sum(_is_illegal(a, b) for a, b in zip(parts["last_role"], parts["first_role"].iloc[1:]))
    totals = parts[["numbers", *FACTS]].sum() - [shared, 0, 0, 0, broken * -1]
    return parts[["conv_id", "part"]].assign(
        low=parts["low"].min(), high=parts["high"].max(), **totals, cost=cost, before=[b for b, _ in chosen], audit=[e for _, e in chosen])


def _edit_parts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        repaired = [edited(*row) for row in zip(batch["turns"], batch["audit"], batch["before"])]
        yield batch.drop(columns=["turns", "before"]).assign(repaired=repaired)


def repair_dialogues(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Dialogues with the fewest edits after which an optional system turn is followed by pairs of user and assistant.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns stand in the order of ``turn`` (nulls first;
    ties by role, then text). A turn has at most one fault, the first of these that holds: blank, duplicate (role and text as in
    an earlier turn), truncated (the last character isn't ``.``, ``!`` or ``?``). Blank and
    duplicate turns are deleted (cost 4). Other edits change a role (3) or
    insert an empty turn (3); a truncated turn that stays costs 3. Null role and text are
    empty; rows without ``conv_id`` belong to no dialogue and are left out.

    Returns a row for every dialogue and ``part``: ``repaired`` (role and text of its turns), ``audit``
    (the edits by their first letters: delete, insert, keep, rerole), and for the whole dialogue ``gaps`` (turn numbers
    missing between the first and the last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours in the wrong
    order) and ``cost``. Dialogues have one part; those cut at the borders of equal blocks of ``part_turns`` turns have more.
    Parts are searched each on its own for every role before and after them, and the cheapest
    combination is chosen, so no task holds the texts of a whole long dialogue.
    """
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").isNotNull().alias("numbered"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = running_sums(turns, ["conv_id", "numbered", "turn", "role", "text"], {"number": F.lit(1), "chars": F.length("text")})
    block = F.floor(F.col("number") / part_turns) + F.floor(F.col("chars") / PART_CHARS)
    parts = saved(placed.groupBy("conv_id", block.alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("number", "turn", "role", "text"))).cast(f"array<{TURN}>").alias("turns")))
    long = saved(parts.groupBy("conv_id").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1").select("conv_id"))
    facts = f"conv_id long, part long, {SUMMARY}, cost long, audit string, {REPAIRED}"
    short = parts.join(long, "conv_id", "left_anti").mapInPandas(_whole, facts)

    cut = parts.join(long, "conv_id", "left_semi")
    said = cut.select("conv_id", "part", F.explode("turns").alias("t")).select(
        "conv_id", "part", F.md5(F.concat_ws(":", F.length("t.role"), "t.role", "t.text")).alias("said")).distinct()
    first = F.min("part").over(Window.partitionBy("conv_id", "said"))
    seen = said.withColumn("first", first).where(F.col("part") > F.col("first")).groupBy("conv_id", "part").agg(F.collect_list("said").alias("seen"))
    choices = cut.join(seen, ["conv_id", "part"], "left").select("conv_id", "part", "turns", "seen").mapInPandas(
        _choices, f"conv_id long, part long, {SUMMARY}, first_role string, last_role string, first_turn long, last_turn long, "
                  "ways array<struct<before: string, end: string, cost: long, audit: string>>")
    chosen = choices.groupBy("conv_id").applyInPandas(_choose, f"conv_id long, part long, {SUMMARY}, cost long, before string, audit string")
    rest = cut.join(chosen, ["conv_id", "part"]).select(
        "conv_id", "part", *_names(SUMMARY), "cost", "audit", "turns", "before").mapInPandas(_edit_parts, facts)

    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers"), F.lit(0)).alias("gaps")
    return short.unionByName(rest).select("conv_id", "part", gaps, *FACTS, "cost", "audit", "repaired")


def _text(repaired: Column) -> Column:
    return F.array_join(F.transform(repaired, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")


def _hash_long(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of dialogues whose parts follow each other, none of them held whole."""
    current, digest, started = None, None, False
    for batch in batches:
        done = []
        for conv, text, turns in zip(batch["conv_id"], batch["text"], batch["turns"]):
            if conv != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest, started = conv, hashlib.sha256(), False
            if turns:
                digest.update((("\n" if started else "") + text).encode(errors="surrogatepass"))
                started = True
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def repair_report(conversations: DataFrame, known: DataFrame | None = None, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per dialogue with its faults, the edits that repair it, and the SHA-256 of the repaired ``role:text`` lines.

    ``known`` may list further dialogues by ``conv_id``; those without any
    turn have counts of zero, no edits and the hash of an empty text. See
    ``repair_dialogues`` for the counts and edits.
    """
    parts = saved(repair_dialogues(conversations, part_turns).withColumn("text", _text(F.col("repaired")))
                  .withColumn("turns", F.size("repaired")).drop("repaired"))
    counts = ["gaps", *FACTS, "cost"]
    whole = parts.groupBy("conv_id").agg(
        *[F.first(c).alias(c) for c in counts], F.array_sort(F.collect_list(F.struct("part", "audit"))).alias("edits"),
        F.first(F.sha2("text", 256)).alias("hash"))
    long = parts.join(whole.where(F.size("edits") > 1).select("conv_id"), "conv_id", "left_semi")
    hashes = long.select("conv_id", "part", "text", "turns").repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInPandas(
        _hash_long, "conv_id long, repaired_sha256 string")
    report = whole.join(hashes, "conv_id", "left").select(
        "conv_id", *counts, F.array_join("edits.audit", "").alias("audit"), F.coalesce("repaired_sha256", "hash").alias("repaired_sha256"))
    if known is None:
        return report
    every = known.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
    nothing = {c: F.coalesce(c, F.lit(0)) for c in counts} | {
        "audit": F.coalesce("audit", F.lit("")), "repaired_sha256": F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))}
    return every.join(report, "conv_id", "left").withColumns(nothing)
