"""Dialogue repair against trying every edit; all dialogues are made up for the test."""

import hashlib
import random
import re
from functools import lru_cache

from filing_analytics.llm import repair

SCHEMA = "conv_id long, turn int, role string, text string, part string"


def every_repair(rows):
    """Cost and edits of all repairs with at most two turns inserted in one place."""
    @lru_cache(None)
    def after(i, before, inserted):
        found = [(0, "")] if i == len(rows) and before in "-a" else []
        follow = "a" if before == "u" else "u"
        if inserted < 2:
            found += [(c + 3, "I" + e) for c, e in after(i, follow, inserted + 1)]
        if i < len(rows):
            role, fault = rows[i]
            found += [(c + 4, "D" + e) for c, e in after(i + 1, before, 0)]
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                if role == follow or role == "s" and before == "-":
                    found += [(c + more, "K" + e) for c, e in after(i + 1, role, 0)]
                if role != follow:
                    found += [(c + more + 3, "R" + e) for c, e in after(i + 1, follow, 0)]
        return found
    return after(0, "-", 0)


def test_lightest_repair_against_all_repairs():
    rng = random.Random(1)
    for n in [0, 1, 2, 3, 4] * 12:
        rows = tuple((rng.choice("suat-"), rng.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(n))
        assert repair.lightest_repairs(rows, repair.ENDS, "-")["-"] == min(every_repair(rows)), rows


def plain_report(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    rows = [{"turn": t, "role": r or "", "text": x or ""} for t, r, x in turns]
    found = repair.faults(rows)
    cost, edits = repair.lightest_repairs([(r["role"][:1], f) for r, f in zip(rows, found)], repair.ENDS, "-")["-"]
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [r["role"][:1] for r in rows]
    repaired = repair.edited(rows, edits, "-")
    assert re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in repaired))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())


def test_report_of_short_and_divided_dialogues(spark):
    rng = random.Random(2)
    texts = ["Yes.", "No!", "And", "", " \t", "Why?", None]
    dialogues = {c: [(rng.choice([None, *range(n)]), rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts[:5] + [f"Text {rng.random()}."] * 5))
                     for _ in range(n)] for c, n in enumerate([1, 2, 5, 8, 3, 150, 4, 90, 6])}
    dialogues[20] = [(None, "user", None)]
    dialogues[21] = [(1, "user", "Hello."), (2, "assistant", "Well.")] * 2
    rows = [(c, *t, "x") for c, turns in dialogues.items() for t in turns] + [(None, 1, "user", "Lost.", "x")]
    rng.shuffle(rows)
    known = spark.createDataFrame([(30,), (21,), (None,)] + [(c,) for c in dialogues], "conv_id long")
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    want = {c: plain_report(turns) for c, turns in dialogues.items()} | {30: nothing}
    for size in (1000, 20):
        got = repair.repair_report(spark.createDataFrame(rows, SCHEMA), known, part_turns=size)
        assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "assistant", "Hello.", "x"), (1, 2, "user", "Hi.", "x")]
    got = repair.repair_dialogues(spark.createDataFrame(rows, SCHEMA)).first()
    assert (got["audit"], got["cost"], got["illegal"]) == ("KIKKI", 6, 1)
    assert [tuple(t) for t in got["repaired"]] == [("system", "Be kind."), ("user", ""), ("assistant", "Hello."), ("user", "Hi."), ("assistant", "")]
