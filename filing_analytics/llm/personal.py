"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The patterns take an address, number or nothing, so two card numbers in a row
or a phone number next to another number are lost. The random field scores
whole spans and finds the best way to divide such a stretch into entities and
the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_analytics.llm.common import table

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
# Atoms (runs of letters or digits, single other characters) that an entity has at most.
MOST_ATOMS = 24
# What stands in them besides letters and digits.
SIGNS = frozenset("@._%+-() ")
# Generated stretches that the random field learns from, and its steps.
EXAMPLES, STEPS, RATE, SHRINKAGE = 2000, 100, 0.2, 1e-3

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_NUMBER = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_MARKED_WORDS = re.compile(r"\S*(?: (?=\S*[0-9@])\S+)*")
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
_OTHERS = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """True where the last digit is the right check digit."""
    doubled = sum(int("0246813579"[int(d)]) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    taken, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        while domain and start > taken and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at:
            taken = domain.end()
            yield 0, start, taken
        at = text.find("@", max(at + 1, taken))


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of what the fixed patterns find, by kind and start."""
    found = list(_emails(text))
    first = _MARK.search(text)
    if first is None:
        return found
    # The first digit, or the plus sign before it.
    first = max(0, first.start() - 1)
    found += [(1, *m.span()) for m in _IP.finditer(text, first) if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) < 4 for part in m.group().split("."))]
    for m in _NUMBER.finditer(text, first):
        if m.end() - m.start() > 15:
            digits = _OTHERS.sub("", m.group())
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text, first) if 8 <= len(_OTHERS.sub("", m.group())) <= 15]
    return found


def _edge(atom: str) -> str:
    """What kind of text borders a span."""
    return "end" if not atom or atom.isspace() else "digit" if atom.isdecimal() else "letter" if atom.isalpha() else atom


def candidates(text: str) -> Iterator[tuple[int, int, tuple[int, ...], list[str]]]:
    """First atom, end atom, possible kinds and features of every span of ``text`` that may be an entity."""
    atoms = _ATOM.findall(text)
    for i, first in enumerate(atoms):
        if not (first.isalnum() or first in "+("):
            continue
        digits, groups, others, letters, domain = "", [], set(), False, 0
        for j in range(i, min(len(atoms), i + MOST_ATOMS)):
            atom = atoms[j]
            if atom.isdecimal() and atom.isascii():
                digits += atom
                groups.append(atom)
            elif atom.isalpha():
                letters = True
            elif atom not in SIGNS or atom == "@" and not others.isdisjoint("@ ") or atom == " " and ("@" in others or letters):
                break
            else:
                others.add(atom)
                domain = 0 if atom == "@" else domain + (atom == ".")
                continue
            edges = [f"before {_edge(atoms[i - 1] if i else '')}", f"after {_edge(atoms[j + 1] if j + 1 < len(atoms) else '')}"]
            if "@" in others:
                yield i, j + 1, (0,), [*edges, f"domain of {min(domain, 3)} dots", f"ends in letters {atom.isalpha()}", f"brackets {not others.isdisjoint('()')}"]
            elif not letters and len(digits) >= 4:
                signs = "".join(sorted(others))
                number = f"{min(len(digits), 20)} digits"
                valid = len(digits) >= 12 and passes_luhn(digits)
                quad = len(groups) == 4 and all(len(g) < 4 and int(g) <= 255 for g in groups)
                yield i, j + 1, (1, 2, 3), [*edges, number, f"signs {signs}", f"{number}, valid {valid}", f"first {first if first in '+(' else 'digit'}",
                                            f"first {first if first in '+(' else 'digit'}, {number}", f"quad {quad}, signs {signs}",
                                            "groups " + " ".join(str(min(len(g), 5)) for g in groups[:6]), f"valid {valid}, signs {signs}"]


def examples(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Made-up stretches of addresses and numbers with the spans of the personal data in them."""
    rng = np.random.default_rng(seed)
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *options: options[rng.integers(len(options))]
    word = lambda: "".join(pick(*"aeiourstln") for _ in range(rng.integers(2, 9)))

    def card(valid: bool) -> str:
        digits = number(15)
        digits = next(digits + d for d in "0123456789" if passes_luhn(digits + d) == valid)
        return pick(digits, digits, pick(" ", "-").join(digits[i:i + 4] for i in range(0, 16, 4)))

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return pick(f"+{pick(1, 44, 49, 86)} ({a}) {b}-{c}", f"+{pick(1, 44, 49, 86)} {a} {b} {c}", f"+{number(11)}", f"+{pick(1, 33)}-{a}-{b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}")

    def item() -> tuple[int | None, str]:
        kind = int(rng.integers(0, 8))
        if kind == 0:
            return 0, pick("", word() + pick(".", "_", "-", "+")) + word() + pick("", number(2)) + "@" + word() + pick("", number(1), "." + word()) + pick(".com", ".org", ".de")
        if kind == 1:
            return 1, ".".join(str(x) for x in rng.integers(0, 256, 4))
        if kind in (2, 3):
            return kind, card(True) if kind == 2 else phone()
        return None, pick(card(False), number(rng.integers(1, 16)), number(rng.integers(20, 40)), f"{number(4)}-{number(2)}-{number(2)}", f"{number(2)}.{number(1)}.{number(3)}",
                          f"{number(3)}.{number(2)}", f"@{word()}", f"{word()}{number(4)}{word()}", f"{rng.integers(256, 999)}.{number(3)}.{number(2)}.{number(2)}", f"{number(1)},{number(3)},{number(3)}")

    found = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.integers(1, 5)):
            kind, value = item()
            text += pick("", "", "", "(", "<", '"', "tel:", "id=")
            if kind is not None:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + pick("", "", "", ",", ".", ")", ">", '"', ";", "!!") + " "
        found.append((text[:-1], spans))
    return found


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Logarithms of the sums of exponentials of runs of ``values``."""
    top = np.maximum.reduceat(values, first)
    return top + np.log(np.add.reduceat(np.exp(values - np.repeat(top, np.diff(np.append(first, len(values))))), first))


def _levels(place: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Spans by the atom ``place // count`` that they begin or end at: their numbers, where each place begins, and the places."""
    order = np.argsort(place, kind="stable")
    found = []
    for own in np.split(order, np.flatnonzero(np.diff(place[order] // count)) + 1):
        places, first = np.unique(place[own], return_index=True)
        found.append((own, first, places))
    return found


@lru_cache(maxsize=1)
def learned_weights() -> dict[tuple[int, str], float]:
    """Weight of each feature for each kind, by the greatest likelihood of generated examples.

    Forward and backward sums over all ways to divide an example give the
    chance of every span; atoms outside entities score zero.
    """
    names: dict[tuple[int, str], int] = {}
    starts, ends, features, truth, last = [], [], [], [], []
    for n, (text, answers) in enumerate(examples(EXAMPLES, 1)):
        edges = np.cumsum([0] + [len(a) for a in _ATOM.findall(text)]).tolist()
        last.append((len(edges) - 1) * EXAMPLES + n)
        spans = [(i, i + 1, [], False) for i in range(len(edges) - 1)]
        for i, j, kinds, own in candidates(text):
            for kind in kinds:
                known = [names.setdefault((kind, f), len(names)) for f in (*own, "any")]
                spans.append((i, j, known, (kind, edges[i], edges[j]) in answers))
        for i, j, known, right in spans:
            starts.append(i * EXAMPLES + n)
            ends.append(j * EXAMPLES + n)
            features.append(known)
            truth.append(right)
    start, end, whole = np.array(starts), np.array(ends), np.array(last)
    feature = np.concatenate([np.array(f, np.int64) for f in features])
    owner = np.repeat(np.arange(len(start)), [len(f) for f in features])
    observed = np.bincount(feature, np.array(truth, float)[owner], len(names))
    forward, backward = _levels(end, EXAMPLES), _levels(start, EXAMPLES)[::-1]
    weights, mean, square = np.zeros(len(names)), np.zeros(len(names)), np.zeros(len(names))
    for step in range(1, STEPS + 1):
        score = np.bincount(owner, weights[feature], len(start))
        ahead, behind = np.zeros(whole.max() + 1), np.zeros(whole.max() + 1)
        for own, first, places in forward:
            ahead[places] = _sums(ahead[start[own]] + score[own], first)
        for own, first, places in backward:
            behind[places] = _sums(behind[end[own]] + score[own], first)
        chance = np.exp(ahead[start] + score + behind[end] - ahead[whole[start % EXAMPLES]])
        slope = (np.bincount(feature, chance[owner], len(names)) - observed) / EXAMPLES + SHRINKAGE * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return {name: float(weights[i]) for name, i in names.items()}


def best_spans(text: str, weights: dict[tuple[int, str], float]) -> list[Span]:
    """The entities of the most likely division of ``text``; only spans that score above nothing can be in it."""
    likely: dict[int, list[tuple[int, int, float]]] = {}
    for i, j, kinds, own in candidates(text):
        for kind in kinds:
            score = weights.get((kind, "any"), 0.0) + sum(weights.get((kind, f), 0.0) for f in own)
            if score > 0:
                likely.setdefault(j, []).append((i, kind, score))
    if not likely:
        return []
    edges = [0]
    for atom in _ATOM.findall(text):
        edges.append(edges[-1] + len(atom))
    best, taken = [0.0], [None]
    for j in range(1, len(edges)):
        best.append(best[-1])
        taken.append(None)
        for i, kind, score in likely.get(j, ()):
            if best[i] + score > best[j]:
                best[j], taken[j] = best[i] + score, (i, kind)
    found, j = [], len(edges) - 1
    while j > 0:
        if taken[j]:
            i, kind = taken[j]
            found.append((kind, edges[i], edges[j]))
            j = i
        else:
            j -= 1
    return found


def further_spans(text: str, known: list[Span], weights: dict[tuple[int, str], float]) -> Iterator[Span]:
    """Entities in the words with digits or an ``@``, apart from those that are ``known``."""
    known, mark = sorted((s, e) for _, s, e in known), _MARK.search(text)
    number = 0
    while mark:
        start = mark.start()
        while start and not text[start - 1].isspace():
            start -= 1
        end = _MARKED_WORDS.match(text, mark.start()).end()
        while start < end:
            while number < len(known) and known[number][1] <= start:
                number += 1
            stop = min(end, known[number][0]) if number < len(known) else end
            part = text[start:stop]
            if "@" in part or len(_OTHERS.sub("", part)) >= 4:
                yield from ((kind, start + a, start + b) for kind, a, b in best_spans(part, weights))
            start = max(stop, known[number][1]) if number < len(known) and known[number][0] < end else end
        mark = _MARK.search(text, max(end, start))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``, the personal data in the whole ``text``.

    A span has its ``kind`` (email, ip, card or phone), ``start`` and ``end``
    (exclusive) in code points, and says whether it was found ``by_pattern``; others are from
    the random field, which looks only between the pattern's. Spans stand in the order of
    kind and start. Null and empty texts have none. An input column ``spans`` is replaced.
    """
    docs, weights = docs.drop("spans"), learned_weights()

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                known = pattern_spans(text) if text else []
                spans = [(*s, True) for s in known] + [(*s, False) for s in further_spans(text, known, weights)] if text else []
                found.append([(KINDS[k], a, b, by) for k, a, b, by in sorted(spans)])
            yield batch.assign(spans=found)

    return docs.mapInPandas(run, docs.withColumn("spans", F.lit(None).cast(SPANS)).schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(_listed(by_pattern), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
