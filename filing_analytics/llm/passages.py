"""Passages that repeat across documents, found by collinear chains of shared word runs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filing_analytics.llm.common import saved, table
from filing_analytics.llm.words import mix, span_hashes, text_chunks, word_spans
from filing_analytics.session import stored_with_size, work_dir

# A seed is two runs of PART words: one that is least of WINDOW neighbours, and one of the REACH runs after it, chosen by
# both hashes. Words between the two may differ. SPAN words hold a seed and everything it is chosen by.
PART, REACH, WINDOW = 3, 12, 3
SPAN = 2 * PART + REACH - 1
# Score of a seed in a chain, and what a word of distance between two seeds costs on either side.
SEED, GAP = 8, 0.1
# Words on both sides of a chain that the alignment looks at.
MARGIN = 64
LEAST_WORDS, LEAST_SHARE = 50, 0.8
# Matches chained in one task, and bytes of text whose seeds are compared in one.
TASK_SEEDS, TASK_BYTES = 200_000, 16 << 20
# Holders of a seed that are compared with each other in one task.
TASK_HOLDERS = 5_000
_STEP = np.uint64(0x5851F42D4C957F2D)
_LINKS = "key long, at int, other long, other_at int"
_DEALT = "task int, seeds array<long>, keys array<long>, places array<int>"
_FOUND = "key long, doc_id long, from_word long, to_word long, other_id long, other_from long, other_to long, equal_words long"


def earlier_equals(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones stand before it."""
    before = np.zeros(len(values), np.int64)
    order = np.argsort(values)
    equal = values[order][1:] == values[order][:-1]
    # Only values that occur more than once need their order in the input.
    order = np.sort(order[np.append(equal, False) | np.append(False, equal)]) if len(order) else order
    order = order[np.argsort(values[order], kind="stable")]
    first = np.flatnonzero(np.append(True, values[order][1:] != values[order][:-1])[:len(order)])
    before[order] = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return before


def _runs(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of every run of so many words."""
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        runs = runs * _STEP + hashes[i:i + len(runs)]
    return mix(runs)


def _deal(seeds: np.ndarray, keys: np.ndarray, places: np.ndarray, tasks: int) -> pa.RecordBatch:
    """The seeds as one row for each task, equal seeds in the same one."""
    # Small numbers are sorted faster.
    task = ((seeds >> np.uint64(32)) % np.uint64(tasks)).astype(np.min_scalar_type(tasks))
    order = np.argsort(task, kind="stable")
    found, first = np.unique(task[order], return_index=True)
    cuts = pa.array(np.append(first, len(order)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(cuts, pa.array(x[order])) for x in (seeds.view(np.int64), keys, places.astype(np.int32))]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *lists], names=["task", "seeds", "keys", "places"])


def _seeds(tasks: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["key"].to_numpy()
            for first, last, data, offsets in text_chunks(batch["text"]):
                starts, ends, words = word_spans(data, offsets)
                count = len(starts) - SPAN - WINDOW + 2
                if count <= 0:
                    continue
                runs = _runs(span_hashes(data, starts, ends), PART)
                owner = np.repeat(np.arange(last - first), np.diff(words))
                whole = np.flatnonzero(owner[:count] == owner[SPAN + WINDOW - 2:])
                taken, least = whole, runs[whole]
                for i in range(1, WINDOW):
                    taken = np.where(runs[whole + i] < least, whole + i, taken)
                    least = np.minimum(least, runs[whole + i])
                # The places rise.
                taken = taken[np.append(True, taken[1:] != taken[:-1])[:len(taken)]]
                seeds, first_part = np.full(len(taken), np.iinfo(np.uint64).max), runs[taken] * _STEP
                for i in range(PART, PART + REACH):
                    seeds = np.minimum(seeds, mix(first_part + runs[taken + i]))
                # The second and later places of a seed in a text are seeds of their own too, so that repeated lines match in order.
                nth = earlier_equals(mix(seeds + owner[taken].astype(np.uint64)))
                again = np.flatnonzero(nth)
                seeds = np.concatenate([seeds, mix(seeds[again] + nth[again].astype(np.uint64))])
                taken = np.concatenate([taken, taken[again]])
                yield _deal(seeds, names[first + owner[taken]], taken - words[owner[taken]], tasks)
    return run


def _link(dealt: pa.Table) -> pa.Table:
    """Each place of a seed that several documents have, with the first place in one other of them."""
    seeds, keys, places = (dealt[n].combine_chunks().flatten().to_numpy() for n in ("seeds", "keys", "places"))
    order = np.argsort(seeds)
    equal = seeds[order][1:] == seeds[order][:-1]
    order = order[np.append(equal, False) | np.append(False, equal)] if len(order) else order
    order = order[np.lexsort((places[order], keys[order], seeds[order]))]
    seeds, keys, places = seeds[order], keys[order], places[order]
    new = np.append(True, seeds[1:] != seeds[:-1])[:len(seeds)]
    holder = np.flatnonzero(new | np.append(True, keys[1:] != keys[:-1])[:len(seeds)])
    group, low = np.cumsum(new) - 1, np.flatnonzero(new)
    high = holder[np.searchsorted(holder, np.append(low[1:], len(seeds))) - 1] if len(seeds) else low
    other = np.where(keys == keys[low[group]], high[group], low[group])
    shared = np.flatnonzero(keys != keys[other])
    # In the order of texts the stored links compress well.
    shared = shared[np.lexsort((places[shared], keys[shared]))]
    return pa.table({"key": keys[shared], "at": places[shared], "other": keys[other[shared]], "other_at": places[other[shared]]})


def _shared_runs(tasks: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of LEAST_WORDS words that other texts may hold, as all their seeds are shared."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Dealt once for the whole batch, so that the rows stay few and full.
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for key, codes, places in zip(*(batch[n] for n in ("key", "codes", "places"))):
                words = np.frombuffer(codes.as_py(), "<u2")
                if len(words) < LEAST_WORDS:
                    continue
                hit = np.zeros(len(words) + WINDOW, np.int64)
                hit[places.values.to_numpy()] = 1
                sums = np.append(0, np.cumsum(hit))
                near = np.append(0, np.cumsum(sums[WINDOW:] > sums[:-WINDOW]))
                windows = LEAST_WORDS - SPAN - WINDOW + 2
                whole = (near[windows:] - near[:-windows] == windows)[:len(words) - LEAST_WORDS + 1]
                at = np.flatnonzero(whole)
                if len(at):
                    found.append((_runs(words.astype(np.uint64), LEAST_WORDS)[at], np.full(len(at), key.as_py()), at))
            if len(found) > 1:
                yield _deal(*map(np.concatenate, zip(*found)), tasks)
    return run


def collinear_chains(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Chains of matches ``x[i], y[i]`` that rise in both, best first; every match is in one chain.

    A chain scores SEED for each match less GAP for each word between
    neighbours on either side. The best predecessor is the greatest value among
    all matches before it, which a Fenwick tree over ``y`` keeps.
    """
    order = np.lexsort((-y, x))
    places, numbers = (GAP * (x + y)[order].astype(float)).tolist(), order.tolist()
    score, before = [0.0] * len(x), [-1] * len(x)
    if (np.diff(x[order]) > 0).all() and (np.diff(y[order]) > 0).all():
        # All matches rise, so the greatest value is that of the last one.
        best, last = -np.inf, -1
        for i, place in zip(numbers, places):
            score[i] = SEED
            if best - place > 0:
                score[i], before[i] = SEED + best - place, last
            best, last = score[i] + place, i
    else:
        rank = np.unique(y, return_inverse=True)[1] + 1
        size, rank = int(rank.max()) + 1, rank.tolist()
        value, holder = [-np.inf] * size, [-1] * size
        for i, place in zip(numbers, places):
            at, best, last = rank[i] - 1, -np.inf, -1
            while at > 0:
                if value[at] > best:
                    best, last = value[at], holder[at]
                at -= at & -at
            score[i] = SEED
            if best - place > 0:
                score[i], before[i] = SEED + best - place, last
            at, reached = rank[i], score[i] + place
            while at < size:
                if reached > value[at]:
                    value[at], holder[at] = reached, i
                at += at & -at
    free, chains = [True] * len(x), []
    for i in np.argsort(-np.array(score), kind="stable").tolist():
        chain = []
        while i >= 0 and free[i]:
            free[i] = False
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(np.array(chain[::-1]))
    return chains


def _chain(key: tuple, matches: pd.DataFrame) -> pd.DataFrame:
    found = []
    matches = matches.sort_values(["key", "other"], kind="stable")
    x, y = matches["at"].to_numpy(np.int64), matches["other_at"].to_numpy(np.int64)
    pairs = matches[["key", "other"]].to_numpy()
    cuts = np.flatnonzero((pairs[1:] != pairs[:-1]).any(axis=1)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(pairs)]):
        if b - a > 1:
            found += [(*pairs[a], x[a:b][c], y[a:b][c]) for c in collinear_chains(x[a:b], y[a:b]) if len(c) > 1]
    return pd.DataFrame(found, columns=["key", "other", "xs", "ys"])


def _codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as two bytes for each of its words."""
    for batch in batches:
        for first, last, data, offsets in text_chunks(batch["text"]):
            starts, ends, words = word_spans(data, offsets)
            codes = span_hashes(data, starts, ends).astype("<u2").tobytes()
            part = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays(
                [part["key"], part["doc_id"], pa.array([codes[2 * a:2 * b] for a, b in zip(words[:-1], words[1:])], pa.binary())],
                names=["key", "doc_id", "codes"])


def _best(same: np.ndarray, cost: int) -> tuple[int, int]:
    """Begin and end of the part of ``same`` with the most matches less ``cost`` for each difference."""
    total = np.append(0, np.cumsum(np.where(same, 1, -cost)))
    gain = total - np.minimum.accumulate(total)
    end = int(gain.argmax())
    return int(total[:end + 1].argmin()), end


def _longest(same: np.ndarray) -> tuple[int, int]:
    """Begin and end of the longest part of ``same`` with a share of LEAST_SHARE matches, from a match to a match."""
    total = np.append(0, np.cumsum(np.where(same, 1 - LEAST_SHARE, -LEAST_SHARE))).round(6)
    # For each end, the first place from which the sum isn't negative.
    first = np.searchsorted(-np.minimum.accumulate(total), -total)
    end = int((np.arange(len(total)) - first).argmax())
    matches = first[end] + np.flatnonzero(same[first[end]:end])
    return (int(matches[0]), int(matches[-1]) + 1) if len(matches) else (end, end)


def align(a: np.ndarray, b: np.ndarray, xs: np.ndarray, ys: np.ndarray, firm: bool = False) -> list[tuple[int, int, int, int, int]]:
    """Passages along the chained seeds: begin and end in the words ``a`` and in ``b``, and the equal words.

    Words are compared along the diagonals of the seeds, with one gap between two
    diagonals where it costs least. Every stretch that is long and equal enough is a passage.
    ``firm`` leaves out ends in which most words differ, as a single equal word there is chance.
    """
    turn = np.flatnonzero(np.diff(xs - ys))
    keep = np.unique(np.concatenate([[0], turn, turn + 1]))
    xs, ys = xs[keep], ys[keep]
    n = min(xs[0], ys[0])
    px, py = [np.arange(xs[0] - n, xs[0])], [np.arange(ys[0] - n, ys[0])]
    for x1, x2, y1, y2 in zip(xs[:-1], xs[1:], ys[:-1], ys[1:]):
        n, longest = min(x2 - x1, y2 - y1), max(x2 - x1, y2 - y1)
        left, right = a[x1:x1 + n] == b[y1:y1 + n], a[x2 - n:x2] == b[y2 - n:y2]
        cut = int((np.append(0, np.cumsum(left)) + np.append(np.cumsum(right[::-1])[::-1], 0)).argmax())
        step = np.arange(longest)
        px.append(x1 + (step if x2 - x1 == longest else np.where(step < cut, step, np.maximum(cut, step - longest + n))))
        py.append(y1 + (step if y2 - y1 == longest else np.where(step < cut, step, np.maximum(cut, step - longest + n))))
    n = min(len(a) - xs[-1], len(b) - ys[-1])
    px, py = np.concatenate([*px, np.arange(xs[-1], xs[-1] + n)]), np.concatenate([*py, np.arange(ys[-1], ys[-1] + n)])
    same = a[np.minimum(px, len(a) - 1)] == b[np.minimum(py, len(b) - 1)]
    found, parts = [], [(0, len(same))]
    while parts:
        first, last = parts.pop()
        if last - first < LEAST_WORDS or np.count_nonzero(same[first:last]) < LEAST_SHARE * LEAST_WORDS:
            continue
        # At a cost of three a stretch may have too many differences; at four it can't.
        for cost in (3, 4):
            begin, end = (first + i for i in _best(same[first:last], cost))
            equal = int(same[begin:end].sum())
            if equal >= LEAST_SHARE * (end - begin):
                break
        if end - begin < LEAST_WORDS:
            # A passage with many changes may be whole only as a stretch that doesn't score best.
            longer = tuple(first + i for i in _longest(same[first:last]))
            if firm:
                longer = tuple(longer[0] + i for i in _best(same[slice(*longer)], 1))
            if longer[1] - longer[0] >= LEAST_WORDS:
                begin, end = longer
                equal = int(same[begin:end].sum())
        if end > begin:
            x1, x2, y1, y2 = px[begin], px[end - 1] + 1, py[begin], py[end - 1] + 1
            if min(x2 - x1, y2 - y1) >= LEAST_WORDS:
                found.append((int(x1), int(x2), int(y1), int(y2), equal))
            parts += [(first, begin), (end, last)]
    return found


def _align(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for r in batch.itertuples():
            a, b = np.frombuffer(r.codes, "<u2"), np.frombuffer(r.other_codes, "<u2")
            found += [(r.key, r.doc_id, x1 + r.start, x2 + r.start, r.other_id, y1 + r.other_start, y2 + r.other_start, equal)
                      for x1, x2, y1, y2, equal in align(a, b, r.xs - r.start, r.ys - r.other_start)]
        yield pd.DataFrame(found, columns=[c.split()[0] for c in _FOUND.split(", ")])


def _likely(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Rows of ``others`` that share a passage with ``one`` place by place, the most similar first.

    From the begin of a passage on, and back from its end, at least half of the words are equal however far one reads.
    """
    near = others == one
    equal = np.count_nonzero(near, axis=1)
    rows = np.flatnonzero(equal >= LEAST_SHARE * LEAST_WORDS)
    if not len(rows):
        return rows
    near = np.hstack([np.zeros((len(rows), 1), bool), near[rows]])
    total = np.cumsum(np.where(near, 1 - LEAST_SHARE, -LEAST_SHARE), axis=1).round(6)
    most = np.cumsum(np.where(near, 1, -1).astype(np.int16), axis=1, dtype=np.int16)
    low, high, width = most, most, 1
    while width <= LEAST_WORDS:
        step = min(width, LEAST_WORDS + 1 - width)
        low, high, width = np.minimum(low[:, :-step], low[:, step:]), np.maximum(high[:, :-step], high[:, step:]), width + step
    begins, ends = low == most[:, :-LEAST_WORDS], high == most[:, LEAST_WORDS:]
    lowest = np.minimum.accumulate(np.where(begins, total[:, :-LEAST_WORDS], np.inf), axis=1)
    rows = rows[(ends & (total[:, LEAST_WORDS:] >= lowest)).any(axis=1)]
    return rows[np.argsort(-equal[rows], kind="stable")]


def _compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """For each place that asks, a passage around it with any of the holders of the same seed."""
    rows = rows.sort_values(["seed", "row", "col", "key", "at"], kind="stable")
    words = [np.frombuffer(c, "<u2") for c in rows["codes"]]
    keys, starts, ids = (rows[c].to_numpy() for c in ("key", "start", "doc_id"))
    at = rows["at"].to_numpy() - starts
    # Words around the seeds, one below the other; what lies outside a text equals nothing.
    around = np.full((len(rows), 2 * MARGIN + SPAN), -1, np.int32)
    for line, own, place in zip(around, words, at):
        line[MARGIN - place:MARGIN - place + len(own)] = own
    cells = rows[["seed", "row", "col"]].to_numpy()
    cuts = np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1
    asks, offers, found = rows["asks"].to_numpy(), rows["offers"].to_numpy(), []
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        holders = a + np.flatnonzero(offers[a:b])
        holders = holders[np.append(True, keys[holders][1:] != keys[holders][:-1])[:len(holders)]]
        known = around[holders]
        for i in (a + np.flatnonzero(asks[a:b])).tolist():
            for j in holders[_likely(np.where(around[i] < 0, -2, around[i]), known)].tolist():
                if keys[i] == keys[j]:
                    continue
                shared = [p for p in align(words[i], words[j], at[i:i + 1], at[j:j + 1], True) if p[0] < at[i] + SPAN and p[1] > at[i]]
                found += [(keys[i], ids[i], x1 + starts[i], x2 + starts[i], ids[j], y1 + starts[j], y2 + starts[j], equal) for x1, x2, y1, y2, equal in shared]
                if shared:
                    break
    return pd.DataFrame(found, columns=[c.split()[0] for c in _FOUND.split(", ")])


def _among_all_holders(coded: DataFrame, links: DataFrame, found: DataFrame) -> DataFrame:
    """Passages at shared seeds that no passage in ``found`` covers, from a comparison with every holder of the seed.

    Holders of a frequent seed are dealt to tasks in blocks, each block compared with each other one.
    """
    def small(df: DataFrame) -> DataFrame:
        stored, fits = stored_with_size(df)
        return F.broadcast(stored) if fits else stored

    def joined(done: Column, c: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["from_word"].alias("from_word"), F.greatest(last["to_word"], c["to_word"]).alias("to_word"))
        return F.when((F.size(done) > 0) & (last["to_word"] >= c["from_word"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(c)))

    middle = lambda p: p + SPAN // 2
    # Overlapping passages become one, so that each place is compared with few.
    covered = found.groupBy("key").agg(F.aggregate(
        F.array_sort(F.collect_set(F.struct("from_word", "to_word"))), F.array().cast("array<struct<from_word: bigint, to_word: bigint>>"), joined).alias("covered"))
    bare = lambda p: ~F.coalesce(F.exists("covered", lambda c: (c["from_word"] <= middle(p)) & (c["to_word"] > middle(p))), F.lit(False))
    # A chain has two seeds at least, so one without another near it is in no passage.
    reach = int(SEED / GAP / 2)
    beside = lambda p, i: (p - F.get("places", i - 1) <= reach) | (F.get("places", i + 1) - p <= reach)
    places = links.groupBy("key").agg(F.array_sort(F.collect_set("at")).alias("places"))
    places = places.select("key", F.filter("places", lambda p, i: F.coalesce(beside(p, i), F.lit(False))).alias("places")).join(covered, "key", "left")
    asking = small(places.select("key", F.explode(F.filter("places", bare)).alias("at"), F.lit(True).alias("asks")))
    # The holder with the least key stands in all links of a seed, so its place names the seed.
    seed = F.when(F.col("key") < F.col("other"), F.xxhash64("key", "at")).otherwise(F.xxhash64("other", "other_at"))
    held = links.join(asking, ["key", "at"], "left").select(seed.alias("seed"), "key", "at", F.coalesce("asks", F.lit(False)).alias("asks"))
    held = held.join(small(held.where("asks").select("seed").distinct()), "seed", "left_semi").distinct().checkpoint()
    # Two holders have been compared with each other.
    sizes = held.select("seed", "key").distinct().groupBy("seed").agg(
        F.count(F.lit(1)).alias("holders"), F.bit_xor(F.xxhash64("key")).alias("team")).where("holders > 2")
    # Of neighbouring seeds that the same documents hold, one asks for all.
    turn = F.row_number().over(Window.partitionBy("key", "holders", "team", F.floor(F.col("at") / (MARGIN // 4)), "asks").orderBy("seed", "at"))
    asked = held.where("asks").join(sizes, "seed").withColumn("turn", turn).where("turn = 1").select("seed", "key", "at", "holders").checkpoint()
    held = small(held.drop("asks").join(asked.select("seed", "holders").distinct(), "seed")
                 .join(asked.select("seed", "key", "at", F.lit(True).alias("asks")), ["seed", "key", "at"], "left").fillna(False, "asks"))
    start = F.greatest(F.lit(0), F.col("at") - MARGIN)
    cut = coded.join(held, "key").select("seed", "holders", "key", "doc_id", "at", "asks", start.alias("start"), F.substring(
        "codes", 2 * start + 1, 2 * (F.col("at") + SPAN + MARGIN - start)).alias("codes"))
    blocks = F.ceil(F.col("holders") / TASK_HOLDERS).cast("int")
    own, every = F.pmod(F.xxhash64("key"), blocks).cast("int"), F.sequence(F.lit(0), blocks - 1)
    cell = lambda row, col, asks, offers: F.struct(row.alias("row"), col.alias("col"), asks.alias("asks"), offers.alias("offers"))
    cells = F.concat(F.transform(every, lambda i: cell(own, i, F.col("asks"), i == own)),
                     F.transform(F.filter(every, lambda i: i != own), lambda i: cell(i, own, F.lit(False), F.lit(True))))
    dealt = cut.withColumn("cell", F.explode(cells)).select("seed", "key", "doc_id", "at", "start", "codes", "cell.*").where("asks OR offers")
    tasks = 1 + held.count() // TASK_HOLDERS
    return saved(dealt.groupBy(F.pmod(F.xxhash64("seed", "row", "col"), F.lit(tasks)).alias("task")).applyInPandas(_compare, _FOUND))


def _passages(coded: DataFrame, chains: DataFrame) -> DataFrame:
    """Passages along ``chains`` (``key``, ``other``, ``xs``, ``ys``) of the texts in ``coded``."""
    chains = saved(chains.withColumn("chain", F.monotonically_increasing_id()))

    def side(key: str, at: str, seeds: Column) -> DataFrame:
        start = F.greatest(F.lit(0), F.element_at(at, 1) - MARGIN)
        return chains.select("chain", F.col(key).alias("key"), F.lit(key == "key").alias("own"), start.alias("start"),
                             (F.element_at(at, -1) + SPAN + MARGIN - start).alias("length"), seeds.alias("seeds"))

    asked = side("key", "xs", F.struct("xs", "ys")).unionByName(side("other", "ys", F.lit(None).cast("struct<xs: array<int>, ys: array<int>>")))
    cut = coded.join(asked, "key").select("chain", "own", F.struct(
        "key", "doc_id", "start", F.substring("codes", 2 * F.col("start") + 1, 2 * F.col("length")).alias("codes"), "seeds").alias("part"))
    pairs = cut.groupBy("chain").agg(F.first(F.when(F.col("own"), F.col("part")), True).alias("a"), F.first(F.when(~F.col("own"), F.col("part")), True).alias("b"))
    return saved(pairs.select("a.key", "a.doc_id", "a.start", "a.codes", "a.seeds.xs", "a.seeds.ys", F.col("b.doc_id").alias("other_id"),
                              F.col("b.start").alias("other_start"), F.col("b.codes").alias("other_codes")).mapInPandas(
        _align, _FOUND))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that a document (``doc_id``, ``text``) shares with another, up to one word in five.

    Returns ``doc_id``, ``from_word``, ``to_word`` (exclusive), the same for
    one other document that has the passage (``other_id``, ``other_from``,
    ``other_to``) and ``equal_words``. Every document that holds a passage has
    a row for it; a passage in many documents comes with few of them,
    not with all, so rows grow with the text. Words are compared by 16-bit hashes. Passages that overlap may come with different partners.
    Rows equal in ``doc_id`` and text are one document; null, empty and short
    texts have no passage; other columns are ignored.

    Seeds are pairs of three-word runs that stand near each other. Each seed in
    several documents links them to one of them, and two links in a row are
    compared word by word. The seeds of a passage may all link to documents
    that share less than the passage. So runs of 50 words whose seeds are all
    shared are linked by their own hashes too: whoever has the hash has the
    whole run, and one partner is enough. Seeds that are still in no passage
    after that are compared with all documents that have them.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    tasks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES

    def linked(dealt: DataFrame) -> DataFrame:
        path = work_dir(docs.sparkSession, "passages")
        dealt.groupBy("task").applyInArrow(_link, _LINKS).write.parquet(path)
        return docs.sparkSession.read.parquet(path)

    links = linked(keyed.select("key", "text").mapInArrow(_seeds(tasks), _DEALT))
    groups = 1 + links.count() // TASK_SEEDS
    path = work_dir(docs.sparkSession, "passages")
    keyed.mapInArrow(_codes, "key long, doc_id long, codes binary").write.option("compression", "zstd").parquet(path)
    coded = docs.sparkSession.read.parquet(path)
    found = _passages(coded, links.groupBy(F.pmod(F.xxhash64("key", "other"), F.lit(groups)).alias("task")).applyInPandas(
        _chain, "key long, other long, xs array<int>, ys array<int>"))
    places = links.groupBy("key").agg(F.collect_set("at").alias("places")).where(F.size("places") * WINDOW >= LEAST_WORDS - SPAN - WINDOW + 2)
    runs = linked(coded.join(places, "key").select("key", "codes", "places").mapInArrow(_shared_runs(tasks), _DEALT))
    ends = lambda at: F.array(F.min(at), F.max(at))
    lines = runs.groupBy("key", "other", F.col("at") - F.col("other_at")).agg(ends("at").alias("xs"), ends("other_at").alias("ys"))
    covered = found.groupBy("key").agg(F.collect_set(F.struct("from_word", "to_word")).alias("covered"))
    known = F.exists("covered", lambda c: (c["from_word"] <= F.col("xs")[0]) & (c["to_word"] >= F.col("xs")[1] + LEAST_WORDS))
    rest = _passages(coded, lines.join(covered, "key", "left").where(~F.coalesce(known, F.lit(False))).select("key", "other", "xs", "ys"))
    found = found.unionByName(rest)
    return found.unionByName(_among_all_holders(coded, links, found)).distinct().drop("key")


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that repeat across all documents."""
    return repeated_passages(table(spark, data_dir, "documents"))
