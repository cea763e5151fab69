"""Packing of tokenised documents into training sequences by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_analytics.llm.common import running_sums, saved, table

CAPACITY = 2048
# Longest piece of what remains of a document after its full sequences: a quarter of a sequence, so that windows fill evenly.
PIECE = 512
# Id that ends every document.
END_ID = 1
# Sequences that one differencing run fills.
WINDOWS = 256


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window of each item so that the sums are nearly equal (multiway Karmarkar-Karp).

    A partial partition is a list of window loads. The two with the widest
    spread are merged, the fullest windows of one onto the emptiest of the
    other, until one partition is left.
    """
    order = np.argsort(-sizes, kind="stable")
    owner = np.arange(len(sizes))

    def partition(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        loads, heads = np.zeros(windows), np.full(windows, -1)
        loads[:len(items)], heads[:len(items)] = sizes[items], items
        return loads, heads

    # The largest items, one to a window, are what the first merges give.
    parts = [partition(order[:windows]), *[(sizes[i], i) for i in order[windows:]]]
    heap = [(-(p[0][0] - p[0][-1]) if n == 0 else -float(p[0]), n) for n, p in enumerate(parts)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, x), (_, y) = heapq.heappop(heap), heapq.heappop(heap)
        one, two = [p if isinstance(p[0], np.ndarray) else partition(np.array([p[1]])) for p in (parts[x], parts[y])]
        heads, others = one[1], two[1][::-1]
        both = (heads >= 0) & (others >= 0)
        owner[others[both]] = heads[both]
        loads, heads = one[0] + two[0][::-1], np.where(heads >= 0, heads, others)
        fullest = np.argsort(-loads, kind="stable")
        parts[x], parts[y] = (loads[fullest] - loads[fullest[-1]], heads[fullest]), None
        heapq.heappush(heap, (-float(parts[x][0][0]), x))
    while (owner[owner] != owner).any():
        owner = owner[owner]
    return np.unique(owner, return_inverse=True)[1]


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each item; one more window is tried for as long as any holds more than ``capacity``."""
    windows = max(1, int(-(-sizes.sum() // capacity)))
    while True:
        window = differencing(sizes, windows)
        if np.bincount(window, sizes).max() <= capacity:
            return window
        windows += 1


# How the byte-level vocabulary splits a text before merging bytes. White space that ends a text is matched without a way
# back, as the splitter keeps a place to return to for each character and fails beyond a million.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# White space of such a length is cut from the text before splitting. The class holds what Unicode calls white space.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def added_tokens(vocabulary: str) -> dict[str, int]:
    """Ids of the tokens that the description beside a rank file (same name, ``.json``) adds to it; none without one."""
    path = os.path.splitext(vocabulary)[0] + ".json"
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file).get("added_tokens", ())}


def _encoder(ranks: bytes, added: Mapping[str, int] | None = None) -> Callable[[str], list[int]]:
    import base64

    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    short = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, special_tokens={},
                              mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}).encode_ordinary

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for gap in LONG_GAP.finditer(text):
            # The last space before a word belongs to the word.
            end = gap.end() - (gap.end() < len(text))
            ids += short(text[at:gap.start()]) + short(text[gap.start():end])
            at = end
        return ids + short(text[at:])

    if not added:
        return encode
    names = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")

    def encode_all(text: str) -> list[int]:
        # Every second part is the name of an added token.
        return [n for i, part in enumerate(names.split(text)) for n in ([added[part]] if i % 2 else encode(part))]

    return encode_all


def cut_pieces(tokens: int, capacity: int = CAPACITY, piece: int = PIECE) -> list[tuple[int, int]]:
    """``start, end`` of the pieces of a document: full sequences first, then pieces of at most ``piece`` tokens."""
    whole = tokens // capacity * capacity
    return [*((a, a + capacity) for a in range(0, whole, capacity)), *((a, min(a + piece, tokens)) for a in range(whole, tokens, piece))]


def _tokenize(ranks: bytes, added: Mapping[str, int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks, added)
        for batch in batches:
            row, start, length, crc, total = [], [], [], [], []
            for i, text in enumerate(batch["text"]):
                ids = np.array([*encode(text.as_py() or ""), END_ID], "<u4")
                for a, b in cut_pieces(len(ids)):
                    row.append(i)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[a:b].tobytes()))
                    total.append(len(ids))
            columns = [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row, pa.int64())), *columns],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def _fill(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
    sizes = pieces["length"].to_numpy()
    pieces = pieces.assign(window=fill_windows(sizes, CAPACITY)).sort_values(["window", "doc_id", "start"], kind="stable")
    return pieces.assign(offset=pieces.groupby("window")["length"].cumsum() - pieces["length"])


def pack_sequences(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Place of every token of ``docs`` (``doc_id``, ``text``) in sequences of at most 2048 tokens.

    ``vocabulary`` is the path of the rank file of a byte-level vocabulary; the JSON file of that name lists added tokens.
    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. A document is its text's ids and the end id;
    null text counts as empty, and the name of an added token is that token. A document's full sequences stay whole; the
    rest is cut into pieces of at most 512 tokens, which are dealt in random
    order to groups of about 256 sequences and packed there by differencing.
    Repeated rows are packed as often as they occur; other columns are ignored.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    pieces = docs.select("doc_id", "text").mapInArrow(
        _tokenize(ranks, added_tokens(vocabulary)), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
    shuffled = pieces.withColumns({"rest": F.col("length") < CAPACITY, "key": F.xxhash64("doc_id", "start")})
    # A piece counts for at least 128 tokens, which bounds the pieces of a group.
    dealt = saved(running_sums(shuffled, ["rest", "key"], {
        "number": F.lit(1), "before": F.when(F.col("rest"), F.greatest("length", F.lit(128))).otherwise(0)}))
    full = dealt.where(~F.col("rest")).count()
    group = F.floor(F.col("before") / (CAPACITY * WINDOWS))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    packed = dealt.where("rest").select(*columns, group.alias("group")).groupBy("group").applyInPandas(
        _fill, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, group long, window long, offset long")
    # A group has at most as many windows as pieces: 4096 and one that straddles its end.
    return dealt.where(~F.col("rest")).select(*columns, F.col("number").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).unionByName(
        packed.select(*columns, (full + F.col("group") * 8192 + F.col("window")).alias("sequence_id"), "offset"))


def pack_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Training sequences of all documents; the vocabulary is by default the one in TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_sequences(table(spark, data_dir, "documents"), vocabulary)
