"""Dictionary segmentation of unspaced text by forward longest match.

From the start of a text, the longest dictionary word beginning at the
current position is taken (one character when none matches) and the scan
continues after it. A dictionary of at most ``BROADCAST_BYTES`` is sent to the
tasks, which walk the texts in Arrow batches and try only the word lengths
that exist for the next two characters. A larger one stays where it is. Tasks
get a Bloom filter of it, of bounded size, and send out only the pieces of a text that the
filter takes for words, each once. A join with the dictionary sorts out the few
that aren't, and the texts are walked with the words left to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from filing_analytics.operators.skew import keyed_join
from filing_analytics.session import checkpoint_root

# Words made only of Unicode punctuation or symbol characters are dropped.
PUNCTUATION_ONLY = r"^[\p{P}\p{S}]+$"

# Largest dictionary, in bytes of its words, that every task holds in memory.
BROADCAST_BYTES = 32_000_000

# Characters of text that a task cuts into words at once; words take many times the room of their text.
SLICE_CHARS = 100_000

# The Bloom filter: bits for each word, positions set for each word, and the most bits it has (128 MB). A filter
# too small for its dictionary lets more pieces through, which costs time but no words.
BITS_A_WORD, HASHES, MOST_BITS = 12, 4, 1 << 30
# Bits in one of Spark's bitmaps.
BITMAP_BITS = 32_768
_BASE = 0x5851F42D4C957F2D


def longest_matches(text: str, words: set[str], lengths: dict[str, list[int]]) -> list[str]:
    """Words of ``text``; ``lengths`` holds the word lengths, longest first, for each pair of first characters."""
    found, at = [], 0
    while at < len(text):
        size = next((n for n in lengths.get(text[at:at + 2], ()) if text[at:at + n] in words), 1)
        found.append(text[at:at + size])
        at += size
    return found


def slices(texts: Sequence[str], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """First and last (exclusive) of the texts that make up about ``chars`` characters each time."""
    first = size = 0
    for at, text in enumerate(texts, 1):
        size += len(text)
        if size >= chars or at == len(texts):
            yield first, at
            first, size = at, 0


def _lengths(words: Iterable[str]) -> dict[str, list[int]]:
    """The word lengths, longest first, for each pair of first characters."""
    lengths: dict[str, set[int]] = {}
    for word in words:
        lengths.setdefault(word[:2], set()).add(len(word))
    return {k: sorted(v, reverse=True) for k, v in lengths.items()}


def _walked(docs: DataFrame, walk: Callable[[], Callable[[pa.RecordBatch], list[list[str]]]]) -> DataFrame:
    """``doc_id, words`` of ``docs``; ``walk()`` is called once for each task and makes the words of a few rows at a time."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = walk()
        for batch in batches:
            for first, last in slices(batch["text"].to_pylist()):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(words(part), pa.list_(pa.string()))], names=["doc_id", "words"])

    return docs.mapInArrow(run, StructType([docs.schema["doc_id"]]).add("words", ArrayType(StringType())))


def _walk_with(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Words of each text by a dictionary small enough for every task."""
    known = words.sparkSession.sparkContext.broadcast([r["word"] for r in words.toLocalIterator()])

    def walk() -> Callable[[pa.RecordBatch], list[list[str]]]:
        ready = set(known.value), _lengths(known.value)
        return lambda part: [longest_matches(text, *ready) for text in part["text"].to_pylist()]

    return _walked(docs, walk)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def piece_hashes(text: str, lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, a hash of the piece of ``text`` that begins at each character; equal pieces have equal hashes."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(_spread(points + np.uint64(1)) * _powers(_BASE, len(points)), out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(points))
    for n in lengths:
        if n <= len(points):
            yield n, _spread((sums[n:] - sums[:-n]) * inverse[:len(points) - n + 1] + np.uint64(n))


def filter_places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The ``HASHES`` bits of a filter that stand for each hash, counted from 0."""
    steps = np.arange(HASHES, dtype=np.uint64)[:, None]
    return ((hashes + steps * (_spread(hashes) | np.uint64(1))) % np.uint64(bits)).astype(np.int64)


def word_filter(words: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Bytes of a Bloom filter of ``word``, and the lengths of the words, shortest first.

    The bits are set on the cluster; only the finished filter, whose size is
    bounded, comes to the caller.
    """
    lengths = sorted(r["n"] for r in words.select(F.length("word").alias("n")).distinct().toLocalIterator())
    bits = BITMAP_BITS
    while bits < min(MOST_BITS, words.count() * BITS_A_WORD):
        bits *= 2

    def places(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [h[0] for word in batch["word"] for _, h in piece_hashes(word, [len(word)])]
            # Spark counts the places of its bitmaps from 1.
            yield pd.DataFrame({"place": filter_places(np.array(hashes, np.uint64), bits).ravel() + 1})

    maps = words.mapInPandas(places, "place long").groupBy(F.bitmap_bucket_number("place").alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    found = np.zeros(bits // 8, np.uint8)
    for row in maps.toLocalIterator():
        at = (row["number"] - 1) * BITMAP_BITS // 8
        found[at:at + BITMAP_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return found, lengths


def _likely(words: DataFrame) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Every piece of a text that the filter of ``words`` lets pass, once for each text."""
    bits, lengths = word_filter(words)
    known = words.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, last in slices(batch["text"]):
                docs, pieces = [], []
                for doc, text in zip(batch["doc_id"][first:last], batch["text"][first:last]):
                    found = set()
                    for n, hashes in piece_hashes(text, lengths):
                        places = filter_places(hashes, 8 * len(known.value))
                        hit = (known.value[places >> 3] >> (places & 7) & 1).all(axis=0)
                        found.update(text[i:i + n] for i in np.flatnonzero(hit).tolist())
                    docs += [doc] * len(found)
                    pieces += found
                yield pd.DataFrame({"doc_id": docs, "word": pieces}, dtype=object)

    return run


def dictionary_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``doc_id, word`` for every ``word`` of a dictionary that stands anywhere in the ``text`` of ``docs``, once for each document."""
    checkpoint_root(words.sparkSession)
    words = words.checkpoint(eager=True)
    likely = docs.mapInPandas(_likely(words), docs.select("doc_id", F.col("text").alias("word")).schema)
    return keyed_join(likely, words, "word", stored=True)


def _walk() -> Callable[[pa.RecordBatch], list[list[str]]]:
    """Words of each text by its own list of dictionary words."""
    return lambda part: [longest_matches(text, set(words), _lengths(words)) for text, words in zip(part["text"].to_pylist(), part["known"].to_pylist())]


def segment(texts: DataFrame, dictionary: DataFrame, text_col: str = "cleaned",
            broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Forward-longest-match words of ``text_col`` for every row of ``texts``, with its ``doc_id``.

    ``dictionary`` has one column ``word``. Null text has no words. One larger
    than ``broadcast_bytes`` is matched through a Bloom filter and a join,
    with the same result.
    """
    words = dictionary.select("word").where(F.length("word") >= 2).distinct()
    docs = texts.select("doc_id", F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if (words.agg(F.sum(F.octet_length("word"))).first()[0] or 0) <= broadcast_bytes:
        walked = _walk_with(docs, words)
    else:
        known = dictionary_words(docs, words).groupBy("doc_id").agg(F.collect_set("word").alias("known"))
        known = known.withColumnRenamed("doc_id", "owner")
        walked = _walked(docs.join(known, F.col("doc_id").eqNullSafe(F.col("owner")), "left").select(
            "doc_id", "text", F.coalesce("known", F.array().cast("array<string>")).alias("known")), _walk)
    return walked.select("doc_id", F.filter("words", lambda w: ~w.rlike(PUNCTUATION_ONLY)).alias("words"))


def segmentation_dictionary(notices: DataFrame, term_lists: DataFrame,
                            list_name: str = "entities") -> DataFrame:
    """Distinct white-space tokens of the segmented texts plus one-word dictionary entries."""
    tokens = notices.select(F.explode(F.split("text", r"\s+", -1)).alias("word"))
    entries = (term_lists.where(F.col("name") == list_name)
               .select(F.trim("term").alias("word")).where(~F.col("word").rlike(r"\s")))
    return tokens.unionByName(entries).where(F.col("word") != "").distinct()
