"""Rendering of dialogues from the view of each participant."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filing_analytics.llm.common import running_sums, table

# Turns in one rendered dialogue; a longer one continues in further parts.
PART_TURNS = 1000
# The speaker whose turns instruct all others, and the name of one who isn't known.
SYSTEM, UNKNOWN = "system", "unknown"
BEGIN, END = "<|im_start|>", "<|im_end|>\n"


def _plain(text: str) -> str:
    """Text in which no marker of the chat format can occur."""
    return text.replace("<|", "< |")


def render(turns: Sequence[Mapping[str, str]], speaker: str) -> tuple[str, list[int], list[int]]:
    """The dialogue with ``speaker`` as assistant, and begin and end (in characters) of what is learned.

    Others are users with their names; what is learned is the text of the
    assistant and the marker that ends it.
    """
    parts, begins, ends, at = [], [], [], 0
    for turn in turns:
        who = turn["speaker"]
        head = "assistant" if who == speaker else SYSTEM if who == SYSTEM else "user name=" + " ".join(_plain(who).split())
        head, body = f"{BEGIN}{head}\n", _plain(turn["text"]) + END
        if who == speaker:
            begins.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body]
        at += len(head) + len(body)
    return "".join(parts), begins, ends


def _perspectives(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for conv, part, speakers, opening, turns in zip(*(batch[c] for c in ("conv_id", "part", "speakers", "opening", "turns"))):
            shown = [{"speaker": SYSTEM, "text": opening}, *turns] if part and opening is not None else turns
            rows = [(conv, part, s, len(turns), *render(shown, s)) for s in sorted({*speakers} - {SYSTEM, UNKNOWN})]
            yield pd.DataFrame(rows, columns=["conv_id", "part", "speaker", "n_turns", "rendered", "learn_from", "learn_to"])


def rotate_perspectives(conversations: DataFrame) -> DataFrame:
    """One row per dialogue and participant, with that participant as the assistant.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` (the speaker) and
    ``text``; other columns are ignored. Returns ``conv_id``, ``part``,
    ``speaker``, ``n_turns``, ``rendered`` and the lists ``learn_from`` and
    ``learn_to`` with the character spans of the speaker's own text.

    Turns stand in the order of ``turn`` (nulls last; ties by speaker, then
    text); rows that repeat one in full count once. Null text is an empty turn. A turn without
    a speaker is shown as the user ``unknown``, who gets no view, and neither
    does ``system``. Rows without ``conv_id`` belong to no dialogue and are
    left out. Dialogues of over 1000 turns are rendered in parts of
    1000, every part for everyone who speaks in the dialogue. If the dialogue opens with a system turn,
    so does each of its parts.
    """
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").isNull().alias("late"), "turn", F.coalesce("role", F.lit(UNKNOWN)).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text")).distinct()
    numbered = running_sums(turns, ["conv_id", "late", "turn", "speaker", "text"], {"number": F.lit(1)})
    system = F.min_by(F.struct(F.when(F.col("speaker") == SYSTEM, F.col("text")).alias("text")), "number")["text"]
    starts = numbered.groupBy("conv_id").agg(F.min("number").alias("first"), F.collect_set("speaker").alias("speakers"), system.alias("opening"))
    placed = numbered.join(starts, "conv_id").withColumn("at", F.col("number") - F.col("first"))
    dialogues = placed.groupBy("conv_id", F.floor(F.col("at") / PART_TURNS).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("at", "speaker", "text"))).alias("turns"), F.first("speakers").alias("speakers"), F.first("opening").alias("opening"))
    return dialogues.mapInPandas(_perspectives, "conv_id long, part long, speaker string, n_turns int, rendered string, "
                                                "learn_from array<int>, learn_to array<int>")


def rotate_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations from the view of each of their participants."""
    return rotate_perspectives(table(spark, data_dir, "conversations"))
