"""Conversations rebuilt from messages that quote one another."""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillshare.llm.ordering import checkpointed, with_running_total

_PARAGRAPH = re.compile(r"\n\s*\n")
_SENTENCE = re.compile(r"(?<=[.!?…。！？])\s+")
_QUOTED = re.compile(r"((?:[ \t]*>)*)[ \t]?(.*)")


def split_levels(text: str | None) -> tuple[str, list[str]]:
    """The message's own lines, and its quoted lines by level: what it answers, what that answers, and so on."""
    levels: list[list[str]] = [[]]
    for line in (text or "").splitlines():
        marks, words = _QUOTED.fullmatch(line).groups()
        level = marks.count(">")
        levels += [[] for _ in range(level + 1 - len(levels))]
        levels[level].append(words if level else line)
    own, *quoted = ["\n".join(lines).strip() for lines in levels]
    return own, quoted


def _plain(text: str) -> str:
    """The text without regard to case, white space and line breaks."""
    return " ".join(text.lower().split())


def _sentences(text: str) -> set[str]:
    return {s for part in _PARAGRAPH.split(text) for s in _SENTENCE.split(_plain(part))} - {""}


def passages(text: str) -> set[str]:
    """What a reply may quote of a text: all of it, its paragraphs, its lines and its sentences."""
    return ({_plain(p) for p in [text, *_PARAGRAPH.split(text), *text.splitlines()]} | _sentences(text)) - {""}


def _keys(text: str, answered: list[str]) -> list[tuple[int, int, int]]:
    """(hash, depth, length) of each passage alone and together with what it answers, ever deeper.

    A level is known by its longest sentence, which trimmed quotes tend to keep.  A text that answers
    nothing has that as its context.
    """
    contexts = [""]
    for level in answered:
        if not (sentences := _sentences(level)):
            break
        contexts.append(f"{contexts[-1]}\n{max(sentences, key=lambda s: (len(s), s))}")
    if len(contexts) == 1:
        contexts.append("\n")
    return [(xxhash.xxh64_intdigest(f"{p}\n{c}".encode("utf-8", "replace")) - (1 << 63), d, len(p)) for p in passages(text) for d, c in enumerate(contexts)]


_KEYS = T.ArrayType(T.StructType().add("key", T.LongType()).add("depth", T.IntegerType()).add("length", T.IntegerType()))


@F.pandas_udf(T.StructType().add("own", T.StringType()).add("said", T.ArrayType(T.LongType())).add("quoted", _KEYS))
def _levels(texts: pd.Series) -> pd.DataFrame:
    split = [split_levels(t) for t in texts]
    named = lambda keys: [dict(zip(("key", "depth", "length"), k)) for k in keys]
    rows = [(own, [k[0] for k in _keys(own, quoted)], named(_keys(quoted[0], quoted[1:])) if quoted else []) for own, quoted in split]
    return pd.DataFrame(rows, columns=["own", "said", "quoted"])


def reply_ordered(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """All columns of ``messages`` with quotes removed from the text, and conversation, parent, depth and position.

    A reply may quote a message whole or in part.  Each quoted passage is joined, by the hash of its
    normalised words, to the earliest message (smallest id) that says it, and also to the earliest
    that says it in answer to what the deeper quotes hold.  Of these messages the reply answers the one with
    the longest passage in common, then the one that agrees with the most levels, then the one with the
    most text in common, then the earliest.  Only earlier messages count.  The conversation
    is the id of the first message, ``depth`` the number of replies from there, and ``position`` counts
    its messages from 0 by depth and then by id, so no reply comes before what it answers.

    Messages whose quote matches nothing, and those without quotes, begin conversations.  Equal
    messages have one original, so copies of a conversation join the first; no pairs of copies are
    formed.  Rows without an id keep their text and have NULL in the new columns; rows that repeat an
    id share one place.  Other columns may have any names; those named like a new column are replaced by it.
    Without messages the result is empty.
    """
    new = ["conversation", "parent", "depth", "position"]
    others = [c for c in messages.columns if c not in (text_col, *new)]
    row = F.struct(F.lit(0).alias("-"), *[F.col(f"`{c}`") for c in others]).alias("row")
    parsed = messages.select(F.col(id_col).cast("long").alias("of"), row, _levels(text_col).alias("levels"))
    parsed = checkpointed(parsed.select("of", "row", "levels.*"))
    hashes = checkpointed(parsed.where("of IS NOT NULL").select(F.col("of").alias("id"), "said", "quoted").dropDuplicates(["id"]))
    said = hashes.select("id", F.explode("said").alias("key")).groupBy("key").agg(F.min("id").alias("parent"))
    matched = hashes.select("id", F.inline("quoted")).join(said, "key").where("parent < id")
    matched = matched.groupBy("id", "parent").agg(F.max("length").alias("longest"), F.max("depth").alias("depth"), F.sum("length").alias("all"))
    best = F.max_by("parent", F.struct("longest", "depth", "all", -F.col("parent")))
    links = checkpointed(matched.groupBy("id").agg(best.alias("parent")))

    # Every round doubles the number of replies that ``above`` lies up the conversation.  Messages
    # that have reached its first message rest; the others look up how far their ``above`` has come.
    climbing = checkpointed(links.select("id", F.col("parent").alias("above"), F.lit(1).alias("depth"), F.lit(False).alias("first")))
    while climbing.where("NOT first").limit(1).count():
        higher = climbing.select(F.col("id").alias("above"), F.col("above").alias("_above"), F.col("depth").alias("_depth"), F.col("first").alias("_first"))
        climbed = climbing.where("NOT first").join(higher, "above", "left")
        climbed = climbed.select("id", F.coalesce("_above", "above").alias("above"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"), F.coalesce("_first", F.lit(True)).alias("first"))
        climbing = checkpointed(climbing.where("first").union(climbed))
    placed = hashes.select("id").join(climbing, "id", "left").join(links, "id", "left")
    placed = placed.select("id", F.coalesce("above", "id").alias("conversation"), "parent", F.coalesce("depth", F.lit(0)).alias("depth"))
    placed = with_running_total(placed, ["conversation"], ["depth", "id"], F.lit(1), "position")
    found = parsed.join(placed, F.col("of") == F.col("id"), "left")
    kept = [F.col("own").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in messages.columns if c not in new]
    return found.select(*kept, *new)
