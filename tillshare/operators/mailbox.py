"""Conversations in a mailbox whose replies quote the message they answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillshare.session import checkpointed

# Message numbers handled together: bounds the equal texts that a task orders.
NUMBERS_AT_ONCE = 10_000


def _at_depth(text: Column, depth: int) -> Column:
    """The lines of a message with ``depth`` quotation marks in front, without these, as one line."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    if depth == 0:
        lines = F.filter(lines, lambda line: ~line.startswith(">"))
    else:
        marks = lambda line: F.regexp_extract(line, "^>[> ]*", 0)
        lines = F.filter(lines, lambda line: F.length(F.translate(marks(line), " ", "")) == depth)
        lines = F.transform(lines, lambda line: F.regexp_replace(line, "^>[> ]*", ""))
    return F.trim(F.regexp_replace(F.array_join(lines, " "), "[ \t\r\n]+", " "))


def answered_messages(messages: DataFrame, numbers_at_once: int = NUMBERS_AT_ONCE) -> DataFrame:
    """Each message's own text and ``parent_id``, the earlier message that it quotes.

    The parent's own text is what the message quotes, and the parent quotes what the message quotes one level
    deeper.  Of several such messages the latest is taken.  Texts meet by a hash of both.

    Short texts are common, so equal texts are cut into ranges of ``numbers_at_once`` message numbers.  Inside a
    range, messages are put in order; what lies before it comes from the last such message of earlier ranges.
    """
    levels = [_at_depth(F.col("text"), depth).alias(name) for depth, name in enumerate(("own_text", "quote", "deeper"))]
    parsed = checkpointed(messages.select("message_id", *levels))
    texts = lambda a, b: F.sha2(F.concat_ws("\n", a, b), 256).alias("texts")
    part = F.expr(f"message_id DIV {numbers_at_once}").alias("part")
    written = parsed.where("own_text <> ''").select(texts("own_text", "quote"), part, "message_id", F.lit(False).alias("asks"))
    asked = parsed.where("quote <> ''").select(texts("quote", "deeper"), part, "message_id", F.lit(True).alias("asks"))
    before = Window.partitionBy("texts", "part").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = written.union(asked).withColumn("near", F.max(F.when(~F.col("asks"), F.col("message_id"))).over(before)).where("asks")
    latest = written.groupBy("texts", "part").agg(F.max("message_id").alias("latest"))
    ranges = latest.union(asked.select("texts", "part", F.lit(None).cast("long")).distinct()).groupBy("texts", "part").agg(F.max("latest").alias("latest"))
    earlier = Window.partitionBy("texts").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("texts", "part", F.max("latest").over(earlier).alias("far")).where("far IS NOT NULL")
    parents = near.join(ranges, ["texts", "part"], "left").select("message_id", F.coalesce("near", "far").alias("parent_id"))
    return parsed.join(parents, "message_id", "left").select("message_id", "parent_id", "own_text")


def conversations(messages: DataFrame) -> DataFrame:
    """Per message: its conversation, the message it answers, its turn and its own text.

    A conversation is named after its first message, whose turn is 0.  Each round doubles how far every
    message has climbed towards it, so very long conversations take few rounds.
    """
    answers = checkpointed(answered_messages(messages))
    climbing = answers.where("parent_id IS NOT NULL").select("message_id", F.col("parent_id").alias("top"), F.lit(1).cast("long").alias("turn"))
    done = climbing.limit(0)
    while not climbing.isEmpty():
        above = done.union(climbing).select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("turn").alias("more"))
        step = checkpointed(climbing.join(above, "top", "left"))
        done = done.union(step.where("next IS NULL").select("message_id", "top", "turn"))
        climbing = step.where("next IS NOT NULL").select("message_id", F.col("next").alias("top"), (F.col("turn") + F.col("more")).alias("turn"))
    found = answers.join(done, "message_id", "left")
    first, turn = F.coalesce("top", "message_id"), F.coalesce("turn", F.lit(0))
    return found.select("message_id", first.alias("conversation_id"), "parent_id", turn.alias("turn"), "own_text")
