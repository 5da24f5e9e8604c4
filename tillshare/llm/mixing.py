"""Mixing sources to target weights from fixed-length blocks of words."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillshare.llm.ordering import checkpointed, with_running_total

WORD = r"[^\x20\x09-\x0D]+"
# Slots listed by one row before they are spread over tasks.
_SLOTS_PER_ROW = 65_536
# Rounds of the permutation; each swaps about half of the positions with a random partner.
_ROUNDS = 12


@dataclass(frozen=True)
class Mix:
    """Sources in code-point order (NULL last) take ``weights`` in turn and give ``share`` times all words.

    No source is repeated more than ``repeat`` times.  ``block`` is the largest block length in words.
    """

    weights: Sequence[float] = (3.0, 1.0, 2.0)
    share: float = 1.5
    repeat: int = 2
    block: int = 256
    shards: int = 64
    seed: int = 7


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """(source, source_size) with ``rank`` and ``target``, the words that the source gives to the mix.

    What a source cannot give within ``mix.repeat`` is shared again among the others by weight.  In
    the end the sources with the fewest words per weight are full and the others get their weight
    times one level.  Taking 0, 1, 2, ... of them as full gives levels whose largest is the true one.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    tightest = Window.orderBy(F.col("source_size") / F.col("weight"), "rank")
    ranked = sizes.withColumn("rank", F.row_number().over(ordered) - 1)
    ranked = ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in mix.weights]), F.col("rank") % len(mix.weights) + 1))
    full = F.coalesce(F.sum("source_size").over(tightest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * mix.repeat
    left = F.sum("source_size").over(Window.partitionBy()) * mix.share - full
    level = left / F.sum("weight").over(tightest.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    target = F.least(F.col("level") * F.col("weight"), (F.col("source_size") * mix.repeat).cast("double"))
    return levels.select("source", "source_size", "rank", target.alias("target"))


def permuted(position: Column, size: Column, *seeds: Column) -> Column:
    """A pseudorandom permutation of 0 .. size - 1, by rounds that swap positions in pairs."""

    def swap(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*seeds, i), size) - x, size)
        return F.when(F.xxhash64(*seeds, i, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), position, swap)


def block_slots(sources: DataFrame, mix: Mix) -> DataFrame:
    """(rank, block, pass, shard, words): the blocks that the mix takes, with repeats.

    A source with a target of t words fills t / block length slots; the last slot takes part of a
    block.  Every slot draws its output shard, so that a source's counts over the shards are
    multinomial.  Slots go round the source's blocks once per pass, each pass in an order of its own.
    """
    slots = sources.where("target > 0").withColumn("filled", F.col("target") * F.col("blocks") / F.col("source_size"))
    slots = slots.withColumn("last", F.ceil(F.round("filled", 6)) - 1)
    slots = slots.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), "last", F.lit(_SLOTS_PER_ROW).cast("long"))))
    # With a given number, the few rows stay apart, each with the slots that it stands for.
    slots = slots.repartition(max(1, slots.count()), "rank", "first")
    slots = slots.withColumn("slot", F.explode(F.sequence("first", F.least("last", F.col("first") + _SLOTS_PER_ROW - 1))))
    slots = slots.withColumn("pass", F.floor(F.col("slot") / F.col("blocks")))
    seed = F.lit(mix.seed)
    return slots.select(
        "rank",
        permuted(F.pmod("slot", "blocks"), F.col("blocks"), seed, F.col("rank"), F.col("pass")).alias("block"),
        "pass",
        F.pmod(F.xxhash64(seed, "rank", "slot"), F.lit(mix.shards)).cast("int").alias("shard"),
        F.round(F.least(F.lit(1.0), F.col("filled") - F.col("slot")) * F.col("length")).cast("long").alias("words"),
    )


def mixed_spans(documents: DataFrame, mix: Mix = Mix(), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """For every document the parts that the mix takes, as rows of words ``begin`` to ``end`` (exclusive).

    Columns: id, key (hash of id and text), copy (0 for the first of repeated rows), size in words,
    source_size, target, and shard, pass, begin, end, all NULL in the one row of a document of
    which nothing is taken.  A source's documents, in order of their ids, form one stream of words
    that is cut into blocks of equal length.  NULL and empty texts have size 0; a NULL source is a source
    like any other; the same table always gives the same mix.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(source_col).alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
    rows = checkpointed(rows.withColumn("copy", F.row_number().over(Window.partitionBy("id", "key").orderBy("source")) - 1))
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), mix)
    sources = sources.withColumn("length", F.greatest(F.lit(1), F.ceil(F.col("source_size") / F.ceil(F.col("source_size") / mix.block))))
    sources = checkpointed(sources.withColumn("blocks", F.ceil(F.col("source_size") / F.col("length"))))
    placed = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).drop("source")
    placed = with_running_total(placed, ["rank"], ["id", "key", "copy"], F.col("size"), "start")
    finish = F.col("start") + F.col("size")
    touched = F.sequence(F.floor(F.col("start") / F.col("length")), F.floor((finish - 1) / F.col("length")))
    parts = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, touched)))
    # Slots come from a few source rows but grow with the documents: they must not be broadcast.
    parts = parts.join(block_slots(sources, mix).hint("merge"), ["rank", "block"], "left")
    begin = F.greatest(F.col("start"), F.col("block") * F.col("length"))
    end = F.least(finish, F.col("block") * F.col("length") + F.col("words"))
    taken = F.when(F.col("words").isNotNull() & (end > begin), F.struct("shard", "pass", (begin - F.col("start")).alias("begin"), (end - F.col("start")).alias("end")))
    return parts.select("id", "key", "copy", "size", "source_size", "target", taken.alias("taken")).select("id", "key", "copy", "size", "source_size", "target", "taken.*")


def words_taken(spans: DataFrame) -> DataFrame:
    """One row per document of ``mixed_spans``: the words taken of it, repeats counted."""
    taken = F.coalesce(F.sum(F.col("end") - F.col("begin")), F.lit(0)).alias("taken")
    return spans.groupBy("id", "key", "copy", "size", "source_size", "target").agg(taken)


def mixed_documents(documents: DataFrame, mix: Mix = Mix(), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: a row with all columns of ``documents`` per document and pass.

    A document that a pass takes whole keeps its text; of others the text is the words taken, in
    order, with single spaces.  Documents of which nothing is taken are absent.  Of rows that repeat
    id and text, the other columns are those of any one.  Columns may have any names.  An empty table gives
    an empty mix.
    """
    spans = mixed_spans(documents, mix, id_col, text_col, source_col).where("end IS NOT NULL")
    begins = F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("parts")
    passes = spans.groupBy("id", "key", "copy", "pass", "size").agg(begins, F.sum(F.col("end") - F.col("begin")).alias("words"))
    passes = passes.select("id", "key", "parts", (F.col("words") == F.col("size")).alias("whole"))
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    texts = documents.select(F.col(id_col).alias("of"), F.xxhash64(id_col, text_col).alias("of_key"), row).dropDuplicates(["of", "of_key"])
    found = texts.join(passes, (F.col("key") == F.col("of_key")) & F.col("id").eqNullSafe(F.col("of")))
    own = F.col("row")[text_col]
    words = F.regexp_extract_all(own, F.lit(WORD), F.lit(0))
    part = F.flatten(F.transform("parts", lambda p: F.slice(words, (p["begin"] + 1).cast("int"), (p["end"] - p["begin"]).cast("int"))))
    text = F.when(F.col("whole"), own).otherwise(F.array_join(part, " "))
    return found.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in documents.columns])
