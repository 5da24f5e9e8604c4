"""Product names that share most of their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshare.functions.columns import WHITE_SPACE_CLASS
from tillshare.session import checkpointed


def name_words(name: Column) -> Column:
    """The different words of a name in lower case, sorted; words are what white space parts."""
    return F.array_sort(F.array_distinct(F.filter(F.split(F.lower(name), f"{WHITE_SPACE_CLASS}+"), lambda w: w != "")))


def similar_names(products: DataFrame, shared: int = 3, of: int = 5) -> DataFrame:
    """Every pair of different product names with at least ``shared`` out of ``of`` of their words in common.

    ``similarity`` is the number of words in both over the number in either.  Names with the same words are
    one set from the start.  Each set's words are ordered from the rarest to the most common, and only
    the first few stand for it: two sets that are similar enough must share one of these.  Sets meet where
    they do, so a common word brings together only names made of nothing rarer.  Each pair is compared
    once, at the first such word, and names join their sets again at the end.
    """
    names = products.select(F.col("product_name").alias("name"), name_words(F.col("product_name")).alias("words"))
    names = checkpointed(names.where(F.size("words") > 0).distinct())
    sets = names.select("words").distinct()
    words = sets.select("words", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    ranked = words.join(counts, "word").groupBy("words").agg(F.array_sort(F.collect_list(F.struct("sets", "word"))).alias("ranked"))
    size = F.size("words")
    first = F.slice(F.col("ranked.word"), 1, size - F.ceil(size * shared / F.lit(of)).cast("int") + 1)
    standing = checkpointed(ranked.select("words", first.alias("first")))
    keyed = standing.select("words", "first", F.explode("first").alias("word"))
    a, b = keyed.alias("a"), keyed.alias("b")
    both, either = F.size(F.array_intersect("a.words", "b.words")), F.size(F.array_union("a.words", "b.words"))
    pairs = (
        a.join(b, F.col("a.word") == F.col("b.word"))
        .where((F.col("a.words") < F.col("b.words")) & (F.size("a.words") * of >= F.size("b.words") * shared) & (F.size("b.words") * of >= F.size("a.words") * shared))
        .where(F.array_intersect("a.first", "b.first")[0] == F.col("a.word"))
        .where(both * of >= either * shared)
        .select(F.col("a.words").alias("words_a"), F.col("b.words").alias("words_b"), (both / either).alias("similarity"))
    )
    pairs = pairs.union(sets.select("words", "words", F.lit(1.0)))
    found = pairs.join(names.toDF("a", "words_a"), "words_a").join(names.toDF("b", "words_b"), "words_b")
    found = found.where((F.col("words_a") != F.col("words_b")) | (F.col("a") < F.col("b")))
    return found.select(F.least("a", "b").alias("name_a"), F.greatest("a", "b").alias("name_b"), "similarity")
