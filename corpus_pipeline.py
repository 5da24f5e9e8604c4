"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshare.llm.mixing import mixed_documents
from tillshare.llm.packing import pack_documents
from tillshare.llm.queries import toxicity_model, word_tokenizer
from tillshare.llm.simhash import near_duplicates
from tillshare.session import work_path


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, finds harmless."""
    return docs.where(toxicity_model(spark, data_dir).score(F.col("text")) < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates.

    Documents are told apart by id and text, so different texts that share an id all stay.  Documents
    without an id stay too.
    """
    named = docs.where("doc_id IS NOT NULL").withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(named, id_col="_row", shingle=4, max_bits=4).select("_row", "component")
    first = named.select("doc_id", "_row").join(groups.distinct().hint("merge"), "_row").groupBy("component").agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("_row"))
    single = named.join(first.hint("merge"), "_row", "left_semi").dropDuplicates(["_row"])
    return single.select(docs.columns).union(docs.where("doc_id IS NULL"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the proportions of the source weights, repeated or cut where those ask for it."""
    mixed = mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as token ids, placed in sequences of 4096 tokens."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("simhash near-duplicates", without_near_duplicates),
    ("source mixing", mixed_to_weights),
    ("best-fit packing", packed_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        written = work_path(spark, "pipeline", name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
