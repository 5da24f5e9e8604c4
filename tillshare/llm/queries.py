"""The operators applied to the tables of a corpus folder, each with its production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshare.llm.embeddings import embedding_duplicates
from tillshare.llm.licenses import scan_licenses
from tillshare.llm.mixing import mixed_spans, words_taken
from tillshare.llm.packing import pack_documents
from tillshare.llm.sharding import shard_documents
from tillshare.llm.simhash import near_duplicates
from tillshare.llm.toxicity import ToxicityModel, drawn_by_hash, train_toxicity
from tillshare.llm.vector_codes import encode_vectors, train_codebooks, with_label_error
from tillshare.llm.warc import read_records, write_archives
from tillshare.llm.window_packing import pack_as_they_come
from tillshare.session import work_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file used for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document, by a checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    packed = pack_documents(corpus_table(spark, data_dir, "documents"), word_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    groups = near_duplicates(corpus_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1, 2 in turn."""
    taken = words_taken(mixed_spans(corpus_table(spark, data_dir, "documents")))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """A model learnt from about 20,000 of the labelled documents that are not held out.

    The labels are drawn first, so they are few enough to broadcast and no other text is read into the join.
    """
    labels = corpus_table(spark, data_dir, "labels").where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return train_toxicity(documents.join(F.broadcast(drawn_by_hash(labels, 20_000, "doc_id")), "doc_id"), most_documents=20_000)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, and the verdict at one half."""
    documents = corpus_table(spark, data_dir, "documents")
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity_model(spark, data_dir).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names: by exact phrases, and by notices that may be reworded."""
    found = scan_licenses(corpus_table(spark, data_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    begins = F.transform(exact, lambda s: s["begin"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    best = F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(begins).alias("first_word"), F.array_max(begins).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"), best.alias("score"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding: equal label and a cosine of 0.98 or more."""
    return embedding_duplicates(corpus_table(spark, data_dir, "embeddings"), least=0.98)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with a checksum of each text."""
    sharded = shard_documents(corpus_table(spark, data_dir, "documents"), shards=40)
    checksum = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32")
    return sharded.select("doc_id", "size", checksum, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives in the shared folder and read back from them."""
    index = write_archives(corpus_table(spark, data_dir, "pages"), work_path(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences that need no padding to 2048 tokens, with a checksum of its ids."""
    packed = pack_as_they_come(corpus_table(spark, data_dir, "documents"), word_tokenizer(), size=2048)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight codebook entries, its error and its label's, and a checksum of the codebooks."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    books = train_codebooks(vectors, parts=8, entries=16, rounds=6, scale=4096)
    numbers = ",".join(map(str, books.entries.ravel().tolist())) if books else ""
    coded = with_label_error(encode_vectors(vectors, books))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
