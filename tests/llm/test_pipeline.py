"""The whole pipeline on a small corpus made up for the test; insults are invented words."""

import random

import numpy as np

import corpus_pipeline

CHOOSER = random.Random(12)
WORDS = ["".join(CHOOSER.choice("abcdeghilmnorstu") for _ in range(CHOOSER.randint(2, 7))) for _ in range(400)]


def text(words):
    return " ".join(CHOOSER.choices(WORDS, k=words))


def test_pipeline_keeps_clean_single_documents(spark, scratch):
    insults = ["grumbold", "snarfink", "blotwick"]
    toxic = {i for i in range(400) if i % 5 == 0}
    texts = {i: text(40) + (f" {insults[i % 3]} " if i in toxic else " ") + text(20) for i in range(400)}
    # Exact and near copies of clean documents, a document of many sequences, and texts without words.
    long = text(20_000)
    texts |= {400 + i: texts[4] for i in range(20)} | {420: long, 421: long + " " + text(1), 422: None, 423: "", 424: None}
    copies = {*range(400, 420), 421, 423, 424}
    rows = [(i, t, "xx", [None, "a", "b"][i % 3], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, None, int(i in toxic)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    packed = corpus_pipeline.run(spark, scratch).toPandas()
    kept = set(packed.doc_id)
    assert not kept & copies
    assert len(kept & toxic) <= 0.05 * len(toxic)
    # The mix takes up to twice what a source holds, so it may leave out some documents of sources with a small weight.
    clean = set(texts) - toxic - copies - {422}
    assert len(kept & clean) >= 0.6 * len(clean) and 420 in kept
    assert packed.length.max() == 4096 and (packed.ids.map(len) == 4 * packed.length).all()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = np.cumsum(sequence.length.to_numpy())
        assert ends[-1] <= 4096 and sequence.offset.tolist() == [0, *ends[:-1].tolist()]


def test_stages_take_empty_tables(spark, scratch):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, documents, scratch)
        assert found.columns == documents.columns and found.count() == 0
    assert corpus_pipeline.run(spark, scratch).count() == 0
