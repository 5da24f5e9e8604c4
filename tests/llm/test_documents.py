"""Document operators against brute force on small tables made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import without_near_duplicates
from tillshare.llm.fingerprints import signature
from tillshare.llm.licenses import NOTICES, PHRASES, TEXTS, WORD, scan_licenses
from tillshare.llm.mixing import Mix, mixed_documents, mixed_spans, words_taken
from tillshare.llm.packing import Capacity, best_fit, pack_documents
from tillshare.llm.sharding import shard_documents
from tillshare.llm.simhash import block_masks, near_duplicates, text_fingerprint
from tillshare.llm.tokens import WordEncoder
from tillshare.llm.toxicity import drawn_by_hash, stretches, train_toxicity

# Invented words; some documents are exact or near copies, others empty, NULL or very long.
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abcdeéß") for _ in range(RANDOM.randint(1, 7))) for _ in range(300)]


def text(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


BASE = text(400)
ROWS = [(i, text(RANDOM.randint(1, 80))) for i in range(60)]
ROWS += [(60 + i, BASE + " " + text(1)) for i in range(12)] + [(72 + i, BASE) for i in range(5)]
ROWS += [(80, None), (81, ""), (82, " \n\t"), (83, text(20_000)), (84, "A b\x0bC"), (None, "no id"), (85, "twice"), (85, "twice")]


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_simhash_components_match_all_pairs(documents):
    found = near_duplicates(documents(ROWS), chunk=4).collect()
    rows = [r for r in ROWS if r[0] is not None]
    prints = [text_fingerprint(t, 4) for _, t in rows]
    component = {d: d for d, _ in rows}
    for _ in rows:
        for (a, _), x in zip(rows, prints):
            for (b, _), y in zip(rows, prints):
                if ((x ^ y) & (2**64 - 1)).bit_count() <= 4:
                    component[a] = component[b] = min(component[a], component[b])
    assert len(found) == len(ROWS)
    assert {r.doc_id: r.component for r in found if r.doc_id is not None} == component
    assert near_duplicates(documents(ROWS).limit(0)).count() == 0


def test_simhash_bits_by_definition():
    words = BASE.split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert text_fingerprint(BASE, 4) & (2**64 - 1) == bits
    assert text_fingerprint(None, 4) == text_fingerprint(" ", 4) == 0
    assert text_fingerprint("Ab", 4) & (2**64 - 1) == xxhash.xxh64_intdigest(b"ab", 42)


def test_close_fingerprints_share_a_mask():
    for _ in range(500):
        flips = sum(1 << b for b in RANDOM.sample(range(64), 4))
        assert any(flips & m == 0 for m in block_masks(4))


def test_packing_keeps_every_token(documents):
    packed = pack_documents(documents(ROWS), tokenizer(), capacity=Capacity(tokens=512, attention=512 * 512)).collect()
    whole = Tokenizer.from_file(tokenizer())
    expected = sorted(repr((d, [*whole.encode(t or "", add_special_tokens=False).ids, 1])) for d, t in ROWS if d != 85)
    joined = {}
    for r in sorted(packed, key=lambda r: r.piece):
        if r.doc_id != 85:
            assert r.start == len(joined.get(r.doc_id, []))
            joined.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert sorted(repr(x) for x in joined.items()) == expected
    assert sum(r.doc_id == 85 for r in packed) == 2
    sequences = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 512
    assert len(sequences) <= -(-sum(r.length for r in packed) // 512) + 8


@pytest.mark.parametrize("rule", ["residual", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.array([RANDOM.randint(1, 100) for _ in range(500)])
    sequence, offset = best_fit(lengths, Capacity(tokens=100, documents=3, attention=6_000, rule=rule))
    for s in set(sequence[lengths**2 <= 6_000].tolist()):
        of = lengths[sequence == s]
        assert of.sum() <= 100 and len(of) <= 3 and (len(of) == 1 or (of**2).sum() <= 6_000)


def test_sequences_hold_as_many_documents_as_tokens(documents):
    packed = pack_documents(documents([(i, None) for i in range(4_096)]).coalesce(1).repartition(1), tokenizer())
    assert packed.count() == 4_096 and packed.groupBy("sequence_id").count().count() <= 8


def test_word_encoder_equals_the_tokenizer():
    whole, encoder = Tokenizer.from_file(tokenizer()), WordEncoder(tokenizer())
    texts = ["a<|endoftext|>b", "İ ΣΑΣ ſt µm ½ ² ª", "x\x1cy\x85z\xa0w", "it's DON'T 'S a.b ..,", "é 漢字 ا 😀", "12,3.4 $5"]
    texts += ["".join(RANDOM.choice("aZ'sé½ \t\n<|>.İΣ漢́") for _ in range(40)) for _ in range(500)]
    for t in texts:
        assert np.frombuffer(encoder.encode(t), "<u4").tolist() == whole.encode(t, add_special_tokens=False).ids


def test_mix_meets_targets_and_never_exceeds_repeats(documents):
    mix = Mix(block=16)
    docs = documents(ROWS, source=lambda i: [None, "a", "b", "c"][i % 4])
    taken = words_taken(mixed_spans(docs, mix)).collect()
    assert len(taken) == len(ROWS)
    assert all(r.taken <= 2 * r.size for r in taken)
    by_target = {}
    for r in taken:
        by_target[r.target] = by_target.get(r.target, 0) + r.taken
    assert all(abs(words - target) <= 17 for target, words in by_target.items())
    assert sum(by_target) == pytest.approx(1.5 * sum(r.size for r in taken))
    assert sorted(map(str, taken)) == sorted(map(str, words_taken(mixed_spans(docs, mix)).collect()))
    mixed = mixed_documents(docs, mix)
    assert mixed.columns == docs.columns
    assert sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mixed.where("doc_id <> 85").collect()) == sum(r.taken for r in taken if r.id not in (85, None))
    assert words_taken(mixed_spans(docs.limit(0), mix)).count() == 0


def test_mix_keeps_columns_of_any_name(documents):
    names = {"size": "_key", "source": "source"}
    docs = documents([(1, "a b c"), (2, "d e"), (3, "f")]).withColumnsRenamed(names)
    for name in ("_whole", "_id", "_parts", "key", "row", "id", "whole"):
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    mixed = mixed_documents(docs, Mix(share=1.0, weights=(1.0,)))
    own = {r.doc_id: r.asDict() for r in docs.collect()}
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert all({**r.asDict(), "text": 0} == {**own[r.doc_id], "text": 0} for r in mixed.collect())


@pytest.mark.parametrize("cell_bytes", [1 << 27, 500])
def test_shards_have_nearly_equal_bytes(documents, cell_bytes):
    rows = [r for r in ROWS if r[0] != 83] * 3
    found = shard_documents(documents(rows), 7, cell_bytes=cell_bytes).collect()
    size = lambda t: len((t or "").encode()) + 16
    assert sorted((str(r.doc_id), str(r.text), r["size"]) for r in found) == sorted((str(d), str(t), size(t)) for d, t in rows)
    total = [0] * 7
    for shard in range(7):
        of = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in of) == list(range(len(of)))
        total[shard] = sum(r["size"] for r in of)
    assert max(total) - min(total) <= 6 * max(size(t) for _, t in rows)
    assert shard_documents(documents(rows).limit(0), 7).count() == 0


def test_license_spans(documents):
    rows = [(1, "x Under the MIT-License, under the mit license"), (2, "Apache License, Version 2.0 CC BY-NC"), (3, None), (4, "under the"), (5, "under the MIT license")]
    rows += [(6, "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated documentation files")]
    found = {r.doc_id: (r.n_words, [(s.begin, s.label) for s in r.spans if s.exact], {s.label for s in r.spans}) for r in scan_licenses(documents(rows)).collect()}
    assert found[1] == (9, [(1, "mit"), (5, "mit")], {"mit"})
    assert found[2] == (8, [(0, "apache-2"), (5, "cc-by-nc")], {"apache-2", "cc-by-nc"})
    assert found[3] == (0, [], set()) and found[4] == (2, [], set())
    assert found[6][1:] == ([], {"mit"})


def test_notices_may_have_one_word_put_in_or_replaced(documents):
    rows, labels = [(0, "released under the gnu license")], [None]
    for notice, label in NOTICES.items():
        words = notice.split()
        for i, word in enumerate(words):
            names = word.isupper() or word in label.split("-")
            for edited in [words[:i] + ["permissive"] + words[i:]] + ([] if names else [words[:i] + ["other"] + words[i + 1 :]]):
                rows.append((len(rows), "some text " + " ".join(edited) + " and more"))
                labels.append(label)
    found = {r.doc_id: [s.label for s in r.spans if not s.exact] for r in scan_licenses(documents(rows)).collect()}
    assert found == {i: [label] if label else [] for i, label in enumerate(labels)}


def test_phrases_are_found_at_every_place(documents):
    chooser = random.Random(8)
    pieces = [*PHRASES, *" ".join(PHRASES).split(), "Under THE mit-license", "é", "?", "2"]
    rows = [(i, " ".join(chooser.choices(pieces, k=i % 40))) for i in range(400)]
    expected = {}
    for i, text in rows:
        words = re.findall(WORD, text.lower())
        expected[i] = sorted((at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split())
    found = {r.doc_id: sorted((s.begin, s.label) for s in r.spans if s.exact) for r in scan_licenses(documents(rows)).collect()}
    assert found == expected


def test_whole_licences_are_found_after_light_edits(documents):
    rows = []
    for text in TEXTS:
        words = text.split()
        # Every 25th word is replaced and another one put in before it.
        edited = [e for i, w in enumerate(words) for e in (["truly", "changed"] if i % 25 == 3 else [w])]
        rows.append((len(rows), "some text " * 5_000 + " ".join(edited) + " and more" * 50))
    rows.append((len(rows), " ".join(sorted(" ".join(TEXTS).split()))))
    found = {r.doc_id: r.spans for r in scan_licenses(documents(rows), phrases={}, notices={}).collect()}
    assert [[s.label for s in found[i]] for i in range(len(rows))] == [[label] for label in TEXTS.values()] + [[]]
    for (span,), text in zip(map(found.get, range(len(TEXTS))), TEXTS):
        assert span.score >= 0.7 and abs(span.begin - 10_000) <= 5 and abs(span.end - span.begin - len(text.split())) <= 20


def test_signatures_estimate_generalised_jaccard():
    words = [RANDOM.choice(WORDS) for _ in range(2_000)]
    agree = []
    for share in (0.2, 0.5, 0.8):
        other = words[: int(2_000 * share)] + [w + "x" for w in words[int(2_000 * share) :]]
        a, b = (np.frombuffer(signature(" ".join(w)), "<u2") for w in (words, other))
        agree.append((a == b).mean() - share / (2 - share))
    assert np.abs(agree).max() < 0.25 and abs(np.mean(agree)) < 0.12
    assert signature(None) == signature(" ") and signature("a b") == signature("A  b")


def test_toxicity_learns_invented_insults(documents, spark):
    # The insults are invented words; labels say which texts hold one.
    insults = ["grumbold", "snarfink", "blotwick"]
    rows = [(i, text(40) + (f" {insults[i % 3]} " if i % 4 == 0 else " ") + text(5)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(999, None)], "doc_id long, toxic int")
    model = train_toxicity(documents(rows[:300]).join(labels, "doc_id"))
    new = rows[300:] + [(1, "a g.r.u.m.b.o.l.d b"), (2, None), (3, ""), (4, text(30_000))]
    score = [r[0] for r in documents(new).select(model.score(F.col("text"))).collect()]
    right = [(s >= 0.5) == (i % 4 == 0) for s, (i, _) in zip(score, rows[300:])]
    assert np.mean(right) >= 0.95 and score[100] >= 0.5 and max(score[101:]) < 0.5
    untaught = train_toxicity(documents(new).join(labels, "doc_id").limit(0))
    assert documents(new).select(untaught.score(F.col("text"))).first()[0] == 0.5


def test_toxicity_sees_through_gaps_and_inserted_letters(documents, spark):
    # The insults are invented words; labels say which texts hold one.
    insults = ["grumbold", "snarfink", "blotwick"]
    rows = [(i, text(40) + (f" {insults[i % 3]} " if i % 4 == 0 else " ") + text(5)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = train_toxicity(documents(rows).join(labels, "doc_id"))
    hidden = ["g r u m b o l d", "sn a r f i nk", "grumxbold", "snaurfink", "blotwqick"]
    new = [(i, f"{BASE[:100]} {word} {BASE[:100]}") for i, word in enumerate(["", *hidden])]
    score = [r[0] for r in documents(new).select(model.score(F.col("text"))).collect()]
    assert score[0] < 0.5 and min(score[1:]) >= 0.5


def test_long_texts_are_cut_at_white_space():
    for text in ("ab cde\nf " * 50, "x" * 300, "", "y" * 90 + " z" * 40):
        found = list(stretches(text, 100))
        assert max(map(len, found)) <= 100
        assert "x" in text or "".join(found) == text and all(not s or s[0].isspace() for s in found[1:])
    assert [len(s) for s in stretches("x" * 300, 100)] == [100] * 6 + [84]


def test_labelled_rows_are_drawn_by_hash(spark):
    rows = spark.range(50_000)
    assert drawn_by_hash(rows, 50_000, "id").count() == 50_000
    assert abs(drawn_by_hash(rows, 10_000, "id").count() - 10_000) < 500


def test_different_texts_that_share_an_id_stay(documents, spark):
    first, second, third = (" ".join(RANDOM.choice(WORDS) for _ in range(200)) for _ in range(3))
    rows = [(1, first), (2, second), (2, first), (2, third), (3, second), (3, second), (None, first)]
    kept = without_near_duplicates(spark, documents(rows), "").collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("1", first), ("2", second), ("2", third), ("None", first)])
