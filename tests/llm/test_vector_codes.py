"""Vector codes against plain loops, on vectors made up for the tests."""

import numpy as np
import pytest

from tillshare.llm.vector_codes import EntryTree, encode_vectors, train_codebooks, with_label_error

RANDOM = np.random.default_rng(12)


@pytest.mark.parametrize("entries, spread", [(1, 9), (3, 2), (16, 3), (16, 4000), (256, 4), (200, 500)])
def test_tree_finds_what_all_comparisons_find(entries, spread):
    # Small spreads make equal entries and equal distances common.
    points = RANDOM.integers(-spread, spread, (entries, 3))
    queries = RANDOM.integers(-spread, spread, (2_000, 3))
    squares = ((queries[:, None] - points) ** 2).sum(axis=2)
    entry, distance = EntryTree(points).nearest(queries)
    assert entry.tolist() == squares.argmin(axis=1).tolist()
    assert distance.tolist() == squares.min(axis=1).tolist()


def test_tree_skips_subtrees(monkeypatch):
    compared, improve = [], EntryTree._improve

    def counted(tree, queries, at, *found):
        compared.append(len(at) * len(tree.points))
        improve(tree, queries, at, *found)

    monkeypatch.setattr(EntryTree, "_improve", counted)
    entries = np.arange(0, 1_600, 100).repeat(4) + np.tile(np.arange(4), 16)
    EntryTree(entries[:, None]).nearest(RANDOM.integers(0, 1_600, (1_000, 1)))
    assert sum(compared) < 1_000 * 64 / 2


def expected(rows, parts, entries, rounds, scale):
    """Codes and errors by plain Python integers."""
    kept = sorted((i, [int(np.floor(x * scale)) for x in v]) for i, v, _ in rows if v and all(x is not None and np.isfinite(x) for x in v))
    length = len(kept[0][1]) // parts
    cut = lambda v: [tuple(v[p * length : (p + 1) * length]) for p in range(parts)]
    books = [[cut(v)[p] for _, v in kept[:entries]] for p in range(parts)]
    near = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, v in kept:
                members.setdefault(near(cut(v)[p], book)[1], []).append(cut(v)[p])
            books[p] = [tuple(sum(c) // len(members[n]) for c in zip(*members[n])) if n in members else e for n, e in enumerate(book)]
    found = {i: [near(part, books[p]) for p, part in enumerate(cut(v))] for i, v in kept}
    return books, {i: (bytes(n for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}


def test_codes_equal_plain_clustering(spark):
    rows = [(i, (RANDOM.standard_normal(8) * (i % 3)).tolist(), [None, 0, 1][i % 3]) for i in range(150)]
    rows += [(200, None, 0), (201, [float("nan")] * 8, 0), (202, [None] * 8, 1), (203, [float("inf")] * 8, 1), (204, [], 0), (205, rows[7][1], 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    single = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    books, codes = expected(single, parts=4, entries=6, rounds=3, scale=64)
    found = train_codebooks(table, parts=4, entries=6, rounds=3, scale=64)
    assert found.entries.tolist() == [[list(e) for e in book] for book in books]
    coded = with_label_error(encode_vectors(table, found)).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded} == codes
    for r in coded:
        assert r.label_error == sum(o.error for o in coded if o.label == r.label)


def test_few_odd_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int"
    few = spark.createDataFrame([(3, [1.0, 2.0], 0), (1, [5.0, -1.5], None), (1, [5.0, -1.5], None), (None, [1.0, 2.0], 0), (9, [1.0], 0)], schema)
    books = train_codebooks(few, parts=2, entries=16, rounds=2, scale=2)
    assert books.entries.shape == (2, 3, 1)
    found = sorted((str(r.vec_id), r.code and bytes(r.code), r.error) for r in encode_vectors(few, books).collect())
    assert found == [("1", b"\0\0", 0), ("1", b"\0\0", 0), ("3", b"\2\2", 0), ("9", None, None), ("None", b"\2\2", 0)]
    assert train_codebooks(few.limit(0)) is None and with_label_error(encode_vectors(few.limit(0), None)).count() == 0
    with pytest.raises(ValueError):
        train_codebooks(few, parts=3)
