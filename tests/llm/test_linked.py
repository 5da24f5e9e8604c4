"""Vectors, archives and conversations against brute force on small tables made up for the tests."""

import hashlib

import numpy as np

from tillshare.llm import components
from tillshare.llm.components import connected_components
from tillshare.llm.embeddings import embedding_duplicates
from tillshare.llm.quotations import reply_ordered, split_levels
from tillshare.llm.warc import read_records, write_archives


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_are_never_gathered_for_a_broadcast(spark, monkeypatch):
    plans = []

    def noted(df):
        done = written(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return done

    written = components.checkpointed
    monkeypatch.setattr(components, "checkpointed", noted)
    links = spark.range(1000).selectExpr("id AS a", "id - id % 10 AS b")
    assert connected_components(links).count() == 1000
    assert len(plans) > 1 and any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_vectors_link_like_all_pairs(spark):
    random = np.random.default_rng(3)
    centre = random.standard_normal((6, 16))
    rows = [(i, (centre[i % 6] + 0.05 * (i % 5) * random.standard_normal(16)).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 1), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0), (205, rows[0][1], None), (206, [None] + rows[0][1][1:], 0)]
    found = {r.vec_id: r for r in embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=32).collect()}
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i not in (202, 203, 204, 205, 206)}
    near = {i: {j for j, (b, m) in usable.items() if i != j and label == m and a @ b >= 0.98} for i, (a, label) in usable.items()}
    component = {i: i for i, _, _ in rows}
    for _ in rows:
        for i, others in near.items():
            component[i] = min([component[i], *(component[j] for j in others)])
    assert {i: r.n_links for i, r in found.items()} == {i: len(near.get(i, ())) for i, _, _ in rows}
    assert {i: r.component_id for i, r in found.items()} == component
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_loose_group_keeps_every_link(spark):
    # One group around a common centre: most vectors are near, but only some pairs are near enough.
    random = np.random.default_rng(4)
    centre = random.standard_normal(64)
    vectors = centre / np.linalg.norm(centre) + 0.19 * random.standard_normal((5_000, 64)) / 8
    vectors[1::2] = vectors[::2] + 0.15 * random.standard_normal((2_500, 64)) / 8
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.98
    np.fill_diagonal(close, False)
    component = np.arange(5_000)
    while (lower := np.array([min(c, component[near].min(initial=c)) for c, near in zip(component, close)])).tolist() != component.tolist():
        component = lower
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates(table).collect()}
    assert 500 < len(set(component.tolist())) < 1_000
    assert found == {i: (int(near.sum()), int(component[i])) for i, near in enumerate(close)}


def test_close_pairs_meet_in_a_narrow_cone(spark):
    # All vectors point roughly the same way, as many models' embeddings do; every pair is a group of its own.
    random = np.random.default_rng(5)
    first = np.ones(64) / 8 + 0.33 * random.standard_normal((3_000, 64)) / 8
    both = np.concatenate([first, first + 0.12 * random.standard_normal((3_000, 64)) / 8])
    unit = both / np.linalg.norm(both, axis=1)[:, None]
    close = np.triu(unit @ unit.T >= 0.98, 1)
    table = spark.createDataFrame([(i, v.tolist(), 0, "x") for i, v in enumerate(both)], "vec_id long, embedding array<double>, label int, node string")
    found = {r.vec_id: r.component_id for r in embedding_duplicates(table, window=128).collect()}
    links = np.argwhere(close).tolist()
    assert len(links) > 2_900
    assert sum(found[a] == found[b] for a, b in links) >= 0.99 * len(links)
    assert embedding_duplicates(table.limit(0)).count() == 0


def test_archives_return_every_page(spark, scratch):
    long = "<p>é</p>" * 50_000
    pages = [(3, "http://a/ b", "x" * 100), (1, None, "x" * 100), (2, "http://é", "short"), (4, "u", "short"), (5, "u", None), (6, "u", long), (7, "u", long), (None, "u", "x" * 100)]
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    found = {r.page_id: r for r in read_records(index).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        body, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert bytes(r.payload) == (b"" if r.refers_to else body)
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {3: 1, 7: 6}
    assert [r.page_id for r in read_records(index.where("page_id = 2")).collect()] == [2]


def test_conversations_from_quotes(spark):
    # Made-up messages: 3 answers 2, which answers 1; 5 repeats 1 and 6 quotes an unknown text.
    rows = [(1, "Hello\nthere"), (2, "> hello  there\nHi"), (3, "> > Hello\n> > there\n> Hi\nBye"), (4, ">Hello there\nI see"), (5, "Hello there"), (6, "> what\nNo"), (None, "> Hi\nlost"), (7, None)]
    found = {r.message_id: (r.text, r.conversation, r.parent, r.depth, r.position) for r in reply_ordered(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {
        1: ("Hello\nthere", 1, None, 0, 0), 2: ("Hi", 1, 1, 1, 1), 4: ("I see", 1, 1, 1, 2), 3: ("Bye", 1, 2, 2, 3),
        5: ("Hello there", 5, None, 0, 0), 6: ("No", 6, None, 0, 0), None: ("lost", None, None, None, None), 7: ("", 7, None, 0, 0),
    }
    assert split_levels("> > a\n> b\nc") == ("c", ["b", "a"])


def test_trimmed_quotes_find_their_message(spark):
    # Made-up messages: 3 and 4 quote parts of 1; 7 and 8 quote the same words, told apart by the deeper levels.
    rows = [(1, "First point.\nIt has two lines. And more\n\nSecond paragraph here"), (2, "Other start"), (3, "> Second paragraph here\nYes"), (4, "> and more\nNo")]
    rows += [(5, "> First point.\nAgreed, as I said."), (6, "> Other start\nAgreed, as I said."), (7, "> > Other start\n> Agreed,\n> as I said.\nGood"), (8, "> > > Other start\n> > Agreed, as I said.\n> Good\nBye")]
    found = {r.message_id: (r.parent, r.conversation) for r in reply_ordered(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (None, 1), 2: (None, 2), 3: (1, 1), 4: (1, 1), 5: (1, 1), 6: (2, 2), 7: (6, 2), 8: (7, 2)}


def test_conversations_keep_columns_of_any_name(spark):
    # Made-up messages; the extra columns have names that an operator might use for its own.
    rows = [(1, "Hello there", "a", "b", 5, 7), (2, "> Hello there\nHi", "c", "d", 6, 8)]
    found = reply_ordered(spark.createDataFrame(rows, "message_id long, text string, _id string, row string, id int, parent int"))
    assert found.columns == ["message_id", "text", "_id", "row", "id", "conversation", "parent", "depth", "position"]
    assert sorted(map(tuple, found.collect())) == [(1, "Hello there", "a", "b", 5, 1, None, 0, 0), (2, "Hi", "c", "d", 6, 1, 1, 1, 1)]
    assert found.count() == 2 and reply_ordered(spark.createDataFrame([], "message_id long, text string")).count() == 0
