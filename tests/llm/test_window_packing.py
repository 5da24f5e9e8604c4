"""Sum-of-squares packing against its definition, on documents made up for the tests."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tillshare.llm.window_packing import Piece, Windows, pack_as_they_come, packed_windows

RANDOM = random.Random(11)


def piece(key, n):
    return Piece(key, 0, np.arange(n, dtype="<u4").tobytes(), n)


def test_pieces_go_where_squares_grow_least():
    windows, size = Windows(12), 12
    for _ in range(2_000):
        length = RANDOM.choice([1, 2, 3, 5, 7, 11])
        levels = windows.levels.tolist()

        def squares(level):
            after = list(levels)
            after[level] -= 1
            after[level + length] += 1
            return sum(n * n for n in after[1:size])

        possible = [h for h in range(size - length + 1) if h == 0 or levels[h]]
        least = min(map(squares, possible))
        assert windows.level_for(length) == max(h for h in possible if squares(h) == least)
        windows.add(piece(0, length))
        assert windows.tokens == sum(h * n for h, n in enumerate(windows.levels.tolist()))


def test_windows_need_no_padding_and_keep_most_documents_whole():
    lengths = [RANDOM.choice([1, 3, 40, 700, 1500, 2048, 5000, RANDOM.randint(1, 900)]) for _ in range(3_000)]
    for open_tokens in (1 << 30, 5_000):
        windows = list(packed_windows((piece(i, n) for i, n in enumerate(lengths)), 2048, open_tokens))
        sizes = [sum(len(p.ids) // 4 for p in w) for w in windows]
        assert all(s == 2048 or s & (s - 1) == 0 for s in sizes)
        found = {}
        for p in sorted((p for w in windows for p in w), key=lambda p: p.start):
            assert p.start == len(found.get(p.id, b"")) // 4 and p.doc_tokens == lengths[p.id]
            found[p.id] = found.get(p.id, b"") + p.ids
        assert found == {i: piece(i, n).ids for i, n in enumerate(lengths)}
        if open_tokens > 5_000:
            needed = sum(n // 2048 for n in lengths)
            assert len(sizes) - sum(s == 2048 for s in sizes) <= 11
            assert sum(map(len, windows)) < len(lengths) + needed + 300
    # Documents that cannot share a window are settled by cutting them.
    assert all(sum(len(p.ids) for p in w) == 4 * 2048 for w in list(packed_windows((piece(i, 1500) for i in range(2048)), 2048)))


def test_tokens_of_odd_documents(documents):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(tokenizer)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "Long text, " * 3_000), (None, "no id"), (5, "twice"), (5, "twice")]
    rows += [(10 + i, "word " * RANDOM.randint(1, 300)) for i in range(60)]
    packed = pack_as_they_come(documents(rows).withColumnRenamed("size", "ids"), tokenizer, size=256).collect()
    found = {}
    for r in sorted(packed, key=lambda r: r.start):
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    expected = {}
    for key, text in rows:
        expected.setdefault(key, []).extend([*whole.encode(text or "", add_special_tokens=False).ids, 1])
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    assert all(found[k] == expected[k] for k in found if k != 5)
    filled = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert all(n & (n - 1) == 0 for n in filled.values()) and max(filled.values()) == 256
    assert pack_as_they_come(documents(rows).limit(0), tokenizer).count() == 0
