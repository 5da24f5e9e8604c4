"""Conversations rebuilt from quotes against plain Python, on messages made up for the tests."""

import random
import re

import pytest

from tillshare.operators.mailbox import answered_messages, conversations

RANDOM = random.Random(9)


def level(text, depth):
    found = []
    for line in (text or "").split("\n"):
        marks = re.match("[> ]*", line).group() if line.startswith(">") else ""
        if marks.count(">") == depth:
            found.append(line[len(marks) :])
    return re.sub("[ \t\r\n]+", " ", " ".join(found)).strip(" ")


def rebuilt(messages):
    parsed = {i: [level(t, d) for d in range(3)] for i, t in messages}
    found = {}
    for i in sorted(parsed):
        own, quote, deeper = parsed[i]
        parent = max((p for p in parsed if quote and p < i and parsed[p][:2] == [quote, deeper]), default=None)
        top, turn = (found[parent][0], found[parent][2] + 1) if parent is not None else (i, 0)
        found[i] = (top, parent, turn, own)
    return found


@pytest.mark.parametrize("numbers_at_once", [1_000_000, 7])
def test_answers_find_the_latest_message_that_fits(spark, numbers_at_once):
    texts = ["Ok", "Ok\r\n\tthen", "", None, ">", "> Ok", ">Ok\n> then\nYes", "Yes\n> Ok then\n> > what", "> Yes\n>> Ok then\nFine", "> Yes\n> > Ok then\n> > > what\nOk", "a > b", " > no quote"]
    messages = [(i, RANDOM.choice(texts)) for i in range(-20, 200)]
    found = {r.message_id: (r.parent_id, r.own_text) for r in answered_messages(spark.createDataFrame(messages, "message_id long, text string"), numbers_at_once).collect()}
    expected = {i: (parent, own) for i, (_, parent, _, own) in rebuilt(messages).items()}
    assert found == expected and sum(p is not None for p, _ in found.values()) > 50


def test_long_and_wide_conversations(spark):
    messages = [(0, "start 0")] + [(i, f"> start {i - 1}\n" + (f"> > start {i - 2}\n" if i > 1 else "") + f"start {i}") for i in range(1, 70)]
    messages += [(100 + i, f"> start 0\nreply {i}") for i in range(40)] + [(200, "> reply 3\n> > start 0\nthanks"), (201, "> gone\nlost")]
    table = spark.createDataFrame(messages, "message_id long, text string")
    assert {r.message_id: tuple(r)[1:] for r in conversations(table).collect()} == rebuilt(messages)
    assert conversations(table.limit(0)).count() == 0
