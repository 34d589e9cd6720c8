"""The trie against one grown turn by turn.  All turns are made up for the test."""

import hashlib
import random

from ledgerline.llm import prefix_trie


def expected(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        out.append((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
            sum(len(p) == len(prefix) + 1 for p in below), sum(p not in parents for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def check(spark, conversations):
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, name string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie.build(turns, ids).collect()]
    assert sorted(got, key=str) == expected(conversations)


def test_equals_a_trie_grown_turn_by_turn(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_IN_A_BLOCK", 4)
    draw = random.Random(5)
    words = [("user", "hé"), ("assistant", "hello there"), ("user", ""), ("", "")]
    conversations = {i: [draw.choice(words) for _ in range(draw.randrange(8))] for i in range(40)}
    conversations |= {100 + i: [words[0]] * 3 for i in range(20)}  # one conversation many times
    conversations |= {200: [words[1]] * 13, 201: [], 202: []}
    check(spark, conversations)


def test_conversations_of_one_turn_or_none(spark):
    check(spark, {1: [("user", "a")], 2: [("user", "a")], 3: [("user", "b")]})
    check(spark, {7: [], 10: []})
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.build(none).count() == 0
