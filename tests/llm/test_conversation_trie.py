"""The prefix trie of conversations against one built turn by turn. All chat turns are made up for the tests."""

import collections
import hashlib
import random

import pytest

from recordsmith.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, part int"


def plain_trie(talks):
    """``talks``: id -> list of (role, text)."""
    members = collections.defaultdict(list)
    for i, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ended = sorted(i for i in ids if len(talks[i]) == len(path))
        rows.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below),
                  sum(not any(q[:-1] == p for q in members if q) for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                  hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest()))
    return rows


def found(df):
    return [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in df.collect()]


@pytest.mark.parametrize("block_size", [1, 3, 1000])
def test_trie_equals_a_plain_one(spark, block_size):
    rng = random.Random(block_size)
    talks = {i: [rng.choice([("user", "hi"), ("user", "hi é😀"), ("bot", "hi"), ("", ""), ("u", "serhi")]) for _ in range(rng.randrange(5))] for i in range(60)}
    talks |= {i: [("user", "hi")] * 3 for i in range(60, 90)}  # many equal ones
    talks |= {-5: [], 99: [("bot", str(n)) for n in range(300)], 98: [("bot", str(n)) for n in range(299)] + [("bot", "x")]}
    rows = [(i, n if n else None, role or None, text or None, "x", n) for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "no id", "x", 1)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in [*talks, 3, None]], "conv_id long")
    got = found(conversation_trie.summary(turns, ids, block_size=block_size))
    assert len(got) == len(set(got)) and set(got) == plain_trie(talks)


def test_pieces_hold_each_conversation_once(spark):
    turns = spark.range(500).selectExpr("id AS conv_id", "0L AS turn", "'user' AS role", "if(id % 5 = 0, 'other', 'same') AS text")
    _, ends = conversation_trie.prefix_trie(turns, block_size=50)
    same = [r for r in sorted(ends.collect(), key=lambda r: r.piece) if r.conv_id == 1]
    assert len(same) > 1 and [i for r in same for i in r.ids] == [i for i in range(500) if i % 5]


def test_many_children_and_empty_table(spark):
    turns = spark.range(3000).selectExpr("id AS conv_id", "0L AS turn", "'user' AS role", "string(id) AS text")
    nodes, _ = conversation_trie.prefix_trie(turns)
    assert nodes.where("depth = 0 AND n_children = 3000 AND n_leaves = 3000").count() == 1 and nodes.count() == 3001
    assert conversation_trie.summary(turns.where("false")).count() == 0


def test_children_in_all_layouts():
    for count in (16, 17, 48, 49, 256):
        children = conversation_trie.Children()
        for byte in range(255, 255 - count, -1):
            children.put(byte, [byte])
            children.put(byte, [byte])
        assert [children.get(b) for b in range(256)] == [[b] if b > 255 - count else None for b in range(256)]
        assert len(list(children)) == count
