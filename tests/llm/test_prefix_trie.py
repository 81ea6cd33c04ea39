"""The conversation trie against a dictionary of all openings."""

from collections import defaultdict

import pytest

from fieldnote.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def expected(rows):
    members, ends = defaultdict(list), []
    plain = [(c, tuple((r or "", t or "") for r, t in turns or [])) for c, turns, _ in rows if c is not None]
    for conv_id, turns in plain:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for conv_id, turns in plain:
        ends.append((conv_id, min(members[turns]), len(turns)))
    nodes = []
    for top, convs in members.items():
        below = [n for n in members if n[:len(top)] == top]
        children = [n for n in members if n and n[:-1] == top]
        leaves = [n for n in below if not any(m and m[:-1] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        parent = min(members[top[:-1]]) if top else None
        nodes.append((min(convs), len(top), parent, len(convs), len(children), len(leaves), saved))
    return nodes, ends


def order(rows):
    return sorted(map(tuple, rows), key=repr)


# Conversations made up for the test: copies, openings of each other, none, and odd values.
HELLO, HOW, FINE = ("user", "hello there"), ("assistant", "how are you"), ("user", "fine")
ROWS = [(7, [HELLO, HOW, FINE], "x"), (3, [HELLO, HOW], "x"), (5, [HELLO, HOW], "x"), (5, [HELLO, HOW], "x"),
        (9, [FINE], "x"), (1, [], None), (2, None, None), (4, [(None, None), HELLO], "x"), (6, [("", ""), HELLO], "x"),
        (8, [("u", "ser")], "x"), (10, [("us", "er")], "x"), (None, [HELLO], "x"), (11, [HELLO] * 300, "x")]
ROWS += [(100 + i, [HELLO, HOW, ("user", f"about {i % 7} things")], "x") for i in range(60)]


@pytest.mark.parametrize("turns", [prefix_trie.RANGE_TURNS, 5])
def test_nodes_and_ends(spark, monkeypatch, turns):
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", turns)
    nodes, ends = prefix_trie.build(spark.createDataFrame(ROWS, SCHEMA))
    want_nodes, want_ends = expected(ROWS)
    assert order(nodes.collect()) == order(want_nodes)
    assert order(ends.collect()) == order(want_ends)


def test_no_conversations(spark):
    nodes, ends = prefix_trie.build(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == [] and ends.collect() == []
