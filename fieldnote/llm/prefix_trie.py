"""A trie of conversations that begin alike.

Every distinct opening of a conversation, its first ``d`` turns, is a node. The trie
tells how many conversations share an opening, and how many tokens a cache or a
packed batch would save by computing it once.

Conversations are sorted by their turns and split into ranges, one per task, so
those that begin alike lie together, and a very common opening spreads over several
tasks. Each task numbers its distinct turns and builds a ternary search tree over
the numbers: a node's children form a binary tree, which stays balanced as sequences
are inserted median first. One pass from the last node to the first then sums up the
leaves and savings of every subtree. Only the nodes on a range's first and last
sequence can go on in another range; those few are merged in one last task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldnote.llm.staging import Scratch
from fieldnote.llm.text import word_count

#: Turns of one range, about.
RANGE_TURNS = 1_000_000
COUNTS = "n_convs long, n_children long, n_leaves long, saved_tokens long"
PART = ("kind string, conv_id long, depth long, parent_conv_id long, key binary, parent_key binary, words long, "
        + COUNTS)
EDGE = "key binary, conv_id long, depth long, parent_conv_id long, " + COUNTS
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


class Trie:
    """The trie of one range. Node 0 is the root; a parent comes before its children."""

    def __init__(self):
        self.turn, self.words, self.parent, self.depth = [-1], [0], [-1], [0]
        self.low, self.high, self.down = [0], [0], [0]
        self.convs, self.first = [0], [None]

    def _add(self, parent: int, turn: int, words: int) -> int:
        for column, value in ((self.turn, turn), (self.words, words), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.low, 0), (self.high, 0), (self.down, 0),
                              (self.convs, 0), (self.first, None)):
            column.append(value)
        return len(self.turn) - 1

    def _child(self, node: int, turn: int, words: int) -> int:
        links, at = self.down, node
        while links[at]:
            at = links[at]
            if self.turn[at] == turn:
                return at
            links = self.low if turn < self.turn[at] else self.high
        links[at] = self._add(node, turn, words)
        return links[at]

    def insert(self, turns: list[int], words: list[int], conv_ids: list[int]) -> int:
        """Add conversations with the same turns; returns the node where they end."""
        node = 0
        self._count(node, conv_ids)
        for turn, size in zip(turns, words):
            node = self._child(node, turn, size)
            self._count(node, conv_ids)
        return node

    def _count(self, node: int, conv_ids: list[int]) -> None:
        self.convs[node] += len(conv_ids)
        self.first[node] = conv_ids[0] if self.first[node] is None else min(self.first[node], conv_ids[0])

    def way_to(self, node: int) -> list[int]:
        way = []
        while node >= 0:
            way.append(node)
            node = self.parent[node]
        return way[::-1]


def medians(count: int) -> Iterator[int]:
    """0 to ``count`` - 1, the middle first, then the middles of both halves, and so on."""
    ranges = [(0, count)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _of_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes, edge nodes and the ends of the conversations of one sorted range."""
    numbers: dict[bytes, int] = {}
    sequences: list[tuple[list, list, list]] = []
    for batch in batches:
        for conv_id, keys, words in zip(batch["conv_id"], batch["keys"], batch["words"]):
            turns = [numbers.setdefault(bytes(k), len(numbers)) for k in keys]
            if sequences and sequences[-1][0] == turns:
                sequences[-1][2].append(int(conv_id))
            else:
                sequences.append((turns, [int(w) for w in words], [int(conv_id)]))
    if not sequences:
        return
    trie, ends = Trie(), [0] * len(sequences)
    for i in medians(len(sequences)):
        ends[i] = trie.insert(*sequences[i])
    digests = list(numbers)
    keys = {0: b""}
    for end in (ends[0], ends[-1]):
        for node in trie.way_to(end)[1:]:
            keys[node] = hashlib.sha256(keys[trie.parent[node]] + digests[trie.turn[node]]).digest()
    size = len(trie.turn)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    rows = []
    for node in range(size - 1, -1, -1):
        up = trie.parent[node]
        key, parent_key = keys.get(node), keys.get(up)
        if key is None:
            leaves[node] = leaves[node] or 1
            saved[node] += (trie.convs[node] - 1) * trie.words[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
        rows.append(("node" if key is None else "edge", trie.first[node], trie.depth[node],
                     trie.first[up] if parent_key is None and up >= 0 else None, key, parent_key, trie.words[node],
                     trie.convs[node], children[node], leaves[node], saved[node]))
    for end, (_, _, conv_ids) in zip(ends, sequences):
        rows += [("end", c, trie.depth[end], None if end in keys else trie.first[end], keys.get(end), None,
                  None, None, None, None, None) for c in conv_ids]
    names = [part.split()[0] for part in PART.split(", ")]
    for start in range(0, len(rows), 100_000):
        table = pd.DataFrame(rows[start:start + 100_000], columns=names)
        yield table.astype({n: "Int64" for n in names if n not in ("kind", "key", "parent_key")})


def _merge_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edge nodes of all ranges as whole nodes, summed up from the deepest."""
    whole: dict[bytes, list] = {}
    for batch in batches:
        for e in batch.itertuples():
            key = bytes(e.key)
            parent = None if e.parent_key is None else bytes(e.parent_key)
            node = whole.setdefault(key, [int(e.depth), parent, int(e.words), int(e.conv_id), 0, 0, 0, 0])
            node[3] = min(node[3], int(e.conv_id))
            for i, more in enumerate((e.n_convs, e.n_children, e.n_leaves, e.saved_tokens), 4):
                node[i] += int(more)
    rows = []
    for key, (depth, parent, words, conv_id, convs, *_) in sorted(whole.items(), key=lambda n: -n[1][0]):
        _, _, _, _, _, children, leaves, saved = whole[key]
        leaves, saved = leaves or 1, saved + (convs - 1) * words
        if parent is not None:
            above = whole[parent]
            above[5], above[6], above[7] = above[5] + 1, above[6] + leaves, above[7] + saved
        rows.append((key, conv_id, depth, None if parent is None else whole[parent][3], convs, children, leaves, saved))
    names = [part.split()[0] for part in EDGE.split(", ")]
    yield pd.DataFrame(rows, columns=names).astype({n: "Int64" for n in names[1:]})


def build(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``conversations`` (``conv_id`` and ``turns``, an array
    of structs with ``role`` and ``text``), and where each conversation ends.

    A node is named by ``conv_id``, its smallest member, and ``depth``. The columns
    are those of ``NODE_COLUMNS``: ``n_convs`` members begin with the node's turns;
    ``n_leaves`` counts the childless nodes of its subtree, and ``saved_tokens`` sums
    (members - 1) times the words of the last turn over it, itself included in both.
    The second table has ``conv_id``, ``end_conv_id`` and ``depth``.

    A null role or text equals an empty one, and null ``turns`` are none: such a
    conversation ends at the root. Repeated rows count as separate members; rows
    without ``conv_id`` are left out. Without conversations both tables are empty.
    A task holds about ``RANGE_TURNS`` turns as digests, or one conversation; the last
    one holds two sequences for each range.
    """
    scratch = Scratch(conversations.sparkSession, "prefix_trie")

    def key(turn):
        role, text = (F.coalesce(turn[n], F.lit("")) for n in ("role", "text"))
        return F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))

    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    coded = scratch.save(conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.transform(turns, key).alias("keys"),
        F.transform(turns, lambda t: word_count(t["text"])).alias("words")))
    total = coded.agg(F.sum(F.size("keys") + 1)).first()[0] or 0
    ranges = max(conversations.sparkSession.sparkContext.defaultParallelism, total // RANGE_TURNS)
    ordered = coded.repartitionByRange(ranges, "keys", "conv_id").sortWithinPartitions("keys", "conv_id")
    parts = scratch.save(ordered.mapInPandas(_of_range, PART))
    edges = scratch.save(parts.where("kind = 'edge'").coalesce(1).mapInPandas(_merge_edges, EDGE))

    # A node below an edge node, or a conversation that ends at one, takes its name from the merged node.
    names = edges.select(F.col("key").alias("_key"), F.col("conv_id").alias("_name"))
    inner = parts.where("kind = 'node'").join(names, F.col("parent_key") == F.col("_key"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_name"))
    ends = parts.where("kind = 'end'").join(names, F.col("key") == F.col("_key"), "left").select(
        "conv_id", F.coalesce("parent_conv_id", "_name").alias("end_conv_id"), "depth")
    return inner.select(NODE_COLUMNS).unionByName(edges.select(NODE_COLUMNS)), ends
