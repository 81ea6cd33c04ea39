"""Score texts with a hierarchical Pitman-Yor language model of words.

Every word seen in training is a context with a restaurant of its own, whose
dishes are the words that follow it. All these restaurants share one parent,
the restaurant of words without context, whose base distribution is uniform
over the vocabulary and one unknown word. So the contexts grow with the corpus.

The corpus is cut into blocks of documents. A block names its distinct words
and pairs of words by 64-bit hashes and has their statistics summed over all
blocks, sent as packed arrays by range of hash: a frequent pair is one entry
per block, and no task holds the vocabulary. Customers are seated at tables by
Gibbs sampling. Given the totals of the restaurants, each pair is seated by
itself, with random numbers drawn from its hash, so that all blocks agree; the
totals are summed again after each pass, until they settle. A pair that was seen
once has one table whatever the totals are, so the passes seat only the others,
each in one block. Probabilities are averaged over samples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldnote.llm.staging import Scratch
from fieldnote.llm.text import SPACES

STRENGTH = 1.0
#: The totals have settled when a pass changes them by less than this share.
#: ``PASSES`` ends a search that does not settle.
SETTLED, PASSES = 0.005, 30
#: Samples that are averaged.
SAMPLES = 4
#: Bytes of text in a block, over a million words.
BLOCK = 6 << 20

_IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_BLOCK_COLUMNS = "docs array<long>, learn array<boolean>, lengths array<long>, words binary, tokens binary"


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers; different ones stay different."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


#: Ends every text. No word has its hash, as none has a length of zero.
END = _mix(np.zeros(1, np.uint64))[0]


def _pack(values: np.ndarray) -> bytes:
    """Numbers by place of their bytes, as equal high bytes compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpack(packed: bytes, dtype: type) -> np.ndarray:
    rows = np.frombuffer(packed, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(rows.T).view(dtype).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64), dtype=np.uint64)


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens, end tokens included, and their number by text."""
    raw = b"\n" + b"\n".join(texts) + b"\n"
    gap = _IS_SPACE[np.frombuffer(raw, np.uint8)]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))
    hashes = _mix(sizes.astype(np.uint64))
    at, active = 0, np.arange(len(starts))
    while len(active):
        left = sizes[active] - at
        piece = eights[starts[active] + at] & _FIRST_BYTES[np.minimum(left, 8)]
        hashes[active] = _mix(hashes[active] ^ piece)
        at, active = at + 8, active[left > 8]
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]) + 1)
    return np.insert(hashes, ends, END), np.diff(ends, prepend=0) + 1


def _blocks(docs: DataFrame, learn: Column) -> DataFrame:
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, flags, texts, size = [], [], [], 0

        def block() -> pd.DataFrame:
            pieces = [_hash_tokens(texts[i:i + 256]) for i in range(0, len(texts), 256)]
            hashes, lengths = (np.concatenate(piece) for piece in zip(*pieces))
            words, tokens = np.unique(hashes, return_inverse=True)
            return pd.DataFrame({"docs": [ids], "learn": [flags], "lengths": [lengths], "words": [_pack_sorted(words)],
                                 "tokens": [_pack(tokens.astype(np.uint32))]})

        for batch in batches:
            for doc_id, text, flag in zip(batch["doc_id"], batch["text"], batch["learn"]):
                texts.append((text or "").encode("utf-8", "replace").lower())
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                flags.append(bool(flag))
                size += len(texts[-1]) + 1
                if size >= BLOCK:
                    yield block()
                    ids, flags, texts, size = [], [], [], 0
        if texts:
            yield block()

    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    return rows.mapInPandas(fold, _BLOCK_COLUMNS).withColumn("block", F.monotonically_increasing_id())


def _pair_keys(words: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hashes of pairs of words, given by their places in ``words``."""
    return _mix(words)[context] ^ words[word]


class Block:
    """The tokens of some documents, as numbers of distinct words and pairs."""

    def __init__(self, row: pd.Series):
        self.docs, self.lengths = row["docs"], np.asarray(row["lengths"])
        self.learned = np.repeat(np.asarray(row["learn"], bool), self.lengths)
        self.words = _unpack_sorted(row["words"])
        self.tokens = _unpack(row["tokens"], np.uint32).view(np.int32)
        # Every text ends with the end token, so that is the context of the next one's first word.
        before = np.concatenate([self.tokens[-1:], self.tokens[:-1]])
        pairs, place = np.unique(before.astype(np.int64) * len(self.words) + self.tokens, return_inverse=True)
        self.pair_of_token = place.astype(np.int32)
        self.context, self.word = (side.astype(np.int32) for side in np.divmod(pairs, len(self.words)))
        keys = _pair_keys(self.words, self.context, self.word)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def sorted_pairs(self, values: np.ndarray) -> np.ndarray:
        return values[self.order]

    def own_pairs(self, values: np.ndarray) -> np.ndarray:
        """Undo ``sorted_pairs``."""
        back = np.empty_like(values)
        back[self.order] = values
        return back


def _requests(block: int, kind: str, keys: np.ndarray, values: list[np.ndarray], shards: int) -> Iterator[tuple]:
    """Sorted keys and their values, cut by range of key."""
    shard = (keys >> np.uint64(32)).astype(np.int64) * shards >> 32
    cuts = np.flatnonzero(np.diff(shard, prepend=-1))
    for start, end in zip(cuts, np.append(cuts[1:], len(keys))):
        yield (block, kind, int(shard[start]), _pack_sorted(keys[start:end]),
               [_pack(v[start:end].astype(np.int64)) for v in values])


_REQUEST = "block long, kind string, shard long, keys binary, sums array<binary>"


#: Taken from the number of a block, so that its requests add to the sums without an answer.
UNANSWERED = 1 << 62


def _sum_up(requests: DataFrame, measure: Callable[[list[np.ndarray], np.ndarray], list[float]] | None = None,
            derive: Callable[[np.ndarray, list[np.ndarray]], np.ndarray] | None = None) -> DataFrame:
    """Answer every request with the sums over all blocks, in its own order.
    ``first`` marks the keys for which a request is the first to ask;
    ``measures`` are taken of these and their numbers in the request, so that
    each key counts once; those of a range are in its first row. ``derive`` gives
    one more number for each key, from the distinct keys and their sums."""
    def add(asked: pd.DataFrame) -> pd.DataFrame:
        asked = asked.sort_values("block")
        _, sums, place, marks, cuts = _added(asked, derive)
        answers = [np.split(s[place], cuts) for s in sums]
        number = np.concatenate([np.arange(m.sum()) for m in marks])
        found = measure([s[place[np.concatenate(marks)]] for s in sums], number) if measure else []
        return asked[["block", "kind", "shard"]].assign(
            sums=[[_pack(a[i]) for a in answers] if block >= 0 else [] for i, block in enumerate(asked["block"])],
            first=[np.packbits(m).tobytes() for m in marks],
            measures=[found] + [[0.0] * len(found)] * (len(asked) - 1))

    return requests.groupBy("kind", "shard").applyInPandas(
        add, "block long, kind string, shard long, sums array<binary>, first binary, measures array<double>")


def _added(asked: pd.DataFrame, derive: Callable[[np.ndarray, list[np.ndarray]], np.ndarray] | None = None) -> tuple:
    """The distinct keys of some requests, their sums, the place of every key asked for,
    and for each request the keys that none before it asks for; then where requests end."""
    keys = [_unpack_sorted(k) for k in asked["keys"]]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    distinct, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    sums = []
    for i in range(len(asked["sums"].iloc[0])):
        total = np.zeros(len(first), np.int64)
        np.add.at(total, place, np.concatenate([_unpack(s[i], np.int64) for s in asked["sums"]]))
        sums.append(total)
    if derive:
        sums.append(derive(distinct, sums))
    is_first = np.zeros(len(place), bool)
    is_first[first] = True
    return distinct, sums, place, np.split(is_first, cuts), cuts


def _merged(asked: pd.DataFrame) -> pd.DataFrame:
    """Requests that hold each key once, with its sums, where it was asked for first."""
    asked = asked.sort_values("block")
    distinct, sums, place, marks, cuts = _added(asked)
    places = [p[m] for p, m in zip(np.split(place, cuts), marks)]
    merged = asked[["block", "kind", "shard"]].assign(
        block=asked["block"] - UNANSWERED, kind="total", keys=[_pack_sorted(distinct[p]) for p in places],
        sums=[[_pack(s[p]) for s in sums] for p in places])
    return merged[[len(p) > 0 for p in places]]


def _totals(answers: DataFrame, kind: str, size: int) -> list[float]:
    found = answers.where(F.col("kind") == kind).agg(*[F.sum(F.col("measures")[i]) for i in range(size)]).first()
    return [float(v or 0) for v in found]


def _collected(answers: pd.DataFrame, kind: str) -> tuple[list[np.ndarray], np.ndarray]:
    """All of a block's answers of one kind, in the order of its sorted keys."""
    own = answers[answers["kind"] == kind].sort_values("shard")
    sums = [[_unpack(s, np.int64) for s in row] for row in own["sums"]]
    first = [np.unpackbits(np.frombuffer(f, np.uint8), count=len(s[0])) for f, s in zip(own["first"], sums)]
    return [np.concatenate(column) for column in zip(*sums)], np.concatenate(first).astype(bool)


@dataclass
class Parent:
    """The restaurant of words without context, and both levels' discounts."""

    types: float
    customers: float
    tables: float
    discount: float
    context_discount: float

    def opening(self) -> float:
        return (STRENGTH + self.discount * self.tables) / (self.types + 1)

    def chance(self, guests: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The probability of words by their customers and tables here."""
        return (guests - self.discount * tables + self.opening()) / (STRENGTH + self.customers)


def _discount(once: float, twice: float) -> float:
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9))


def _seat(customers: np.ndarray, weight: np.ndarray, discount: float, keys: np.ndarray, sample: int) -> np.ndarray:
    """Seat customers one after the other: each opens a table in proportion to
    ``weight``, or joins those seated. Large parties arrive in growing groups.
    The same key, customers and weight give the same tables anywhere."""
    tables, seen = np.minimum(customers, 1).astype(np.float64), 1
    active = np.flatnonzero(customers > seen)
    state = _mix(keys[active] + np.uint64(sample))
    while len(active):
        arriving = np.minimum(max(1, seen // 8), customers[active] - seen)
        joined = seen - discount * tables[active]
        state = _mix(state)
        drawn = (state >> np.uint64(11)) * 2.0 ** -53
        tables[active] += np.floor(arriving * weight[active] / (weight[active] + joined) + drawn)
        seen += max(1, seen // 8)
        stay = customers[active] > seen
        active, state = active[stay], state[stay]
    return tables


def _root_tables(guests: np.ndarray, parent: Parent, keys: np.ndarray) -> np.ndarray:
    weight = np.full(len(guests), parent.opening())
    return sum(_seat(guests, weight, parent.discount, keys, i) for i in range(SAMPLES)) / SAMPLES


def _count_kinds(sums: list[np.ndarray], number: np.ndarray) -> list[float]:
    """Training tokens, and how many kinds occur at all, once and twice."""
    n = sums[0]
    return [float(n.sum()), float((n > 0).sum()), float((n == 1).sum()), float((n == 2).sum())]


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """Score ``docs`` (columns ``doc_id`` and ``text``) with a model of those of
    them for which ``learn`` is true. Words are runs of anything but ASCII white
    space, with A-Z lower-cased, and every text ends with one end token; a null
    text is only that. Returns for each row of ``docs``: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word frequencies) and
    ``score`` (log10 probability under the model). Without training texts every
    word is unknown. Words are told apart by 64-bit hashes."""
    scratch = Scratch(docs.sparkSession, "lm")
    blocks = scratch.save(_blocks(docs, learn))
    shards = max(1, blocks.count())

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                b = Block(row)
                known = np.bincount(b.tokens[b.learned], minlength=len(b.words))
                pairs = np.bincount(b.pair_of_token[b.learned], minlength=len(b.keys))
                for kind, keys, n in (("word", b.words, known), ("pair", b.keys, b.sorted_pairs(pairs))):
                    yield pd.DataFrame(_requests(row["block"], kind, keys, [n], shards), columns=columns)

    columns = [c.split()[0] for c in _REQUEST.split(", ")]
    counts = scratch.save(_sum_up(blocks.mapInPandas(ask, _REQUEST), _count_kinds))
    tokens, types, once, twice = _totals(counts, "word", 4)
    _, kinds, pair_once, pair_twice = _totals(counts, "pair", 4)
    parent = Parent(types, tokens, types, _discount(once, twice), _discount(pair_once, pair_twice))
    # Before the first pass, each context has its share of all pairs as tables, and all tokens eat at the parent.
    spread = kinds / max(tokens, 1)

    def open_tables(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """A pair seen once always has one table: these are counted here, for good. The
        others go to the first block that holds them, as the parties to be seated."""
        b, number = Block(block.iloc[0]), int(block["block"].iloc[0])
        (known,), _ = _collected(answers, "word")
        (pairs,), first = _collected(answers, "pair")
        pairs = b.own_pairs(pairs * first)
        once, several = pairs == 1, np.flatnonzero(pairs > 1)
        guests, opened = (np.bincount(side[once], minlength=len(b.words)) for side in (b.word, b.context))
        rows = list(_requests(number, "single", b.words, [guests, opened], shards))
        if len(several):
            words, place = np.unique(np.concatenate([b.context[several], b.word[several]]), return_inverse=True)
            party = [known[words], *np.split(place, 2), pairs[several]]
            rows.append((number, "party", 0, _pack_sorted(b.words[words]), [_pack(v.astype(np.int64)) for v in party]))
        return pd.DataFrame(rows, columns=columns)

    def settle(now: Parent, earlier: bool) -> Callable[..., pd.DataFrame]:
        def seat(party: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            words = _unpack_sorted(party["keys"].iloc[0])
            known, context, word, pairs = (_unpack(v, np.int64) for v in party["sums"].iloc[0])
            guests, tables = _collected(answers, "total")[0] if earlier else (known, known * spread)
            left, served = STRENGTH + now.context_discount * tables, np.unique(word)
            chance = np.zeros(len(words))
            chance[served] = now.chance(guests[served], _root_tables(guests[served], now, words[served]))
            tables = _seat(pairs, left[context] * chance[word], now.context_discount,
                           _pair_keys(words, context, word), SAMPLES)
            sums = [np.bincount(side, tables, len(words)) for side in (word, context)]
            return pd.DataFrame(_requests(party["block"].iloc[0], "total", words, sums, shards), columns=columns)
        return seat

    def with_answers(asking: DataFrame, answers: DataFrame, run: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
        return asking.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInPandas(run, schema)

    passes = Scratch(docs.sparkSession, "lm_passes")
    opened = passes.save(with_answers(blocks, counts, open_tables, _REQUEST))
    parties = passes.save(opened.where("kind = 'party'"))
    singles = passes.save(opened.where("kind = 'single'").groupBy("shard").applyInPandas(_merged, _REQUEST))
    totals = counts.where("false")
    for done in range(PASSES):
        now = parent

        def measure(sums: list[np.ndarray], number: np.ndarray, now: Parent = now) -> list[float]:
            return [float(sums[0].sum()), float(_root_tables(sums[0], now, _mix(number.astype(np.uint64))).sum())]

        seated = with_answers(parties, totals, settle(now, done > 0), _REQUEST)
        totals = passes.save(_sum_up(singles.union(seated), measure))
        customers, tables = _totals(totals, "total", 2)
        settled = abs(customers - now.customers) <= SETTLED * customers and abs(tables - now.tables) <= SETTLED * tables
        parent = Parent(types, customers, tables, now.discount, now.context_discount)
        if settled:
            break

    def ask_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, packed in zip(batch["block"], batch["words"]):
                words = _unpack_sorted(packed)
                nothing = np.zeros(len(words), np.int64)
                yield pd.DataFrame(_requests(number, "total", words, [nothing, nothing], shards), columns=columns)

    def root_tables(words: np.ndarray, sums: list[np.ndarray]) -> np.ndarray:
        return (_root_tables(sums[0], parent, words) * SAMPLES).astype(np.int64)

    # All blocks get the last pass's totals of all their words.
    last = seated.withColumn("block", F.col("block") - UNANSWERED)
    asked = blocks.select("block", "words").mapInPandas(ask_totals, _REQUEST)
    answers = counts.union(passes.save(_sum_up(singles.union(last).union(asked), derive=root_tables)))
    passes.discard_earlier()
    smooth = tokens + 0.5 * (types + 1)

    def rate(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        b = Block(block.iloc[0])
        (known,), _ = _collected(answers, "word")
        pairs = b.own_pairs(_collected(answers, "pair")[0][0])
        guests, opened, tables = _collected(answers, "total")[0]
        left, chance = STRENGTH + parent.context_discount * opened, parent.chance(guests, tables / SAMPLES)
        fallback, keys = left[b.context] * chance[b.word], b.own_pairs(b.keys)
        tables = sum(_seat(pairs, fallback, parent.context_discount, keys, i) for i in range(SAMPLES)) / SAMPLES
        full = np.log10((pairs - parent.context_discount * tables + fallback) / (STRENGTH + known[b.context]))
        starts = np.cumsum(b.lengths) - b.lengths
        return pd.DataFrame({
            "doc_id": pd.array(list(b.docs), "Int64"), "n_tokens": b.lengths,
            "n_known": np.add.reduceat((known > 0)[b.tokens].astype(np.int64), starts), "train_tokens": int(tokens),
            "base_score": np.add.reduceat(np.log10((known + 0.5) / smooth)[b.tokens], starts),
            "score": np.add.reduceat(full[b.pair_of_token], starts)})

    return with_answers(blocks, answers, rate, "doc_id long, n_tokens long, n_known long, train_tokens long, "
                                       "base_score double, score double")
