"""Token ids of documents in compact binary files.

Documents are tokenized, closed with an end token and stored in ascending order
of their ids. A file is a Parquet table of segments; a segment holds the ids of
whole documents as 64-bit words of Simple-8b code. The top four bits of a word
select how many ids it holds, and of how many bits each: 60 ids of one bit, three
of 20, and so on. An id that exceeds 60 bits is escaped: the word holds its place
in a list of full ids. Every ``BLOCK`` words, ``offsets`` says how many ids come
before, so any stretch of ids can be decoded without the words ahead of it.
Encoding and decoding work on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Ids per word and bits per id, by selector. The last selector escapes.
LAYOUTS = [(1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4),
           (20, 3), (30, 2), (60, 1), (120, 0)]
ESCAPE = len(LAYOUTS)
COUNTS = np.array([n for n, _ in LAYOUTS] + [1])
NO_WORD = ESCAPE + 1
#: Ids that are divided into words together; no word goes on beyond.
STRETCH = 4096
#: Words between two entries of ``offsets``.
BLOCK = 256
#: Characters of text that a task tokenizes at a time; a longer document is taken whole.
CHARACTERS = 2_000_000
#: Distinct words whose ids a Python worker remembers, about.
REMEMBERED = 700_000
#: Words of letters that are tokenized as one text.
TOGETHER = 200
SEGMENT = ("shard int, first long, tokens long, doc_ids array<long>, lengths array<long>, "
           "words binary, offsets binary, escapes binary")
DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, offsets and escaped ids of an array of non-negative integers."""
    ids = ids.astype(np.uint64)
    whole = len(ids) // STRETCH * STRETCH
    parts = [_choose(part) for part in (ids[:whole].reshape(-1, STRETCH), ids[None, whole:]) if part.size]
    chosen = np.concatenate([np.zeros(0, np.uint8), *parts])
    starts = np.flatnonzero(chosen != NO_WORD)
    chosen = chosen[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for i, (count, width) in enumerate(LAYOUTS):
        here = np.flatnonzero(chosen == i)
        for k in range(count if width else 0):
            words[here] |= ids[starts[here] + k] << np.uint64(k * width)
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, starts[::BLOCK], ids[starts[escaped]]


def _choose(ids: np.ndarray) -> np.ndarray:
    """For every id of a table, the selector of the word that begins there, or
    ``NO_WORD``. Each row is filled from its left, all rows side by side."""
    bits = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    selector = np.where(bits > 60, ESCAPE, 0).astype(np.uint8)
    widest, size = bits, 1
    for i, (count, width) in enumerate(LAYOUTS):
        if count > ids.shape[1]:
            break
        while size < count:  # the widest of the next ``count`` ids, from shorter stretches
            step = min(size, count - size)
            widest, size = np.maximum(widest[:, :-step], widest[:, step:]), size + step
        selector[:, :widest.shape[1]][widest <= width] = i
    selector, jumps = selector.ravel(), COUNTS[selector].ravel()
    chosen = np.full(ids.size, NO_WORD, np.uint8)
    at = np.arange(0, ids.size, ids.shape[1])
    ends = at + ids.shape[1]
    while len(at):
        chosen[at] = selector[at]
        at = at + jumps[at]
        if (at == ends).any():
            at, ends = at[at < ends], ends[at < ends]
    return chosen


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids that consecutive words hold."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    starts = ends - COUNTS[selector]
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for i, (count, width) in enumerate(LAYOUTS):
        here = np.flatnonzero(selector == i)
        for k in range(count if width else 0):
            ids[starts[here] + k] = (words[here] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    here = np.flatnonzero(selector == ESCAPE)
    ids[starts[here]] = escapes[(words[here] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return ids


def decode_range(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop``, from the blocks that hold them alone."""
    first = max(int(np.searchsorted(offsets, start, "right")) - 1, 0)
    last = int(np.searchsorted(offsets, stop, "left"))
    ids = decode(words[first * BLOCK:last * BLOCK], escapes)
    skip = start - int(offsets[first]) if len(offsets) else 0
    return ids[skip:skip + stop - start]


class Numbers(dict):
    """Numbers the keys that it is asked for, and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new = []

    def __missing__(self, key) -> int:
        self.new.append(key)
        self[key] = number = len(self)
        return number

    def size(self) -> int:
        return len(self)

    def cut(self, size: int) -> None:
        while len(self) > size:
            self.popitem()


class Lists:
    """Lists of token ids by number, in flat arrays."""

    def __init__(self):
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def add(self, ids: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> None:
        """Append lists that lie in ``ids`` one after the other, in this ``order``."""
        back = np.argsort(order)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.starts, self.lengths = np.append(self.starts, starts[back]), np.append(self.lengths, lengths[back])
        self.ids = np.append(self.ids, ids)

    def size(self) -> tuple[int, int]:
        return len(self.starts), len(self.ids)

    def cut(self, size: tuple[int, int]) -> None:
        self.starts, self.lengths, self.ids = self.starts[:size[0]], self.lengths[:size[0]], self.ids[:size[1]]

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these lists, one after the other, and the length of each."""
        lengths = self.lengths[numbers]
        shift = self.starts[numbers] - (np.cumsum(lengths) - lengths)
        return self.ids[np.arange(lengths.sum()) + np.repeat(shift, lengths)], lengths


class Words:
    """The token ids of texts, put together from those of their distinct words.

    Tokens never cross white space, so every distinct word is tokenized once. A word
    of letters is known without its closing punctuation, too.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.words, self.parts, self.word_ids, self.part_ids = Numbers(), Numbers(), Lists(), Lists()

    def tokenize(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end_id``, and the number of ids of each."""
        known = [column.size() for column in (self.words, self.parts, self.word_ids, self.part_ids)]
        numbers, sizes = [], []
        for text in texts:
            words = text.split()
            numbers.extend(map(self.words.__getitem__, words))
            sizes.append(len(words))
        self._learn()
        ids, lengths = self.word_ids.take(np.array(numbers, np.int64))
        if len(self.words) > REMEMBERED:  # the words met first are the frequent ones
            for column, size in zip((self.words, self.parts, self.word_ids, self.part_ids), known):
                column.cut(size)
        before, ends = np.concatenate([[0], np.cumsum(lengths)]), np.cumsum(sizes)
        return np.insert(ids, before[ends], end_id), before[ends] - before[ends - sizes] + 1

    def _learn(self) -> None:
        pairs = [self.parts[part] for word in self.words.new for part in _divide(word.decode())]
        self.words.new = []
        new, self.parts.new = self.parts.new, []
        plain = np.array([_is_plain(part) for part in new], bool)
        order = np.argsort(~plain, kind="stable")
        found = [self._encode([new[i] for i in order[at:at + TOGETHER]]) for at in range(0, len(new), TOGETHER)]
        if found:
            self.part_ids.add(np.concatenate([ids for ids, _ in found]), np.concatenate([n for _, n in found]), order)
        ids, lengths = self.part_ids.take(np.array(pairs, np.int64))
        self.word_ids.add(ids, lengths.reshape(-1, 2).sum(axis=1), np.arange(len(pairs) // 2))

    def _encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts and the number of ids of each. Words of letters are
        encoded together, as each of them ends with the next token that closes a word."""
        if _is_plain(parts[-1]):
            [together] = self.tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)
            ids = np.array(together.ids, np.uint32)
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(parts):
                return ids, np.diff(ends, prepend=0)
        alone = [f.ids for f in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        return np.array([i for a in alone for i in a], np.uint32), np.array([len(a) for a in alone])


@lru_cache(maxsize=1)
def remembered_words(definition: str) -> Words:
    """The words that a Python worker knows, which serve all its tasks."""
    return Words(definition)


def _is_plain(part: str) -> bool:
    """True for words of Latin, Greek and Cyrillic letters."""
    return part.isalpha() and (part.isascii() or max(part) < "\u0530")


def _divide(word: str) -> tuple[str, str]:
    """A word of letters and its closing punctuation; any other word whole."""
    letters = word.rstrip(".,;:!?")
    if not _is_plain(letters):
        return word, ""
    return letters.lower() if letters.isascii() else letters, word[len(letters):]


def write(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Write the token ids of ``docs`` (``doc_id`` and ``text``) to a new ``folder``.

    A null text is empty and gives the end token alone. Documents are ordered by
    ``doc_id``, nulls first, and those that share one by their text's hash;
    repeated rows are stored as often as they occur. The driver reads the
    tokenizer file. Each task holds a few million characters, or one document.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, first, shard = remembered_words(definition), 0, TaskContext.get().partitionId()
        for batch in batches:
            texts = [(t or "").encode() for t in batch["text"]]
            group = np.cumsum([len(t) for t in texts]) // CHARACTERS
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
                ids, lengths = words.tokenize([texts[i] for i in rows], end_id)
                coded, offsets, escapes = encode(ids)
                doc_ids = [None if pd.isna(d) else int(d) for d in batch["doc_id"].iloc[rows]]
                yield pd.DataFrame([(shard, first, len(ids), doc_ids, lengths, coded.astype("<u8").tobytes(),
                                     offsets.astype("<i8").tobytes(), escapes.astype("<u8").tobytes())],
                                   columns=["shard", "first", "tokens", "doc_ids", "lengths", "words", "offsets",
                                            "escapes"])
                first += len(ids)

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInPandas(segments, SEGMENT).write.parquet(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of files made by :func:`write`: ``doc_id``; ``start``, the
    number of ids of all documents before it; ``n_tokens``; and ``ids`` as
    little-endian 32-bit integers. The driver holds one number per shard."""
    stored = spark.read.schema(SEGMENT).parquet(folder)
    start, starts = 0, {}
    for shard, tokens in sorted(stored.groupBy("shard").agg(F.sum("tokens")).collect()):
        starts[shard], start = start, start + tokens

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                ids = decode(np.frombuffer(s.words, "<u8"), np.frombuffer(s.escapes, "<u8")).astype("<u4")
                lengths = np.asarray(s.lengths, np.int64)
                begins = np.cumsum(lengths) - lengths
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(d) else int(d) for d in s.doc_ids], "Int64"),
                    "start": starts[s.shard] + s.first + begins, "n_tokens": lengths,
                    "ids": [ids[b:b + n].tobytes() for b, n in zip(begins, lengths)]})

    return stored.mapInPandas(documents, DOCUMENT)
