"""Cost-balanced packing of documents into training sequences.

Every Spark task tokenizes its documents and packs them as they come, so no
token is shuffled. Whole sequences are cut off long documents first. The rest
gathers in blocks; within a block the pieces, longest first, each go to the
sequence that would cost least to train on, among those with room. The cost of
a sequence is linear in its tokens plus quadratic in the length of each piece,
as attention is masked between documents. Pieces that fit nowhere are cut to
fill the gaps, so all sequences of a block are full. The last, unfilled one of
a task is cut into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: The split pattern of byte-level BPE vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern knows it, in runs that are encoded apart.
LONG = 10_000
LONG_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)
#: Sequences that are filled together.
BLOCK = 256
#: Cost of a token pair within a piece, beside 1 for each token.
PAIR_COST = 1 / 1024
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from the JSON text of its definition. Its
    ids are merge ranks, apart from the added tokens, which are recognised in
    texts."""
    parts = json.loads(definition)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    added = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in parts["model"]["vocab"].items()
             if token not in added}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def encode_text(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of any text. A very long run of white space exceeds the stack of the
    split pattern, so it is encoded apart: all of it that the pattern takes as one
    piece, which leaves the last character to the word that follows."""
    parts, at = [], 0
    for run in LONG_RUN.finditer(text) if len(text) >= LONG else ():
        end = run.end() if run.end() == len(text) else run.end() - 1
        parts.append(tokenizer.encode_to_numpy(text[at:run.start()], allowed_special="all"))
        parts.append(np.array(tokenizer._core_bpe.encode_single_piece(text[run.start():end].encode()), np.uint32))
        at = end
    return np.concatenate([*parts, tokenizer.encode_to_numpy(text[at:], allowed_special="all")])


def pack(docs: DataFrame, tokenizer_path: str, length: int = 1024) -> DataFrame:
    """Pack ``docs`` (columns ``doc_id`` and ``text``) into sequences of at
    most ``length`` tokens, a power of two. Each text is followed by token 0; a
    null text is empty. One row per piece: ``start`` is its place in the
    document, ``offset`` its place in the sequence, ``ids_crc32`` the checksum
    of its ids as little-endian 32-bit integers, ``doc_tokens`` the tokens of
    the whole document. Repeated rows are packed as often as they occur, and a
    null ``doc_id`` is kept. The driver reads the tokenizer file."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_tokenizer(definition)
        packer = Packer(length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = encode_text(encode, text or "").astype("<u4")
                packer.add(doc_id, np.append(ids, np.uint32(0)))
            yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", "text").mapInPandas(packed, SCHEMA)


class Packer:
    """Packs the documents of one task. Pieces wait as (length, doc_id, start,
    ids, doc_tokens)."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.waiting: list[tuple] = []
        self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        whole = len(ids) // self.length * self.length
        for start in range(0, whole, self.length):
            self._place((self.length, doc_id, start, ids[start:start + self.length], len(ids)), self._new(), 0)
        if whole < len(ids):
            self.waiting.append((len(ids) - whole, doc_id, whole, ids[whole:].copy(), len(ids)))
            self.tokens += len(ids) - whole
        if self.tokens >= BLOCK * self.length:
            self._fill()

    def finish(self) -> None:
        """Fill what can be filled, then cut the rest to powers of two."""
        self._fill()
        rest, size = self.waiting, self.length
        self.waiting, room = [], 0
        while rest:
            if not room:
                while size > self.tokens:
                    size //= 2
                sequence, room = self._new(), size
                self.tokens -= size
            piece, *rest = rest
            now, later = self._cut(piece, room)
            self._place(now, sequence, size - room)
            room -= now[0]
            if later:
                rest = [later, *rest]

    def take(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                           "sequence_id", "offset"]).astype({"doc_id": "Int64"})

    def _new(self) -> int:
        self.sequence += 1
        return self.sequence - 1

    def _place(self, piece: tuple, sequence: int, offset: int) -> None:
        size, doc_id, start, ids, total = piece
        self.rows.append((doc_id, start, size, zlib.crc32(ids.tobytes()), total, sequence, offset))

    @staticmethod
    def _cut(piece: tuple, room: int) -> tuple[tuple, tuple | None]:
        size, doc_id, start, ids, total = piece
        if size <= room:
            return piece, None
        return (room, doc_id, start, ids[:room], total), (size - room, doc_id, start + room, ids[room:], total)

    def _fill(self) -> None:
        count = self.tokens // self.length
        if not count:
            return
        first, self.sequence = self.sequence, self.sequence + count
        used, cost = np.zeros(count, np.int64), np.zeros(count)

        def put(piece: tuple, at: int) -> None:
            self._place(piece, first + at, int(used[at]))
            used[at] += piece[0]
            cost[at] += piece[0] + PAIR_COST * piece[0] ** 2

        left = []
        for piece in sorted(self.waiting, key=lambda p: -p[0]):
            open_cost = np.where(used + piece[0] <= self.length, cost, np.inf)
            at = int(open_cost.argmin())
            if open_cost[at] < np.inf:
                put(piece, at)
            else:
                left.append(piece)
        for at in np.flatnonzero(used < self.length):
            while used[at] < self.length:
                now, later = self._cut(left.pop(), int(self.length - used[at]))
                put(now, at)
                if later:
                    left.append(later)
        self.waiting = left
        self.tokens = sum(p[0] for p in left)
