"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts of up to three bytes. A byte costs
``-log2 P(byte | context)`` bits; a byte that a context has not seen escapes to
the next shorter context and pays for the escape. The language that would
compress a text best is the prediction. The statistics are frozen after
training, so a text costs the same wherever and whenever it is scored.

ASCII letters are folded to lower case, and any run of other ASCII characters
counts as one gap: digits, markup and punctuation say nothing of a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
GAP = 32
ORDER = 3
#: Bytes that the dense cost table of all languages may take in a worker; with
#: more languages or scripts, the contexts that were seen are searched instead.
TABLE_BYTES = 256 << 20
#: Symbols scored at a time, which bounds a worker's memory for any text.
SLICE = 1 << 19

_FOLD = np.full(256, GAP, np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _symbols(text: str) -> np.ndarray:
    """Folded bytes of a text after ``ORDER`` gaps, runs of gaps made one."""
    folded = _FOLD[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    gap = folded == GAP
    keep = np.ones(len(folded), bool)
    keep[1:] = ~(gap[1:] & gap[:-1])
    return np.concatenate([np.full(ORDER, GAP, np.uint8), folded[keep]])


def _grams(symbols: np.ndarray) -> np.ndarray:
    """Each byte with the ORDER bytes before it, as one integer."""
    s = symbols.astype(np.uint32)
    return (s[:-3] << 24) | (s[1:-2] << 16) | (s[2:-1] << 8) | s[3:]


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            waiting, size = [], 0
            for text in texts:
                waiting.append(_grams(_symbols(text)))
                size += len(waiting[-1])
                if size > SLICE:
                    yield _tally(lang, waiting)
                    waiting, size = [], 0
            yield _tally(lang, waiting)


def _tally(lang: str, grams: list[np.ndarray]) -> pd.DataFrame:
    values, counts = np.unique(np.concatenate([np.zeros(0, np.uint32), *grams]), return_counts=True)
    return pd.DataFrame({"gram": values.astype(np.int64), "n": counts}).assign(lang=lang)[["lang", "gram", "n"]]


@dataclass(frozen=True)
class LanguageModel:
    """Frozen counts of four-byte sequences, as (language, sequences, counts)
    with the arrays as bytes, so that equal models are equal keys."""

    trees: tuple[tuple[str, bytes, bytes], ...]


#: The compiled model that a Python worker holds.
_HELD: dict = {}


def compiled(model: LanguageModel) -> "CostTable | SeenContexts":
    """The model's costs, built once in each Python worker."""
    if model not in _HELD:
        _HELD.clear()  # the table before it must go first, as each is large
        _HELD[model] = _compile(model)
    return _HELD[model]


def _compile(model: LanguageModel) -> CostTable | SeenContexts:
    cells = (len(_seen_bytes(model)) + 1) ** (ORDER + 1)
    return (CostTable if 4 * len(model.trees) * cells <= TABLE_BYTES else SeenContexts)(model)


def _seen_bytes(model: LanguageModel) -> np.ndarray:
    grams = [np.unique(np.frombuffer(g, np.int64).astype(np.uint32).view(np.uint8)) for _, g, _ in model.trees]
    return np.unique(np.concatenate(grams))


class CostTable:
    """The context trees, unfolded to the cost of every byte in every context."""

    def __init__(self, model: LanguageModel):
        trees = [(np.frombuffer(g, np.int64), np.frombuffer(n, np.int64)) for _, g, n in model.trees]
        seen = _seen_bytes(model)
        self.languages = [lang for lang, _, _ in model.trees]
        #: Symbol 0 stands for every byte that no language was seen to use.
        self.index = np.zeros(256, np.int64)
        self.index[seen] = np.arange(1, len(seen) + 1)
        self.size = k = len(seen) + 1
        self.cost = np.empty((k ** (ORDER + 1), len(trees)), np.float32)
        for i, (grams, counts) in enumerate(trees):
            self.cost[:, i] = self._bits(grams, counts)

    def _bits(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        k = self.size
        probability = np.full(k, 1.0 / k, np.float32)
        for order in range(ORDER + 1):
            code = np.zeros(len(grams), np.int64)
            for shift in range(8 * order, -1, -8):
                code = code * k + self.index[(grams >> shift) & 255]
            cells, place = np.unique(code, return_inverse=True)
            n = np.bincount(place, counts)
            contexts = cells // k
            total = np.bincount(contexts, n, k ** order)
            kinds = np.bincount(contexts, minlength=k ** order)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1).astype(np.float32)
            shorter = np.broadcast_to(probability, (k if order else 1, len(probability)))
            probability = (shorter.reshape(-1, k) * escape[:, None]).reshape(-1)
            probability[cells] = n / (total + kinds)[contexts]
        return -np.log2(probability)

    def bits(self, symbols: np.ndarray) -> np.ndarray:
        """Bits per language for the symbols after the first ORDER."""
        total = np.zeros(len(self.languages))
        coded = self.index[symbols]
        for start in range(ORDER, len(coded), SLICE):
            end = min(start + SLICE, len(coded))
            code = np.zeros(end - start, np.int64)
            for back in range(ORDER, -1, -1):
                code = code * self.size + coded[start - back:end - back]
            total += self.cost.take(code, axis=0).sum(axis=0, dtype=np.float64)
        return total


class SeenContexts:
    """The same costs as in a ``CostTable``, searched in sorted arrays of the
    sequences and contexts that were seen, so that memory follows the trees."""

    def __init__(self, model: LanguageModel):
        self.languages = [lang for lang, _, _ in model.trees]
        self.unseen = float(np.log2(len(_seen_bytes(model)) + 1))
        self.trees = [[self._level(np.frombuffer(g, np.int64), np.frombuffer(n, np.int64), order)
                       for order in range(ORDER, -1, -1)] for _, g, n in model.trees]

    @staticmethod
    def _level(grams: np.ndarray, counts: np.ndarray, order: int) -> tuple:
        """A mask, sequences and their bits, contexts and the bits of their escape."""
        mask = (1 << 8 * (order + 1)) - 1
        cells, place = np.unique(grams & mask, return_inverse=True)
        n = np.bincount(place, counts)
        contexts, group = np.unique(cells >> 8, return_inverse=True)
        kinds = np.bincount(group)
        total = np.bincount(group, n) + kinds
        return mask, cells, -np.log2(n / total[group]), contexts, -np.log2(kinds / total)

    def bits(self, symbols: np.ndarray) -> np.ndarray:
        """Bits per language for the symbols after the first ORDER."""
        total = np.zeros(len(self.languages))
        for start in range(ORDER, len(symbols), SLICE):
            grams, counts = np.unique(_grams(symbols[start - ORDER:start + SLICE]).astype(np.int64), return_counts=True)
            for i, levels in enumerate(self.trees):
                left, n = grams, counts
                for mask, cells, cost, contexts, escape in levels:
                    known, at = _find(cells, left & mask)
                    total[i] += cost[at[known]] @ n[known]
                    left, n = left[~known], n[~known]
                    known, at = _find(contexts, (left & mask) >> 8)
                    total[i] += escape[at[known]] @ n[known]
                total[i] += self.unseen * n.sum()
        return total


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and where."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, at


def train(labelled: DataFrame, rows_per_language: int = 2000) -> LanguageModel:
    """Count byte sequences in about ``rows_per_language`` texts of each value
    of ``lang``, chosen by a hash of the text; fewer if there are fewer. Rows
    with a null text or language teach nothing."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(())
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, rows_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    counts = (labelled.where(draw < F.element_at(share, F.col("lang")))
              .mapInPandas(_count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    return LanguageModel(tuple(
        (lang, part["gram"].to_numpy(np.int64).tobytes(), part["n"].to_numpy(np.int64).tobytes())
        for lang, part in counts.sort_values(["lang", "gram"]).groupby("lang")))


def predict(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text: the language with
    the shortest code, the first by name on a tie, and its posterior
    probability when all languages are equally likely beforehand. A null text,
    one without a letter, and any text under a model that has learned nothing
    are undetermined, with score 0."""

    @F.pandas_udf(T.StructType([T.StructField("lang_pred", T.StringType()),
                                T.StructField("score", T.DoubleType())]))
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = compiled(model) if model.trees else None
        for texts in batches:
            out = []
            for value in texts:
                if table is None or value is None or not any(map(str.isalpha, value)):
                    out.append((UNDETERMINED, 0.0))
                    continue
                bits = table.bits(_symbols(value))
                best = int(bits.argmin())
                out.append((table.languages[best],
                            float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    # Else a filter on the result would have Spark call the function twice, each with its own table.
    return guess.asNondeterministic()(text)
