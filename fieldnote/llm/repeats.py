"""Periodic runs of words: stretches that repeat one passage over and over.

A text is compared with itself at every lag that can matter. Where the words of a
stretch equal those ``lag`` places before, the match grows along a diagonal; when
it ends, and the stretch was long enough, it is a run with that lag as its period.

To keep the diagonals few, a word only counts as an earlier occurrence of itself if
the words before it agree as well: for lags up to 1, 2, 4, 8, ... as many words as
the longest such lag, and then only the latest occurrence. Within a run that is
always exactly one period back, so each word takes part in few diagonals, even in a
text of one repeated word, and no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Characters of text compared at a time; a longer text is taken whole.
CHARACTERS = 4_000_000
RESULT = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def earlier_occurrences(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For growing contexts, the words that occurred before in the same context:
    its size, their positions, ascending, and the lags to the latest such occurrence.
    Only lags of more than half the context, and at most all of it, are given."""
    context, size = words, 1
    at = np.arange(len(words))
    while len(at):
        order = np.argsort(context, kind="stable")
        same = context[order[1:]] == context[order[:-1]]
        later, lags = at[order[1:]][same], (at[order[1:]] - at[order[:-1]])[same]
        fits = (lags <= size) & (2 * lags > size)
        by_place = np.argsort(later[fits])
        yield size, later[fits][by_place], lags[fits][by_place]
        # A context of twice the size occurs again only if both of its halves do.
        numbers = np.full(len(words), -1, np.int64)
        again = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        groups = np.cumsum(np.concatenate([[True], ~same]))
        numbers[at[order[again]]] = groups[again]
        at = np.flatnonzero(numbers >= 0)
        at = at[at >= size]
        at = at[numbers[at - size] >= 0]
        context = numbers[at - size] * (len(words) + 1) + numbers[at]
        size *= 2


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run among ``words``, by start and period.

    A run is a stretch with smallest period ``p``, of ``LEAST_WORDS`` words and
    ``LEAST_PERIODS`` periods at least, that no neighbouring word extends."""
    runs = []

    def end(lag: int, first: int, last: int, context: int) -> None:
        length = last - first + context + lag
        if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
            runs.append((last - length + 1, length, lag))

    for context, places, lags in earlier_occurrences(words):
        active: dict[int, tuple[int, int]] = {}
        for place, lag in zip(places.tolist(), lags.tolist()):
            first, last = active.get(lag, (place, place - 1))
            if last != place - 1:
                end(lag, first, last, context)
                first = place
            active[lag] = first, place
        for lag, (first, last) in active.items():
            end(lag, first, last, context)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _inspect(texts: list[bytes]) -> list[tuple[list[tuple], str]]:
    """Runs and collapsed text of each text. All are compared in one pass: the
    words of different texts have different numbers, so no run joins two."""
    split = [text.split() for text in texts]
    ends = np.cumsum([len(words) for words in split])
    seen: dict[bytes, int] = {}
    codes = np.array([seen.setdefault(word, len(seen)) for words in split for word in words], np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(words) for words in split])
    found: list[list[tuple]] = [[] for _ in texts]
    for start, length, period in find_runs(owner * len(seen) + codes):
        text = int(owner[start])
        found[text].append((start - int(ends[text]) + len(split[text]), length, period))
    return [(runs, _collapse(words, runs)) for words, runs in zip(split, found)]


def _collapse(words: list[bytes], runs: list[tuple]) -> str:
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def periodic_runs(text: Column) -> Column:
    """``runs`` of a text, by start and period, with start and length counted in
    words (stretches of anything but ASCII white space), and ``collapsed``: the
    text without the words of any run after its first period, joined by single
    spaces. A null or blank text has no runs and collapses to the empty text.
    One text must fit in the memory of a task."""

    @F.pandas_udf(RESULT)
    def inspect(column: pd.Series) -> pd.DataFrame:
        texts = [(t or "").encode() for t in column]
        group = np.cumsum([len(t) for t in texts]) // CHARACTERS
        results = []
        for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
            results += _inspect([texts[i] for i in rows])
        return pd.DataFrame({"runs": [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in results],
                             "collapsed": [text for _, text in results]})

    return inspect(text)
