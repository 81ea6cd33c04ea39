"""Periodic runs against a comparison of the text with itself at every lag."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldnote.llm import repeats


def all_runs(words):
    found = []
    for lag in range(1, len(words) // 4 + 1):
        first = lag
        while first < len(words):
            last = first
            while last < len(words) and words[last] == words[last - lag]:
                last += 1
            start, part = first - lag, words[first - lag:last]
            shorter = any(part[q:] == part[:-q] for q in range(1, lag))
            if last > first and len(part) >= max(6, 4 * lag) and not shorter:
                found.append((start, len(part), lag))
            first = last + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


PASSAGE = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 7))


@settings(max_examples=400, deadline=None)
@given(st.lists(PASSAGE, max_size=6))
def test_runs_equal_all_lags(passages):
    words = [w for passage, times in passages for w in passage * times]
    assert repeats.find_runs(np.array(words, np.int64)) == all_runs(words)


def test_a_text_of_one_word_is_one_run():
    assert repeats.find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_texts_of_every_kind(spark):
    # Made-up texts; the same words in neighbouring rows must not join to one run.
    texts = [None, "", " \n", "no no no", "no no no", "so  it goes\nso it goes so it goes so it goes on", "é é " * 6]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id int, text string, runs int").coalesce(1)
    got = {r.id: r.r for r in docs.select("id", repeats.periodic_runs(F.col("text")).alias("r")).collect()}
    assert [[tuple(x) for x in got[i].runs] for i in range(7)] == [[], [], [], [], [], [(0, 12, 3)], [(0, 6, 1)]]
    assert [got[i].collapsed for i in range(7)] == ["", "", "", "no no no", "no no no", "so it goes on", "é é"]
    assert docs.limit(0).select(repeats.periodic_runs(F.col("text"))).collect() == []
