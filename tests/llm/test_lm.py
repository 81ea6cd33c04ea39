"""The language model on small texts made up here: base columns against a plain
count, probabilities that sum to one, and the gain of word contexts."""

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldnote.llm import lm

RNG = np.random.default_rng(11)


def scored(spark, learned, others):
    rows = [(i, t, i < len(learned)) for i, t in enumerate([*learned, *others])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    got = {r.doc_id: r for r in lm.score(docs, F.col("learn")).collect()}
    assert len(got) == len(rows)
    return [got[i] for i in range(len(rows))]


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + ["\n"]


@pytest.mark.parametrize("block", [1, 200, lm.BLOCK])
def test_base_columns_equal_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(lm, "BLOCK", block)
    vocabulary = ["stone", "Stone", "ÜBER", "über", "a", "lanternlight", "lanternlights", "x" * 40, "x" * 41, "漢字 漢", "\x00"]
    texts = [" ".join(RNG.choice(vocabulary, n)) for n in (1, 8, 30, 90)] + ["", None, " \t\n\x0b", "a\x1ca a\r\na", "a" * 100_000]
    others = ["a stone unknown", None, "x" * 42]
    counts = Counter(t for text in texts for t in tokens(text))
    total = sum(counts.values())
    for row, text in zip(scored(spark, texts, others), texts + others):
        own = tokens(text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own))


def test_probabilities_of_all_texts_sum_to_one(spark):
    learned = ["", "a", "b", "a b", "b", ""] * 10
    every = [" ".join(words) for n in range(8) for words in product(["a", "b", "unknown"], repeat=n)]
    rows = scored(spark, learned, every)[len(learned):]
    assert 0.99 < sum(10 ** r.score for r in rows) <= 1 + 1e-9


def test_held_out_texts_gain_from_the_word_before(spark):
    # Each word has two likely successors, so single words tell little and pairs much.
    def text():
        at, out = RNG.integers(200), []
        for _ in range(150):
            at = (at * 7 + RNG.integers(2) * 13 + 1) % 200
            out.append(f"word{at}")
        return " ".join(out)

    rows = scored(spark, [text() for _ in range(120)], [text() for _ in range(20)])[120:]
    perplexity = 10 ** (-sum(r.score for r in rows) / sum(r.n_tokens for r in rows))
    single = 10 ** (-sum(r.base_score for r in rows) / sum(r.n_tokens for r in rows))
    assert perplexity < 3.5 and single > 80


def test_totals_settle_before_texts_are_scored(spark, monkeypatch):
    texts = [" ".join(f"w{int(n)}" for n in RNG.zipf(1.3, 200) % 5000) for _ in range(60)]
    usual = sum(r.score for r in scored(spark, texts[:50], texts[50:])[50:])
    monkeypatch.setattr(lm, "SETTLED", 0)
    monkeypatch.setattr(lm, "PASSES", 8)
    assert usual == pytest.approx(sum(r.score for r in scored(spark, texts[:50], texts[50:])[50:]), rel=5e-4)


def test_passes_take_up_repeated_pairs_once_not_in_every_block(spark, monkeypatch):
    asked, sum_up = [], lm._sum_up

    def spy(requests, *args, **kwargs):
        asked.append(requests.groupBy("kind").agg(F.count_distinct("block")).collect())
        return sum_up(requests, *args, **kwargs)

    monkeypatch.setattr(lm, "_sum_up", spy)
    monkeypatch.setattr(lm, "BLOCK", 1)
    text = " ".join(f"word{i}" for i in range(50))
    scored(spark, [text] * 12, [])
    counts, *passes, final = [dict(map(tuple, rows)) for rows in asked]
    assert counts == {"word": 12, "pair": 12} and final["total"] >= 12
    assert passes and all(kinds["total"] <= 2 for kinds in passes)
