"""Token files: exact round trips, and ids equal to the tokenizer's own."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldnote.llm import token_files
from fieldnote.sources.storage import run_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ID = st.one_of(st.integers(0, 1), st.integers(0, 50_000), st.integers(0, 2**63 - 1))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(ID, max_size=5), max_size=60), st.integers(1, 130), st.data())
def test_ids_survive_the_code(parts, times, data):
    ids = np.array([i for part in parts for i in part * times], np.uint64)
    words, offsets, escapes = token_files.encode(ids)
    assert (token_files.decode(words, escapes) == ids).all()
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert (token_files.decode_range(words, offsets, escapes, start, stop) == ids[start:stop]).all()


def test_small_ids_share_words():
    words, _, escapes = token_files.encode(np.ones(600, np.uint64))
    assert (len(words), len(escapes)) == (10, 0)


# Texts made up for the test: no words, odd white space, a special token's name, long ones.
TEXTS = [None, "", " \n ", "Hello, World's 42nd\tnight ride\x1cnow", "a<|endoftext|>b <|endoftext|>", "é É　ǅ ΣΣ \U0001f600",
         "word " * 3000, "x" * 5000, "Hello, World's 42nd\tnight ride\x1cnow"]


def test_words_are_forgotten_and_learned_again(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 3)
    tokenizer = Tokenizer.from_file(PATH)
    words = token_files.Words(tokenizer.to_str())
    for text in ["one two, three", "Two four! five? éa. 6:", "one, five SIX'S four.. x-y", "", "seven one", "four 6: one"]:
        ids, lengths = words.tokenize([text.encode(), b"one five"], 1)
        want = [tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in (text, "one five")]
        assert (ids.tolist(), lengths.tolist()) == (sum(want, []), [len(w) for w in want])


@pytest.mark.parametrize("characters", [token_files.CHARACTERS, 40])
def test_files_hold_every_document(spark, monkeypatch, characters):
    monkeypatch.setattr(token_files, "CHARACTERS", characters)
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "repeated"), (None, "no id", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)
    folder = run_dir(spark, "test_token_files")
    token_files.write(docs, folder, PATH)
    got = token_files.read(spark, folder).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(PATH), 0
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        want = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (np.frombuffer(r.ids, "<u4").tolist(), r.start, r.n_tokens) == (want, start, len(want))
        start += len(want)


def test_no_documents(spark):
    folder = run_dir(spark, "test_token_files")
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), folder, PATH)
    assert token_files.read(spark, folder).collect() == []
