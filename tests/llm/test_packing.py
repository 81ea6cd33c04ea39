"""Token ids of texts with very long runs of white space, against the tokenizer's own."""

import os

import pytest
from tokenizers import Tokenizer

from fieldnote.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    with open(PATH, encoding="utf-8") as file:
        return packing.load_tokenizer(file.read())


@pytest.mark.parametrize("text", ["a{}b", "{}b", "a{}", "{}", "a{}\nb", "a {}'s <|endoftext|>{}1"])
@pytest.mark.parametrize("space", [" ", "\n", "　", " \t"])
def test_long_blank_runs_keep_their_ids(tokenizer, monkeypatch, text, space):
    # A low limit lets the reference tokenizer encode the same text.
    monkeypatch.setattr(packing, "LONG", 5)
    monkeypatch.setattr(packing, "LONG_RUN", packing.re.compile(packing.LONG_RUN.pattern.replace("10000", "5")))
    text = text.replace("{}", space * 40)
    assert packing.encode_text(tokenizer, text).tolist() == Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids


def test_a_million_blanks_are_packed(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b"), (2, "\n" * 1_500_000)], "doc_id long, text string")
    pieces = packing.pack(docs, PATH).groupBy("doc_id").sum("length").collect()
    assert {r[0]: r[1] for r in pieces} == {1: 1_000_002 + 0, 2: 750_001}
