"""The whole corpus pipeline on documents made up for the test."""

import random

import pytest

import corpus_pipeline
from fieldnote.llm import mixing
from fieldnote.sources.storage import run_dir

ENGLISH = "the river carries small boats past quiet villages while children wave from old wooden bridges near every mill".split()
GERMAN = "der Fluss bringt kleine Boote an ruhigen Dörfern vorbei und Kinder winken von alten Brücken neben jeder Mühle".split()


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(4)

    def text(words):
        return "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(8))

    rows = [(i, text(ENGLISH), "en", "web", 0, "x") for i in range(60)] + [(100 + i, text(GERMAN), "de", "books", 0, "x") for i in range(60)]
    rows += [(200 + i, rows[7][1], "en", "web", 0, "x") for i in range(5)]  # exact copies
    rows += [(300, None, "en", "web", 0, "x"), (301, "12 34 !!", "en", "web", 0, "x"), (302, "", None, None, 0, "x"),
             (None, text(ENGLISH), "en", "web", 0, "x"), (5, text(ENGLISH), "en", None, 0, "x")]
    path = run_dir(spark, "test_pipeline")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string").write.parquet(
        f"{path}/documents.parquet")
    return path


def test_every_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        path = run_dir(spark, "test_pipeline")
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        seen[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    ids = {name: [r.doc_id for r in rows] for name, rows in seen.items()}
    assert len(ids["language"]) == 127 and not {300, 301, 302} & set(ids["language"])
    assert all(r.lang == ("de" if 100 <= (r.doc_id or 0) < 200 else "en") for r in seen["language"])
    assert set(range(200, 205)).isdisjoint(ids["near_duplicates"]) and ids["near_duplicates"].count(7) == 1
    assert set(ids["near_duplicates"]) == {*range(60), *range(100, 160), None} and ids["near_duplicates"].count(5) == 2
    assert all(r.n_chars == len(r.text) and r.size == "x" for r in seen["mixing"])
    assert set(ids["packing"]) == set(ids["mixing"])
    assert sum(r.length for r in seen["packing"]) == sum(r.doc_tokens for r in seen["packing"] if r.start == 0)


def test_no_documents(spark):
    path = run_dir(spark, "test_pipeline")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{path}/documents.parquet")
    assert corpus_pipeline.run(spark, path).collect() == []


def test_columns_of_any_name_survive_mixing(spark):
    names = ["order", "of", "epochs", "last", "words", "target"]
    docs = spark.createDataFrame([(i, "one two three", "a", *names) for i in range(4)],
                                 ", ".join(["doc_id long", "text string", "source string", *[f"{n} string" for n in names]]))
    mixed = mixing.mix(docs)
    assert mixed.columns == ["doc_id", "text", "source", *names[:-1], "size", "source_size", "target", "taken"]
    assert {tuple(r)[3:8] for r in mixed.collect()} == {tuple(names[:-1])}
    assert sum(r.taken for r in mixed.collect()) == 18
