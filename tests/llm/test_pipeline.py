"""Every stage of the corpus pipeline on odd rows; all texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "the of and to in harbour ledger copper window river stone paper market signal garden winter".split()


def prose(seed, size=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", ",", "."]) for _ in range(size))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    item = prose("item", 20)
    docs = [(1, prose(1), "en", "a", 1), (1, prose(1), "en", "a", 1), (1, prose(2), "en", "a", 1),
            (None, prose(1), "en", "b", 1), (None, prose(3), None, None, None), (5, prose(4) + " " + item, "en", "a", 1),
            (5, prose(5), "en", "a", 1), (6, None, "en", "a", None), (7, "", "en", "a", 0),
            (8, prose(6) + " ask ann@mail.example.com", "en", "a", 1)]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_keeps_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    texts = {name: [] for name, _ in corpus_pipeline.STAGES}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0
        columns = docs.columns
        docs = stage(spark, docs, tables)
        texts[name] = [(r.doc_id, getattr(r, "text", None)) for r in docs.collect()]
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    quality, copies, benchmark, people, tokens = texts.values()
    assert len(quality) == 10
    # One row of each text: neither repeated nor missing ids keep a copy or lose a text.
    assert sorted(t or "" for _, t in copies) == sorted({t or "" for _, t in quality})
    assert (1, prose(1)) in copies and (1, prose(2)) in copies
    assert len(benchmark) == len(copies) - 1 and (5, prose(5)) in benchmark
    assert any("ask <EMAIL>" in (t or "") for _, t in people) and len(tokens) == len(people) == len(benchmark)
