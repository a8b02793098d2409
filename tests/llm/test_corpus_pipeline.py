"""Each stage of the corpus pipeline on small made-up documents, odd ones among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
draw = random.Random(3)
VOCABULARY = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(300)]
STAGES = dict(corpus_pipeline.STAGES)


def prose(n: int) -> str:
    return " ".join(draw.choices(VOCABULARY, k=n)).capitalize() + "."


def junk() -> str:
    return " ".join(["!!", "BUY"] * 40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables of labelled documents and a benchmark, all made up for the test."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = documents(spark, [prose(80) if i % 2 else junk() for i in range(200)])
    rows.write.parquet(f"{path}/documents.parquet")
    rows.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality", "0 AS toxic").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


ITEM = prose(14)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "s", None if t is None else len(t)) for i, t in enumerate(texts)], DOCUMENTS)


def test_stages_keep_clean_documents_and_their_columns(spark, folder):
    clean = [prose(60) for _ in range(20)]
    for name in list(STAGES)[1:-1]:
        kept = STAGES[name](spark, documents(spark, clean), folder)
        assert kept.columns == documents(spark, []).columns, name
        assert sorted(r.text for r in kept.collect()) == sorted(clean), name


def test_quality_stage_learns_from_the_labels(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = STAGES["quality"](spark, docs, folder)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(200) if i % 2}


def test_each_stage_acts_on_its_documents(spark, folder):
    def kept(stage, *texts):
        rows = STAGES[stage](spark, documents(spark, texts), folder).collect()
        return {r.doc_id: r.text for r in rows}

    text = prose(60)
    assert set(kept("near_duplicates", text, prose(60), text, text)) == {0, 1}
    assert set(kept("benchmark", text, f"{prose(20)} {ITEM.upper()} {prose(9)}")) == {0}
    masked = kept("secrets", text, "Its password = hunter2hunter2 is made up.")
    assert masked[0] == text and "hunter2" not in masked[1] and masked[1].endswith("is made up.")


@pytest.mark.parametrize("texts", [[None, "", " ", prose(5), prose(5), "x" * 100_000, prose(20_000)], []])
def test_stages_take_odd_and_no_documents(spark, folder, texts):
    docs = documents(spark, texts).union(documents(spark, texts))
    for name, stage in STAGES.items():
        rows = stage(spark, docs, folder).collect()
        if name == "secrets":
            assert len(rows) == 2 * len(texts)
        if name == "packing":
            assert sum(r.start == 0 for r in rows) == 2 * len(texts)


def test_whole_pipeline_packs_good_documents(spark, folder):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed == {i for i in range(200) if i % 2}
