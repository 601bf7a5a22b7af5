"""What each stage of the corpus pipeline keeps, and how a stopped run goes on. All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest
from test_text_operators import passage

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, secrets string, toxicity string, leak string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, f"s{n}", "x", "y", "z") for n, (i, t) in enumerate(rows)], SCHEMA)


@pytest.fixture()
def folder(spark, scratch):
    items = [(1, passage(500, 3)), (2, passage(501, 3))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_one_document_of_each_group_stays(spark, folder):
    base = passage(1)
    docs = table(spark, [(1, base), (2, base), (3, base.replace(base.split()[9], "other", 1)), (4, passage(2)), (None, base), (5, None), (6, "")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 4, 5, 6, None}


def test_documents_with_benchmark_items_go_even_without_an_id(spark, folder):
    leak = passage(3) + " " + passage(500, 3)
    docs = table(spark, [(1, leak), (None, leak), (None, passage(4)), (2, passage(5)), (3, None)])
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted([("None", passage(4)), ("2", passage(5)), ("3", None)], key=str)


def test_live_secrets_are_masked_and_other_columns_stay(spark, folder):
    docs = table(spark, [(1, 'password = "hunter2hunter2" end'), (2, "nothing here"), (3, None)])
    kept = {r.doc_id: r for r in corpus_pipeline.mask_live_secrets(spark, docs, folder).collect()}
    assert "hunter2" not in kept[1].text and kept[1].text.endswith("end")
    assert kept[2].text == "nothing here" and kept[3].text is None
    assert {(r.secrets, r.toxicity, r.leak) for r in kept.values()} == {("x", "y", "z")}


def test_toxic_documents_go_and_columns_stay(spark, tables_dir):
    folder = tables_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "'y' as toxicity")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.where("toxicity = 'y'").select("doc_id").collect()}
    clean, bad = ({i for i, t in toxic.items() if t == flag} for flag in (0, 1))
    assert len(clean & left) > 0.95 * len(clean) and len(bad & left) < 0.1 * len(bad)


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, folder, monkeypatch):
    table(spark, [(1, "a"), (2, "b")]).write.parquet(f"{folder}/documents.parquet")
    runs = []

    def stage(name, fails=False):
        def work(spark, docs, sf_dir):
            runs.append(name)
            if fails and runs.count(name) == 1:
                raise RuntimeError("stopped")
            return docs.selectExpr("doc_id + 1 as doc_id", "text")

        return name, work

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two", fails=True)])
    out = os.path.join(folder, "out")
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, out)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder, out).collect()} == {3, 4}
    assert runs == ["one", "two", "two"]
