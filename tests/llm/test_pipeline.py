"""The whole pipeline on odd rows and on an empty table."""

import pytest

import corpus_pipeline
from marketlens.session import scratch_path
from marketlens.sources.tables import read_table


@pytest.fixture(scope="module")
def kept(spark, odd):
    docs, stages = read_table(spark, odd, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        stages[name] = docs
    return stages


def test_stages_hand_on_documents(spark, odd, kept):
    given = read_table(spark, odd, "documents")
    ids = {r.doc_id for r in given.select("doc_id").collect()}
    for name, docs in list(kept.items())[:-1]:
        assert docs.columns == given.columns
        now = [r.doc_id for r in docs.select("doc_id").collect()]
        assert now and set(now) <= ids and (name == "mixing" or len(now) == len(set(now)))
        ids = set(now)
    quality = {r.doc_id for r in kept["quality"].select("doc_id").collect()}
    bad = {r.doc_id for r in read_table(spark, odd, "labels").where("quality = 0").collect()}
    assert len(bad & quality) < 0.2 * len(bad)
    assert kept["secrets"].where("text rlike 'AKIA[A-Z0-9]{14}'").count() == 0


def test_sequences_hold_the_mixed_documents(kept):
    pieces = kept["packing"].collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in kept["mixing"].collect()}
    filled = {}
    for r in pieces:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 2048 and len(filled) <= sum(filled.values()) / 2048 * 1.02 + 1


def test_no_documents(spark, odd):
    folder = scratch_path(spark, "no-documents")
    for name in ("documents", "labels"):
        read_table(spark, odd, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
