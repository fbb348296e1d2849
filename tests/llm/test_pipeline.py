"""The corpus stages on made-up documents, and the corpus queries' own columns."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seismiq.llm import corpus_jobs


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    docs = corpus_jobs.read_table(spark, small_dir, "documents")
    odd = spark.createDataFrame([(10**9, None, "en", "s", 0), (10**9 + 1, "", None, None, None), (10**9 + 2, " ... ", "en", "s", 5)], docs.schema)
    return docs.unionByName(odd).unionByName(docs.limit(5)).withColumn("row_key", F.lit("x")).checkpoint()  # a clashing name, repeated rows


def test_stages_keep_rows_of_their_input(spark, documents, small_dir):
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        assert kept.exceptAll(docs).isEmpty(), name
        assert stage(spark, docs.limit(0), small_dir).isEmpty()
        docs = kept
    assert docs.count() == docs.select("doc_id").distinct().count()
    found = corpus_pipeline.piece_ids(spark, docs, small_dir)
    assert found.columns == ["doc_id", "lang", "source", "piece_ids"] and found.count() == docs.count()


def test_folds_are_those_of_the_ids(spark, small_dir):
    for query, folds, held_out in ((corpus_jobs.document_languages, 4, 2), (corpus_jobs.scored_documents, 5, 1)):
        rows = query(spark, small_dir).select("doc_id", "held_out").collect()
        assert rows and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held_out) for r in rows)


def test_pieces_decode_to_their_texts(spark, small_dir):
    rows = corpus_jobs.encoded_documents(spark, small_dir).collect()
    assert rows and all(r.round_trip and r.n_pieces == len(r.piece_ids) for r in rows)
