"""From raw documents to token ids: a training corpus in five stages.

Each stage works on all documents that the one before it kept, is written as
Parquet under the cluster's shared folder, and is read back by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismiq.llm import corpus_jobs, decontamination, exact_duplicates, language, near_duplicates, pieces
from seismiq.session import work_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones show."""
    model = language.train(docs.select("text", "lang"))
    return language.identify(docs, model, result="__language").where(~F.col("__language.rejected")).drop("__language")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for white space."""
    return exact_duplicates.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with linked fingerprints."""
    return near_duplicates.drop_near_duplicates(docs, corpus_jobs.NEAR_SHINGLE_WORDS, corpus_jobs.NEAR_BITS)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    benchmark = corpus_jobs.read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark, corpus_jobs.BENCHMARK_WINDOW, corpus_jobs.CONTAMINATED_SHARE)


def piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids to train on, with each document's language and source."""
    return docs.select("doc_id", "lang", "source", pieces.encode("text").alias("piece_ids"))


STAGES = [
    ("known_language", known_language),
    ("without_copies", without_copies),
    ("without_near_copies", without_near_copies),
    ("without_benchmark_text", without_benchmark_text),
    ("piece_ids", piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = corpus_jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
