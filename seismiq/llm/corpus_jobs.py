"""The corpus operators applied to the tables of a data folder.

Each function takes a session and the folder that holds `documents.parquet`,
`benchmark.parquet`, `pages.parquet` and `embeddings.parquet`, covers its whole table
and, unless it says otherwise, returns one row for each of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismiq.llm import (
    archives, collocations, decontamination, exact_duplicates, hard_negatives, language, near_duplicates, packing, pieces,
    repeated_passages, scoring, token_files,
)
from seismiq.sources.tables import table_path

NEAR_SHINGLE_WORDS, NEAR_BITS = 3, 2
REPEATED_BYTES = 100
BENCHMARK_WINDOW, CONTAMINATED_SHARE = 13, 0.05


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(id_column: str, folds: int) -> F.Column:
    """Number of the fold that a document's id falls in."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints are linked: doc_id, fingerprint, component_id."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), NEAR_SHINGLE_WORDS, NEAR_BITS)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of the equal texts stays."""
    report = exact_duplicates.duplicate_report(read_table(spark, data_dir, "documents"))
    return report.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how much of it consists of benchmark passages."""
    report = decontamination.contamination_report(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), BENCHMARK_WINDOW, CONTAMINATED_SHARE)
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models that never saw a quarter of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out).select("text", "lang"))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.confidence").alias("score"), F.col("language.rejected").alias("rejected"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives its text back."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = docs.withColumn("piece_ids", pieces.encode("text"))
    return ids.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
        (pieces.decode("piece_ids") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def token_files_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files and report on each from what they hold."""
    return token_files.token_report(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str, captured_at: F.Column | None = None) -> DataFrame:
    """Write all pages to web archives and return each one's record, from their index."""
    index = archives.archive_pages(read_table(spark, data_dir, "pages"), captured_at=captured_at)
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model that never saw a fifth of them."""
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    scored = scoring.score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that occur earlier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated(docs, REPEATED_BYTES).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def hard_negatives_of_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector and each of its positives, the hardest negatives.

    A seventh of the labels are moved on by one, as wrong labels to learn from.
    """
    vec_id = F.col("vec_id")
    label = F.when(vec_id % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(read_table(spark, data_dir, "embeddings"), vec_id % 50 == 0, label=label)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("length"), F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", F.col("offset").cast("long").alias("offset"), "context", "step")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together, best first."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))
