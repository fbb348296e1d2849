"""Exact duplicate removal with a separate path for very frequent texts.

Texts are equal when they are identical without white space. A Misra-Gries
summary finds the digests that hold more than a set share of all rows. Their
winners are counted exactly, broadcast, and every other row of such a group is
removed before the shuffle. All remaining digests are small groups, which an
ordinary shuffle brings together.

Nulls: a null text counts as empty; a row without an id ranks after those with
one. Repeated rows: the filter keeps a single row of each group, the report has
one line for each input row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from seismiq.llm.common import stored, text_bytes

#: A digest is frequent when it holds over 1/1000 of all rows, so there are
#: fewer than 1,000 of them whatever the size of the corpus.
FREQUENT_SHARE = 1000


@F.arrow_udf(T.BinaryType())
def _digest(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(b"".join(t.split())).digest() for t in texts.to_pylist()], pa.binary())


def text_digest(text_column: str) -> Column:
    """SHA-256 of the text without its white space."""
    return _digest(text_bytes(text_column))


def frequent_digests(digests: DataFrame, share: int = FREQUENT_SHARE) -> DataFrame:
    """Candidates for digests that hold over 1/`share` of the rows: every such
    digest, and at most 2 * `share` in all.

    Each partition keeps `2 * share` counters. A partition's counts are too low
    by at most its rows / (2 * share), so the sums over all partitions are too
    low by at most half the threshold.
    """
    size = 2 * share

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        for batch in batches:
            for seen in batch.column(0).value_counts().to_pylist():
                counts[seen["values"]] = counts.get(seen["values"], 0) + seen["counts"]
            if len(counts) > size:
                least = int(np.partition(np.fromiter(counts.values(), np.int64, len(counts)), -size - 1)[-size - 1])
                counts = {k: n - least for k, n in counts.items() if n > least}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["digest", "n"])

    rows = digests.count()
    return (
        digests.select("digest").mapInArrow(summarise, "digest binary, n long")
        .groupBy("digest").agg(F.sum("n").alias("n"))
        .where(F.col("n") * F.lit(size) >= F.lit(rows)).select("digest")
    )


def _rank(id_column: str) -> list[Column]:
    """Order within a group: the longest text, then the smallest id."""
    return [F.col("length").desc(), F.col(id_column).asc_nulls_last()]


def frequent_winners(rows: DataFrame, id_column: str, share: int = FREQUENT_SHARE) -> DataFrame:
    """The row that stays, and the exact size, of every frequent group.

    `rows` has `digest`, `length` and the id. The result has fewer than
    2 * `share` rows of under 100 bytes, so it may be broadcast.
    """
    candidates = F.broadcast(frequent_digests(rows, share))
    best = F.min(F.struct((-F.col("length")).alias("less"), F.col(id_column).isNull().alias("no_id"),
                          F.col(id_column).alias("id")))
    return (
        rows.join(candidates, "digest").groupBy("digest")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("size"))
        .select("digest", F.col("best.id").alias("winner_id"), (-F.col("best.less")).alias("winner_length"),
                F.col("size").alias("winner_size"))
    )


def _digest_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return stored(
        docs.select(F.col(id_column), text_digest(text_column).alias("digest"),
                    F.coalesce(F.length(text_column), F.lit(0)).alias("length")), "text-digests")


def duplicate_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each input row with its group: `keep_id`, `group_size`, `kept` and `digest`."""
    rows = _digest_rows(docs, id_column, text_column)
    winners = stored(frequent_winners(rows, id_column), "frequent-texts")
    own = F.col(id_column)
    frequent = rows.join(F.broadcast(winners), "digest").select(
        own, F.col("winner_id").alias("keep_id"), F.col("winner_size").alias("group_size"), "digest")
    group = W.partitionBy("digest")
    ordinary = rows.join(F.broadcast(winners), "digest", "left_anti").select(
        own, F.first(id_column).over(group.orderBy(*_rank(id_column))).alias("keep_id"),
        F.count(F.lit(1)).over(group).alias("group_size"), "digest")
    return frequent.unionByName(ordinary).withColumn("kept", own.eqNullSafe(F.col("keep_id")))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one row left of each group of equal texts."""
    columns = docs.columns
    winners = stored(frequent_winners(_digest_rows(docs, id_column, text_column), id_column), "frequent-texts")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(id_column).alias("id"),
        text_digest(text_column).alias("digest"), F.coalesce(F.length(text_column), F.lit(0)).alias("length"))
    left = rows.join(F.broadcast(winners), "digest", "left").where(
        F.col("winner_size").isNull()
        | (F.col("id").eqNullSafe(F.col("winner_id")) & (F.col("length") == F.col("winner_length"))))
    first = F.row_number().over(W.partitionBy("digest").orderBy(*_rank("id")))
    return left.withColumn("rank", first).where("rank = 1").select("row.*")
