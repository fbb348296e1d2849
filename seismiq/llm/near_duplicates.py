"""Near duplicates by SimHash fingerprints.

A document's 64-bit fingerprint takes, bit by bit, the majority of its word
shingles' hashes. Two fingerprints that differ in at most d bits meet halfway:
some value lies within d/2 bits of both. So each distinct fingerprint emits
every value within half the distance, a shuffle brings equal values together,
and fingerprints that collide there are compared in full.

At most 65 distinct fingerprints lie within one bit of a value, so no group is
large, however many copies a text has. In each group all members are linked to
one of them, which joins the same groups of documents as all pairs would.

Nulls and empty texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from seismiq.llm.common import keep_one_row_each, row_key, stored, text_bytes
from seismiq.operators.clusters import connected_components

HASH_SEED = 42
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of one text, as a signed 64-bit integer.

    Words are separated by white space and A-Z are lower-cased. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[: len(words) - size].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], "<u8")
    # Count each value of each of the eight bytes, then the bits of the values.
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text_column: str, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in texts.to_pylist()], pa.int64())

    return fingerprints(text_bytes(text_column))


def similar_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (`a`, `b`) between distinct fingerprints at most `max_distance` bits
    apart that connect the same groups as all such pairs.

    `prints` has one row for each distinct `fingerprint`. Of two fingerprints
    within the distance, one lies within half of it, rounded down, of a value
    that the other reaches with the rest, so links start at such a member.
    """
    short, long = max_distance // 2, (max_distance + 1) // 2
    flips = [(sum(1 << b for b in bits), n) for n in range(long + 1) for bits in combinations(range(64), n)]
    signed = [(mask - (1 << 64) if mask >> 63 else mask, n) for mask, n in flips]
    flip = F.explode(F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(n).alias("bits")) for m, n in signed]))
    variants = prints.select("fingerprint", flip.alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip.mask")).alias("variant"), "flip.bits")
    centre = F.min(F.when(F.col("bits") <= short, F.col("fingerprint"))).over(W.partitionBy("variant"))
    met = variants.withColumn("a", centre).where(F.col("a") != F.col("fingerprint"))
    return (
        met.select("a", F.col("fingerprint").alias("b")).distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_distance: int,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document with its `fingerprint` (long), `component_id` (the smallest id
    in its group; null if no member has one) and `row_key`."""
    rows = stored(
        docs.select(F.col(id_column), row_key(id_column, text_column).alias("row_key"),
                    fingerprint(text_column, shingle_words).alias("fingerprint")), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min(id_column).alias("first_id"))
    links = stored(similar_fingerprints(prints.select("fingerprint"), max_distance), "fingerprint-links")
    linked = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = stored(
        connected_components(linked, links).join(prints.withColumnRenamed("fingerprint", "node"), "node"),
        "linked-fingerprints")
    smallest = labels.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = prints.join(
        labels.select("node", "label").join(smallest, "label").select(F.col("node").alias("fingerprint"), "component_id", "label"),
        "fingerprint", "left")
    groups = stored(
        named.select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"),
                     F.coalesce("label", "fingerprint").alias("group")), "fingerprint-groups")
    return rows.join(groups, "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one row left of each group: that with the smallest id."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance, id_column, text_column)
    first = F.min(F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), "row_key"))
    winners = groups.groupBy("group").agg(first.alias("first")).select("first.row_key")
    return keep_one_row_each(docs, stored(winners, "near-duplicate-winners"), id_column, text_column)
