"""One name for every region, whatever the free text makes of it.

Names that differ in case or outer blanks are one norm. A rare norm within a few edits
of a much more frequent one is a misspelling of it. Norms are not compared with each
other one by one: if k edits lead from one text to another, and one of them is cut into
k + 1 parts, at least one part survives unchanged, shifted by k characters at most. So
only norms that share such a part meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.functions.expressions import country_of, name_norm

#: Characters of the longer name for each edit that a misspelling may have.
CHARACTERS_AN_EDIT = 8
#: How many times as frequent the right name is at least.
HEAVIER = 10


def misspellings(norms: DataFrame) -> DataFrame:
    """Each misspelt norm with its correction, the heaviest right one: (norm, correction).

    `norms` holds each `norm` once with its `weight`.
    """
    right_length, k, number = F.col("right_length"), F.col("k"), F.col("number")
    sized = norms.select("norm", "weight", F.length("norm").alias("length"))
    # A right name has at least this weight, which leaves few of them.
    right = sized.where(F.col("weight") >= HEAVIER).select(
        F.col("norm").alias("right"), F.col("weight").alias("right_weight"), F.col("length").alias("right_length"))
    start = F.floor(number * right_length / (k + 1)).cast("int")
    size = F.floor((number + 1) * right_length / (k + 1)).cast("int") - start

    # Texts of one length look for right names of each length that occurs within their edits.
    near = F.sequence(F.col("length") - F.floor(F.col("length") / CHARACTERS_AN_EDIT), F.ceil(
        F.col("length") * CHARACTERS_AN_EDIT / (CHARACTERS_AN_EDIT - 1)))
    lengths = sized.select("length").distinct().withColumn("right_length", F.explode(near)).join(
        right.select("right_length").distinct(), "right_length").withColumn(
        "k", F.floor(F.greatest("length", right_length) / CHARACTERS_AN_EDIT).cast("int")).where(
        (k > 0) & (F.abs(F.col("length") - right_length) <= k))
    cuts = lengths.withColumn("number", F.explode(F.sequence(F.lit(0), k))).select("*", start.alias("start"), size.alias("size"))

    parts = right.join(cuts.select("right_length", "k", "number", "start", "size").distinct(), "right_length").select(
        "right", "right_weight", "right_length", "k", "number", F.expr("substring(right, start + 1, size)").alias("part"))
    shifted = sized.join(cuts, "length").withColumn("at", F.explode(F.sequence(F.greatest(F.lit(0), F.col("start") - k), F.col("start") + k))).select(
        "norm", "weight", "right_length", "k", "number", F.expr("substring(norm, at + 1, size)").alias("part"))
    pairs = shifted.join(parts, ["right_length", "k", "number", "part"]).where(
        F.col("right_weight") >= HEAVIER * F.col("weight")).select("norm", "right", "right_weight", "k").distinct()
    return pairs.where(F.levenshtein("norm", "right") <= k).groupBy("norm").agg(
        F.min(F.struct((-F.col("right_weight")).alias("order"), "right"))["right"].alias("correction"))


def standard_names(rows: DataFrame) -> DataFrame:
    """Every spelling of a region's name with its number of rows and the name to use:
    (country, rows, standard_name)."""
    spelled = rows.select(country_of("place").alias("country")).groupBy("country").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "norm", name_norm("country")).checkpoint()
    # The most frequent spelling stands for the norm.
    norms = spelled.groupBy("norm").agg(
        F.sum("rows").alias("weight"), F.min(F.struct((-F.col("rows")).alias("order"), "country"))["country"].alias("spelling"))
    once = misspellings(norms).checkpoint()
    # A correction is ten times as heavy, so only a few can follow one another.
    final, further = once, once.select(F.col("norm").alias("correction"), F.col("correction").alias("further"))
    while not final.join(further, "correction", "left_semi").isEmpty():
        final = final.join(further, "correction", "left").select("norm", F.coalesce("further", "correction").alias("correction")).checkpoint()
    names = norms.select(F.col("norm").alias("correction"), F.col("spelling").alias("standard_name"))
    return spelled.join(final, "norm", "left").withColumn("correction", F.coalesce("correction", "norm")).join(names, "correction").select(
        "country", "rows", "standard_name")
