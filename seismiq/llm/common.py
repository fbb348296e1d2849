"""Helpers that the corpus operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from seismiq.session import work_folder

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed
#: and carriage return. `bytes.split()` splits at exactly these.
SPACES = b" \t\n\v\f\r"


def text_bytes(column: str | Column) -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("binary"), F.lit(b""))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame once under the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = work_folder(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def row_key(id_column: str, text_column: str) -> Column:
    """One key for a document's id and text together, nulls included.

    Decisions that depend on the text alone can be joined back by it even
    where ids are missing or repeat.
    """
    return F.concat_ws(
        ":", F.coalesce(F.col(id_column).cast("string"), F.lit("-")),
        F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).cast("string"))


def keep_one_row_each(docs: DataFrame, keys: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The documents whose `row_key` is in `keys.row_key`; of repeated rows, one."""
    columns = docs.columns
    chosen = docs.withColumn("__row", row_key(id_column, text_column)).join(
        keys.select(F.col("row_key").alias("__row")), "__row", "left_semi")
    first = F.row_number().over(W.partitionBy("__row").orderBy("__row"))
    return chosen.withColumn("__first", first).where("__first = 1").select(*columns)


def gather_runs(starts: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Concatenate the runs `values[start : start + length]` in the given order."""
    total = int(lengths.sum())
    if not total:
        return values[:0]
    shift = starts - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(total)]


class Numbering(dict):
    """Numbers new keys 0, 1, 2, ... in the order in which they are first looked up."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number

    def of(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))
