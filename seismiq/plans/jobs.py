"""Jobs that store what they compute: ingest, clean, export, load and merge.

Each job takes `(spark, data_dir)` plus optional output locations and
returns the stored rows read back, so the caller sees exactly what landed.
Without an explicit location, outputs go to a new folder under the
cluster's shared checkpoint folder (`spark.checkpoint.dir`), one per run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismiq.operators.cleaning import clean_events as _clean
from seismiq.operators.quality import split_valid_events
from seismiq.operators.quality import validate_events as _validate
from seismiq.operators.revisions import latest_revision, revision_history
from seismiq.operators.revisions import upsert_event_revisions as merge_revisions
from seismiq.operators.sketches import quality_quantiles, quality_sketches
from seismiq.schema import CLEAN_COLUMNS, RAW_COLUMNS
from seismiq.session import use_utc, work_folder
from seismiq.sources.csv_lines import parse_records, split_parsed
from seismiq.sources.feed import feed_ingest_report as _report
from seismiq.sources.download import download_catalog
from seismiq.sources.feed import flatten_features, missing_fetches, month_windows_by_segment, page_features, raw_rows
from seismiq.sources.storage import read_events_csv, replace_table, write_events_csv
from seismiq.sources.tables import (
    read_csv_lines,
    read_event_updates,
    read_feed_pages,
    read_raw_events,
)
from seismiq.sources.versions import publish, read_version, versions


def _folder(spark: SparkSession, given: str | None, name: str) -> str:
    return given if given else work_folder(spark, name)


def store_table(df: DataFrame, name: str, location: str, columns: list[str],
                partition_by: str | None = "year") -> DataFrame:
    """Replace table `name` with `df` and return it read back in column order.

    The rows are read back from the table's own files, so a temporary view of
    the same name in the session cannot stand in for them.
    """
    replace_table(df, name, location=location, partition_by=partition_by)
    stored = df.sparkSession.read.schema(df.schema).parquet(location)
    return stored.select(*[F.col(f"`{c}`").cast(df.schema[c].dataType).alias(c) for c in columns])


# ---------------------------------------------------------------- feed

def ingest_feed_pages(spark: SparkSession, data_dir: str, location: str | None = None,
                      csv_location: str | None = None, table: str = "raw_earthquake") -> DataFrame:
    """Flatten every good feed page into raw rows, store them as the raw
    events table (replacing it) and as CSV, and return the stored rows."""
    use_utc(spark)
    rows = flatten_features(read_feed_pages(spark, data_dir))
    stored = store_table(rows, table, _folder(spark, location, table), RAW_COLUMNS)
    write_events_csv(stored, _folder(spark, csv_location, f"{table}-csv"))
    return stored


def feed_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return _report(read_feed_pages(spark, data_dir))


def resume_feed_fetch(spark: SparkSession, data_dir: str, start_year: int = 2020,
                      end_year: int = 2025) -> DataFrame:
    """Month windows and segments that a restarted download still has to fetch."""
    use_utc(spark)
    return missing_fetches(read_feed_pages(spark, data_dir), start_year, end_year)


def download_feed_catalog(spark: SparkSession, data_dir: str, location: str | None = None, pause: float = 0,
                          start_year: int = 2020, end_year: int = 2025) -> DataFrame:
    """Download the catalog from the recorded responses of the feed: every month and
    segment, failed ones again, each page stored at `location` as it arrives.

    With a location that holds pages already, only what is missing is requested.
    `sources.download.download_catalog` does the same with the live feed.
    """
    use_utc(spark)
    pages = read_feed_pages(spark, data_dir)
    return download_catalog(month_windows_by_segment(pages, start_year, end_year), _folder(spark, location, "feed-pages"),
                            pause=pause, recorded=pages)


def fetch_missing_pages(spark: SparkSession, pages_location: str, root: str, transport: str = "file",
                        start_year: int = 2020, end_year: int = 2025, min_magnitude: float = 2.5) -> int:
    """Restart a download: fetch only the (window, segment) pairs without an ok
    page in the pages table at `pages_location` and append their pages.

    The to-do list is recomputed from the table itself, so pages already
    loaded are never fetched or loaded again, and a run that stopped midway
    is simply run again. Returns the number of requests made.
    """
    from seismiq.sources.feed_source import read_feed

    use_utc(spark)
    pages = spark.read.parquet(pages_location)
    todo = missing_fetches(pages, start_year, end_year).select("window_start", "segment").collect()
    if not todo:
        return 0
    fetched = read_feed(spark, [(r["window_start"].isoformat(), r["segment"]) for r in todo], root,
                        transport, min_magnitude)
    fetched.select(*pages.columns).write.mode("append").parquet(pages_location)
    return len(todo)


# ---------------------------------------------------------------- CSV staging

def export_events_csv(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Write the raw events table as CSV (header, no index, target replaced)
    and return the folder read back with the 30-column schema."""
    use_utc(spark)
    target = _folder(spark, location, "events-csv")
    write_events_csv(read_raw_events(spark, data_dir), target)
    return read_events_csv(spark, target, "raw")


def load_catalog_csv(spark: SparkSession, data_dir: str, location: str | None = None,
                     quarantine_location: str | None = None,
                     table: str = "loaded_earthquake") -> DataFrame:
    """Parse staged CSV lines into typed rows; store them and the quarantined
    lines, and return the typed rows with their file name and line number."""
    use_utc(spark)
    # Parsed once into the shared checkpoint folder, then split two ways.
    accepted, rejected = split_parsed(parse_records(read_csv_lines(spark, data_dir)).checkpoint())
    replace_table(rejected, f"{table}_quarantine",
                  location=_folder(spark, quarantine_location, f"{table}-quarantine"), partition_by=None)
    return store_table(accepted, table, _folder(spark, location, table),
                       ["file_name", "line_no", *RAW_COLUMNS], partition_by=None)


# ---------------------------------------------------------------- cleaning and checks

def clean_events(spark: SparkSession, data_dir: str, location: str | None = None,
                 csv_location: str | None = None, table: str = "earthquake") -> DataFrame:
    """Clean the raw catalog, replace table `earthquake` (partitioned by year)
    and write the clean rows as CSV; return the stored table."""
    use_utc(spark)
    cleaned = _clean(read_raw_events(spark, data_dir))
    stored = store_table(cleaned, table, _folder(spark, location, table), CLEAN_COLUMNS)
    write_events_csv(stored, _folder(spark, csv_location, f"{table}-csv"))
    return stored


def validate_events(spark: SparkSession, data_dir: str, quarantine_location: str | None = None,
                    table: str = "earthquake_quarantine", valid_location: str | None = None,
                    valid_table: str = "earthquake_valid") -> DataFrame:
    """Flag every raw row. Invalid rows go to a quarantine table with their
    reason, valid ones unchanged to a table for later steps."""
    use_utc(spark)
    raw = read_raw_events(spark, data_dir)
    valid, invalid = split_valid_events(raw)
    replace_table(valid, valid_table, location=_folder(spark, valid_location, valid_table), partition_by=None)
    replace_table(invalid, table, location=_folder(spark, quarantine_location, table), partition_by=None)
    return _validate(raw)


# ---------------------------------------------------------------- revisions

#: Buckets of a new table. A merge rewrites every bucket that a delivery touches,
#: so tables that take small deliveries gain from more of them.
ID_BUCKETS = 64
#: Parts of a bucket that are merged on their own.
BUCKET_SLICES = 8
BUCKET_COLUMNS = ["id_buckets", "id_bucket"]


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Add the number of buckets, which is thus stored with the table, and the row's own."""
    return df.withColumns({
        "id_buckets": F.lit(buckets), "id_bucket": F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")})


def upsert_into(spark: SparkSession, delivery: DataFrame, location: str, buckets: int = ID_BUCKETS,
                initial: bool = False, merge: Callable[[DataFrame, list[str]], DataFrame] = latest_revision,
                gathered: bool = False) -> None:
    """Merge `delivery` into the events stored at `location`, newest revision
    of each id winning, or by another rule `merge(rows, keys)`. With `gathered`,
    that rule returns each bucket's rows in few tasks.

    The table is partitioned by a hash bucket of the id, so only buckets that
    the delivery touches are read and rewritten (dynamic partition
    overwrite). The merged buckets are stored as a table of their own first, so
    the overwrite never reads the files it replaces; a checkpoint would keep whole
    rows, at several times the size. `buckets` counts for a new table only;
    later merges keep the number that the table was stored with.
    """
    if not initial:
        table = spark.read.parquet(location)
        buckets = table.select("id_buckets").first()[0]
    delivery = _with_bucket(delivery.select(*RAW_COLUMNS), buckets)
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    # The aggregation combines copies map-side first; its one-row-per-id output
    # is then gathered by bucket, and a large bucket is dealt to several tasks.
    keys = [*BUCKET_COLUMNS, "id"]
    by_bucket = lambda rows: merge(rows, keys) if gathered else merge(rows, keys).hint("rebalance", "id_bucket")
    if initial:
        # A static overwrite: no bucket of an earlier table may stay behind.
        by_bucket(delivery).write.mode("overwrite") \
            .option("partitionOverwriteMode", "static").partitionBy(*BUCKET_COLUMNS).parquet(location)
        return
    touched = [r[0] for r in delivery.select("id_bucket").distinct().collect()]
    stored = table.where(F.col("id_bucket").isin(touched))
    both = stored.select(*RAW_COLUMNS, *BUCKET_COLUMNS).unionByName(delivery)
    merged, path = by_bucket(both), work_folder(spark, "merged-events")
    merged.write.parquet(path)
    spark.read.schema(merged.schema).parquet(path).write.mode("overwrite").options(**writer_opts).partitionBy(*BUCKET_COLUMNS).parquet(location)


def changes_of(spark: SparkSession, delivery: DataFrame, location: str) -> DataFrame:
    """What merging `delivery` into the events stored at `location` would change: each
    revision that comes in with `sign` 1, and each that it replaces with -1.

    Only the buckets that the delivery touches are read.
    """
    news = latest_revision(delivery.select(*RAW_COLUMNS))
    table = spark.read.parquet(location)
    buckets = table.select("id_buckets").first()[0]
    touched = [r[0] for r in _with_bucket(news.select("id"), buckets).select("id_bucket").distinct().collect()]
    stored = table.where(F.col("id_bucket").isin(touched)).select(*RAW_COLUMNS)
    both = news.select("id", F.struct(*RAW_COLUMNS).alias("new")).join(stored.select("id", F.struct(*RAW_COLUMNS).alias("old")), "id", "left")
    changed = both.where("old IS NULL OR new.updated > old.updated")
    signed = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row"))))
    return changed.select(signed.alias("change")).where("change.row IS NOT NULL").select("change.row.*", "change.sign")


def upsert_event_revisions(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Store the catalog keyed by id, merge the later delivery into it, and
    return the merged table. Merging the same delivery again changes nothing."""
    use_utc(spark)
    target = _folder(spark, location, "events-current")
    upsert_into(spark, read_raw_events(spark, data_dir), target, initial=True)
    upsert_into(spark, read_event_updates(spark, data_dir), target)
    return spark.read.parquet(target).select(*RAW_COLUMNS)


def _history_by_bucket(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The revision history of a bucketed table's rows, which are dealt only once:
    by slices of a bucket, which hold all revisions of their ids."""
    sliced = rows.withColumn("slice", F.pmod(F.hash("id"), F.lit(BUCKET_SLICES)))
    return revision_history(sliced.repartition("id_bucket", "slice"), [*keys, "slice"]).drop("slice")


def event_revision_history(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Store every revision of the catalog with the period in which it was
    current, merge a later delivery into that table, and return it.

    `revisions.catalog_as_of` reads the catalog of any past moment from it.
    """
    use_utc(spark)
    target = _folder(spark, location, "events-history")
    upsert_into(spark, read_raw_events(spark, data_dir), target, initial=True, merge=_history_by_bucket, gathered=True)
    upsert_into(spark, read_event_updates(spark, data_dir), target, merge=_history_by_bucket, gathered=True)
    return spark.read.parquet(target).select(*RAW_COLUMNS, "revision", "valid_to")


# ---------------------------------------------------------------- one catalog from all sources

def consolidate_catalog(spark: SparkSession, data_dir: str, location: str | None = None,
                        rejects_location: str | None = None, table: str = "earthquake") -> DataFrame:
    """Build the clean, current catalog from everything delivered: stored events,
    later revisions, feed pages and CSV exports; `source` tells a row's origin.

    The newest revision of an id wins. Of equally new ones, tables win over feed
    pages, these over CSV lines, and what came last within each. Features and
    lines that are no valid records go to a table of their own with a reason.
    """
    use_utc(spark)
    features = page_features(read_feed_pages(spark, data_dir)).checkpoint()
    records = parse_records(read_csv_lines(spark, data_dir)).checkpoint()
    rejects = features.where("reason IS NOT NULL").select(
        F.lit("feed").alias("source"), F.col("page_id").cast("string").alias("origin"),
        F.col("position").cast("long").alias("position"), F.col("element").alias("content"), "reason",
    ).unionByName(records.where("reason IS NOT NULL").select(
        F.lit("csv").alias("source"), F.col("file_name").alias("origin"),
        F.col("line_no").alias("position"), F.col("line").alias("content"), "reason"))
    replace_table(rejects, f"{table}_rejects", partition_by=None,
                  location=_folder(spark, rejects_location, f"{table}-rejects"))

    def ranked(rows: DataFrame, source: str, precedence: int, *order: str) -> DataFrame:
        places = [F.col(c).cast("long") for c in order] + [F.lit(0).cast("long")] * (2 - len(order))
        return rows.select(*RAW_COLUMNS, F.lit(source).alias("source"), F.struct(
            F.col("updated").alias("updated"), F.lit(precedence).alias("precedence"),
            places[0].alias("major"), places[1].alias("minor")).alias("rank"))

    lines = records.where("reason IS NULL").select("line_id", "row.*")
    candidates = (
        ranked(read_raw_events(spark, data_dir), "stored", 4)
        .unionByName(ranked(read_event_updates(spark, data_dir), "stored", 3))
        .unionByName(ranked(raw_rows(features), "feed", 2, "page_id", "position"))
        .unionByName(ranked(lines, "csv", 1, "line_id"))
    )
    # Stored before cleaning, whose median takes several passes over the rows.
    current = latest_revision(candidates.where("id IS NOT NULL"), order="rank").drop("rank").checkpoint()
    return store_table(_clean(current, keep=["source"]), table, _folder(spark, location, table),
                       [*CLEAN_COLUMNS, "source"])


def publish_catalog_versions(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Publish the catalog as first stored, after a delivery, and from all sources, each
    replacing the one before for its readers, and report on every version from storage."""
    use_utc(spark)
    target = _folder(spark, location, "earthquake-versions")
    raw = read_raw_events(spark, data_dir)
    publish(_clean(raw), target)
    # Stored before cleaning, whose median takes several passes over the rows.
    publish(_clean(merge_revisions(raw, read_event_updates(spark, data_dir)).checkpoint()), target)
    publish(consolidate_catalog(spark, data_dir).drop("source"), target)
    rows = reduce(DataFrame.unionByName, [
        read_version(spark, target, n).select(F.lit(n).alias("version"), "id", "updated") for n in versions(target)])
    return rows.groupBy("version").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("events"), F.max("updated").alias("newest_update"),
    ).withColumn("is_current", F.col("version") == max(versions(target)))


def location_quality_quantiles(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Quantiles of each network's location errors over the stored events and a later
    delivery. Only sketches are kept, so a delivery is read alone."""
    use_utc(spark)
    target = _folder(spark, location, "quality-sketches")
    if not versions(target):
        publish(quality_sketches(read_raw_events(spark, data_dir)), target)
    publish(quality_sketches(read_event_updates(spark, data_dir)), target)
    return quality_quantiles(reduce(DataFrame.unionByName, [read_version(spark, target, n) for n in versions(target)]))
