"""Feed pages, CSV staging and storage against brute-force Python versions.

The brute-force versions read the same Parquet tables with pyarrow and use
the standard json module and a character-level CSV splitter, so they share
no code with the Spark jobs.
"""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, duckdb_rows
from seismiq.plans import jobs, registry
from seismiq.schema import PROPERTY_FIELDS, RAW_COLUMNS, RAW_SCHEMA
from seismiq.sources.tables import read_raw_events


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _page_features(page):
    if page["status_code"] != 200 or page["body"] is None:
        return "failed" if page["status_code"] != 200 else "malformed", None
    try:
        doc = json.loads(page["body"])
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    feats = doc.get("features")
    return "ok", feats if isinstance(feats, list) else []


def _rejected(f):
    return not isinstance(f, dict) or f.get("id") is None or (f.get("properties") or {}).get("time") is None


def _utc(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def brute_force_flatten(pages):
    out = []
    for page in pages:
        outcome, feats = _page_features(page)
        if outcome != "ok":
            continue
        for f in feats:
            if _rejected(f):
                continue
            p = f.get("properties") or {}
            coords = ((f.get("geometry") or {}).get("coordinates")) or []
            t = _utc(p["time"])
            row = {n: p.get(n) for n, _ in PROPERTY_FIELDS}
            row.update(
                id=f["id"], time=t, updated=_utc(p["updated"]) if p.get("updated") is not None else None,
                year=t.year, month=t.month, day=t.day, day_of_week=t.strftime("%A"),
                longitude=coords[0] if len(coords) > 0 else None,
                latitude=coords[1] if len(coords) > 1 else None,
                depth_km=coords[2] if len(coords) > 2 else None,
            )
            for k in ("mag", "magError", "dmin", "rms", "gap", "depthError", "longitude", "latitude", "depth_km"):
                if row[k] is not None:
                    row[k] = float(row[k])
            out.append(tuple(row[c] for c in RAW_COLUMNS))
    return out


def test_ingest_feed_pages_matches_brute_force(spark, medium_dir):
    actual = jobs.ingest_feed_pages(spark, medium_dir).collect()
    expected = brute_force_flatten(_table(medium_dir, "feed_pages"))
    assert_same_rows(actual, expected, "ingest_feed_pages")


def test_feed_ingest_report_matches_brute_force(spark, medium_dir):
    actual = jobs.feed_ingest_report(spark, medium_dir).collect()
    expected = []
    for page in _table(medium_dir, "feed_pages"):
        outcome, feats = _page_features(page)
        n = len(feats) if outcome == "ok" else None
        bad = sum(_rejected(f) for f in feats) if outcome == "ok" else None
        expected.append((page["page_id"], page["window_start"], page["segment"], page["status_code"],
                         outcome, n, bad))
    assert_same_rows(actual, expected, "feed_ingest_report")


def test_resume_feed_fetch_matches_brute_force(spark, medium_dir):
    actual = jobs.resume_feed_fetch(spark, medium_dir).collect()
    pages = _table(medium_dir, "feed_pages")
    segments = {p["segment"] for p in pages}
    expected = []
    for y in range(2020, 2026):
        for m in range(1, 13):
            start = dt.date(y, m, 1)
            end = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1))
            for s in segments:
                mine = [p for p in pages if p["window_start"] == start and p["segment"] == s]
                if any(_page_features(p)[0] == "ok" for p in mine):
                    continue
                expected.append((start, end, s, len(mine)))
    assert_same_rows(actual, expected, "resume_feed_fetch")


def split_csv_record(line):
    """Fields of one CSV line, or None when its quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = line.find(",", i)
            field = line[i:] if j < 0 else line[i:j]
            if '"' in field:
                return None
            fields.append(field)
            if j < 0:
                return fields
            i = j + 1


def _parse_value(text, kind):
    import re

    if text == "":
        return True, None
    if kind == "string":
        return True, text
    if kind == "int":
        if not re.fullmatch(r"[+-]?[0-9]+(\.0)?", text):
            return False, None
        return True, int(text.split(".")[0])
    if kind == "double":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            return False, None
        return True, float(text)
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z?)", text)
    if not m or (("T" in text) != (m.group(4) == "Z")):
        return False, None
    frac = (m.group(3) or ".0")[1:7].ljust(6, "0")
    return True, dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}.{frac}")


def brute_force_csv(lines):
    kinds = {f.name: {"StringType()": "string", "IntegerType()": "int", "DoubleType()": "double",
                      "TimestampType()": "time"}[repr(f.dataType)] for f in RAW_SCHEMA.fields}
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append(r)
    out = []
    for name, rows in by_file.items():
        rows.sort(key=lambda r: r["line_no"])
        header = rows[0]["line"].lstrip("﻿")
        names = header.split(",")
        for r in rows[1:]:
            line = r["line"]
            if line.strip() == "" or line.lstrip("﻿") == header:
                continue
            fields = split_csv_record(line)
            if fields is None or len(fields) != 30:
                continue
            rec, good = {}, True
            for col, text in zip(names, fields):
                ok, value = _parse_value(text, kinds[col])
                good = good and ok
                rec[col] = value
            if good:
                out.append((name, r["line_no"], *[rec[c] for c in RAW_COLUMNS]))
    return out


def test_load_catalog_csv_matches_brute_force(spark, medium_dir):
    actual = jobs.load_catalog_csv(spark, medium_dir).collect()
    expected = brute_force_csv(_table(medium_dir, "csv_lines"))
    assert_same_rows(actual, expected, "load_catalog_csv")


def test_load_catalog_csv_quarantines_the_rest(spark, medium_dir):
    accepted = jobs.load_catalog_csv(spark, medium_dir, table="csv_check").count()
    rejected = spark.table("csv_check_quarantine").count()
    lines = _table(medium_dir, "csv_lines")
    headers = {r["file_name"]: r["line"].lstrip("﻿") for r in lines if r["line_no"] == 1}
    records = [r for r in lines if r["line_no"] > 1 and r["line"].strip() != ""
               and r["line"].lstrip("﻿") != headers[r["file_name"]]]
    assert accepted + rejected == len(records)
    assert rejected > 0


def test_export_events_csv_round_trips_exactly(spark, medium_dir):
    actual = jobs.export_events_csv(spark, medium_dir).collect()
    expected = duckdb_rows(medium_dir, "SELECT * FROM quake_events")
    assert_same_rows(actual, expected, "export_events_csv")


def test_export_round_trips_awkward_text(spark, tmp_path):
    from seismiq.sources.storage import read_events_csv, write_events_csv

    # Made-up rows for the test: text that CSV writers commonly damage.
    texts = ["a, b", 'say "hi"', "two\nlines", "  padded  ", "", None, "Île Marcène", '"', ",", "x\r\ny"]
    rows = []
    for i, t in enumerate(texts):
        values = [None] * 30
        values[0] = f"id{i}"
        values[3] = dt.datetime(2020, 1, 1, 0, 0, 0, 123456)
        values[12] = t
        values[14] = 0.1 + i / 3
        rows.append(tuple(values))
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    target = str(tmp_path / "awkward")
    write_events_csv(df, target)
    back = read_events_csv(spark, target).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_upsert_twice_changes_nothing(spark, medium_dir, tmp_path):
    from seismiq.sources.tables import read_event_updates

    target = str(tmp_path / "current")
    first = sorted(map(tuple, jobs.upsert_event_revisions(spark, medium_dir, location=target).collect()), key=str)
    jobs.upsert_into(spark, read_event_updates(spark, medium_dir), target)
    again = sorted(map(tuple, spark.read.parquet(target).select(*RAW_COLUMNS).collect()), key=str)
    assert first == again


@pytest.mark.parametrize("name", ["upsert_event_revisions"])
def test_upsert_matches_reference_sql(spark, medium_dir, name):
    from seismiq.operators.trends_sql import UPSERT_EVENT_REVISIONS_SQL

    actual = jobs.upsert_event_revisions(spark, medium_dir).collect()
    assert_same_rows(actual, duckdb_rows(medium_dir, UPSERT_EVENT_REVISIONS_SQL), name)


def test_fetch_only_missing_pages(spark, medium_dir, tmp_path):
    from seismiq.sources.feed import missing_fetches

    pages_dir = str(tmp_path / "pages")
    spark.read.parquet(os.path.join(medium_dir, "feed_pages.parquet")).write.parquet(pages_dir)
    todo = missing_fetches(spark.read.parquet(pages_dir)).collect()
    assert todo
    # Made-up response bodies for the test, one per missing request.
    transport = tmp_path / "responses"
    transport.mkdir()
    for r in todo:
        body = {"type": "FeatureCollection", "features": [{
            "type": "Feature", "id": f"zz{r['window_start']:%Y%m}{r['segment']}",
            "properties": {"time": 1600000000000, "updated": 1600000000000, "mag": 3.0},
            "geometry": {"type": "Point", "coordinates": [1.0, 2.0, 3.0]}}]}
        (transport / f"{r['window_start'].isoformat()}_{r['segment']}.json").write_text(json.dumps(body))
    before = spark.read.parquet(pages_dir).count()
    assert jobs.fetch_missing_pages(spark, pages_dir, str(transport)) == len(todo)
    after = spark.read.parquet(pages_dir)
    assert after.count() == before + len(todo)
    assert missing_fetches(after).count() == 0
    assert jobs.fetch_missing_pages(spark, pages_dir, str(transport)) == 0
    assert spark.read.parquet(pages_dir).count() == before + len(todo)


def test_epoch_calendar_and_coordinates(spark):
    from seismiq.sources.feed import add_calendar_parts, parse_epoch_times, split_coordinates

    df = spark.createDataFrame(
        [(1704067199999, [1.0, 2.5, 10.0]), (0, None), (0, []), (0, [1.0, 2.0])],
        "time long, coordinates array<double>")
    out = split_coordinates(add_calendar_parts(parse_epoch_times(df, ("time",)))).collect()
    first = out[0]
    assert first["time"] == dt.datetime(2023, 12, 31, 23, 59, 59, 999000)
    assert (first["year"], first["month"], first["day"], first["day_of_week"]) == (2023, 12, 31, "Sunday")
    assert (first["longitude"], first["latitude"], first["depth_km"]) == (1.0, 2.5, 10.0)
    assert [(r["longitude"], r["latitude"], r["depth_km"]) for r in out[1:]] == [
        (None, None, None), (None, None, None), (1.0, 2.0, None)]


def test_read_event_feed_one_request_per_month(spark, tmp_path):
    from seismiq.sources.feed import flatten_features, read_event_feed

    # Made-up responses for the test: one good month, one truncated body.
    (tmp_path / "2020-01-01_0.json").write_text(json.dumps({"features": [{
        "id": "ev1", "properties": {"time": 1578000000000, "updated": 1578000001000, "mag": 4.0},
        "geometry": {"coordinates": [10.0, 20.0, 5.0]}}]}))
    (tmp_path / "2020-02-01_0.json").write_text('{"features": [{"id": "ev2", "prop')
    pages = read_event_feed(spark, 2020, 2020, str(tmp_path))
    rows = pages.collect()
    assert len(rows) == 12
    assert sorted(r["status_code"] for r in rows).count(200) == 2
    assert sorted(r["window_end"] for r in rows)[1] == dt.date(2020, 2, 29)
    events = flatten_features(pages).collect()
    assert [e["id"] for e in events] == ["ev1"]


def test_clean_job_stores_table_and_csv(spark, small_dir, tmp_path):
    from seismiq.plans import catalog
    from seismiq.sources.storage import read_events_csv

    table_dir, csv_dir = str(tmp_path / "table"), str(tmp_path / "csv")
    stored = jobs.clean_events(spark, small_dir, location=table_dir, csv_location=csv_dir)
    expected = catalog.cleaned_events(spark, small_dir).collect()
    assert_same_rows(stored.collect(), expected, "stored table")
    from seismiq.schema import CLEAN_COLUMNS

    # The year partition column comes last in the stored table's own layout.
    # (A temporary view named earthquake, as the SQL entry point registers,
    # would shadow the table, so the catalog is asked for the table itself.)
    spark.catalog.dropTempView("earthquake")
    assert spark.table("earthquake").columns[-1] == "year"
    assert_same_rows(spark.table("earthquake").select(*CLEAN_COLUMNS).collect(), expected, "catalog table")
    assert_same_rows(read_events_csv(spark, csv_dir, "clean").collect(), expected, "csv")
    assert any(name.startswith("year=") for name in os.listdir(table_dir))
    # Running it again replaces the table instead of adding to it.
    again = jobs.clean_events(spark, small_dir, location=str(tmp_path / "table2"),
                              csv_location=str(tmp_path / "csv2"))
    assert again.count() == len(expected)
    assert spark.table("earthquake").count() == len(expected)


def test_validate_job_quarantines_invalid_rows(spark, medium_dir, tmp_path):
    flags = jobs.validate_events(
        spark, medium_dir, quarantine_location=str(tmp_path / "q"), valid_location=str(tmp_path / "v"))
    invalid = flags.where("NOT valid").count()
    quarantined = spark.table("earthquake_quarantine")
    assert quarantined.count() == invalid > 0
    assert quarantined.columns == [*RAW_COLUMNS, "reason"]
    valid = spark.table("earthquake_valid")
    assert valid.columns == RAW_COLUMNS
    assert valid.exceptAll(read_raw_events(spark, medium_dir).select(*RAW_COLUMNS)).isEmpty()
    assert valid.count() == flags.where("valid").count()


def test_merges_keep_the_bucket_count_of_the_table(spark, medium_dir, tmp_path):
    target = str(tmp_path / "table")
    raw = read_raw_events(spark, medium_dir)
    jobs.upsert_into(spark, raw, target, buckets=5, initial=True)
    jobs.upsert_into(spark, raw.limit(300), target, buckets=9)
    stored = spark.read.parquet(target)
    assert stored.count() == raw.select("id").distinct().count()
    assert [r[0] for r in stored.select("id_buckets").distinct().collect()] == [5]


def test_analyses_read_the_stored_table(spark, medium_dir, tmp_path):
    target = str(tmp_path / "clean")
    jobs.clean_events(spark, medium_dir, location=target)
    stored = registry.run_analysis_by_name(spark, "no such folder", stored=target)
    assert stored.collect() == registry.run_analysis_by_name(spark, medium_dir).collect()


def test_csv_reader_accepts_counts_written_as_decimals(spark, tmp_path):
    from seismiq.sources.storage import read_events_csv

    header = "id,ids,sources,time,updated,year,month,day,day_of_week,latitude,longitude,depth_km,place," \
             "locationSource,mag,magType,magError,magNst,magSource,nst,dmin,rms,gap,depthError,sig,status," \
             "net,type,types,tsunami"
    # A made-up export line for the test, with counts written as 12.0.
    line = 'e1,,,2020-01-01T00:00:00.000000Z,,2020.0,1.0,1.0,Wednesday,1.5,2.5,10.0,"a, B",,4.5,ml,,7.0,,12.0,' \
           ',,,,100.0,reviewed,us,earthquake,",origin,",0.0'
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "part-0.csv").write_text(header + "\n" + line + "\n")
    row = read_events_csv(spark, str(folder)).first()
    assert (row["year"], row["nst"], row["magNst"], row["sig"], row["tsunami"]) == (2020, 12, 7, 100, 0)
    assert row["place"] == "a, B" and row["ids"] is None
