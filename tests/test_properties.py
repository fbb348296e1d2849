"""Property tests on generated text: the region name and the CSV field
splitter agree with plain Python versions on arbitrary inputs."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seismiq.functions.expressions import country_of
from seismiq.sources.csv_lines import _covers_line, _split_fields, _unescape
from test_sources import split_csv_record

# Characters that exercise the rules: commas, quotes, ASCII and Unicode
# blanks, letters with accents. Control separators, where Python's and Java's
# notions of white space differ, are left out.
ALPHABET = st.sampled_from(list("ab ,\"\t  xé,  Ö") + ["　"])
TEXT = st.text(ALPHABET, max_size=12)


def python_country(place):
    if place is None:
        return "Unknown"
    m = re.search(r",\s*([^,]+)$", place)
    return m.group(1) if m else place


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), TEXT), min_size=200, max_size=200))
def test_country_matches_python_regex(spark, places):
    df = spark.createDataFrame([(p,) for p in places], "place string")
    got = [r[0] for r in df.select(country_of("place")).collect()]
    assert got == [python_country(p) for p in places]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=300, max_size=300))
def test_csv_split_matches_character_scanner(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    out = df.select(
        "line",
        _covers_line(F.col("line")).alias("ok"),
        _unescape(_split_fields(F.col("line"))).alias("fields"),
    ).collect()
    for r in out:
        expected = split_csv_record(r["line"])
        if expected is None:
            assert not r["ok"], r["line"]
        else:
            assert r["ok"], r["line"]
            assert r["fields"] == [f if f != "" else None for f in expected], r["line"]
