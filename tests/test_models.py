"""Models are scored on held-out events: ranking quality and output shape."""

import pytest
from pyspark.sql import functions as F

from seismiq.operators import models as M
from seismiq.plans import catalog
from seismiq.schema import BLAST_TYPES


@pytest.fixture(scope="module")
def events(spark, medium_dir):
    return catalog.latest_events(spark, medium_dir).cache()


def _labels(events, expr):
    return events.where(M.is_held_out()).select("id", expr.cast("double").alias("y"))


def test_tsunami_classifier_ranks_held_out_events(events):
    scored = M.tsunami_flag_classifier(events)
    held = events.where(M.is_held_out() & F.col("tsunami").isNotNull()).count()
    assert scored.count() == held
    assert scored.where(~F.col("tsunami_probability").between(0.0, 1.0)).count() == 0
    labels = _labels(events.where(F.col("tsunami").isNotNull()), F.col("tsunami") == 1)
    assert M.roc_auc(scored.join(labels, "id"), "tsunami_probability", "y") >= 0.85


def test_blast_classifier_ranks_held_out_events(events):
    scored = M.event_type_classifier(events)
    labelled = events.where(F.col("type").isNotNull())
    assert scored.count() == labelled.where(M.is_held_out()).count()
    labels = _labels(labelled, F.col("type").isin(list(BLAST_TYPES)))
    assert M.roc_auc(scored.join(labels, "id"), "blast_probability", "y") >= 0.85


def test_kmeans_assigns_every_located_event_to_its_nearest_zone(events):
    zones = M.epicenter_kmeans_zones(events, k=6)
    located = events.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).count()
    assert zones.count() == located
    assert zones.select("zone").distinct().count() == 6
    # Brute force: events lie nearest (on the sphere) to their own zone centre.
    centres = zones.select("zone", "zone_latitude", "zone_longitude").distinct().collect()
    import math

    def unit(lat, lon):
        a, b = math.radians(lat), math.radians(lon)
        return (math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a))

    cvec = {r["zone"]: unit(r["zone_latitude"], r["zone_longitude"]) for r in centres}
    rows = zones.limit(1000).collect()
    agree = 0
    for r in rows:
        p = unit(r["latitude"], r["longitude"])
        dots = {z: sum(x * y for x, y in zip(p, c)) for z, c in cvec.items()}
        agree += dots[r["zone"]] >= max(dots.values()) - 1e-9
    # k-means measures chords to centres inside the sphere, so a few border
    # events may sit marginally nearer another centre's direction.
    assert agree >= 0.95 * len(rows)
