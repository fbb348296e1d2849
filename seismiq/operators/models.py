"""Learned models over the catalog, trained and scored with Spark MLlib.

Held-out events are those whose id ends in a digit; models train on the
others only. Features are built with Spark expressions; missing values get a
sentinel far outside each feature's range, which tree ensembles separate
cleanly. Training and scoring are distributed MLlib jobs.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.schema import BLAST_TYPES

MISSING = -9999.0
#: What the classifiers read of an event, besides its id and label.
MODEL_COLUMNS = ["time", "latitude", "longitude", "depth_km", "mag", "magType", "sig", "nst", "gap", "rms", "dmin", "net"]


def is_held_out(id_col: str = "id"):
    """Events whose id ends in a digit are kept out of training."""
    return F.col(id_col).rlike("[0-9]$")


def _num(c: str):
    return F.coalesce(F.col(c).cast("double"), F.lit(MISSING))


def event_features(events: DataFrame) -> DataFrame:
    """Numeric features of an event: location, depth, size, timing, quality."""
    t = F.col("time")
    utc_hour = F.hour(t) + F.minute(t) / 60.0
    solar_hour = F.pmod(utc_hour + F.coalesce(F.col("longitude"), F.lit(0.0)) / 15.0, F.lit(24.0))
    return events.select(
        "*",
        _num("mag").alias("f_mag"),
        _num("depth_km").alias("f_depth"),
        _num("latitude").alias("f_lat"),
        _num("longitude").alias("f_lon"),
        _num("sig").alias("f_sig"),
        _num("nst").alias("f_nst"),
        _num("gap").alias("f_gap"),
        _num("rms").alias("f_rms"),
        _num("dmin").alias("f_dmin"),
        F.coalesce(utc_hour, F.lit(MISSING)).alias("f_utc_hour"),
        F.coalesce(solar_hour, F.lit(MISSING)).alias("f_solar_hour"),
        F.coalesce(F.dayofweek(t).cast("double"), F.lit(MISSING)).alias("f_weekday"),
        F.coalesce(F.col("net"), F.lit("")).alias("s_net"),
        F.coalesce(F.lower(F.col("magType")), F.lit("")).alias("s_magtype"),
    )


NUMERIC_FEATURES = [
    "f_mag", "f_depth", "f_lat", "f_lon", "f_sig", "f_nst", "f_gap", "f_rms", "f_dmin",
    "f_utc_hour", "f_solar_hour", "f_weekday",
]


def _classifier(label: str, extra: list[str], seed: int, bins: int = 64) -> Pipeline:
    net = StringIndexer(inputCol="s_net", outputCol="i_net", handleInvalid="keep")
    magtype = StringIndexer(inputCol="s_magtype", outputCol="i_magtype", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + extra, outputCol="features")
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=20, maxDepth=5,
                        maxBins=bins, seed=seed)
    return Pipeline(stages=[net, magtype, assembler, gbt])


def _fit_and_score(events: DataFrame, label_expr, label: str, prob_name: str, extra: list[str],
                   seed: int = 7) -> DataFrame:
    # The features are read by the two indexers, the trees and the scoring;
    # a checkpoint in the shared folder computes them once.
    data = event_features(events).select(
        "id", label_expr.cast("double").alias(label), *NUMERIC_FEATURES, "s_net", "s_magtype").checkpoint()
    train = data.where(~is_held_out())
    test = data.where(is_held_out())
    # The trees need a bin for every network, and one for those yet unseen.
    networks = train.select(F.countDistinct("s_net")).first()[0]
    model = _classifier(label, extra, seed, bins=max(64, networks + 1)).fit(train)
    scored = model.transform(test)
    return scored.select("id", vector_to_array("probability")[1].alias(prob_name))


def tsunami_flag_classifier(events: DataFrame) -> DataFrame:
    """Probability that each held-out event carries the tsunami flag.

    Input: one row per event (latest revision); rows without a flag are
    left out.
    """
    labelled = events.where(F.col("tsunami").isNotNull())
    return _fit_and_score(labelled, F.col("tsunami") == 1, "label", "tsunami_probability",
                          ["i_net", "i_magtype"])


def event_type_classifier(events: DataFrame) -> DataFrame:
    """Probability that each held-out event is a man-made blast rather than a
    natural earthquake; trained without the `type` column."""
    labelled = events.where(F.col("type").isNotNull())
    return _fit_and_score(labelled, F.col("type").isin(list(BLAST_TYPES)), "label", "blast_probability",
                          ["i_net", "i_magtype"])


def roc_auc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve of `score` against a 0/1 `label`."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col(score).cast("double"), F.col(label).cast("double")))


def epicenter_kmeans_zones(events: DataFrame, k: int = 12, seed: int = 11) -> DataFrame:
    """Assign every located event to one of `k` seismic zones by k-means.

    Epicentres are clustered as points on the unit sphere, so zones do not
    break at the date line and distances do not stretch towards the poles.
    Output: id, zone, and the zone centre's latitude and longitude.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    located = events.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id", "latitude", "longitude",
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
    )
    assembled = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(located)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="zone", maxIter=30).fit(assembled)
    centres = [
        (i, math.degrees(math.atan2(float(c[2]), math.hypot(float(c[0]), float(c[1])))),
         math.degrees(math.atan2(float(c[1]), float(c[0]))))
        for i, c in enumerate(model.clusterCenters())
    ]
    spark = events.sparkSession
    centre_df = spark.createDataFrame(centres, "zone int, zone_latitude double, zone_longitude double")
    return (
        model.transform(assembled)
        .select("id", "latitude", "longitude", F.col("zone").cast("int").alias("zone"))
        .join(F.broadcast(centre_df), "zone")
        .select("id", "zone", "latitude", "longitude", "zone_latitude", "zone_longitude")
    )
