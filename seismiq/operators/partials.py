"""Partial results of the dashboard's analyses, kept up to date by changes alone.

A change is a clean row with a `sign`: 1 for a revision that came into the catalog, -1
for one that it replaced. Three kinds of partial results answer all analyses:

* totals: counts and sums for each value that an analysis groups by. Those of several
  deliveries add up, and a group that nothing is left of comes to zero;
* leaders: the first rows of each ranking, more of them than any analysis shows, so that
  replaced ones leave others to move up;
* listed rows: those that an analysis lists by a condition, however many there are.

The fit residual stays as delivered in `delivered_rms`, since the median that fills it
moves with every delivery. Its values are counted among the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismiq.functions.expressions import alert_level, billionths, growth_percent, ratio_rounded_even, weekday_name
from seismiq.operators import analyses as A
from seismiq.operators.cleaning import clean_events
from seismiq.operators.stats import median_by_group

#: Rows kept for each ranking, and the most that an analysis shows.
LEADERS, SHOWN = 1000, 20
LEADER_COLUMNS = ["id", "updated", "time", "place", "country", "mag", "depth_km", "sig", "gap", "delivered_rms"]
LISTED_COLUMNS = ["id", "updated", "time", "place", "mag", "depth_km", "nst"]
MEASURES = ["n", "mag_sum", "mag_n", "depth_sum", "depth_n", "shallow", "deep", "tsunamis"]
SHALLOW_KM, DEEP_KM, EQUATOR_BAND, MIN_STATIONS = 70.0, 300.0, 5.0, 50


def clean_changes(changes: DataFrame) -> DataFrame:
    """Raw rows with a `sign` in the clean layout, their residual as `delivered_rms`."""
    return clean_events(changes.withColumnRenamed("rms", "delivered_rms"), keep=["delivered_rms", "sign"])


def _groups() -> dict[str, tuple[Column, Column | None]]:
    """What the totals group by: a text or number, and a second one where needed."""
    near_equator = F.col("latitude").between(-EQUATOR_BAND, EQUATOR_BAND)
    return {
        "magType": (F.col("magType"), None), "year": (F.year("time"), None), "month": (F.col("month"), None),
        "weekday": (weekday_name("time"), None), "hour": (F.hour("time"), None), "net": (F.col("net"), None),
        "status": (F.col("status"), None), "type": (F.col("type"), None), "types": (F.col("types"), None),
        "alert": (alert_level("mag", "lower"), None), "alert_titled": (alert_level("mag", "title"), None),
        "tsunami": (F.col("tsunami"), None), "country": (F.col("country"), F.to_date("time")),
        "equator": (F.when(near_equator, F.col("country")), None), "rms": (F.col("delivered_rms"), None),
    }


def totals(changes: DataFrame) -> DataFrame:
    """Signed counts and sums of the changes: (grouping, key, second, *MEASURES)."""
    sign = F.col("sign")
    groups = F.explode(F.array(*[
        F.struct(F.lit(name).alias("grouping"), key.cast("string").alias("key"),
                 (F.lit(None) if second is None else second).cast("string").alias("second"))
        for name, (key, second) in _groups().items()])).alias("group")
    measured = changes.select(
        groups, sign.alias("n"), (sign * billionths("mag")).alias("mag_sum"), F.when(F.col("mag").isNotNull(), sign).alias("mag_n"),
        (sign * billionths("depth_km")).alias("depth_sum"), F.when(F.col("depth_km").isNotNull(), sign).alias("depth_n"),
        F.when(F.col("depth_km") < SHALLOW_KM, sign).alias("shallow"), F.when(F.col("depth_km") > DEEP_KM, sign).alias("deep"),
        F.when(F.col("tsunami") == 1, sign).alias("tsunamis"))
    return add_totals(measured.select("group.*", *MEASURES))


def add_totals(parts: DataFrame) -> DataFrame:
    """The totals of several deliveries together; groups that hold nothing are gone."""
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast("decimal(38,0)" if m.endswith("_sum") else "long").alias(m) for m in MEASURES]
    return parts.groupBy("grouping", "key", "second").agg(*sums).where(" or ".join(f"{m} <> 0" for m in MEASURES))


def listed_rows(changes: DataFrame) -> DataFrame:
    """The changes to the rows that an analysis lists by a condition."""
    return changes.where((F.col("nst") > MIN_STATIONS) | ((F.col("depth_km") < 50.0) & (F.col("mag") > 7.5))).select(*LISTED_COLUMNS, "sign")


def _rankings() -> dict[str, tuple[Column, Column, Column]]:
    """Which rows a ranking takes, and the numbers by whose fall it orders them."""
    always, none, rms = F.lit(True), F.lit(0.0), F.col("delivered_rms")
    return {
        "mag": (always, F.col("mag"), none), "depth": (always, F.col("depth_km"), none), "sig": (always, F.col("sig"), none),
        "gap": (F.col("gap").isNotNull() & rms.isNotNull(), F.col("gap"), rms), "gap_filled": (F.col("gap").isNotNull() & rms.isNull(), F.col("gap"), none),
    }


def leaders(added: DataFrame, before: DataFrame | None = None, replaced: DataFrame | None = None) -> DataFrame:
    """The first `LEADERS` rows of each ranking: (ranking, place_in, row).

    `before` are the leaders up to now, `replaced` the ids whose revisions they lose.
    Where a ranking was cut off, a row without `row` keeps the place of the cut: rows
    beyond it are unknown, so none is taken from there.
    """
    first = lambda value: F.coalesce(-value.cast("double"), F.lit(float("inf")))
    entries = F.filter(F.array(*[
        F.when(taken, F.struct(F.lit(name).alias("ranking"), F.struct(
            first(a).alias("first"), first(b).alias("next"), F.col("id").alias("id"), F.col("updated").alias("updated")).alias("place_in")))
        for name, (taken, a, b) in _rankings().items()]), lambda e: e.isNotNull())
    rows = added.select(F.explode(entries).alias("entry"), F.struct(*LEADER_COLUMNS).alias("row")).select("entry.*", "row")
    if before is not None:
        # One cut for each ranking.
        cuts = F.broadcast(before.where("row IS NULL").select("ranking", F.col("place_in").alias("cut")))
        rows = rows.join(cuts, "ranking", "left").where("cut IS NULL OR place_in <= cut").drop("cut")
        kept = before.where("row IS NOT NULL").join(replaced.select(F.col("id").alias("gone")), F.col("row.id") == F.col("gone"), "left_anti")
        rows = rows.unionByName(kept)
    order = Window.partitionBy("ranking").orderBy("place_in")
    ranked = rows.withColumn("number", F.row_number().over(order)).where(F.col("number") <= LEADERS)
    cut = ranked.where(F.col("number") == LEADERS).select("ranking", "place_in")
    if before is not None:
        cut = cut.unionByName(before.where("row IS NULL").select("ranking", "place_in"))
    cut = cut.groupBy("ranking").agg(F.min("place_in").alias("place_in"))
    return ranked.drop("number").unionByName(cut, allowMissingColumns=True)


def run_short(found: DataFrame) -> bool:
    """Whether a ranking that was cut off has fewer rows left than an analysis may show."""
    left = found.groupBy("ranking").agg(F.count("row").alias("rows"), F.count_if(F.col("row").isNull()).alias("cuts"))
    return not left.where((F.col("cuts") > 0) & (F.col("rows") < SHOWN)).isEmpty()


def answers(parts: DataFrame, listed: DataFrame, first: DataFrame, as_of: str) -> dict[str, DataFrame]:
    """Every dashboard analysis, with the columns that it has over the clean catalog."""
    all_totals = add_totals(parts)

    def by(grouping: str, name: str, kind: str = "string") -> DataFrame:
        return all_totals.where(F.col("grouping") == grouping).select("*", F.col("key").cast(kind).alias(name)).where("n > 0")

    def counts(grouping: str, name: str, count: str, kind: str = "string") -> DataFrame:
        return by(grouping, name, kind).select(name, F.col("n").alias(count))

    def busiest(grouping: str, name: str, count: str, kind: str = "string") -> DataFrame:
        return counts(grouping, name, count, kind).orderBy(F.desc(count), F.asc_nulls_last(name)).limit(1)

    mean = lambda what: F.col(f"{what}_sum").cast("double") / 1e9 / F.when(F.col(f"{what}_n") > 0, F.col(f"{what}_n"))
    days = by("country", "country").withColumn("day", F.col("second").cast("date"))
    add = lambda rows, *keys: rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURES])
    countries = add(days, "country")
    months = add(days, "country", F.year("day").alias("year"), F.month("day").alias("month"))
    years = counts("year", "year", "total_quakes", "int")
    before = years.select((F.col("year") + 1).alias("year"), F.col("total_quakes").alias("previous_year_quakes"))
    recent = add(days.where(F.col("day") >= F.add_months(F.lit(as_of).cast("date"), -60)), "country").where("n > 5")
    flagged = by("tsunami", "tsunami", "int").agg(*[F.max(F.when(F.col("tsunami") == flag, mean("mag"))).alias(name)
                                                    for flag, name in ((1, "avg_mag_tsunami"), (0, "avg_mag_no_tsunami"))])

    present = listed.groupBy(*LISTED_COLUMNS).agg(F.sum("sign").alias("sign")).where("sign > 0")
    top = lambda *rankings: first.where(F.col("ranking").isin(*rankings) & F.col("row").isNotNull()).select("row.*")
    residuals = by("rms", "rms", "double").where("rms IS NOT NULL").withColumn("all", F.lit(0))
    median = median_by_group(residuals, "all", "rms", 0.01, F.col("n"))
    placed = top("gap", "gap_filled").withColumn("all", F.lit(0)).join(median, "all", "left").withColumn("rms", F.coalesce("delivered_rms", "median"))

    return {
        "strongest_events_with_country": A.strongest_events_with_country(top("mag")),
        "deepest_events_brief": A.deepest_events_brief(top("depth")),
        "shallow_strong_events": A.shallow_strong_events(present),
        "avg_magnitude_by_type_rounded": by("magType", "magType").select("magType", ratio_rounded_even(F.col("mag_sum"), F.col("mag_n")).alias("average_magnitude")),
        "busiest_year": busiest("year", "year", "total", "int"),
        "busiest_month": busiest("month", "month", "earthquake_count", "int"),
        "busiest_weekday": busiest("weekday", "day_of_week", "total_earthquakes"),
        "events_by_hour": counts("hour", "hour_of_day", "total_earthquakes", "int"),
        "most_active_network": busiest("net", "net", "total_reports"),
        "highest_sig_events": A.highest_sig_events(top("sig")),
        "count_by_alert_titled": counts("alert_titled", "alert_level", "total_events"),
        "count_by_status": counts("status", "status", "total_events"),
        "count_by_event_type": counts("type", "type", "total_events"),
        "count_by_product_list": counts("types", "types", "total_events"),
        "high_coverage_events": A.high_coverage_events(present),
        "tsunamis_per_year": by("year", "year", "int").where("tsunamis > 0").select("year", F.col("tsunamis").alias("tsunami_count")),
        "count_by_alert": counts("alert", "alert_level", "total_earthquakes"),
        "top_countries_recent": recent.select("country", mean("mag").alias("average_magnitude"), F.col("n").alias("quake_count")).orderBy(
            F.desc_nulls_last("average_magnitude"), "country").limit(5),
        "mixed_depth_months": months.where("shallow > 0 AND deep > 0").select("country", "year", "month"),
        "yoy_growth": years.join(before, "year", "left").select(
            "year", "total_quakes", "previous_year_quakes", growth_percent(F.col("total_quakes"), F.col("previous_year_quakes")).alias("growth_rate_percentage")),
        "most_active_regions": countries.select("country", F.col("n").alias("frequency"), ratio_rounded_even(
            F.col("n").cast("decimal(19,0)") * F.col("mag_sum").cast("decimal(28,0)"), F.col("mag_n")).alias("seismic_activity_score")).orderBy(
            F.desc_nulls_last("seismic_activity_score"), "country").limit(3),
        "equatorial_avg_depth": by("equator", "country").where("country IS NOT NULL").select("country", mean("depth").alias("avg_depth")),
        "shallow_deep_ratio": countries.select("country", F.col("shallow").alias("shallow_quakes"), F.col("deep").alias("deep_quakes"), (
            F.col("shallow") / F.when(F.col("deep") > 0, F.col("deep"))).alias("shallow_deep_ratio")),
        "tsunami_magnitude_gap": flagged.withColumn("magnitude_difference", F.col("avg_mag_tsunami") - F.col("avg_mag_no_tsunami")),
        "least_reliable_events": A.least_reliable_events(placed),
        "deep_focus_by_region": countries.where("deep > 0").select(F.col("country").alias("region"), F.col("deep").alias("deep_focus_quakes")),
    }
