"""When the rate of events changes: the best division of a region's days into periods
of steady rate."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def steady_periods(counts: np.ndarray) -> list[tuple[int, int, int]]:
    """Divide days with these counts into periods (start, end, events), `end` excluded.

    A period of d days with n events costs 2 n ln(d / n) and, as the price of a further
    change, twice the logarithm of the number of all days. The division has the lowest
    total cost of all: the best one up to each day is the best way to add a last period
    to one of the earlier days.
    """
    days = len(counts)
    total = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    best, last = np.zeros(days + 1), np.zeros(days + 1, np.int64)
    for end in range(1, days + 1):
        n, d = total[end] - total[:end], np.arange(end, 0, -1)
        cost = best[:end] + 2 * n * np.log(d / np.maximum(n, 1)) + 2 * np.log(days)
        last[end] = cost.argmin()
        best[end] = cost[last[end]]
    periods, end = [], days
    while end:
        periods.append((int(last[end]), end, int(total[end] - total[last[end]])))
        end = int(last[end])
    return periods[::-1]


def rate_changes(events: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The periods of steady rate of each country with events between the two days.

    Events are counted by day first, so a task gets one number a day of a country.
    """
    days = (last_day - first_day).days + 1
    day = F.date_diff(F.to_date("time"), F.lit(first_day))
    daily = events.select("country", day.alias("day")).where(F.col("day").between(0, days - 1)).groupBy("country", "day").agg(
        F.count(F.lit(1)).alias("events"))

    def divide(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days, np.int64)
        counts[group["day"]] = group["events"]
        rows = [(group["country"].iloc[0], first_day + dt.timedelta(start), first_day + dt.timedelta(end - 1), n, n / (end - start))
                for start, end, n in steady_periods(counts)]
        return pd.DataFrame(rows, columns=["country", "period_start", "period_end", "events", "daily_rate"])

    # Few rows, but much work for each country: a set number of tasks isn't merged.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return daily.repartition(tasks, "country").groupBy("country").applyInPandas(
        divide, "country string, period_start date, period_end date, events long, daily_rate double")
