"""URL lists that change over time, applied as they stood when a page was fetched.

A list entry adds or removes a rule on a date. The entries of a rule become
intervals in which it was in force, and each capture is matched only against
rules in force at its fetch time. A rule is a domain, which covers all hosts
below it, or one page (host and path).

The decision depends on URL and time alone, so it is made once for each distinct
pair. Captures without a URL or time match nothing. Entries without a rule, list
or date are ignored; of repeated entries on one date, a removal wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from seismiq.llm.common import stored


def rule_intervals(entries: DataFrame) -> DataFrame:
    """(`list`, `rule`, `since`, `until`) from entries (`list`, `rule`, `entry_date`,
    `adds`). `until` is the date of the rule's next entry, or null."""
    known = entries.where("list is not null and rule is not null and entry_date is not null")
    daily = known.groupBy("list", F.lower("rule").alias("rule"), "entry_date").agg(
        F.min(F.coalesce("adds", F.lit(False))).alias("adds"))
    following = F.lead("entry_date").over(W.partitionBy("list", "rule").orderBy("entry_date"))
    return daily.withColumn("until", following).where("adds").select(
        "list", "rule", F.col("entry_date").alias("since"), "until")


def url_rules(url: Column) -> Column:
    """Every rule that could cover a URL: its host, all domains above it, its page."""
    host_at = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"
    host = F.rtrim(F.lower(F.regexp_extract(url, host_at, 1)), F.lit("."))
    path = F.regexp_extract(url, host_at + r"(?::\d*)?([^?#]*)", 2)
    parts = F.split(host, r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)),
                        lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    return F.when(host != "", F.array_distinct(F.concat(above, F.array(F.concat(host, F.lower(path))))))


def filter_captures(captures: DataFrame, entries: DataFrame, url_column: str = "url",
                    time_column: str = "fetched_at") -> DataFrame:
    """Add `lists` (sorted names of the lists that cover a capture at its fetch time)
    and `blocked` to each capture; earlier columns of these names give way."""
    pairs = captures.select(F.col(url_column).alias("__url"), F.col(time_column).alias("__time")).where(
        "__url is not null and __time is not null").distinct()
    rules = pairs.select("__url", "__time", F.explode(url_rules(F.col("__url"))).alias("rule"))
    intervals = stored(rule_intervals(entries), "rule-intervals")
    in_force = (rules["rule"] == intervals["rule"]) & (F.col("__time") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("__time") < F.col("until")))
    found = stored(
        rules.join(intervals, in_force).groupBy("__url", "__time").agg(F.array_sort(F.collect_set("list")).alias("__lists")),
        "listed-captures")
    kept = [c for c in captures.columns if c not in ("lists", "blocked")]
    matched = captures.join(found, (F.col(url_column) == F.col("__url")) & (F.col(time_column) == F.col("__time")), "left")
    lists = F.coalesce(F.col("__lists"), F.array().cast("array<string>"))
    return matched.select(*[captures[c] for c in kept], lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))
