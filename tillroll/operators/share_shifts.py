"""Weeks in which a site's share of all sales moved to a lasting new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import read_decimal
from tillroll.operators.lookups import with_calendar

LEAST_WEEKS = 4
STRICTNESS = 3.0   # what a further level has to explain, as a multiple of ln(weeks) times the noise


def level_starts(series: np.ndarray, least: int = LEAST_WEEKS, strictness: float = STRICTNESS) -> list[int]:
    """Where the levels of ``series`` start: the cut with the least squared error plus a price for every further level.

    Levels have at least ``least`` values. The price is ``strictness * ln(n)`` times the noise, half the mean
    squared step between neighbours. Of equally good cuts the one with fewer levels is taken.
    """
    n = len(series)
    noise = float(np.mean(np.diff(series) ** 2)) / 2 if n > 1 else 0.0
    if n < 2 * least or noise == 0:
        return [0]
    centred = series - series.mean()
    sums, squares = np.r_[0, np.cumsum(centred)], np.r_[0, np.cumsum(centred ** 2)]
    price = strictness * math.log(n) * noise
    cost, levels, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = -price
    for end in range(least, n + 1):   # the best cut of the first `end` values, by where its last level starts
        begin = np.arange(end - least + 1)
        error = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + error + price
        best = np.lexsort((levels[begin], total))[0]
        cost[end], levels[end], start[end] = total[best], levels[best] + 1, best
    starts = [int(start[n])]
    while starts[-1]:
        starts.append(int(start[starts[-1]]))
    return starts[::-1]


def _site_levels(rows: pd.DataFrame) -> pd.DataFrame:
    """The levels of one site, with the numbers of their first and last weeks."""
    first, after = int(rows["week"].min()), int(rows["n_weeks"].iloc[0])
    known = rows[rows["share"].notna()]
    series = np.zeros(after - first)
    series[known["week"].to_numpy() - first] = known["share"]
    starts = np.array(level_starts(series) if len(series) else [], int)
    ends = np.r_[starts[1:], len(series)][:len(starts)]
    means = np.array([series[a:b].mean() for a, b in zip(starts, ends)])
    return pd.DataFrame({"pos_site_id": rows["pos_site_id"].iloc[0], "first": starts + first, "last": ends + first - 1, "weeks": ends - starts,
                         "mean_share": means, "change": [None, *np.diff(means)][:len(means)]})


def site_share_shifts(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Per site the stretches of weeks in which its share of all net dollars kept one level, and the change from the one before.

    A series runs from the site's first week with lines to the last week of all, with 0 for weeks without
    lines. Weeks in which all sites together sold nothing are left out. Lines without a site count
    in the total only. See ``level_starts`` for what makes a new level.

    Lines are summed per site and week before a task gets a site's series, so a series is as
    long as the calendar however many lines a site has.
    """
    weekly = (with_calendar(lines, fiscal_days, "week_start_id").groupBy("pos_site_id", "week_start_id")
              .agg(F.coalesce(F.sum(read_decimal("sales_dollars")), F.lit(0)).alias("dollars")))
    # One row per calendar week; a week without sales has the number of the next one with sales.
    order = Window.orderBy("week_start_id")
    totals = weekly.groupBy("week_start_id").agg(F.sum("dollars").alias("total")).select(
        "week_start_id", F.when(F.col("total") > 0, F.col("total")).alias("total"),
        F.coalesce(F.count(F.when(F.col("total") > 0, 1)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("week"),
        F.count(F.when(F.col("total") > 0, 1)).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n_weeks"))
    shares = weekly.where("pos_site_id IS NOT NULL").join(totals, "week_start_id").select(
        "pos_site_id", "week", "n_weeks", (F.col("dollars").cast("double") / F.col("total").cast("double")).alias("share"))
    levels = shares.groupBy("pos_site_id").applyInPandas(
        _site_levels, "pos_site_id string, first long, last long, weeks int, mean_share double, change double")
    named = totals.where("total IS NOT NULL")
    return (levels.join(named.select(F.col("week").alias("first"), F.col("week_start_id").alias("from_week_id")), "first")
            .join(named.select(F.col("week").alias("last"), F.col("week_start_id").alias("to_week_id")), "last")
            .select("pos_site_id", "from_week_id", "to_week_id", "weeks", "mean_share", "change"))
