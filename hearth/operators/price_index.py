"""A price index per state that doesn't move because other metros report.

An average of the metros that happen to report rises when a cheap one is missing.  Here each price is a metro's own
level times the week's, so a week is measured only by metros that other weeks have too."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A state's metros are summed up in so many groups.
GROUPS = 16
SUMS = "state_name string, at array<bigint>, metros array<bigint>, pull array<double>, ties array<double>"


def _sums(cells: pd.DataFrame) -> pd.DataFrame:
    """What some metros of a state add to the equations of its weeks, once their own levels are eliminated.

    `ties` is a square of weeks by weeks, below zero where a metro reports in both."""
    at = np.unique(cells["at"])
    metros, pull, ties = np.zeros(len(at), np.int64), np.zeros(len(at)), np.zeros((len(at), len(at)))
    for _, own in cells.groupby("region_id"):
        week, rows, logs = np.searchsorted(at, own["at"]), own["rows"].to_numpy(float), own["logs"].to_numpy()
        metros[week] += 1
        pull[week] += logs - rows * logs.sum() / rows.sum()
        ties[week, week] += rows
        ties[np.ix_(week, week)] -= np.outer(rows, rows) / rows.sum()
    return pd.DataFrame({"state_name": [cells["state_name"].iloc[0]], "at": [at], "metros": [metros], "pull": [pull], "ties": [ties.ravel()]})


def _solve(parts: pd.DataFrame) -> pd.DataFrame:
    """The index of each week of a state, NaN where no chain of metros leads to the first."""
    at = np.unique(np.concatenate(parts["at"].to_list()))
    metros, pull, ties = np.zeros(len(at), np.int64), np.zeros(len(at)), np.zeros((len(at), len(at)))
    for part in parts.itertuples():
        week = np.searchsorted(at, part.at)
        metros[week] += part.metros
        pull[week] += part.pull
        ties[np.ix_(week, week)] += np.reshape(part.ties, (len(week), len(week)))
    linked, reached = np.zeros(len(at), bool), np.arange(len(at)) == 0
    while (reached & ~linked).any():
        new, linked = reached & ~linked, linked | reached
        reached = (ties[new] < 0).any(axis=0)
    index, others = np.full(len(at), np.nan), np.flatnonzero(linked)[1:]
    index[0] = 100.0
    index[others] = 100 * np.exp(np.linalg.solve(ties[np.ix_(others, others)], pull[others]))
    return pd.DataFrame({"state_name": parts["state_name"].iloc[0], "at": at, "metros": metros, "price_index": index})


def state_price_index(report: DataFrame) -> DataFrame:
    """Prices of each state by week, its first week being 100, from the weekly report by id.

    The logarithm of a price is taken as a metro's level plus a week's, with the least sum of squared deviations.
    The index is NULL in weeks that share no metro with the others, directly or by further weeks.
    Tasks hold squares of weeks by weeks: they grow with the years, not with the number of metros."""
    price = F.col("avg_median_sale_price").cast("double")
    at = F.unix_seconds(F.col("period_begin").cast("timestamp"))
    rows = report.where(F.col("region_id").isNotNull() & F.col("period_begin").isNotNull() & (price > 0))
    cells = rows.groupBy("state_name", "region_id", at.alias("at")).agg(F.count("*").alias("rows"), F.sum(F.log(price)).alias("logs"))
    group = F.pmod(F.xxhash64("region_id"), F.lit(GROUPS)).alias("group")
    sums = cells.groupBy("state_name", group).applyInPandas(_sums, SUMS)
    index = sums.groupBy("state_name").applyInPandas(_solve, "state_name string, at bigint, metros bigint, price_index double")
    return index.select("state_name", F.timestamp_seconds("at").cast("timestamp_ntz").alias("period_begin"), "metros", "price_index")
