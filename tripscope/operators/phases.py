"""Phases of a daily series: stretches of days that are each as even as possible."""

from __future__ import annotations

import sys
from fractions import Fraction
from functools import lru_cache
from itertools import accumulate

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def phase_starts(values: list[int], k: int, least: int) -> list[int]:
    """Where ``k`` phases of at least ``least`` values start, so that squared differences from the phase means have the smallest sum.

    Sums are compared exactly; of equal ones the earliest second start wins, then
    the earliest third, and so on.
    """
    total = [0, *accumulate(values)]

    @lru_cache(maxsize=None)
    def best(start: int, phases: int) -> tuple[Fraction, tuple[int, ...]]:
        # the squares' own sum is the same for all cuts, so the squared sums over their lengths decide
        def even(end: int) -> Fraction:
            return Fraction((total[end] - total[start]) ** 2, end - start)

        if phases == 1:
            return even(len(values)), (start,)
        cuts = range(start + least, len(values) - least * (phases - 1) + 1)
        cut = max(cuts, key=lambda c: (even(c) + best(c, phases - 1)[0], -c))
        return even(cut) + best(cut, phases - 1)[0], (start, *best(cut, phases - 1)[1])

    return list(best(0, k)[1])


def daily_phases(days: DataFrame, key: str, value: str, k: int = 3, least: int = 7) -> DataFrame:
    """One row per ``key`` and phase of (key, day, value) with one row for each day: number, first and last day, mean and change.

    ``change`` is against the first phase, and null where that has a mean of 0.
    A series is one key's days, whatever the number of trips behind them.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this library

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        values = [int(v) for v in series[value]]
        starts = phase_starts(values, k, least)
        means = [sum(values[a:b]) / (b - a) for a, b in zip(starts, [*starts[1:], len(values)])]
        return pd.DataFrame({
            key: series[key].iloc[0], "phase_no": range(1, k + 1), "first_day": series["day"].iloc[starts].to_numpy(),
            "last_day": series["day"].iloc[[s - 1 for s in starts[1:]] + [-1]].to_numpy(), "mean_trips": means})

    phases = days.select(key, "day", value).groupBy(key).applyInPandas(
        cut, f"{key} string, phase_no int, first_day date, last_day date, mean_trips double")
    first = phases.where("phase_no = 1").select(F.col(key).alias("_key"), F.col("mean_trips").alias("_first"))
    change = F.when(F.col("_first") != 0, F.try_divide("mean_trips", "_first") - 1)
    return phases.join(first, F.col(key).eqNullSafe(F.col("_key"))).select(*phases.columns, change.alias("change"))
