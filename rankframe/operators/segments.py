"""Cut a series into stretches of steady level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Costs closer than this count as equal.
TIE = 1e-9


def steady_stretches(values: np.ndarray, least: int) -> list[int]:
    """First positions of the stretches, each of at least ``least`` values, that fit best.

    The summed squared deviations from the stretch means plus a penalty per cut are smallest.  The
    penalty is 4 ln(n) times half the mean squared difference of successive values, so noisy
    series need larger shifts.  Of equal solutions the one with the fewest cuts wins, then the one
    with the earliest.  Work grows with the square of the length.
    """
    n = len(values)
    if n < 2 * least:
        return [0] if n else []
    penalty = 4 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    # Best cost, cuts and next stretch of what begins at each position; no stretch fits near the end.
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    for i in range(n - least, -1, -1):
        ends = np.append(np.arange(i + least, n - least + 1), n)
        inside = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = np.maximum(inside, 0) + np.append(cost[ends[:-1]] + penalty, 0.0)
        needed = np.append(cuts[ends[:-1]] + 1, 0)
        tied = np.flatnonzero(total <= total.min() + TIE)
        best = tied[np.argmin(needed[tied])]  # the first of several, so the earliest cut
        cost[i], cuts[i], following[i] = total[best], needed[best], ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def stretch_starts(least: int):
    """:func:`steady_stretches` over a column of arrays."""

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def starts(series: pd.Series) -> pd.Series:
        return series.map(lambda values: steady_stretches(np.asarray(values, dtype=float), least))

    return starts
