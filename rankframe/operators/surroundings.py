"""Compare every place's values with those of the places around it, moment by moment.

Pairs of near places grow with the square of the places' density, so they are never rows of a
table.  Places are dealt to cells, each with a margin of the reach around it.  A task holds one
cell's series of one period at a time and gives one row per place and moment.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Width of a cell in reaches.  Wider cells share fewer places but hold more.
CELL_REACHES = 4
#: Places whose distances to all others of a cell are held at once.
PLACES_AT_ONCE = 256


def row_medians(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Median of the ``counts`` numbers in each row, whose other values are NaN."""
    ordered, row = np.sort(values, axis=1), np.arange(len(values))
    return 0.5 * ordered[row, np.maximum(counts - 1, 0) // 2] + 0.5 * ordered[row, counts // 2 * (counts > 0)]


def row_means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean of the ``counts`` numbers in each row, whose other values are NaN."""
    return np.where(counts > 0, np.nansum(values, axis=1) / np.maximum(counts, 1), np.nan)


def _in_cells(series: DataFrame, dims: Sequence[str], reach: float) -> DataFrame:
    """Each row in its own cell and in all others that begin within ``reach`` of it."""
    side = CELL_REACHES * reach
    # A place without position has no neighbours but keeps its rows.
    at = {d: F.coalesce(F.col(d), F.lit(0.0)) for d in dims}
    dealt = series.select("*", *[F.floor(at[d] / side).alias(f"_home_{d}") for d in dims])
    for d in dims:
        touched = F.sequence(F.floor((at[d] - reach) / side), F.floor((at[d] + reach) / side))
        dealt = dealt.select("*", F.explode(touched).alias(f"_cell_{d}"))
    gap = [F.greatest(F.col(f"_cell_{d}") * side - at[d], at[d] - (F.col(f"_cell_{d}") + 1) * side, F.lit(0.0)) for d in dims]
    dealt = dealt.where(sum((g * g for g in gap), F.lit(0.0)) <= reach * reach * (1 + 1e-9))
    # Only a place's own cell has to answer for it.
    own = reduce(and_, [F.col(f"_home_{d}") == F.col(f"_cell_{d}") for d in dims])
    return dealt.withColumn("asked", F.when(own, F.col("asked")))


def values_around(
    series: DataFrame, key: str, period: str, dims: Sequence[str], reach: float,
    measure: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """For every place and asked moment, the other places' values within ``reach`` at that moment.

    ``series`` has one row per ``key`` and ``period``: the position ``dims`` (straight distances
    count), ``values`` as an array of structs of ``at`` (an integer) and ``value``, and ``asked``,
    the moments wanted.  The result has ``key``, ``at``, the place's own ``value``, the number
    ``n_around`` of values around it and their ``around``: ``measure`` of a matrix with a row per
    moment, NaN where a place has no value, and of the numbers of values per row.
    """

    def measured(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        position = np.column_stack([cell[d].to_numpy() for d in dims]).astype(float)
        squares = (position**2).sum(axis=1)
        entries, asked = cell["values"].combine_chunks(), cell["asked"].combine_chunks()
        held = entries.flatten()
        place = np.repeat(np.arange(len(cell)), entries.value_lengths().fill_null(0).to_numpy())
        n_asked = asked.value_lengths().fill_null(0).to_numpy()
        wanted, asked_by = asked.flatten().to_numpy(), np.repeat(np.arange(len(cell)), n_asked)
        moments, row = np.unique(np.append(held.field("at").to_numpy(), wanted), return_inverse=True)
        values = np.full((len(moments), len(cell)), np.nan)
        values[row[: len(place)], place] = held.field("value").to_numpy(zero_copy_only=False)
        row, ends = row[len(place) :], np.cumsum(n_asked)
        counts, around = np.zeros(len(wanted), dtype=np.int64), np.full(len(wanted), np.nan)
        own = np.flatnonzero(n_asked)
        for begin in range(0, len(own), PLACES_AT_ONCE):
            some = own[begin : begin + PLACES_AT_ONCE]
            apart = squares[some, None] + squares - 2 * (position[some] @ position.T)
            near = apart <= reach * reach
            near[np.arange(len(some)), some] = False
            for k, others in zip(some, near):
                others = np.flatnonzero(others)
                if len(others):
                    mine = slice(ends[k] - n_asked[k], ends[k])
                    there = values[row[mine][:, None], others]
                    counts[mine] = len(others) - np.isnan(there).sum(axis=1)
                    around[mine] = measure(there, counts[mine])
        return pa.table({
            key: cell[key].combine_chunks().take(pa.array(asked_by)), "at": pa.array(wanted.astype(np.int32)),
            "value": pa.array(values[row, asked_by], from_pandas=True),
            "n_around": pa.array(counts), "around": pa.array(around, from_pandas=True),
        })

    columns = [key, period, *dims, "values", "asked"]
    cells = [f"_cell_{d}" for d in dims]
    dealt = _in_cells(series.select(*columns), dims, reach).select(*columns, *cells)
    schema = f"{key} {dict(series.dtypes)[key]}, at int, value double, n_around bigint, around double"
    return dealt.groupBy(period, *cells).applyInArrow(measured, schema)
