"""Find series whose values move together, without comparing all pairs.

A series is a vector of daily values.  Random planes through the origin put vectors that point the
same way on the same side, so the sides (one bit per plane) are a short sketch of the series.
Series that agree in one band of bits become candidates, those whose whole sketches differ too
much are dropped, and the rest are correlated exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankframe.session import freeze

#: Bands of a sketch, and the bits of a band, which must all agree for a comparison.  More series
#: have wider bands, so that each still meets only a few unrelated ones.
BANDS, LEAST_BAND_BITS, MOST_BAND_BITS = 80, 12, 24
#: Share of differing bits up to which sketches are compared exactly; unrelated ones differ in half.
MOST_DIFFERENT = 0.35


def _sketches(band_bits: int) -> Callable[..., Column]:
    """Sketches of one year's values, given with their days of the year: by band, and as a whole."""

    @F.pandas_udf("bands array<int>, bits array<bigint>")
    def sketches(days: pd.Series, values: pd.Series) -> pd.DataFrame:
        planes = np.random.default_rng(7).standard_normal((367, BANDS * band_bits), dtype=np.float32)
        series = np.zeros((len(days), 367), dtype=np.float32)
        for row, (at, own) in enumerate(zip(days, values)):
            series[row, at] = own
        sides = series @ planes > 0
        bands = sides.reshape(len(days), BANDS, band_bits) @ (1 << np.arange(band_bits))
        whole = np.packbits(np.pad(sides, ((0, 0), (0, -sides.shape[1] % 64))), axis=1).view(np.int64)
        return pd.DataFrame({"bands": [*bands.astype(np.int32)], "bits": [*whole]})

    return sketches


def correlated_pairs(series: DataFrame, key: str, day: str, value: str, least_days: int, least_corr: float) -> DataFrame:
    """Pairs of keys with a Pearson correlation of at least ``least_corr`` on ``least_days`` shared days.

    ``series`` has one row per ``key`` and ``day`` (a date), with values around 0.  The result
    has ``a`` before ``b``, the number of shared days ``n_days`` and ``corr``.  Sketches are taken
    per calendar year, so series that overlap for some years only are found too.  All pairs given
    are exact; a few that barely qualify can be missing.
    """
    known = series.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least_days).select(key)
    series = freeze(series.join(known, key).select(F.col(key).alias("_key"), F.col(day).alias("_day"), F.col(value).alias("_value")))
    years = max(series.select(F.year("_day")).distinct().count(), 1)
    # Pairs that share enough days share at least this many in one of the years.
    per_year = (least_days + years - 1) // years
    yearly = series.groupBy("_key", F.year("_day").alias("_year")).agg(
        F.collect_list(F.struct(F.dayofyear("_day").alias("at"), F.col("_value").cast("float").alias("value"))).alias("_s")
    )
    n = series.select("_key").distinct().count()
    band_bits = min(max(LEAST_BAND_BITS, n.bit_length()), MOST_BAND_BITS)
    sketches = yearly.where(F.size("_s") >= per_year).select("_key", "_year", _sketches(band_bits)("_s.at", "_s.value").alias("_k"))
    dealt = freeze(sketches).select("_key", "_year", F.col("_k.bits").alias("_bits"), F.posexplode("_k.bands").alias("_band", "_part"))
    one, other = (dealt.select("_year", "_band", "_part", F.col("_key").alias(k), F.col("_bits").alias(f"_{k}")) for k in "ab")
    differ = F.aggregate(
        F.zip_with("_a", "_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits
    )
    near = one.join(other, ["_year", "_band", "_part"]).where(F.col("a") < F.col("b"))
    pairs = near.where(differ <= MOST_DIFFERENT * BANDS * band_bits).select("a", "b").distinct()

    first = series.select(F.col("_key").alias("a"), "_day", F.col("_value").alias("_va"))
    second = series.select(F.col("_key").alias("b"), "_day", F.col("_value").alias("_vb"))
    exact = pairs.join(first, "a").join(second, ["b", "_day"]).groupBy("a", "b").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.covar_pop("_va", "_vb").alias("_covariance"), F.stddev_pop("_va").alias("_sa"), F.stddev_pop("_vb").alias("_sb"),
    )
    # Rounding can leave a constant series with a tiny spread and any correlation.
    varied = exact.where((F.col("n_days") >= least_days) & (F.least("_sa", "_sb") > 1e-9))
    corr = F.try_divide("_covariance", F.col("_sa") * F.col("_sb"))
    return varied.select("a", "b", "n_days", corr.alias("corr")).where(F.col("corr") >= least_corr)
