"""Intermediate tables and bounded training samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage where a table is used more than once; the copy outlives lost executors.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bounded_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows of ``df`` (all, if it has fewer), the same ones on every run.

    Rows are chosen by a hash of ``key``, so the choice needs no sort and no single task.
    """
    rows = df.count()
    if rows <= most:
        return df
    share = int(most / rows * 1_000_000_000)
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000_000)) < share)


#: Places of a key filter; it takes an eighth of this in bytes.
FILTER_PLACES = 1 << 24


def key_filter(keys: DataFrame, name: str) -> np.ndarray:
    """A filter of fixed size that tells, for almost every absent key, that it is absent.

    Test keys (64-bit integers) with :func:`may_hold`.  However many keys there are, the driver
    gets at most FILTER_PLACES bits.
    """
    place = F.pmod(F.col(name), F.lit(FILTER_PLACES))
    words = keys.groupBy(F.floor(place / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")
    )
    out = np.zeros(FILTER_PLACES // 64, dtype=np.int64)
    found = words.toArrow()
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = np.mod(keys, FILTER_PLACES)
    return (bits[place >> 6] >> (place & 63)) & 1 == 1
