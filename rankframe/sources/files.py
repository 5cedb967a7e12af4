"""File readers and writers for the text and CSV forms of the jobs' data.

* raw text feeds (one reading per line),
* CSV lookup tables with a header, trimmed on read,
* the saved city feature file, bound by column position,
* the saved ranking file, whose fields are separated by a comma and a space,
* part files of ``(station,total,count)`` lines, a single-file CSV, and the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column order of the city feature table, as written and as read back by position.
CITY_FEATURE_COLUMNS = [
    ("station_id", "string"),
    ("state_id", "string"),
    ("station_name", "string"),
    ("total", "bigint"),
    ("n_obs", "bigint"),
    ("city", "string"),
    ("state_name", "string"),
    ("population", "bigint"),
    ("pop_density", "double"),
    ("cost_index", "double"),
    ("median_income", "double"),
]

# Header of the saved ranking file, in its column order.
RANKING_HEADER = ["RANK", "CITY", "STATE", "STATION_ID", "HAPPINESS_SCORE"]
RANKING_COLUMNS = [
    ("rank", "bigint"),
    ("city", "string"),
    ("state", "string"),
    ("station_id", "string"),
    ("happiness_score", "double"),
]
RANKING_SEP = ", "


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file, folder or glob as one ``value`` column."""
    return spark.read.text(path)


def scan_csv_trimmed(
    spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str
) -> DataFrame:
    """CSV with a header; both sides of every field trimmed, empty fields as null."""
    reader = spark.read.options(
        header="true", ignoreLeadingWhiteSpace="true", ignoreTrailingWhiteSpace="true", **options
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "true")
    return reader.csv(path)


def _require_numbers(df: DataFrame, columns: list[tuple[str, str]], what: str) -> DataFrame:
    """Convert text columns to their types; fail the job on empty or malformed numbers."""
    out = []
    for name, dtype in columns:
        c = F.col(name)
        if dtype == "string":
            out.append(c.alias(name))
        else:
            converted = c.try_cast(dtype)
            out.append(
                F.when(c.isNull(), F.raise_error(F.lit(f"{what}: empty value in column {name}")))
                .when(converted.isNull(), F.raise_error(F.lit(f"{what}: not a number in column {name}")))
                .otherwise(converted)
                .cast(dtype)
                .alias(name)
            )
    return df.select(*out)


def scan_city_features_positional(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved city feature file: skip the header, honour CSV quoting, bind the
    eleven fields by position, and fail on a number that is empty or does not convert.

    A missing path is an error (Spark raises when the path does not exist)."""
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n, _ in CITY_FEATURE_COLUMNS])
    raw = (
        spark.read.schema(text_schema)
        .options(header="true", enforceSchema="true", mode="FAILFAST", quote='"', escape='"')
        .csv(path)
    )
    return _require_numbers(raw, CITY_FEATURE_COLUMNS, "city feature file")


def scan_ranking(spark: SparkSession, path: str, sep: str = RANKING_SEP) -> DataFrame:
    """Read a saved ranking (header ``RANK, CITY, ...``) under our column names, with
    leading and trailing blanks of every field removed."""
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n, _ in RANKING_COLUMNS])
    raw = (
        spark.read.schema(text_schema)
        .options(
            header="true",
            enforceSchema="true",
            sep=sep,
            ignoreLeadingWhiteSpace="true",
            ignoreTrailingWhiteSpace="true",
            mode="FAILFAST",
        )
        .csv(path)
    )
    trimmed = raw.select(*[F.trim(F.col(n)).alias(n) for n, _ in RANKING_COLUMNS])
    return _require_numbers(trimmed, RANKING_COLUMNS, "ranking file")


def write_totals_text(totals: DataFrame, path: str) -> None:
    """Write ``(station,total,count)`` lines as text part files, in parallel, no header."""
    totals.select(
        F.format_string("(%s,%d,%d)", "station_id", "total", "n_obs").alias("value")
    ).write.mode("errorifexists").text(path)


def write_csv(
    df: DataFrame, path: str, single_file: bool = True, mode: str = "errorifexists"
) -> None:
    """Write CSV with a header; by default one part file, failing if the path exists.

    Quotes inside a field are doubled, as the positional reader expects."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(header="true", escape='"').csv(path)


def write_ranking(
    ranking: DataFrame, path: str, sep: str = RANKING_SEP, single_file: bool = False
) -> None:
    """Write a ranking in rank order with the upper-case header, overwriting ``path``.

    By default the rows are range-partitioned on rank and written in parallel: the
    part files, in name order, hold consecutive rank ranges, each with the header.
    ``single_file`` sorts and writes everything in one task, for small rankings
    that must be one file.
    """
    named = ranking.select(
        *[F.col(c).alias(h) for (c, _), h in zip(RANKING_COLUMNS, RANKING_HEADER)]
    )
    ordered = (
        named.repartition(1).sortWithinPartitions("RANK") if single_file else named.orderBy("RANK")
    )
    ordered.write.mode("overwrite").options(header="true", sep=sep).csv(path)
