"""The input tables, read with declared schemas.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Declaring the
schema keeps types fixed (no inference, no surprise widening) and lets the scan
prune columns and push filters.  The lookup tables are read "as the joins use
them": every text field trimmed, empty text as null, so null keys match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankframe.functions.text import trim_to_null
from rankframe.sources.files import scan_csv_trimmed

OBSERVATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("element", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("m_flag", T.StringType()),
        T.StructField("q_flag", T.StringType()),
        T.StructField("s_flag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]
)

OBS_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("state_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
    ]
)

CITIES = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("city_ascii", T.StringType()),
        T.StructField("state_id", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("county_fips", T.StringType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("population", T.LongType()),
        T.StructField("density", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("military", T.BooleanType()),
        T.StructField("incorporated", T.BooleanType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("ranking", T.IntegerType()),
        T.StructField("zips", T.StringType()),
        T.StructField("id", T.LongType()),
    ]
)

CITY_DENSITY = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("pop_density", T.DoubleType()),
        T.StructField("population_2016", T.LongType()),
        T.StructField("land_area", T.DoubleType()),
    ]
)

LIVING_COST = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("cost_index", T.DoubleType()),
        T.StructField("groceries", T.DoubleType()),
        T.StructField("housing", T.DoubleType()),
        T.StructField("utilities", T.DoubleType()),
        T.StructField("transportation", T.DoubleType()),
        T.StructField("health_care", T.DoubleType()),
        T.StructField("misc_goods", T.DoubleType()),
        T.StructField("period", T.StringType()),
    ]
)

STATE_INCOME = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("median", T.LongType()),
        T.StructField("moe", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "observations": OBSERVATIONS,
    "obs_lines": OBS_LINES,
    "stations": STATIONS,
    "cities": CITIES,
    "city_density": CITY_DENSITY,
    "living_cost": LIVING_COST,
    "state_income": STATE_INCOME,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def clean_text(df: DataFrame) -> DataFrame:
    """Trim every text column and turn empty text into null; other columns untouched."""
    return df.select(
        *[
            trim_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
            for f in df.schema.fields
        ]
    )


def csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The lookup table ``name`` from CSV with a header, in any column order.

    Quotes inside quoted fields are doubled; text is trimmed and empty text is null, while
    ``NA`` and the like stay text.  A missing path or column is an error."""
    text = scan_csv_trimmed(spark, path, quote='"', escape='"')
    return clean_text(text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading feed, untouched: repeats, re-sends and late rows all included."""
    return read_table(spark, data_dir, "observations")


def obs_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "obs_lines")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station list with trimmed text (empty text as null); numbers unchanged."""
    return clean_text(read_table(spark, data_dir, "stations"))


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_text(read_table(spark, data_dir, "cities"))


def city_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_text(read_table(spark, data_dir, "city_density"))


def living_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_text(read_table(spark, data_dir, "living_cost"))


def state_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_text(read_table(spark, data_dir, "state_income"))
