"""Column expressions shared by the operators and jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from rankframe.functions.temperature import (
    fahrenheit_from_tenths_c,
    mean_tenths_c,
    temperature_feature,
)
from rankframe.functions.text import (
    composite_label,
    feed_fields,
    is_integer_text,
    month_text,
    reading_date,
    trim_to_null,
    year_of,
)

__all__ = [
    "composite_label",
    "fahrenheit_from_tenths_c",
    "feed_fields",
    "is_integer_text",
    "mean_tenths_c",
    "month_text",
    "reading_date",
    "temperature_feature",
    "trim_to_null",
    "year_of",
]
