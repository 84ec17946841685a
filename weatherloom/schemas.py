"""Table layouts, payload shapes and deduplication keys of the weather mart.

Every read declares its schema; nothing is inferred.  Column order follows the
published tables, so ``select(*COLUMNS)`` gives the exported layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Data columns of the three landed datasets, in file order.
ARCHIVE_COLUMNS = [
    "city", "latitude", "longitude", "date", "sunrise", "sunset",
    "rain_sum", "snowfall_sum", "temperature_2m_min", "temperature_2m_max",
]
FORECAST_COLUMNS = [
    "city", "latitude", "longitude", "time", "weather_code", "rain",
    "temperature_2m", "cloud_cover",
]
CURRENT_COLUMNS = [
    "city", "latitude", "longitude", "weather_code", "temperature_2m", "rain",
    "snowfall", "cloud_cover",
]

# File metadata carried by every landed row.  File order is
# (run_date, ingested_at, source_file, line), ascending.
FILE_ORDER_COLUMNS = ["run_date", "ingested_at", "source_file", "line"]

_TYPES = {
    "city": T.StringType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "date": T.DateType(),
    "sunrise": T.TimestampNTZType(),
    "sunset": T.TimestampNTZType(),
    "rain_sum": T.DoubleType(),
    "snowfall_sum": T.DoubleType(),
    "temperature_2m_min": T.DoubleType(),
    "temperature_2m_max": T.DoubleType(),
    "time": T.TimestampNTZType(),
    "weather_code": T.IntegerType(),
    "rain": T.DoubleType(),
    "temperature_2m": T.DoubleType(),
    "cloud_cover": T.IntegerType(),
    "snowfall": T.DoubleType(),
    "run_date": T.DateType(),
    "ingested_at": T.TimestampNTZType(),
    "source_file": T.StringType(),
    "line": T.IntegerType(),
    "city_id": T.LongType(),
}


def struct_of(columns: list[str]) -> T.StructType:
    """Nullable ``StructType`` for the named columns, typed as declared above."""
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])


ARCHIVE_SCHEMA = struct_of(ARCHIVE_COLUMNS)
FORECAST_SCHEMA = struct_of(FORECAST_COLUMNS)
CURRENT_SCHEMA = struct_of(CURRENT_COLUMNS)
RAW_ARCHIVE_SCHEMA = struct_of(ARCHIVE_COLUMNS + FILE_ORDER_COLUMNS)
RAW_FORECAST_SCHEMA = struct_of(FORECAST_COLUMNS + FILE_ORDER_COLUMNS)
RAW_CURRENT_SCHEMA = struct_of(CURRENT_COLUMNS + FILE_ORDER_COLUMNS)
DIM_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType(), False),
    T.StructField("city", T.StringType(), False),
])
TOURISM_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType(), True),
    T.StructField("median_temperature_per_city_id", T.DoubleType(), True),
    T.StructField("median_rain_per_city_id", T.DoubleType(), True),
    T.StructField("median_weather_code_per_city_id", T.DoubleType(), True),
])


@dataclass(frozen=True)
class Dataset:
    """One landed dataset: its data columns, merge key and measures.

    ``keys`` are the columns whose equality makes two rows one history row.
    Columns outside ``keys`` (only forecast ``time``) are taken from the
    group's last row in file order.
    """

    name: str
    columns: list[str]
    keys: list[str]
    numeric: list[str]

    @property
    def carried(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]

    @property
    def schema(self) -> T.StructType:
        return struct_of(self.columns)

    @property
    def raw_schema(self) -> T.StructType:
        return struct_of(self.columns + FILE_ORDER_COLUMNS)


ARCHIVE = Dataset(
    "archive",
    ARCHIVE_COLUMNS,
    list(ARCHIVE_COLUMNS),
    ["latitude", "longitude", "rain_sum", "snowfall_sum", "temperature_2m_min", "temperature_2m_max"],
)
# The forecast key leaves out ``time`` on purpose: hours with equal readings
# collapse into one row, which keeps the time of the last of them.
FORECAST = Dataset(
    "forecast",
    FORECAST_COLUMNS,
    ["city", "latitude", "longitude", "weather_code", "rain", "temperature_2m", "cloud_cover"],
    ["latitude", "longitude", "weather_code", "rain", "temperature_2m", "cloud_cover"],
)
CURRENT = Dataset(
    "current",
    CURRENT_COLUMNS,
    list(CURRENT_COLUMNS),
    ["latitude", "longitude", "weather_code", "temperature_2m", "rain", "snowfall", "cloud_cover"],
)
DATASETS = {d.name: d for d in (ARCHIVE, FORECAST, CURRENT)}

# API payload shapes: only the fields the job reads.  Values stay nullable,
# so JSON null inside an array is a null element.
GEOCODE_PAYLOAD = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]))),
])
ARCHIVE_PAYLOAD = T.StructType([
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("sunrise", T.ArrayType(T.StringType())),
        T.StructField("sunset", T.ArrayType(T.StringType())),
        T.StructField("rain_sum", T.ArrayType(T.DoubleType())),
        T.StructField("snowfall_sum", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_min", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
    ])),
])
FORECAST_PAYLOAD = T.StructType([
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("weather_code", T.ArrayType(T.IntegerType())),
        T.StructField("rain", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
        T.StructField("cloud_cover", T.ArrayType(T.IntegerType())),
    ])),
    T.StructField("current", T.StructType([
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("rain", T.DoubleType()),
        T.StructField("snowfall", T.DoubleType()),
        T.StructField("cloud_cover", T.IntegerType()),
    ])),
])

# Keys each call kind needs, as (parent object, [fields]).  A key present with
# a JSON null value counts as present.
GEOCODE_NEEDED = ("results", ["name", "latitude", "longitude"])
ARCHIVE_NEEDED = ("daily", ["time", "sunrise", "sunset", "rain_sum", "snowfall_sum",
                            "temperature_2m_min", "temperature_2m_max"])
FORECAST_HOURLY_NEEDED = ("hourly", ["time", "weather_code", "rain", "temperature_2m", "cloud_cover"])
FORECAST_CURRENT_NEEDED = ("current", ["weather_code", "temperature_2m", "rain", "snowfall", "cloud_cover"])

# Timestamps in payloads and CSV files: minute precision, no offset.
TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm"
