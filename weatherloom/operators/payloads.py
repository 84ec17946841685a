"""API payloads: classify responses, then flatten the usable ones into rows.

Every response is classified exactly once, in the JVM:

* ``network_api``: status null or outside 200-299, or a body that is not a
  JSON object (HTML error pages, truncated JSON, null bodies);
* ``missing_field``: a needed key is absent (a key holding JSON null counts as
  present);
* ``other``: the payload has the keys but cannot be used (no geocoding match,
  parallel arrays of different lengths, a needed object that is null);
* null when the response is usable.

Only usable responses are flattened, so a bad payload never yields null-padded
rows; rejected responses stay available, with their bodies, for quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.schemas import (
    ARCHIVE_NEEDED,
    ARCHIVE_PAYLOAD,
    FORECAST_CURRENT_NEEDED,
    FORECAST_HOURLY_NEEDED,
    FORECAST_PAYLOAD,
    GEOCODE_NEEDED,
    GEOCODE_PAYLOAD,
)

NETWORK_API = "network_api"
MISSING_FIELD = "missing_field"
OTHER = "other"


def _status_ok(status: Column) -> Column:
    return status.isNotNull() & (status >= 200) & (status <= 299)


def _has_all(keys: Column, names: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.coalesce(F.array_contains(keys, n), F.lit(False)) for n in names])


def _same_sizes(arrays: list[Column]) -> Column:
    sizes = [F.size(a) for a in arrays]
    first = sizes[0]
    return reduce(lambda a, b: a & b, [s.isNotNull() & (s == first) for s in sizes])


# What each call kind needs: typed payload, needed objects (parent, fields), and
# which needed object holds parallel arrays that must share one length.
PAYLOADS = {
    "geocode": (GEOCODE_PAYLOAD, [], None),
    "archive": (ARCHIVE_PAYLOAD, [ARCHIVE_NEEDED], ARCHIVE_NEEDED),
    "forecast": (FORECAST_PAYLOAD, [FORECAST_HOURLY_NEEDED, FORECAST_CURRENT_NEEDED], FORECAST_HOURLY_NEEDED),
    "hourly": (FORECAST_PAYLOAD, [FORECAST_HOURLY_NEEDED], FORECAST_HOURLY_NEEDED),
    "current": (FORECAST_PAYLOAD, [FORECAST_CURRENT_NEEDED], None),
}


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_corrupt"}


def is_json(column: str) -> Column:
    """Whether a text is one valid JSON value and nothing else.

    The strict parser refuses single quotes and raw line breaks, but ignores what follows the value.  A value
    followed by text does not make an array of two with another element behind it.
    """
    read = F.from_json(F.concat(F.lit('{"value":'), column, F.lit("}")), "other string, _corrupt string", STRICT)
    alone = F.json_array_length(F.concat(F.lit("["), column, F.lit(",0]"))) == 2
    return F.coalesce(read.isNotNull() & read["_corrupt"].isNull() & alone, F.lit(False))


def parsed(responses: DataFrame, kind: str) -> DataFrame:
    """Responses with their body parsed once: whether it is ``_valid`` JSON, ``_top`` keys, typed ``_p``, sub-object texts and keys.

    Parsing happens in projections of its own, so Spark evaluates each JSON
    function once per row instead of once per use in the classification.
    """
    schema, needed, _ = PAYLOADS[kind]
    subs = [F.get_json_object("body", f"$.{parent}").alias(f"_sub_{parent}") for parent, _ in needed]
    if kind == "geocode":
        subs += [
            F.get_json_object("body", "$.results").alias("_results"),
            F.get_json_object("body", "$.results[0]").alias("_first"),
        ]
    stage = responses.select("*", is_json("body").alias("_valid"), F.json_object_keys("body").alias("_top"), F.from_json("body", schema).alias("_p"), *subs)
    sub_keys = [F.json_object_keys(f"_sub_{parent}").alias(f"_keys_{parent}") for parent, _ in needed]
    if kind == "geocode":
        sub_keys += [F.json_array_length("_results").alias("_n_results"), F.json_object_keys("_first").alias("_keys_first")]
    return stage.select("*", *sub_keys)


def error_of(kind: str) -> Column:
    """Error class of a :func:`parsed` response (null when usable)."""
    _, needed, arrays = PAYLOADS[kind]
    network = ~_status_ok(F.col("status")) | ~F.col("_valid")
    if kind == "geocode":
        parent, fields = GEOCODE_NEEDED
        first_is_object = F.col("_keys_first").isNotNull()
        missing = ~_has_all(F.col("_top"), [parent]) | (
            (F.col("_n_results") > 0) & first_is_object & ~_has_all(F.col("_keys_first"), fields)
        )
        other = F.col("_n_results").isNull() | (F.col("_n_results") == 0) | ~first_is_object
    else:
        missing, other = F.lit(False), F.lit(False)
        for parent, fields in needed:
            keys = F.col(f"_keys_{parent}")
            absent = ~_has_all(F.col("_top"), [parent])
            missing = missing | absent | (keys.isNotNull() & ~_has_all(keys, fields))
            other = other | (~absent & keys.isNull())
        if arrays is not None:
            parent, fields = arrays
            other = other | ~_same_sizes([F.col("_p")[parent][f] for f in fields])
    return (
        F.when(network, F.lit(NETWORK_API))
        .when(missing, F.lit(MISSING_FIELD))
        .when(other, F.lit(OTHER))
    )


def classify(responses: DataFrame, kind: str) -> DataFrame:
    """Responses with ``_error`` (error class, null when usable) and the parsed payload ``_p``."""
    return parsed(responses, kind).withColumn("_error", error_of(kind))


def _only_usable(staged: DataFrame, value: Column, keep: list[str]) -> DataFrame:
    """Rows of ``staged`` whose ``_error`` is null, with ``value`` as ``_v``.

    The value is wrapped in a one-element array and exploded (outer), so the
    optimizer never copies the JSON work into a pushed-down filter.
    """
    wrapped = staged.select(*keep, F.when(F.col("_error").isNull(), F.array(value)).alias("_a"))
    return wrapped.select(*keep, F.posexplode_outer("_a").alias("_i", "_v")).where(F.col("_i").isNotNull())


def extract_status(responses: dict[str, DataFrame]) -> DataFrame:
    """One row per response of each call kind: ``call, request_id, location_id, run_date, ok, error_kind``."""
    parts = []
    for call, df in responses.items():
        parts.append(
            classify(df, call).select(
                F.lit(call).alias("call"),
                "request_id",
                "location_id",
                "run_date",
                F.col("_error").isNull().alias("ok"),
                F.col("_error").alias("error_kind"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def quarantine(responses: dict[str, DataFrame]) -> DataFrame:
    """Rejected responses with their error class and body, kept rather than lost."""
    cols = ["request_id", "location_id", "city", "run_date", "requested_at", "status"]
    parts = []
    for call, df in responses.items():
        staged = classify(df, call)
        wrapped = staged.select(*cols, "body", F.when(F.col("_error").isNotNull(), F.array("_error")).alias("_a"))
        rejected = wrapped.select(*cols, "body", F.posexplode_outer("_a").alias("_i", "error_kind")).where(
            F.col("_i").isNotNull()
        )
        parts.append(rejected.select(F.lit(call).alias("call"), *cols, "error_kind", "body"))
    return reduce(DataFrame.unionByName, parts)


def geocode_first_match(geocode: DataFrame) -> DataFrame:
    """First match of each usable geocoding response: the location's coordinates.

    ``city`` is the requested name as stored; ``matched_name`` is the first
    match's name, unchanged even when it differs in case or Unicode form.
    """
    first = F.col("_p")["results"][0]
    keep = ["request_id", "location_id", "city"]
    match = F.struct(first["name"].alias("matched_name"), first["latitude"].alias("latitude"), first["longitude"].alias("longitude"))
    return _only_usable(classify(geocode, "geocode"), match, keep).select(*keep, "_v.*")


def _minute_timestamp(text: Column) -> Column:
    """A ``yyyy-MM-dd'T'HH:mm`` text as a timestamp without zone; null when unreadable."""
    return text.try_cast("timestamp_ntz")


LANDING = ["run_date", "ingested_at"]


def _exploded(staged: DataFrame, zipped: Column, with_line: bool) -> DataFrame:
    """One row per array position of the usable responses of ``staged`` (see :func:`classify`).

    An unusable response yields a null array; the outer explode keeps the
    optimizer from re-deriving (and re-parsing) a filter on it, and its
    padding row has no position.
    """
    keep = ["request_id", "city", "latitude", "longitude"] + (LANDING if with_line else [])
    arrays = staged.select(*keep, F.when(F.col("_error").isNull(), zipped).alias("_zipped"))
    pos = arrays.select(*keep, F.posexplode_outer("_zipped").alias("_pos", "_row")).where(F.col("_pos").isNotNull())
    line = [(F.col("_pos") + 1).cast("int").alias("line")] if with_line else []
    return pos.select(*keep, *line, "_row.*")


def unnest_archive(archive: DataFrame, with_line: bool = False) -> DataFrame:
    """One row per day of each usable daily-archive response, zipping its parallel arrays.

    With ``with_line`` the input's ``run_date`` and ``ingested_at`` are kept
    and ``line`` numbers the days from 1, as in a landed file.
    """
    parent, fields = ARCHIVE_NEEDED
    zipped = F.arrays_zip(*[F.col("_p")[parent][f].alias(f) for f in fields])
    rows = _exploded(classify(archive, "archive"), zipped, with_line)
    return rows.select(
        "request_id", "city", "latitude", "longitude",
        F.col("time").try_cast("date").alias("date"),
        _minute_timestamp(F.col("sunrise")).alias("sunrise"),
        _minute_timestamp(F.col("sunset")).alias("sunset"),
        "rain_sum", "snowfall_sum", "temperature_2m_min", "temperature_2m_max",
        *((LANDING + ["line"]) if with_line else []),
    )


def unnest_forecast(forecast: DataFrame, with_line: bool = False) -> DataFrame:
    """One row per hour of each forecast response with usable hourly arrays."""
    parent, fields = FORECAST_HOURLY_NEEDED
    zipped = F.arrays_zip(*[F.col("_p")[parent][f].alias(f) for f in fields])
    rows = _exploded(classify(forecast, "hourly"), zipped, with_line)
    return rows.select(
        "request_id", "city", "latitude", "longitude",
        _minute_timestamp(F.col("time")).alias("time"),
        "weather_code", "rain", "temperature_2m", "cloud_cover",
        *((LANDING + ["line"]) if with_line else []),
    )


def flatten_current(forecast: DataFrame, with_line: bool = False) -> DataFrame:
    """One row per forecast response whose current record has the five needed keys."""
    parent, fields = FORECAST_CURRENT_NEEDED
    keep = ["request_id", "city", "latitude", "longitude"] + (LANDING if with_line else [])
    record = F.struct(*[F.col("_p")[parent][f].alias(f) for f in fields])
    rows = _only_usable(classify(forecast, "current"), record, keep)
    landing = [*LANDING, F.lit(1).alias("line")] if with_line else []
    return rows.select("request_id", "city", "latitude", "longitude", *[F.col(f"_v.{f}").alias(f) for f in fields], *landing)
