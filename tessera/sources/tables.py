"""Typed readers for the study tables.

Each raw table is read with an explicit schema, so a file whose inferred types drift (a column
that arrives as strings in one year) fails loudly instead of silently changing types downstream.
Tables live as ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_I, _L, _D, _S = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCIDENT_CODE_COLUMNS = [
    "police_force", "accident_severity", "number_of_vehicles", "number_of_casualties", "day_of_week",
    "local_authority_district", "road_type", "speed_limit", "junction_detail", "light_conditions",
    "weather_conditions", "road_surface_conditions", "urban_or_rural_area",
]

SCHEMAS: dict[str, T.StructType] = {
    "accidents": _schema(
        ("accident_index", _S), ("longitude", _D), ("latitude", _D), ("police_force", _I),
        ("accident_severity", _I), ("number_of_vehicles", _I), ("number_of_casualties", _I),
        ("accident_date", _S), ("day_of_week", _I), ("accident_time", _S),
        ("local_authority_district", _I), ("local_authority_highway", _S), ("road_type", _I),
        ("speed_limit", _I), ("junction_detail", _I), ("light_conditions", _I),
        ("weather_conditions", _I), ("road_surface_conditions", _I), ("urban_or_rural_area", _I),
        ("report_year", _I),
    ),
    "casualties": _schema(
        ("accident_index", _S), ("vehicle_reference", _I), ("casualty_reference", _I),
        ("casualty_class", _I), ("sex_of_casualty", _I), ("age_of_casualty", _I),
        ("age_band_of_casualty", _I), ("casualty_severity", _I), ("casualty_type", _I),
    ),
    "vehicles": _schema(
        ("accident_index", _S), ("vehicle_reference", _I), ("vehicle_type", _I), ("sex_of_driver", _I),
        ("age_of_driver", _I), ("age_of_vehicle", _I), ("engine_capacity_cc", _I),
        ("first_point_of_impact", _I), ("journey_purpose", _I),
    ),
    "codebook": _schema(("variable", _S), ("code", _I), ("label", _S)),
    "provinces": _schema(
        ("region_code", _S), ("country_code", _S), ("region_name", _S), ("population", _L),
        ("gdp_per_capita", _D), ("rural_pct", _D), ("very_urban_pct", _D), ("case_region_code", _I),
    ),
    "weather_daily": _schema(
        ("obs_date", _S), ("region_code", _S), ("relative_humidity_surface", _D), ("solar_radiation", _D),
        ("surface_pressure", _D), ("temperature_above_ground", _D), ("total_precipitation", _D),
        ("uv_index", _D), ("wind_speed", _D),
    ),
    "case_reports": _schema(
        ("report_date", _S), ("region_code", _I), ("region_name", _S), ("confirmed_addition", _L),
        ("confirmed_cumulative", _L), ("hospitalized_addition", _L), ("hospitalized_cumulative", _L),
        ("deceased_addition", _L), ("deceased_cumulative", _L), ("loaded_at", T.TimestampType()),
    ),
    "lesion_images": _schema(
        ("image_id", _S), ("image_name", _S),
        ("acquisition", _schema(("pixels_x", _I), ("pixels_y", _I))),
        ("red", T.ArrayType(T.ShortType())), ("green", T.ArrayType(T.ShortType())),
        ("blue", T.ArrayType(T.ShortType())), ("mask", T.ArrayType(T.ByteType())),
    ),
    "lesion_labels": _schema(
        ("image_id", _S), ("split", _S), ("melanoma", _D), ("seborrheic_keratosis", _D),
    ),
    "tweets": _schema(
        ("tweet_id", _L), ("task", _S), ("split", _S), ("line_no", _L), ("text", _S), ("label", _I),
    ),
    "annotations": _schema(("tweet_id", _L), ("rater", _S), ("label", _I)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one study table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
