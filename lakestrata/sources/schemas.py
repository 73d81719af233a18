"""Declared schemas of the raw ("bronze") sources and the reference lists.

Raw sources are read with these schemas rather than by inference, so a
partition column such as ``dt`` stays text and timestamps stay zone-less.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()
_TEXT_LIST = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WEATHER_HOURLY = _struct(
    ("city", _S), ("latitude", _D), ("longitude", _D), ("observed_at", _TS),
    ("temperature_2m", _D), ("relative_humidity_2m", _D), ("precipitation", _D),
    ("wind_speed_10m", _D), ("weather_code", _L), ("ingested_at", _TS), ("dt", _S),
)

WEATHER_LOCATIONS = _struct(
    ("city", _S), ("state", _S), ("region", _S), ("latitude", _D), ("longitude", _D),
    ("ingested_at", _TS), ("dt", _S),
)

REST_COUNTRIES = _struct(
    ("alpha_3", _S), ("alpha_2", _S), ("numeric_code", _S), ("name_common", _S),
    ("name_official", _S), ("region", _S), ("subregion", _S), ("population", _L),
    ("area_km2", _D), ("capital", _S), ("currencies", _TEXT_LIST), ("languages", _TEXT_LIST),
    ("timezones", _TEXT_LIST), ("un_member", _B), ("sovereign", _B), ("disputed", _B),
    ("iso_status", _S), ("latitude", _D), ("longitude", _D), ("ingested_at", _TS), ("dt", _S),
)

WORLD_BANK_COUNTRIES = _struct(
    ("iso3", _S), ("iso2", _S), ("name", _S), ("region", _S), ("income_level", _S),
    ("lending_type", _S), ("capital_city", _S), ("latitude", _D), ("longitude", _D),
    ("is_aggregate", _B), ("ingested_at", _TS), ("dt", _S),
)

WORLD_BANK_INDICATORS = _struct(
    ("indicator_id", _S), ("indicator_name", _S), ("country_wb_code", _S), ("country_iso3", _S),
    ("country_name", _S), ("year", _L), ("value", _D), ("obs_status", _S),
    ("ingested_at", _TS), ("dt", _S),
)

WEATHER_CODES = _struct(("weather_code", _I), ("description", _S))

COUNTRY_CODE_CROSSWALK = _struct(
    ("world_bank_iso3", _S), ("rest_countries_alpha_3", _S), ("reason", _S),
)

INDICATOR_CATALOG = _struct(
    ("indicator_id", _S), ("column_name", _S), ("description", _S), ("unit", _S),
    ("min_coverage_pct", _D),
)

# Raw sources, by their default table names.
BRONZE = {
    "weather_hourly": WEATHER_HOURLY,
    "weather_locations": WEATHER_LOCATIONS,
    "rest_countries": REST_COUNTRIES,
    "world_bank_countries": WORLD_BANK_COUNTRIES,
    "world_bank_indicators": WORLD_BANK_INDICATORS,
}

# Reference lists ("seeds") and their key columns.
REFERENCE_LISTS = {
    "weather_codes": (WEATHER_CODES, ("weather_code",)),
    "country_code_crosswalk": (COUNTRY_CODE_CROSSWALK, ("world_bank_iso3",)),
    "indicator_catalog": (INDICATOR_CATALOG, ("indicator_id", "column_name")),
}

#: Text columns of reference lists in which a blank means "none" and loads as NULL.
BLANK_MEANS_NONE = {"country_code_crosswalk": ("rest_countries_alpha_3",)}
