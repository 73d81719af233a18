"""Publish the models of both domains in the catalog: staging views, silver tables, gold tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..session import RunConfig, shared_folder
from ..sources import schemas
from ..sources.layers import Layers, raw_files
from ..sources.readers import LakeFolder
from .countries import models as countries
from .countries.pipeline import DEFAULT_AS_OF
from .weather import models as weather

log = logging.getLogger(__name__)

SILVER, GOLD = "silver", "gold"


@dataclass(frozen=True)
class Relation:
    """A view (``build`` gives its SQL) or a table (``build`` gives its rows) and the relations that it is built from."""

    layer: str
    name: str
    build: Callable[[], str | DataFrame]
    needs: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()


def _newest(source: str, columns: list[str], condition: str) -> str:
    return f"SELECT {', '.join(columns)} FROM {source} WHERE dt = (SELECT max(dt) FROM {source}) AND {condition}"


def staging_views(lake: LakeFolder, silver: str) -> list[Relation]:
    """The staging models as SQL over the raw files; namespace ``silver`` holds the views that others refer to."""
    raw = {name: raw_files(lake.path(name), schema) for name, schema in schemas.BRONZE.items()}
    version = ", ".join(weather.LOCATION_VERSION_ORDER)
    place = ", ".join(f"newest.{c}" for c in weather.CITY_COLUMNS if c != "city")
    indicators = ["CAST(year AS INT) AS year" if c == "year" else c for c in countries.INDICATOR_COLUMNS]
    registry = f"SELECT iso3 FROM `{silver}`.stg_world_bank_countries"
    return [
        Relation(SILVER, "stg_weather_hourly", lambda: (
            "SELECT city, latitude, longitude, observed_at, temperature_2m AS temperature_c, relative_humidity_2m AS relative_humidity_pct, "
            "precipitation AS precipitation_mm, wind_speed_10m AS wind_speed_kmh, CAST(weather_code AS INT) AS weather_code, "
            f"ingested_at, dt FROM {raw['weather_hourly']}")),
        Relation(SILVER, "stg_weather_locations", lambda: (
            f"SELECT city, {place} FROM (SELECT city, max(struct({version})) AS newest FROM {raw['weather_locations']} GROUP BY city)")),
        Relation(SILVER, "stg_rest_countries", lambda: _newest(
            raw["rest_countries"], countries.REST_COUNTRIES_COLUMNS, "alpha_3 IS NOT NULL")),
        Relation(SILVER, "stg_world_bank_countries", lambda: _newest(
            raw["world_bank_countries"], countries.WORLD_BANK_COUNTRY_COLUMNS, "NOT is_aggregate")),
        Relation(SILVER, "stg_world_bank_indicators", lambda: _newest(
            raw["world_bank_indicators"], indicators, f"country_iso3 IN ({registry})"), ("stg_world_bank_countries",)),
    ]


def model_tables(spark: SparkSession, lake: LakeFolder, layers: Layers, config: RunConfig) -> list[Relation]:
    """Reference lists and models, each built from what is already published."""
    def silver(name: str) -> DataFrame:
        return layers.read(SILVER, name)

    def catalog_columns():
        return countries.indicator_columns(silver("indicator_catalog"))

    return [
        *(Relation(SILVER, name, lambda name=name: lake.seed(spark, name)) for name in schemas.REFERENCE_LISTS),
        Relation(SILVER, "country_reconciliation", lambda: countries.reconcile_countries(
            silver("stg_world_bank_countries"), silver("stg_rest_countries"), silver("country_code_crosswalk")),
            ("stg_world_bank_countries", "stg_rest_countries", "country_code_crosswalk")),
        Relation(SILVER, "weather_hourly", lambda: weather.hourly_from_staged(silver("stg_weather_hourly"), silver("weather_codes")),
                 ("stg_weather_hourly", "weather_codes"), ("observed_date",), tuple(weather.HOURLY_KEYS)),
        Relation(GOLD, "weather_daily", lambda: weather.daily_rollup(silver("weather_hourly"), silver("weather_codes")),
                 ("weather_hourly", "weather_codes"), ("observed_date",), ("city",)),
        Relation(GOLD, "city_dimension", lambda: weather.city_dimension(silver("stg_weather_locations")), ("stg_weather_locations",)),
        Relation(GOLD, "country_dimension", lambda: countries.country_dimension(silver("country_reconciliation")),
                 ("country_reconciliation",)),
        Relation(GOLD, "country_indicators_yearly", lambda: countries.country_indicators_yearly(
            silver("country_reconciliation"), silver("stg_world_bank_indicators"), catalog_columns()),
            ("country_reconciliation", "stg_world_bank_indicators", "indicator_catalog")),
        Relation(GOLD, "indicator_coverage", lambda: countries.indicator_coverage(
            layers.read(GOLD, "country_indicators_yearly"), silver("indicator_catalog"), catalog_columns(), config.reference_date(),
            config.publication_lag_years, config.coverage_window_years), ("country_indicators_yearly", "indicator_catalog")),
    ]


def publish(layers: Layers, relations: list[Relation]) -> list[tuple[str, str, str, int]]:
    """Publish ``relations`` in order; returns namespace, name, kind and number of rows of each.

    One that can't be built is logged and left as it was, and with it those
    built from it; all others are published.
    """
    done, failed = [], set()
    for relation in relations:
        if failed.intersection(relation.needs):
            log.error("%s is not published: it needs %s", relation.name, ", ".join(sorted(failed.intersection(relation.needs))))
            failed.add(relation.name)
            continue
        try:
            built = relation.build()
            if isinstance(built, str):
                layers.publish_view(built, relation.layer, relation.name)
            else:
                layers.publish_table(built, relation.layer, relation.name, relation.partition_by, relation.cluster_by)
            rows = layers.read(relation.layer, relation.name).count()
        except Exception:  # whatever stops one relation must not stop the others
            log.exception("%s is not published", relation.name)
            failed.add(relation.name)
            continue
        done.append((f"{layers.prefix}{relation.layer}", relation.name, "view" if isinstance(built, str) else "table", rows))
    return done


def publish_lakehouse_layers(spark: SparkSession, lake_dir: str, prefix: str = "dev_") -> DataFrame:
    """Publish both domains in namespaces ``prefix + layer``; returns a row for each relation with its number of rows.

    A second run replaces every relation. Failed data checks withhold nothing.
    """
    lake, layers = LakeFolder(lake_dir), Layers(spark, f"{shared_folder(spark)}/lakestrata-layers", prefix)
    views = staging_views(lake, layers.namespace(SILVER))
    published = publish(layers, views + model_tables(spark, lake, layers, RunConfig(as_of=DEFAULT_AS_OF)))
    return spark.createDataFrame(published, "namespace string, relation string, kind string, row_count long")
