"""Reference SQL (DuckDB dialect) stating what the weather queries return.

Each constant is a standalone query over the raw tables registered as views
under their own names (``weather_hourly``, ``weather_locations``,
``weather_codes``). Tests run these in DuckDB and compare with the Spark jobs.
The daily summary and what is built on it are tested on rows worked out by hand.
"""

from __future__ import annotations


def _hourly(where: str = "TRUE") -> str:
    """Deduplicated, decoded hourly rows from raw rows satisfying ``where``."""
    return f"""
    SELECT r.city, r.latitude, r.longitude, r.observed_at, CAST(r.observed_at AS DATE) AS observed_date,
           r.temperature_2m AS temperature_c, r.relative_humidity_2m AS relative_humidity_pct,
           r.precipitation AS precipitation_mm, r.wind_speed_10m AS wind_speed_kmh,
           CAST(r.weather_code AS INTEGER) AS weather_code, c.description AS weather_description, r.ingested_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY city, observed_at
            ORDER BY ingested_at DESC, dt DESC, temperature_2m DESC NULLS LAST, relative_humidity_2m DESC NULLS LAST,
                     precipitation DESC NULLS LAST, wind_speed_10m DESC NULLS LAST, weather_code DESC NULLS LAST,
                     latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
        FROM weather_hourly
        WHERE observed_at IS NOT NULL AND ({where})
    ) AS r
    LEFT JOIN weather_codes AS c ON CAST(r.weather_code AS INTEGER) = c.weather_code
    WHERE r.rn = 1"""


_UPSERT = """
    SELECT * FROM {target} AS t
    WHERE NOT EXISTS (SELECT 1 FROM {batch} AS b WHERE b.city = t.city AND b.observed_at = t.observed_at)
    UNION ALL
    SELECT * FROM {batch}"""

_LOCATIONS = """
    SELECT city, state, region, latitude, longitude
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY city
            ORDER BY dt DESC, ingested_at DESC, state DESC NULLS LAST, region DESC NULLS LAST,
                     latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
        FROM weather_locations
    ) WHERE rn = 1"""

CUT = "2026-05-20"
BACKFILL_START, BACKFILL_END = "2026-05-10", "2026-05-12"

STG_WEATHER_HOURLY_SQL = """
SELECT city, latitude, longitude, observed_at, temperature_2m AS temperature_c,
       relative_humidity_2m AS relative_humidity_pct, precipitation AS precipitation_mm,
       wind_speed_10m AS wind_speed_kmh, CAST(weather_code AS INTEGER) AS weather_code, ingested_at, dt
FROM weather_hourly"""

STG_WEATHER_LOCATIONS_SQL = _LOCATIONS
CITY_DIMENSION_SQL = _LOCATIONS

WEATHER_HOURLY_FIRST_BUILD_SQL = _hourly()
_PRIOR_WHERE = f"dt <= '{CUT}'"
_PRIOR_HOURLY = f"t0 AS ({_hourly(_PRIOR_WHERE)})"

WEATHER_HOURLY_LOOKBACK_RUN_SQL = f"""
WITH {_PRIOR_HOURLY},
bound AS (SELECT strftime(max(observed_date) - INTERVAL 3 DAY, '%Y-%m-%d') AS b FROM t0),
batch AS ({_hourly("dt >= (SELECT b FROM bound)")})
{_UPSERT.format(target='t0', batch='batch')}"""

WEATHER_HOURLY_BACKFILL_RUN_SQL = f"""
WITH {_PRIOR_HOURLY},
batch AS ({_hourly(f"dt BETWEEN '{BACKFILL_START}' AND '{BACKFILL_END}'")})
{_UPSERT.format(target='t0', batch='batch')}"""

CHECK_ONE_ROW_PER_CITY_HOUR_SQL = f"""
WITH h AS ({WEATHER_HOURLY_LOOKBACK_RUN_SQL})
SELECT city, observed_at, count(*) AS rows_found FROM h GROUP BY city, observed_at HAVING count(*) > 1"""

WEATHER_SOURCE_NOT_NULL_SQL = """
SELECT * FROM (
    SELECT 'weather_hourly' AS source_table, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS rows_failing FROM weather_hourly
    UNION ALL SELECT 'weather_hourly', 'observed_at', count(*) FILTER (WHERE observed_at IS NULL) FROM weather_hourly
    UNION ALL SELECT 'weather_hourly', 'dt', count(*) FILTER (WHERE dt IS NULL) FROM weather_hourly
    UNION ALL SELECT 'weather_locations', 'city', count(*) FILTER (WHERE city IS NULL) FROM weather_locations
    UNION ALL SELECT 'weather_locations', 'dt', count(*) FILTER (WHERE dt IS NULL) FROM weather_locations
) WHERE rows_failing > 0"""

BRONZE_REPEATED_CITY_HOURS_SQL = """
SELECT city, observed_at, count(*) AS rows_found, count(DISTINCT ingested_at) AS ingestions,
       max(ingested_at) AS last_ingested_at
FROM weather_hourly GROUP BY city, observed_at HAVING count(*) > 1"""

CHECK_WEATHER_RANGES_SQL = f"""
SELECT * FROM ({_hourly()}) AS h
WHERE relative_humidity_pct < 0 OR relative_humidity_pct > 100 OR isnan(relative_humidity_pct)
   OR temperature_c < -60 OR temperature_c > 60 OR isnan(temperature_c)
   OR precipitation_mm < 0 OR isnan(precipitation_mm)
   OR wind_speed_kmh < 0 OR isnan(wind_speed_kmh)"""

CHECK_WEATHER_CODE_KNOWN_SQL = f"""
SELECT weather_code, count(*) AS rows_found FROM ({_hourly()}) AS h
WHERE weather_code IS NOT NULL AND weather_code NOT IN (SELECT weather_code FROM weather_codes)
GROUP BY weather_code"""

CHECK_CITY_REGION_VALUES_SQL = f"""
SELECT region, count(*) AS rows_found FROM ({_LOCATIONS})
WHERE region IS NOT NULL AND region NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul')
GROUP BY region"""

CHECK_CITY_DIMENSION_KEYS_SQL = f"""
WITH s AS ({_LOCATIONS})
SELECT * FROM (SELECT 'city_not_null' AS check_name, CAST(NULL AS VARCHAR) AS city, count(*) AS rows_found
               FROM s WHERE city IS NULL) WHERE rows_found > 0
UNION ALL SELECT 'city_unique', city, count(*) FROM s WHERE city IS NOT NULL GROUP BY city HAVING count(*) > 1
UNION ALL SELECT 'state_not_null', city, count(*) FROM s WHERE state IS NULL GROUP BY city
UNION ALL SELECT 'region_not_null', city, count(*) FROM s WHERE region IS NULL GROUP BY city"""

LATE_READING_AUDIT_SQL = """
WITH r AS (SELECT dt, city, date_diff('day', CAST(observed_at AS DATE), CAST(dt AS DATE)) AS lateness
           FROM weather_hourly WHERE observed_at IS NOT NULL)
SELECT dt, count(*) AS rows_loaded, count(*) FILTER (WHERE lateness > 3) AS late_rows,
       CAST(max(lateness) AS INTEGER) AS max_lateness_days,
       count(DISTINCT city) FILTER (WHERE lateness > 3) AS late_cities
FROM r GROUP BY dt"""

CITY_LOCATION_CHANGES_SQL = """
WITH v AS (SELECT city, count(DISTINCT (state, region, latitude, longitude)) AS versions,
                  count(DISTINCT dt) AS snapshots, min(dt) AS first_dt, max(dt) AS last_dt
           FROM weather_locations GROUP BY city)
SELECT city, snapshots, versions, first_dt, last_dt FROM v WHERE versions > 1"""
