"""Reference SQL (DuckDB dialect) for the lake-wide jobs, over the raw tables as views.

A blank key of a reference list is a value like any other.
"""

SOURCE_FRESHNESS_SQL = """
WITH m AS (
    SELECT 'weather_hourly' AS source_table, max(ingested_at) AS last_loaded_at FROM weather_hourly
    UNION ALL SELECT 'weather_locations', max(ingested_at) FROM weather_locations
    UNION ALL SELECT 'rest_countries', max(ingested_at) FROM rest_countries
    UNION ALL SELECT 'world_bank_countries', max(ingested_at) FROM world_bank_countries
    UNION ALL SELECT 'world_bank_indicators', max(ingested_at) FROM world_bank_indicators),
a AS (SELECT *, (epoch_us(TIMESTAMP '2026-05-30 12:00:00') - epoch_us(last_loaded_at)) / 3600000000.0 AS age_hours FROM m)
SELECT source_table, last_loaded_at, age_hours,
       CASE WHEN last_loaded_at IS NULL THEN 'error' WHEN age_hours <= 24 THEN 'pass'
            WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM a"""

REFERENCE_LISTS_LOAD_SQL = """
SELECT 'weather_codes' AS list_name, 'weather_code' AS key_column, (SELECT count(*) FROM weather_codes) AS rows_loaded,
       (SELECT count(*) FROM (SELECT weather_code AS k FROM weather_codes WHERE weather_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM weather_codes WHERE weather_code IS NULL) AS null_keys
UNION ALL
SELECT 'country_code_crosswalk' AS list_name, 'world_bank_iso3' AS key_column, (SELECT count(*) FROM country_code_crosswalk) AS rows_loaded,
       (SELECT count(*) FROM (SELECT world_bank_iso3 AS k FROM country_code_crosswalk WHERE world_bank_iso3 IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM country_code_crosswalk WHERE world_bank_iso3 IS NULL) AS null_keys
UNION ALL
SELECT 'indicator_catalog' AS list_name, 'indicator_id' AS key_column, (SELECT count(*) FROM indicator_catalog) AS rows_loaded,
       (SELECT count(*) FROM (SELECT indicator_id AS k FROM indicator_catalog WHERE indicator_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM indicator_catalog WHERE indicator_id IS NULL) AS null_keys
UNION ALL
SELECT 'indicator_catalog' AS list_name, 'column_name' AS key_column, (SELECT count(*) FROM indicator_catalog) AS rows_loaded,
       (SELECT count(*) FROM (SELECT column_name AS k FROM indicator_catalog WHERE column_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM indicator_catalog WHERE column_name IS NULL) AS null_keys"""
