"""Reference SQL (DuckDB dialect) stating what the country queries return.

Each constant is a standalone query over the raw tables registered as views
under their own names. Indicator columns are looked up by their catalog
column name, so the queries do not depend on the catalog's ids. Coverage
percentages are rounded half away from zero in exact integer arithmetic.
"""

from __future__ import annotations

_STG_RC = """
    SELECT alpha_3, alpha_2, numeric_code, name_common, name_official, region, subregion, population, area_km2,
           capital, currencies, languages, timezones, un_member, sovereign, disputed, iso_status, latitude, longitude
    FROM rest_countries
    WHERE dt = (SELECT max(dt) FROM rest_countries) AND alpha_3 IS NOT NULL"""

_STG_WB = """
    SELECT iso3, iso2, name, region, income_level, lending_type, capital_city, latitude, longitude
    FROM world_bank_countries
    WHERE dt = (SELECT max(dt) FROM world_bank_countries) AND is_aggregate = FALSE"""

_STG_IND = f"""
    SELECT indicator_id, indicator_name, country_iso3, country_name, CAST(year AS INTEGER) AS year, value,
           obs_status, ingested_at
    FROM world_bank_indicators
    WHERE dt = (SELECT max(dt) FROM world_bank_indicators)
      AND country_iso3 IN (SELECT iso3 FROM ({_STG_WB}) WHERE iso3 IS NOT NULL)"""


STG_REST_COUNTRIES_SQL = _STG_RC
STG_WORLD_BANK_COUNTRIES_SQL = _STG_WB
STG_WORLD_BANK_INDICATORS_SQL = _STG_IND


LATEST_INDICATOR_VALUES_SQL = f"""
SELECT country_iso3, indicator_id, column_name, year, value FROM (
    SELECT i.country_iso3, i.indicator_id, c.column_name, i.year, i.value,
           row_number() OVER (PARTITION BY i.country_iso3, i.indicator_id ORDER BY i.year DESC, i.value DESC) AS rn
    FROM ({_STG_IND}) AS i JOIN indicator_catalog AS c ON i.indicator_id = c.indicator_id
    WHERE i.value IS NOT NULL)
WHERE rn = 1"""

COUNTRY_SOURCE_NOT_NULL_SQL = """
SELECT * FROM (
    SELECT 'rest_countries' AS source_table, 'alpha_3' AS column_name,
           count(*) FILTER (WHERE alpha_3 IS NULL AND iso_status IS NOT NULL AND iso_status <> 'unassigned') AS rows_failing
    FROM rest_countries
    UNION ALL SELECT 'rest_countries', 'name_common', count(*) FILTER (WHERE name_common IS NULL) FROM rest_countries
    UNION ALL SELECT 'rest_countries', 'dt', count(*) FILTER (WHERE dt IS NULL) FROM rest_countries
    UNION ALL SELECT 'world_bank_countries', 'iso3', count(*) FILTER (WHERE iso3 IS NULL) FROM world_bank_countries
    UNION ALL SELECT 'world_bank_countries', 'is_aggregate', count(*) FILTER (WHERE is_aggregate IS NULL) FROM world_bank_countries
    UNION ALL SELECT 'world_bank_countries', 'dt', count(*) FILTER (WHERE dt IS NULL) FROM world_bank_countries
    UNION ALL SELECT 'world_bank_indicators', 'indicator_id', count(*) FILTER (WHERE indicator_id IS NULL) FROM world_bank_indicators
    UNION ALL SELECT 'world_bank_indicators', 'country_wb_code', count(*) FILTER (WHERE country_wb_code IS NULL) FROM world_bank_indicators
    UNION ALL SELECT 'world_bank_indicators', 'year', count(*) FILTER (WHERE year IS NULL) FROM world_bank_indicators
    UNION ALL SELECT 'world_bank_indicators', 'dt', count(*) FILTER (WHERE dt IS NULL) FROM world_bank_indicators
) WHERE rows_failing > 0"""

CHECK_ISO_STATUS_VALUES_SQL = """
SELECT iso_status, count(*) AS rows_found FROM rest_countries
WHERE iso_status IS NOT NULL AND iso_status NOT IN ('official', 'user_assigned', 'unassigned')
GROUP BY iso_status"""

CHECK_INDICATOR_CATALOGUED_SQL = """
SELECT indicator_id, count(*) AS rows_found FROM world_bank_indicators
WHERE indicator_id IS NOT NULL AND indicator_id NOT IN (SELECT indicator_id FROM indicator_catalog)
GROUP BY indicator_id"""


CROSSWALK_RULE_USAGE_SQL = f"""
SELECT cw.world_bank_iso3, nullif(trim(cw.rest_countries_alpha_3), '') AS target, cw.reason,
       cw.world_bank_iso3 IN (SELECT iso3 FROM ({_STG_WB}) WHERE iso3 IS NOT NULL) AS in_registry,
       coalesce(nullif(trim(cw.rest_countries_alpha_3), '') IN (SELECT alpha_3 FROM ({_STG_RC})), FALSE)
           AS target_in_profiles
FROM country_code_crosswalk AS cw"""

INDICATOR_REVISIONS_SQL = """
WITH snaps AS (SELECT DISTINCT dt FROM world_bank_indicators WHERE dt IS NOT NULL ORDER BY dt DESC LIMIT 2),
new AS (SELECT max(dt) AS d FROM snaps), old AS (SELECT min(dt) AS d FROM snaps),
g AS (
    SELECT indicator_id, country_iso3, CAST(year AS INTEGER) AS year,
           max(value) FILTER (WHERE dt = (SELECT d FROM old)) AS previous_value,
           max(value) FILTER (WHERE dt = (SELECT d FROM new)) AS current_value,
           count(*) FILTER (WHERE dt = (SELECT d FROM old)) > 0 AS in_old,
           count(*) FILTER (WHERE dt = (SELECT d FROM new)) > 0 AS in_new
    FROM world_bank_indicators
    WHERE dt IN (SELECT dt FROM snaps) AND country_iso3 IS NOT NULL AND indicator_id IS NOT NULL AND year IS NOT NULL
      AND (SELECT count(*) FROM snaps) = 2
    GROUP BY indicator_id, country_iso3, year),
s AS (
    SELECT *, CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
                   WHEN previous_value IS DISTINCT FROM current_value THEN 'revised' END AS status
    FROM g)
SELECT indicator_id, country_iso3, year, previous_value, current_value, status FROM s WHERE status IS NOT NULL"""
