"""DuckDB SQL for the results of ``gridflow.queries.cleaning``."""

from gridflow.queries.shared_sql import (
    EVENT_ORDER,
    IS_COMPLETE,
    READING_COLUMNS,
    USABLE_MEASUREMENTS,
    clean,
    parse_timestamp,
)

CLEAN_READINGS = f"""
    SELECT facility_name, facility_code, unit_code, power_mw, emissions_t, event_time, lat, lon
    FROM {clean("raw_readings")}
"""

CLEANING_REPORT = f"""
    WITH classed AS (
        SELECT facility_code,
            CASE WHEN NOT {IS_COMPLETE} THEN 'incomplete'
                WHEN row_number() OVER (PARTITION BY {READING_COLUMNS}) > 1 THEN 'repeated'
                WHEN {parse_timestamp("timestamp")} IS NULL THEN 'bad_time'
                ELSE 'kept' END AS fate
        FROM raw_readings
    )
    SELECT facility_code, count(*) AS rows_in, count(*) FILTER (fate = 'incomplete') AS incomplete_rows,
        count(*) FILTER (fate = 'repeated') AS repeated_rows, count(*) FILTER (fate = 'bad_time') AS bad_time_rows,
        count(*) FILTER (fate = 'kept') AS kept_rows
    FROM classed GROUP BY facility_code
"""

READINGS_PREVIEW = f"""
    WITH numbered AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY {EVENT_ORDER}) - 1 AS seq,
            event_time, facility_name, facility_code, unit_code, power_mw, emissions_t
        FROM {clean("raw_readings")}
    )
    (SELECT 'head' AS side, * FROM numbered ORDER BY seq LIMIT 5)
    UNION ALL
    (SELECT 'tail' AS side, * FROM numbered ORDER BY seq DESC LIMIT 5)
"""

CONFLICTING_READINGS = f"""
    SELECT facility_code, unit_code, event_time, count(*) AS row_count,
        count(DISTINCT (power_mw, emissions_t)) AS versions,
        min(power_mw) AS min_power_mw, max(power_mw) AS max_power_mw,
        min(emissions_t) AS min_emissions_t, max(emissions_t) AS max_emissions_t
    FROM {USABLE_MEASUREMENTS} GROUP BY ALL HAVING versions > 1
"""

EMISSIONS_PROFILE = """
    SELECT count(*) AS value_count, avg(emissions_t) AS mean_t, stddev_samp(emissions_t) AS std_t,
        min(emissions_t) AS min_t, quantile_cont(emissions_t, 0.25) AS q25_t, quantile_cont(emissions_t, 0.5) AS q50_t,
        quantile_cont(emissions_t, 0.75) AS q75_t, max(emissions_t) AS max_t
    FROM raw_readings WHERE isfinite(emissions_t)
"""
