"""DuckDB SQL for the results of ``gridflow.queries.model``."""

from gridflow.queries.retrieval_sql import RETRIEVE_RAW_READINGS
from gridflow.queries.shared_sql import (
    LANDED_READINGS,
    MEASUREMENTS,
    READINGS,
    TRIMMED_LOG,
    UNIT_ROWS,
    clean,
    facilities,
    latest_reading_versions,
    with_event_time,
)

_FACILITIES = facilities("raw_readings")

FACILITY_DIMENSION = f"SELECT *, 'POINT(' || longitude || ' ' || latitude || ')' AS geometry_wkt FROM {_FACILITIES}"

UNIT_DIMENSION = f"SELECT DISTINCT unit_code, facility_code FROM {UNIT_ROWS}"

MEASUREMENT_FACT = f"SELECT * FROM {MEASUREMENTS}"

BUILD_MODEL = f"""
    SELECT 'raw_power_emissions' AS table_name, count(*) AS row_count FROM raw_readings
    UNION ALL SELECT 'facilities', count(*) FROM {_FACILITIES}
    UNION ALL SELECT 'facility_units', count(*) FROM ({UNIT_DIMENSION})
    UNION ALL SELECT 'power_emissions_measurements', count(*) FROM {MEASUREMENTS}
    UNION ALL SELECT 'mqtt_received_measurements', 0
    UNION ALL SELECT 'latest_facility_status', 0
"""

RESPONSES_TO_MODEL = f"""
    SELECT event_time, trim(facility_code, ' ') AS facility_code, trim(unit_code, ' ') AS unit_code,
        power_mw, emissions_t
    FROM {clean(f"({RETRIEVE_RAW_READINGS})")}
"""

DIMENSION_KEY_CONFLICTS = f"""
    SELECT dimension, code, count(*) AS variants
    FROM (
        SELECT 'facility' AS dimension, facility_code AS code FROM {_FACILITIES}
        UNION ALL SELECT 'unit', unit_code FROM ({UNIT_DIMENSION})
    )
    GROUP BY ALL HAVING variants > 1
"""

FACILITY_HISTORY = f"""
    WITH states AS (
        SELECT trim(facility_code, ' ') AS facility_code, event_time AS valid_from,
            min(struct_pack(facility_name := trim(facility_name, ' '), latitude := lat, longitude := lon)) AS state
        FROM {with_event_time("raw_readings")}
        WHERE facility_code IS NOT NULL AND facility_name IS NOT NULL AND isfinite(lat) AND isfinite(lon)
        GROUP BY 1, 2
    ), changes AS (
        SELECT * FROM states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY facility_code ORDER BY valid_from)
    )
    SELECT facility_code, valid_from,
        lead(valid_from) OVER (PARTITION BY facility_code ORDER BY valid_from) AS valid_to,
        state.facility_name, state.latitude, state.longitude
    FROM changes
"""

MEASUREMENT_UPSERT = f"""
    SELECT facility_code, unit_code, event_time,
        coalesce(c.power_mw, s.power_mw) AS power_mw, coalesce(c.emissions_t, s.emissions_t) AS emissions_t,
        CASE WHEN s.power_mw IS NULL THEN 'inserted'
            WHEN c.power_mw <> s.power_mw OR c.emissions_t <> s.emissions_t THEN 'updated'
            ELSE 'unchanged' END AS outcome
    FROM {READINGS} s FULL JOIN {latest_reading_versions(TRIMMED_LOG)} c USING (facility_code, unit_code, event_time)
"""

STREAM_MODEL_UPDATE = f"""
    SELECT *, false AS is_new FROM {_FACILITIES}
    UNION ALL SELECT *, true FROM ({facilities(LANDED_READINGS)} EXCEPT {_FACILITIES})
"""
