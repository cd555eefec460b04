"""DuckDB SQL for the results of ``gridflow.queries.deliveries``."""

from gridflow.queries.shared_sql import (
    CATALOGUE,
    DATED_LOG,
    LOG,
    MEASUREMENTS,
    STATUS_COLUMNS,
    TRIMMED_LOG,
)

DELIVERY_RECONCILIATION = f"""
    WITH kept AS (SELECT DISTINCT facility_code, unit_code, event_time, true AS is_stored FROM {MEASUREMENTS}),
    seen AS (SELECT facility_code, unit_code, event_time, count(*) AS copies FROM {TRIMMED_LOG} GROUP BY ALL)
    SELECT facility_code, count(is_stored) AS stored_keys, count(copies) FILTER (is_stored) AS delivered_keys,
        count(*) FILTER (copies IS NULL) AS missing_keys, count(*) FILTER (is_stored IS NULL) AS unexpected_keys,
        CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS repeated_deliveries
    FROM kept FULL JOIN seen USING (facility_code, unit_code, event_time) GROUP BY 1
"""

LATE_ARRIVALS = f"""
    WITH arrivals AS (
        SELECT facility_code, max(epoch_us(event_time)) OVER (
            PARTITION BY facility_code ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - epoch_us(event_time) AS behind
        FROM {DATED_LOG}
    )
    SELECT facility_code, count(*) AS deliveries, count(*) FILTER (behind > 0) AS late_deliveries,
        max(behind) FILTER (behind > 0) / 1e6 AS max_behind_seconds
    FROM arrivals GROUP BY 1
"""

FACILITY_CODE_VARIANTS = """
    SELECT facility_code, first_value(facility_code) OVER (
        PARTITION BY lower(trim(facility_code, ' ' || chr(9))) ORDER BY row_count DESC, facility_code
    ) AS usual_code, row_count
    FROM (SELECT facility_code, count(*) AS row_count FROM received_log GROUP BY 1)
    QUALIFY facility_code <> usual_code
"""

STREAM_DROP_REPLAYS = f"SELECT DISTINCT {STATUS_COLUMNS} FROM {LOG}"

STREAM_UNLISTED_FACILITIES = f"""
    SELECT received_at, event_time, l.facility_code, unit_code, l.facility_name, c.facility_name AS listed_name,
        CASE WHEN c.facility_code IS NULL THEN 'unlisted' ELSE 'other_name' END AS issue
    FROM {LOG} l LEFT JOIN {CATALOGUE} c ON trim(l.facility_code, ' ') = c.facility_code
    WHERE c.facility_code IS NULL OR trim(l.facility_name, ' ') <> trim(c.facility_name, ' ')
"""

STREAM_REPORTING_SESSIONS = f"""
    WITH steps AS (
        SELECT facility_code, event_time,
            event_time - lag(event_time) OVER (PARTITION BY facility_code ORDER BY event_time) AS pause
        FROM {DATED_LOG}
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE) OVER (
            PARTITION BY facility_code ORDER BY event_time) AS session_no
        FROM steps
    )
    SELECT facility_code, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS deliveries
    FROM numbered GROUP BY facility_code, session_no
"""
