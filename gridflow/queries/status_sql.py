"""DuckDB SQL for the results of ``gridflow.queries.status``."""

from gridflow.queries.shared_sql import (
    DATED_LOG,
    DISPLAY_ORDER,
    LOG,
    LOG_WITH_ACCEPTED,
    STATUS,
    STATUS_COLUMNS,
    TRIMMED_LOG,
    latest,
)

LATEST_STATUS = f"SELECT * FROM {STATUS}"

STREAM_LATEST_STATUS = LATEST_STATUS

LATEST_STATUS_VIEW = f"SELECT {STATUS_COLUMNS}, geometry.x AS geometry_x, geometry.y AS geometry_y FROM {latest(LOG)}"

LATEST_STATUS_ONE_ROW = f"""
    SELECT {STATUS_COLUMNS}, received_at, count(*) OVER (PARTITION BY facility_code) AS tied_rows
    FROM {latest(LOG)}
    QUALIFY row_number() OVER (PARTITION BY facility_code ORDER BY received_at DESC, {DISPLAY_ORDER}) = 1
"""

LATEST_TIMES = f"""
    SELECT facility_code, max(event_time) AS latest_time,
        ((SELECT epoch_us(max(received_at)) FROM received_log) - epoch_us(max(event_time))) / 1e6 AS age_seconds
    FROM {LOG} GROUP BY 1
"""

FACILITY_CURRENT_OUTPUT = f"""
    WITH latest_of_unit AS (
        SELECT * FROM {TRIMMED_LOG} WHERE isfinite(power_mw) AND isfinite(emissions_t)
        QUALIFY row_number() OVER (
            PARTITION BY facility_code, unit_code
            ORDER BY event_time DESC, received_at DESC, power_mw DESC, emissions_t DESC) = 1
    )
    SELECT facility_code, count(*) AS unit_count, sum(power_mw) AS power_mw, sum(emissions_t) AS emissions_t,
        min(event_time) AS oldest_time, max(event_time) AS newest_time
    FROM latest_of_unit GROUP BY 1
"""

STATUS_HISTORY_DAILY = f"""
    WITH known AS (
        SELECT * FROM (SELECT DISTINCT CAST(received_at AS DATE) AS as_of_date FROM {LOG})
        JOIN {DATED_LOG} ON CAST(received_at AS DATE) <= as_of_date
        QUALIFY event_time = max(event_time) OVER (PARTITION BY as_of_date, facility_code)
    )
    SELECT as_of_date, facility_code, event_time AS latest_time, count(*) AS status_rows,
        max(power_mw) FILTER (isfinite(power_mw)) AS max_power_mw
    FROM known GROUP BY ALL
"""

LATEST_STATUS_MERGE = f"SELECT * FROM {latest(LOG_WITH_ACCEPTED)}"
