"""DuckDB SQL for the results of ``gridflow.queries.dashboard``."""

from gridflow.queries.shared_sql import (
    ACCEPTED_MESSAGES,
    DISPLAY_ORDER,
    LOG_WITH_ACCEPTED,
    STATUS,
    STATUS_COLUMNS,
    facilities,
    latest,
)

_PLACEHOLDERS = f"""(
    SELECT facility_name, facility_code, NULL::VARCHAR AS unit_code, NULL::TIMESTAMP AS event_time,
        NULL::DOUBLE AS power_mw, NULL::DOUBLE AS emissions_t, latitude, longitude
    FROM {facilities("raw_readings")} ORDER BY facility_code, facility_name, latitude, longitude LIMIT 300
)"""

_POSITION = f"row_number() OVER (ORDER BY {DISPLAY_ORDER}) - 1 AS position"


def _escape_html(expr: str) -> str:
    return f"replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def _with_metric_labels(status_sql: str) -> str:
    return f"""(
        SELECT *, CASE WHEN isfinite(amount) THEN printf('%.3f %s', amount, unit) ELSE 'Waiting for stream' END AS label
        FROM (
            SELECT *, unnest(['Power', 'Emissions']) AS metric, unnest([power_mw, emissions_t]) AS amount,
                unnest(['MW', 't']) AS unit
            FROM {status_sql} WHERE isfinite(latitude) AND isfinite(longitude)
        )
    )"""


DASHBOARD_REFRESH = f"""
    WITH status AS {STATUS}
    SELECT {_POSITION}, *, count(*) OVER () AS rows_shown
    FROM (SELECT * FROM status UNION ALL SELECT * FROM {_PLACEHOLDERS} WHERE NOT EXISTS (SELECT 1 FROM status))
"""

DASHBOARD_COLD_START = f"SELECT *, facility_name || ' | Waiting for stream' AS tooltip FROM {_PLACEHOLDERS}"

STREAM_DASHBOARD_SERVING = f"""
    SELECT {STATUS_COLUMNS}, count(*) OVER () AS rows_shown,
        avg(latitude) FILTER (isfinite(latitude)) OVER () AS centre_lat,
        avg(longitude) FILTER (isfinite(longitude)) OVER () AS centre_lon
    FROM {latest(ACCEPTED_MESSAGES)}
"""

STATUS_PREVIEW = f"SELECT {_POSITION}, * FROM {STATUS} ORDER BY 1 LIMIT 30"

MAP_VIEWPORT = f"""
    SELECT CASE WHEN count(*) = 0 THEN -25.0 ELSE avg(latitude) FILTER (isfinite(latitude)) END AS centre_lat,
        CASE WHEN count(*) = 0 THEN 134.0 ELSE avg(longitude) FILTER (isfinite(longitude)) END AS centre_lon,
        CASE WHEN count(*) = 0 THEN 4 ELSE 5 END AS zoom, count(*) AS rows_shown
    FROM {STATUS}
"""

STREAM_SWITCH_METRIC = f"""
    SELECT metric, facility_code, unit_code, event_time, latitude, longitude,
        CASE WHEN isfinite(amount) THEN amount END AS metric_value,
        label, concat(facility_name, ' | ', label) AS tooltip
    FROM {_with_metric_labels(latest(LOG_WITH_ACCEPTED))}
"""

MAP_MARKERS = f"""
    SELECT metric, facility_code, unit_code, latitude, longitude, label, concat(facility_name, ' | ', label) AS tooltip,
        concat(
            '<b>', {_escape_html("facility_name")}, '</b><br>Facility code: ', {_escape_html("facility_code")},
            '<br>Unit code: ', {_escape_html("unit_code")}, '<br>Latest time: ',
            replace(strftime(event_time + INTERVAL 10 HOUR, '%Y-%m-%dT%H:%M:%S.%f+10:00'), '.000000', ''),
            '<br>', metric, ': ', label) AS popup_html
    FROM {_with_metric_labels(STATUS)}
"""

MAP_GRID_CELLS = f"""
    SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
        count(*) AS markers, count(DISTINCT facility_code) AS facilities,
        avg(latitude) AS centre_lat, avg(longitude) AS centre_lon,
        sum(power_mw) FILTER (isfinite(power_mw)) AS power_mw,
        sum(emissions_t) FILTER (isfinite(emissions_t)) AS emissions_t
    FROM (SELECT DISTINCT * FROM {STATUS})
    WHERE isfinite(latitude) AND isfinite(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY 1, 2
"""
