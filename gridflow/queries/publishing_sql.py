"""DuckDB SQL for the results of ``gridflow.queries.publishing``."""

from gridflow.queries.shared_sql import (
    EVENT_ORDER,
    IS_COMPLETE,
    LANDED_READINGS,
    LOG,
    clean,
    latest,
    with_event_time,
)


def _json_number(value: str) -> str:
    """Return SQL that formats a number as Spark does, with scientific notation for very small or large values."""
    return rf"""CASE WHEN isinf({value}) THEN replace(CAST({value} AS VARCHAR), 'inf', '1e999')
        WHEN {value} = 0 OR (abs({value}) >= 1e-3 AND abs({value}) < 1e7) THEN CAST({value} AS VARCHAR)
        ELSE regexp_replace(printf('%.14E', {value}), '(\.\d+?)0*E\+?(-?)0*', '\1E\2') END"""


_ISO_TIMESTAMP = "replace(strftime(event_time + INTERVAL 10 HOUR, '%Y-%m-%dT%H:%M:%S.%f+10:00'), '.000000', '')"

_MESSAGE_COLUMNS = f"""
    facility_name, facility_code, unit_code, {_ISO_TIMESTAMP} AS timestamp, power_mw, emissions_t, lat, lon,
    concat(
        '{{"facility_name":', to_json(facility_name), ',"facility_code":', to_json(facility_code),
        ',"unit_code":', to_json(unit_code), ',"timestamp":', to_json({_ISO_TIMESTAMP}),
        ',"power_mw":', {_json_number("power_mw")}, ',"emissions_t":', {_json_number("emissions_t")},
        ',"lat":', {_json_number("lat")}, ',"lon":', {_json_number("lon")}, '}}') AS payload
"""

_PUBLISHABLE_READINGS = f"""(
    SELECT * FROM {with_event_time("raw_readings")}
    WHERE {IS_COMPLETE} AND isfinite(power_mw) AND isfinite(emissions_t) AND isfinite(lat) AND isfinite(lon)
)"""

PUBLISH_FEED = f"SELECT row_number() OVER (ORDER BY {EVENT_ORDER}) - 1 AS seq, {_MESSAGE_COLUMNS} FROM {_PUBLISHABLE_READINGS}"

PUBLISH_UNDELIVERED = f"""
    SELECT row_number() OVER (ORDER BY {EVENT_ORDER}) - 1 AS seq, *
    FROM (
        SELECT DISTINCT facility_name, facility_code, unit_code, event_time, power_mw, emissions_t, lat, lon
        FROM {_PUBLISHABLE_READINGS} ANTI JOIN {LOG} USING (facility_code, unit_code, event_time, power_mw, emissions_t)
    )
"""

STREAM_BROKER_PUBLISH = f"""
    SELECT facility_code, unit_code, event_time, power_mw, emissions_t,
        CASE WHEN strlen(facility_name) > 255 THEN 'failed' ELSE 'sent' END AS outcome,
        CASE WHEN outcome = 'failed' THEN 'too_large' END AS error
    FROM {with_event_time(LANDED_READINGS)} WHERE {IS_COMPLETE}
"""

PUBLISH_FIRST_MESSAGES = f"SELECT * FROM ({PUBLISH_FEED}) ORDER BY seq LIMIT 300"

STREAM_PUBLISH_FILES = f"SELECT {_MESSAGE_COLUMNS} FROM {with_event_time(LANDED_READINGS)} WHERE {IS_COMPLETE}"

STREAM_FEED_ROUND_TRIP = f"""
    SELECT facility_name, facility_code, unit_code, event_time, power_mw, emissions_t, lat AS latitude, lon AS longitude
    FROM {latest(clean("raw_readings"))}
"""
