"""DuckDB SQL for the results of ``gridflow.queries.retrieval``."""

from gridflow.queries.shared_sql import (
    CATALOGUE,
    IN_WEEK,
    READING_COLUMNS,
    facilities,
    parse_timestamp,
    json_object,
    number,
)


def _last(responses: str) -> str:
    return f"""(
        SELECT * FROM {responses} WHERE facility_code IS NOT NULL AND metric IN ('power', 'emissions')
        QUALIFY row_number() OVER (PARTITION BY facility_code, metric ORDER BY fetched_at DESC, response_id DESC) = 1
    )"""


def _parse_responses(responses: str) -> str:
    return f"""(
        SELECT *, json_extract(document, '$.data[0].results[*]') AS series,
            CASE WHEN status_code IN (400, 401, 403, 404, 416, 422, 500) THEN 'error_status'
                WHEN document IS NULL THEN 'bad_body'
                WHEN json_type(document, '$.data[0].results[0]') IS DISTINCT FROM 'OBJECT' THEN 'no_series'
            END AS reason
        FROM (SELECT *, {json_object("body")} AS document FROM {responses})
    )"""


def _explode_series(responses: str) -> str:
    return f"""(
        SELECT * EXCLUDE (unit), json_extract_string(unit, '$.columns.unit_code') AS unit_code,
            json_extract(unit, '$.data[*]') AS points
        FROM (
            SELECT response_id, facility_code, metric, len(series) AS series_count,
                CAST(generate_subscripts(series, 1) - 1 AS INTEGER) AS series_no, unnest(series) AS unit
            FROM {_parse_responses(responses)} WHERE reason IS NULL
        )
    )"""


def _explode_points(responses: str) -> str:
    return f"""(
        SELECT * EXCLUDE (pair), pair[1] AS timestamp, {parse_timestamp("pair[1]")} AS event_time,
            {number("pair[2]")} AS metric_value
        FROM (
            SELECT response_id, facility_code, metric, series_no,
                CAST(generate_subscripts(points, 1) - 1 AS INTEGER) AS point_no,
                unit_code, json_extract_string(unnest(points), ['$[0]', '$[1]']) AS pair
            FROM {_explode_series(responses)}
        )
    )"""


def _pair_by_position(responses: str) -> str:
    return f"""(
        WITH firsts AS (SELECT * FROM {_explode_points(responses)} WHERE series_no = 0)
        SELECT facility_code, p.unit_code, p.metric_value AS power_mw, e.metric_value AS emissions_t, p.timestamp,
            coalesce(p.event_time = e.event_time, false) AS aligned
        FROM firsts p JOIN firsts e USING (facility_code, point_no)
        WHERE p.metric = 'power' AND e.metric = 'emissions'
    )"""


def _select_raw_readings(responses: str) -> str:
    return f"SELECT {READING_COLUMNS} FROM {_pair_by_position(responses)} JOIN {CATALOGUE} USING (facility_code)"


def _select_raw_readings_for_week(week_start: str) -> str:
    week_responses = f"""(
        SELECT * FROM period_responses
        WHERE period_start = TIMESTAMPTZ '{week_start}Z' AND period_end = period_start + INTERVAL 168 HOUR
    )"""
    return f"SELECT TIMESTAMP '{week_start}' AS period_start, * FROM ({_select_raw_readings(_last(week_responses))})"


_LAST_RESPONSES = _last("metric_responses")
_SERIES = _explode_series(_LAST_RESPONSES)
_POINTS = _explode_points(_LAST_RESPONSES)
_POSITIONAL_PAIRS = _pair_by_position(_LAST_RESPONSES)

_REQUESTS = f"""(
    SELECT facility_code, unnest(['power', 'emissions']) AS metric, 'NEM' AS network_id, '5m' AS request_interval,
        '2026-05-09T00:00:00' AS date_start, '2026-05-16T00:00:00' AS date_end
    FROM {CATALOGUE}
)"""

CATALOGUE_FACILITIES = f"SELECT * FROM {CATALOGUE}"

CATALOGUE_COVERAGE = f"""
    WITH listed AS (SELECT DISTINCT trim(facility_code, ' ') AS code FROM {CATALOGUE}),
    reporting AS (
        SELECT trim(facility_code, ' ') AS code, count(*) AS row_count, count(DISTINCT trim(unit_code, ' ')) AS units
        FROM raw_readings WHERE facility_code IS NOT NULL GROUP BY 1
    )
    SELECT coalesce(l.code, r.code) AS facility_code,
        CASE WHEN l.code IS NULL THEN 'unlisted' WHEN r.code IS NULL THEN 'no_readings' ELSE 'covered' END AS coverage,
        coalesce(row_count, 0) AS reading_rows, coalesce(units, 0) AS unit_count
    FROM listed l FULL JOIN reporting r ON l.code = r.code
"""

MISPLACED_FACILITIES = f"""
    SELECT f.*, lat AS listed_lat, lon AS listed_lon,
        2 * 6371000 * asin(sqrt(
            sin(radians(lat - latitude) / 2) ** 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ** 2)) AS distance_m
    FROM {facilities("raw_readings")} f JOIN {CATALOGUE} USING (facility_code)
    WHERE abs(lat) <= 90 AND abs(latitude) <= 90 AND abs(lon) <= 180 AND abs(longitude) <= 180 AND distance_m > 500
"""

FETCH_METRIC_RESPONSES = f"""
    SELECT r.*, status_code, body FROM {_REQUESTS} r LEFT JOIN {_LAST_RESPONSES} USING (facility_code, metric)
"""

UNANSWERED_REQUESTS = f"""
    SELECT r.*, CASE WHEN a.response_id IS NULL THEN 'no_response' ELSE a.reason END AS reason
    FROM {_REQUESTS} r LEFT JOIN {_parse_responses(_LAST_RESPONSES)} a USING (facility_code, metric)
    WHERE a.response_id IS NULL OR a.reason IS NOT NULL
"""

REJECTED_RESPONSES = f"""
    SELECT response_id, facility_code, metric, status_code, reason
    FROM {_parse_responses("metric_responses")} WHERE reason IS NOT NULL
"""

SERIES_POINTS = (
    f"SELECT * EXCLUDE (response_id, timestamp) FROM {_POINTS} WHERE {IN_WEEK}"
)

RETRIEVE_RAW_READINGS = _select_raw_readings(_LAST_RESPONSES)

RETRIEVE_PERIOD_READINGS = f"""
    {_select_raw_readings_for_week("2026-05-08 14:00:00")} UNION ALL {_select_raw_readings_for_week("2026-05-15 14:00:00")}
"""

APPLY_REFETCHES = f"""
    WITH points AS (
        SELECT p.*, fetched_at, false AS refetched FROM {_POINTS} p JOIN metric_responses USING (response_id)
        UNION ALL
        SELECT p.*, fetched_at, true FROM {_explode_points("period_responses")} p JOIN period_responses USING (response_id)
        WHERE epoch_us(event_time) >= epoch_us(period_start) AND epoch_us(event_time) < epoch_us(period_end)
    ), ranked AS (
        SELECT *, row_number() OVER (ORDER BY fetched_at, refetched, response_id, series_no, point_no) AS place
        FROM points
        WHERE metric IN ('power', 'emissions') AND facility_code IS NOT NULL AND unit_code IS NOT NULL
            AND event_time IS NOT NULL AND metric_value IS NOT NULL
    )
    SELECT facility_code, unit_code, event_time,
        arg_max(metric_value, place) FILTER (metric = 'power') AS power_mw,
        arg_max(metric_value, place) FILTER (metric = 'emissions') AS emissions_t,
        CASE WHEN bool_and(refetched) THEN 'inserted'
            WHEN [power_mw, emissions_t] IS NOT DISTINCT FROM [
                arg_max(metric_value, place) FILTER (metric = 'power' AND NOT refetched),
                arg_max(metric_value, place) FILTER (metric = 'emissions' AND NOT refetched)
            ] THEN 'unchanged'
            ELSE 'updated' END AS outcome
    FROM ranked GROUP BY facility_code, unit_code, event_time
"""

PAIR_ALL_UNITS_BY_TIME = f"""
    WITH last_points AS (
        SELECT * FROM {_POINTS}
        QUALIFY row_number() OVER (
            PARTITION BY facility_code, metric, unit_code, event_time ORDER BY series_no DESC, point_no DESC) = 1
    )
    SELECT facility_code, unit_code, event_time, facility_name,
        p.metric_value AS power_mw, e.metric_value AS emissions_t, lat, lon
    FROM last_points p JOIN last_points e USING (facility_code, unit_code, event_time)
    JOIN {CATALOGUE} USING (facility_code)
    WHERE p.metric = 'power' AND e.metric = 'emissions'
"""

PAIRING_AUDIT = f"""
    WITH firsts AS (SELECT * FROM {_SERIES} WHERE series_no = 0),
    misaligned AS (SELECT facility_code, count(*) AS pairs FROM {_POSITIONAL_PAIRS} WHERE NOT aligned GROUP BY 1)
    SELECT facility_code, len(p.points) AS power_points, len(e.points) AS emissions_points,
        coalesce(pairs, 0) AS misaligned_pairs, coalesce(p.unit_code = e.unit_code, false) AS same_unit,
        p.series_count - 1 AS ignored_series
    FROM firsts p JOIN firsts e USING (facility_code) LEFT JOIN misaligned USING (facility_code)
    WHERE p.metric = 'power' AND e.metric = 'emissions'
"""
