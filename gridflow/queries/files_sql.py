"""DuckDB SQL for the results of ``gridflow.queries.files``."""

from gridflow.queries.shared_sql import (
    CSV_FIELDS,
    CSV_RECORDS,
    IS_COMPLETE,
    LANDED_READINGS,
    READING_COLUMNS,
    parse_timestamp,
    nan_as_null,
    number,
)

CSV_SCAN_READINGS = f"SELECT * FROM {LANDED_READINGS}"

REJECTED_LINES = f"""
    SELECT file_id, 'malformed_line' AS reason, line AS rejected_text FROM {CSV_RECORDS} WHERE NOT well_formed
    UNION ALL
    SELECT file_id, 'bad_time', timestamp FROM {CSV_RECORDS}
    WHERE well_formed AND timestamp IS NOT NULL AND {parse_timestamp("timestamp")} IS NULL
"""

CSV_LOAD_REPORT = f"""
    WITH files AS (
        SELECT file_id, first_value(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS original
        FROM reading_files
    )
    SELECT file_id, count(well_formed) AS data_lines,
        count(*) FILTER (well_formed AND {IS_COMPLETE}) AS complete_lines,
        count(*) FILTER (well_formed AND NOT {IS_COMPLETE}) AS incomplete_lines,
        count(*) FILTER (NOT well_formed) AS malformed_lines,
        nullif(original, file_id) AS copy_of
    FROM files LEFT JOIN {CSV_RECORDS} USING (file_id) GROUP BY file_id, original
"""

CSV_INFER_TYPES = f"""
    WITH cells AS (
        SELECT unnest(string_split('{READING_COLUMNS}', ', ')) AS column_name, unnest(field) AS cell
        FROM {CSV_FIELDS} WHERE len(field) = 8
    )
    SELECT column_name, count(cell) AS present_values, count({number("cell")}) AS numeric_values,
        count({parse_timestamp("cell")}) AS time_values,
        CASE present_values WHEN 0 THEN 'string' WHEN numeric_values THEN 'double' WHEN time_values THEN 'timestamp'
            ELSE 'string' END AS inferred_type
    FROM (SELECT unnest(string_split('{READING_COLUMNS}', ', ')) AS column_name) LEFT JOIN cells USING (column_name)
    GROUP BY column_name
"""

CSV_WRITE_ONCE = f"""
    SELECT nullif(facility_name, '') AS facility_name, nullif(facility_code, '') AS facility_code,
        nullif(unit_code, '') AS unit_code, {nan_as_null("power_mw", "emissions_t")},
        nullif(timestamp, '') AS timestamp, {nan_as_null("lat", "lon")}
    FROM raw_readings
"""
