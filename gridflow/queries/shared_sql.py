"""Shared DuckDB SQL fragments. Timestamps are returned in UTC without a time zone."""

STATUS_COLUMNS = "facility_name, facility_code, unit_code, event_time, power_mw, emissions_t, latitude, longitude"
READING_COLUMNS = "facility_name, facility_code, unit_code, power_mw, emissions_t, timestamp, lat, lon"
DISPLAY_ORDER = "facility_name, facility_code, unit_code, power_mw, emissions_t, latitude, longitude"
EVENT_ORDER = "event_time, facility_code, unit_code, facility_name, power_mw, emissions_t, lat, lon"
IN_WEEK = "event_time >= TIMESTAMP '2026-05-08 14:00:00' AND event_time < TIMESTAMP '2026-05-15 14:00:00'"
SLOT = "time_bucket(INTERVAL 5 MINUTE, event_time)"


def parse_timestamp(text: str) -> str:
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""make_timestamp(epoch_us(TRY_CAST(CASE
        WHEN regexp_full_match({text}, '{datetime_pattern}(Z|[+-]\d\d:\d\d)') THEN {text}
        WHEN regexp_full_match({text}, '{datetime_pattern}') THEN {text} || 'Z' END AS TIMESTAMPTZ)))"""


def number(text: str) -> str:
    decimal_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({text}, '{decimal_pattern}') THEN TRY_CAST({text} AS DOUBLE) END"


def nan_as_null(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN NOT isnan({column}) THEN {column} END AS {column}"
        for column in columns
    )


def json_object(text: str) -> str:
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN TRY_CAST({text} AS JSON) END"


def latest(relation: str) -> str:
    return f"""(
        SELECT * FROM {relation} WHERE facility_code IS NOT NULL
        QUALIFY event_time = max(event_time) OVER (PARTITION BY facility_code)
    )"""


IS_COMPLETE = """coalesce(
    facility_name IS NOT NULL AND facility_code IS NOT NULL AND unit_code IS NOT NULL AND timestamp IS NOT NULL
    AND NOT (isnan(power_mw) OR isnan(emissions_t) OR isnan(lat) OR isnan(lon)), false)"""


def with_event_time(relation: str) -> str:
    return f"(SELECT *, {parse_timestamp('timestamp')} AS event_time FROM {relation} WHERE event_time IS NOT NULL)"


def clean(relation: str) -> str:
    return with_event_time(f"(SELECT DISTINCT * FROM {relation} WHERE {IS_COMPLETE})")


def facilities(relation: str) -> str:
    return f"""(
        SELECT DISTINCT trim(facility_code, ' ') AS facility_code, trim(facility_name, ' ') AS facility_name,
            lat AS latitude, lon AS longitude
        FROM {relation}
        WHERE facility_code IS NOT NULL AND facility_name IS NOT NULL AND isfinite(lat) AND isfinite(lon)
    )"""


UNIT_ROWS = f"""(
    SELECT {parse_timestamp("timestamp")} AS event_time, trim(facility_code, ' ') AS facility_code,
        trim(unit_code, ' ') AS unit_code, power_mw, emissions_t
    FROM raw_readings WHERE facility_code IS NOT NULL AND unit_code IS NOT NULL
)"""

MEASUREMENTS = f"""(
    SELECT * REPLACE ({nan_as_null("power_mw", "emissions_t")}) FROM {UNIT_ROWS} WHERE event_time IS NOT NULL
)"""

USABLE_MEASUREMENTS = (
    f"(SELECT * FROM {MEASUREMENTS} WHERE isfinite(power_mw) AND isfinite(emissions_t))"
)

READINGS = f"""(
    SELECT * FROM {USABLE_MEASUREMENTS}
    QUALIFY row_number() OVER (
        PARTITION BY facility_code, unit_code, event_time ORDER BY power_mw DESC, emissions_t DESC) = 1
)"""

LOG = """(
    SELECT * REPLACE (
        make_timestamp(epoch_us(received_at)) AS received_at, make_timestamp(epoch_us(event_time)) AS event_time)
    FROM received_log
)"""

DATED_LOG = (
    f"(SELECT * FROM {LOG} WHERE facility_code IS NOT NULL AND event_time IS NOT NULL)"
)

TRIMMED_LOG = f"""(
    SELECT * REPLACE (trim(facility_code, ' ') AS facility_code, trim(unit_code, ' ') AS unit_code)
    FROM {DATED_LOG} WHERE unit_code IS NOT NULL
)"""

STATUS = f"(SELECT {STATUS_COLUMNS} FROM {latest(LOG)})"


def latest_reading_versions(log: str) -> str:
    return f"""(
        SELECT * FROM {log} WHERE unit_code IS NOT NULL AND isfinite(power_mw) AND isfinite(emissions_t)
        QUALIFY row_number() OVER (
            PARTITION BY facility_code, unit_code, event_time
            ORDER BY received_at DESC, power_mw DESC, emissions_t DESC) = 1
    )"""


CATALOGUE = f"""(
    WITH lists AS (
        SELECT fetched_at, response_id, json_extract({json_object("body")}, '$.data[*]') AS entries
        FROM catalogue_responses WHERE network_id = 'NEM' AND status_id = 'operating'
    ), listed AS (
        SELECT fetched_at, response_id, generate_subscripts(entries, 1) AS place,
            json_extract_string(unnest(entries), ['$.code', '$.name', '$.location.lat', '$.location.lng']) AS entry
        FROM lists
    )
    SELECT entry[1] AS facility_code, entry[2] AS facility_name,
        {number("entry[3]")} AS lat, {number("entry[4]")} AS lon
    FROM listed WHERE entry[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry[1] ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
)"""


def split_csv_fields(line: str) -> str:
    null_markers = "('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None')"
    unquoted_fields = f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""
    return f"list_transform({unquoted_fields}, lambda f: CASE WHEN f NOT IN {null_markers} THEN f END)"


CSV_FIELDS = rf"""(
    WITH lines AS (
        SELECT file_id, unnest(list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '')[2:]) AS line
        FROM reading_files
    )
    SELECT file_id, line, {split_csv_fields("line")} AS field FROM lines
)"""

CSV_RECORDS = f"""(
    SELECT file_id, line, field[1] AS facility_name, field[2] AS facility_code, field[3] AS unit_code,
        {number("field[4]")} AS power_mw, {number("field[5]")} AS emissions_t, field[6] AS timestamp,
        {number("field[7]")} AS lat, {number("field[8]")} AS lon,
        len(field) = 8 AND list_count([field[4], field[5], field[7], field[8]])
            = list_count([power_mw, emissions_t, lat, lon]) AS well_formed
    FROM {CSV_FIELDS}
)"""

LANDED_READINGS = f"(SELECT {READING_COLUMNS} FROM {CSV_RECORDS} WHERE well_formed)"


def _message_text(key: str) -> str:
    return f"json_extract_string(document, '$.{key}')"


def _message_number(key: str) -> str:
    text = f"trim({_message_text(key)}, ' ')"
    is_non_finite = f"{text} IN ('NaN', 'Infinity', '-Infinity')"
    return f"CASE WHEN {is_non_finite} THEN TRY_CAST({text} AS DOUBLE) ELSE {number(text)} END"


DECODED_MESSAGES = f"""(
    WITH texts AS (SELECT *, TRY(decode(payload)) AS payload_text FROM topic_messages),
    documents AS (SELECT *, {json_object("payload_text")} AS document FROM texts)
    SELECT delivery_id, make_timestamp(epoch_us(delivered_at)) AS delivered_at,
        {_message_text("facility_name")} AS facility_name, {_message_text("facility_code")} AS facility_code,
        {_message_text("unit_code")} AS unit_code, {parse_timestamp(_message_text("timestamp"))} AS event_time,
        {_message_number("power_mw")} AS power_mw, {_message_number("emissions_t")} AS emissions_t,
        {_message_number("lat")} AS latitude, {_message_number("lon")} AS longitude,
        CASE WHEN payload_text IS NULL THEN 'bad_utf8'
            WHEN document IS NULL THEN 'bad_json'
            WHEN NOT list_has_all(json_keys(document), string_split('{READING_COLUMNS}', ', ')) THEN 'missing_key'
            WHEN list_count([power_mw, emissions_t, latitude, longitude]) < 4 THEN 'bad_number'
            WHEN event_time IS NULL AND {_message_text("timestamp")} IS NOT NULL THEN 'bad_time'
        END AS reason
    FROM documents
)"""

ACCEPTED_MESSAGES = f"(SELECT delivered_at AS received_at, {STATUS_COLUMNS} FROM {DECODED_MESSAGES} WHERE reason IS NULL)"

LOG_WITH_ACCEPTED = f"(SELECT {STATUS_COLUMNS} FROM {LOG} UNION ALL SELECT {STATUS_COLUMNS} FROM {ACCEPTED_MESSAGES})"
