"""DuckDB SQL for the results of ``gridflow.queries.subscriber``."""

from gridflow.queries.shared_sql import (
    ACCEPTED_MESSAGES,
    DECODED_MESSAGES,
    LOG,
    LOG_WITH_ACCEPTED,
    STATUS_COLUMNS,
)

STREAM_INGEST_LOG = f"SELECT * FROM {LOG_WITH_ACCEPTED}"

REJECTED_MESSAGES = f"SELECT delivery_id, delivered_at, reason FROM {DECODED_MESSAGES} WHERE reason IS NOT NULL"

LOG_RESET_REPLAY = f"SELECT *, longitude AS geometry_x, latitude AS geometry_y FROM {ACCEPTED_MESSAGES}"

LOG_COMPACTION = f"""
    SELECT CAST(received_at AS DATE) AS arrival_date, received_at, {STATUS_COLUMNS},
        geometry.x AS geometry_x, geometry.y AS geometry_y
    FROM {LOG}
"""

STREAM_PAYLOAD_TAP = """
    SELECT delivery_id, octet_length(payload) AS payload_bytes, TRY(decode(payload)) AS payload_text
    FROM topic_messages
"""

STREAM_INGEST_COUNTS = f"""
    SELECT date_trunc('hour', delivered_at) AS hour_start, count(*) AS deliveries,
        count(*) - count(reason) AS accepted, count(reason) AS rejected
    FROM {DECODED_MESSAGES} GROUP BY 1
"""
