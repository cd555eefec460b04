"""DuckDB SQL for the results of ``gridflow.queries.energy``."""

from gridflow.queries.shared_sql import (
    DATED_LOG,
    IN_WEEK,
    READINGS,
    SLOT,
    UNIT_ROWS,
    USABLE_MEASUREMENTS,
    latest_reading_versions,
)

_MARKET_DATE = "CAST(event_time + INTERVAL 10 HOUR AS DATE) AS market_date"

FACILITY_DAILY_ENERGY = f"""
    SELECT *, emissions_t / nullif(generated_mwh, 0) AS intensity_t_per_mwh
    FROM (
        SELECT facility_code, {_MARKET_DATE}, count(*) AS readings, count(DISTINCT unit_code) AS unit_count,
            sum(greatest(power_mw, 0)) / 12 AS generated_mwh, sum(greatest(-power_mw, 0)) / 12 AS consumed_mwh,
            sum(emissions_t) AS emissions_t
        FROM {READINGS} GROUP BY 1, 2
    )
"""

NETWORK_INTERVAL_TOTALS = f"""
    SELECT {SLOT} AS slot_start, count(*) AS readings, count(DISTINCT facility_code) AS facilities,
        sum(power_mw) AS power_mw, sum(emissions_t) AS emissions_t
    FROM {READINGS} GROUP BY 1
"""

TOP_EMITTERS_DAILY = f"""
    SELECT market_date,
        CAST(row_number() OVER (PARTITION BY market_date ORDER BY round(emissions_t, 6) DESC, facility_code) AS INTEGER)
            AS place,
        facility_code, emissions_t, emissions_t / nullif(sum(emissions_t) OVER (PARTITION BY market_date), 0) AS share
    FROM (SELECT {_MARKET_DATE}, facility_code, sum(emissions_t) AS emissions_t FROM {READINGS} GROUP BY 1, 2)
    QUALIFY place <= 10
"""

STREAM_HOURLY_TOTALS = f"""
    SELECT facility_code, date_trunc('hour', event_time) AS hour_start, count(*) AS readings,
        sum(power_mw) / 12 AS energy_mwh, sum(emissions_t) AS emissions_t, max(power_mw) AS peak_unit_mw
    FROM {latest_reading_versions(DATED_LOG)} GROUP BY 1, 2
"""

UNIT_ROLLING_POWER = f"""
    SELECT facility_code, unit_code, event_time, power_mw,
        count(*) OVER last_hour AS hour_readings, avg(power_mw) OVER last_hour AS hour_mean_mw,
        power_mw - max(power_mw) OVER slot_before AS ramp_mw
    FROM {READINGS}
    WINDOW last_hour AS (
        PARTITION BY facility_code, unit_code ORDER BY epoch_us(event_time)
        RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
    ), slot_before AS (
        PARTITION BY facility_code, unit_code ORDER BY epoch_us(event_time)
        RANGE BETWEEN 300000000 PRECEDING AND 300000000 PRECEDING
    )
"""

POWER_SPIKES = f"""
    WITH readings AS {READINGS}
    SELECT facility_code, unit_code, event_time, r.power_mw, b.power_mw AS before_mw, a.power_mw AS after_mw
    FROM readings r
    JOIN (SELECT * REPLACE (event_time + INTERVAL 5 MINUTE AS event_time) FROM readings) b
        USING (facility_code, unit_code, event_time)
    JOIN (SELECT * REPLACE (event_time - INTERVAL 5 MINUTE AS event_time) FROM readings) a
        USING (facility_code, unit_code, event_time)
    WHERE least(a.power_mw, b.power_mw) > 0 AND r.power_mw > 2 * greatest(a.power_mw, b.power_mw)
"""

UNIT_COMPLETENESS = f"""
    SELECT facility_code, unit_code, count(DISTINCT slot) AS reported_slots,
        count(DISTINCT slot) FILTER (isfinite(power_mw) AND isfinite(emissions_t)) AS usable_slots,
        usable_slots / 2016 AS completeness
    FROM (SELECT *, CASE WHEN {IN_WEEK} THEN {SLOT} END AS slot FROM {UNIT_ROWS}) GROUP BY 1, 2
"""

READING_GAPS = f"""
    SELECT *, date_diff('minute', gap_start, gap_end) // 5 AS missing_slots
    FROM (
        SELECT facility_code, unit_code,
            lag(slot) OVER (PARTITION BY facility_code, unit_code ORDER BY slot) + INTERVAL 5 MINUTE AS gap_start,
            slot AS gap_end
        FROM (SELECT DISTINCT facility_code, unit_code, {SLOT} AS slot FROM {USABLE_MEASUREMENTS})
    )
    WHERE gap_start < gap_end
"""

REFETCH_REQUESTS = f"""
    WITH missed AS (
        SELECT DISTINCT facility_code, unnest(range(gap_start, gap_end, INTERVAL 5 MINUTE)) AS slot
        FROM ({READING_GAPS})
    ), steps AS (
        SELECT *, slot > lag(slot) OVER (PARTITION BY facility_code ORDER BY slot) + INTERVAL 65 MINUTE AS apart
        FROM missed
    )
    SELECT facility_code, unnest(['power', 'emissions']) AS metric,
        min(slot) AS period_start, max(slot) + INTERVAL 5 MINUTE AS period_end, count(*) AS missing_slots
    FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY facility_code ORDER BY slot) AS period FROM steps)
    GROUP BY facility_code, period
"""

FILL_SHORT_GAPS = f"""
    WITH steps AS (
        SELECT *, lead(event_time) OVER in_time AS next_time, lead(power_mw) OVER in_time AS next_power,
            lead(emissions_t) OVER in_time AS next_emissions
        FROM {READINGS} WINDOW in_time AS (PARTITION BY facility_code, unit_code ORDER BY event_time)
    ), marks AS (
        SELECT *, unnest(range({SLOT} + INTERVAL 5 MINUTE, next_time, INTERVAL 5 MINUTE)) AS mark
        FROM steps WHERE next_time <= event_time + INTERVAL 30 MINUTE
    ), weighted AS (
        SELECT *, (epoch_us(mark) - epoch_us(event_time)) / (epoch_us(next_time) - epoch_us(event_time)) AS part
        FROM marks
    )
    SELECT facility_code, unit_code, event_time, power_mw, emissions_t, false AS interpolated
    FROM steps WHERE event_time = {SLOT}
    UNION ALL
    SELECT facility_code, unit_code, mark, power_mw + (next_power - power_mw) * part,
        emissions_t + (next_emissions - emissions_t) * part, true
    FROM weighted
"""
