"""DuckDB SQL for the results of ``gridflow.queries.learning`` that have one right answer."""

from gridflow.queries.shared_sql import READINGS

UNIT_EMISSION_FACTORS = f"""
    WITH lines AS (
        SELECT facility_code, unit_code, count(*) AS readings, min(emissions_t) AS low, max(emissions_t) AS high,
            regr_slope(emissions_t, power_mw / 12) AS slope, regr_intercept(emissions_t, power_mw / 12) AS intercept,
            corr(emissions_t, power_mw) AS correlation
        FROM {READINGS} GROUP BY 1, 2 HAVING count(DISTINCT power_mw) > 1
    )
    SELECT facility_code, unit_code, readings, CASE WHEN low = high THEN 0 ELSE slope END AS factor_t_per_mwh,
        CASE WHEN low = high THEN low ELSE intercept END AS idle_t,
        CASE WHEN low < high THEN correlation * correlation END AS r_squared
    FROM lines
"""
