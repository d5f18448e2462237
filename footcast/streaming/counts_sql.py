"""DuckDB reference queries for the final state of the tables maintained by ``counts``."""

from footcast.plans.accuracy_sql import ERROR_TOTALS, SCORED
from footcast.plans.grid_sql import ACTUALS

_PEOPLE = f"""{ACTUALS},
people AS (
    SELECT *, coalesce(num_tracking, 0) AS everybody, if(min_age >= 50, coalesce(num_tracking, 0), 0) AS older
    FROM actuals JOIN target_groups USING (target_group_id)
)"""

STREAM_TRACKINGS_UPSERT = f"WITH {ACTUALS} FROM actuals"

STREAM_SHIFT_TIMELINE = f"""
WITH {_PEOPLE}
SELECT provider_id, calendar_dt, sum(everybody)::BIGINT AS num_tracking, sum(older)::BIGINT AS num_above_50,
       sum(if(target_group_id = 41, 0, everybody))::BIGINT AS num_actuals, count(DISTINCT poi_id) AS num_pois
FROM people
GROUP BY 1, 2
"""

STREAM_SHIFT_ALERTS = f"""
WITH {_PEOPLE},
weeks AS (
    SELECT poi_id, provider_id, date_trunc('week', calendar_dt)::DATE AS week_dt,
           sum(everybody)::BIGINT AS total, sum(older)::BIGINT AS above_50
    FROM people GROUP BY 1, 2, 3
)
SELECT poi_id, provider_id, week_dt, total, above_50,
       sum(everybody)::BIGINT AS prior_total, sum(older)::BIGINT AS prior_above_50
FROM weeks JOIN people USING (poi_id, provider_id)
WHERE calendar_dt BETWEEN week_dt - 28 AND week_dt - 1
GROUP BY 1, 2, 3, 4, 5
HAVING total >= 100 AND sum(everybody) >= 100 AND 2 * sum(everybody) * above_50 > 3 * sum(older) * total
"""

STREAM_FORECAST_ERROR = f"""
WITH {SCORED}
SELECT model_name, calendar_dt, count(*) AS num_cells, {ERROR_TOTALS}
FROM scored
GROUP BY 1, 2
"""

STREAM_COUNT_MONITOR = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS num_rows, min({date_col}) AS first_dt, max({date_col}) AS last_dt FROM ({query})"
    for name, date_col, query in [
        ("latest_counts", "calendar_dt", STREAM_TRACKINGS_UPSERT),
        ("shift_timeline", "calendar_dt", STREAM_SHIFT_TIMELINE),
        ("shift_alerts", "week_dt", STREAM_SHIFT_ALERTS),
        ("forecast_errors", "calendar_dt", STREAM_FORECAST_ERROR),
    ]
)
