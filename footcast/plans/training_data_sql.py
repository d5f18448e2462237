"""DuckDB SQL equivalents of the ``training_data`` jobs with their default settings."""

from footcast.plans.holidays_sql import CALENDAR, SERIES, encoding
from footcast.plans.seasons_sql import four_seasons

CHRONOLOGICAL_SPLIT = f"WITH {SERIES} FROM series"

STORE_SERIES_SCALING = """
SELECT *, CASE WHEN min_customers < max_customers THEN (customers - min_customers) / (max_customers - min_customers)
               WHEN customers IS NOT NULL THEN 0.5 END AS scaled
FROM (
    SELECT *, min(customers) OVER store AS min_customers, max(customers) OVER store AS max_customers
    FROM (SELECT DISTINCT * FROM daily_customers)
    WINDOW store AS (PARTITION BY poi_id, provider_id)
)
"""

FORECAST_TRAINING_TABLE = f"""
WITH {SERIES}, {CALENDAR}
SELECT * EXCLUDE (day_index)
FROM series
JOIN {four_seasons()} USING (calendar_dt)
LEFT JOIN {encoding("store_closed")} USING (poi_id, provider_id, calendar_dt)
WHERE customers IS NOT NULL
"""

STORE_SERIES_DECOMPOSITION = """
WITH used AS (SELECT DISTINCT * FROM daily_customers WHERE customers > 0),
placed AS (
    SELECT *,
           greatest(min(calendar_dt) OVER store, least(calendar_dt - 182, max(calendar_dt) OVER store - 364)) AS start
    FROM used WINDOW store AS (PARTITION BY poi_id, provider_id)
),
trends AS (
    SELECT poi_id, provider_id, a.calendar_dt, a.customers, avg(b.customers) AS trend
    FROM placed a JOIN used b USING (poi_id, provider_id)
    WHERE b.calendar_dt BETWEEN start AND start + 364
    GROUP BY ALL
),
weeks AS (
    SELECT *, avg(customers / trend) OVER (PARTITION BY poi_id, provider_id, isodow(calendar_dt)) AS weekly FROM trends
),
years AS (
    SELECT a.*, avg(b.customers / (b.trend * b.weekly)) AS yearly
    FROM weeks a JOIN weeks b USING (poi_id, provider_id)
    WHERE abs(dayofyear(a.calendar_dt) - dayofyear(b.calendar_dt)) NOT BETWEEN 16 AND 350
    GROUP BY ALL
)
SELECT *, customers / (trend * weekly * yearly) AS remainder FROM years
"""
