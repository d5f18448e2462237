"""DuckDB SQL equivalents of the ``grid`` jobs with their default settings, plus shared SQL fragments.

The queries favour readability over performance: they build the dense grid and join everything to it.
"""

CELL = "calendar_dt, hour_local, poi_id, provider_id, target_group_id"

ACTUALS = f"""
actuals AS (
    SELECT * FROM trackings QUALIFY row_number() OVER (PARTITION BY {CELL} ORDER BY reported_at DESC) = 1
)"""

FORECASTS = """
forecasts AS (SELECT DISTINCT * FROM predictions)"""

SCHEDULES = """
regular AS (
    SELECT DISTINCT poi_id, provider_id, dayofweek, hour_local, 1 AS is_regular
    FROM (SELECT *, unnest(open_hours) AS hour_local FROM opening_hours)
),
special AS (SELECT DISTINCT poi_id, provider_id, calendar_dt, 1 AS is_special FROM special_opening_hours)"""

LIVE = """
live AS (
    SELECT poi_id, provider_id, site_id, s.batch_import_dt AS go_live_dt, m.batch_import_dt AS mapped_dt,
           poi_name, site_name, state_code, country_code
    FROM pois p JOIN sites s USING (site_id, provider_id) JOIN poi_mapping m USING (poi_id, provider_id)
    WHERE provider_id = 6 AND p.inactive = 0 AND m.inactive = 0 AND s.batch_import_dt IS NOT NULL
)"""

PEERS = """
peers AS (
    SELECT model_name, calendar_dt, hour_local, provider_id, target_group_id,
           count(prediction) AS num_peers, round(avg(prediction)) AS avg_prediction
    FROM (SELECT *, isodow(calendar_dt) - 1 AS dayofweek FROM forecasts)
    JOIN regular USING (poi_id, provider_id, dayofweek, hour_local)
    GROUP BY ALL
)"""

SEGMENTS = """
segments AS (
    SELECT target_group_id, desc_gender, min_age,
           CASE WHEN min_age IS NULL THEN 'unknown'
                WHEN min_age BETWEEN 0 AND 10 THEN 'kids'
                WHEN min_age BETWEEN 15 AND 30 THEN 'young_adults'
                WHEN min_age BETWEEN 35 AND 60 THEN 'adults'
                WHEN min_age >= 65 THEN 'pensioner' END AS age_bucketized,
           printf('%s_%02d', desc_gender, coalesce(min_age, 0)) AS gender_age
    FROM target_groups
)"""

WAREHOUSE = ",".join([ACTUALS, FORECASTS, SCHEDULES, LIVE, PEERS, SEGMENTS])


def grid(start_date: str, end_date: str) -> str:
    """Return a subquery for all cells of the live POIs in an inclusive date range. Requires the ``WAREHOUSE`` CTEs."""
    return f"""(
    SELECT *, coalesce(is_special, 0) AS is_special_dt, (is_regular IS NOT NULL AND is_special IS NULL)::INT AS is_open
    FROM (
        SELECT *, (isodow(calendar_dt) - 1)::INT AS dayofweek, unnest(range(24))::INT AS hour_local
        FROM (FROM live SELECT *, unnest(range(DATE '{start_date}', DATE '{end_date}' + 1, INTERVAL 1 DAY))::DATE AS calendar_dt)
        WHERE calendar_dt >= go_live_dt
    )
    LEFT JOIN regular USING (poi_id, provider_id, dayofweek, hour_local)
    LEFT JOIN special USING (poi_id, provider_id, calendar_dt),
    segments
)"""


LIVE_POIS = f"""
WITH {LIVE}
SELECT * EXCLUDE (mapped_dt), coalesce(in_evaluation AND mapped_dt <= DATE '2022-03-01', false) AS in_cohort
FROM (
    SELECT l.*,
           count(*) FILTER (model_name = 'baseline') > 0 AS in_baseline,
           count(*) FILTER (model_name = 'evaluation') > 0 AS in_evaluation
    FROM live l LEFT JOIN predictions p ON p.poi_id = l.poi_id AND p.provider_id = l.provider_id
    GROUP BY ALL
)
"""

OPENING_HOUR_SLOTS = """
SELECT poi_id, provider_id, dayofweek, open_hour, count(*)::INT AS times_listed
FROM (SELECT *, unnest(open_hours) AS open_hour FROM opening_hours)
GROUP BY ALL
"""

DENSE_CELL_GRID = f"""
WITH {WAREHOUSE}
SELECT {CELL}, dayofweek, strftime(calendar_dt, '%Y%m') AS year_month, state_code, country_code,
       is_special_dt, is_open, (calendar_dt BETWEEN '2022-03-15' AND '2022-03-30')::INT AS is_in_validation
FROM {grid("2022-03-14", "2022-03-31")}
"""

PEER_AVERAGE = f"WITH {WAREHOUSE} SELECT * FROM peers"

IMPUTED_PREDICTIONS = f"""
WITH {WAREHOUSE}
SELECT {CELL}, is_open,
       CASE WHEN own IS NULL THEN 'average' ELSE 'prediction' END AS prediction_type,
       coalesce(own, CASE WHEN is_open = 1 THEN avg_prediction END, 0) AS prediction,
       CASE WHEN is_open = 1 THEN coalesce(own, avg_prediction, 0) ELSE 0 END AS masked_prediction
FROM {grid("2022-03-15", "2022-03-30")}
LEFT JOIN (SELECT {CELL}, prediction AS own FROM forecasts WHERE model_name = 'baseline') USING ({CELL})
LEFT JOIN (FROM peers WHERE model_name = 'baseline') USING (calendar_dt, hour_local, provider_id, target_group_id)
"""

IMPUTATION_COVERAGE = f"""
WITH {WAREHOUSE}
SELECT model_name, strftime(calendar_dt, '%Y%m') AS year_month, count(*) AS open_cells,
       count(prediction) AS own_cells,
       count(*) FILTER (prediction IS NULL AND avg_prediction IS NOT NULL) AS peer_cells,
       count(*) FILTER (prediction IS NULL AND avg_prediction IS NULL) AS zero_cells
FROM (FROM {grid("2022-01-01", "2023-12-31")}, (SELECT DISTINCT model_name FROM predictions) WHERE is_open = 1)
LEFT JOIN forecasts USING (model_name, {CELL})
LEFT JOIN peers USING (model_name, calendar_dt, hour_local, provider_id, target_group_id)
GROUP BY ALL
"""
