"""DuckDB reference queries for the ``accuracy`` jobs with their default settings."""

from footcast.plans.grid_sql import ACTUALS, CELL, FORECASTS, SCHEDULES, SEGMENTS

SCORED = f"""{ACTUALS}, {FORECASTS},
scored AS (
    SELECT *, abs(prediction - num_tracking) AS abs_error
    FROM actuals JOIN forecasts USING ({CELL})
    WHERE num_tracking IS NOT NULL AND prediction IS NOT NULL
)"""

ERROR_TOTALS = "sum(num_tracking)::BIGINT AS total_actual, sum(prediction) AS total_prediction, avg(abs_error) AS mae"

MODEL_ERROR_BY_SEGMENT = f"""
WITH {SCORED}, {SEGMENTS}
SELECT model_name, if(calendar_dt < DATE '2022-04-21', 'pre', 'post') AS period, desc_gender,
       coalesce(age_bucketized, 'other') AS age_bucketized, count(*) AS num_cells, {ERROR_TOTALS},
       sqrt(avg(abs_error * abs_error)) AS rmse
FROM scored JOIN segments USING (target_group_id)
GROUP BY 1, 2, 3, 4
"""

SITE_MODEL_COMPARISON = f"""
WITH {SCORED}, {SCHEDULES}
SELECT site_id, provider_id, count(DISTINCT poi_id) AS num_pois, count(*) AS num_cells,
       sum(b.num_tracking)::BIGINT AS total_actual, avg(b.abs_error) AS mae_baseline,
       avg(e.abs_error) AS mae_evaluation, count(*) FILTER (e.abs_error < b.abs_error) AS evaluation_wins
FROM (SELECT *, isodow(calendar_dt) - 1 AS dayofweek FROM scored WHERE model_name = 'baseline') b
JOIN (FROM scored WHERE model_name = 'evaluation') e USING ({CELL})
JOIN pois USING (poi_id, provider_id)
JOIN regular USING (poi_id, provider_id, dayofweek, hour_local)
LEFT JOIN special USING (poi_id, provider_id, calendar_dt)
WHERE calendar_dt >= DATE '2022-04-21' AND inactive = 0 AND site_id IS NOT NULL AND is_special IS NULL
GROUP BY site_id, provider_id
"""

WORST_FORECAST_CELLS = f"""
WITH {SCORED}
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY abs_error DESC, {CELL})::INT AS error_rank,
       {CELL}, num_tracking, prediction, abs_error
FROM scored
QUALIFY error_rank <= 100
"""

ROLLING_VALIDATION_WINDOWS = f"""
WITH {SCORED}
SELECT model_name, from_dt, from_dt + 15 AS to_dt, count(*) AS num_cells,
       count(DISTINCT (poi_id, provider_id)) AS num_pois, {ERROR_TOTALS}
FROM (SELECT *, calendar_dt - unnest(range(16))::INT AS from_dt FROM scored)
WHERE (from_dt - DATE '2022-03-15') % 7 = 0
GROUP BY model_name, from_dt
"""

TRANSFER_GOAL_CHECK = f"""
WITH {SCORED},
shares AS (
    SELECT model_name,
           sum(num_tracking) / nullif(sum(sum(num_tracking)) OVER (PARTITION BY model_name), 0) AS actual,
           sum(prediction) / nullif(sum(sum(prediction)) OVER (PARTITION BY model_name), 0) AS predicted
    FROM scored WHERE calendar_dt >= DATE '2022-04-21' AND target_group_id <> 41
    GROUP BY model_name, target_group_id
),
weeks AS (
    SELECT m.model_name, sum(m.prediction) AS own, sum(b.prediction) AS base
    FROM forecasts m JOIN forecasts b USING ({CELL})
    WHERE b.model_name = 'baseline' AND m.prediction IS NOT NULL AND b.prediction IS NOT NULL AND target_group_id <> 41
    GROUP BY m.model_name, date_trunc('week', calendar_dt)
)
SELECT model_name, share_distance, coalesce(num_weeks, 0) AS num_weeks, seasonality_corr
FROM (SELECT DISTINCT model_name FROM predictions)
LEFT JOIN (SELECT model_name, 50 * sum(abs(actual - predicted)) AS share_distance FROM shares GROUP BY ALL)
    USING (model_name)
LEFT JOIN (
    SELECT model_name, count(*) AS num_weeks,
           CASE WHEN min(own) < max(own) AND min(base) < max(base) THEN corr(own, base) END AS seasonality_corr
    FROM weeks GROUP BY model_name
) USING (model_name)
"""
