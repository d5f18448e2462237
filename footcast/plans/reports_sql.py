"""DuckDB SQL equivalents of the ``reports`` jobs with their default settings."""

from footcast.plans.extracts_sql import POST, comparison, share, shift
from footcast.plans.grid_sql import WAREHOUSE

_YEARS = ("2022-01-01", "2023-12-31")

WEEKLY_MODEL_COMPARISON = f"""
WITH {WAREHOUSE}
SELECT strftime(calendar_dt, '%Y%W') AS year_week, sum(num_tracking)::BIGINT AS num_tracking,
       sum(prediction_baseline) AS prediction_baseline, sum(prediction_evaluation) AS prediction_evaluation,
       date_trunc('week', calendar_dt)::DATE AS year_week_dt
FROM ({comparison(*_YEARS)})
WHERE target_group_id <> 41
GROUP BY ALL
ORDER BY year_week
"""

SEASONALITY_COMPARISON = f"""
WITH {WAREHOUSE}
SELECT date_trunc('week', calendar_dt)::DATE AS year_week_dt,
       sum(prediction_baseline) AS prediction_baseline, sum(prediction_evaluation) AS prediction_evaluation
FROM ({comparison(*_YEARS)})
WHERE target_group_id <> 41
GROUP BY ALL
"""

DAILY_SHIFT_TIMELINE = f"""
WITH {WAREHOUSE},
cohort AS (
    SELECT poi_id, provider_id FROM poi_mapping
    WHERE provider_id = 6 AND inactive = 0 AND batch_import_dt <= DATE '2022-03-01'
    INTERSECT
    SELECT poi_id, provider_id FROM predictions WHERE model_name = 'evaluation'
)
SELECT calendar_dt, strftime(calendar_dt, '%G%V') AS year_week, sum(num_tracking)::BIGINT AS num_tracking,
       sum(if(min_age >= 50, num_tracking, 0))::BIGINT AS num_above_50,
       sum(if(target_group_id = 41, 0, num_tracking))::BIGINT AS num_actuals,
       count(DISTINCT (poi_id, provider_id)) AS num_pois
FROM (SELECT *, isodow(calendar_dt) - 1 AS dayofweek FROM actuals)
JOIN cohort USING (poi_id, provider_id)
JOIN regular USING (poi_id, provider_id, dayofweek, hour_local)
JOIN segments USING (target_group_id)
WHERE calendar_dt BETWEEN '2022-03-07' AND '2022-05-29'
GROUP BY calendar_dt
"""

GENDER_SHIFT = shift("desc_gender", keep="true")

FORECAST_DISTRIBUTION = f"""
WITH {WAREHOUSE}
SELECT *, {share("num_tracking")} AS share_actual, {share("prediction_evaluation")} AS share_prediction
FROM (
    SELECT gender_age, coalesce(sum(num_tracking), 0)::BIGINT AS num_tracking,
           sum(prediction_evaluation) AS prediction_evaluation
    FROM ({comparison(*POST)}) JOIN segments USING (target_group_id)
    WHERE gender_age <> 'unknown_00'
    GROUP BY gender_age
)
"""
