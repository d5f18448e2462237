"""DuckDB SQL equivalents of the ``extracts`` jobs with their default settings."""

from footcast.plans.grid_sql import CELL, WAREHOUSE, grid

PRE = ("2022-03-15", "2022-03-30")
POST = ("2022-05-10", "2022-05-25")

_CELL_COLUMNS = """calendar_dt, hour_local, printf('%s %02d:00', calendar_dt::TEXT, hour_local) AS calendar_dt_hour,
    poi_id, provider_id, target_group_id, desc_gender, min_age, age_bucketized, is_special_dt, is_open"""


def extract(start_date: str, end_date: str) -> str:
    return f"""
SELECT {_CELL_COLUMNS}, num_tracking, gender_age
FROM {grid(start_date, end_date)} LEFT JOIN actuals USING ({CELL})
WHERE is_open = 1"""


def comparison(start_date: str, end_date: str) -> str:
    return f"""
SELECT {_CELL_COLUMNS},
       CASE WHEN baseline IS NULL THEN 'average' ELSE 'prediction' END AS prediction_type_baseline,
       'prediction' AS prediction_type_evaluation, num_tracking,
       coalesce(baseline, avg_prediction, 0) AS prediction_baseline, evaluation AS prediction_evaluation
FROM {grid(start_date, end_date)}
JOIN (SELECT {CELL}, prediction AS evaluation FROM forecasts WHERE model_name = 'evaluation') USING ({CELL})
LEFT JOIN (SELECT {CELL}, prediction AS baseline FROM forecasts WHERE model_name = 'baseline') USING ({CELL})
LEFT JOIN (FROM peers WHERE model_name = 'baseline') USING (calendar_dt, hour_local, provider_id, target_group_id)
LEFT JOIN actuals USING ({CELL})
WHERE is_open = 1 AND evaluation IS NOT NULL"""


def share(measure: str) -> str:
    return f"100.0::DOUBLE * {measure} / nullif(sum({measure}) OVER (), 0)"


def shift(key: str, keep: str) -> str:
    pre_query, post_query = (
        f"SELECT {key}, coalesce(sum(num_tracking), 0)::BIGINT AS {alias} FROM ({subquery}) WHERE {keep} GROUP BY ALL"
        for alias, subquery in (
            ("total_pre", extract(*PRE)),
            ("total_post", extract(*POST)),
        )
    )
    return f"""
WITH {WAREHOUSE}
SELECT *, {share("total_pre")} AS share_pre, {share("total_post")} AS share_post
FROM ({pre_query}) JOIN ({post_query}) USING ({key})
"""


HOURLY_ACTUALS_EXTRACT = f"WITH {WAREHOUSE} {extract(*PRE)}"

HOURLY_MODEL_COMPARISON = f"WITH {WAREHOUSE} {comparison(*PRE)}"

GENDER_AGE_SHIFT = shift("gender_age", keep="gender_age <> 'unknown_00'")

REPORT_CSV_UNION = f"""
WITH {WAREHOUSE}
SELECT 'actuals' AS report, * FROM ({extract(*PRE)})
UNION ALL BY NAME
SELECT 'comparison' AS report, * FROM ({comparison(*PRE)})
"""
