"""DuckDB reference query for the ``report_run`` job with default settings."""

from footcast.plans.extracts_sql import (
    GENDER_AGE_SHIFT,
    HOURLY_ACTUALS_EXTRACT,
    POST,
    extract,
)
from footcast.plans.grid_sql import WAREHOUSE
from footcast.plans.reports_sql import (
    DAILY_SHIFT_TIMELINE,
    FORECAST_DISTRIBUTION,
    GENDER_SHIFT,
    SEASONALITY_COMPARISON,
    WEEKLY_MODEL_COMPARISON,
)

SHIFT_REPORT_RUN = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS num_rows, coalesce(sum({measure}), 0)::DOUBLE AS total FROM ({query})"
    for name, measure, query in [
        ("pre_update_data", "num_tracking", HOURLY_ACTUALS_EXTRACT),
        ("post_update_data", "num_tracking", f"WITH {WAREHOUSE} {extract(*POST)}"),
        ("update_data", "num_tracking", DAILY_SHIFT_TIMELINE),
        ("weekly_model_comparison", "num_tracking", WEEKLY_MODEL_COMPARISON),
        ("gender_age_shift", "total_post", GENDER_AGE_SHIFT),
        ("gender_shift", "total_post", GENDER_SHIFT),
        ("forecast_distribution", "num_tracking", FORECAST_DISTRIBUTION),
        ("seasonality_comparison", "prediction_evaluation", SEASONALITY_COMPARISON),
    ]
)
