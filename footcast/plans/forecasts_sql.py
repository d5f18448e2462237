"""DuckDB SQL equivalent of ``forecasts.score_forecaster`` with the network's fixed initial weights."""

from footcast.plans.holidays_sql import SERIES
from footcast.plans.seasons_sql import four_seasons

INITIAL_SCORE = "1 + " + " + ".join(
    f"cos({j}) * greatest(0, 0.1 + sin({j}) * spring + sin({2 * j}) * summer + sin({3 * j}) * autumn"
    f" + sin({4 * j}) * winter)"
    for j in range(1, 6)
)

SCORE_FORECASTER = f"""
WITH {SERIES}
SELECT poi_id, provider_id, calendar_dt, {INITIAL_SCORE} AS score,
       score * avg(customers) FILTER (dataset = 'train' AND customers > 0) OVER (PARTITION BY poi_id, provider_id)
           AS prediction
FROM series JOIN {four_seasons()} USING (calendar_dt)
"""
