"""DuckDB reference query for the final state of the table maintained by ``scoring``."""

from footcast.plans.forecasts_sql import INITIAL_SCORE
from footcast.plans.seasons_sql import four_seasons

STREAM_DAILY_SCORING = f"""
SELECT *, {INITIAL_SCORE} AS score
FROM (SELECT DISTINCT * FROM daily_customers) JOIN {four_seasons()} USING (calendar_dt)
"""
