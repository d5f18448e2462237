"""DuckDB SQL equivalent of the ``weekly_totals`` job with default settings, as a diff of two full recomputations."""

from footcast.plans.grid_sql import CELL


def _weekly_totals_query(column_prefix: str, source_sql: str) -> str:
    return f"""(
    SELECT poi_id, provider_id, date_trunc('week', calendar_dt)::DATE AS week_dt,
           count(*) AS {column_prefix}_cells, coalesce(sum(num_tracking), 0)::BIGINT AS {column_prefix}_total
    FROM (FROM {source_sql} QUALIFY row_number() OVER (PARTITION BY {CELL} ORDER BY reported_at DESC) = 1)
    GROUP BY 1, 2, 3
)"""


LATE_ROWS_WEEKLY_REFRESH = f"""
SELECT poi_id, provider_id, week_dt, if(old_cells IS NULL, 'insert', 'update') AS change_type,
       old_cells, old_total, new_cells, new_total
FROM {_weekly_totals_query("new", "trackings")}
LEFT JOIN {_weekly_totals_query("old", "trackings WHERE reported_at < TIMESTAMP '2022-05-30'")} USING (poi_id, provider_id, week_dt)
WHERE old_cells IS DISTINCT FROM new_cells OR old_total IS DISTINCT FROM new_total
"""
