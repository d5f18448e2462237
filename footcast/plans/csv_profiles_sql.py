"""DuckDB reference queries for the ``csv_profiles`` jobs with their default settings."""

from footcast.plans.extracts_sql import HOURLY_ACTUALS_EXTRACT, HOURLY_MODEL_COMPARISON
from footcast.plans.reports_sql import DAILY_SHIFT_TIMELINE


def _profile_query(report_name: str, report_sql: str) -> str:
    """Build a column profiling query. An all-null sentinel row, excluded from counts, keeps empty reports' columns."""
    return f"""
SELECT '{report_name}' AS report, column_name,
       CASE WHEN count(text) = 0 THEN 'empty' WHEN bool_and(text SIMILAR TO '-?[0-9]+') THEN 'whole'
            WHEN count(number) = count(text) THEN 'real' ELSE 'other' END AS kind,
       count(counts) AS num_rows, count(counts) - count(text) AS num_nulls,
       if(kind = 'real', count(DISTINCT number), count(DISTINCT text)) AS num_distinct,
       if(kind = 'other', NULL, min(number)) AS min_value, if(kind = 'other', NULL, max(number)) AS max_value,
       if(kind = 'other', NULL, avg(number)) AS mean_value
FROM (
    SELECT counts, column_name, nullif(field, '') AS text, try_cast(field AS DOUBLE) AS number
    FROM (SELECT COLUMNS(*)::TEXT, 1 AS counts FROM ({report_sql}) UNION ALL BY NAME SELECT NULL AS counts)
    UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
)
GROUP BY column_name"""


REPORT_CSV_INFERENCE = " UNION ALL ".join(
    [
        _profile_query("hourly_actuals_extract", HOURLY_ACTUALS_EXTRACT),
        _profile_query("hourly_model_comparison", HOURLY_MODEL_COMPARISON),
        _profile_query("daily_shift_timeline", DAILY_SHIFT_TIMELINE),
    ]
)
