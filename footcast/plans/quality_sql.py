"""DuckDB reference queries for the ``quality`` jobs with default settings."""

from footcast.plans.grid_sql import CELL, WAREHOUSE

CLOSED_HOURS_TRAFFIC = f"""
WITH {WAREHOUSE}
SELECT poi_id, provider_id, calendar_dt, sum(people)::BIGINT AS num_tracking,
       sum(if(is_special IS NULL AND is_regular IS NOT NULL, people, 0))::BIGINT AS in_open_hours,
       sum(if(is_special IS NULL AND is_regular IS NULL, people, 0))::BIGINT AS in_closed_hours,
       sum(if(is_special IS NOT NULL, people, 0))::BIGINT AS on_special_day
FROM (SELECT {CELL}, coalesce(num_tracking, 0) AS people, isodow(calendar_dt) - 1 AS dayofweek FROM actuals)
LEFT JOIN regular USING (poi_id, provider_id, dayofweek, hour_local)
LEFT JOIN special USING (poi_id, provider_id, calendar_dt)
GROUP BY 1, 2, 3
"""

REPORTING_GAPS = f"""
WITH {WAREHOUSE},
dates AS (
    SELECT earliest + unnest(range(latest - earliest + 1))::INT AS calendar_dt
    FROM (SELECT min(calendar_dt) AS earliest, max(calendar_dt) AS latest FROM trackings)
),
due AS (
    SELECT poi_id, provider_id, calendar_dt,
           row_number() OVER (PARTITION BY poi_id, provider_id ORDER BY calendar_dt) AS due_no
    FROM (SELECT *, isodow(calendar_dt) - 1 AS dayofweek FROM live JOIN dates ON calendar_dt >= go_live_dt)
    SEMI JOIN regular USING (poi_id, provider_id, dayofweek)
    ANTI JOIN special USING (poi_id, provider_id, calendar_dt)
)
SELECT poi_id, provider_id, min(calendar_dt) AS first_dt, max(calendar_dt) AS last_dt, count(*)::INT AS missing_days
FROM (
    SELECT *, due_no - row_number() OVER (PARTITION BY poi_id, provider_id ORDER BY calendar_dt) AS run
    FROM due ANTI JOIN (FROM actuals WHERE num_tracking IS NOT NULL) USING (poi_id, provider_id, calendar_dt)
)
GROUP BY poi_id, provider_id, run
"""

WAREHOUSE_INTEGRITY_AUDIT = f"WITH {WAREHOUSE}" + " UNION ALL ".join(
    f" SELECT '{check_name}' AS check_name, count(*) AS num_faults FROM {violations_sql}"
    for check_name, violations_sql in {
        "trackings_repeated": "(FROM trackings EXCEPT ALL SELECT DISTINCT * FROM trackings)",
        "predictions_repeated": "(FROM predictions EXCEPT ALL SELECT DISTINCT * FROM predictions)",
        "special_days_repeated": "(FROM special_opening_hours EXCEPT ALL SELECT DISTINCT * FROM special_opening_hours)",
        "trackings_replaced": "(FROM trackings EXCEPT FROM actuals)",
        "trackings_unknown_poi": "actuals ANTI JOIN pois USING (poi_id, provider_id)",
        "trackings_unknown_group": "actuals ANTI JOIN target_groups USING (target_group_id)",
        "poi_without_go_live": (
            "pois ANTI JOIN (FROM sites WHERE batch_import_dt IS NOT NULL) USING (site_id, provider_id)"
        ),
        "poi_without_mapping": "pois ANTI JOIN poi_mapping USING (poi_id, provider_id)",
        "poi_without_hours": "pois ANTI JOIN regular USING (poi_id, provider_id)",
        "inactive_mismatch": (
            "pois p JOIN poi_mapping m USING (poi_id, provider_id) WHERE p.inactive IS DISTINCT FROM m.inactive"
        ),
        "open_hour_repeated": "opening_hours WHERE len(open_hours) > len(list_distinct(open_hours))",
    }.items()
)
