"""DuckDB SQL equivalents of the ``drift`` jobs with their default settings."""

from footcast.plans.grid_sql import ACTUALS, CELL, FORECASTS

_PERIOD_SUMS = """
    coalesce(sum(num_tracking) FILTER (calendar_dt BETWEEN '2022-03-07' AND '2022-04-20'), 0) AS pre,
    coalesce(sum(num_tracking) FILTER (calendar_dt BETWEEN '2022-04-21' AND '2022-05-29'), 0) AS post"""

_FACTORS = f"""{ACTUALS},
factors AS (
    SELECT provider_id, target_group_id,
           CASE WHEN pre > 0 AND sum(post) OVER provider > 0
                THEN (post / sum(post) OVER provider) / (pre / sum(pre) OVER provider) END AS known_factor
    FROM (SELECT provider_id, target_group_id, {_PERIOD_SUMS} FROM actuals GROUP BY 1, 2)
    WINDOW provider AS (PARTITION BY provider_id)
)"""

POI_DISTRIBUTION_SHIFT = f"""
WITH {ACTUALS},
sums AS (
    SELECT *, sum(pre) OVER poi::BIGINT AS total_pre, sum(post) OVER poi::BIGINT AS total_post
    FROM (
        SELECT poi_id, provider_id, target_group_id, min_age, {_PERIOD_SUMS}
        FROM actuals JOIN target_groups USING (target_group_id)
        WHERE target_group_id <> 41
        GROUP BY 1, 2, 3, 4
    )
    WINDOW poi AS (PARTITION BY poi_id, provider_id)
)
SELECT poi_id, provider_id, total_pre, total_post,
       100 * sum(if(min_age >= 50, pre, 0)) / total_pre AS above_50_pre,
       100 * sum(if(min_age >= 50, post, 0)) / total_post AS above_50_post,
       50 * sum(abs(pre / total_pre - post / total_post)) AS share_distance
FROM sums WHERE total_pre > 0 AND total_post > 0
GROUP BY 1, 2, 3, 4
"""

SHIFT_DATE_DETECTION = f"""
WITH {ACTUALS},
days AS (
    SELECT poi_id, provider_id, calendar_dt, sum(num_tracking)::DOUBLE AS people,
           coalesce(sum(num_tracking) FILTER (min_age >= 50), 0)::DOUBLE AS older
    FROM actuals JOIN target_groups USING (target_group_id)
    WHERE min_age IS NOT NULL
    GROUP BY 1, 2, 3 HAVING sum(num_tracking) > 0
),
candidates AS (
    SELECT poi_id, provider_id, calendar_dt, sum(people) OVER earlier AS n1, sum(people) OVER later AS n2,
           sum(older) OVER earlier / sum(people) OVER earlier AS s1,
           sum(older) OVER later / sum(people) OVER later AS s2
    FROM days
    WINDOW earlier AS (
               PARTITION BY poi_id, provider_id ORDER BY calendar_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ),
           later AS (PARTITION BY poi_id, provider_id ORDER BY calendar_dt DESC ROWS UNBOUNDED PRECEDING)
    QUALIFY count(*) OVER earlier >= 14 AND count(*) OVER later >= 14
)
SELECT poi_id, provider_id, calendar_dt AS shift_dt, s1 AS share_before, s2 AS share_after,
       n1 * n2 / (n1 + n2) * ((s2 - s1) * (s2 - s1)) AS score
FROM candidates
QUALIFY row_number() OVER (PARTITION BY poi_id, provider_id ORDER BY score DESC, calendar_dt) = 1
"""

SHARE_CORRECTED_FORECAST = f"""
WITH {_FACTORS}, {FORECASTS}
SELECT {CELL}, prediction, coalesce(known_factor, 1) AS factor, prediction * factor AS corrected
FROM forecasts LEFT JOIN factors USING (provider_id, target_group_id)
WHERE model_name = 'baseline' AND calendar_dt >= DATE '2022-04-21'
"""

SHIFT_ADAPTED_HISTORY = f"""
WITH {_FACTORS}
SELECT {CELL}, num_tracking,
       if(sum(weight) OVER poi_day = 0, num_tracking,
          weight / sum(weight) OVER poi_day * sum(num_tracking) OVER poi_day) AS adapted
FROM (
    SELECT *, num_tracking * coalesce(known_factor, 1) AS weight
    FROM actuals LEFT JOIN factors USING (provider_id, target_group_id)
    WHERE calendar_dt < DATE '2022-04-21' AND num_tracking IS NOT NULL
)
WINDOW poi_day AS (PARTITION BY poi_id, provider_id, calendar_dt)
"""
