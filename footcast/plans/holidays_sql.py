"""DuckDB reference queries for the ``holidays`` jobs with default settings, computed over a dense calendar."""

_VALUES = ("days_until_next", "days_since_last", "next_length", "last_length")

SERIES = """
series AS (
    SELECT *, if(day_index < 720, 'train', 'test') AS dataset
    FROM (
        SELECT *, (dense_rank() OVER (ORDER BY calendar_dt) - 1)::INT AS day_index
        FROM (SELECT DISTINCT * FROM daily_customers)
    )
)"""

CALENDAR = """
calendar AS (
    SELECT *, is_weekly_closed OR is_special_day AS store_closed, is_public_holiday OR dayofweek = 6 AS region_closed
    FROM (
        SELECT poi_id, provider_id, calendar_dt, (isodow(calendar_dt) - 1)::INT AS dayofweek,
               NOT EXISTS (
                   FROM opening_hours o
                   WHERE (o.poi_id, o.provider_id) = (d.poi_id, d.provider_id)
                     AND o.dayofweek = isodow(d.calendar_dt) - 1 AND len(open_hours) > 0
               ) AS is_weekly_closed,
               EXISTS (
                   FROM special_opening_hours s
                   WHERE (s.poi_id, s.provider_id, s.calendar_dt) = (d.poi_id, d.provider_id, d.calendar_dt)
               ) AS is_special_day,
               EXISTS (
                   FROM public_holidays h
                   WHERE h.calendar_dt = d.calendar_dt AND h.country_code = d.country_code
                     AND (h.state_code IS NULL OR h.state_code = d.state_code)
               ) AS is_public_holiday
        FROM (
            SELECT *, unnest(generate_series(DATE '2019-12-01', DATE '2024-01-31', INTERVAL 1 DAY))::DATE AS calendar_dt
            FROM poi_mapping
        ) d
    )
)"""


def encoding(closed_predicate: str) -> str:
    """Build a subquery with the four closure features per POI and date, given a SQL predicate on ``CALENDAR``."""
    return f"""(
    SELECT poi_id, provider_id, calendar_dt, is_closed,
           (min(closed_dt) OVER later - calendar_dt)::INT AS days_until_next,
           (calendar_dt - max(closed_dt) OVER earlier)::INT AS days_since_last,
           (arg_min(run_days, closed_dt) OVER later)::INT AS next_length,
           (arg_max(run_days, closed_dt) OVER earlier)::INT AS last_length
    FROM (
        SELECT *, count(closed_dt) OVER (PARTITION BY poi_id, provider_id, open_days_so_far) AS run_days
        FROM (
            SELECT *, if(is_closed, calendar_dt, NULL) AS closed_dt,
                   sum((NOT is_closed)::INT) OVER (PARTITION BY poi_id, provider_id ORDER BY calendar_dt)
                       AS open_days_so_far
            FROM (SELECT poi_id, provider_id, calendar_dt, {closed_predicate} AS is_closed FROM calendar)
        )
    )
    WINDOW earlier AS (
               PARTITION BY poi_id, provider_id ORDER BY calendar_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ),
           later AS (
               PARTITION BY poi_id, provider_id ORDER BY calendar_dt ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           )
    QUALIFY calendar_dt BETWEEN '2020-01-01' AND '2023-12-31'
)"""


_ENCODING_8D = f"""(
    SELECT poi_id, provider_id, calendar_dt,
           {", ".join(f"{prefix}.{name} AS {prefix}_{name}" for prefix in ("store", "region") for name in _VALUES)}
    FROM {encoding("store_closed")} store
    JOIN {encoding("region_closed")} region USING (poi_id, provider_id, calendar_dt)
)"""

CLOSED_DAY_CALENDAR = f"WITH {CALENDAR} FROM calendar WHERE calendar_dt BETWEEN '2020-01-01' AND '2023-12-31'"

CLOSED_PERIODS = f"""
WITH {CALENDAR}
SELECT poi_id, provider_id, min(calendar_dt) AS first_dt, max(calendar_dt) AS last_dt, count(*)::INT AS num_days,
       sum(is_special_day::INT)::INT AS special_days
FROM (
    SELECT *, sum((NOT store_closed)::INT) OVER (PARTITION BY poi_id, provider_id ORDER BY calendar_dt) AS run
    FROM calendar
)
WHERE store_closed
GROUP BY poi_id, provider_id, run
"""

CLOSED_DAY_DISTANCE = f"""
WITH {SERIES},
gaps AS (
    SELECT poi_id, provider_id, calendar_dt, gap
    FROM (
        SELECT *, isodow(calendar_dt + gap) - 1 AS dayofweek
        FROM (SELECT *, unnest(range(-7, 8))::INT AS gap FROM series)
    )
    ANTI JOIN (FROM opening_hours WHERE len(open_hours) > 0) USING (poi_id, provider_id, dayofweek)
    UNION ALL
    SELECT poi_id, provider_id, d.calendar_dt, s.calendar_dt - d.calendar_dt
    FROM series d JOIN special_opening_hours s USING (poi_id, provider_id)
)
SELECT poi_id, provider_id, calendar_dt, customers,
       (min(gap) FILTER (gap > 0))::INT AS days_until_next, (min(-gap) FILTER (gap < 0))::INT AS days_since_last
FROM series LEFT JOIN gaps USING (poi_id, provider_id, calendar_dt)
GROUP BY 1, 2, 3, 4
"""

HOLIDAY_ENCODING_4D = f"WITH {CALENDAR} FROM {encoding('store_closed')}"

HOLIDAY_ENCODING_REGIONAL = f"""
WITH {CALENDAR}
SELECT poi_id, provider_id, calendar_dt, if(closes, 'store', 'region') AS source,
       {", ".join(f"if(closes, store_{name}, region_{name}) AS {name}" for name in _VALUES)}
FROM {_ENCODING_8D}
JOIN (SELECT poi_id, provider_id, bool_or(store_closed) AS closes FROM calendar GROUP BY 1, 2)
    USING (poi_id, provider_id)
"""

HOLIDAY_ENCODING_8D = f"WITH {CALENDAR} FROM {_ENCODING_8D}"

HOLIDAY_ENCODING_REFRESH = f"""
WITH {CALENDAR}
FROM {encoding("store_closed")}
EXCEPT
FROM {encoding("is_weekly_closed OR (is_special_day AND calendar_dt < DATE '2023-07-01')")}
"""

HOLIDAY_EFFECT_PROFILE = f"""
WITH {SERIES},
lifts AS (
    SELECT *, customers / avg(nullif(customers, 0)) OVER (PARTITION BY poi_id, provider_id, isodow(calendar_dt)) AS lift
    FROM series
),
kept AS (
    SELECT DISTINCT poi_id, provider_id, holiday_name, calendar_dt AS holiday_dt
    FROM poi_mapping m JOIN public_holidays h USING (country_code)
    WHERE h.state_code IS NULL OR h.state_code = m.state_code
)
SELECT holiday_name, (calendar_dt - holiday_dt)::INT AS day_offset, count(*) AS num_pairs,
       count(DISTINCT (poi_id, provider_id)) AS num_stores, avg(lift) AS mean_lift
FROM lifts JOIN kept USING (poi_id, provider_id)
WHERE lift IS NOT NULL AND abs(calendar_dt - holiday_dt) <= 7
GROUP BY 1, 2
"""

HOLIDAY_ENCODING_COMPARISON = f"""
WITH {SERIES}, {CALENDAR},
examples AS (
    FROM (
        SELECT *, customers / avg(customers) OVER (PARTITION BY poi_id, provider_id, last_day(calendar_dt)) AS label
        FROM series WHERE customers > 0
    )
    JOIN {_ENCODING_8D} USING (poi_id, provider_id, calendar_dt)
)
""" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS encoding, count(DISTINCT code) FILTER (dataset = 'train') AS train_codes,
       count(*) FILTER (dataset = 'test') AS test_rows, count(*) FILTER (guess IS NULL) AS unseen_rows,
       avg((label - coalesce(guess, 1)) ** 2) FILTER (dataset = 'test') AS test_mse
FROM (
    SELECT *, avg(if(dataset = 'train', label, NULL)) OVER (PARTITION BY code) AS guess
    FROM (SELECT dataset, label, [{", ".join(feature_exprs)}]::TEXT AS code FROM examples)
)"""
    for name, feature_exprs in {
        "weekday": ["isodow(calendar_dt)"],
        "weekday_month": ["isodow(calendar_dt)", "month(calendar_dt)"],
        "distance_2d": [f"store_{name}" for name in _VALUES[:2]],
        "period_4d": [f"store_{name}" for name in _VALUES],
        "combined_8d": [
            f"{prefix}_{name}" for prefix in ("store", "region") for name in _VALUES
        ],
    }.items()
)
