"""DuckDB SQL equivalents of the ``seasons`` jobs with their default settings."""

from footcast.plans.grid_sql import ACTUALS, CELL
from footcast.plans.holidays_sql import SERIES

_PRIORS = "(VALUES (4, 2), (6, 0), (12, 0)) priors(splits, month_shift)"
_PRIOR_MONTHS = (
    "list_transform(range(splits), lambda i: 1 + i * 12 // splits + month_shift)"
)
_SERIES_DATES = "SELECT DISTINCT calendar_dt FROM daily_customers"


def _gaussian_curves(anchored_dates_sql: str) -> str:
    gaussian_sum = " + ".join(
        f"exp(-((day_no + {year_offset} * period - dayofyear(calendar_dt)) ** 2) / (2 * sigma * sigma))"
        for year_offset in (-1, 0, 1)
    )
    return f"""(
    SELECT *, ({gaussian_sum}) / (sigma * sqrt(2 * pi())) AS density,
           coalesce(list_max(list_filter(anchors, lambda a: dayofyear(a) <= day_no)), anchors[-1]) AS anchor_dt
    FROM (
        SELECT *, (anchors[2] - anchors[1]) / 2 AS sigma, unnest(range(1, period + 1))::INT AS day_no
        FROM (SELECT *, dayofyear(make_date(year(calendar_dt), 12, 30)) AS period FROM ({anchored_dates_sql}))
    )
)"""


def _four_season_curves(dates_sql: str) -> str:
    anchors = (
        "list_transform([3, 6, 9, 12], lambda m: make_date(year(calendar_dt), m, 1))"
    )
    return f"""(
    SELECT calendar_dt, day_no, ['spring', 'summer', 'autumn', 'winter'][month(anchor_dt) // 3] AS season, density
    FROM {_gaussian_curves(f"SELECT calendar_dt, {anchors} AS anchors FROM ({dates_sql})")}
)"""


def four_seasons(dates_sql: str = _SERIES_DATES) -> str:
    """Build a subquery that computes the four seasonal features for the distinct dates returned by ``dates_sql``."""
    season_names = ("spring", "summer", "autumn", "winter")
    season_aggs = ", ".join(
        f"sum(density) FILTER (season = '{name}') AS {name}" for name in season_names
    )
    return f"(SELECT calendar_dt, {season_aggs} FROM {_four_season_curves(dates_sql)} GROUP BY calendar_dt)"


CALENDAR_FEATURE_TABLE = "FROM " + four_seasons("""
    SELECT unnest(generate_series(earliest, make_date(year(latest) + 10, 12, 31), INTERVAL 1 DAY))::DATE AS calendar_dt
    FROM (SELECT min(calendar_dt) AS earliest, max(calendar_dt) AS latest FROM daily_customers)
""")

HOURLY_SEASON_FEATURES = f"""
WITH {ACTUALS}
SELECT {CELL}, num_tracking, spring, summer, autumn, winter
FROM actuals JOIN {four_seasons("SELECT DISTINCT calendar_dt FROM trackings")} USING (calendar_dt)
"""

_PRIOR_ANCHORS = f"""
    SELECT *, list_transform({_PRIOR_MONTHS}, lambda m: make_date(year(calendar_dt), m, 1)) AS anchors
    FROM ({_SERIES_DATES}), {_PRIORS}"""

SEASON_VECTORS_BY_SPLITS = f"""
SELECT calendar_dt, splits, month_shift, list(similarity ORDER BY anchor_dt) AS features,
       list(similarity ORDER BY first_day) AS features_from_january
FROM (
    SELECT calendar_dt, splits, month_shift, anchor_dt, min(day_no) AS first_day, sum(density) AS similarity
    FROM {_gaussian_curves(_PRIOR_ANCHORS)}
    GROUP BY 1, 2, 3, 4
)
GROUP BY 1, 2, 3
"""

SEASON_FEATURES_CUSTOM_ANCHORS = f"""
WITH anchored AS (
    SELECT country_code, d.calendar_dt, list_sort(list(DISTINCT h.calendar_dt)) AS anchors
    FROM (SELECT DISTINCT country_code, calendar_dt FROM daily_customers JOIN poi_mapping USING (poi_id, provider_id)) d
    JOIN public_holidays h USING (country_code)
    WHERE state_code IS NULL AND year(h.calendar_dt) = year(d.calendar_dt)
    GROUP BY 1, 2 HAVING count(DISTINCT h.calendar_dt) >= 2
)
SELECT country_code, calendar_dt, anchor_dt, coalesce(sum(density), 0) AS similarity
FROM (SELECT country_code, calendar_dt, unnest(anchors) AS anchor_dt FROM anchored)
LEFT JOIN {_gaussian_curves("FROM anchored")} USING (country_code, calendar_dt, anchor_dt)
GROUP BY 1, 2, 3
"""

SEASONAL_CURVE = f"FROM {_four_season_curves(_SERIES_DATES)}"

STORE_SEASON_PROFILE = f"""
WITH {SERIES}
SELECT poi_id, provider_id, splits,
       coalesce(list_max(list_filter(months, lambda m: m <= month(calendar_dt))), months[-1])::INT AS anchor_month,
       count(*) AS num_days, sum(customers)::BIGINT AS total_customers, avg(customers / overall) AS season_index
FROM (SELECT *, avg(customers) OVER (PARTITION BY poi_id, provider_id) AS overall FROM series WHERE customers > 0),
     (SELECT splits, {_PRIOR_MONTHS} AS months FROM {_PRIORS})
GROUP BY 1, 2, 3, 4
"""

DATE_KEY_FEATURES = """
SELECT DISTINCT poi_id, provider_id, calendar_dt, year(calendar_dt)::INT AS cal_year,
       month(calendar_dt)::INT AS cal_month, dayofyear(calendar_dt)::INT AS day_of_year,
       (isodow(calendar_dt) - 1)::INT AS dayofweek, strftime(calendar_dt, '%Y%m') AS year_month,
       strftime(calendar_dt, '%m-%d') AS month_day, strftime(calendar_dt, '%Y%W') AS year_week,
       strftime(calendar_dt, '%G%V') AS iso_year_week, date_trunc('week', calendar_dt)::DATE AS week_start_dt,
       (calendar_dt - DATE '0001-01-01' + 1)::INT AS day_ordinal
FROM daily_customers
"""

HARMONIC_TERM_FEATURE = """
SELECT *, 10 * cos(4 * pi() * season_time) + 5 * cos(2 * pi() * season_time) AS harmonic
FROM (SELECT DISTINCT *, ((calendar_dt - DATE '0001-01-01' + 1 + 230) % 365) / 365 AS season_time FROM daily_customers)
"""
