"""Tests for date keys, holiday encoding and seasonal features against known values and pure-Python references."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from footcast.functions import dates
from footcast.functions.seasons import SeasonPrior
from footcast.functions.segments import age_bucket, gender_age_key
from footcast.keys import POI_KEY
from footcast.operators.closed_days import encode_closures, join_encoding
from footcast.operators.grid import date_spine
from footcast.operators.seasonality import build_seasonal_features
from footcast.period import EMPTY_PERIOD, Period
from footcast.plans import holidays, holidays_sql, seasons
from footcast.sources.dated_table import DateBlocks, DatePartitionedTable
from tests.awkward import MAPPING, OPENING_HOURS
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    day,
    days,
    make_dataframe,
    collect_sorted_rows,
    stopping_at,
    write_warehouse,
)

CLOSURES_SCHEMA = "store int, closed_weekdays array<int>, closed_dates array<date>"


def test_date_keys_match_standard_library(spark):
    date_col = col("calendar_dt")
    keys_df = date_spine(spark, Period.parse("1995-01-01..2035-12-31")).select(
        date_col,
        dates.weekday_index(date_col),
        dates.year_month(date_col),
        dates.month_day(date_col),
        dates.year_week(date_col),
        dates.iso_year_week(date_col),
        dates.week_start(dates.year_week(date_col)),
        dates.date_ordinal(date_col),
        dates.format_date_hour(date_col, lit(7)),
    )
    assert collect_sorted_rows(keys_df) == [
        (
            d,
            d.weekday(),
            *(d.strftime(pattern) for pattern in ("%Y%m", "%m-%d", "%Y%W", "%G%V")),
            d - timedelta(d.weekday()),
            d.toordinal(),
            f"{d} 07:00",
        )
        for d in days("1995-01-01", "2035-12-31")
    ]


def test_segment_labels(spark):
    ages_df = make_dataframe(
        spark,
        "age int",
        [(None,), (0,), (10,), (11,), (30,), (31,), (60,), (64,), (65,), (100,)],
    )
    assert collect_sorted_rows(
        ages_df.select(
            "age", age_bucket(col("age")), gender_age_key(lit("male"), "age")
        )
    ) == [
        (None, "unknown", "male_00"),
        (0, "kids", "male_00"),
        (10, "kids", "male_10"),
        (11, None, "male_11"),
        (30, "young_adults", "male_30"),
        (31, None, "male_31"),
        (60, "adults", "male_60"),
        (64, None, "male_64"),
        (65, "pensioner", "male_65"),
        (100, "pensioner", "male_100"),
    ]


def test_period_and_date_block_operations():
    period = Period.parse("2022-03-15..2022-03-19")
    assert [str(chunk) for chunk in period.chunks(2)][1:] == [
        "2022-03-17..2022-03-18",
        "2022-03-19..2022-03-19",
    ]
    assert Period(period.last, period.first).chunks(2) == []
    assert DateBlocks(7).starts(period.padded(0, 2)) == [
        day("2022-03-14"),
        day("2022-03-21"),
    ]
    assert str(period.followed_through(day("2022-04-01"))) == "2022-03-20..2022-04-01"
    assert (
        Period.covering([EMPTY_PERIOD, period]) == period
        and not EMPTY_PERIOD.followed_through(period.last).num_days
    )
    with pytest.raises(ValueError):
        period.chunks(0)


def test_holiday_encoding_of_easter_and_whitsun_2021(spark):
    closures_df = make_dataframe(
        spark,
        CLOSURES_SCHEMA,
        [(1, [6], [day("2021-04-02"), day("2021-04-05"), day("2021-05-24")])],
    )
    spring = Period.parse("2021-03-01..2021-06-30")
    encoded = {
        str(row[1])[5:]: row[3:]
        for row in collect_sorted_rows(
            encode_closures(closures_df, ["store"], spring, spring)
        )
    }
    # Days until the next closed day, days since the previous one, and the length of each of those closures.
    expected = {
        "03-28": (5, 7, 1, 1),
        "03-29": (4, 1, 1, 1),
        "03-30": (3, 2, 1, 1),
        "03-31": (2, 3, 1, 1),
        "04-01": (1, 4, 1, 1),
        "04-02": (2, 5, 2, 1),
        "04-03": (1, 1, 2, 1),
        "04-04": (1, 2, 2, 1),
        "04-05": (6, 1, 1, 2),
        "05-14": (2, 5, 1, 1),
        "05-15": (1, 6, 1, 1),
        "05-16": (7, 7, 2, 1),
        "05-17": (6, 1, 2, 1),
        "05-21": (2, 5, 2, 1),
        "05-22": (1, 6, 2, 1),
        "05-23": (1, 7, 2, 1),
        "05-24": (6, 1, 1, 2),
    }
    assert {date: encoded[date] for date in expected} == expected


def test_holiday_encoding_matches_brute_force_search(spark):
    rng = random.Random(3)
    calendar_dates = days("2021-01-01", "2021-02-15")
    stores = [
        (
            n,
            rng.sample(range(7), rng.randrange(8)),
            rng.sample(calendar_dates, rng.choice([0, 1, 20])),
        )
        for n in range(80)
    ]

    def get_run_length(closed_dates, date):
        def count_closed_days(step):
            return next(
                n for n in range(99) if date + timedelta(n * step) not in closed_dates
            )

        return date and count_closed_days(1) + count_closed_days(-1) - 1

    expected = []
    for store, closed_weekdays, explicit_dates in stores:
        closed_dates = {
            date
            for date in calendar_dates
            if date.weekday() in closed_weekdays or date in explicit_dates
        }
        for date in calendar_dates[5:-5]:
            next_closed = min((d for d in closed_dates if d > date), default=None)
            prev_closed = max((d for d in closed_dates if d < date), default=None)
            distances = (
                next_closed and (next_closed - date).days,
                prev_closed and (date - prev_closed).days,
            )
            run_lengths = (
                get_run_length(closed_dates, next_closed),
                get_run_length(closed_dates, prev_closed),
            )
            expected.append(
                (store, date, date in closed_dates, *distances, *run_lengths)
            )
    period = Period(calendar_dates[5], calendar_dates[-6])
    calendar_period = Period(calendar_dates[0], calendar_dates[-1])
    assert (
        collect_sorted_rows(
            encode_closures(
                make_dataframe(spark, CLOSURES_SCHEMA, stores),
                ["store"],
                period,
                calendar_period,
            )
        )
        == expected
    )


def test_join_encoding_on_sparse_dates_matches_full_encoding(spark):
    schema = "poi_id bigint, provider_id bigint, closed_weekdays array<int>, closed_dates array<date>"
    closures_df = make_dataframe(
        spark,
        schema,
        [(1, 6, [6], [day("2021-04-05")]), (1, 7, [], []), (2, 6, list(range(7)), [])],
    )
    april = Period.parse("2021-04-01..2021-04-30")
    calendar_period = Period.parse("2021-03-01..2021-05-31")
    full_encoding = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            encode_closures(closures_df, POI_KEY, april, calendar_period)
        )
    }
    store_keys = [(1, 6), (1, 7), (2, 6), (3, 6)]
    join_keys = [
        (*store_key, date)
        for store_key in store_keys
        for date in days("2021-03-30", "2021-05-02")[::2]
    ]

    joined_df = join_encoding(
        make_dataframe(
            spark, "poi_id long, provider_id long, calendar_dt date", join_keys
        ),
        closures_df,
        april,
        calendar_period,
    )
    assert collect_sorted_rows(joined_df) == [
        (*key, *full_encoding.get(key, [None] * 5)) for key in join_keys
    ]


def test_rejects_dates_outside_calendar_period(spark, awkward):
    with pytest.raises(ValueError, match="must include"):
        holidays.holiday_encoding_regional(
            spark, awkward, period=Period.parse("2024-01-01..2024-12-31")
        )


def test_reencoding_overwrites_only_requested_dates(spark, awkward, tmp_path, out):
    original_rows = collect_sorted_rows(
        holidays.holiday_encoding_4d(spark, awkward, output_dir=out)
    )
    original_mtimes = get_data_file_mtimes(out)
    week = Period.parse("2022-03-14..2022-03-20")
    no_special_days_dir = write_warehouse(
        tmp_path / "changed", poi_mapping=MAPPING[:4], opening_hours=OPENING_HOURS
    )
    updated_rows = collect_sorted_rows(
        holidays.holiday_encoding_4d(
            spark, no_special_days_dir, period=week, output_dir=out
        )
    )

    unchanged_rows = [
        row for row in original_rows if not week.first <= row[2] <= week.last
    ]
    stored_rows = collect_sorted_rows(holidays.encoding_table(spark, out).read())
    assert (
        len(updated_rows) == 4 * 7
        and len(stored_rows) == len(unchanged_rows) + len(updated_rows)
        and {*stored_rows} == {*unchanged_rows, *updated_rows}
    )
    assert (
        len(
            {
                name.split("/")[1]
                for name in original_mtimes.keys() - get_data_file_mtimes(out).keys()
            }
        )
        == 1
    )


def test_refresh_matches_full_encoding_and_is_idempotent(spark, awkward, out):
    changes = collect_sorted_rows(
        holidays.holiday_encoding_refresh(spark, awkward, output_dir=out)
    )
    assert min(row[2] for row in changes) == day("2021-02-03")
    assert holidays.holiday_encoding_refresh(spark, awkward, output_dir=out).isEmpty()
    assert_matches_sql(
        holidays.encoding_table(spark, out).read(),
        awkward,
        holidays_sql.HOLIDAY_ENCODING_4D,
    )


def test_next_write_recovers_partition_lost_by_interrupted_upsert(spark, tmp_path):
    schema = "calendar_dt date, store int, value int"
    monday = day("2022-01-03")
    tuesday = day("2022-01-04")
    later_date = day("2022-09-01")
    table = DatePartitionedTable(spark, str(tmp_path / "table"), schema)
    table.write_blocks(
        make_dataframe(spark, schema, [(monday, 1, 10), (tuesday, 1, 20)])
    )
    with stopping_at(DatePartitionedTable, "write_blocks", lambda *_: True):
        table.upsert(
            make_dataframe(spark, schema, [(tuesday, 1, 21)]), ["calendar_dt", "store"]
        )
    # Simulate a partition overwrite that failed after deleting the old files.
    for name in get_data_file_mtimes(table.folder):
        (tmp_path / "table" / name).unlink()
    with pytest.raises(RuntimeError, match="stopped halfway"):
        table.read()

    table.upsert(
        make_dataframe(spark, schema, [(later_date, 1, 30)]), ["calendar_dt", "store"]
    )
    assert collect_sorted_rows(table.read()) == [
        (monday, 1, 10),
        (tuesday, 1, 21),
        (later_date, 1, 30),
    ]
    assert len(table.read(Period(later_date, later_date)).inputFiles()) == 1
    with pytest.raises(ValueError, match="other than blocks of 7 days"):
        DatePartitionedTable(spark, table.folder, schema, blocks=DateBlocks(7))


def test_seasonal_features_match_known_values(spark):
    expected = {
        day("2021-04-15"): [0.6827, 0.1547, 0.0030, 0.1596],
        day("2021-05-10"): [0.6172, 0.3133, 0.0071, 0.0624],
        day("2021-12-10"): [0.0419, 0.0145, 0.4037, 0.5398],
    }
    encoded_rows = collect_sorted_rows(
        build_seasonal_features(
            make_dataframe(spark, "calendar_dt date", [(date,) for date in expected])
        )
    )
    assert {
        date: [round(value, 4) for value in values] for date, *values in encoded_rows
    } == expected

    (six_season_row,) = collect_sorted_rows(
        build_seasonal_features(
            make_dataframe(spark, "calendar_dt date", [(day("2021-01-10"),)]),
            SeasonPrior(6, 0),
        )
    )
    assert six_season_row[1:] == pytest.approx(
        [0.579623, 0.046579, 0.000090, 0.000005, 0.009230, 0.364472], abs=1e-6
    )


def test_small_sigma_assigns_all_weight_to_current_season(spark):
    mid_spring_df = make_dataframe(spark, "calendar_dt date", [(day("2021-04-15"),)])
    assert collect_sorted_rows(build_seasonal_features(mid_spring_df, sigma_days=5.0))[
        0
    ][1:] == pytest.approx([1, 0, 0, 0], abs=1e-9)


@pytest.mark.parametrize(
    ("splits", "month_shift"), [(1, 0), (0, 0), (13, 0), (4, 3), (12, 1), (4, -1)]
)
def test_rejects_invalid_season_priors(spark, awkward, splits, month_shift):
    with pytest.raises(ValueError):
        seasons.calendar_feature_table(
            spark, awkward, splits=splits, month_shift=month_shift
        )


def test_extending_horizon_only_appends_dates(spark, awkward, out):
    seasons.calendar_feature_table(spark, awkward, horizon_years=0, output_dir=out)
    original_mtimes = get_data_file_mtimes(out)
    extended_rows = collect_sorted_rows(
        seasons.calendar_feature_table(spark, awkward, horizon_years=2, output_dir=out)
    )
    assert [row[0] for row in extended_rows] == days("2019-12-30", "2024-12-31")
    assert all(sum(values) == pytest.approx(1) for _, *values in extended_rows)
    assert original_mtimes.items() < get_data_file_mtimes(out).items()
    with pytest.raises(ValueError, match="choose another folder"):
        seasons.calendar_feature_table(
            spark, awkward, splits=6, month_shift=0, output_dir=out
        )
