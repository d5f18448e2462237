"""Job tests with hand-calculated expected results, covering nulls, ties and boundaries. All data is synthetic."""

import math
from datetime import datetime
from functools import partial
from statistics import correlation

import pyarrow.parquet as pq
import pytest

from footcast.period import Period
from footcast.plans import (
    accuracy,
    drift,
    grid,
    holidays,
    quality,
    seasons,
    training_data,
)
from tests.support import day, days, collect_sorted_rows, write_warehouse

YOUNG = 1
OLD = 2
AGELESS = 3
UNKNOWN = 41
UNLISTED = 99
GROUPS = [
    (YOUNG, "male", "", 49),
    (OLD, "male", "", 50),
    (AGELESS, "male", "", None),
    (UNKNOWN, "unknown", "", None),
]
EARLY = day("2019-01-01")
MONDAY = day("2022-05-02")
BEFORE_PRE = day("2022-03-06")
FIRST_PRE = day("2022-03-07")
LAST_PRE = day("2022-04-20")
FIRST_POST = day("2022-04-21")
LAST_POST = day("2022-05-29")
AFTER_POST = day("2022-05-30")


def count(date, visitors, group=YOUNG, poi=1, hour=8, provider=6, version=0):
    return (date, hour, poi, provider, group, visitors, datetime(2023, 1, 1, version))


def forecast_row(model, date, value, group=YOUNG, poi=1, hour=8, provider=6):
    return (model, date, hour, poi, provider, group, value)


def live(*pois, since=EARLY):
    return {
        "pois": [(n, 6, 1, 0) for n in pois],
        "sites": [(1, 6, since)],
        "poi_mapping": [(n, 6, 0) for n in pois],
    }


def poi_mapping_row(poi, state, country):
    return (poi, 6, 0, None, None, None, None, state, country)


def approx_rows(rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_warehouse(tmp_path / "tables", **tables))
    )


def test_imputation_coverage(run):
    result = run(
        partial(
            grid.imputation_coverage, period=Period.parse("2022-04-25..2022-05-09")
        ),
        **live(1),
        target_groups=GROUPS[:1],
        opening_hours=[(1, 6, 0, [8, 9, 9, 10]), (2, 6, 0, [9])],
        special_opening_hours=[(1, 6, day("2022-05-09")), (2, 6, MONDAY)],
        predictions=[
            *[forecast_row("a", MONDAY, 0.0)] * 2,
            forecast_row("a", MONDAY, None, hour=9),
            forecast_row("a", MONDAY, 1.0, poi=2, hour=9),
            forecast_row("a", MONDAY, 1.0, poi=2, hour=10),
            forecast_row("b", MONDAY, None),
        ],
    )
    no_coverage = (3, 0, 0, 3)
    assert result[:2] == [("a", "202204", *no_coverage), ("a", "202205", 3, 1, 1, 1)]
    assert result[2:] == [("b", "202204", *no_coverage), ("b", "202205", *no_coverage)]


def test_reporting_gaps(run):
    may = dict(enumerate(days("2022-05-01", "2022-05-12"), start=1))
    result = run(
        quality.reporting_gaps,
        **live(1, 2, 3, since=may[3]),
        opening_hours=[
            *((1, 6, weekday, [8]) for weekday in range(5)),
            (2, 6, 0, [8]),
            (3, 6, 0, []),
        ],
        special_opening_hours=[(1, 6, may[9])],
        trackings=[
            count(may[2], 1, poi=7),
            count(may[4], 0, hour=23, group=UNLISTED),
            count(may[6], 5),
            count(may[6], None, version=1),
            count(may[7], 5),
            count(may[11], 5),
            count(may[12], 1, provider=7),
        ],
    )
    gaps = [(1, 3, 3, 1), (1, 5, 10, 3), (1, 12, 12, 1), (2, 9, 9, 1)]
    assert result == [
        (poi, 6, may[start], may[end], missing_days)
        for poi, start, end, missing_days in gaps
    ]


def test_shift_date_detection(run):
    dates = days("2022-01-01", "2022-01-30")
    shifted = [
        count(date, 10, YOUNG if i < 15 else OLD) for i, date in enumerate(dates)
    ]
    stable = [count(date, 1, group, poi=2) for date in dates for group in (YOUNG, OLD)]
    short_history = [count(date, 5, poi=3) for date in dates[:27]]
    short_history += [count(dates[27], 0, poi=3), count(dates[28], 9, AGELESS, poi=3)]
    result = run(
        drift.shift_date_detection,
        target_groups=GROUPS,
        trackings=[*shifted, *stable, *short_history],
    )
    assert result == [
        (1, 6, dates[15], 0.0, 1.0, 75.0),
        (2, 6, dates[14], 0.5, 0.5, 0.0),
    ]


def test_transfer_goal_check(run):
    week_boundary = [day("2023-01-01"), day("2023-01-02")]
    result = run(
        accuracy.transfer_goal_check,
        trackings=[
            *(
                count(FIRST_POST, visitors, group)
                for group, visitors in ((YOUNG, 30), (OLD, 10), (UNKNOWN, 99))
            ),
            count(LAST_PRE, 99),
        ],
        predictions=[
            *(
                forecast_row("baseline", FIRST_POST, 5.0, group)
                for group in (YOUNG, OLD, OLD, UNKNOWN)
            ),
            *(
                forecast_row("baseline", date, value)
                for date, value in zip([LAST_PRE, *week_boundary], (2.0, 20.0, 40.0))
            ),
            *(
                forecast_row("new", FIRST_POST, value, group)
                for group, value in ((YOUNG, 3.0), (OLD, 1.0))
            ),
            *(
                forecast_row("new", date, value)
                for date, value in zip([LAST_PRE, *week_boundary], (None, 9.0, 5.0))
            ),
            *(forecast_row("flat", date, 7.0) for date in week_boundary),
            forecast_row("zero", FIRST_POST, 0.0),
        ],
    )
    new = ("new", 0.0, 3, correlation([10, 20, 40], [4, 9, 5]))
    assert result == approx_rows(
        [
            ("baseline", 25.0, 3, 1.0),
            ("flat", None, 2, None),
            new,
            ("zero", None, 1, None),
        ]
    )


def test_poi_distribution_shift(run):
    pre_shift = [
        count(FIRST_PRE, 6),
        count(LAST_PRE, 2, OLD),
        count(LAST_PRE, 2, AGELESS),
        count(BEFORE_PRE, 99),
    ]
    post_shift = [
        count(FIRST_POST, 5),
        count(LAST_POST, 15, OLD),
        count(AFTER_POST, 99),
        count(MONDAY, None),
    ]
    ignored = [count(MONDAY, 99, UNKNOWN), count(MONDAY, 99, UNLISTED)]
    ignored += [count(LAST_PRE, 4, poi=2), count(MONDAY, 0, poi=2)]
    result = run(
        drift.poi_distribution_shift,
        target_groups=GROUPS,
        trackings=[*pre_shift, *post_shift, *ignored],
    )
    assert result == approx_rows([(1, 6, 10, 20, 20.0, 75.0, 55.0)])


# The first three groups' shares shift from (1/2, 1/4, 1/4) to (1/4, 1/2, 0). A fourth group appears only post-shift.
SHIFTED_COUNTS = [
    *(
        count(FIRST_PRE, visitors, group)
        for group, visitors in ((YOUNG, 20), (OLD, 10))
    ),
    count(LAST_PRE, 10, AGELESS),
    count(LAST_PRE, None, OLD),
    *(
        count(LAST_POST, visitors, group)
        for group, visitors in ((YOUNG, 2), (OLD, 4), (UNLISTED, 2))
    ),
    count(AFTER_POST, 99),
    count(LAST_PRE, 5, provider=7),
]


def test_share_corrected_forecast(run):
    cases = [
        (YOUNG, 6, -3.0),
        (OLD, 6, None),
        (AGELESS, 6, 4.0),
        (UNLISTED, 6, 4.0),
        (YOUNG, 7, 4.0),
        (YOUNG, 7, 4.0),
    ]
    rows = [
        forecast_row("baseline", FIRST_POST, value, group, provider=provider)
        for group, provider, value in cases
    ]
    ignored = [
        forecast_row("baseline", LAST_PRE, 1.0),
        forecast_row("evaluation", MONDAY, 1.0),
    ]
    result = run(
        drift.share_corrected_forecast,
        trackings=SHIFTED_COUNTS,
        predictions=[*rows, *ignored],
    )
    expected = [
        (-3.0, 0.5, -1.5),
        (None, 2.0, None),
        (4.0, 0.0, 0.0),
        (4.0, 1.0, 4.0),
        (4.0, 1.0, 4.0),
    ]
    assert [row[5:] for row in result] == expected


def test_shift_adapted_history(run):
    earlier_counts = [count(BEFORE_PRE, 6), count(BEFORE_PRE, 6, UNLISTED)]
    result = run(
        drift.shift_adapted_history, trackings=[*SHIFTED_COUNTS, *earlier_counts]
    )
    expected = [
        (BEFORE_PRE, 6, 4.0),
        (BEFORE_PRE, 6, 8.0),
        (FIRST_PRE, 20, 10.0),
        (FIRST_PRE, 10, 20.0),
    ]
    assert [(row[0], *row[5:]) for row in result] == approx_rows(
        [*expected, (LAST_PRE, 10, 10.0), (LAST_PRE, 5, 5.0)]
    )


def test_site_model_comparison(run):
    scored = [
        (1, FIRST_POST, 8, 10, 13.0, 11.0),
        (1, FIRST_POST, 9, 10, 8.0, 12.0),
        (2, FIRST_POST, 8, 4, 5.0, 10.0),
    ]
    incomplete = [(2, FIRST_POST, 9, None, 1.0, 1.0), (2, FIRST_POST, 10, 9, None, 1.0)]
    excluded_keys = [
        (1, FIRST_POST, 7),
        (1, day("2022-04-14"), 8),
        (1, day("2022-04-28"), 8),
    ]
    excluded_keys += [(3, FIRST_POST, 8), (4, FIRST_POST, 8)]
    cases = [
        *scored,
        scored[0],
        *incomplete,
        *((*key, 9, 1.0, 2.0) for key in excluded_keys),
    ]
    result = run(
        accuracy.site_model_comparison,
        pois=[(1, 6, 5, 0), (2, 6, 5, 0), (3, 6, 5, None), (4, 6, None, 0)],
        opening_hours=[(poi, 6, 3, [8, 9, 10]) for poi in range(1, 5)],
        special_opening_hours=[(1, 6, day("2022-04-28"))],
        trackings=[
            count(date, visitors, poi=poi, hour=hour)
            for poi, date, hour, visitors, *_ in cases
        ],
        predictions=[
            forecast_row(model, date, value, poi=poi, hour=hour)
            for poi, date, hour, _, *values in cases
            for model, value in zip(("baseline", "evaluation"), values)
        ],
    )
    assert result == [(5, 6, 2, 3, 24, 2.0, 3.0, 1)]


def test_warehouse_integrity_audit(run):
    result = run(
        quality.warehouse_integrity_audit,
        trackings=[
            *[count(MONDAY, None)] * 3,
            count(MONDAY, 4, version=1),
            *[count(MONDAY, 1, UNLISTED, provider=7)] * 2,
        ],
        predictions=[
            *[forecast_row("a", MONDAY, None)] * 2,
            forecast_row("b", MONDAY, None),
        ],
        pois=[(1, 6, 1, None), (2, 6, None, 0), (3, 6, 2, None), (4, 6, 3, 1)],
        sites=[(1, 6, EARLY), (2, 6, None), (3, 7, EARLY)],
        poi_mapping=[(1, 6, None), (2, 6, 1), (3, 6, 0), (4, 7, 1)],
        target_groups=GROUPS,
        opening_hours=[(1, 6, 0, [8, 9, 8]), (2, 6, 0, []), (3, 6, 0, None)],
        special_opening_hours=[(1, 6, MONDAY), (1, 7, MONDAY)],
    )
    assert dict(result) == {
        "trackings_repeated": 3,
        "predictions_repeated": 1,
        "special_days_repeated": 0,
        "trackings_replaced": 1,
        "trackings_unknown_poi": 1,
        "trackings_unknown_group": 1,
        "poi_without_go_live": 3,
        "poi_without_mapping": 1,
        "poi_without_hours": 3,
        "inactive_mismatch": 2,
        "open_hour_repeated": 1,
    }


def test_holiday_effect_profile(run):
    mondays = [
        (day("2022-04-25"), 10),
        (MONDAY, 0),
        (day("2022-05-09"), 30),
        (day("2022-05-09"), 30),
    ]
    other_days = [
        (day("2022-05-10"), 50),
        (day("2022-05-03"), None),
        (day("2022-05-04"), 0),
    ]
    result = run(
        holidays.holiday_effect_profile,
        daily_customers=[
            *((1, 6, *row) for row in (*mondays, *other_days)),
            (2, 6, MONDAY, 8),
        ],
        poi_mapping=[poi_mapping_row(1, "N", "AA"), poi_mapping_row(2, None, "AA")],
        public_holidays=[
            (MONDAY, "AA", None, "Feast"),
            (MONDAY, "AA", "N", "Feast"),
            (MONDAY, "BB", "N", "Abroad"),
        ],
    )
    assert result == [
        ("Feast", -7, 1, 1, 0.5),
        ("Feast", 0, 2, 2, 0.5),
        ("Feast", 7, 1, 1, 1.5),
    ]


def test_holiday_encoding_comparison(run):
    # Each month has a Monday with the label 0.5 and a Tuesday with 1.5. The store closes on Sundays and on 8 June.
    series = [
        (MONDAY, 10),
        (day("2022-05-03"), 30),
        (day("2022-06-06"), 1),
        (day("2022-06-07"), 3),
    ]
    series += [(day("2022-06-09"), 0)]
    result = run(
        partial(holidays.holiday_encoding_comparison, train_days=2),
        daily_customers=[(1, 6, *row) for row in series * 2],
        poi_mapping=[poi_mapping_row(1, "N", "AA")],
        opening_hours=[(1, 6, weekday, [8]) for weekday in range(6)],
        special_opening_hours=[(1, 6, day("2022-06-08"))],
    )
    unseen = [
        (encoding, 2, 2, 2, 0.25)
        for encoding in ("combined_8d", "distance_2d", "period_4d", "weekday_month")
    ]
    assert result == sorted([*unseen, ("weekday", 2, 2, 0, 0.0)])


def test_season_features_custom_anchors(run):
    def normal_pdf(distance):
        return math.exp(-(distance**2) / 2) / math.sqrt(2 * math.pi)

    new_year = day("2021-01-01")
    anchors = [day("2021-01-02"), day("2021-01-04")]
    holiday_rows = [
        (d, "AA", None) for d in (*anchors, *anchors, day("2022-01-01"))
    ] + [(day("2021-06-01"), "AA", "N")]
    holiday_rows += [
        (d, "BB", None) for d in (new_year, day("2021-01-03"), day("2021-12-31"))
    ]
    result = run(
        seasons.season_features_custom_anchors,
        daily_customers=[
            *((poi, 6, new_year, None) for poi in (1, 2, 3)),
            (1, 6, day("2022-01-01"), 5),
        ],
        poi_mapping=[
            poi_mapping_row(1, "N", "AA"),
            poi_mapping_row(2, None, "BB"),
            poi_mapping_row(3, "N", None),
        ],
        public_holidays=holiday_rows,
    )
    # The Gaussian has a sigma of one day. In AA, 1 January precedes the first anchor, so it wraps around to the last.
    weight_aa = normal_pdf(1) + normal_pdf(2)
    weight_bb = normal_pdf(0) + normal_pdf(1)
    assert [row[:2] for row in result] == [("AA", new_year)] * 2 + [
        ("BB", new_year)
    ] * 3
    assert [row[3] for row in result] == pytest.approx(
        [weight_aa, 1 - weight_aa, weight_bb, 1 - weight_bb, 0]
    )


def test_store_series_decomposition(run):
    # Two Mondays 14 days apart across New Year and a Tuesday 15 days later. Zero and null counts are excluded.
    series = [
        ("2021-12-27", 10),
        ("2022-01-10", 30),
        ("2022-01-10", 30),
        ("2022-01-25", 80),
        ("2022-01-26", 0),
    ]
    customers = [
        *((1, 6, day(date), visitors) for date, visitors in series),
        (1, 6, MONDAY, None),
        (1, 7, MONDAY, 7),
    ]
    result = run(training_data.store_series_decomposition, daily_customers=customers)
    expected = [
        (40.0, 0.5, 1.0, 0.5),
        (40.0, 0.5, 1.0, 1.5),
        (40.0, 2.0, 1.25, 0.8),
        (7.0, 1.0, 1.0, 1.0),
    ]
    assert [row[4:] for row in result] == approx_rows(expected)


@pytest.mark.parametrize(
    ("job", "folder", "train"),
    [
        (training_data.chronological_split, "daily_series", [0, None]),
        (training_data.forecast_training_table, "training_table", [0]),
    ],
)
def test_writes_train_and_test_to_separate_partitions(run, out, job, folder, train):
    customers = [
        (1, 6, FIRST_PRE, 0),
        (1, 6, FIRST_PRE, 0),
        (2, 6, LAST_PRE, None),
        (1, 6, MONDAY, 7),
    ]
    run(partial(job, train_days=2, output_dir=out), daily_customers=customers)
    splits = [
        pq.read_table(f"{out}/{folder}/dataset={split}").sort_by("calendar_dt")
        for split in ("train", "test")
    ]
    assert [split["customers"].to_pylist() for split in splits] == [train, [7]]
