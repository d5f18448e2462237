"""A small warehouse of synthetic edge-case test data.

Fact rows are concentrated in a few cells so that counts, predictions and peers share join keys. Dates cluster around
the boundaries of the periods that the jobs use.
"""

from __future__ import annotations

import random
from datetime import datetime, time, timedelta
from itertools import product

from tests.plain_tfrecord import make_census_features, example, record
from tests.support import day, days

EARLY_DATE = day("2019-01-01")
ALL_HOURS = list(range(24))

POIS = [
    (1, 6, 10, 0),
    (1, 7, 10, 0),  # same IDs under a different provider
    (2, 6, 10, 0),  # never closes
    (3, 6, 11, 0),  # goes live within the validation period
    (4, 6, 10, 0),  # inactive in the mapping only
    (5, 6, 10, None),
    (6, 6, 10, 0),  # has no opening hours
    (7, 6, None, 0),
    (8, 6, 10, 0),  # not in the mapping
    (10, 6, 12, 0),  # its site has no go-live date
    (11, 6, 10, 0),  # never reports
    (12, 6, 13, 0),  # goes live after every period
]
SITES = [
    (10, 6, EARLY_DATE),
    (10, 7, None),
    (11, 6, day("2022-03-20")),
    (12, 6, None),
    (13, 6, day("2030-01-01")),
]
MAPPING = [
    (1, 6, 0, day("2022-03-01"), ' gate "A", east ', "p", "s", "S1", "XA"),
    (1, 7, 0, EARLY_DATE, None, "p", None, "S1", "XB"),
    (2, 6, 0, EARLY_DATE, "東口", "p", "s", "S2", "XA"),
    (3, 6, 0, day("2022-03-02"), "n", "p", "s", None, "XA"),
    (4, 6, 1, EARLY_DATE, "n", "p", "s", "S1", None),
    (5, 6, None, EARLY_DATE, "n", "p", "s", None, None),
    (6, 6, 0, None, "n", "p", "s", "S1", "XC"),
    (7, 6, 0, EARLY_DATE, "n", "p", "s", "s1", "XA"),
    (9, 6, 0, EARLY_DATE, "n", "p", "s", None, None),
    (10, 6, 0, EARLY_DATE, "n", "p", "s", "S1", "XA"),
    (11, 6, 0, EARLY_DATE, "n", "p", "s", "S1", "XA"),
    (12, 6, 0, EARLY_DATE, "n", "p", "s", "S1", "XA"),
]
GROUPS = [
    (1, "female", "0-4", 0),
    (2, "female", None, None),  # has the same gender-age key as group 1
    (3, "male", "50-54", 50),
    (4, ' odd, "name"\n', "13-14", 13),
    (5, "", "100+", 100),
    (41, "unknown", "unknown", None),
]
OPENING_HOURS = [
    *(
        (poi, 6, weekday, [9, 8, 9])
        for poi in (1, 3, 4, 5, 7, 8, 11, 12)
        for weekday in range(4)
    ),
    (1, 6, 4, []),
    (1, 6, 5, [23, 0]),
    (3, 6, 4, None),
    *((1, 7, weekday, [23]) for weekday in (0, 2, 6)),
    *((poi, 6, weekday, ALL_HOURS) for poi in (2, 9, 10) for weekday in range(7)),
]
SPECIAL_DAYS = [
    *(
        (1, 6, day(text))
        for text in (
            "2022-03-16",
            "2022-03-16",
            "2022-03-20",
            "2022-05-25",
            "2023-07-02",
        )
    ),
    *(
        (3, 6, date)
        for date in days("2023-06-20", "2023-07-04") + days("2019-11-25", "2020-01-02")
    ),
    *((4, 6, date) for date in days("2023-12-28", "2024-02-10")),
    (9, 6, day("2019-06-01")),
    (9, 6, day("2025-06-01")),
    (10, 6, day("2021-02-03")),
    (10, 6, day("2023-07-01")),
    (99, 6, day("2022-03-15")),
]
HOLIDAYS = [
    *(
        (day(f"{year}-01-01"), "XA", None, "First Day")
        for year in (2020, 2021, 2021, 2022)
    ),
    *((day(f"{year}-12-31"), "XA", None, "Last Day") for year in (2020, 2021)),
    (day("2021-01-01"), "XA", "S1", "First Day"),
    (day("2021-04-02"), "XA", None, "Spring Day"),
    (day("2021-04-05"), "XA", "S1", "Spring Day"),
    (day("2021-04-05"), "XA", "S2", "spring day"),
    (day("2022-06-06"), "XB", "S1", "Spring Day"),
    (day("2022-12-24"), "XB", None, "Eve"),
    (day("2022-12-25"), "XB", None, "Feast"),
]

_VALID_LINE = "39, State-gov, 77516, Bachelors, 13, Single, Clerk, Alone, Blue, Male, 2174, 0, 40, Atlantis, <=50K"


def make_census_line(**overrides: str) -> str:
    """Build a census line from the valid template, overriding fields by position with ``f0`` to ``f14``."""
    return ", ".join(
        overrides.get(f"f{index}", value)
        for index, value in enumerate(_VALID_LINE.split(", "))
    )


# A mix of valid and deliberately malformed lines.
TRAIN_LINES = [
    _VALID_LINE,
    _VALID_LINE,
    _VALID_LINE.replace(", ", ","),
    make_census_line(f0="-0.50", f1="?", f4="", f6="\U0001f600", f14=">50K"),
    make_census_line(
        f0="\t123456789 ", f1="state-gov", f4="many", f6="\uff21", f14=" >50K. "
    ),
    make_census_line(f1="\u00a0State-gov", f4="1e1", f6='"Clerk', f14="."),
    make_census_line(f6="e\u0301", f10="0", f14="rich"),
    make_census_line(f6="\u00e9", f2="", f4="-3", f12="1\x0b"),
    make_census_line(f6="x" * 5000),
    "",
    " \t",
    ",",
    _VALID_LINE + ", extra",
    make_census_line(f0="1234567890"),
    make_census_line(f0="5.", f1=""),
    make_census_line(f10="+1", f12="NaN"),
    make_census_line(f12="\u0664\u0660"),
    make_census_line(f12="40\u2028"),
    make_census_line(f5=" ", f13=""),
    make_census_line(f14=""),
]
TEST_LINES = [
    _VALID_LINE + ".",
    _VALID_LINE + ".",
    _VALID_LINE,
    _VALID_LINE + "..",
    _VALID_LINE + ". ",
    _VALID_LINE + ".\u2028",
    make_census_line(f0="-7", f6="Pilot", f11="9", f13="Mu", f14=">50K."),
    make_census_line(f0="-7.0", f6="pilot", f11="-0", f4="99", f14=">50K."),
    make_census_line(f14="."),
    ".",
]


def make_edge_case_shards() -> list[tuple[str, bytes]]:
    """Build a mix of valid and deliberately corrupted TFRecord shards."""

    def make_record(index: int, **overrides: list) -> bytes:
        return record(example(make_census_features(index) | overrides))

    def flip_bit(data: bytes, offset: int) -> bytes:
        return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]

    bad_records = [
        flip_bit(make_record(1), 40),
        make_record(2, sex=[1.0]),
        make_record(3, age=[1]),
        make_record(4, label=[1.0]),
        make_record(5, race=[1, 2]),
        make_record(6, age=[]),
        record(
            example(
                {
                    name: values
                    for name, values in make_census_features(7).items()
                    if name != "sex"
                }
            )
        ),
        record(b""),
        record(example(make_census_features(8))[:-3]),
        record(b"\xff" * 30),
    ]
    reordered = record(example(dict(reversed(make_census_features(9).items()))))
    edge_cases = [
        reordered,
        make_record(10, extra=[b"x" * 3000]),
        make_record(11, race=[-5], sex=[2**62]),
        make_record(12),
        make_record(12),
    ]
    return [
        (
            "train_transformed/large",
            b"".join(make_record(index % 50) for index in range(600)),
        ),
        (
            "train_transformed/mixed",
            b"".join(
                bad_records[:5] + edge_cases + bad_records[5:] + [make_record(13)]
            ),
        ),
        ("train_transformed/empty", b""),
        (
            "train_transformed/bad-length",
            make_record(14) + flip_bit(make_record(15), 0) + make_record(16),
        ),
        ("test_transformed/cut-in-head", make_record(17) + make_record(18)[:11]),
        (
            "test_transformed/cut-in-record",
            b"".join(edge_cases) + bad_records[0] + make_record(19)[:-1],
        ),
        ("test_transformed/only-a-head", make_record(20)[:12]),
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    boundary_dates = [
        "2021-12-31",
        "2022-01-01",
        "2022-01-02",
        "2022-01-03",
        "2022-12-31",
        "2023-01-01",
        "2023-12-31",
    ]
    dates = [
        *map(day, boundary_dates),
        day("2024-01-01"),
        *days("2022-03-06", "2022-05-31"),
    ]
    poi_keys = [(1, 6), (1, 7), (2, 6), (3, 6), (4, 6), (6, 6), (8, 6), (99, 6)]
    trackings, predictions = [], []
    for date, hour, (poi, provider), group in product(
        dates, (8, 23), poi_keys, (1, 2, 3, 4, 5, 41, 77)
    ):
        cell = (date, hour, poi, provider, group)
        is_shifted = group == 3 and date >= day("2022-04-21")
        for delay in rng.sample([0, 1, 9, 40], rng.choice([0, 0, 1, 1, 2, 3])):
            count = rng.choice(
                [None, 0, rng.randrange(30), rng.randrange(200 if is_shifted else 30)]
            )
            report = (*cell, count, datetime.combine(date + timedelta(delay), time()))
            trackings += [report] * rng.choice([1, 1, 1, 2]) if date.year < 2023 else []
        for model in ("baseline", "evaluation"):
            value = rng.choice([None, -2.5, -0.5, 0.5, 2.5, rng.randrange(200) / 8])
            predictions += [(model, *cell, value)] * rng.choice([0, 0, 1, 2])
    hot_key = (day("2022-03-15"), 9, 1, 6, 3)
    trackings += [
        (*hot_key, second, datetime(2022, 3, 15, 9) + timedelta(seconds=second))
        for second in range(3000)
    ]
    predictions += [
        ("only nulls", day("2022-05-02"), 8, 1, 6, 1, None),
        ("a.`b`", day("2020-01-01"), 8, 1, 9, 41, 1.0),
    ]

    customers = []
    for date in days("2019-12-30", "2022-03-31"):
        if date.day == 13:
            continue
        for store in [(1, 6), (1, 7), (2, 6), (6, 6), (8, 6), (9, 6), (10, 6)]:
            customers += [
                (*store, date, rng.choice([None, 0, *range(90, 110)]))
            ] * rng.choice([0, 1, 1, 1, 2])
        customers += [(3, 6, date, 7), (4, 6, date, None), (5, 6, date, 0)][
            : 3 if date.day < 5 else 0
        ]
    customers += [
        (7, 6, date, 50 + date.day) for date in days("2022-03-01", "2022-03-12")
    ]

    files = {
        "a.data": ("train", TRAIN_LINES),
        "a.test": ("test", TEST_LINES),
        "b.test": ("test", ["|header", ""]),
    }
    lines = [
        (split, name, i, text)
        for name, (split, texts) in files.items()
        for i, text in enumerate(texts, start=1)
    ]
    rng.shuffle(trackings)
    rng.shuffle(customers)
    return {
        "trackings": trackings,
        "predictions": predictions,
        "pois": POIS,
        "sites": SITES,
        "poi_mapping": MAPPING,
        "target_groups": GROUPS,
        "opening_hours": OPENING_HOURS,
        "special_opening_hours": SPECIAL_DAYS,
        "public_holidays": HOLIDAYS,
        "daily_customers": customers,
        "census_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
        "example_shards": make_edge_case_shards(),
    }
