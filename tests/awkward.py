"""Small edge-case tables for tests. All data, including the malformed text, is synthetic."""

import random
from datetime import datetime, timedelta

from cabtrace.schemas import CSV_HEADER
from tests.helpers import at, make_record

MALFORMED_POLYLINES = [
    None,
    "",
    "[",
    "[[1,2]",
    "[[1,2],]",
    "[[1,2]] x",
    "[[1,2]][[3,4]]",
    "[[1,2],[3]]",
    "[[1,2,3]]",
    "[[1,null]]",
    '[["1","2"]]',
    "[[NaN,2]]",
    "[[01,2]]",
    "[[1.,2]]",
    "[[+1,2]]",
    "[1,2]",
    "[[]]",
    "[(1,2)]",
    "null",
]

# Edge cases for spatial grids and formulas: points on either side of the antimeridian and a pole.
ACROSS_THE_DATE_LINE = [[179.99999, 10.0], [-179.99999, 10.0]]
ACROSS_THE_POLE = [[20.0, 89.99999], [-160.0, 89.99999]]

# Timestamps before the Unix epoch, around midnight, and in hours that DST skips or repeats.
EPOCHS = [
    -100,
    -1,
    0,
    1_678_588_200,
    1_698_539_400,
    1_698_543_000,
    1_703_980_770,
    1_704_067_199,
]


def _random_walk(rng: random.Random) -> list[list[float]]:
    east, north = rng.choice([(0, 0), (0, 0), (60, 40), (900, -300)])
    track = []
    for _ in range(rng.choice([1, 2, 3, 8, 22, 30])):
        track.append(at(east, north))
        step = rng.choice([0, 0, 9, 130, 130, 260])
        east = east + step
        north = north + step * rng.choice([0, 0.25])
    return track


def make_raw_rows() -> list[tuple]:
    rng = random.Random(1)
    tracks = [
        *MALFORMED_POLYLINES,
        "[]",
        " [\t] ",
        "[ [ -8.62911 , 41.15794 ] ,\r\n[-86.291e-1,4.1158E1] , [-8.629,41.1581] ]",
        "[[0,0],[-0.0,0.0],[0.0,-0]]",
        [at(), [0, 0], at(50), at(5_000), at(100), at(150)],
        [at(), at(700), at(30_000), at(30_501)],
        [at()] * 5 + [at(100)] + [at(200 + n) for n in range(6)],
        [at(), at(40), [41.15794, -8.62911]],
        [at(), [12.0, 95.0]],
        ACROSS_THE_DATE_LINE,
        ACROSS_THE_POLE,
        [at()] * 900,
        *(_random_walk(rng) for _ in range(70)),
    ]
    rows = [
        make_record(
            7 * index - 20,
            track,
            call_type=rng.choice(["A", "B", "C", "b", " A", "", None, 'x,"y"\\']),
            origin_call=rng.choice([None, 5, 5, 5, 2**40]),
            origin_stand=rng.choice([None, 1, 1, 2]),
            taxi_id=rng.choice([1, 1, 2, 3, -4]),
            start_epoch=rng.choice(EPOCHS) + rng.choice([0, 0, 5, 6, 600]),
            day_type=rng.choice("AAb "),
            missing_data=rng.choice([False, False, True, True, None]),
        )
        for index, track in enumerate(tracks)
    ]
    duplicate_rows = [(10**12 + n, *row[1:]) for n, row in enumerate(rows[15:45:2] * 2)]
    updated_rows = [
        make_record(2**62 + n, [at(n)], original_trip_id=row[1], start_epoch=row[6])
        for n, row in enumerate(rows[:3])
    ]
    return [
        *rows,
        *duplicate_rows,
        *updated_rows,
        make_record(999, None, taxi_id=9, origin_stand=3),
    ]


def make_store_rows() -> dict[str, list[tuple]]:
    rng = random.Random(2)
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 50),
        datetime(2022, 3, 13, 2, 30),
        datetime(2022, 11, 30, 23, 59, 30),
        datetime(2022, 12, 1),
        datetime(2022, 12, 6, 5, 59, 59),
        datetime(2022, 12, 31, 23, 59, 57),
    ]
    offsets_s = [0, 0, 3, 5, 6, 15, 4 * 3600, 4 * 3600 + 1]
    convoy = [at(100 * n, 2_000) for n in range(20)]
    trip_specs = [
        *(
            (taxi_id, timestamps[3], [fix])
            for taxi_id, fix in zip((11, 12), ACROSS_THE_DATE_LINE)
        ),
        *(
            (taxi_id, timestamps[3], [fix])
            for taxi_id, fix in zip((13, 14), ACROSS_THE_POLE)
        ),
        (15, timestamps[2], convoy),
        (
            16,
            timestamps[2] + timedelta(seconds=12),
            convoy[:9] + [at(0, 3_000)] * 2 + convoy[11:],
        ),
        (17, timestamps[1], []),
        (17, timestamps[2], []),
        *(
            (
                rng.choice([1, 1, 1, 2, 3, 4, -5]),
                rng.choice(timestamps) + timedelta(seconds=rng.choice(offsets_s)),
                _random_walk(rng) if n % 9 else [],
            )
            for n in range(60)
        ),
    ]
    trips = []
    paths = []
    point_ids = {(0.0, 0.0): 1, tuple(at(7, 7)): 2}
    for n, (taxi_id, start, track) in enumerate(trip_specs):
        trip_id = 450 * n + 3
        trips.append(
            (
                trip_id,
                1_600_000_000_000_000_000 + n // 2,
                taxi_id,
                start,
                "A",
                n % 7 == 0,
            )
        )
        first_index, stride = (
            (0, 1) if n < 30 else rng.choice([(0, 1), (4, 1), (0, 2), (0, 400)])
        )
        for index, fix in enumerate(track):
            point_id = point_ids.setdefault(tuple(fix), len(point_ids) + 1)
            paths.append((trip_id, point_id, first_index + index * stride))
    missing_trip_id, missing_point_id = 10**9, 10**6
    trip_ids = [trip[0] for trip in trips]
    return {
        "trips": trips,
        "gps_points": [
            (n, lat, lon) for (lon, lat), n in point_ids.items() if n < 40 or n % 11
        ],
        "trip_paths": [
            *paths,
            (missing_trip_id, 1, 0),
            (trip_ids[-1], missing_point_id, 20_000),
        ],
        "origin_calls": [
            (trip_id, rng.choice([5, 6, 7]))
            for trip_id in [*trip_ids[::3], missing_trip_id + 5]
        ],
        "origin_stands": [
            (trip_id, 1) for trip_id in [*trip_ids[::2], missing_trip_id]
        ],
        "staged_fixes": [
            *[(trip_ids[4], 0, 1.5, 2.5)] * 2,
            *[(trip_ids[4], 20, *reversed(convoy[0]))] * 2,
            (trip_ids[6], 0, 3.5, 4.5),
            (trip_ids[6], 1, 3.5, 4.5),
            (trip_ids[-1], 19_999, -0.0, 0.0),
            (missing_trip_id, 1, 5.5, 6.5),
        ],
        "delete_requests": [
            (request_id, trip_id, point_id, timestamps[-1])
            for request_id, trip_id, point_id in [
                *[(1, trip_ids[0], None)] * 2,
                (2, None, point_ids[tuple(at())]),
                (3, missing_trip_id, missing_point_id),
                (4, None, None),
                (5, -1, -1),
            ]
        ],
    }


def make_csv_rows() -> list[tuple]:
    header = ",".join(CSV_HEADER.values())
    valid_row = [
        "1372636800000000001",
        "A",
        "",
        "",
        "7",
        "1372636800",
        "A",
        "False",
        '"[[-8.6,41.1]]"',
    ]
    numeric_cases = [
        "",
        '""',
        " 1",
        "-1",
        "007",
        "+1",
        "1.0",
        "1.00",
        "1.5",
        "1e3",
        "NA",
        "١",
        "9" * 19,
    ]
    cases_by_column = {
        0: [
            *numeric_cases,
            "-9223372036854775808",
            "9223372036854775807",
            "9223372036854775808",
        ],
        1: ["", "b ", '"x,y"', '"""q"""', '""""', 'a"b', '"a"b', "\\", "#", "😀x"],
        2: numeric_cases,
        3: numeric_cases[3:8],
        4: numeric_cases[:7],
        5: [*numeric_cases[:7], "2013-07-01 00:00:00", "9" * 18],
        6: ["", " ", "AB", "é", '"C"'],
        7: ["", "TRUE", "tRuE", " false ", "\tfalse", "yes", "1"],
        8: [
            *(
                f'"{text}"'.replace('"1","2"', '""1"",""2""')
                for text in MALFORMED_POLYLINES[1:]
            ),
            "[]",
            "[[1,2]]",
            '"[[1,2]]',
            '"[[1,2]]",',
            '"[[-8.12345675, 41.00000005], [-8.1234568, 41.0000001], [-4e-8, 0.00000004999]]"',
        ],
    }
    lines = [
        header,
        header,
        "",
        ",".join(valid_row[:8]),
        ",,,,,,,,",
        *[",".join(valid_row)] * 2,
    ]
    for index, values in cases_by_column.items():
        lines += [
            ",".join([*valid_row[:index], value, *valid_row[index + 1 :]])
            for value in values
        ]
    rows = [
        (3 * n + 1, "a.csv" if n % 5 < 4 else "b.csv", line)
        for n, line in enumerate(lines)
    ]
    return [*rows, (0, "header_only.csv", header)]


def make_landmark_rows() -> list[tuple]:
    return [
        (1, "Centre", *at(), None),
        (2, "Centre again", *at(), 30.0),
        (3, None, *at(400), 2_500.0),
        (4, " Çafé ", *at(130), 0.0),
        (5, "No place", None, 41.0, 50.0),
        (6, "Far away", 100.0, -40.0, 50.0),
        (7, "Date line", 180.0, 10.0001, 40.0),
        (8, "Pole", 0.0, 89.9999, 40.0),
    ]


def tables() -> dict[str, list[tuple]]:
    return {
        "raw_trips": make_raw_rows(),
        "trip_csv_lines": make_csv_rows(),
        "landmarks": make_landmark_rows(),
        **make_store_rows(),
    }
