"""Small edge-case tables for tests. All data is synthetic, including the corrupted text."""

import itertools
import math
import random
from datetime import datetime, timedelta

from tests.building import HEADER, label, format_track_line

USERS = ["112", "112", "112", "010", "10", "", " 7", "é", "～", "😀", "ghost", None]
MODES = [
    "walk",
    "WALK",
    " walk",
    "taxi",
    "Taxi",
    "táxi",
    "bus",
    "car",
    "VÉLO",
    "vélo",
    "",
    None,
    None,
]
TOWNS = [
    (39.91, 116.397),
    (39.91, 116.397),
    (-16.4, 179.9995),
    (89.9995, 10.0),
    (0.0, 0.0),
]
# Just before a DST transition, a year boundary and the Unix epoch.
START_TIMES = [
    datetime(2008, 3, 9, 1, 50),
    datetime(2008, 12, 31, 23, 50),
    datetime(1969, 12, 31, 23, 50),
]
STEP_SECONDS = [1, 5, 20, 20, 30, 60, 60, 61, 0, -30, 299, 300, 301]
BAD_POSITIONS = [
    (None, 116.4),
    (39.9, None),
    (90.001, 0.0),
    (0.0, -999.0),
    (math.nan, 1.0),
    (math.inf, -math.inf),
]
ALTITUDES = [100, 104, 90, 250, -20, -777, None, 2**31 - 1, -(2**31)]
LABEL_MARGINS = [(0, 0), (0, 1), (-40, -90), (600, 600), (5e6, 30), (-9e4, 0)]

VALID_RECORD = "39.9,116.4,0,100,39000.5,2008-03-09,02:30:00"
EDGE_CASE_NUMBERS = [
    "+1.",
    ".5",
    "-1e2",
    " 7\t",
    "\x0b7",
    "1E+1",
    "2147483647.9",
    "-2147483648.9",
    "2147483648",
    "1e999",
]
EDGE_CASE_NUMBERS += [
    "",
    ".",
    "NaN",
    "Infinity",
    "1.5d",
    "1_0",
    "0x10",
    "٣",
    "1 2",
    " 1",
    "1e",
    "--1",
]
EDGE_CASE_TIMESTAMPS = [
    "2008-3-9,2:3:4",
    "2008-03-09 ,\t02:30:00 \t",
    "2008-03-09,02:30:00,x,,",
    "0001-01-01,0:0:0",
]
EDGE_CASE_TIMESTAMPS += [
    "2008-02-29,23:59:59",
    "2009-02-29,00:00:00",
    "2008-03-09,24:00:00",
    "2008-03-09,23:59:60",
]
EDGE_CASE_TIMESTAMPS += [
    "0000-01-01,00:00:00",
    " 2008-03-09,02:30:00",
    "2008-03-09,02:30:00 ,x",
    "2008-03-09,02:30",
]
EDGE_CASE_TIMESTAMPS += [
    "2008-03-09,02:30:00.5",
    "2008/03/09,02:30:00",
    "08-03-09,02:30:00",
    "2008-03-09,02:30:00Z",
    ",",
]
EDGE_CASE_TIMESTAMPS += [
    "2008-03-09 02:30:00,",
    "2008-13-01,00:00:00",
    "2008-03-09,02:30:00 ",
]


def generate_edge_case_tables(seed=1):
    """Return shuffled rows for every table, keyed by table name."""
    rng = random.Random(seed)
    activities, points = _generate_activities_and_points(rng)
    user_ids = sorted({user for user in USERS if user not in (None, "ghost")})
    tables = {
        "gps_users": [
            (user, {"10": None, "é": False}.get(user, True))
            for user in [*user_ids, "idle", "mute", "left"]
        ],
        "activities": activities,
        "trackpoints": points,
        "user_dirs": [
            (name,)
            for name in [
                "112",
                "010",
                "10",
                "1",
                "é",
                "idle",
                "Trajectory",
                "trajectory",
            ]
        ],
        "labeled_ids": [
            (user,)
            for user in [
                "112",
                "112",
                "010",
                "10",
                "",
                "7",
                "é",
                "😀",
                "ghost",
                "idle",
                "mute",
            ]
        ],
        "track_lines": _track_lines(activities),
        "label_lines": _generate_label_lines(rng, activities),
        "point_feed": _generate_point_feed(rng, points),
        "places": _generate_places(rng),
        "district_outlines": _generate_district_polygons(random.Random(seed)),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_random_walk(rng, num_points, origin, start_time, step_std):
    """Yield ``(lat, lon, altitude, time)`` points along a random walk, injecting outliers and invalid values."""
    (lat, lon), time = origin, start_time
    for _ in range(num_points):
        lat = round(min(lat + rng.gauss(0, step_std), 90.0), rng.choice([4, 6]))
        lon = round(
            (lon + rng.gauss(0, step_std if lat < 89 else 40) + 180) % 360 - 180,
            rng.choice([4, 6]),
        )
        time += timedelta(seconds=rng.choice(STEP_SECONDS))
        position = rng.choices(
            [(lat, lon), (lat - 0.02, lon), rng.choice(BAD_POSITIONS)], [20, 1, 1.5]
        )[0]
        yield *position, rng.choice(ALTITUDES), time if rng.random() > 0.05 else None


def _generate_activities_and_points(rng):
    tracks = [list(_generate_random_walk(rng, 400, TOWNS[0], START_TIMES[0], 0.0003))]
    for _ in range(44):
        num_points = rng.choice([0, 1, 2, 3, 12, 12, 25, 40])
        step_std = rng.choice([0.0001, 0.0001, 0.0006, 0.006])
        tracks.append(
            list(
                _generate_random_walk(
                    rng,
                    num_points,
                    rng.choice(TOWNS),
                    rng.choice(START_TIMES),
                    step_std,
                )
            )
        )
    base_track = list(_generate_random_walk(rng, 14, TOWNS[2], START_TIMES[1], 0.002))
    tracks += [
        base_track,
        base_track,
        base_track,
        base_track[::-1],
        base_track + base_track[-1:],
    ]
    tracks += [
        [(0.0, 1.0, 1, None)],
        [(-0.0, 1.0, 2, None)],
        [(None, 1.0, 1, None)],
        [(1.0, None, 1, None)],
    ]
    tracks += [
        [(math.nan, 1.0, 1, None)],
        [(math.nan, 1.0, 2, None)],
        [(39.9105, 116.397, 1, None)],
    ]

    activities, rows_by_track = [], []
    for i, track in enumerate(tracks):
        activity_id = 11220080101000000 + i
        times = [point[3] for point in track if point[3]] or [rng.choice(START_TIMES)]
        start, end = rng.choices(
            [
                (times[0], times[-1]),
                (times[-1], times[0]),
                (None, times[-1]),
                (times[0], None),
            ],
            [12, 1, 1, 1],
        )[0]
        if i % 17 != 16:
            activities.append(
                (activity_id, rng.choice(USERS), rng.choice(MODES), start, end)
            )
        rows_by_track.append([(activity_id, *point) for point in track])
    activities[0] = (
        activities[0][0],
        "112",
        "Walk",
        START_TIMES[0],
        START_TIMES[0] + timedelta(hours=9),
    )
    activities.append((7, "112", "car", datetime(1, 1, 1), datetime(9999, 12, 31)))
    rows_by_track.append(
        [
            (None, *point)
            for point in _generate_random_walk(rng, 60, TOWNS[0], START_TIMES[0], 0.001)
        ]
    )

    # Point ids start negative, have gaps, and are interleaved across adjacent tracks.
    points, point_id = [], -300
    for track_pair in itertools.batched(rows_by_track, 2):
        for row in filter(
            None, itertools.chain.from_iterable(itertools.zip_longest(*track_pair))
        ):
            activity_id, lat, lon, altitude, time = row
            point_id += rng.choice([1, 1, 2, 9])
            days = time and (time - datetime(1899, 12, 30)).total_seconds() / 86400
            days = rng.choices(
                [days, days and days + 2 / 86400, math.nan, None], [20, 1, 1, 1]
            )[0]
            points.append((point_id, activity_id, lat, lon, altitude, days, time))
    return activities, points


def _track_lines(activities):
    files = {
        ("010", "1.plt"): [VALID_RECORD],
        ("10", "1.plt"): [VALID_RECORD],
        ("1", "01.plt"): [],
        ("010", "2.plt"): [VALID_RECORD] * 2500,
        ("010", "3.plt"): [VALID_RECORD] * 2500 + [""],
        ("010", "4.plt"): ["junk"] * 4000,
        ("010", "5.plt"): [],
        ("010", "6.plt"): [
            "",
            "1,2,3,4,5,6",
            " \t",
            VALID_RECORD,
            "9" * 32_000,
            f"  {VALID_RECORD}",
            VALID_RECORD.replace("02:30", "01:00"),
        ],
        ("010", "7.PLT"): [VALID_RECORD],
        ("010", "8.plt.bak"): [VALID_RECORD],
        ("010", "9 (copy).plt"): ["junk"] * 2501,
        ("010", "99999999999999999999.plt"): [VALID_RECORD],
        ("é", "1.plt"): [VALID_RECORD],
        ("1", ".plt"): [VALID_RECORD],
        ("112", f"{str(activities[3][0])[3:]}.plt"): [VALID_RECORD, VALID_RECORD],
        ("112", "20080101000000.plt"): [format_track_line("x", 1, 1, START_TIMES[0])],
        ("112", "20080101000016.plt"): [VALID_RECORD],
    }
    for i, (text, field_index) in enumerate(
        itertools.product(EDGE_CASE_NUMBERS, [0, 3, 4])
    ):
        fields = VALID_RECORD.split(",")
        fields[field_index] = text
        files["112", f"10{i}.plt"] = [VALID_RECORD, ",".join(fields)]
    for i, text in enumerate(EDGE_CASE_TIMESTAMPS):
        files["112", f"20{i}.plt"] = [f"1,2,n/a,3,4,{text}"]
    rows = [
        (*key, line_no, line)
        for key, lines in files.items()
        for line_no, line in enumerate(HEADER + lines, 1)
    ]
    return rows + [
        ("010", "10.plt", 1, VALID_RECORD),
        ("010", "11.plt", 7, VALID_RECORD),
        ("010", "11.plt", 9000, VALID_RECORD),
    ]


def _generate_label_lines(rng, activities):
    files = {
        user: [label(START_TIMES[0], START_TIMES[1], "header")]
        for user in USERS + ["idle"]
        if user not in (None, "😀")
    }
    for _, user, mode, start, end in activities:
        for _ in range(
            rng.choice([0, 1, 2, 4])
            if user in files and start and end and start.year > 1
            else 0
        ):
            start_margin, end_margin = rng.choices(LABEL_MARGINS, [6, 1, 2, 2, 1, 1])[0]
            label_mode = rng.choice(
                [mode or "bus", mode or "bus", rng.choice(MODES) or "步行"]
            )
            files[user].append(
                label(
                    start - timedelta(seconds=start_margin),
                    end + timedelta(seconds=end_margin),
                    label_mode,
                )
            )
    files["010"] += [
        "",
        " 2008/3/9  2:30:0\t2008/03/09 02:30:00\t padded \t",
        "2008/03/09 02:30:00\t2008/03/09 02:40:00\t",
        "2008/03/09 02:30:00\t2008/03/09 02:40:00\twalk\textra",
        "2008/03/09 02:30:00 \t2008/03/09 02:40:00\twalk",
        "2008-03-09 02:30:00\t2008/03/09 02:40:00\twalk",
        "2008/02/30 02:30:00\t2008/03/09 02:40:00\twalk",
        "2008/03/09 02:30:00\t\twalk",
        "0001/01/01 00:00:00\t9999/12/31 23:59:59\tforever",
    ]
    return [
        (user, line_no, line)
        for user, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_point_feed(rng, points):
    rows = []
    for point_id, activity_id, lat, lon, altitude, _, time in points:
        user = USERS[(activity_id or 0) % 9] if rng.random() > 0.03 else "stranger"
        remapped_id = activity_id and activity_id + 1000 * (activity_id % 2)
        rows.append(
            (
                point_id,
                user,
                remapped_id,
                lat,
                lon,
                altitude,
                time,
                START_TIMES[1] + timedelta(days=rng.randrange(900)),
            )
        )
    return rows + rng.choices(rows, k=80)


def _generate_places(rng):
    circles = [
        (0.0, 0.0, 0.0),
        (0.0, 0.0, 90.0),
        (90.0, 0.0, 70.0),
        (-16.4, -180.0, 120.0),
        (38.0, 115.0, 250_000.0),
    ]
    circles += [
        (-60.0, -70.0, 1e9),
        (39.91, 116.397, -5.0),
        (39.911, 116.397, math.nan),
        (39.912, 116.39, math.inf),
    ]
    circles += [(39.909, 116.398, None), (None, 116.4, 100.0), (91.0, 0.0, 1e6)]
    for lat, lon in TOWNS[:2] * 8:
        circles.append(
            (
                lat + rng.gauss(0, 0.004),
                lon + rng.gauss(0, 0.004),
                rng.choice([50.0, 200.0, 2500.0]),
            )
        )
    return [(place_id, "place", *circle) for place_id, circle in enumerate(circles)]


def _generate_district_polygons(rng):
    def make_square(lat, lon, half_side):
        return [
            (lat + north * half_side, lon + east * half_side)
            for north, east in [(-1, -1), (-1, 1), (1, 1), (1, -1)]
        ]

    lat, lon = TOWNS[0]
    star_polar_coords = [
        (rng.uniform(0.0002, 0.01), math.tau * step / 90) for step in range(90)
    ]
    districts = [
        [
            make_square(lat, lon, 0.003),
            make_square(lat, lon, 0.0005),
            make_square(0.0, 0.0, 0.001),
        ],
        [
            [
                (lat + radius * math.sin(angle), lon + radius * math.cos(angle))
                for radius, angle in star_polar_coords
            ]
        ],
        [[(rng.gauss(lat, 0.004), rng.gauss(lon, 0.004)) for _ in range(12)]],
        [
            [
                (-90.0, -180.0),
                (-90.0, 180.0),
                (None, 1.0),
                (90.0, 180.0),
                (math.nan, 1.0),
                (90.0, -180.0),
            ]
        ],
        [[(0.0, 1.0)]],
        [[(0.0, 0.5), (0.0, 0.5), (0.0, 2.0)]],
        [make_square(-50.0, -50.0, 1.0)],
        [[(None, None)]],
    ]
    return [
        (district_no % 2, district_no // 2, ring_no, 3 * vertex_no, *vertex)
        for district_no, rings in enumerate(districts)
        for ring_no, ring in enumerate(rings)
        for vertex_no, vertex in enumerate(ring)
    ]
