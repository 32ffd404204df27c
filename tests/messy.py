"""Generate a small, deliberately corrupted test dataset. All bookings, airports and feed lines are synthetic.

Low cardinality and a high rate of invalid values produce nearly every combination of ties, duplicates and nulls.
"""

import datetime as dt
import math
import random

from tests.support import utc_timestamp

LOCATIONS = [
    ("AAA", "24.25.59N", "54.39.04E", "C1", "R1"),
    ("AAA", "24.25.59N", "54.39.04E", "C1", "R1"),
    ("BBB", "51.28.39N", "00.27.41W", "C2", "R2"),
    ("BBB", "51.28.39N", "00.10.00W", "C0", None),
    ("CCC", "33.56.46S", "151.10.38E", "C3", "R3"),
    ("CCC", "20.00.00N", "151.10.38E", None, "R0"),
    ("DDD", "51.09.00n", "00.11.00w", "C2", "R2"),
    ("EEE", "50.35.00N", "00.11.00", "C2", "R2"),
    ("FFF", "10.00.00N", "179.50.00E", "C4", "R3"),
    ("GGG", "10.00.00N", "179.50.00West", "C4", "R3"),
    ("HHH", "10.00.00N", "179.50.00W", None, None),
    ("III", "195.26.18N", "20.00.00E", "C5", "R1"),
    ("JJJ", "12.34", "20.00.00E", "C5", "R1"),
    ("KKK", "35.28.56N ", None, "C5", "R1"),
    ("Ünï", "40.00.00N", "30.00.00E", "C6", "R2"),
    (None, "01.00.00N", "01.00.00E", "C7", "R4"),
]
CODES = ["AAA", "AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "HHH", "Ünï"]
EDGE_CASE_CODES = [
    None,
    None,
    "",
    "aaa",
    " BBB",
    "GGG",
    "III",
    "JJJ",
    "KKK",
    "ZZZ",
    "?",
    "Ａ",
    "\U0001d400",
]
CARRIERS = ["EY", "EY", "EY", "K1", "K2"]
EDGE_CASE_CARRIERS = [None, "", "ey", "EY ", "?"]
EDGE_CASE_DATES = [
    None,
    "",
    "OPEN",
    "2023-02-30",
    "2024-13-05",
    "0000-00-00",
    "17/06/2024",
    "2024-1-5",
    "2024-01-05\n",
]
EDGE_CASE_DISTANCES = [None, 0.0, -1.0, 120_000.0]
NON_FINITE_DISTANCES = [
    ("AAA", "ZZZ", math.inf),
    ("ZZZ", "AAA", math.nan),
    ("AAA", "KKK", math.nan),
]
FIRST_DAYS = [
    dt.date(2023, 1, 30),
    dt.date(2023, 12, 29),
    dt.date(2024, 1, 30),
    dt.date(2024, 11, 1),
]
TIMESTAMPS = [
    utc_timestamp("2023-12-31 23:59:59") + dt.timedelta(seconds=s)
    for s in (0, 1, 86_400, 86_401, 11_000_000)
]
EXTREME_LEGS = [
    (
        "",
        -(2**31),
        "AAA",
        "ZZZ",
        "EY",
        "1582-10-10",
        utc_timestamp("1969-12-31 23:59:59.5"),
    ),
    ("", 2**31 - 1, "ZZZ", "AAA", "EY", "9999-12-31", utc_timestamp("9000-01-01")),
]
FEED_LINES = [
    "pnrhash,seg_seq_nbr,orig_ap_cd,destn_ap_cd,opt_aln_cd,fl_dt",
    "pnrhash,seg_seq_nbr,orig_ap_cd,destn_ap_cd,opt_aln_cd,fl_dt\r",
    "f1,1,AAA,BBB,EY,2024-01-05",
    "f1,1,AAA,BBB,EY,2024-01-05",
    "f1,002, BBB,,ey,OPEN\r",
    "f1,3,AAA,BBB,EY,2024-01-05\r\r",
    'f2,1,"AAA,BBB",EY,',
    "f2,999999999,,,,",
    "f2,1000000000,AAA,BBB,EY,2024-01-05",
    "f2,-1,AAA,BBB,EY,2024-01-05",
    "f2,1\n,AAA,BBB,EY,2024-01-05",
    "f2,٣,AAA,BBB,EY,2024-01-05",
    "f2,,AAA,BBB,EY,2024-01-05",
    ",x,AAA,BBB,EY,2024-01-05",
    "f3;1;AAA;BBB;EY;2024-01-05",
    "f3,1,AAA,BBB,EY,2024-01-05,",
    "f3,1,AAA",
    " ",
    "\r",
    "",
    None,
]


def make_messy_tables(seed: int = 0, num_bookings: int = 300) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_corrupt(value, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.08 else value

    def make_leg(orig: str, dest: str, day: dt.date) -> tuple:
        carrier = maybe_corrupt(rng.choice(CARRIERS), EDGE_CASE_CARRIERS)
        return (
            maybe_corrupt(orig, EDGE_CASE_CODES),
            maybe_corrupt(dest, EDGE_CASE_CODES),
            carrier,
            maybe_corrupt(day.isoformat(), EDGE_CASE_DATES),
        )

    segments = list(EXTREME_LEGS)
    for booking_index in range(num_bookings):
        pnrhash, seq = f"b{booking_index:03d}", rng.choice([-2, 0, 0, 0, 8])
        airport, day = rng.choice(CODES), rng.choice(FIRST_DAYS)
        rows = []
        for _ in range(40 if booking_index < 2 else rng.choice([1, 1, 2, 2, 3, 4, 7])):
            seq = seq + rng.choice([1, 1, 1, 3])
            next_airport = rng.choice(CODES)
            for _ in range(rng.choice([1] * 8 + [2, 3])):
                updated_at = maybe_corrupt(rng.choice(TIMESTAMPS), [None])
                rows += [
                    (
                        seq,
                        *make_leg(airport, next_airport, day),
                        updated_at,
                        maybe_corrupt(None, ["a\nb", "é"]),
                    )
                ] * maybe_corrupt(1, [2, 3])
            airport, day = maybe_corrupt(next_airport, CODES), day + dt.timedelta(
                days=rng.choice([0, 0, 1, 1, 2, 7, -1])
            )
        segments += [(pnrhash, *row) for row in rows]
        if booking_index % 10 == 0:
            segments += [(f"{pnrhash}-twin", row[0] + 5, *row[1:]) for row in rows]
    rng.shuffle(segments)

    changed_leg_keys = [row[:2] for row in rng.sample(segments, num_bookings // 3)] + [
        ("new", 1),
        ("new", 2),
    ]
    changes = [
        (
            change_id,
            rng.choice(TIMESTAMPS),
            maybe_corrupt(rng.choice("IUDD"), [None, "X", "d"]),
            *key,
        )
        + make_leg(rng.choice(CODES), rng.choice(CODES), rng.choice(FIRST_DAYS))
        for change_id, key in enumerate(
            rng.choices(changed_leg_keys, k=num_bookings) + [changed_leg_keys[0]] * 30
        )
    ]
    changes += rng.sample(changes, 20)
    rng.shuffle(changes)

    def random_airport_pair() -> tuple:
        return maybe_corrupt(rng.choice(CODES), EDGE_CASE_CODES), maybe_corrupt(
            rng.choice(CODES), EDGE_CASE_CODES
        )

    def random_distance_km() -> float | None:
        return (
            rng.choice(EDGE_CASE_DISTANCES)
            if rng.random() < 0.15
            else rng.randrange(1, 7) * 2000.0
        )

    def random_effective_date() -> dt.date | None:
        return maybe_corrupt(
            rng.choice(FIRST_DAYS) + dt.timedelta(days=rng.randrange(4)),
            [None, dt.date(9999, 12, 31)],
        )

    return {
        "pnr_segments": segments,
        "distance_master": [
            (*random_airport_pair(), random_distance_km()) for _ in range(60)
        ]
        + NON_FINITE_DISTANCES,
        "location_master": LOCATIONS,
        "backtrack_master": [
            ("BBB", "CCC"),
            ("BBB", "CCC"),
            ("DDD", "AAA"),
            ("aaa", "BBB"),
            (None, "AAA"),
            ("X", "Y"),
        ],
        "segment_changes": changes,
        "segment_feed": [
            (line_id, f"file{line_id // 8}.csv", line)
            for line_id, line in enumerate(FEED_LINES)
        ],
        "distance_revisions": [
            (
                revision_id,
                *random_airport_pair(),
                random_distance_km(),
                random_effective_date(),
            )
            for revision_id in range(120)
        ],
    }
