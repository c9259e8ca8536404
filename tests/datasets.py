"""Small test datasets. All IDs, ratings and malformed lines are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

# Thirteen ratings, few enough to compute the expected predictions by hand.
TINY_TRAIN = [
    *[("u1", "b1", 5.0), ("u1", "b2", 3.0), ("u1", "b3", 4.0)],
    *[("u2", "b1", 3.0), ("u2", "b2", 1.0), ("u2", "b3", 2.0), ("u2", "b4", 5.0)],
    *[("u3", "b1", 1.0), ("u3", "b2", 5.0), ("u3", "b4", 2.0)],
    *[("u4", "b4", 4.0), ("u4", "b5", 4.0)],
    ("u5", "b6", 2.0),
]
# (user, business, stars, user-based prediction, item-based prediction)
TINY_EXPECTED = [
    ("u1", "b4", 4.0, 5.343486, 4.177638),
    ("u3", "b3", 3.0, 2.981153, 2.660459),
    ("u4", "b1", 5.0, 0.0, 4.0),
    ("u5", "b1", 2.0, 0.0, 0.0),
    ("u1", "b1", 5.0, 4.992226, 3.602742),
    ("u1", "b9", 3.0, 0.0, 0.0),
    ("u9", "b1", 4.0, 0.0, 0.0),
]
TINY_TEST = [row[:3] for row in TINY_EXPECTED]

# The last two IDs sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
PLAIN_TEXT_IDS = [
    "same",
    "Same",
    " same",
    "same ",
    '"quoted"',
    "#hash",
    "back\\slash",
    "null",
    "é",
    "é",
    "Ｚ",
    "𝔸",
]
EDGE_CASE_IDS = [
    *PLAIN_TEXT_IDS,
    "",
    " ",
    "a,b",
    "two\nlines",
    "carriage\r\nreturn",
    "user_id",
]
INVALID_STARS = [None, math.nan, math.inf, -math.inf]

START_TIME = datetime(2024, 3, 28, tzinfo=UTC)


def make_skewed_ratings(
    seed: int, users: list[str], businesses: list[str], per_user: int = 6
) -> list[tuple]:
    """Generate ratings with one hot user, two hot businesses, duplicate pairs and some non-positive stars."""
    rng = random.Random(seed)
    pairs = [
        (user, business)
        for user in users
        for business in rng.sample(businesses, rng.randint(1, per_user))
    ]
    pairs += [
        (user, business)
        for business in businesses[:2]
        for user in users
        if rng.random() < 0.7
    ]
    pairs += [(users[0], business) for business in businesses if rng.random() < 0.8]
    return [
        (*pair, rng.choice([1.0, 2.0, 2.5, 3.0, 3.0, 4.0, 4.0, 5.0, 5.0, 0.0, -1.0]))
        for pair in pairs
    ]


def make_dense_ratings(
    n_users: int = 200, n_businesses: int = 200, per_user: int = 30
) -> list[tuple]:
    """Generate ratings in which most user pairs share a business and most business pairs share a user."""
    rng = random.Random(4)
    businesses = names("b", n_businesses)
    pairs = [
        (user, business)
        for user in names("u", n_users)
        for business in rng.sample(businesses, per_user)
    ]
    return [(*pair, float(rng.randint(1, 5))) for pair in pairs]


def names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(count)]


def make_random_events(
    seed: int, users: list[str], businesses: list[str], count: int
) -> list[tuple]:
    """Generate events with updates, deletes, timestamp ties, late arrivals, duplicates, invalid rows and one burst."""
    rng = random.Random(seed)
    events = []
    for event_id in range(count):
        event_time = START_TIME + timedelta(hours=6 * rng.randint(0, 60))
        kind = rng.choice(["rate"] * 12 + ["delete"] * 4 + ["RATE", "rate ", None])
        stars = rng.choice([1.0, 2.0, 3.5, 4.0, 5.0] * 4 + INVALID_STARS)
        arrived_at = event_time + rng.choice(
            [
                timedelta(0),
                timedelta(hours=1),
                timedelta(hours=1, microseconds=1),
                timedelta(9),
            ]
        )
        ids = rng.choice([*users, None]), rng.choice([*businesses, None])
        events.append(
            (
                event_id,
                *ids,
                kind,
                stars,
                event_time if rng.random() < 0.97 else None,
                arrived_at,
            )
        )
    for i, user in enumerate(users[:12]):
        event_time = START_TIME + timedelta(minutes=5 * i)
        events.append(
            (count + i, user, businesses[0], "rate", 5.0, event_time, event_time)
        )
    events += rng.sample(events, count // 10)
    rng.shuffle(events)
    return events


def make_random_requests(seed: int, events: list[tuple], count: int) -> list[tuple]:
    """Generate requests for the pairs in ``events``, timed at and around the feedback window boundaries."""
    rng = random.Random(seed)
    week = timedelta(days=7)
    epsilon = timedelta(microseconds=1)
    lead_times = [
        timedelta(0),
        -epsilon,
        epsilon,
        timedelta(minutes=20),
        timedelta(days=2),
        week,
        week + epsilon,
    ]
    requests = [
        (
            request_id,
            user,
            business,
            (event_time or arrived_at) - rng.choice(lead_times),
        )
        for request_id, (_, user, business, _, _, event_time, arrived_at) in enumerate(
            rng.choices(events, k=count)
        )
    ]
    return requests + rng.sample(requests, count // 10)


def make_raw_lines(seed: int, rows: list[tuple], header: str) -> list[tuple]:
    """Generate (file_name, line_no, line) records, plus one clean file.

    ``rows`` are spread across three files and mixed with headers, edge cases and malformed lines.
    """
    rng = random.Random(seed)
    lines = [
        f"{first_id},{second_id},{value}" + rng.choice(["", "", ",", ',"more, text"'])
        for first_id, second_id, value in rows
    ]
    edge_case_values = [
        "+4",
        "4.",
        ".5",
        "4e0",
        " 3 ",
        "-0",
        "1e-999",
        "",
        "five",
        "NaN",
        "inf",
        "1e999",
        "4.0f",
        "0x4",
        "٤",
        "\t4",
        ".",
    ]
    lines += [f"same,Same,{value}" for value in edge_case_values]
    lines += [
        header,
        header.replace(",", ", "),
        header.upper(),
        header.split(",")[0],
        "",
        "  ",
        "\t",
        ",,",
        ",b1,4",
        "u1,,4",
        "u1;b1;4",
    ]
    rng.shuffle(lines)
    file_names = ["a.csv", "ü ber/=%.csv", "_c.csv"]
    numbered_lines = [
        (file_names[i % 3], i // 3 + 1, line) for i, line in enumerate(lines)
    ]
    return [*numbered_lines, ("clean.csv", 1, "u1,b1,2")]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate a small version of every table in a data directory, covering edge-case IDs, values and lines."""
    rng = random.Random(5)
    users = names("u", 25) + EDGE_CASE_IDS
    businesses = names("b", 12) + EDGE_CASE_IDS
    invalid_rows = [
        (None, "b1", 3.0),
        ("u1", None, 3.0),
        *[("ghost", "nowhere", stars) for stars in INVALID_STARS],
    ]
    isolated_rows = [
        (user, business, 4.0)
        for user in names("hermit", 2)
        for business in names("hut", 5)
    ]
    train = (
        make_skewed_ratings(1, users, businesses, per_user=20)
        + invalid_rows
        + isolated_rows
        + [("zero", "nil", 0.0)]
    )
    test = (
        make_skewed_ratings(
            2, [*users, "newcomer", "hermit0"], [*businesses, "opening"], per_user=4
        )
        + invalid_rows
    )
    text_ids = names("u", 15) + PLAIN_TEXT_IDS, names("b", 8) + PLAIN_TEXT_IDS
    events = make_random_events(
        3,
        [*users[20:34], "newcomer", "hermit0"],
        [*businesses[10:15], "opening", "hut0"],
        200,
    )
    events.append((1000, "zero", "nil", "delete", None, START_TIME, START_TIME))
    logged_predictions = [
        (
            user,
            business,
            rng.choice(
                [
                    0.0,
                    1.0,
                    2.0,
                    4.0,
                    1 / 3,
                    1e-7,
                    12.5,
                    rng.uniform(1, 5),
                    *INVALID_STARS,
                ]
            ),
            model,
        )
        for user, business, _ in test + train[:20]
        for model in rng.sample(["amber", "007", "", "a/b=c é"], 2)
    ]
    return {
        "train_ratings": train,
        "test_ratings": test,
        "train_lines": make_raw_lines(
            4,
            make_skewed_ratings(5, *text_ids) + isolated_rows,
            "user_id,business_id,stars",
        ),
        "test_lines": make_raw_lines(
            6,
            make_skewed_ratings(7, *text_ids, per_user=2),
            "user_id,business_id,stars",
        ),
        "pair_lines": make_raw_lines(
            8,
            [
                *make_skewed_ratings(9, text_ids[1], text_ids[1], 3),
                ("hut1", "hut0", 0.1),
            ],
            "business_id_1,business_id_2,similarity",
        ),
        "rating_events": events,
        "prediction_requests": make_random_requests(10, events, 120),
        "logged_predictions": [
            *logged_predictions,
            ("ghost", "nowhere", 3.0, "unmatched"),
        ],
    }
