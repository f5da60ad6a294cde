"""Test data for a small movie rating site. All data, including malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
TEXT = pa.string()
INSTANT = pa.timestamp("us", "UTC")
RATING = {"user_id": ID, "item_id": ID, "rating": pa.float64(), "ts": ID}
SCHEMAS = {
    "ratings": RATING,
    "probe_ratings": RATING,
    "movies": {"item_id": ID, "title": TEXT, "genres": TEXT},
    "rating_events": {"event_id": ID, **RATING, "received_at": INSTANT},
    "score_requests": {
        "request_id": ID,
        "user_id": ID,
        "item_id": ID,
        "requested_at": INSTANT,
    },
    "rating_lines": {"line_no": ID, "file_name": TEXT, "line": TEXT},
    "movie_lines": {"line_no": ID, "line": TEXT},
}

HUGE_ID = 2**62 + 5
UNLISTED, UNRATED = 777, 888
WEDNESDAY_NOON = 1_230_724_800
FEED_START = datetime(2011, 1, 31, 20, tzinfo=timezone.utc)

EDGE_CASE_MOVIES = [
    (1, "Alpha (1975)", "Drama|War"),
    (2, "Beta (1980)", "Comedy|Comedy"),
    (3, "2010: Gamma (1981) (1999)", "drama| Drama |"),
    (4, None, None),
    (5, "", ""),
    (6, "Delta (1998-2000) ( 1987 ) (１９８７)", "A|B|C|D|E|F|G|H|I|J"),
    (HUGE_ID, 'Épsilon "é" \U0001f3ac\t(2009)', "\U0001f3ac|Ｚ"),
    (UNRATED, "Never Seen (1950)", "War"),
]
EDGE_CASE_RATING_LINES = [
    None,
    "",
    "   ",
    "\t",
    " 07 :: 2 :: 03.50 :: 5 ",
    "1::2::3,5::5",
    "1::2::3.7::5",
    "1::2::NaN::5",
    "-1::2::3::5",
    '"1"::2::3::5',
    "1::2::3",
    "1::2::3::5::",
    "1:::2::3::5",
    "1::2::４::5",
    "1234567890123456789::2::3::5",
    "1::2::3::999999999999999999",
    "user::item::rating::ts",
]
EDGE_CASE_MOVIE_LINES = [
    None,
    "  ",
    "1::Alpha (1975)::Drama|War",
    "2::T::U (1999)::C",
    "3::Short",
    "4::T:::C",
    "5",
    'm6::"Quoted\\"::X',
    "::No Id::X",
    " 0009 ::First Try (1960)::X",
    "9::Corrected (1990)::Y",
    "999::New (2011)::Z",
]


def messy_tables():
    """Return the test rows, including edge cases, keyed by table name."""
    rng = random.Random(7)
    genres = ["Drama", "Comedy", "War", "Action"]
    regular_movies = [
        (
            item,
            f"Movie {item} ({1940 + item})",
            "|".join(rng.sample(genres, rng.randint(1, 3))),
        )
        for item in range(7, 70)
    ]
    items = [*range(1, 70), HUGE_ID, UNLISTED]
    users = [*range(1, 60), -3, HUGE_ID]

    def make_rating(user, item):
        affinity = 1 if user % 2 == item % 2 else -1
        stars = (
            3.2
            + (item % 5 - 2) * 0.3
            + (user % 3 - 1) * 0.4
            + 0.7 * affinity
            + rng.gauss(0, 0.4)
        )
        return (
            user,
            item,
            min(max(round(stars * 2), 1), 10) / 2,
            rng.randrange(10**9, 13 * 10**8),
        )

    ratings_per_user = {1: 149, 2: 150, 3: 151, 4: 420, HUGE_ID: 200}
    ratings = [
        make_rating(user, 1 if rng.random() < 1 / 3 else rng.choice(items))
        for user in users
        for _ in range(ratings_per_user.get(user, rng.randint(1, 25)))
    ]
    ratings += [
        (100 + user, item, 4.0, 10**9) for item in (70, 71, 72) for user in range(150)
    ]
    ratings += [
        (5, 71, 4.0, None),
        (5, 72, 4.0, 0),
        (1, 2, None, 5),
        (999, 998, None, None),
    ]
    ratings += [(6, 2, 0.5, WEDNESDAY_NOON - 1), *[(6, 3, 5.0, WEDNESDAY_NOON)] * 40]
    rng.shuffle(ratings)

    pairs = [
        (user, item) for user in [*users, 999, 555] for item in [*items, UNRATED, 998]
    ]
    probe = [make_rating(*pair) for pair in rng.sample(pairs, 600)]
    probe[0] = (*probe[0][:3], None)

    changes = [
        make_rating(rng.choice(users[:12]), rng.choice(items[:9])) for _ in range(200)
    ]
    changes += [
        (6, 3, 1.0, WEDNESDAY_NOON),
        (6, 3, 2.0, WEDNESDAY_NOON),
        (5, 71, 1.0, 0),
    ]
    changes += [
        (None, 1, 3.0, 9),
        (1, None, 3.0, 9),
        (1, 1, None, 9),
        (1, 1, 3.0, None),
    ]
    changes += [(1, 1, 3.7, 9), (1, 1, float("nan"), 9), (555, 444, 5.0, 9)]
    events = [
        (event_id, *change, FEED_START + timedelta(hours=8 * event_id))
        for event_id, change in enumerate(changes)
    ]
    request_pairs = [
        *rng.sample(pairs, 60),
        (None, 1),
        (1, None),
        (None, None),
        (1, UNRATED),
        (1, UNRATED),
    ]
    lines = ["::".join(map(str, row)) for row in ratings] + EDGE_CASE_RATING_LINES
    return {
        "ratings": ratings,
        "movies": EDGE_CASE_MOVIES + regular_movies,
        "probe_ratings": probe,
        "rating_events": events + events[::5] + events[-7:],
        "score_requests": [
            (i, *pair, FEED_START + timedelta(hours=i))
            for i, pair in enumerate(request_pairs)
        ],
        "rating_lines": [
            (i, f"_part {i % 3}+%.dat", line) for i, line in enumerate(lines)
        ],
        "movie_lines": list(
            enumerate(
                ["::".join(map(str, movie)) for movie in regular_movies[5:]]
                + EDGE_CASE_MOVIE_LINES
            )
        )[::-1],
    }


def write_tables(folder, tables):
    """Write each table as Parquet to a dataset folder and return the folder path."""
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_rows(path, table_name, rows):
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_lines(path, lines):
    """Write lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line or ''}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_raw_files(folder):
    """Write the raw rating export and movie catalog as text files and return both paths."""
    tables = messy_tables()
    return tuple(
        write_lines(folder / f"{name}.dat", [row[-1] for row in sorted(tables[name])])
        for name in ("rating_lines", "movie_lines")
    )
