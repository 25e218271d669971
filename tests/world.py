"""A small sample dataset covering every kind of edge case in the real inputs.

All data, including the deliberately malformed lines, is synthetic.
"""

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

SHARED_ACCOUNT = 1
RANK = 3
START = dt.datetime(2024, 3, 8)

LONG = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")
COLUMNS = {
    "ratings": {"user_id": LONG, "item_id": LONG, "rating": DOUBLE, "ts": LONG},
    "movies": {"item_id": LONG, "title": TEXT, "genres": TEXT},
    "rating_lines": {"line_id": LONG, "file_name": TEXT, "line": TEXT},
    "movie_lines": {"line_id": LONG, "line": TEXT},
    "user_factors": {"user_id": LONG, "features": pa.list_(DOUBLE)},
    "item_factors": {"item_id": LONG, "features": pa.list_(DOUBLE)},
    "rec_requests": {"request_id": LONG, "user_id": LONG, "requested_at": TIME},
    "score_pairs": {"user_id": LONG, "item_id": LONG},
    "rating_feed": {
        "event_id": LONG,
        "user_id": LONG,
        "item_id": LONG,
        "rating": DOUBLE,
        "rated_at": TIME,
        "received_at": TIME,
    },
}

USERS = [SHARED_ACCOUNT, 2**40, -7, 2**63 - 1, -(2**63), *range(2, 47)]
ITEMS = [2**35, -3, *range(1, 89)]
GENRES = [
    "Drama",
    "Comedy",
    "Action|Comedy",
    "Comedy|Action",
    "drama",
    "Drama ",
    "Drama||Drama",
    "Horror|Drama",
    "",
    None,
]
TITLES = [
    "Twin (1990)",
    "Twin (1990)",
    "",
    ' "Quoted", The\t',
    "Café: 名前",
    "Café: 名前",
    "Long " * 300,
]
FILE_NAMES = ["a.dat", "b 100%+.dat", "_hidden=1.dat", "nested/é.dat", ""]
EDGE_CASE_RATING_LINES = [
    "user::item::rating::time",
    "",
    "1::2::3",
    "1::2::3::",
    "::2::3::4",
    " 1::2::3::4",
    "1::2 ::3::4",
    "١::2::3::4",
    "1::2::3::4\u0085",
    "1::2::NaN::4",
    "1::2::1e999::4",
    "1::2::4d::4",
    "1::2::0x1p2::4",
    "1::2::.::4",
    "1::2::\t4::4",
    "1::2::3::4.0",
    "1:::2::3::4",
    "1,2,3,4",
    "9223372036854775808::2::3::4",
    "+2::0000000000000000000000007:: 45E-1 ::-13::extra::",
    "2::8::.5::2147483648",
    "2::9::4.::1",
    "2::9::4.::1",
]
EDGE_CASE_CATALOG_LINES = [
    "id::title::genres",
    "",
    "5::No genres",
    "5::Empty genres::",
    " 5::Padded::Drama",
    "007::First::Drama",
    "7::Last::Comedy::extra",
    "7::Malformed after the last::",
    "8::::Drama",
    "9::Cut::Here (2001)::Drama",
    "10::Colon:::Drama",
    "500::New:: ",
]


def write_tables(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_duckdb_query(data_dir, query):
    """Run a DuckDB SQL query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return conn.sql(query).to_arrow_table()


class SampleDataset:
    """A generated data directory, with its contents kept as plain Python values for brute-force checks."""

    def __init__(self, data_dir, seed=0):
        self._random = np.random.default_rng(seed)
        self._tastes = {user: self._random.uniform(0.2, 1.8, RANK) for user in USERS}
        self._traits = {item: self._random.uniform(0.2, 1.8, RANK) for item in ITEMS}
        self.users = self._stale_copy(self._tastes, lacking=6, extra=900)
        self.items = self._stale_copy(self._traits, lacking=24, extra=901)
        self.catalog = {
            item: (self._pick(TITLES), self._pick(GENRES))
            for item in [*ITEMS, 902]
            if item not in (4, 88)
        }
        self.tables = {
            "ratings": self._ratings(),
            "movies": [(item, *entry) for item, entry in self.catalog.items()],
            "user_factors": [
                (user, vector.tolist()) for user, vector in self.users.items()
            ],
            "item_factors": [
                (item, vector.tolist()) for item, vector in self.items.items()
            ],
            "rec_requests": [(n, self._requester(), self._moment()) for n in range(90)],
            "score_pairs": [
                (self._requester(), self._pick([*ITEMS, None])) for _ in range(900)
            ],
            "rating_feed": self._feed(),
            "movie_lines": list(enumerate(self._catalog_lines())),
        }
        self.tables["rating_lines"] = [
            (n, self._pick(FILE_NAMES), line)
            for n, line in enumerate(self._rating_lines())
        ]
        for rows in self.tables.values():
            self._random.shuffle(rows)
        self.folder = write_tables(data_dir, self.tables)
        self.ratings = [
            row
            for row in self.tables["ratings"]
            if None not in row and math.isfinite(row[2])
        ]
        distinct_events = set(self.tables["rating_feed"])
        self.live = [
            row[1:4]
            for row in distinct_events
            if row[3] is not None and math.isfinite(row[3])
        ]

    def split(self, name):
        ts_remainders = {"train": range(-9, 6), "validation": (6, 7), "test": (8, 9)}[
            name
        ]
        return [row for row in self.ratings if math.fmod(row[3], 10) in ts_remainders]

    def _pick(self, values):
        return values[self._random.integers(len(values))]

    def _user(self):
        return SHARED_ACCOUNT if self._random.random() < 1 / 3 else self._pick(USERS)

    def _requester(self):
        return (
            self._pick([None, 900, 999])
            if self._random.random() < 0.1
            else self._user()
        )

    def _moment(self):
        """Sample a timestamp in 90-minute steps, so ties and exact one-day gaps occur. The range spans a DST change."""
        return START + dt.timedelta(minutes=90 * int(self._random.integers(64)))

    def _opinion(self):
        user = self._user()
        item = self._pick(
            ITEMS[:30]
            if user == SHARED_ACCOUNT and self._random.random() < 0.98
            else ITEMS
        )
        raw_rating = self._tastes[user] @ self._traits[item] + self._random.normal(
            0, 0.2
        )
        return user, item, float(np.clip(np.rint(raw_rating * 2) / 2, 0.5, 5))

    def _rating(self):
        return *self._opinion(), int(
            self._random.integers(1_600_000_000, 1_704_067_200)
        )

    def _stale_copy(self, true_factors, lacking, extra):
        ids = [*list(true_factors)[:-lacking], extra]
        factors = {
            key: true_factors.get(key, np.ones(RANK))
            + self._random.normal(0, 0.3, RANK)
            for key in ids
        }
        return factors | {
            10: np.zeros(RANK),
            12: factors[11],
            13: factors[11],
            14: 2 * factors[11],
            15: -factors[11],
        }

    def _ratings(self):
        rows = [self._rating() for _ in range(2400)]
        rows += rows[:20] + [(user, item, 1.0, ts) for user, item, _, ts in rows[20:30]]
        rows += [(3, item, 4.0, 1_650_000_000 + n) for n, item in enumerate(ITEMS[3:])]
        rows += [
            (None, 1, 3.0, 5),
            (2, None, 3.0, 5),
            (2, 60, None, 5),
            (2, 61, 3.0, None),
            (None, None, None, None),
        ]
        rows += [
            (2, 62, math.nan, 5),
            (2, 63, math.inf, 5),
            (2, 64, -math.inf, 5),
            (2, 1, 10.0, 1),
            (4, 1, -1.0, 2),
        ]
        rows += [
            (5, 2, 3.3, 0),
            (5, 3, 3.0001, -17),
            (5, 5, 3.0, -18),
            (5, 6, 3.0, 1_650_000_000_009),
        ]
        return rows + [
            (700, 800, 4.0, 10),
            (701, 800, 2.0, 16),
            (701, 801, 2.0, 18),
            (800, 700, 5.0, 19),
        ]

    def _feed(self):
        rows = []
        for event_id in range(500):
            user, item, rating = self._opinion()
            rating = (
                self._pick([None, None, math.nan, math.inf])
                if self._random.random() < 0.15
                else rating
            )
            rated_at = self._moment()
            delay = dt.timedelta(hours=self._pick([0, 0, -2, 24, 25]))
            rows.append((event_id, user, item, rating, rated_at, rated_at + delay))
        rows += [(500, 999, 1, 4.0, START, START), (501, 2, 999, None, START, START)]
        return (
            rows
            + rows[:40]
            + [(502, 999, 998, 4.0, START - dt.timedelta(days=400), START)]
        )

    def _rating_lines(self):
        corrections = [
            (user, item, 0.5, ts) for user, item, _, ts in self.tables["ratings"][:200]
        ]
        records = [self._rating() for _ in range(1500)] + corrections
        return [
            "::".join(map(str, record)) for record in records
        ] + EDGE_CASE_RATING_LINES

    def _catalog_lines(self):
        entries = {
            item: entry if item % 3 else (entry[0], "War")
            for item, entry in self.catalog.items()
            if item != 20
        }
        return [
            f"{item}::{title}::{genres or 'None'}"
            for item, (title, genres) in entries.items()
        ] + EDGE_CASE_CATALOG_LINES
