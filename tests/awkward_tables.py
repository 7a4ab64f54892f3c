"""Small, fully synthetic input tables that cover edge cases.

The data is skewed: one client has a third of each event table and one cell has a third of the visits. It also includes
blocks of duplicate rows, timestamps on month boundaries, malformed dates and every known kind of invalid vector.
"""

import calendar
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from monthwise.sources.schemas import DIALOG_DIM, SCHEMAS, SEQUENCE_DIM

HOT_CLIENT = "roamer"
CLIENTS = [HOT_CLIENT, "007", "1e5", *(f"client_{index:02d}" for index in range(37))]
BAD_DATES = [
    None,
    "",
    "NaT",
    "2022-02-30",
    "2022-3-31",
    " 2022-03-31",
    "2022-03-31 00:00:00",
    "2022-05-30",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
_EXTRA_COLUMNS = {
    "seq_embeddings": {"mon": "bigint", "side_code": "bigint", "side_score": "double"}
}
_REFERENCE_TABLES = ("inflation", "dialog_topics", "search_queries")


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the table's schema. Short rows are padded with nulls."""
    column_types = SCHEMAS[table] | _EXTRA_COLUMNS.get(table, {})
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema),
        path,
        row_group_size=500,
    )


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> Path:
    """Write every input table. If ``empty`` is set, populate only the reference tables."""
    generator = _RowGenerator(random.Random(7))
    for table in SCHEMAS:
        rows = getattr(generator, table)()
        write_table(
            output_dir / f"{table}.parquet",
            table,
            [] if empty and table not in _REFERENCE_TABLES else rows,
        )
    return output_dir


def _month_end(months_since_jan_2022: int) -> datetime:
    year, month = divmod(2022 * 12 + months_since_jan_2022, 12)
    return datetime(year, month + 1, calendar.monthrange(year, month + 1)[1])


class _RowGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.dice = rng
        self.themes = [self._vector(DIALOG_DIM) for _ in range(4)]

    def _mostly(self, default, *edge_cases):
        return self.dice.choice(edge_cases) if self.dice.random() < 0.08 else default

    def _client(self, clients: list[str]) -> str:
        return HOT_CLIENT if self.dice.random() < 1 / 3 else self.dice.choice(clients)

    def _time(self, first_month: int = -7, last_month: int = 12) -> datetime | None:
        end = _month_end(self.dice.randint(first_month, last_month))
        start = end.replace(day=1)
        epsilon = timedelta(microseconds=1)
        boundaries = [
            start,
            end,
            end + epsilon,
            end + timedelta(1) - epsilon,
            *(end - timedelta(days) for days in range(1, 6)),
        ]
        random_time = start + timedelta(
            microseconds=self.dice.randrange(28 * 86_400_000_000)
        )
        return self._mostly(
            self.dice.choice([random_time, self.dice.choice(boundaries)]),
            None,
            random_time,
        )

    def _report(self) -> str | None:
        return self._mostly(f"{_month_end(self.dice.randint(0, 16)):%F}", *BAD_DATES)

    def _vector(self, dim: int, centroid: list[float] | None = None) -> list[float]:
        return [
            component + self.dice.randint(-8, 8) / 16
            for component in centroid or [0] * dim
        ]

    def _broken(self, dim: int) -> list:
        truncated = self._vector(dim - 1)
        return [
            None,
            [],
            truncated,
            [1.0] * 4 * dim,
            [0.0] * dim,
            [None, *truncated],
            [*truncated, nan],
            [inf, *truncated],
            [*truncated, -inf],
        ]

    def _with_repeats(
        self, rows: list[tuple], first_row_copies: int = 0
    ) -> list[tuple]:
        rows = (
            rows + self.dice.sample(rows, len(rows) // 15) + rows[:1] * first_row_copies
        )
        return self.dice.sample(rows, len(rows))

    def _labels(self, clients: list[str], last_months: list[int]) -> list[tuple]:
        rows = []
        for client in clients:
            purchase_probability = self.dice.choice([0, 0.02, 0.15])
            for month in range(
                self.dice.choice([-1, 1, 1, 5]), self.dice.choice(last_months) + 1
            ):
                for _ in range(self._mostly(1, 0, 2)):
                    targets = [
                        int(self.dice.random() < purchase_probability) for _ in range(4)
                    ]
                    rows.append((client, f"{_month_end(month):%F}", *targets))
        return self._with_repeats(rows, 70)

    def geo_events(self) -> list[tuple]:
        rows = [
            (HOT_CLIENT, datetime(2022, 5, 5), 1, 10, 100),
            ("unplaced", datetime(2022, 3, 3), None, None, None),
        ]
        for _ in range(1500):
            cell_id = self.dice.choice(
                [
                    self.dice.randint(100, 104),
                    *self.dice.choices(range(-200, 900, 17), k=2),
                ]
            )
            cells = [
                self._mostly(cell, None)
                for cell in (cell_id // 100, cell_id // 10, cell_id + 2**40)
            ]
            rows.append((self._client(CLIENTS[:30]), self._time(), *cells))
        return self._with_repeats(rows, 150)

    def trx_events(self) -> list[tuple]:
        rows = []
        for _ in range(900):
            amount = self._mostly(
                round(self.dice.lognormvariate(5, 2), 2),
                None,
                nan,
                inf,
                -inf,
                0.0,
                -12.5,
            )
            event_codes = [
                self._mostly(self.dice.randint(1, upper), None) for upper in (4, 200)
            ]
            currency = self._mostly(self.dice.choice([11, 11, 11, 1, 14, 7]), None, nan)
            party_codes = [
                self._mostly(self.dice.randint(upper - 3, upper), None, nan)
                for upper in (127, 128, 32_768, 2**24 + 1)
            ]
            party_codes += [2**31, 0.5, -128, None]
            rows.append(
                (
                    self._client(CLIENTS[5:]),
                    self._time(-14),
                    amount,
                    *event_codes,
                    currency,
                    *party_codes,
                )
            )
        return self._with_repeats(rows, 80)

    def dialogs(self) -> list[tuple]:
        shared_embedding = self._vector(DIALOG_DIM)
        noon = datetime(2022, 6, 15, 12)
        rows = [
            (client, event_time, shared_embedding)
            for client in CLIENTS[:3]
            for event_time in (noon, None)
        ]
        rows += [
            (HOT_CLIENT, noon, vector)
            for vector in (*self._broken(DIALOG_DIM), *self.themes)
        ]
        rows += [
            ("smooth", noon, [self.dice.random() for _ in range(DIALOG_DIM)])
            for _ in range(3)
        ]
        for _ in range(200):
            vector = self._vector(DIALOG_DIM, self.dice.choice(self.themes[:3]))
            rows.append((self._client(CLIENTS[:22]), self._time(-2), vector))
        return self._with_repeats(rows, 6)

    def seq_embeddings(self) -> list[tuple]:
        rows = [
            (HOT_CLIENT, "2022-06-30", emb_kind, v)
            for emb_kind in ("trx", "dial")
            for v in self._broken(SEQUENCE_DIM)
        ]
        for _ in range(400):
            emb_kind, extras = self.dice.choice(["trx", "trx", "geo", "dial"]), (
                self._mostly(3, None),
                self.dice.random(),
            )
            rows.append(
                (
                    self._client(CLIENTS),
                    self._report(),
                    emb_kind,
                    self._vector(SEQUENCE_DIM),
                    5,
                    *extras,
                )
            )
        return self._with_repeats(rows)

    def train_targets(self) -> list[tuple]:
        edge_case_rows = [
            ("007", "2022-04-30", 1, 1, 1, 0),
            ("early", "2021-12-31", 1, 0, 0, 0),
        ]
        return self._labels(CLIENTS[:30], [12]) + edge_case_rows

    def test_targets(self) -> list[tuple]:
        return [
            *self._labels(CLIENTS[26:36], [9, 10, 11]),
            ("007", "2022-04-30", 0, 0, 0, 1),
        ]

    def feature_requests(self) -> list[tuple]:
        rows = [
            (self._client([*CLIENTS, "stranger"]), self._report()) for _ in range(450)
        ]
        return self._with_repeats(
            [("unplaced", "2022-04-30"), ("unplaced", "2022-05-31"), *rows], 70
        )

    def holdout_keys(self) -> list[tuple]:
        clients_by_split = {
            "val": [*CLIENTS[8:13], "stranger"],
            "test": [*CLIENTS[12:15], CLIENTS[27]],
        }
        rows = [
            (client, self._report(), split)
            for split, clients in clients_by_split.items()
            for client in clients * 4
        ]
        return self._with_repeats(
            [*rows, *((CLIENTS[16], bad_date, "val") for bad_date in BAD_DATES)]
        )

    def scoring_clients(self) -> list[tuple]:
        return self._with_repeats(
            [(client,) for client in (*CLIENTS[:3], *CLIENTS[28:], "nobody")], 2
        )

    def inflation(self) -> list[tuple]:
        month_ends = [_month_end(month) for month in range(-12, 24) if month != 3]
        return [
            (month_end.year, month_end.month, 1.4 - index / 100)
            for index, month_end in enumerate(month_ends)
        ]

    def dialog_topics(self) -> list[tuple]:
        texts = {
            "loan": ("Yes!\nGladly", "no"),
            "card": ("", "Плохо"),
            "card_fee": ("é 🙂", "é"),
            "idle": ("a", "b"),
        }
        centroids = [*self.themes[:3], self.themes[0]]
        return [
            (
                topic,
                *text_pair,
                self._vector(DIALOG_DIM, centroid),
                self._vector(DIALOG_DIM, centroid),
                centroid,
            )
            for (topic, text_pair), centroid in zip(texts.items(), centroids)
        ]

    def search_queries(self) -> list[tuple]:
        vectors = [self._vector(DIALOG_DIM, centroid) for centroid in self.themes]
        return [
            (query_id, "?", vector)
            for query_id, vector in zip((9, 2, 2**40, 5, 4), [*vectors, vectors[0]])
        ]

    def conversations(self) -> list[tuple]:
        # Synthetic chat turns that differ only in case, whitespace or Unicode normalization form.
        texts = [
            None,
            "",
            " ",
            "Hello",
            "hello",
            "hello",
            "é",
            "é",
            "🙂\r\n\tЖ",
            "long " * 5000 + "end",
        ]
        return [
            (index // 2, self._mostly(index % 2, None), text)
            for index, text in enumerate(texts)
        ]
