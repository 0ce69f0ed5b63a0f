"""Small input tables that cover edge cases.

All data is synthetic, including the malformed lines and cells.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from packcast.domain import DEFAULT_MODEL_PARAMS
from packcast.sources.tables import SCHEMAS
from tests.support import week_date

NAN, INF = math.nan, math.inf

_PARAMS_SCHEMA = ", ".join(
    f"{name}: {'int' if isinstance(value, int) else 'double'}"
    for name, value in DEFAULT_MODEL_PARAMS.items()
)
INPUT_SCHEMAS = {
    **SCHEMAS,
    "fold_features": (
        "sample_id bigint, fold int, split_name string, ds date, game_code bigint,"
        " outlet_id bigint, sold bigint, f_a double, f_b double, f_c double"
    ),
    "trial_log": (
        "entry_id bigint, study_id bigint, trial_no int, trial_state string,"
        f" params struct<{_PARAMS_SCHEMA}>, losses double"
    ),
}

# Game 4 has no policy, and game 3 has no price.
GAME_POLICY_ROWS = [(1, 10, 30, 100), (2, 2, 60, 50), (3, 1, 99, None), (9, 5, 0, 10)]

CSV_HEADER = "row_id,ds,game_code,outlet_id,district_id,region_id,draw_id,sold"
EXPORT_LINES = [
    "\N{BYTE ORDER MARK}" + CSV_HEADER + "\r",
    "1,2019-10-06,1,7,2,1,5,12",
    ' "2" ,\t2019-10-06, 1 ,"7",,,"",-3\r',
    "1,2019-10-06,1,7,2,1,5,12",
    "3,2019-02-30,1,7,2,1,5,12",
    "3,2019-2-3,1,7,2,1,5,12",
    "4,2019-10-06,1,7,2,1,5,1.0",
    "4,2019-10-06,1,7,2,1,5,+1",
    "4,2019-10-06,1,7,2,1,5,١٢",
    "4,2019-10-06,1,7,2,1,5,12\n",
    '4,2019-10-06,1,7,2,1,5," 12"',
    '4,2019-10-06,1,7,2,1,5,"',
    "9223372036854775807,2019-10-06,1,7,2,1,5,-9223372036854775808",
    "9223372036854775808,2019-10-06,1,7,2,1,5,",
    "5,,1,7,2,1,5,0012",
    "5;2019-10-06;1;7;2;1;5;12",
    "5,2019-10-06,1,7,2,1,5,12,",
    'x,"ds"',
    "",
    None,
    "," * 5000,
]

WIDE_CSV_CONTENTS = [
    "date,1_7,notes, 2_8 ,1_7,1_2_3\r\n2016-01-03,1,x,-2.50,3,4\r\n"
    "2016-01-10, 4 \r\nTotal,5,,1\r\n",
    "1_1,2_8\n2016-01-03,n/a,9,9\n2016-02-30,1\n\n 2016-01-03 ,1.\n2016-01-03,.5",
    "2016-01-03,1234567890123456789_1,3_4\n2016-01-10,1,1e3",
    "date,1_7",
    "",
    None,
]

INBOX_ROWS = [
    ("a.parquet", "2020-04-12", "1", 7, 3.9),
    ("a.parquet", "2020-04-12", "1", 7, 3.9),
    ("a.parquet", " 2020-04-12T23:59\nlate ", " 002 ", 7, -3.9),
    ("a.parquet", "2020-04-12 00:00:00", "-1", 7, 1e18),
    ("b.parquet.tmp", "2020-04-31", "1.0", None, NAN),
    ("b.parquet.tmp", "2020-04-12x", "1" * 19, 7, -INF),
    ("b.parquet.tmp", None, None, 7, None),
    ("c.PARQUET", "2020-04-12", "1", 7, 1.0),
    ("d.csv", "2020-04-12", "1", 7, 1.0),
]


def write_table(
    data_dir: Path, name: str, rows: list[tuple], file_name: str | None = None
) -> None:
    """Write rows as an input table, or add them as a part file if ``file_name`` is given."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    path = data_dir / f"{name}.parquet"
    if file_name:
        path.mkdir(parents=True, exist_ok=True)
        path /= file_name
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_all_tables(data_dir: Path) -> None:
    """Write every input table."""
    rng = random.Random(7)
    tables = {
        "ticket_sales": generate_sales_rows(),
        "export_lines": [(i, "a.csv", line) for i, line in enumerate(EXPORT_LINES)],
        "archive_sheets": [
            (i, f"{i}.csv", text) for i, text in enumerate(WIDE_CSV_CONTENTS)
        ],
        "actuals_inbox": INBOX_ROWS,
        "game_policy": GAME_POLICY_ROWS,
        "weekly_actuals": [
            (outlet, game, day, rng.choice([None, -30, 0, 7, 21, 90]))
            for game, outlet, day in _generate_keys(rng, 250)
        ],
        "outlet_roster": [
            (outlet, day, game, rng.choice([None, NAN, 0.0, 5.0]))
            for game, outlet, day in _generate_keys(rng, 150)
        ],
        "planner_forecasts": _generate_forecasts(rng),
        "fold_features": _generate_fold_features(rng),
        "model_trees": [(i, i % 2, generate_random_tree(rng, i % 5)) for i in range(8)],
        "trial_log": _generate_trial_log(rng),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)


def generate_sales_rows(n_weeks: int = 130) -> list[tuple]:
    """Generate sales facts with two globally missing weeks, a midweek date and edge-case series."""
    rng = random.Random(1)
    days = [week_date(i) for i in range(n_weeks) if i not in (20, 60)] + [
        date(2017, 3, 1)
    ]

    def sample_sales(day: date) -> int:
        return round(60 + 25 * math.cos(day.toordinal() / 58) + rng.gauss(0, 6))

    series = {
        (1, 7): [
            (day, sample_sales(day) * (40 if day == week_date(33) else 1))
            for day in days
        ],
        (1, 8): [(day, 5) for day in days[3:90]],
        (1, 100_000): [(day, 0) for day in days],
        (1, -2): [(day, rng.randint(-9, 9)) for day in days[::3]],
        (2, 7): [(day, sample_sales(day)) for day in days[:25] + days[70:]],
        (2, 8): [(day, sample_sales(day)) for day in days[-30:]],
        (2, 9): [(day, sample_sales(day)) for day in days[:29]],
        (3, 7): [(rng.choice(days), rng.randint(1, 3)) for _ in range(600)],
        (3, 8): [(day, None) for day in days],
        (4, 9): [(day, 2 * i + rng.randint(1, 9)) for i, day in enumerate(days)],
        (5, 9): [(days[4], 3)],
        (None, 7): [(days[0], 4), (None, 4)],
        (1, None): [(week_date(n_weeks + 5), 4)],
    }
    rows = []
    for (game, outlet), reports in series.items():
        for day, sold in reports:
            reported_at = datetime.combine(day or days[0], time(), timezone.utc)
            reported_at += timedelta(
                days=rng.choice([0, 7, 8, 70]), hours=rng.choice([0, 23.99])
            )
            district = (
                None if outlet == 8 else rng.choice([None, 1, 2 if game == 1 else 1])
            )
            rows.append(
                (
                    len(rows),
                    day,
                    game,
                    outlet,
                    district,
                    1,
                    rng.randint(1, 9),
                    sold,
                    reported_at,
                )
            )
    return rows + rows[:20]


def generate_random_tree(
    rng: random.Random, depth: int, features=("f_a", "f_b")
) -> list[dict]:
    """Generate the nodes of a random decision tree whose features repeat along paths."""
    nodes: list[dict] = []

    def build_subtree(remaining_depth: int) -> int:
        position, node = len(nodes), {}
        nodes.append(node)
        if remaining_depth == 0:
            node.update(leaf_value=rng.randint(-40, 200) / 8, cover=rng.randint(1, 50))
        else:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(rng.randrange(remaining_depth))
            node.update(
                feature=rng.choice(features),
                threshold=float(rng.randint(0, 4)),
                missing_left=rng.random() < 0.5,
                left_pos=left,
                right_pos=right,
                cover=nodes[left]["cover"] + nodes[right]["cover"],
            )
        return position

    build_subtree(depth)
    return nodes


def _generate_keys(rng: random.Random, count: int) -> list[tuple]:
    days = [week_date(175), week_date(176), week_date(177)]
    return [
        (rng.randint(1, 4), rng.randint(1, 14), rng.choice(days)) for _ in range(count)
    ]


def _generate_forecasts(rng: random.Random) -> list[tuple]:
    values = [None, NAN, INF, -INF, -3.7, 0.0, 0.9, 7.0, 21.0, 21.99, 1e6]
    issued_at = datetime(2020, 1, 1, tzinfo=timezone.utc)
    rows = [
        (
            rng.choice(["north", "Zed/é"]),
            day,
            game,
            outlet,
            rng.choice(values),
            issued_at,
        )
        for game, outlet, day in _generate_keys(rng, 400)
    ]
    rows += [
        ("sparse", week_date(175), 1, 1, 5.0, issued_at),
        ("sparse", week_date(176), 2, 1, 5.0, issued_at),
    ]
    rows += [
        ("unpriced", week_date(175), 3, 1, 5.0, issued_at),
        ("useless", week_date(175), 1, 1, NAN, issued_at),
    ]
    return [
        (row_id, *row) for row_id, row in zip(rng.sample(range(9999), len(rows)), rows)
    ]


def _generate_fold_features(rng: random.Random) -> list[tuple]:
    """Generate feature rows. Fold 2 is test-only, fold 3 train-only; neither has a saved model."""
    splits = [
        (0, "train"),
        (0, "test"),
        (1, "train"),
        (1, "test"),
        (2, "test"),
        (3, "train"),
    ]
    values = [None, NAN, -INF, INF, 0.0, 1.0, 2.0, 2.5, 4.0, 9.0]
    return [
        (i, *splits[i % 6], day, game, outlet, rng.choice([None, 0, 40, 300]))
        + tuple(rng.choices(values, k=3))
        for i, (game, outlet, day) in enumerate(_generate_keys(rng, 150))
    ]


def _generate_trial_log(rng: random.Random) -> list[tuple]:
    states = ["WAITING", "RUNNING", "RUNNING", "COMPLETE", "PRUNED", "FAIL", "complete"]
    partial_params = [{}, {"max_depth": 3}, {"subsample": NAN}, {"subsample": 0.5}]
    param_sets = [None, *partial_params, DEFAULT_MODEL_PARAMS]
    rows = [
        (
            entry_id,
            rng.randint(1, 12),
            rng.randint(0, 7),
            rng.choice(states),
            rng.choice(param_sets),
        )
        + (rng.choice([None, NAN, -INF, 1.0, 1.0, 2.0]),)
        for entry_id in rng.sample(range(999), 150)
    ]
    return rows + rows[:10]
