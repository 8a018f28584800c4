"""Synthetic loads with random corrections, and a row-by-row reference implementation of their SCD Type 2 history."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

from tests.builders import load, sales_row, week

LOAD_TIMES = [load(number) for number in range(1, 6)]
VERSION_COLUMNS = [
    "store_id",
    "dept_id",
    "date_id",
    "valid_from",
    "valid_to",
    "store_weekly_sales",
]


def random_sales(seed: int = 0) -> list[dict]:
    """Generate low-cardinality sales rows so that keys repeat or skip loads, and amounts become null or revert."""
    rng = random.Random(seed)
    return [
        sales_row(
            rng.randint(1, 3),
            rng.randint(1, 3),
            week(rng.choice([0, 5, 20])),
            rng.choice([None, 1, 2]),
            load_time,
        )
        for load_time in LOAD_TIMES
        for _ in range(30)
    ]


def of_loads(sales: list[dict], load_times: list[datetime]) -> list[dict]:
    return [row for row in sales if row["loaded_at"] in load_times]


def expected_versions(sales: list[dict]) -> list[tuple]:
    """Return the sorted ``VERSION_COLUMNS`` tuples produced by applying the loads in chronological order."""
    amounts_by_key_and_load = defaultdict(list)
    for row in sales:
        key = (row["store_id"], row["dept_id"], int(row["dt"].strftime("%Y%m%d")))
        amounts_by_key_and_load[key, row["loaded_at"]].append(row["weekly_sales"])
    history_by_key = defaultdict(list)
    for key, load_time in sorted(amounts_by_key_and_load):
        amount = max(
            (
                value
                for value in amounts_by_key_and_load[key, load_time]
                if value is not None
            ),
            default=None,
        )
        if not history_by_key[key] or history_by_key[key][-1][1] != amount:
            history_by_key[key].append((load_time, amount))
    return [
        (*key, valid_from, valid_to, amount)
        for key, history in history_by_key.items()
        for (valid_from, amount), (valid_to, _) in zip(
            history, [*history[1:], (None, None)]
        )
    ]
