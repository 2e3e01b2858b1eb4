"""Small synthetic source tables with a high rate of every kind of edge-case row."""

from __future__ import annotations

import random

from accrue.sources.schemas import AGE_COLUMNS
from tests.support import day, metric, make_timestamp, make_update

# Synthetic publisher names. Some differ only in case, a trailing space or Unicode normalization.
EDGE_CASE_NAMES = [
    "Café",
    "Cafe\u0301",
    "café",
    "Café ",
    "Solo Show",
    'a|b, "c"',
    "日" * 1200,
    "",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def maybe_corrupt(value):
        return rng.choices(
            [value, type(value)(0), -value, None], weights=[24, 1, 1, 1]
        )[0]

    def make_metric_row(name: str | None, offset: int | None) -> dict:
        views = rng.randint(1_000, 90_000)
        level = 30 if (offset or 0) > -40 else 18
        return metric(
            name,
            offset,
            revenue=maybe_corrupt(views * rng.gauss(level, 2) / 1e4),
            views=maybe_corrupt(views),
            total_time_viewed=maybe_corrupt(views * rng.randint(4_000, 900_000)),
            **{age: maybe_corrupt(rng.randint(1, 60)) for age in AGE_COLUMNS},
        )

    def make_share_row(name: str | None, offset: int | None) -> dict:
        earned_date = None if offset is None else day(offset)
        return {
            "date": earned_date,
            "page_name": name,
            "net_proceeds": maybe_corrupt(rng.uniform(1, 40)),
        }

    def generate_updates(row_factory, names: list[str], count: int) -> list[dict]:
        updates = []
        for update_id in rng.sample(range(10**6), count):
            offset = rng.randint(-7, 7)
            # Use multiples of 12 hours so that timestamps tie and fall on midnight.
            hours = 12 * rng.randint(-1, 18)
            reported_at = make_timestamp(offset, hours)
            received_at = make_timestamp(
                offset, hours + rng.choice([0, 0, 1, 1.5, 12, 240])
            )
            keys = rng.choice(names * 2 + [None]), rng.choice([offset] * 20 + [None])
            updates.append(
                make_update(update_id, row_factory(*keys), reported_at, received_at)
            )
        return updates

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[-1:] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    start_offsets = [-260, -140, -185, -70, -100, -9, -50, -200]
    end_offsets = [-1, 2, -4, -30, -1, -1, -50, -125]
    metric_keys = [
        (name, offset)
        for name, start, end in zip(EDGE_CASE_NAMES, start_offsets, end_offsets)
        for offset in range(start, end + 1)
        if offset in (start, end) or (rng.random() > 0.1 and not -96 < offset < -88)
    ]
    metrics = [make_metric_row(*key) for key in metric_keys]
    metrics += [metric("never paid", offset, revenue=0.0) for offset in range(-20, 0)]
    metrics += [metric("constant", offset, revenue=22.2) for offset in range(-200, -4)]
    share_keys = [key for key in metric_keys if rng.random() > 0.1]
    share_keys += [("solo show", -5), ("CAFÉ", -6), ("nobody", -7), ("Solo Show", -300)]
    return {
        "daily_metrics": add_duplicates(metrics),
        "revenue_share": add_duplicates([make_share_row(*key) for key in share_keys]),
        "publisher_profile": [
            {"publisher_name": name, "general_show_split": split}
            for name, split in zip(
                [*EDGE_CASE_NAMES[:5], "gone"], [0.6, 0.5, None, 0.0, 0.7, 0.5]
            )
        ],
        "exchange_rates": [
            {
                "date": day(offset),
                "cad": None if offset % 11 == 0 else rng.uniform(1.2, 1.4),
            }
            for offset in range(-260, 9)
            if offset % 7
        ],
        "excluded_publishers": [
            {"publisher_name": name}
            for name in (EDGE_CASE_NAMES[0], EDGE_CASE_NAMES[0], "typo")
        ],
        "metric_updates": add_duplicates(
            generate_updates(make_metric_row, [*EDGE_CASE_NAMES, "newcomer"], 500)
        ),
        "share_updates": add_duplicates(
            generate_updates(make_share_row, [*EDGE_CASE_NAMES, "nobody"], 150)
        ),
    }


def make_recent_edge_case_tables() -> dict[str, list[dict]]:
    """Build edge-case tables with under three weeks of history, for tests that partition by day."""
    tables = make_edge_case_tables()
    for name in ("daily_metrics", "revenue_share"):
        tables[name] = [row for row in tables[name] if row["date"] > day(-20)]
    return tables
