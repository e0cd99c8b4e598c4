"""Random test tables with low-cardinality keys and timestamps, chosen to force duplicates and ties."""

import random

from martwright.functions.conversions import LogicalType
from martwright.schema import FEED_TABLES, RAW_TABLES, RawTable
from tests.support import make_message

_ROW_COUNTS = {"raw_orders": 40, "raw_order_items": 60, "raw_geolocation": 30}
_DEFAULT_ROW_COUNT = 14
_MESSAGE_COUNT = 160

_WORDS = ["", " ", "a", "A", "a ", "é", "🙂", "Ａ", "NA", "it's", "b\\"]
_STATUSES = ["created", "created", "shipped", "delivered", "canceled", "Delivered"]
_DAYS = [
    "2023-03-12",
    "2023-04-30",
    "2023-05-01",
    "2023-12-31",
    "2024-01-01",
    "2024-07-03",
]
_TIME_SUFFIXES = ["", " 00:00:00", " 02:30:00", "T02:30:00.5", " 23:59:59.999999"]
_VALUES_BY_KIND = {
    LogicalType.TEXT: _WORDS,
    LogicalType.WHOLE: ["0", "1", "1.0", "2", "2.5", "3", "5", "-1"],
    LogicalType.MONEY: [
        "0",
        "0.01",
        "-0.01",
        "5",
        "5.000000001",
        "-7.25",
        "1234567.89",
    ],
    LogicalType.REAL: ["0", "-0.0", "1.5", "-33", "47.25", "95"],
    LogicalType.TIMESTAMP: [
        day + time for day in [*_DAYS, "1969-12-31"] for time in _TIME_SUFFIXES
    ],
}


def generate_random_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every raw table and the change feed, keyed by table name."""
    rng = random.Random(seed)

    def generate_value(column: str, logical_type: LogicalType) -> str:
        if column == "order_id":
            return rng.choice(_WORDS) + rng.choice(["", "1", "2"])
        return rng.choice(
            _STATUSES if column == "order_status" else _VALUES_BY_KIND[logical_type]
        )

    def generate_row(table: RawTable) -> dict:
        columns = table.columns.items()
        return {
            name: generate_value(name, logical_type)
            for name, logical_type in columns
            if rng.random() > 0.15
        }

    def generate_timestamp(day: int) -> str:
        return f"2024-07-{day:02d} {rng.choice(['10:00', '10:00:00.000001', '11:00'])}"

    feed = []
    for sequence_number in rng.sample(range(_MESSAGE_COUNT), _MESSAGE_COUNT):
        table = rng.choice([*FEED_TABLES, *FEED_TABLES[:3] * 3])
        day, delay_days = rng.randint(2, 5), rng.choice([0, 0, 0, 1, 2, 7])
        message = make_message(
            sequence_number,
            table.name,
            generate_row(table),
            generate_timestamp(day),
            generate_timestamp(day + delay_days),
        )
        if feed and rng.random() < 0.1:
            message |= {
                c: feed[-1][c] for c in ("event_time", "source_table", "payload")
            }
        feed.append(message)
    tables = {
        t.name: [
            generate_row(t) for _ in range(_ROW_COUNTS.get(t.name, _DEFAULT_ROW_COUNT))
        ]
        for t in RAW_TABLES
    }
    return {**tables, "change_feed": feed}
