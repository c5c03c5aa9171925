"""Random tables, made up for the tests. All contact details and all the damage in them are invented.

Values come from small pools, so that nulls, ties, copies, overlaps and one dominant key are the rule.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import StructType

from dimwright.specs import ACCOUNTS, OPEN_EXPIRATION, ORDERS_SCHEMA, STORES
from tests.helpers import STAGE_SCHEMA, Record, june, parquet

IDS = ["guest"] * 8 + [
    None,
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "b",
    "c",
    "d",
    "e",
    "￮",
    "😀",
]
KINDS = (
    ["UPDATE"] * 8
    + ["INSERT"] * 3
    + ["DELETE", "DELETE", "insert", "UPDATE ", "", None]
)
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1970, 1, 1),
    datetime(2024, 3, 10, 2, 30),
]

_VALUES = {
    "email": [
        None,
        "none",
        "",
        "x@made.test",
        " X@MADE.test ",
        "é@made.test",
        "É@made.test",
        "x@@made.test",
    ],
    "nickname": [None, "NULL", "o'hara", 'say "hi"\\', "two\nlines", "한글😀", "  "],
    "phone_number": [None, "n/a", "", "+999-1", "(999) 1", "+999-2", "٣"],
    "virtual_number": [None, "", "+999-50", "+999-51"],
    "payment": [None, "CARD", "card", "CASH"],
    "family_account_id": [*IDS[7:], "nobody"],
    "rank": [None, "BRONZE", "GOLD", "UNKNOWN"],
    "role": [None, "MEMBER", "STAFF"],
    "created_on": [None, datetime(2019, 3, 1), june(4)],
}


class SyntheticDataGenerator:
    """Random row generator that is deterministic for a given seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self._profiles = {
            key: [self._profile(), self._profile()] for key in dict.fromkeys(IDS)
        }

    def _profile(self) -> Record:
        return {name: self.pick(*values) for name, values in _VALUES.items()}

    def pick(self, *values):
        return self.random.choice(values)

    def time(self) -> datetime:
        if self.random.random() < 0.04:
            return self.pick(*EDGE_CASE_TIMESTAMPS)
        return june(
            self.pick(2, 3, 3, 4, 5, 19, 20, 22),
            self.pick(0, 1),
            self.pick(0, 30),
            0,
            self.pick(0, 0, 1),
        )

    def time_or_null(self) -> datetime | None:
        return None if self.random.random() < 0.08 else self.time()

    def account(self) -> Record:
        key = self.pick(*IDS)
        primary_profile, alternate_profile = self._profiles[key]
        points = self.pick(None, 0, 10, 10, 10, 10, -5, 2**40)
        return {
            "id": key,
            **self.pick(primary_profile, primary_profile, alternate_profile),
            "points": points,
            "last_updated_on": self.time_or_null(),
        }

    def with_copies(self, rows: list[Record]) -> list[Record]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + rows[:1] * (len(rows) // 5)
        )
        return self.random.sample(rows, len(rows))

    def log(self, size: int) -> list[Record]:
        return self.with_copies(
            [
                {
                    **self.account(),
                    "inserted_at": self.time_or_null(),
                    "rowkind": self.pick(*KINDS),
                }
                for _ in range(size)
            ]
        )

    def validity(self) -> Record:
        start = self.pick(
            datetime(2024, 1, 25),
            datetime(2024, 4, 1),
            datetime(2024, 4, 20, 12),
            june(1),
            self.time(),
        )
        end = self.pick(
            OPEN_EXPIRATION,
            start,
            start + timedelta(days=self.random.randint(-2, 70)),
            self.time(),
            self.time(),
        )
        is_current = self.pick(*[end == OPEN_EXPIRATION] * 6, True, False, None)
        return {
            "row_effective": start,
            "row_expiration": end,
            "row_indicator": is_current,
        }

    def dimension(self, size: int) -> list[Record]:
        return self.with_copies(
            [{**self.account(), **self.validity()} for _ in range(size)]
        )

    def stage(self, change_log: list[Record]) -> list[Record]:
        rows = [
            row
            for row in self.random.choices(change_log, k=len(change_log))
            if row["inserted_at"]
        ]
        row_ids = self.random.sample(range(-3, 2 * len(rows)), len(rows))
        partitions = ["20240603"] * 7 + [
            "20240602",
            "20240604",
            "20240620",
            "20240631",
            "2024061",
            "later",
        ]
        return [
            {**row, "ds": self.pick(*partitions), "row_id": row_id << 31}
            for row, row_id in zip(rows, row_ids, strict=True)
        ]

    def store(self) -> Record:
        return {
            "store_id": self.pick(None, 1, 1, 1, 2, 3),
            "category": self.pick(None, "PIZZA", "SOUP"),
        }

    def orders(self, size: int) -> list[Record]:
        return self.with_copies(
            [
                {
                    "order_id": order_id,
                    "account_id": self.pick(*IDS, "newcomer", f"visitor {order_id}"),
                    "store_id": self.pick(None, 1, 1, 2, 9),
                    "ordered_at": self.pick(
                        self.time_or_null(),
                        datetime(2024, self.pick(2, 4, 5), self.pick(1, 21)),
                    ),
                    "amount": self.pick(None, -300, 1200),
                    "status": self.pick("DELIVERED", "DELIVERED", "CANCELLED", None),
                }
                for order_id in range(size)
            ]
        )

    def store_changes(self, size: int) -> list[Record]:
        epoch_times = [
            None,
            1717342319,
            1717342320,
            1718811120,
            1718811121,
            1717342320000,
        ]
        return self.with_copies(
            [
                {
                    "change_id": change_id,
                    **self.store(),
                    "logged_at": self.pick(*epoch_times),
                    "change_kind": self.pick(*KINDS),
                }
                for change_id in range(size - 3, -3, -1)
            ]
        )

    def text_accounts(self, size: int) -> list[Record]:
        raw_numbers = [
            None,
            "",
            "7",
            "+007",
            "-0",
            " 7",
            "1,000",
            "1.0",
            "9223372036854775808",
        ]
        raw_timestamps = [
            None,
            "",
            "2024-02-29",
            "2023-02-29",
            "2024-06-01T10:20:30.5",
            "2024-06-01 24:00:00",
            "06/01/2024",
        ]
        return [
            {
                **self.account(),
                "line_no": line_no,
                "points": self.pick(*raw_numbers),
                "created_on": self.pick(*raw_timestamps),
                "last_updated_on": self.pick(*raw_timestamps),
            }
            for line_no in range(size)
        ]

    def runs(self, size: int) -> list[tuple]:
        epoch_times = [-1, 0, 1717372800, 1717374600, 1717459200, 1718841600, 2**62]
        partitions = ["20240602", "20240603", "20240610", "20240611"]
        return [
            (
                run_id,
                self.pick(*partitions),
                self.pick(*epoch_times),
                self.pick(*epoch_times),
            )
            for run_id in range(size)
        ]


def write_tables(output_dir: Path, seed: int, size: int) -> str:
    """Write a synthetic version of every table the examples read and return the output directory."""
    generator = SyntheticDataGenerator(seed)
    change_log = generator.log(size)
    dimension = generator.dimension(size // 2)
    snapshot_by_id = {
        row["id"]: row for row in dimension[: size // 4] if row["id"] is not None
    }
    store_log_schema = StructType().add("change_id", "long")
    for field in STORES.schema[: len(STORES.columns)]:
        store_log_schema.add(field)
    store_log_schema.add("logged_at", "long").add("change_kind", "string")
    tables = {
        "accounts_log": (change_log, ACCOUNTS.log_schema),
        "accounts_stage": (generator.stage(change_log), STAGE_SCHEMA),
        "accounts_dim": (dimension, ACCOUNTS.schema),
        "accounts_snapshot": (
            snapshot_by_id.values(),
            ACCOUNTS.schema[: len(ACCOUNTS.columns)],
        ),
        "accounts_import": (
            generator.text_accounts(size // 4),
            "line_no long, " + ", ".join(f"{name} string" for name in ACCOUNTS.columns),
        ),
        "stores_log": (generator.store_changes(size // 4), store_log_schema),
        "stores_dim": (
            [{**generator.store(), **generator.validity()} for _ in range(size // 8)],
            STORES.schema,
        ),
        "delivery_orders": (generator.orders(size // 2), ORDERS_SCHEMA),
        "load_runs": (
            generator.runs(size // 24),
            "run_id long, ds string, ts_from long, ts_to long",
        ),
    }
    inferred_members = [
        {"id": generator.pick(*IDS, "awaited"), **generator.validity()}
        for _ in range(size // 8)
    ]
    tables["accounts_dim_inferred"] = (dimension + inferred_members, ACCOUNTS.schema)
    for name, (rows, schema) in tables.items():
        parquet(output_dir / f"{name}.parquet", rows, schema)
    return str(output_dir)
