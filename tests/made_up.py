"""Synthetic input tables for tests. The malformed lines and edge-case values are deliberate."""

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.schemas import INPUT_SCHEMAS, MEMBER_EXPORT_SCHEMA

CSV_HEADER = ",".join(MEMBER_EXPORT_SCHEMA.names)
VALID_LINE = "M000123,2021-03-04,1,medium,20,10,950.25,95.02,Silver,0"
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "back\\slash",
    "Zoë",
    "～",
    "🛒",
]

_SKEWED_MEMBER_NO = 7
# The values from 2**60 up are too large to stay distinct when cast to double.
_MEMBER_NOS = [*range(1, 220), 999_999, 1_000_000, *range(2**60, 2**60 + 22)]
_ONE_MICROSECOND = timedelta(microseconds=1)
_EDGE_CASE_TIMESTAMPS = [
    datetime(2000, 1, 1),
    datetime(2024, 1, 2),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 9, 2),
    datetime(2024, 11, 3, 1, 30, 0, 500_000),
    datetime(2024, 12, 1),
    datetime(2025, 1, 1),
    datetime(2026, 1, 1),
]
_RUN_DATES = [date(2024, month, 1) for month in (1, 3, 5, 7, 9)]
_INVALID_FIELDS = [
    *["", " 1", "1 ", "2", "-3", "1e3", "1.", ".5", "NaN", "１", "1\n", "HIGH", "gold"],
    *[
        "2023-02-29",
        "2023-1-05",
        "0000-01-01",
        "M12345",
        "M" + "1" * 19,
        "1" * 10,
        "1" * 16,
    ],
    *['"1,5"', '"1', '1"', '""1""', '""', '"a""b"', "x" * 20_000, '"",' * 5_000],
]


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a Parquet file using the input schema for ``table_name``."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each input table to ``data_dir`` as Parquet and return the directory path."""
    for table_name, rows in tables.items():
        write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def member(member_no: int, **overrides: object) -> tuple:
    """Build a member row from valid defaults and the given column overrides."""
    defaults = {
        "member_no": member_no,
        "member_id": f"M{member_no:06d}",
        "join_date": date(2021, 3, 4),
        "has_credit_card": 1,
        "visit_frequency": "medium",
        "recency_days": 20,
        "frequency_annual": 10,
        "monetary_annual": 950.25,
        "avg_transaction_value": 95.02,
        "member_tier": "Silver",
        "churned": 0,
    }
    return tuple((defaults | overrides).values())


class _RandomDataGenerator(random.Random):
    def mostly(self, typical: object, *edge_cases: object) -> object:
        return typical if self.random() < 0.9 else self.choice([None, *edge_cases])

    def member_no(self) -> int:
        """Pick a member number: the skewed key a third of the time, occasionally an unknown one."""
        if self.random() < 1 / 3:
            return _SKEWED_MEMBER_NO
        return self.choice([*_MEMBER_NOS, *range(5_000, 5_010)])

    def day(self, start_year: int, num_years: int) -> date:
        return date(start_year, 1, 1) + timedelta(days=self.randrange(365 * num_years))

    def moment(self) -> datetime:
        """Return a random timestamp, sometimes on or next to a job's time window boundary."""
        if self.random() < 0.7:
            return datetime(2024, 1, 1) + timedelta(
                seconds=self.randrange(731 * 86_400)
            )
        offset = timedelta(days=self.choice([-30, 0, 0, 14, 30]))
        return (
            self.choice(_EDGE_CASE_TIMESTAMPS)
            + offset
            + self.choice([-1, 0, 0, 1, 999_999]) * _ONE_MICROSECOND
        )

    def dollars(self) -> object:
        amount = self.choice([500.0, 1800.1, self.randrange(100, 200_000) / 100])
        return self.mostly(amount, math.nan, math.inf, -math.inf, 0.0, -12.5)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        """Add random duplicates and many copies of the first row, then randomize the order."""
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
        )
        self.shuffle(rows)
        return rows


def _generate_member(rng: _RandomDataGenerator, member_no: int) -> tuple:
    has_card = rng.randrange(2)
    return member(
        member_no,
        join_date=rng.mostly(rng.day(2020, 4)),
        has_credit_card=rng.mostly(has_card),
        visit_frequency=rng.mostly(
            rng.choice(["low", "medium", "high"]), "LOW", *EDGE_CASE_TEXTS
        ),
        recency_days=rng.mostly(
            rng.choice([1, 1, 30, rng.randrange(365)]), 0, 365, 366
        ),
        frequency_annual=rng.mostly(
            rng.choice([1, 5, 6, 19, 20, rng.randrange(60)]), 0
        ),
        monetary_annual=rng.dollars(),
        avg_transaction_value=rng.dollars(),
        member_tier=rng.mostly(
            rng.choice(["Gold", "Silver", "Bronze"]), "Gold ", "Unknown", ""
        ),
        churned=rng.mostly(int(rng.random() < 0.7 - 0.5 * has_card)),
    )


def _generate_csv_line(rng: _RandomDataGenerator) -> str:
    fields = [f"M{rng.member_no() % 10**18:06d}", *VALID_LINE.split(",")[1:]]
    fields[6] = rng.choice(["-0", "0012.50", str(rng.randrange(10**6) / 100)])
    fields = [f'"{field}"' if rng.random() < 0.2 else field for field in fields]
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        fields[rng.randrange(10)] = rng.choice(_INVALID_FIELDS)
    line = ",".join(fields)
    line = (
        rng.mostly(line, CSV_HEADER, line + ",", line[:30], line.replace(",", ";"))
        or ""
    )
    prefix = rng.mostly("", "\ufeff", "\ufeff\ufeff")
    suffix = rng.mostly("", "\r", "\r\r")
    return f"{prefix or ''}{line}{suffix or ''}"


def _generate_purchase(rng: _RandomDataGenerator, receipt_id: int) -> tuple:
    bought_at = rng.moment()
    delay = rng.choice(
        [timedelta(0), timedelta(1), timedelta(1) + _ONE_MICROSECOND, timedelta(45)]
    )
    return (
        receipt_id,
        rng.mostly(rng.member_no()),
        rng.mostly(rng.randrange(1, 7)),
        rng.mostly(bought_at),
        rng.mostly(rng.choice([1_000, rng.randrange(20_000)]), 0, -1_000, -75),
        bought_at + delay,
    )


def _generate_score(rng: _RandomDataGenerator, score_id: int) -> tuple:
    probability = rng.choice([rng.random(), rng.randrange(101) / 100])
    return (
        score_id,
        rng.member_no(),
        rng.choice(_RUN_DATES),
        rng.choice(["v1", "v2"]),
        rng.mostly(
            probability, math.nan, math.inf, 0.0, 0.5, 1.0, math.nextafter(0.57, 0)
        ),
        rng.mostly(
            rng.choice(["At Risk", "Loyal", "Champions"]), "Unscored", *EDGE_CASE_TEXTS
        ),
    )


def _generate_bill(rng: _RandomDataGenerator, bill_id: int) -> tuple:
    random_date = rng.day(2024, 2)
    due_date = rng.choice(
        [random_date, rng.choice([*_RUN_DATES, date(2025, 1, 1), date(2026, 1, 1)])]
    )
    return bill_id, rng.member_no(), due_date, rng.choice([None, due_date])


def _generate_contact(rng: _RandomDataGenerator, contact_id: int) -> tuple:
    campaign = rng.mostly(rng.choice(["card", "engagement", "vip"]), "VIP") or ""
    return (
        contact_id,
        rng.member_no(),
        campaign,
        rng.mostly(rng.moment()),
        rng.randrange(2),
    )


def generate_messy_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all input tables with dirty data; only key constraints are guaranteed to hold."""
    rng = _RandomDataGenerator(seed)
    return {
        "members_raw": [
            _generate_member(rng, member_no)
            for member_no in rng.sample(_MEMBER_NOS, 233)
        ],
        "member_csv_lines": [
            (
                line_id,
                f"export_{rng.randrange(4)}.csv",
                rng.choice(_RUN_DATES),
                _generate_csv_line(rng),
            )
            for line_id in range(500)
        ],
        "member_accounts": [
            (
                member_no,
                rng.mostly(rng.day(2020, 6)),
                rng.mostly(rng.randrange(2)),
                rng.mostly(rng.choice([1, 1, 1, 2, 3, 4, 9])),
            )
            for member_no in _MEMBER_NOS[:-10]
        ],
        "purchases": rng.with_copies(
            [_generate_purchase(rng, receipt_id) for receipt_id in range(3_000)]
        ),
        "renewal_bills": [_generate_bill(rng, bill_id) for bill_id in range(900)],
        "score_log": rng.with_copies(
            [_generate_score(rng, score_id) for score_id in range(1_500)]
        ),
        "campaign_contacts": rng.with_copies(
            [_generate_contact(rng, contact_id) for contact_id in range(600)]
        ),
        "campaign_costs": [
            (1, "card", date(2024, 3, 1), 300),
            (2, "card", date(2024, 12, 1), 150),
            (3, "card", date(2024, 12, 2), 90),
            (4, "card", date(2024, 12, 1), 300),
            (5, "engagement", date(2024, 1, 1), 200),
            (6, "vip", date(2024, 9, 2), 2_000),
            (7, "never ran", date(2026, 1, 1), 1),
        ],
        "stores": [
            (1, "Quay", "North"),
            (2, "Quay", "north"),
            (3, 'Mill, "Old"', None),
            (4, "Park", "North"),
            (8, "Planned", ""),
        ],
        "starting_centres": [
            (40, 10.0, 20.0, 1800.0),
            (3, 200.0, 2.0, 300.0),
            (12, 30.0, 6.0, 500.0),
            (11, 30.0, 6.0, 500.0),
            (2**40, 5.0, 50.0, 900.0),
            (6, 9_000.0, 900.0, 90_000.0),
            (7, 1.0, 1.0, 1800.0),
            (8, 1.0, 20.0, 400.0),
        ],
    }
