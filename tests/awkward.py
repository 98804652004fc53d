"""Generate small source tables dense in nulls, duplicates, ties and boundary values.

All names, contact details and malformed records are synthetic test data.
"""

import json
import random
from datetime import datetime, time
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import day
from varve.functions.dates import OPEN_END
from varve.sources.schemas import DECLARED_SCHEMAS, TRANSACTIONS

# DST transitions in New York: 02:30 does not exist on 10 March, and 01:30 occurs twice on 3 November.
DAYS = [
    day(text)
    for text in "03-10 10-12 10-13 10-14 10-31 11-02 11-03 11-04 11-05 11-08".split()
]
TIMES = [
    time(0),
    time(1, 30),
    time(2, 30),
    time(2, 30, 0, 500),
    time(2, 30, 20, 120000),
    time(23, 59, 59, 999999),
]
TIMESTAMPS = [
    datetime.combine(date, time_of_day) for date in DAYS for time_of_day in TIMES
]
TEXTS = [
    "",
    " ",
    "ann",
    "Ann",
    "Zo\u00eb",
    "Zoe\u0308",
    "\uff21",
    "\U0001f600",
    'say "hi",\r\nthen\ngo',
]
COLUMN_VALUES = {
    "transaction_id": [-(2**63), -1, 2**63 - 1, *range(90)],
    "account_id": [-3, 2**40, *range(22)],
    "amount": [
        Decimal(text) for text in ("0", "-0.01", "12.34", "100", "9999999999999999.99")
    ],
    "transaction_type": ["credit", "debit", "credit", "debit", "DEBIT", "credit ", ""],
    "description": TEXTS,
    "first_name": ["Ann"] * 6 + ["ann"],
    "last_name": ["Lee"] * 6 + [""],
    "address": ["1 Elm Row"] * 12 + TEXTS,
    "email": ["none@unknown.invalid"] * 90
    + ["a@example.com", " A@EXAMPLE.COM ", "\u00c4@example.com", " ", "1"],
    "mobile": ["n/a"] * 90 + ["555-0100", "(555) 0100", "1"],
    "end_date": [OPEN_END] * 8 + DAYS,
    "job_name": ["transactions", "history", "snapshot"] * 5 + ["Snapshot"],
    "business_date": [str(date) for date in DAYS] * 3
    + ["2024-11-07", "2024-02-30", "2024-11-4", "2024-11-04\n", ""],
    "full_refresh": [False] * 15 + [True],
}
CSV_FIELDS = {
    "bigint": ["7", "-7", '"8"', "007", ""] * 9 + ["1.0", " 7", "9223372036854775808"],
    "timestamp_ntz": ["2024-03-10 02:30:00", '"2024-11-04 23:59:59.999999"', ""] * 25
    + [
        "2024-02-30 00:00:00",
        "2024-11-04 24:00:00",
        "2024-11-04",
        "2024-11-04 00:00:00.1234567",
    ],
    "decimal(18,2)": ["1.005", "1.015", "-2.5050", "1.00501", "3", ""] * 4
    + ["1e2", "1.", "9999999999999999.995"],
    "string": ["plain", '"a, ""b"""', '""', "back\\slash", " padded ", '5" disk'] * 5
    + ['"open', '"a"b', "a,b"],
    "boolean": ["true", "FALSE", "True", ""] * 5 + ["yes"],
}
JSON_FIELDS = {
    "account_id": [1, -2, 2**63 - 1] * 4 + [2**63, 1.0, "1", True, None],
    "start_date": ["2024-11-04"] * 4 + [None, None, "2024-02-30", "", 20241104],
    "start_time": [
        "2024-03-10 02:30:00",
        "2024-11-04 08:00:00.25",
        "2024-11-04T08:00:00",
        None,
    ],
    "first_name": [*TEXTS, 5, None, ["Ann"]],
    "delete_flag": [True, False, "true", 1, None],
    "Email": ["a@example.com"],
    "consent": [{"mobile": True}],
}
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[{}]",
    "42",
    '{"account_id":1',
    '{"account_id":1} x',
    "{}{}",
    "{'account_id':1}",
]
CUSTOM_TABLES = ("transaction_dump", "account_messages", "lake_snapshot")
ROW_COUNTS = {
    "raw_transactions": 400,
    "raw_accounts": 220,
    "account_extracts": 420,
    "load_runs": 90,
}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    tables = {
        name: _random_rows(rng, name)
        for name in DECLARED_SCHEMAS
        if name not in CUSTOM_TABLES
    }
    tables["load_runs"] = [
        {**run, "run_id": 3 * i} for i, run in enumerate(tables["load_runs"])
    ]
    tables["lake_snapshot"] = _snapshot_versions(
        random.Random(seed), tables["account_extracts"]
    )
    tables["transaction_dump"] = _export_lines(rng)
    tables["account_messages"] = _messages(rng)
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(DECLARED_SCHEMAS[name])),
            output_dir / f"{name}.parquet",
        )
    for name, columns in _order_tables(rng).items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return output_dir


def _random_rows(rng: random.Random, table: str) -> list[dict]:
    values_by_type = {
        "date": DAYS,
        "timestamp_ntz": TIMESTAMPS,
        "boolean": [False, False, True],
    }

    def sample_value(column):
        is_null = rng.random() < 0.06 and column.name not in ("job_name", "run_ts")
        return (
            None
            if is_null
            else rng.choice(
                COLUMN_VALUES.get(column.name)
                or values_by_type.get(column.dataType.typeName(), [0])
            )
        )

    rows = [
        {column.name: sample_value(column) for column in DECLARED_SCHEMAS[table]}
        for _ in range(ROW_COUNTS.get(table, 120))
    ]
    return rows + rng.choices(rows, k=len(rows) // 6)


def _snapshot_versions(rng: random.Random, extracts: list[dict]) -> list[dict]:
    versions = {
        (row["account_id"], row["start_date"]): row for row in rng.sample(extracts, 60)
    }
    return [
        {
            **row,
            "scd_id": f"{account_id}|{start_date}",
            **dict.fromkeys(
                ["updated_at", "valid_from"], datetime.combine(start_date, time())
            ),
            "valid_to": rng.choice(
                [None, row["load_timestamp"], *rng.sample(TIMESTAMPS, 5)]
            ),
        }
        for (account_id, start_date), row in versions.items()
        if account_id is not None and start_date
    ]


def _export_lines(rng: random.Random) -> list[dict]:
    def generate_line() -> str:
        return ",".join(
            rng.choice(CSV_FIELDS[column.dataType.simpleString()])
            for column in TRANSACTIONS
        )

    header = ",".join(TRANSACTIONS.names)
    files = {
        "001": [header, *[generate_line() for _ in range(80)], "", header, "," * 9],
        "odd name+%20=.csv": ["1" + "," * 9, *[generate_line() for _ in range(40)] * 2],
        "header_only.csv": [header],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _messages(rng: random.Random) -> list[dict]:
    bodies = [
        json.dumps(
            {
                name: rng.choice(values)
                for name, values in JSON_FIELDS.items()
                if rng.random() < 0.8
            }
        )
        for _ in range(120)
    ]
    return [
        {"message_id": message_id, "received_at": rng.choice(TIMESTAMPS), "body": body}
        for message_id, body in enumerate([*bodies, " {} ", *MALFORMED_BODIES])
    ]


def _order_tables(rng: random.Random) -> dict[str, dict[str, list]]:
    def sample_with_nulls(values: list) -> list:
        return rng.choices([*values, None], k=60)

    keys = {"region": "r_regionkey", "nation": "n_nationkey", "customer": "c_custkey"}
    keys |= {"supplier": "s_suppkey", "part": "p_partkey"}
    return {
        **{table: {key: [3, -1, 8]} for table, key in keys.items()},
        "orders": {
            "o_orderkey": rng.sample(range(1000), 60),
            "o_custkey": sample_with_nulls([1, 2, 3]),
            "o_orderstatus": sample_with_nulls(["O", "F"]),
            "o_totalprice": sample_with_nulls([1.5, 2.25]),
            "o_orderdate": sample_with_nulls(TIMESTAMPS[:15]),
            "o_orderpriority": sample_with_nulls(["high", "low"]),
        },
        "lineitem": {
            "l_orderkey": rng.choices(range(4), k=60),
            "l_linenumber": sample_with_nulls([1, 2]),
            "l_quantity": sample_with_nulls([1.0, 2.0]),
            "l_shipdate": sample_with_nulls(TIMESTAMPS[:15]),
        },
        "events": {
            "ts": sample_with_nulls(TIMESTAMPS),
            "user_id": sample_with_nulls([1, 2, 3, 4, 5]),
            "event_type": sample_with_nulls(["view", "click"]),
        },
    }
