"""Tests for reports and replays on small synthetic datasets, with expected results computed by hand or in Python."""

import random
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import make_timestamp, bag, day, create_df
from varve.functions.dates import OPEN_END
from varve.operators.bitemporal import build_bitemporal_history
from varve.operators.versioning import VersioningSpec
from varve.sources.schemas import DECLARED_SCHEMAS

ONE, TWO, THREE, FIVE = (day(f"11-0{day_of_month}") for day_of_month in (1, 2, 3, 5))
TABLES = {
    "raw_transactions": [
        ("transaction_id", "amount", "start_time", "load_timestamp"),
        (1, Decimal(10), make_timestamp("11-01 00:00"), make_timestamp("11-01 08:00")),
        (None, Decimal(5), None, make_timestamp("11-01 08:00")),
        (1, Decimal(11), make_timestamp("11-02 00:00"), make_timestamp("11-02 08:00")),
        *[
            (
                2,
                Decimal(20),
                make_timestamp("11-02 00:00"),
                make_timestamp("11-02 08:00"),
            )
        ]
        * 2,
        (3, Decimal(99), make_timestamp("11-02 00:00"), None),
    ],
    "raw_accounts": [
        ("account_id", "email", "start_date", "load_timestamp"),
        (1, "a", ONE, make_timestamp("11-01 06:00")),
        (1, "b", THREE, make_timestamp("11-03 06:00")),
        (1, "a", TWO, make_timestamp("11-05 06:00")),
        (1, None, FIVE, make_timestamp("11-05 06:00")),
        (2, "x", ONE, make_timestamp("11-01 06:00")),
        (2, "y", ONE, make_timestamp("11-01 06:00")),
    ],
    "account_extracts": [
        ("account_id", "load_timestamp"),
        *[
            (1, make_timestamp(f"11-0{day_of_month} 06:00"))
            for day_of_month in (1, 3, 5, 5)
        ],
        (None, make_timestamp("11-02 06:00")),
    ],
    "load_runs": [
        ("run_id", "job_name", "business_date", "run_ts"),
        (1, "transactions", "2024-11-01", make_timestamp("11-01 23:00")),
        (2, "history", "2024-11-01", make_timestamp("11-01 23:00")),
        (3, "transactions", "2024-11-02", make_timestamp("11-02 23:00")),
        (4, "transactions", "2024-11-01", make_timestamp("11-03 09:00")),
        (5, "history", "2024-11-03", make_timestamp("11-03 23:00")),
        (6, "snapshot", "2024-11-05", make_timestamp("11-05 05:00")),
        (7, "history", "2024-11-02", make_timestamp("11-05 23:00")),
        (8, "History", "2024-11-05", make_timestamp("11-05 23:00")),
        (9, "history", "2024-11-5", make_timestamp("11-05 23:00")),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    for name, (columns, *rows) in TABLES.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows],
            to_arrow_schema(DECLARED_SCHEMAS[name]),
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_bitemporal_history_matches_daily_reference_model(spark):
    rng, one_day = random.Random(0), timedelta(days=1)
    records = [
        (key, ONE + start_offset * one_day, ONE + rng.randrange(1 + 3 * key) * one_day)
        for key in range(20)
        for start_offset in rng.sample(range(200), 1 + 4 * key)
    ]
    system_dates_by_version = {}
    for system_date in (ONE + offset * one_day for offset in range(60)):
        for key in range(20):
            start_dates = sorted(
                valid_from
                for record_key, valid_from, load_date in records
                if record_key == key and load_date <= system_date
            )
            for valid_from, valid_to in zip(
                start_dates,
                [*[next_start - one_day for next_start in start_dates[1:]], OPEN_END],
            ):
                system_dates_by_version.setdefault(
                    (key, valid_from, valid_to), []
                ).append(system_date)
    expected = [
        (*version, dates[0], OPEN_END if dates[-1] == system_date else dates[-1])
        for version, dates in system_dates_by_version.items()
    ]
    df = create_df(spark, "id int, since date, loaded date", *records)
    assert bag(
        build_bitemporal_history(df, VersioningSpec("id", "since"), col("loaded"))
    ) == bag(expected)


def test_bitemporal_history_scales_to_50k_versions_per_key(spark):
    df = spark.range(50_000).selectExpr("1 AS key", "date_from_unix_date(id) AS since")
    assert (
        build_bitemporal_history(
            df, VersioningSpec("key", "since"), col("since")
        ).count()
        == 99_999
    )
