"""Generate any number of synthetic accounts and transactions for load tests.

Every value is derived from a hash of the seed, row id and column, so the output is deterministic regardless of
partitioning or when the job runs.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    element_at,
    format_string,
    initcap,
    lit,
    make_dt_interval,
    pmod,
    split,
    xxhash64,
)

from varve.functions.dates import OPEN_END, as_date, as_time, literal
from varve.sources.schemas import (
    ACCOUNTS,
    ACCOUNT_VERSIONS,
    TRANSACTIONS,
    TRANSACTION_TYPES,
)

ROWS_PER_TASK = 2_000_000

# Sample values for synthetic names, addresses and descriptions. The email domains are reserved for examples.
_SYLLABLES = tuple(
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
)
_STREET_TYPES = ("Street", "Road", "Lane", "Avenue", "Close", "Square")
_EMAIL_DOMAINS = ("example.com", "example.net", "example.org")
_PAYMENT_TYPES = ("Payment", "Transfer", "Refund", "Deposit", "Instalment", "Fee")
_PURPOSES = (
    "rent",
    "groceries",
    "travel",
    "insurance",
    "books",
    "repairs",
    "tuition",
    "electricity",
)


def mock_accounts(
    spark: SparkSession, count: int, run_date: date | str, seed: int = 0
) -> DataFrame:
    """Generate accounts with ids 1 to ``count``, effective from 30 days before ``run_date``."""
    start_date = as_date(run_date) - timedelta(days=30)
    rng = _RowRandom(seed)
    first_name = rng.word("first name", 2)
    last_name = rng.word("last name", 3)
    street = [
        rng.number("house", 1, 999),
        rng.name("street", 3),
        rng.choice("street kind", _STREET_TYPES),
    ]
    town = [rng.name("town", 3), rng.number("postcode", 10_000, 99_999)]
    return (
        _ids(spark, count)
        .withColumns(
            {
                "account_id": col("id"),
                "first_name": initcap(first_name),
                "last_name": initcap(last_name),
                "address": concat_ws(", ", _words(*street), _words(*town)),
                "email": format_string(
                    "%s.%s%d@%s",
                    first_name,
                    last_name,
                    "id",
                    rng.choice("host", _EMAIL_DOMAINS),
                ),
                "mobile": concat(
                    lit("555-"),
                    rng.number("mobile", 1_000_000, 9_999_999).cast("string"),
                ),
                "start_date": lit(start_date),
            }
        )
        .to(ACCOUNT_VERSIONS)
    )


def mock_extract(
    spark: SparkSession, count: int, run_time: datetime | str, seed: int = 0
) -> DataFrame:
    """Generate the mock accounts as a full extract loaded at ``run_time``, also usable as snapshot input."""
    run_time = as_time(run_time)
    accounts_df = mock_accounts(spark, count, run_time.date(), seed)
    return accounts_df.withColumns(
        {"end_date": lit(OPEN_END), "load_timestamp": literal(run_time)}
    ).to(ACCOUNTS)


def mock_transactions(
    spark: SparkSession,
    count: int,
    accounts: int,
    run_time: datetime | str,
    seed: int = 0,
) -> DataFrame:
    """Generate transactions with ids 1 to ``count``.

    Each is dated 2 to 5 days before ``run_time``, is active from ``run_time``, and is loaded one day later.
    """
    if accounts < 1:
        raise ValueError("transactions need at least one account")
    run_ts = literal(as_time(run_time))
    rng = _RowRandom(seed)
    description = _words(
        rng.choice("kind", _PAYMENT_TYPES),
        lit("for"),
        rng.choice("purpose", _PURPOSES),
        lit("with"),
        concat(rng.name("trader", 3), lit(".")),
    )
    return (
        _ids(spark, count)
        .withColumns(
            {
                "transaction_id": col("id"),
                "account_id": rng.number("account", 1, accounts),
                "transaction_date": run_ts
                - make_dt_interval(rng.number("age", 2, 5).cast("int")),
                "amount": rng.number("amount", 0, 9999),
                "transaction_type": rng.choice("type", TRANSACTION_TYPES),
                "description": description,
                "start_time": run_ts,
                "end_time": lit(None).cast("timestamp_ntz"),
                "delete_flag": lit(False),
                "load_timestamp": run_ts + lit(timedelta(days=1)),
            }
        )
        .to(TRANSACTIONS)
    )


class _RowRandom:
    """Generates pseudorandom values per row from the ``id`` column. Different salts give independent values."""

    def __init__(self, seed: int):
        self._seed = seed

    def number(self, salt: str, low: int, high: int) -> Column:
        return (
            pmod(xxhash64(lit(f"{self._seed} {salt}"), "id"), lit(high - low + 1)) + low
        )

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        options_array = split(lit("|".join(options)), r"\|")
        return element_at(options_array, self.number(salt, 1, len(options)).cast("int"))

    def word(self, salt: str, num_syllables: int) -> Column:
        return concat(
            *[self.choice(f"{salt} {i}", _SYLLABLES) for i in range(num_syllables)]
        )

    def name(self, salt: str, num_syllables: int) -> Column:
        return initcap(self.word(salt, num_syllables))


def _ids(spark: SparkSession, count: int) -> DataFrame:
    if count < 0:
        raise ValueError("the row count cannot be negative")
    num_partitions = max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK)
    return spark.range(1, count + 1, numPartitions=num_partitions)


def _words(*parts: Column) -> Column:
    return concat_ws(" ", *[part.cast("string") for part in parts])
