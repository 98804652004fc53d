"""Run the loads from a shell or a scheduler. Results are printed as one JSON object per line."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from varve.functions.dates import as_date, as_time
from varve.jobs import account_feed, staged_transactions
from varve.plans import all_plans
from varve.plans.quality.checks import check_source, transaction_rules
from varve.runs import JOB_NAMES, import_table, backfill_jobs, compact_targets, run_jobs
from varve.session import build_session
from varve.settings import Settings
from varve.sources.lake import MAX_SMALL_FILES
from varve.sources.mock import mock_extract, mock_transactions

RULES_BROKEN, REFUSED = 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("varve").setLevel(logging.INFO)
    try:
        settings = (
            Settings.from_file(options.settings) if options.settings else Settings({})
        )
        spark = build_session(settings=settings.spark_settings())
        return options.command(spark, settings, options) or 0
    except (ValueError, FileNotFoundError) as error:
        print(f"varve: {error}", file=sys.stderr)
        return REFUSED


def _run(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Load one business date."""
    results = run_jobs(
        settings.sources(spark),
        settings.store(spark, options.target),
        _job_names(settings, options),
        options.business_date,
        options.run_time,
        full_refresh=options.full_refresh,
        rerun=options.rerun,
        column_prefix=settings.column_prefix,
        threads=settings.threads,
        declared=settings.loads,
    )
    for result in results:
        _print_json(**result._asdict())


def _backfill(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Backfill the targets from all complete days in a single run."""
    backfill_jobs(
        settings.sources(spark),
        settings.store(spark, options.target),
        _job_names(settings, options),
        options.through,
        column_prefix=settings.column_prefix,
        threads=settings.threads,
        declared=settings.loads,
    )
    _print_json(backfilled=_job_names(settings, options), through=options.through)


def _adopt(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Create a job's target by importing an existing table."""
    sources = settings.sources(spark)
    store = settings.store(spark, options.target)
    source_df = sources.read(options.source)
    prefix = settings.column_prefix
    table = import_table(
        sources,
        store,
        options.job,
        source_df,
        column_prefix=prefix,
        declared=settings.loads,
    )
    _print_json(table=table.name, rows=table.read().count())


def _catch_up(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Load transactions for every day since the last completed date."""
    load = staged_transactions(settings.store(spark, options.target))
    _print_json(
        loaded_days=load.catch_up(
            settings.sources(spark).read("raw_transactions"), options.through
        )
    )


def _compact(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Compact target partitions that have too many small files."""
    rewritten = compact_targets(
        settings.sources(spark),
        settings.store(spark, options.target),
        _job_names(settings, options),
        options.tolerated,
        column_prefix=settings.column_prefix,
        declared=settings.loads,
    )
    for table, partitions in rewritten.items():
        _print_json(table=table, partitions_rewritten=partitions)


def _check(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> int:
    """Count transactions that violate the data quality rules, and fail if there are any."""
    sources = settings.sources(spark)
    results = check_source(
        sources, "raw_transactions", transaction_rules(account_feed(sources))
    ).collect()
    for result in results:
        _print_json(**result.asDict())
    return RULES_BROKEN if any(result.violations for result in results) else 0


def _copy(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Copy a source to a table in the target store, overwriting existing rows."""
    table = settings.store(spark, options.target).table(options.table or options.source)
    table.overwrite(settings.sources(spark).read(options.source))
    _print_json(table=table.name, rows=table.read().count())


def _seed(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Append mock accounts and transactions to the source tables."""
    accounts = mock_extract(spark, options.accounts, options.run_time, options.seed)
    transactions = mock_transactions(
        spark, options.transactions, options.accounts, options.run_time, options.seed
    )
    mock_data = {
        "raw_accounts": accounts,
        "account_extracts": accounts,
        "raw_transactions": transactions,
    }
    # The change feed and the extracts may share a table, so deduplicate by table name to append only once.
    tables = {
        (table := settings.source_table(spark, name)).name: (table, df)
        for name, df in mock_data.items()
    }
    for table, df in tables.values():
        table.append(df)
        _print_json(table=table.name, rows=table.read().count())


def _plan(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Run a plan on a folder of Parquet tables."""
    plans = all_plans()
    if options.name not in plans:
        raise ValueError(
            f"unknown plan {options.name!r}; known are {', '.join(sorted(plans))}"
        )
    result = plans[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _job_names(settings: Settings, options: argparse.Namespace) -> list[str]:
    return options.jobs or list(settings.loads or JOB_NAMES)


def _print_json(**values) -> None:
    print(json.dumps(values, default=str))


def _argparse_type(parse: Callable) -> Callable:
    """Wrap ``parse`` so that argparse reports its ``ValueError`` message."""

    def parse_argument(text: str):
        try:
            return parse(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(error) from error

    return parse_argument


def _parser() -> argparse.ArgumentParser:
    settings_args, target_args, job_args, run_time_args, end_date_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    settings_args.add_argument(
        "--settings",
        default="settings.toml",
        help="TOML file that names sources and stores",
    )
    target_args.add_argument(
        "--target", help="store to write to, instead of the one that the settings name"
    )
    job_args.add_argument(
        "--jobs",
        nargs="+",
        help=f"else the declared loads, or if there are none {JOB_NAMES}",
    )
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    run_time_args.add_argument(
        "--run-time",
        type=_argparse_type(as_time),
        default=now,
        help="yyyy-MM-dd HH:mm:ss; else now (UTC)",
    )
    yesterday = now.date() - timedelta(days=1)
    end_date_args.add_argument(
        "--through",
        type=_argparse_type(as_date),
        default=yesterday,
        help="last day; else yesterday",
    )

    parser = argparse.ArgumentParser(prog="varve", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    run = add_command("run", _run, settings_args, target_args, job_args, run_time_args)
    run.add_argument("business_date", type=_argparse_type(as_date), help="yyyy-MM-dd")
    run.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the staged transactions from all rows",
    )
    run.add_argument(
        "--rerun", action="store_true", help="apply the date even if it is done"
    )

    add_command(
        "backfill", _backfill, settings_args, target_args, job_args, end_date_args
    )
    add_command("check", _check, settings_args)

    adopt = add_command("adopt", _adopt, settings_args, target_args)
    adopt.add_argument("job")
    adopt.add_argument("source", help="name of the source that holds the table so far")

    add_command("catch-up", _catch_up, settings_args, target_args, end_date_args)

    compact = add_command("compact", _compact, settings_args, target_args, job_args)
    compact.add_argument(
        "--tolerated",
        type=int,
        default=MAX_SMALL_FILES,
        help="small files per partition",
    )

    copy = add_command("copy", _copy, settings_args, target_args)
    copy.add_argument("source")
    copy.add_argument("table", nargs="?", help="by default the source's name")

    seed = add_command("seed", _seed, settings_args, run_time_args)
    seed.add_argument("--accounts", type=int, required=True)
    seed.add_argument("--transactions", type=int, required=True)
    seed.add_argument("--seed", type=int, default=0)

    plan = add_command("plan", _plan)
    plan.set_defaults(settings=None)
    plan.add_argument("name")
    plan.add_argument("data_dir")
    plan.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser
