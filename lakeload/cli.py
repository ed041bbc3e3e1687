"""Command-line interface with one subcommand per job. Invalid arguments print a usage message and exit with status 2;
a job that rejects its input prints the reason and exits with status 1."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import textwrap
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakeload.errors import LakeError, NoInput
from lakeload.jobs.batch_load import load_batches
from lakeload.jobs.bronze_to_serving import bronze_to_serving
from lakeload.jobs.compaction import compact
from lakeload.jobs.erasure import erase_members
from lakeload.jobs.inspection import CHECKS, inspect_deliveries
from lakeload.jobs.profile_report import profile_dataset
from lakeload.jobs.response_load import PREFIXES, load_responses
from lakeload.jobs.rollback import roll_back_deliveries
from lakeload.jobs.score_load import get_high_scores, load_by_name, load_by_path
from lakeload.jobs.scrub import scrub
from lakeload.jobs.serving_export import backfill, export_date, get_serving_table
from lakeload.jobs.table_repair import repair_keys
from lakeload.jobs.wide_load import load_wide
from lakeload.lake import DATABASE, MEMBER, SCORE, SCORES_BY_PATH, Lake
from lakeload.operators.privacy import PII_DENY_LIST, DenyList, drop_columns
from lakeload.operators.score_model import ScoreModel
from lakeload.plans import (
    bureau,
    members,
    merges,
    profiles,
    responses,
    scores,
    serving,
    tables,
)
from lakeload.profiling.expectations import infer_expectations, validate
from lakeload.profiling.report import Profile
from lakeload.session import build_session
from lakeload.sources import catalog
from lakeload.sources.connections import Database
from lakeload.sources.datasets import UPDATES_SCHEMA
from lakeload.sources.deliveries import LINES_SCHEMA, find_deliveries, read_deliveries
from lakeload.sources.manifest import STATE_CURRENT, audit_manifest, publish_manifest
from lakeload.streaming.profile import start_profile_stream
from lakeload.streaming.progress import STATE_PARTITIONS, Progress, read_inbox_stream
from lakeload.streaming.responses import (
    read_line_stream,
    start_flatten_stream,
    start_hourly_counts_stream,
)
from lakeload.streaming.scores import start_load_stream, start_serving_stream
from lakeload.streaming.scrub import start_scrub_stream

log = logging.getLogger("lakeload")

Command = Callable[[SparkSession, Namespace], None]


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries in ``lakeload.plans``, keyed by ``module.function``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": query
        for module in (
            bureau,
            members,
            merges,
            profiles,
            responses,
            scores,
            serving,
            tables,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _format_function_docs(functions: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name}\n{textwrap.indent(inspect.getdoc(func), '    ')}"
        for name, func in functions.items()
    )


def _iso_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a date like 2022-10-12"
        ) from None


def _database(url: str) -> Database:
    """Parse a database URL. Error messages omit the URL because it may contain a password."""
    try:
        return Database.at(url)
    except (ValueError, ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from None


_ARGUMENTS: dict[str, dict] = {
    "source": {"help": "the file or folder to read"},
    "inbox": {"help": "the folder into which new files are moved"},
    "output": {"help": "the folder to write"},
    "lake_root": {"help": "the folder of the lake's tables"},
    "report_root": {"help": "the folder in which each run gets its own"},
    "model": {"help": "the model's folder"},
    "files_table": {"help": "the Parquet table of the files' headers"},
    "date_column": {"help": "the date by whose month to profile"},
    "checkpoint": {
        "help": "the folder on shared storage in which the stream saves its progress"
    },
    "database": {
        "type": _database,
        "help": "postgresql://user@host/name, sqlite:///path or factory://module:function",
    },
    "deliveries": {
        "nargs": "+",
        "help": "the paths at which the files were delivered or loaded",
    },
    "members": {"help": "a text file or folder with one member id per line"},
    "statement": {"help": "a SQL query on the lake's catalog tables"},
    "date": {"type": _iso_date, "help": "the trade date"},
    "before": {"type": _iso_date, "help": "train on the lines dated before this"},
    "name": {
        "choices": sorted(reports()),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "check": {
        "choices": list(CHECKS),
        "metavar": "check",
        "help": "one of the checks below",
    },
    "baseline": {"help": "a Parquet data set that is known to be good"},
    "data_dir": {"help": "the folder of the Parquet data sets"},
    "--output": {"help": "write below this folder"},
    "--strict": {
        "action": "store_true",
        "help": "refuse files that lack a personal column",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip finished outputs and redo unfinished ones",
    },
    "--truncate": {"action": "store_true", "help": "empty the table first"},
    "--keep-history": {
        "action": "store_true",
        "help": "from now on, note what a rollback needs",
    },
    "--drop-personal": {
        "action": "store_true",
        "help": "leave out the columns that identify a person",
    },
    "--state-partitions": {
        "type": int,
        "default": STATE_PARTITIONS,
        "help": "fixed by the stream's first start",
    },
    "--monthly": {
        "action": "store_true",
        "help": "the table is partitioned by month and not by day",
    },
    "--catalog-database": {"default": DATABASE, "help": "default: %(default)s"},
    "--prefixes": {
        "nargs": "+",
        "default": PREFIXES,
        "help": "beginnings of file names; default: %(default)s",
    },
    "--rows": {"type": int, "help": "profile only this many rows"},
    "--estimate": {
        "action": "store_true",
        "help": "estimate distinct counts and quantiles",
    },
    "--preview": {"action": "store_true", "help": "print the first 20 rows"},
    "--interval": {
        "help": "keep running at this pace, such as '5 minutes'; by default, end once caught up"
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str], str]] = {}


def _register_command(
    name: str, *arguments: str, epilog: str = ""
) -> Callable[[Command], Command]:
    """Register a subcommand that takes the named ``_ARGUMENTS``."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments, epilog)
        return handler

    return register


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake_root, getattr(args, "catalog_database", DATABASE))


def _build_catalog_lake(spark: SparkSession, args: Namespace) -> Lake:
    """Build the lake for a command that registers tables, warning if the catalog is not persistent."""
    if not catalog.is_persistent(spark):
        log.warning(
            "this session's catalog ends with the command; query the tables with 'lakeload sql', or set "
            "spark.sql.catalogImplementation=hive so that other applications find them too"
        )
    return _build_lake(spark, args)


def _prepare_database(database: Database) -> Database:
    get_serving_table(database).create()
    return database


def _build_stream_config(args: Namespace) -> Progress:
    return Progress(args.checkpoint, args.interval)


def _show_or_save(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


@_register_command(
    "inspect", "check", "source", "--output", epilog=_format_function_docs(CHECKS)
)
def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Check delivered CSV files, and show the first findings or save all of them as Parquet."""
    _show_or_save(inspect_deliveries(spark, args.check, args.source), args)


@_register_command("scrub", "source", "--output", "--strict", "--resume")
def _scrub(spark: SparkSession, args: Namespace) -> None:
    """Copy CSV files without their PII columns."""
    report = scrub(
        spark, args.source, args.output, strict=args.strict, resume=args.resume
    )
    if report.refused:
        raise LakeError(f"{len(report.refused)} files were refused")


@_register_command("load-scores", "source", "lake_root", "--truncate", "--keep-history")
def _load_scores(spark: SparkSession, args: Namespace) -> None:
    """Merge bureau files into the path-based score table and publish its manifest."""
    load_by_path(
        _build_lake(spark, args),
        args.source,
        truncate=args.truncate,
        keep_history=args.keep_history,
    )


@_register_command("rollback", "lake_root", "deliveries")
def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back deliveries that were loaded into the score table with history enabled."""
    roll_back_deliveries(_build_lake(spark, args), *args.deliveries)


@_register_command(
    "erase", "members", "lake_root", "database", "--output", "--catalog-database"
)
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Delete members from the lake's tables and the serving database, and show or save the counts."""
    _show_or_save(
        erase_members(
            _build_lake(spark, args),
            spark.read.text(args.members).toDF(MEMBER),
            args.database,
        ),
        args,
    )


@_register_command("sql", "lake_root", "statement", "--output", "--catalog-database")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL against the tables registered by earlier commands, and show or save the result."""
    lake = _build_lake(spark, args)
    if not lake.reopen():
        raise NoInput(f"{lake.root} has no tables in the database {lake.database}")
    catalog.use_database(spark, lake.database, lake.path())
    _show_or_save(spark.sql(args.statement), args)


@_register_command(
    "load-catalog-scores", "source", "lake_root", "--monthly", "--catalog-database"
)
def _load_catalog_scores(spark: SparkSession, args: Namespace) -> None:
    """Merge bureau files into the catalog's score table and show high scores."""
    get_high_scores(
        spark,
        load_by_name(
            _build_catalog_lake(spark, args), args.source, monthly=args.monthly
        ).table.name,
    ).show()


@_register_command("load-attributes", "source", "lake_root")
def _load_attributes(spark: SparkSession, args: Namespace) -> None:
    """Merge the score and all credit attributes into the wide table."""
    load_wide(_build_lake(spark, args), args.source)


@_register_command("load-batches", "source", "lake_root")
def _load_batches(spark: SparkSession, args: Namespace) -> None:
    """Merge pending batches from a Parquet table of staged updates."""
    load_batches(_build_lake(spark, args), spark.read.parquet(args.source))


@_register_command(
    "load-responses",
    "source",
    "lake_root",
    "--prefixes",
    "--catalog-database",
    "--preview",
)
def _load_responses(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the response table with the flattened JSON responses."""
    lake = _build_catalog_lake(spark, args)
    load_responses(lake, args.source, args.prefixes)
    log.info(
        "tables in %s: %s",
        lake.database,
        ", ".join(catalog.list_tables(spark, lake.database)),
    )
    if args.preview:
        lake.responses().read().show()


@_register_command("repair", "lake_root")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Move scores with a duplicate or incomplete key to quarantine."""
    lake = _build_lake(spark, args)
    repair_keys(lake.scores_by_path(), [SCORE], lake.quarantine_path(SCORES_BY_PATH))


@_register_command("compact-responses", "lake_root", "--catalog-database")
def _compact_responses(spark: SparkSession, args: Namespace) -> None:
    """Compact the response table's date partitions that have many small files."""
    compact(_build_lake(spark, args).responses().create())


@_register_command("publish-manifest", "lake_root")
def _publish_manifest(spark: SparkSession, args: Namespace) -> None:
    """Regenerate the score table's full manifest for external readers."""
    publish_manifest(_build_lake(spark, args).scores_by_path().create())


@_register_command("check-manifest", "lake_root")
def _check_manifest(spark: SparkSession, args: Namespace) -> None:
    """Fail unless the score table's manifest lists exactly its data files."""
    states = audit_manifest(_build_lake(spark, args).scores_by_path()).collect()
    if stale := sorted(
        f"{day} is {state}" for day, state in states if state != STATE_CURRENT
    ):
        raise LakeError(f"the manifest must be published again: {', '.join(stale)}")


@_register_command("export", "lake_root", "database", "date", "--preview")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Upsert one trade date into the serving database."""
    lake = _build_lake(spark, args)
    if args.preview:
        lake.scores_by_path().read_days(args.date, args.date).show()
    export_date(lake, _prepare_database(args.database), args.date)


@_register_command("backfill", "lake_root", "database")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the serving database across all dates."""
    backfill(_build_lake(spark, args), _prepare_database(args.database))


@_register_command("bronze-to-serving", "source", "lake_root", "database", "date")
def _bronze_to_serving(spark: SparkSession, args: Namespace) -> None:
    """Scrub raw bureau files, load the copies and export one date."""
    bronze_to_serving(
        _build_lake(spark, args),
        args.source,
        _prepare_database(args.database),
        args.date,
    )


@_register_command(
    "profile",
    "source",
    "report_root",
    "--rows",
    "--estimate",
    "--preview",
    "--drop-personal",
)
def _profile(spark: SparkSession, args: Namespace) -> None:
    """Profile a Parquet dataset and save an HTML report."""
    deny_list = PII_DENY_LIST if args.drop_personal else DenyList(())
    if args.preview:
        drop_columns(spark.read.parquet(args.source), deny_list).show()
    profile_dataset(
        spark,
        args.source,
        args.report_root,
        partial(Profile.of, exact=not args.estimate),
        args.rows,
        deny_list,
    )


@_register_command("validate", "source", "baseline")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Fail unless a Parquet dataset meets the schema, range, category and null expectations of a baseline."""
    source_df = spark.read.parquet(args.source)
    baseline_df = spark.read.parquet(args.baseline)
    if mismatched_columns := sorted(
        name for name, _ in set(baseline_df.dtypes) - set(source_df.dtypes)
    ):
        raise LakeError(f"missing or of another type: {', '.join(mismatched_columns)}")
    results = validate(source_df, infer_expectations(baseline_df)).collect()
    if failed_columns := sorted(row.column_name for row in results if not row.passed):
        raise LakeError(f"unexpected values or nulls in {', '.join(failed_columns)}")


@_register_command("train-model", "source", "model", "before")
def _train_model(spark: SparkSession, args: Namespace) -> None:
    """Train a model that predicts the score from the attributes in bureau files."""
    ScoreModel.train(
        read_deliveries(spark, find_deliveries(spark, args.source)), args.before
    ).save(spark, args.model)


@_register_command("estimate-scores", "source", "model", "output")
def _estimate_scores(spark: SparkSession, args: Namespace) -> None:
    """Estimate the score of every line in bureau files with a saved model."""
    feed = read_deliveries(spark, find_deliveries(spark, args.source))
    ScoreModel.load(spark, args.model).estimate(feed).drop("line_id").write.parquet(
        args.output
    )


@_register_command(
    "stream-scrub", "inbox", "files_table", "output", "checkpoint", "--interval"
)
def _stream_scrub(spark: SparkSession, args: Namespace) -> None:
    """Scrub Parquet files of bureau lines as they arrive."""
    lines_df = read_inbox_stream(spark, args.inbox, "parquet", LINES_SCHEMA)
    start_scrub_stream(
        lines_df, args.files_table, args.output, _build_stream_config(args)
    ).awaitTermination()


@_register_command("stream-scores", "inbox", "lake_root", "checkpoint", "--interval")
def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Merge bureau files as they arrive."""
    start_load_stream(
        _build_lake(spark, args), args.inbox, _build_stream_config(args)
    ).awaitTermination()


@_register_command("stream-serving", "inbox", "database", "checkpoint", "--interval")
def _stream_serving(spark: SparkSession, args: Namespace) -> None:
    """Write staged updates to the serving database as their Parquet files arrive."""
    updates_df = read_inbox_stream(spark, args.inbox, "parquet", UPDATES_SCHEMA)
    start_serving_stream(
        updates_df, args.database, _build_stream_config(args)
    ).awaitTermination()


@_register_command(
    "stream-responses",
    "inbox",
    "lake_root",
    "checkpoint",
    "--interval",
    "--catalog-database",
)
def _stream_responses(spark: SparkSession, args: Namespace) -> None:
    """Append JSON responses to the response table as they arrive."""
    start_flatten_stream(
        _build_catalog_lake(spark, args),
        read_line_stream(spark, args.inbox),
        _build_stream_config(args),
    ).awaitTermination()


@_register_command(
    "stream-hourly",
    "inbox",
    "lake_root",
    "checkpoint",
    "--interval",
    "--state-partitions",
)
def _stream_hourly(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly counts of incoming JSON responses."""
    lines_df = read_line_stream(spark, args.inbox)
    start_hourly_counts_stream(
        _build_lake(spark, args),
        lines_df,
        _build_stream_config(args),
        args.state_partitions,
    ).awaitTermination()


@_register_command(
    "stream-profile",
    "inbox",
    "date_column",
    "output",
    "checkpoint",
    "--interval",
    "--state-partitions",
)
def _stream_profile(spark: SparkSession, args: Namespace) -> None:
    """Maintain a monthly numeric profile of incoming Parquet files, inferring the schema from existing files."""
    stream_df = read_inbox_stream(
        spark,
        args.inbox,
        "parquet",
        spark.read.parquet(args.inbox, recursiveFileLookup=True).schema,
    )
    month_column = f"{args.date_column}_month"
    query = start_profile_stream(
        stream_df,
        args.date_column,
        month_column,
        args.output,
        _build_stream_config(args),
        args.state_partitions,
    )
    query.awaitTermination()


@_register_command(
    "query", "name", "data_dir", "--output", epilog=_format_function_docs(reports())
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and show its first rows or save all of them as Parquet."""
    _show_or_save(reports()[args.name](spark, args.data_dir), args)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using each handler's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="lakeload", description="Load, check and serve a lender's data lake."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments, epilog) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Spark starts only after the arguments are validated."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(f"lakeload {args.command}"), args)
    except (LakeError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"lakeload {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
