"""Command-line interface for collecting DNS records, validating a store and running built-in jobs."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetrail.config import CollectionSettings, SettingsError
from zonetrail.ingestion import collection
from zonetrail.ingestion.validation import validate
from zonetrail.operators import runs, targets
from zonetrail.operators.incremental import plan_incremental_lookups
from zonetrail.plans import catalog
from zonetrail.session import build_session
from zonetrail.sources.files import Location
from zonetrail.sources.inputs import MissingColumnError, read_input
from zonetrail.sources.scratch import materialize, scratch_path
from zonetrail.sources.store import HistoryStore, StoreError

logger = logging.getLogger(__name__)

PREVIEW_WIDTH = 80


class UsageError(ValueError):
    """Raised when a command cannot run with the given options."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("zonetrail").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (
        FileNotFoundError,
        FileExistsError,
        MissingColumnError,
        SettingsError,
        StoreError,
        UsageError,
    ) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "zonetrail", description="Collect DNS records and analyse their history."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    collect_parser = add_command("collect", _collect)
    collect_parser.add_argument(
        "store", help="folder of the history store; created if missing"
    )
    collect_parser.add_argument(
        "--config", default="config.toml", help="TOML settings (default: %(default)s)"
    )
    collect_parser.add_argument(
        "--captured",
        metavar="FOLDER",
        help="resolve from FOLDER/responses.parquet, offline",
    )
    mode_group = collect_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--incremental",
        action="store_true",
        help="make only the lookups that are due now",
    )
    mode_group.add_argument(
        "--resume",
        action="store_true",
        help="complete the latest unfinished run instead",
    )

    validate_parser = add_command("validate", _validate)
    validate_parser.add_argument("store", help="folder of the history store")
    validate_parser.add_argument(
        "--latest-run",
        action="store_true",
        help="look at the latest finished run alone",
    )
    validate_parser.add_argument(
        "--output", metavar="FOLDER", help="keep the full reports here"
    )
    validate_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to print of each report (default: %(default)s)",
    )

    run_parser = add_command("run", _run_job)
    run_parser.add_argument(
        "job", choices=catalog.JOBS, metavar="job", help="see 'zonetrail jobs'"
    )
    run_parser.add_argument("data", help="folder with the history and input tables")
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="where a job that writes keeps its store or tables",
    )
    run_parser.add_argument(
        "--result", metavar="FOLDER", help="write the job's full result here as Parquet"
    )
    run_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to print without --result (default: %(default)s)",
    )

    add_command("jobs", _list_jobs)
    return parser


def _collect(options: argparse.Namespace) -> int:
    """Resolve the configured targets and append the run to a store."""
    settings = CollectionSettings.from_toml(options.config)
    spark = build_session()
    targets_df = settings.targets(spark)
    record_types = settings.record_types
    lookup_options = settings.options
    if options.captured:
        resolver = collection.captured(read_input(spark, options.captured, "responses"))
    else:
        resolver = collection.live_resolver()
    store = HistoryStore.create(spark, options.store)

    if options.resume:
        run_id = runs.latest_run_id(store.runs, finished=False)
        if run_id is None:
            raise UsageError(f"{store.root} has no unfinished run")
        collection.resume_run(
            store, run_id, targets_df, record_types, resolver, lookup_options
        )
    elif options.incremental:
        lookups_df = targets.expand_lookups(
            targets.target_names(targets_df), record_types
        )
        due_lookups_df = plan_incremental_lookups(
            lookups_df, store.history(), as_of=datetime.now(UTC)
        )
        collection.collect_plan(
            store, materialize(due_lookups_df, "due-lookups"), resolver, lookup_options
        )
    else:
        collection.collect(store, targets_df, record_types, resolver, lookup_options)
    return 0


def _validate(options: argparse.Namespace) -> int:
    """Run the six validation reports. The exit status is 1 if any of them failed."""
    spark = build_session()
    store = HistoryStore(spark, options.store)
    if store.root.is_empty():
        logger.warning("nothing has been collected into %s", store.root)
    history = store.history()
    output_dir = options.output or scratch_path(spark, "reports")
    summary = validate(
        runs.run_snapshot(history) if options.latest_run else history, output_dir
    ).collect()
    for report in summary:
        print(
            f"\n{report.title}: {report.state}, {report.row_count} rows\nLook for: {report.look_for}"
        )
        if report.state == "ok":
            # Reports are range-partitioned across files, so the first non-empty file holds the first rows.
            table = Location(spark, f"{output_dir}/{report.report}.parquet")
            part_dfs = ((table / name).read() for name in table.children())
            _preview(next(df for df in part_dfs if not df.isEmpty()), options.rows)
    return int(any(report.state == "failed" for report in summary))


def _run_job(options: argparse.Namespace) -> int:
    """Run a ready-made job on a data folder."""
    if options.output and not catalog.writes_output(options.job):
        raise UsageError(
            f"{options.job} keeps no tables of its own; use --result to save what it returns"
        )
    spark = build_session()
    job_kwargs = {"output": options.output} if options.output else {}
    result_df = catalog.JOBS[options.job](
        spark, Location(spark, options.data).required().uri, **job_kwargs
    )
    if options.result:
        Location(spark, options.result).publish(result_df)
    else:
        _preview(result_df, options.rows)
    return 0


def _list_jobs(options: argparse.Namespace) -> int:
    """List the ready-made jobs."""
    width = max(map(len, catalog.JOBS))
    for name in catalog.JOBS:
        print(f"{name:{width}}  {catalog.get_job_description(name)}")
    return 0


def _preview(df: DataFrame, num_rows: int) -> None:
    # show() truncates cells anyway, so slice arrays on the executors to avoid sending huge ones to the driver.
    columns = (
        (
            F.slice(name, 1, PREVIEW_WIDTH).alias(name)
            if dtype.startswith("array")
            else name
        )
        for name, dtype in df.dtypes
    )
    df.select(*columns).show(num_rows, truncate=PREVIEW_WIDTH)
