"""Command-line interface: ``python -m clicktally <command>``, or ``spark-submit __main__.py``."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally import defaults
from clicktally.analytics import reports as analytics_reports
from clicktally.analytics.stored import weekly_program_totals, scorecard, tool_history
from clicktally.analytics.tools import period_comparison
from clicktally.audits import reconcile, stored
from clicktally.audits import reports as audit_reports
from clicktally.jobs import (
    business_models,
    clustering,
    database_spend,
    landing,
    rebuild,
    refresh,
    relabel,
    repair,
    summary,
)
from clicktally.jobs import reports as job_reports
from clicktally.jobs.store import ReportTables
from clicktally.layout import Layout
from clicktally.models import reports as model_reports
from clicktally.operators.attribution import AttributionRules
from clicktally.operators.merge import MergeMode
from clicktally.operators.weekly import compute_tool_shares
from clicktally.periods import Days
from clicktally.plans import reports as plan_reports
from clicktally.plans.daily import ReportVariant
from clicktally.session import session_builder
from clicktally.sources.database import JdbcDatabase
from clicktally.sources.dated import PartitionGranularity
from clicktally.sources.inputs import Inputs
from clicktally.sources.schemas import PUBLISHER_REPORT, SchemaMismatchError
from clicktally.sources.tables import TableExistsError
from clicktally.streaming.attribution import SalesAttributionJob
from clicktally.streaming.bursts import ClickBurstJob
from clicktally.streaming.dedup import ClickDedupJob
from clicktally.streaming.inbox import LandingZone, StreamJob
from clicktally.streaming.refresh import RefreshOnArrivalJob, RollingRefreshJob
from clicktally.streaming.totals import DailyTrafficJob, MonthlySpendJob

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plan_reports,
        job_reports,
        audit_reports,
        analytics_reports,
        model_reports,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if "data_dir" in inspect.signature(function).parameters
}

# Reports that can be served from the stored tables without reading an event feed.
STORED_REPORTS: dict[str, Callable[["Run"], DataFrame]] = {
    "daily_fact": lambda run: run.tables.daily.read(
        run.days or Days.settled(run.run_date)
    ),
    "weekly_summary": lambda run: run.tables.weekly.read(run.days),
    "weekly_shares": lambda run: compute_tool_shares(run.tables.weekly.read(run.days)),
    "weekly_by_program": lambda run: weekly_program_totals(run.tables, run.days),
    "tool_period_comparison": lambda run: period_comparison(
        run.tables.weekly.read(run.days)
    ),
    "tool_history_slice": lambda run: tool_history(run.tables, run.tool_id, run.days),
    "tool_scorecard": lambda run: scorecard(
        run.tables, run.inputs["retail_calendar"], run.tool_id, run.run_date
    ),
    "loaded_periods": lambda run: stored.loaded_periods(run.tables),
    "storage_skew_report": lambda run: stored.storage_skew(run.tables),
}
HANDLED_ERRORS = (
    AnalysisException,
    SchemaMismatchError,
    TableExistsError,
    clustering.GenerationMismatchError,
)


class Run(argparse.Namespace):
    """Parsed command-line options and the library objects built from them."""

    spark: SparkSession

    @property
    def inputs(self) -> Inputs:
        inputs = Inputs.from_folder(self.spark, self.input_dir)
        if self.landed:
            landed_feeds = landing.get_landed_feeds(self.spark, self.landed)
            return inputs.replacing(
                **{feed.name: feed.stored.read() for feed in landed_feeds}
            )
        return inputs

    @property
    def tables(self) -> ReportTables:
        return ReportTables.in_database(self.spark, self.database, self.grain)

    @property
    def edition(self) -> ReportVariant:
        rules = AttributionRules(
            same_client_only=self.same_client_only, attributed_only=self.attributed_only
        )
        layout = Layout.TWO_DEVICES if self.two_devices else Layout.THREE_DEVICES
        return ReportVariant(rules, self.merge, layout, self.traffic_days)

    @property
    def run_date(self) -> date:
        return self.given_run_date or date.today()

    @property
    def report_parameters(self) -> dict[str, object]:
        """The report's defaults shifted to the run date, with command-line overrides applied."""
        params = inspect.signature(REPORTS[self.name]).parameters.values()
        optional = (param for param in params if param.default is not param.empty)
        shifted = {
            param.name: defaults.shift_to_run_date(self.run_date, param.default)
            for param in optional
        }
        overrides = {name: getattr(self, name) for name in ("days", "tool_id")}
        return shifted | {
            name: value for name, value in overrides.items() if value is not None
        }

    def problem(self) -> str | None:
        """Return an error message if the combination of options is invalid, otherwise None."""
        if (
            self.action is _run_stream
            and "refresh" in self.stream
            and not self.input_dir
        ):
            return "a refresh stream needs --inputs for its lookup tables"
        if self.action is not _run_report:
            return None
        params = inspect.signature(REPORTS[self.name]).parameters
        if unsupported := self.report_parameters.keys() - params:
            return f"{self.name} takes no {' or '.join(sorted(unsupported))}"
        if self.database and self.name not in STORED_REPORTS:
            return f"stored tables answer only {', '.join(STORED_REPORTS)}"
        if self.database and "tool_id" in params and self.tool_id is None:
            return f"{self.name} needs --tool-id"
        if not self.input_dir and (not self.database or self.name == "tool_scorecard"):
            return f"{self.name} needs --inputs"
        return None


STREAM_JOBS: dict[str, Callable[[Run], StreamJob]] = {
    "refresh": lambda run: RefreshOnArrivalJob(
        run.inputs, run.database, lambda: run.run_date, run.grain
    ),
    "rolling-refresh": lambda run: RollingRefreshJob(
        run.inputs, run.database, run.first_day, run.grain
    ),
    "traffic": lambda run: DailyTrafficJob(run.spark, run.database),
    "spend": lambda run: MonthlySpendJob(run.spark, run.database, run.grain),
    "unique-clicks": lambda run: ClickDedupJob(run.spark, run.database, run.grain),
    "bursts": lambda run: ClickBurstJob(run.spark, run.database, run.grain),
    "matched-sales": lambda run: SalesAttributionJob(run.spark, run.database),
}


def _parse_date_range(text: str) -> Days:
    try:
        return Days.parse(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            "give a range like 2018-04-11..2018-04-20"
        ) from None


def _add_input_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--inputs", dest="input_dir", required=required, help="folder of inputs"
    )
    parser.add_argument(
        "--landed", help="read the event feeds from this database instead"
    )


def _add_database_options(
    parser: argparse.ArgumentParser, required: bool = True
) -> None:
    parser.add_argument(
        "--database", required=required, help="catalog database of stored tables"
    )
    parser.add_argument(
        "--grain",
        type=PartitionGranularity,
        default=PartitionGranularity.DAY,
        help="partitions of new tables: day or month",
    )
    parser.add_argument(
        "--no-metastore",
        action="store_true",
        help="trial run: forget the tables on exit",
    )


def _add_run_date_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-date",
        dest="given_run_date",
        type=date.fromisoformat,
        help="default: today",
    )


def _add_last_repair_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="day of the last repair, if none is on record",
    )


def _add_schedule_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-dates", type=date.fromisoformat, nargs="+", required=True
    )


def _add_required_days_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--days",
        type=_parse_date_range,
        required=True,
        help="FIRST..LAST, both included",
    )


def _add_optional_days_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--days", type=_parse_date_range, help="FIRST..LAST; default: all"
    )


def _add_edition_options(parser: argparse.ArgumentParser) -> None:
    merge_modes = ", ".join(mode.value for mode in MergeMode)
    parser.add_argument(
        "--merge", type=MergeMode, default=MergeMode.SPEND_APART, help=merge_modes
    )
    parser.add_argument(
        "--two-devices", action="store_true", help="use the older layout"
    )
    parser.add_argument(
        "--attributed-only", action="store_true", help="drop sales with no tool"
    )
    parser.add_argument(
        "--same-client-only", action="store_true", help="drop cross-site sales"
    )
    parser.set_defaults(traffic_days=None)


def _add_traffic_days_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--traffic-days", type=_parse_date_range, help="other days for traffic counts"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("stream", choices=STREAM_JOBS)
    parser.add_argument(
        "--inbox", required=True, help="folder with a subfolder per feed"
    )
    parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the progress"
    )
    parser.add_argument(
        "--inputs", dest="input_dir", help="folder of lookup tables, for refresh"
    )
    parser.set_defaults(landed=None)
    parser.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=defaults.REPORTING_START,
        help="where rolling-refresh starts the table",
    )
    parser.add_argument(
        "--interval", help='keep running, and look for files every "5 minutes"'
    )


def _add_tool_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--tool-id", required=True)


def _add_connection_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--connection",
        type=Path,
        required=True,
        help="JSON file of the JDBC url and its settings",
    )


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="%(choices)s"
    )
    _add_input_options(parser, required=False)
    _add_database_options(parser, required=False)
    _add_run_date_option(parser)
    parser.add_argument(
        "--output", help="write Parquet to this new folder instead of printing"
    )
    parser.add_argument(
        "--days", type=_parse_date_range, help="for reports that take a range of days"
    )
    parser.add_argument("--tool-id", help="for reports about one tool")


def _run_catch_up(run: Run) -> None:
    inputs = run.inputs.checked()
    refresh.catch_up(inputs, run.tables, run.run_dates, run.edition)
    summary.rebuild_summary(run.tables, inputs["retail_calendar"])


def _run_repair(run: Run) -> None:
    if run.since:
        repair.record_last_repair(run.tables, run.since)
    for date_range in repair.backfill_late_arrivals(
        run.inputs, run.tables, run.run_date
    ):
        print(date_range)


def _run_cross_check(run: Run) -> None:
    mismatches_df = stored.cross_check_publisher_report(
        run.tables, run.inputs[PUBLISHER_REPORT], run.days
    )
    mismatches_df.sort(F.abs("gmb_difference").desc()).show()


def _run_stream(run: Run) -> None:
    landing_zone = LandingZone(run.spark, run.inbox)
    STREAM_JOBS[run.stream](run).start(
        landing_zone, run.checkpoint, run.interval
    ).awaitTermination()


def _run_export(run: Run) -> None:
    run.tables.extract.replace(run.tables.daily.read())
    print(run.tables.extract.location())


def _run_audit(run: Run) -> None:
    stored.audit_load(run.tables, run.days).sort("cal_date").show(len(run.days.dates()))


def _run_status(run: Run) -> None:
    stored.storage_skew(run.tables).show()
    periods = stored.loaded_periods(run.tables).groupBy("report")
    periods.agg(
        F.min("period_date"), F.max("period_date"), F.count("period_date")
    ).show()
    run.tables.runs.read().sort(F.desc("finished_at")).show(truncate=False)


def _run_reconcile(run: Run) -> None:
    daily_df = run.tables.daily.read(run.days)
    comparison_df = reconcile.reconcile_tool(
        run.inputs, daily_df, run.tool_id, run.days
    )
    comparison_df.filter(~F.col("agrees")).sort(F.abs("difference").desc()).show()


def _run_refresh_spend(run: Run) -> None:
    settings = json.loads(run.connection.read_text())
    database_spend.refresh_spend(
        JdbcDatabase(run.spark, settings.pop("url"), settings), run.run_date
    )


def _run_report(run: Run) -> None:
    if run.database:
        result = STORED_REPORTS[run.name](run)
    else:
        result = REPORTS[run.name](run.spark, run.inputs, **run.report_parameters)
    if run.output:
        result.write.parquet(run.output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "clicktally", description="Affiliate reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, help_text: str, options: Sequence[Callable], action: Callable
    ) -> None:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        for add_options in options:
            add_options(subparser)

    load_options = (_add_input_options, _add_database_options)
    add_command(
        "install",
        "create both tables from the 31 newest settled days",
        (*load_options, _add_run_date_option),
        lambda run: rebuild.install(run.inputs, run.tables, run.run_date),
    )
    add_command(
        "refresh",
        "restate the nine newest settled days and their weeks",
        (*load_options, _add_run_date_option, _add_edition_options),
        lambda run: refresh.refresh_daily_and_weekly(
            run.inputs, run.tables, run.run_date, run.edition
        ),
    )
    add_command(
        "catch-up",
        "do a schedule's unfinished refreshes and rebuild the summary",
        (*load_options, _add_schedule_option, _add_edition_options),
        _run_catch_up,
    )
    add_command(
        "restate-month",
        "replace the table's tail by the 31 newest settled days",
        (*load_options, _add_run_date_option, _add_edition_options),
        lambda run: refresh.restate_month(
            run.inputs, run.tables, run.run_date, run.edition
        ),
    )
    add_command(
        "backfill",
        "repair past days and rebuild the summary",
        (*load_options, _add_required_days_option, _add_edition_options),
        lambda run: refresh.backfill(run.inputs, run.tables, run.days, run.edition),
    )
    add_command(
        "repair",
        "restate the days of rows that came too late since the last repair",
        (*load_options, _add_run_date_option, _add_last_repair_option),
        _run_repair,
    )
    add_command(
        "relabel",
        "bring the stored business model labels up to date, and log what moved",
        load_options,
        lambda run: relabel.relabel_history(run.tables, run.inputs["business_models"]),
    )
    add_command(
        "rebuild",
        "make both tables hold just the given days",
        (
            *load_options,
            _add_required_days_option,
            _add_edition_options,
            _add_traffic_days_option,
        ),
        lambda run: rebuild.rebuild_tables(
            run.inputs, run.tables, run.days, run.edition
        ),
    )
    add_command(
        "summarise",
        "rebuild the weekly summary from the stored daily table",
        load_options,
        lambda run: summary.rebuild_summary(run.tables, run.inputs["retail_calendar"]),
    )
    add_command(
        "upgrade-layout",
        "add the other-device columns and store the given days with them",
        (*load_options, _add_required_days_option),
        lambda run: rebuild.upgrade_layout(run.inputs, run.tables, run.days),
    )
    add_command(
        "delete",
        "withdraw days from the daily table",
        (_add_database_options, _add_required_days_option),
        lambda run: run.tables.daily.delete_days(run.days),
    )
    add_command(
        "audit",
        "store and print the rows and totals of each day",
        (_add_database_options, _add_required_days_option),
        _run_audit,
    )
    add_command(
        "status",
        "print what is stored and the latest runs",
        (_add_database_options,),
        _run_status,
    )
    add_command(
        "reconcile",
        "print where one tool's stored sales differ most from the source",
        (*load_options, _add_tool_option, _add_required_days_option),
        _run_reconcile,
    )
    add_command(
        "cross-check",
        "store and print where another team's publisher report disagrees with the daily table",
        (*load_options, _add_required_days_option),
        _run_cross_check,
    )
    add_command(
        "export",
        "write the daily table as text files",
        (_add_database_options,),
        _run_export,
    )
    add_command(
        "land",
        "check the raw feeds and store them by date",
        (*load_options, _add_optional_days_option),
        lambda run: landing.land_feeds(run.inputs, run.database, run.grain, run.days),
    )
    add_command(
        "cluster",
        "store clicks and lines bucketed by click id",
        load_options,
        lambda run: clustering.write_bucketed_feeds(run.inputs, run.database),
    )
    add_command(
        "merge-models",
        "merge the business model list into one current entry per publisher",
        load_options,
        lambda run: business_models.upsert_business_models(
            run.inputs["business_models"], run.database
        ),
    )
    add_command(
        "refresh-spend",
        "restate the nine newest settled days of spend in a SQL database",
        (_add_connection_option, _add_run_date_option),
        _run_refresh_spend,
    )
    add_command(
        "follow",
        "keep tables current as event files land",
        (_add_stream_options, _add_database_options, _add_run_date_option),
        _run_stream,
    )
    add_command(
        "report", "compute a ready-made report", (_add_report_options,), _run_report
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Commands that use a database default to a persistent Hive metastore."""
    parser = build_parser()
    run = parser.parse_args(argv, Run())
    if error_message := run.problem():
        parser.error(error_message)
    uses_database = getattr(run, "database", None) is not None
    builder = session_builder()
    if uses_database and not run.no_metastore:
        builder = builder.enableHiveSupport()
    run.spark = spark or builder.getOrCreate()
    if uses_database:
        run.spark.sql(f"CREATE DATABASE IF NOT EXISTS {run.database}")
    try:
        run.action(run)
    except HANDLED_ERRORS as exc:
        parser.exit(1, f"{parser.prog} {run.command}: {str(exc).splitlines()[0]}\n")
    print(f"{parser.prog} {run.command}: finished", file=sys.stderr)
