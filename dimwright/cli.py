"""Command-line interface: one subcommand per job or report, built from the function's signature and docstring."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from dimwright.analytics import changes, identity, orders, ranks
from dimwright.audits import integrity, loads, profile, sizing
from dimwright.models import lapse, rank, suspicion, volume
from dimwright.operators import current, temporal
from dimwright.plans import daily, dimension, history, maintenance, publishing, staging
from dimwright.session import build_session
from dimwright.sources.scratch import scratch_scope
from dimwright.sources.tables import read_table, replace_table
from dimwright.specs import DimensionSpec, dimension_spec
from dimwright.streaming import jobs as streams
from dimwright.streaming.monitoring import read_edit_sessions

Command = Callable[..., DataFrame | None]

# Jobs write their own output. Reports return a DataFrame, which is displayed or written to the --output table.
COMMANDS: dict[str, Command] = {
    "historic-load": staging.historic_load,
    "dimension-incremental": dimension.incremental_load,
    "daily-load": daily.daily_load,
    "load-days": daily.load_days,
    "reprocess-day": daily.reprocess_day,
    "catch-up": dimension.catch_up,
    "initial-load": dimension.initial_load,
    "sync-with-export": dimension.sync_with_export,
    "adopt": dimension.adopt,
    "name-dimension": dimension.name_dimension,
    "backfill": staging.backfill,
    "stage-all-days": staging.stage_all_days,
    "consolidate": staging.consolidate,
    "compact-log": staging.compact_log,
    "purge-log": staging.purge_log,
    "quality-filter": staging.quality_filter,
    "import-text": staging.import_text,
    "rebuild-history": history.rebuild_history,
    "merge-arrivals": history.merge_arrivals,
    "rollback": maintenance.rollback,
    "repair": maintenance.repair,
    "remove-replays": maintenance.remove_replays,
    "fill-placeholders": maintenance.fill_placeholders,
    "archive": maintenance.archive,
    "erase-deleted": maintenance.erase_deleted,
    "unused-folders": maintenance.print_unused_folders,
    "publish-current": publishing.publish_current,
    "publish-version-keys": publishing.publish_version_keys,
    "merge-log": publishing.merge_log,
    "derive-changes": publishing.derive_changes,
    "audit-loads": publishing.audit_loads,
    "infer-accounts": publishing.infer_accounts,
    "load-order-facts": publishing.load_order_facts,
    "stream-to-staging": streams.stream_to_staging,
    "stream-deduplicated": streams.stream_deduplicated,
    "stream-to-dimension": streams.stream_to_dimension,
    "stream-latest-state": streams.stream_latest_state,
    "stream-hourly-counts": streams.stream_hourly_counts,
    "stream-edit-sessions": streams.stream_edit_sessions,
    "stream-enriched-orders": streams.stream_enriched_orders,
    "applied-ranges": dimension.applied_ranges,
    "index-ranges": loads.compute_index_ranges,
    "dry-run": loads.dry_run_load,
    "reconcile-log": loads.reconcile_log_with_stage,
    "reconcile-dimension": loads.reconcile_stage_with_dimension,
    "window-coverage": loads.audit_window_coverage,
    "dimension-faults": integrity.audit_dimension_integrity,
    "sequence-faults": integrity.audit_change_sequence,
    "column-profile": profile.profile_columns,
    "changed-accounts": sizing.estimate_changed_accounts,
    "arrival-lag": sizing.estimate_arrival_lag,
    "hot-accounts": sizing.find_hot_accounts,
    "balanced-windows": sizing.plan_balanced_windows,
    "as-of": temporal.as_of,
    "changes-between": current.get_net_changes,
    "with-archive": maintenance.read_with_archive,
    "edit-sessions": read_edit_sessions,
    "column-changes": changes.get_column_changes,
    "previous-and-latest": changes.with_previous_and_latest_values,
    "points-movement": changes.compute_daily_points_movement,
    "rank-periods": ranks.build_rank_periods,
    "rank-migration": ranks.count_rank_transitions,
    "rank-population": ranks.compute_daily_rank_totals,
    "revenue-by-rank": orders.compute_revenue_by_rank,
    "link-outcomes": orders.summarize_join_outcomes,
    "family-heads": identity.resolve_family_roots,
    "duplicate-groups": identity.find_duplicate_accounts,
    "number-conflicts": identity.find_virtual_number_conflicts,
    "fill-ranks": rank.impute_ranks,
    "forecast-week": volume.forecast_week,
    "lapse-scores": lapse.score_lapse_risk,
    "score-changes": suspicion.score_changes,
}

# Flags that are not derived from the parameter name.
_FLAGS = {
    "accounts": "--accounts-table",
    "dimension": "--dim-table",
    "log": "--log-table",
    "orders": "--orders-table",
    "runs": "--runs-table",
    "stage": "--stage-table",
    "ts_from": "--from",
    "ts_to": "--to",
}
_COMMON_HELP = {
    "--accounts-table": "The account dimension.",
    "--checkpoint": "The folder from which a restarted stream carries on.",
    "--dim-table": "The dimension table.",
    "--dst-folder": "The folder of the table to keep up to date.",
    "--every": "Keep running, with a batch every so long, such as '5 minutes'; by default stop when the input ends.",
    "--log-day-col": "The log's partition column, if its values are the UTC days of the time column.",
    "--log-table": "The change log.",
    "--max-files": "Read at most this many files per batch.",
    "--orders-table": "The orders.",
    "--runs-table": "The staging runs: run_id, ds, ts_from and ts_to.",
    "--stage-table": "The staging table.",
}


def _parse_dimension_name(name: str) -> str:
    try:
        return dimension_spec(name).name
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if get_origin(annotation) is UnionType:
        (annotation,) = {str} & set(get_args(annotation)) or set(
            get_args(annotation)
        ) - {NoneType}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is Sequence:
        return {"type": lambda text: text.split(","), "metavar": "A,B,..."}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation in (date, datetime):
        return {"type": annotation.fromisoformat}
    return {"metavar": "TABLE"} if annotation is DataFrame else {"type": annotation}


def _parse_docstring(func: Command) -> tuple[str, dict[str, str]]:
    """Return a function's description and the per-parameter help from its docstring's 'Args:' section."""
    description, _, args_section = inspect.getdoc(func).partition("\nArgs:\n")
    return description, dict(
        re.findall(r"^ {4}(\w+): (.*(?:\n {8}.*)*)", args_section, re.MULTILINE)
    )


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, help_text: str | None
) -> None:
    """Add a parameter to the parser: as a positional argument for a dimension name, otherwise as an option."""
    if parameter.annotation is DimensionSpec or (
        parameter.name,
        parameter.annotation,
    ) == ("dimension", str):
        parser.add_argument(
            parameter.name,
            type=_parse_dimension_name,
            metavar="dimension",
            help="A registered dimension, such as accounts.",
        )
    else:
        flag = _FLAGS.get(parameter.name, "--" + parameter.name.replace("_", "-"))
        parser.add_argument(
            flag,
            dest=parameter.name,
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            help=help_text or _COMMON_HELP.get(flag),
            **_get_argparse_options(parameter.annotation),
        )


def _add_command(subparsers: Any, name: str, func: Command) -> None:
    description, param_help = _parse_docstring(func)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        allow_abbrev=False,
    )
    signature = inspect.signature(func)
    for parameter in signature.parameters.values():
        if parameter.annotation is not SparkSession:
            _add_parameter(parser, parameter, param_help.get(parameter.name))
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            metavar="TABLE",
            help="Store the result instead of showing its first rows.",
        )


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments. Exit on an unknown command, dimension or option, or a missing required option."""
    parser = argparse.ArgumentParser(
        prog="dimwright",
        description="Turn change logs into type-2 dimensions. A table is a catalog name, or a path if it has a slash.",
        allow_abbrev=False,
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, func in COMMANDS.items():
        _add_command(subparsers, name, func)
    return parser.parse_args(argv)


@scratch_scope()
def run_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a parsed command in the given Spark session."""
    kwargs = vars(arguments).copy()
    func = COMMANDS[kwargs.pop("command")]
    output_table = kwargs.pop("output", None)
    for name, parameter in inspect.signature(func).parameters.items():
        if parameter.annotation is SparkSession:
            kwargs[name] = spark
        elif parameter.annotation is DataFrame:
            kwargs[name] = read_table(spark, kwargs[name])
        elif parameter.annotation is DimensionSpec:
            kwargs[name] = dimension_spec(kwargs[name])
    result_df = func(**kwargs)
    if output_table:
        replace_table(result_df, output_table)
    elif result_df is not None:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the command."""
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dimwright").setLevel(logging.INFO)
    run_command(build_session(f"dimwright {arguments.command}"), arguments)
