"""Command-line interface to run a job, query the views, follow a stream or compact a store."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from spanloom.functions.times import to_utc
from spanloom.operators.span_views import query_views, register_views
from spanloom.plans.catalog import JOBS
from spanloom.plans.defaults import NOW
from spanloom.session import build_session
from spanloom.sources.query_index import QueryIndex
from spanloom.sources.scratch import scratch_scope
from spanloom.sources.span_store import compact_span_log, span_store
from spanloom.sources.trace_store import folder_views
from spanloom.streaming import live
from spanloom.streaming.batches import FLUSH_INTERVAL_MS

logger = logging.getLogger("spanloom")


def sql(
    spark: SparkSession,
    data_dir: str,
    text: str,
    bind: Mapping[str, str] | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Run SQL with :name parameters on the span and session views of a directory or store."""
    register_views(spark, folder_views(spark, data_dir, now))
    return query_views(spark, text, **(bind or {}))


def follow(
    spark: SparkSession,
    stream: str,
    data_dir: str,
    store: str,
    flush_ms: int = FLUSH_INTERVAL_MS,
    max_bytes_per_batch: int | None = None,
    once: bool = False,
) -> None:
    """Stream new files into a store; --once stops after processing the available files."""
    if stream not in live.LIVE_JOBS:
        raise ValueError(
            f"unknown stream {stream!r}; choose from {', '.join(live.LIVE_JOBS)}"
        )
    interval = None if once else flush_ms
    live.follow(
        spark, stream, data_dir, store, interval, max_bytes_per_batch
    ).awaitTermination()


def compact(
    spark: SparkSession,
    store: str,
    months: Sequence[int] | None = None,
    only_new: bool = False,
) -> None:
    """Compact and index a span store, optionally only given months (e.g. 202503) or new loads."""
    table = span_store(spark, store)
    if not table.current().number:
        raise FileNotFoundError(f"there is no span store at {store}")
    compact_span_log(table, months, only_new)
    QueryIndex(table).update()


COMMANDS: dict[str, Callable] = {
    "sql": sql,
    "follow": follow,
    "compact": compact,
    **JOBS,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. On failure, print the error and return 1."""
    options = vars(build_parser().parse_args(argv))
    name, output, show = (
        options.pop(key, None) for key in ("command", "output", "show")
    )
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.DEBUG if options.pop("verbose") else logging.INFO)
    if "store" in options and not options["store"]:
        logger.warning(
            "no --store given: what %s stores is discarded when it ends", name
        )
    try:
        spark = SparkSession.getActiveSession() or build_session(f"spanloom {name}")
        with scratch_scope(spark):
            result = COMMANDS[name](spark, **options)
            if output:
                result.write.parquet(output)
            elif result is not None:
                result.show(show, truncate=60)
    except Exception as error:
        logger.debug("%s failed", name, exc_info=True)
        print(f"spanloom {name}: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, deriving arguments from its signature."""
    parser = argparse.ArgumentParser(prog="spanloom", description=__doc__)
    parser.add_argument("--verbose", action="store_true", help="show tracebacks")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        type_hints = get_type_hints(function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help="default: %(default)s",
                    **_argparse_options(type_hints[parameter.name]),
                )
        if type_hints["return"] is DataFrame:
            subparser.add_argument(
                "--output", help="a new folder for the whole result, as Parquet"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="rows to print otherwise"
            )
    return parser


class _StoreMappingAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes KEY=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _parse_timestamp(text: str) -> datetime:
    return (
        datetime.now(timezone.utc)
        if text == "now"
        else to_utc(datetime.fromisoformat(text))
    )


def _argparse_options(hint: Any) -> dict[str, Any]:
    if isinstance(hint, UnionType):
        return _argparse_options(get_args(hint)[0])
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(hint) is Mapping:
        return {"action": _StoreMappingAction, "nargs": "*", "metavar": "KEY=VALUE"}
    if get_origin(hint) is Sequence:
        return {"nargs": "*", **_argparse_options(get_args(hint)[0])}
    return {
        "type": {datetime: _parse_timestamp, date: date.fromisoformat}.get(hint, hint)
    }
