"""The command line for scheduled runs: land delivered files, refresh, or do both."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from callcycle.errors import DataQualityError, PublishError
from callcycle.plans.files import land_files
from callcycle.plans.publishing import MODES, Publication
from callcycle.plans.refresh import full_refresh, refresh_from_files
from callcycle.plans.serving import DEFAULT_DATABASE, stored_slices
from callcycle.rules import DEFAULT_RULES, Rules
from callcycle.session import session_builder
from callcycle.sources.inbox import read_folder
from callcycle.sources.layouts import LANDING_LAYOUTS, layouts_from_json
from callcycle.storage.retention import find_unreferenced_folders

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print the resulting paths. Return 1 on a data quality or publish error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        print(options.run(session_builder().getOrCreate(), options))
    except (DataQualityError, PublishError) as error:
        log.error("%s", error)
        return 1
    return 0


def _land(spark: SparkSession, options: argparse.Namespace) -> str:
    files = read_folder(spark, options.input)
    landed = land_files(
        files, options.output, datetime.now(UTC), options.strict, options.layouts
    )
    return landed.path


def _refresh(spark: SparkSession, options: argparse.Namespace) -> str:
    return full_refresh(
        spark, options.input, options.output, **_get_run_settings(options)
    ).results.path


def _land_and_refresh(spark: SparkSession, options: argparse.Namespace) -> str:
    files = read_folder(spark, options.input)
    settings = _get_run_settings(options)
    run = refresh_from_files(files, options.output, layouts=options.layouts, **settings)
    return run.results.path


def _list_expirable_paths(spark: SparkSession, options: argparse.Namespace) -> str:
    """List unreferenced version folders, plus unused curated slices in the remaining versions."""
    outputs = (f"{options.output}/{name}" for name in ("landing", "staging", "runs"))
    versions = {
        folder
        for output in outputs
        for folder in find_unreferenced_folders(spark, output)
    }
    slices = (
        stored_slices(spark, f"{options.output}/runs").filter("expirable").collect()
    )
    slice_paths = {
        s.location
        for s in slices
        if s.location.rpartition("/curated/")[0] not in versions
    }
    return "\n".join(sorted(versions | slice_paths))


def _get_run_settings(options: argparse.Namespace) -> dict:
    publication = Publication(
        destination=options.destination or f"{options.output}/published",
        mode=options.publish,
        rehearsal_destination=f"{options.output}/rehearsal",
        live_enabled=options.enable_live,
        create_folders=not options.no_new_folders,
    )
    settings = {
        name: getattr(options, name)
        for name in ("rules", "strict", "force", "database")
    }
    return settings | {"publication": publication}


def _load_json_file(parse: Callable[[str], object], path: str) -> object:
    try:
        return parse(Path(path).read_text("utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    common, landing, refresh = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    common.add_argument(
        "input", help="deliveries as branch/kind/name; for refresh, a landing zone"
    )
    common.add_argument("output")
    common.add_argument(
        "--strict", action="store_true", help="stop on bad rows or files"
    )

    load_layouts = partial(_load_json_file, layouts_from_json)
    load_rules = partial(_load_json_file, Rules.from_json)
    landing.add_argument(
        "--layouts", type=load_layouts, default=LANDING_LAYOUTS, help="a JSON file"
    )
    refresh.add_argument(
        "--rules", type=load_rules, default=DEFAULT_RULES, help="a JSON file"
    )
    refresh.add_argument(
        "--force", action="store_true", help="redo what hasn't changed"
    )
    refresh.add_argument("--publish", choices=MODES, default="plan")
    refresh.add_argument("--destination", help="where the managers' folders are")
    refresh.add_argument(
        "--enable-live", action="store_true", help="required by --publish live"
    )
    refresh.add_argument(
        "--no-new-folders", action="store_true", help="fail absent folders"
    )
    refresh.add_argument(
        "--database", default=DEFAULT_DATABASE, help="for the curated tables"
    )

    parser = argparse.ArgumentParser(prog="callcycle", description=__doc__)
    commands = parser.add_subparsers(required=True)
    for name, run, parents, help_text in [
        ("land", _land, [landing], "turn CSV and workbook files into a landing zone"),
        (
            "refresh",
            _refresh,
            [refresh],
            "build tables, reports, documents and quality lists",
        ),
        ("run", _land_and_refresh, [landing, refresh], "land and refresh in one go"),
    ]:
        commands.add_parser(
            name, parents=[common, *parents], help=help_text
        ).set_defaults(run=run)
    expirable = commands.add_parser(
        "expirable", help="list the folders that are no longer in use"
    )
    expirable.add_argument("output")
    expirable.set_defaults(run=_list_expirable_paths)
    return parser
