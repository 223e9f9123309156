"""Command-line interface that runs one lakehouse step per invocation, for use with a scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from starloom.operators.quality import RuleViolation
from starloom.operators.stack import union_with_label
from starloom.plans import upkeep
from starloom.plans.bronze import audit_loaded_files
from starloom.plans.lakehouse import Lakehouse
from starloom.plans.quarantine import Corrections
from starloom.plans.silver import AS_LANDED, SilverClock
from starloom.session import get_session
from starloom.streaming.runner import ProgressLost

DEFAULT_MODEL = "starloom.ticketing.model:TICKETING"
_TRUNCATE_WIDTH = 200

Command = Callable[[Lakehouse, argparse.Namespace], object]


def setup(lakehouse: Lakehouse, _: argparse.Namespace) -> object:
    """Create the landing folders."""
    lakehouse.create_folders()
    return {
        spec.name: str(lakehouse.landing(spec.name)) for spec in lakehouse.model.sources
    }


def run(lakehouse: Lakehouse, options: argparse.Namespace) -> object:
    """Load all new files through bronze and silver into gold."""
    return lakehouse.run(_get_silver_clock(options), options.set_aside, options.run)


def refresh(lakehouse: Lakehouse, options: argparse.Namespace) -> object:
    """Rebuild bronze and silver from all files, then merge into gold, preserving existing keys."""
    return lakehouse.full_refresh(
        _get_silver_clock(options), options.set_aside, options.run
    )


def ingest(lakehouse: Lakehouse, options: argparse.Namespace) -> None:
    """Load new files into bronze."""
    lakehouse.ingest(options.sources, options.run)


def silver(lakehouse: Lakehouse, options: argparse.Namespace) -> object:
    """Update the silver tables from bronze."""
    return lakehouse.update_silver(_get_silver_clock(options), options.set_aside)


def gold(lakehouse: Lakehouse, options: argparse.Namespace) -> object:
    """Load the dimensions, then the facts."""
    return lakehouse.load_gold(options.clock, options.since, options.tables)


def replay(lakehouse: Lakehouse, options: argparse.Namespace) -> object:
    """Correct a silver table's rejected rows and load those that now pass validation."""
    corrections = Corrections(dict(options.recover), dict(options.rewrite))
    return {"released": lakehouse.replay(options.table, corrections, options.clock)}


def widen(lakehouse: Lakehouse, options: argparse.Namespace) -> object:
    """Add new source columns to a dimension and backfill them."""
    return {"added": lakehouse.widen(options.table, options.clock)}


def files(lakehouse: Lakehouse, _: argparse.Namespace) -> DataFrame:
    """Audit the loaded files, sorted by descending rescued row count."""
    bronze_tables = {
        spec.name: lakehouse.bronze(spec.name) for spec in lakehouse.model.sources
    }
    return audit_loaded_files(lakehouse.spark, bronze_tables).orderBy(
        "rescued_rows", ascending=False
    )


def totals(lakehouse: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Compute daily control totals for each fact table containing the measure, latest first."""
    daily_totals = {
        spec.name: upkeep.compute_control_totals(
            lakehouse.gold(spec.name).read(), spec, options.measure
        )
        for spec in lakehouse.model.facts
        if options.measure in spec.columns
    }
    if not daily_totals:
        raise ValueError(f"no fact table has a column {options.measure}")
    return union_with_label("table_name", daily_totals).orderBy(
        "stamp_day", ascending=False
    )


def repair(lakehouse: Lakehouse, _: argparse.Namespace) -> object:
    """Rerun the surrogate key lookups for each fact table and count the changed rows."""
    dimensions = lakehouse.dimensions()
    repaired = {
        spec.name: upkeep.repair_keys(lakehouse.gold(spec.name), dimensions, spec)
        for spec in lakehouse.model.facts
    }
    return {
        name: df.where("repaired_keys > 0").count() for name, df in repaired.items()
    }


def compact(lakehouse: Lakehouse, options: argparse.Namespace) -> None:
    """Rewrite a gold table into evenly sized, sorted files."""
    upkeep.compact(lakehouse.gold(options.table), options.by, options.files)


def unused(lakehouse: Lakehouse, _: argparse.Namespace) -> object:
    """List the files and folders that are no longer used by any table."""
    return lakehouse.unused_paths()


def publish(lakehouse: Lakehouse, options: argparse.Namespace) -> None:
    """Register every table as a catalog view that subsequent commands keep up to date."""
    lakehouse.publish(options.schema)


def sql(lakehouse: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Run a SQL query against the lakehouse tables."""
    lakehouse.register_views()
    return lakehouse.spark.sql(options.query)


_TIME_ARGUMENT = {"type": datetime.fromisoformat, "metavar": "TIME"}
_PAIR_ARGUMENT = {"nargs": 2, "action": "append", "default": []}
_ARGUMENTS = {
    "table": {"help": "the table's name in the model"},
    "measure": {"help": "the column to sum"},
    "schema": {"help": "the catalog's schema for the views"},
    "query": {
        "help": "Spark SQL over bronze_*, silver_*, rejected_* and the gold tables"
    },
    "--sources": {"nargs": "+", "metavar": "NAME", "help": "only these sources"},
    "--tables": {"nargs": "+", "metavar": "NAME", "help": "only these gold tables"},
    "--run": {"type": int, "help": "a number for this run, stored with its rows"},
    "--clock": {
        **_TIME_ARGUMENT,
        "help": "the time of this run in UTC, instead of now",
    },
    "--as-landed": {
        "action": "store_true",
        "help": "stamp rows with their landing time",
    },
    "--set-aside": {
        "nargs": "+",
        "default": (),
        "metavar": "TABLE",
        "help": "keep rows that break these tables' rules in the rejected layer, and go on",
    },
    "--since": {
        **_TIME_ARGUMENT,
        "help": "reload rows stamped after this time, whatever the watermark",
    },
    "--by": {
        "nargs": "+",
        "required": True,
        "metavar": "COLUMN",
        "help": "columns to sort by",
    },
    "--files": {"type": int, "help": "how many files to write"},
    "--recover": {
        **_PAIR_ARGUMENT,
        "metavar": ("COLUMN", "FIELD"),
        "help": "fill nulls from this field",
    },
    "--rewrite": {
        **_PAIR_ARGUMENT,
        "metavar": ("COLUMN", "SQL"),
        "help": "give a column this new text",
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet, instead of 20 rows shown"
    },
}
_COMMANDS: dict[Command, tuple[str, ...]] = {
    setup: (),
    run: ("--clock", "--as-landed", "--set-aside", "--run"),
    refresh: ("--clock", "--as-landed", "--set-aside", "--run"),
    ingest: ("--sources", "--run"),
    silver: ("--clock", "--as-landed", "--set-aside"),
    gold: ("--clock", "--since", "--tables"),
    replay: ("table", "--recover", "--rewrite", "--clock"),
    widen: ("table", "--clock"),
    files: ("--output",),
    totals: ("measure", "--output"),
    repair: (),
    compact: ("table", "--by", "--files"),
    unused: (),
    publish: ("schema",),
    sql: ("query", "--output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, output its result (as JSON unless a DataFrame), and return the exit code."""
    options = _build_parser().parse_args(argv)
    lakehouse = Lakehouse(get_session(), options.root, resolve_name(options.model))
    try:
        result = options.command(lakehouse, options)
    except RuleViolation as error:
        print(
            f"{error}; run again with --set-aside to go on without them",
            file=sys.stderr,
        )
        return 1
    except ProgressLost as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        write_or_show(result, options.output)
    elif result is not None:
        print(json.dumps(result, default=asdict, indent=2))
    return 0


def write_or_show(df: DataFrame, output_path: str | None) -> None:
    """Write the DataFrame to a new Parquet folder, or show its first rows if no path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=_TRUNCATE_WIDTH)


def run_job(
    program: str, jobs: Mapping[str, Callable], argv: Sequence[str] | None
) -> None:
    """Run the job named in ``argv``. Each job takes a session and a folder and returns a DataFrame."""
    parser = argparse.ArgumentParser(prog=program, description="Run one of these jobs.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="the folder that holds the job's tables")
        subparser.add_argument("--output", **_ARGUMENTS["--output"])
    options = parser.parse_args(argv)
    write_or_show(options.job(get_session(), options.folder), options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Load and maintain a lakehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, argument_names in _COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        subparser.add_argument("root", help="the folder that holds all layers")
        subparser.add_argument(
            "--model", default=DEFAULT_MODEL, help="a Model, as module:NAME"
        )
        for name in argument_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def _get_silver_clock(options: argparse.Namespace) -> SilverClock:
    return AS_LANDED if options.as_landed else options.clock
