"""The command line: ``python -m courtledger <command> ...``."""

from __future__ import annotations

import argparse
import importlib
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from courtledger.analysis.report import (
    contents,
    run_studies_from_files,
    write_chart_data,
    write_report,
)
from courtledger.quality.stored import check_integrity
from courtledger.schema import FIRST_SEASON, LAST_SEASON, MATCH_FILES
from courtledger.session import build_session
from courtledger.sources.data_folder import REMOVAL_KEYS_SCHEMA
from courtledger.sources.jdbc import ExternalDatabase
from courtledger.sources.season_files import SeasonFiles
from courtledger.warehouse import repair as repairing
from courtledger.warehouse.batches import OWN_BIRTH_YEAR_JOBS, STANDARD_JOBS
from courtledger.warehouse.database import Warehouse
from courtledger.warehouse.deleting import delete_listed, delete_season
from courtledger.warehouse.loading import load_season_files
from courtledger.warehouse.totals import summarise_load

_MAX_DISPLAY_ROWS = 200


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _build_season_files(options: argparse.Namespace) -> SeasonFiles:
    source = replace(MATCH_FILES, prefix=options.prefix)
    return SeasonFiles(options.files, options.first, options.last, source)


def _deliver(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def create(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the warehouse and its four tables if they are absent."""
    print(_build_warehouse(spark, options).create().folder)


def audit(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the malformed lines of the season files; exit with 1 if there are any."""
    scan = _build_season_files(options).scan(spark)
    malformed = scan.malformed.select("file_name", "line_no", "problem")
    _deliver(malformed.orderBy("file_name", "line_no"), options)
    return int(not malformed.isEmpty())


def load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load season files; exit with 1 if a season was refused or unreadable."""
    warehouse = _build_warehouse(spark, options)
    jobs = OWN_BIRTH_YEAR_JOBS if options.own_birth_years else STANDARD_JOBS
    report = load_season_files(
        _build_season_files(options), warehouse, jobs, options.resume
    )
    summarise_load(warehouse, report).orderBy("season").show(_MAX_DISPLAY_ROWS)
    return int(bool(report.violations or report.unreadable))


def check(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the rules that stored rows break; exit with 1 if there are any."""
    broken = (
        check_integrity(_build_warehouse(spark, options).open())
        .filter("n_rows > 0")
        .collect()
    )
    for table_name, rule, n_rows in broken:
        print(f"{table_name}: {n_rows} rows break rule {rule}")
    return int(bool(broken))


def repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the usable rows to a new database beside this one, and quarantine the others there."""
    damaged = _build_warehouse(spark, options).open()
    repaired = replace(damaged, name=options.new_database)
    repairing.repair(damaged, repaired)
    repairing.count_outcomes(repaired).groupBy("table_name", "outcome").sum(
        "n_rows"
    ).show()


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the joined matches, their profiles and both serve studies to a folder."""
    contents(
        write_report(_build_warehouse(spark, options).open(), options.output)
    ).show(truncate=False)


def charts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the points, bands, histograms and densities of both serve charts to a folder."""
    print(
        *write_chart_data(_build_warehouse(spark, options).open(), options.output),
        sep="\n",
    )


def findings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load season files, then write and show the lines of both serve studies."""
    lines = run_studies_from_files(
        _build_season_files(options), _build_warehouse(spark, options), options.output
    )
    lines.orderBy("study", "season", "type").show(_MAX_DISPLAY_ROWS)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement on the tables tournaments, players, rankings and matches."""
    warehouse = _build_warehouse(spark, options).open()
    _deliver(warehouse.sql(options.statement, dict(options.parameter)), options)


def delete(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete a season's facts, or listed players and tournaments with all that names them."""
    warehouse = _build_warehouse(spark, options).open()
    if options.listed:
        removals = spark.read.csv(
            options.listed, REMOVAL_KEYS_SCHEMA, header=True, enforceSchema=False
        )
        delete_listed(warehouse, removals).groupBy("table_name", "cause").count().show()
    else:
        delete_season(warehouse, options.season)


def mirror(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the tables to a relational database, as JDBC_USER with JDBC_PASSWORD if set."""
    login = {
        name: os.environ.get(f"JDBC_{name.upper()}") for name in ("user", "password")
    }
    database = ExternalDatabase(
        spark, options.url, {k: v for k, v in login.items() if v}
    )
    database.mirror(_build_warehouse(spark, options).open(), options.season)


def job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of Parquet tables."""
    _deliver(options.job(spark, options.data_dir), options)


def _ready_made(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"courtledger.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no job {name}") from error


def _build_parser() -> argparse.ArgumentParser:
    files = argparse.ArgumentParser(add_help=False)
    files.add_argument(
        "files", help="folder that holds the CSV season files, at any depth"
    )
    files.add_argument(
        "--prefix", default=MATCH_FILES.prefix, help="file name before the year"
    )
    files.add_argument("--first", type=int, default=FIRST_SEASON, help="first season")
    files.add_argument("--last", type=int, default=LAST_SEASON, help="last season")
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument("warehouse", help="folder under which the database is kept")
    store.add_argument(
        "--database", default=Warehouse.name, help="name of the database"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("output", help="folder for the results")
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument("--output", help="write the whole result to this new folder")

    parser = argparse.ArgumentParser(prog="courtledger")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__, parents=shared, help=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    command(create, store)
    command(audit, files, result)
    loading = command(load, files, store)
    loading.add_argument(
        "--resume", action="store_true", help="keep seasons that are complete"
    )
    loading.add_argument(
        "--own-birth-years", action="store_true", help="estimate them per player"
    )
    command(check, store)
    command(repair, store).add_argument(
        "new_database", help="name of the repaired database"
    )
    command(report, store, output)
    command(charts, store, output)
    command(findings, files, store, output)
    querying = command(sql, store, result)
    querying.add_argument("statement")
    querying.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    target = command(delete, store).add_mutually_exclusive_group(required=True)
    target.add_argument("--season", type=int)
    target.add_argument("--listed", help="CSV file with the header kind,removed_id")
    mirroring = command(mirror, store)
    mirroring.add_argument("url", help="JDBC URL of the database")
    mirroring.add_argument("--season", type=int, action="append", default=[])
    running = command(job, result)
    running.add_argument("job", type=_ready_made, help="such as studies.height_vs_aces")
    running.add_argument("data_dir")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    return options.action(build_session(), options) or 0
