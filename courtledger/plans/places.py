"""Output warehouses and folders for the built-in jobs, which never modify their input."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from courtledger.schema import FIRST_SEASON, LAST_SEASON, MATCH_FILES, TABLES, TableSpec
from courtledger.scratch import Workspace, new_folder
from courtledger.sources.csv_lines import season_from_file_name
from courtledger.sources.data_folder import DataFolder
from courtledger.sources.line_archive import unpack
from courtledger.sources.season_files import SeasonFiles
from courtledger.warehouse.database import Warehouse

log = logging.getLogger(__name__)


def new_output_folder(spark: SparkSession, label: str) -> str:
    folder = new_folder(spark, label)
    log.info("Writing the %s to %s", label, folder)
    return folder


def new_warehouse(
    spark: SparkSession, name: str | None = None, provenance: bool = True
) -> Warehouse:
    """Return a warehouse with its own output folder, without creating the database."""
    name = name or f"tennis_{uuid.uuid4().hex[:12]}"
    return Warehouse(spark, new_output_folder(spark, "warehouse"), name, provenance)


def copy_to_new_warehouse(
    data: DataFolder, specs: Sequence[TableSpec] = TABLES
) -> Warehouse:
    """Create a warehouse and populate it with a physical copy of the stored tables."""
    return new_warehouse(data.spark).create(specs).fill_from(data, specs)


@contextmanager
def unpacked_season_files(
    data: DataFolder, first: int = FIRST_SEASON, last: int = LAST_SEASON
) -> Iterator[SeasonFiles]:
    """Extract only the given seasons' files to a temporary folder scoped to the ``with`` block."""
    in_range = f"{season_from_file_name('file_name', MATCH_FILES)} BETWEEN {first:d} AND {last:d}"
    with Workspace(data.spark, "unpacked") as workspace:
        season_files = SeasonFiles(f"{workspace.folder}/files", first, last)
        unpack(data.season_lines.filter(in_range), season_files.folder)
        yield season_files
