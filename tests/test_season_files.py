"""Tests for reading CSV files from disk. All lines, including malformed ones, are synthetic."""

import gzip
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from courtledger.operators.frames import create_small_dataframe
from courtledger.plans.places import unpacked_season_files
from courtledger.sources.data_folder import SEASON_LINES_SCHEMA, DataFolder
from courtledger.sources.line_archive import unpack
from courtledger.sources.season_files import MissingSeasonError, SeasonFiles
from courtledger.streaming.ingest import SeasonIngest
from tests.awkward_data import HEADER, csv_line, delivered
from tests.support import assert_rows_equal, settings


def to_csv_lines(rows: list[dict], header: list[str] = HEADER) -> list[str]:
    return [",".join(header), *(csv_line(row, header) for row in rows)]


def test_resolves_columns_from_header_and_season_from_file_name(spark, tmp_path):
    row = delivered(2019, 1, 2, 1, tourney_date="20181231", minutes="NA")
    folder = tmp_path / "in box+1"
    (folder / "east 100%").mkdir(parents=True)
    (folder / "tour_matches_2019.csv").write_text(
        "\ufeff" + "\r\n".join(to_csv_lines([row])) + "\r\n"
    )
    reordered = to_csv_lines([row], ["note", *reversed(HEADER)])
    (folder / "east 100%" / "tour_matches_2020.csv").write_text("\n".join(reordered))

    actual = SeasonFiles(str(folder), 2019, 2020).read(spark)
    fields = [
        "tourney_date",
        "winner_id",
        "tourney_name",
        "minutes",
        "loser_rank_points",
    ]
    expected = (date(2018, 12, 31), "07", 'Open, "Old Courts"', None, 2019.0)
    assert_rows_equal(
        actual.select("file_name", "season", *fields),
        [
            ("tour_matches_2019.csv", 2019, *expected),
            ("east 100%/tour_matches_2020.csv", 2020, *expected),
        ],
    )
    with pytest.raises(MissingSeasonError, match="2021"):
        SeasonFiles(str(folder), 2019, 2021).read(spark)


def test_files_outside_season_range_are_not_opened(spark, tmp_path):
    content = gzip.compress("\n".join(to_csv_lines([delivered(2019, 1)])).encode())
    for season, data in ((2019, content), (2020, b"not a gzip stream")):
        (tmp_path / f"tour_matches_{season}.csv").mkdir()
        (tmp_path / f"tour_matches_{season}.csv" / "part-0.csv.gz").write_bytes(data)
    actual = SeasonFiles(str(tmp_path), 2019, 2019).read(spark)
    assert_rows_equal(
        actual.select("file_name", "match_num"), [("tour_matches_2019.csv", 1)]
    )


@pytest.mark.parametrize("only_spark_reads", [False, True])
def test_preserves_header_and_line_numbers_across_file_splits(
    spark, tmp_path, caplog, only_spark_reads
):
    folder = str(tmp_path)
    if only_spark_reads:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.csv.link./in", tmp_path.as_uri()
        )
        folder = "viewfs://csv/in"
    lines = to_csv_lines(
        [delivered(2019, number) for number in range(2, 301)], HEADER[::-1]
    )
    lines[99], lines[149], lines[199], lines[299] = (
        "",
        lines[149] + ",",
        lines[0],
        '"open',
    )
    (tmp_path / "tour_matches_2019.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        scan = SeasonFiles(folder, 2019, 2019).scan(spark)

    assert scan.lines.select("block").distinct().count() > 5
    valid_match_nums = set(range(2, 301)) - {100, 150, 200, 300}
    assert_rows_equal(
        scan.rows.select("match_num"), [(number,) for number in valid_match_nums]
    )
    assert_rows_equal(
        scan.malformed.select("line_no", "problem", "line_text"),
        [
            (150, "more fields than the header", lines[149]),
            (200, "header line", lines[0]),
            (300, "open quote", '"open'),
        ],
    )
    assert list(scan.report_malformed()) == [2019]
    assert "tour_matches_2019.csv:150" in caplog.text


def test_large_archived_file_is_unpacked_into_part_files(spark, tmp_path):
    lines = to_csv_lines(
        [delivered(2019, number) for number in range(25)], HEADER[::-1]
    )
    file_name = "../up/tour_matches_2019.csv"
    archive = [(file_name, number, text) for number, text in enumerate(lines, 1)]
    folder = tmp_path / "files"
    unpack(
        create_small_dataframe(spark, archive[::-1], SEASON_LINES_SCHEMA),
        str(folder),
        lines_per_part=10,
    )

    assert len(list(folder.rglob("part-*"))) == len(list(tmp_path.rglob("part-*"))) == 3
    scan = SeasonFiles(str(folder), 2019, 2019).scan(spark)
    assert_rows_equal(
        scan.rows.select("file_name", "match_num"), [(file_name, n) for n in range(25)]
    )
    assert scan.malformed.isEmpty()


def test_reads_hidden_directories_except_temporary(spark, tmp_path):
    input_dir = tmp_path / "in[1]"
    ingest = SeasonIngest(spark, str(tmp_path / "output"))
    input_dir.mkdir()
    stream = ingest.watch(str(input_dir))
    folders = ["main", "_late", ".kept", "main/_more/deep/_er", "main/_temporary/0"]
    for number, folder in enumerate(folders):
        (input_dir / folder).mkdir(parents=True)
        text = "\n".join(to_csv_lines([delivered(2019, number)]))
        (input_dir / folder / "tour_matches_2019.csv").write_text(text)
    stream.catch_up()
    expected = [
        (f"{folder}/tour_matches_2019.csv", n) for n, folder in enumerate(folders[:-1])
    ]
    for actual in (
        SeasonFiles(str(input_dir), 2019, 2019).read(spark),
        stream.result(),
    ):
        assert_rows_equal(actual.select("file_name", "match_num"), expected)


def test_unpacks_only_requested_seasons(spark, awkward_dir):
    with unpacked_season_files(DataFolder(spark, awkward_dir), 2019, 2020) as files:
        assert len(list(Path(urlparse(files.folder).path).rglob("part-*"))) == 3
