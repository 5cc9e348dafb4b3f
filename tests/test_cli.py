"""Test the CLI end to end, from loading CSV files to reporting and dropping the database."""

import pandas as pd
import pytest

from courtledger.cli import main
from tests import golden


def test_end_to_end_workflow(spark, tmp_path, capsys):
    input_dir = golden.write_season_files(tmp_path / "files")
    season_args = ["--first", "2019", "--last", "2020"]
    store_args = [str(tmp_path / "store"), "--database", "from_the_command_line"]
    report_dir = tmp_path / "report"

    with pytest.raises(FileNotFoundError):
        main(["report", *store_args, str(report_dir)])
    assert main(["audit", input_dir, *season_args]) == 0
    assert main(["load", input_dir, *store_args, *season_args]) == 0
    assert main(["report", *store_args, str(report_dir)]) == 0
    assert len(pd.read_parquet(report_dir / "match_detail")) == 6

    assert main(["check", *store_args]) == 0
    assert main(["charts", *store_args, str(tmp_path / "charts")]) == 0
    assert len(pd.read_parquet(tmp_path / "charts" / "first_serve_band")) == 100

    assert main(["delete", *store_args, "--season", "2019"]) == 0
    assert main(["report", *store_args, str(report_dir)]) == 0
    assert len(pd.read_parquet(report_dir / "match_detail")) == 3
    assert sum(path.is_dir() for path in report_dir.iterdir()) == 7

    capsys.readouterr()
    query = "SELECT name FROM players WHERE ioc = :country"
    assert main(["sql", *store_args, query, "--parameter", "country", "AUS"]) == 0
    assert "Player F" in capsys.readouterr().out

    assert (
        main(["load", input_dir, *store_args, "--first", "2021", "--last", "2021"]) == 1
    )
    assert (
        main(["sql", *store_args, "DROP DATABASE from_the_command_line CASCADE"]) == 0
    )
    assert not list((tmp_path / "store").iterdir())


def test_audit_writes_every_malformed_line(spark, tmp_path):
    # All lines are intentionally malformed.
    input_dir = golden.write_season_files(tmp_path / "files", {2019: ['"open'] * 500})
    assert main(["audit", input_dir, "--output", str(tmp_path / "found")]) == 1
    assert pd.read_parquet(tmp_path / "found").line_no.tolist() == list(range(2, 502))


def test_runs_builtin_job_by_name(spark, awkward_dir, tmp_path):
    output_dir = tmp_path / "line"
    assert (
        main(
            [
                "job",
                "studies.first_serve_effect",
                awkward_dir,
                "--output",
                str(output_dir),
            ]
        )
        == 0
    )
    assert list(pd.read_parquet(output_dir)) == ["n", "slope", "intercept", "r"]
    with pytest.raises(SystemExit):
        main(["job", "studies.nothing", awkward_dir])
