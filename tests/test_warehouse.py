"""Test warehouse loads, updates and failure recovery by checking the persisted data."""

import shutil
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from courtledger.analysis import studies
from courtledger.analysis.careers import write_player_seasons
from courtledger.analysis.detail import build_match_details
from courtledger.analysis.report import write_report
from courtledger.operators.frames import create_small_dataframe
from courtledger.quality.delivery import find_load_violations
from courtledger.quality.stored import check_integrity
from courtledger.schema import MATCHES, PLAYERS, RANKINGS, TABLES, TOURNAMENTS
from courtledger.seasons import collect_seasons
from courtledger.sources.data_folder import REMOVAL_KEYS_SCHEMA, DataFolder
from courtledger.sources.season_files import SeasonFiles
from courtledger.warehouse.batches import (
    MATCH_JOB,
    OWN_BIRTH_YEAR_PLAYER_JOB,
    STANDARD_JOBS,
)
from courtledger.warehouse.changes import append_new_matches
from courtledger.warehouse.database import Warehouse
from courtledger.warehouse.deleting import delete_listed, delete_season
from courtledger.warehouse.keys import generate_deterministic_ids
from courtledger.warehouse.loading import (
    load_rows,
    load_season_files,
    reload_with_cascade,
)
from courtledger.warehouse.quarantine import load_with_quarantine, quarantine_table
from courtledger.warehouse.ranking_lists import RANKING_LIST_FILES, SEASON_END_JOB
from courtledger.warehouse.repair import count_outcomes, repair
from courtledger.warehouse.validation import Violation, validated, with_first_violation
from tests import golden
from tests.failures import REWRITE_STEPS, dying_rewrites
from tests.support import assert_rows_equal, get_executed_plan, to_rows, settings


@pytest.fixture(scope="module")
def files(tmp_path_factory) -> str:
    return golden.write_season_files(tmp_path_factory.mktemp("files"))


@pytest.fixture(scope="module")
def rows(spark, files):
    return SeasonFiles(files, 2019, 2020).read(spark).drop("file_name")


@pytest.fixture(scope="module")
def loaded(spark, files, tmp_path_factory) -> Warehouse:
    """Return a shared warehouse loaded from the golden files. Tests must not modify it."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("golden")), "golden")
    report = load_season_files(SeasonFiles(files, 2018, 2020), warehouse)
    assert report.statuses == {2018: "unreadable", 2019: "loaded", 2020: "loaded"}
    return warehouse


@pytest.fixture
def copy(loaded, warehouse) -> Warehouse:
    return warehouse.create().fill_from(loaded)


def content(warehouse: Warehouse) -> dict[str, list]:
    """Return the sorted rows of each of the four tables, excluding surrogate keys."""
    return {
        spec.name: sorted(
            to_rows(warehouse.read(spec).drop(spec.surrogate or "")), key=repr
        )
        for spec in TABLES
    }


def sizes(warehouse: Warehouse) -> list[int]:
    return [len(rows) for rows in content(warehouse).values()]


def test_load_normalises_source_files(loaded):
    assert sizes(loaded) == [3, 6, 9, 6]
    assert_rows_equal(
        loaded.table(PLAYERS)
        .read()
        .select("player_id", "height", "birth_year", "source_season"),
        [
            ("001", 198.0, 1994, 2019),
            ("002", 180.0, 2000, 2020),
            ("003", 188.0, 1994, 2019),
            ("004", None, 1994, 2019),
            ("005", 185.0, 2000, 2020),
            ("006", 193.0, 2000, 2020),
        ],
    )
    assert (2019, "2019-01", "004", None, None) in content(loaded)["rankings"]


def test_studies_use_latest_height_per_player(loaded):
    assert_rows_equal(
        studies.fit_height_regressions(loaded.matches, loaded.players).drop("r2"),
        [
            (2019, "winner", 3, 0.8, -142.4),
            (2019, "loser", 2, 0.5, -87.0),
            (2020, "winner", 2, None, None),
            (2020, "loser", 2, 0.6, -106.0),
        ],
    )
    assert studies.fit_first_serve_regression(loaded.matches).first().n == 10


def test_match_details_sort_chronologically_with_null_dates_last(spark, copy):
    undated_df = create_small_dataframe(
        spark, [("2020-02", "Beta")], "tourney_id string, tourney_name string"
    )
    copy.table(TOURNAMENTS).upsert(undated_df)
    scores = [row.score for row in build_match_details(copy, ordered=True).collect()]
    assert scores == ["6-4 6-4", "6-2 6-3", "7-6(4) 7-5", "W/O", "6-3 6-3", "6-4 7-5"]


def test_season_filter_prunes_partitions(loaded):
    plan = get_executed_plan(loaded.matches.filter("season = 2020").select("minutes"))
    assert (
        "PartitionFilters: [isnotnull(season" in plan and "struct<minutes:int>" in plan
    )


def test_incremental_load_is_idempotent_and_equals_full_load(loaded, rows, warehouse):
    for seasons in ([2019], [2020], [2020]):
        load_rows(rows, warehouse, seasons=seasons)
    assert content(warehouse) == content(loaded)
    assert warehouse.matches.select("match_id").distinct().count() == 6


def test_own_birth_year_job_derives_birth_year_per_player(rows, warehouse):
    load_rows(rows, warehouse, [OWN_BIRTH_YEAR_PLAYER_JOB])
    birth_years = [row.birth_year for row in sorted(warehouse.players.collect())]
    assert birth_years == [1994, 1994, 1989, None, 2000, 2000]


def test_reload_preserves_rejected_season_and_clears_empty_season(copy, tmp_path):
    original_rows = to_rows(copy.matches.filter("season = 2019"))
    invalid_lines = [line.replace(",ITA,", ",ITALIA,") for line in golden.SEASONS[2019]]
    input_dir = golden.write_season_files(
        tmp_path / "corrected", {2019: invalid_lines, 2020: []}
    )
    report = load_season_files(SeasonFiles(input_dir, 2019, 2020), copy)
    assert report.violations == (Violation(2019, "players", "length:ioc", 1),)
    assert report.statuses == {2019: "refused", 2020: "loaded"}
    assert_rows_equal(copy.matches, original_rows)
    assert sizes(copy) == [3, 6, 4, 3]


def test_match_only_load_rejects_unknown_player(spark, rows, copy):
    copy.table(PLAYERS).delete_keys(
        create_small_dataframe(spark, [("004",)], "player_id string")
    )
    report = load_rows(rows, copy, [MATCH_JOB])
    assert report.violations == (Violation(2019, "matches", "foreign_key:loser_id", 1),)


def test_cascading_reload_of_missing_or_rejected_season_is_noop(loaded, rows, copy):
    assert reload_with_cascade(rows.filter("season = 2019"), copy, 2020).statuses == {}
    invalid_df = rows.replace("A", "X", "winner_hand")
    assert reload_with_cascade(invalid_df, copy, 2020).statuses == {2020: "refused"}
    assert content(copy) == content(loaded)


def test_player_delete_cascades_to_fact_tables(spark, copy):
    delete_keys_df = create_small_dataframe(
        spark, [("player", "002")], REMOVAL_KEYS_SCHEMA
    )
    assert delete_listed(copy, delete_keys_df).count() == 6
    assert sizes(copy) == [3, 5, 7, 3]


def test_cascading_delete_empties_partition_without_rewriting_others(spark, copy):
    unaffected_files = {
        path for path in copy.matches.inputFiles() if "season=2020" in path
    }
    delete_listed(
        copy,
        create_small_dataframe(spark, [("tournament", "2019-01")], REMOVAL_KEYS_SCHEMA),
    )
    assert set(copy.matches.inputFiles()) == unaffected_files
    assert sizes(copy) == [2, 6, 5, 3]


def test_season_delete_is_reflected_in_catalog_table(spark, copy):
    for season in (2019, 2019, 1900):
        delete_season(copy, season)
    assert_rows_equal(
        spark.table(f"{copy.name}.rankings").groupBy("season").count(), [(2020, 5)]
    )


def test_load_resumes_from_storage_alone_and_preserves_completed_seasons(
    spark, loaded, rows, copy, tmp_path
):
    matches = copy.table(MATCHES)
    matches.replace_seasons(matches.read().filter("match_num = 1"), [2020])
    completed_rows = to_rows(matches.read().filter("season = 2019"))
    shutil.copytree(urlparse(copy.folder).path, tmp_path / "restarted.db")

    restarted = Warehouse(spark, str(tmp_path), "restarted")
    load_rows(rows, restarted, resume=True)
    assert content(restarted) == content(loaded)
    assert_rows_equal(restarted.matches.filter("season = 2019"), completed_rows)
    assert spark.table("restarted.matches").select("match_id").distinct().count() == 6


def test_failed_write_preserves_existing_rows(loaded, copy):
    for spec, write_fn in (
        (PLAYERS, lambda table, df: table.upsert(df)),
        (RANKINGS, lambda table, df: table.replace_seasons(df, [2019])),
    ):
        last_col = spec.columns[-1]
        failing_df = copy.read(spec).selectExpr(
            f"* EXCEPT ({last_col})", f"raise_error('lost') AS {last_col}"
        )
        with pytest.raises(Exception, match="lost"):
            write_fn(copy.table(spec), failing_df)
    assert content(copy.create()) == content(loaded)


@pytest.mark.parametrize("step", REWRITE_STEPS)
def test_delete_can_be_retried_after_failure_at_any_step(spark, copy, step):
    delete_keys_df = create_small_dataframe(
        spark, [("player", "002")], REMOVAL_KEYS_SCHEMA
    )
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        for _ in range(2):
            with dying_rewrites(step), pytest.raises(Exception, match="died"):
                delete_listed(copy, delete_keys_df)
            assert copy.players.count() == (5 if step == "catalog" else 6)
            assert spark.table(f"{copy.name}.players").count() == 6
        delete_listed(copy, delete_keys_df)
    assert (
        sizes(copy) == [3, 5, 7, 3] and spark.table(f"{copy.name}.players").count() == 5
    )
    assert_rows_equal(check_integrity(copy).filter("n_rows > 0"), [])


@pytest.mark.parametrize("step", REWRITE_STEPS)
def test_upsert_can_be_retried_after_failure_at_any_step(spark, loaded, copy, step):
    updates_df = loaded.players.filter("player_id < '003'").replace(
        {"001": "007", "Player B": "New"}
    )
    with dying_rewrites(step), pytest.raises(Exception, match="died"):
        copy.table(PLAYERS).upsert(updates_df)
    copy.table(PLAYERS).upsert(updates_df)
    expected = to_rows(loaded.players.filter("player_id != '002'").union(updates_df))
    assert_rows_equal(copy.players, expected)
    assert_rows_equal(
        spark.table(f"{copy.name}.players").drop("source_season"), expected
    )


def test_reports_all_violations_for_each_row(rows):
    invalid_df = rows.replace("ITA", "ITALIA").replace(list("RLAU"), list("XXXX"))
    violations_df = (
        find_load_violations(invalid_df)
        .filter("season = 2019")
        .select("table_name", "rule", "n_rows")
    )
    assert_rows_equal(
        violations_df, [("players", "domain:hand", 3), ("players", "length:ioc", 1)]
    )


@pytest.mark.parametrize("job", STANDARD_JOBS, ids=lambda job: job.table.name)
def test_seasons_with_flagged_rows_equal_rejected_seasons(spark, awkward_dir, job):
    source_df = DataFolder(spark, awkward_dir).season_rows
    flagged_df = with_first_violation(job.transform(source_df), job.table)
    with validated(source_df, [job]) as validation:
        rejected_seasons = {
            violation.season for violation in validation.report.violations
        }
    assert (
        collect_seasons(flagged_df.filter("broken_rule IS NOT NULL"))
        == rejected_seasons
    )
    assert not flagged_df.filter("broken_rule = 'unique'").isEmpty()


def test_extreme_ages_are_not_quarantined(rows, warehouse):
    extreme_ages_df = rows.withColumns(
        {f"{side}_age": F.lit(1e12) for side in ("winner", "loser")}
    )
    outcomes_df = load_with_quarantine(extreme_ages_df, warehouse)
    assert_rows_equal(outcomes_df.select("outcome").distinct(), [("loaded",)])
    assert sizes(warehouse) == [3, 6, 9, 6]


def test_repair_rejects_invalid_rows_and_is_idempotent(spark, copy):
    players = [("001", "Twin", "R", "ESP"), ("007", "Long", "R", "ITALIA")]
    schema = "player_id string, name string, hand string, ioc string"
    copy.table(PLAYERS).append(create_small_dataframe(spark, players, schema))
    copy.table(RANKINGS).append(
        copy.rankings.filter("player_id = '004'").drop("ranking_id")
    )
    n_matches = copy.matches.filter("'001' IN (winner_id, loser_id)").count()
    repaired_once, repaired_twice = (
        Warehouse(spark, copy.root, f"{copy.name}_{n}") for n in (1, 2)
    )
    repair(copy, repaired_once)
    rejected_counts_df = count_outcomes(repaired_once).filter("outcome != 'kept'")
    assert_rows_equal(
        rejected_counts_df.groupBy("table_name", "outcome").sum("n_rows"),
        [
            ("players", "conflict", 2),
            ("players", "invalid", 1),
            ("rankings", "repeat", 1),
            ("rankings", "orphan", 1),
            ("matches", "orphan", n_matches),
        ],
    )
    repair(repaired_once, repaired_twice)
    assert content(repaired_twice) == content(repaired_once)


def test_sql_leaves_session_temp_views_unchanged(spark, loaded):
    spark.range(2).createTempView("players")
    assert loaded.sql("SELECT * FROM players").count() == 6
    assert spark.table("players").columns == ["id"] and not spark.catalog.tableExists(
        "matches"
    )
    spark.catalog.dropTempView("players")


def test_append_resolves_columns_by_name_and_is_idempotent(loaded, rows, copy):
    delete_season(copy, 2020)
    existing_rows = to_rows(copy.matches)
    conflicting_df = rows.filter("tourney_id = '2020-02'").replace("RR", "F", "round")
    source_df = rows.union(conflicting_df).select(*reversed(rows.columns))

    result = append_new_matches(source_df, copy)
    assert_rows_equal(result.left_out, [(2020, "2020-02", 1, "unique")])
    expected_df = loaded.matches.filter("tourney_id = '2020-01'").drop("match_id")
    assert_rows_equal(result.rows.drop("match_id"), to_rows(expected_df))
    assert append_new_matches(source_df, copy).rows.isEmpty()
    assert_rows_equal(copy.matches, existing_rows + to_rows(result.rows))


def test_load_quarantines_all_rejected_rows_and_stores_valid_rows(
    spark, awkward_dir, warehouse
):
    source_df = DataFolder(spark, awkward_dir).season_rows
    outcomes_df = load_with_quarantine(source_df, warehouse)
    rejected_df = warehouse.read(quarantine_table(source_df))
    assert_rows_equal(
        rejected_df.groupBy("season", "tourney_id", "outcome").count(),
        to_rows(outcomes_df.filter("outcome != 'loaded'")),
    )
    assert rejected_df.drop("outcome").exceptAll(source_df).isEmpty()
    valid_df = source_df.exceptAll(rejected_df.drop("outcome"))
    assert_rows_equal(check_integrity(warehouse).filter("n_rows > 0"), [])
    assert_rows_equal(
        warehouse.matches[MATCHES.key], to_rows(valid_df[MATCHES.key].distinct())
    )


def test_integrity_check_detects_invalid_rows_that_bypassed_validation(spark, copy):
    players = [("001", "Twin", "X", None), ("007", "Long", "R", "ITALIA")]
    schema = "player_id string, name string, hand string, ioc string"
    copy.table(PLAYERS).append(create_small_dataframe(spark, players, schema))
    copy.table(RANKINGS).append(
        copy.rankings.filter("player_id = '004'").replace("004", "404")
    )
    assert_rows_equal(
        check_integrity(copy).filter("n_rows > 0"),
        [
            ("players", "unique:player_id", 2),
            ("players", "domain:hand", 1),
            ("players", "required:ioc", 1),
            ("players", "length:ioc", 1),
            ("rankings", "unique:ranking_id", 2),
            ("rankings", "foreign_key:player_id", 1),
        ],
    )


def test_loads_custom_source_files_into_custom_table(tmp_path, warehouse):
    lines = [
        "player_id,ranking,ranking_date,ranking_points",
        "7,3,20200106,50",
        "7,9,20200113,NA",
    ]
    input_dir = Path(golden.write_season_files(tmp_path / "mixed"))
    (input_dir / "tour_rankings_2020.csv").write_text("\n".join(lines))
    ranking_files = SeasonFiles(str(input_dir), 2020, 2020, RANKING_LIST_FILES)
    load_season_files(ranking_files, warehouse, [SEASON_END_JOB])
    expected = [(2020, "7", 2, 3.0, date(2020, 1, 13), 9.0, None)]
    assert_rows_equal(warehouse.read(SEASON_END_JOB.table), expected)


def test_player_summary_is_overwritten_by_season(copy):
    full_summary = to_rows(write_player_seasons(copy, copy))
    delete_season(copy, 2019)
    assert_rows_equal(write_player_seasons(copy, copy, seasons=[2020]), full_summary)
    assert_rows_equal(
        write_player_seasons(copy, copy),
        [row for row in full_summary if row[0] == 2020],
    )


def test_id_generation_raises_when_season_exceeds_id_range(rows):
    with pytest.raises(Exception, match="more keys than ids"):
        generate_deterministic_ids(rows, ids_per_season=4).collect()


def test_parameter_binding_prevents_sql_injection(loaded):
    statement = "SELECT count(*) FROM players WHERE ioc = :country"
    assert loaded.sql(statement, {"country": "ESP"}).first()[0] == 1
    assert loaded.sql(statement, {"country": "x' OR '1' = '1"}).first()[0] == 0


def test_drop_removes_only_the_warehouse_database(spark, copy, tmp_path):
    unrelated_file = Path(copy.root) / "notes.txt"
    unrelated_file.write_text("keep")
    with pytest.raises(ValueError, match="not this warehouse"):
        Warehouse(spark, str(tmp_path / "elsewhere"), copy.name).drop()
    copy.drop()
    assert not spark.catalog.databaseExists(copy.name)
    assert list(Path(copy.root).iterdir()) == [unrelated_file]


def test_cannot_drop_warehouse_from_previous_run(spark, copy, tmp_path):
    shutil.copytree(urlparse(copy.folder).path, tmp_path / "earlier.db")
    existing_warehouse = Warehouse(spark, str(tmp_path), "earlier").create()
    with pytest.raises(PermissionError):
        existing_warehouse.drop()
    assert sizes(existing_warehouse) == [3, 6, 9, 6]


def test_rejects_writes_to_unrelated_existing_directory(spark, loaded, tmp_path):
    unrelated_dir = tmp_path / "foreign.db"
    (unrelated_dir / "match_detail").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path), "foreign").create()
    with pytest.raises(FileExistsError):
        write_report(loaded, str(unrelated_dir))
    assert list(unrelated_dir.rglob("*")) == [unrelated_dir / "match_detail"]
