"""Compare every job that has an exact result with an independent DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from courtledger.plans import (
    checks,
    checks_sql,
    exploration,
    exploration_sql,
    loads,
    loads_sql,
    maintenance,
    maintenance_sql,
    players,
    players_sql,
    streams,
    streams_sql,
    studies,
    studies_sql,
)
from tests.support import LARGE_TABLE_CONF, assert_matches_sql, get_executed_plan

STATEMENTS = {
    loads.load_rankings: loads_sql.RANKINGS_AFTER_LOAD,
    loads.load_matches: loads_sql.MATCHES_AFTER_LOAD,
    loads.append_new_matches: loads_sql.APPENDED_MATCHES,
    loads.scan_season_files: loads_sql.TYPED_FILE_ROWS,
    loads.build_tournaments: loads_sql.CHECKED_TOURNAMENTS,
    loads.build_players: loads_sql.CHECKED_PLAYERS,
    loads.build_rankings: loads_sql.CHECKED_RANKINGS,
    loads.build_matches: loads_sql.CHECKED_MATCHES,
    loads.load_warehouse: loads_sql.SEASON_CONTRIBUTIONS,
    loads.load_tournaments: loads_sql.TOURNAMENTS_AFTER_LOAD,
    loads.load_players: loads_sql.PLAYERS_AFTER_LOAD,
    loads.load_players_with_own_birth_years: loads_sql.PLAYERS_WITH_OWN_BIRTH_YEARS,
    loads.refresh_warehouse: loads_sql.REFRESH_COUNTS,
    loads.reload_season_range: loads_sql.SEASONS_AFTER_RELOAD,
    loads.reload_season_cascading: loads_sql.CASCADING_RELOAD_COUNTS,
    loads.resume_stopped_load: loads_sql.TOURNAMENT_FACTS,
    loads.load_with_quarantine: loads_sql.ROW_OUTCOMES,
    loads.custom_source_job: loads_sql.SEASON_END_RANKS,
    loads.files_to_findings: loads_sql.FINDINGS_FROM_FILES,
    maintenance.create_and_drop_warehouse: maintenance_sql.WAREHOUSE_STAGES,
    maintenance.warehouse_sql_query: maintenance_sql.TITLES_BY_COUNTRY,
    maintenance.delete_season: maintenance_sql.SEASONS_AFTER_DELETION,
    maintenance.cascade_delete: maintenance_sql.DELETED_ROWS,
    maintenance.repair_warehouse: maintenance_sql.REPAIR_OUTCOMES,
    maintenance.assign_surrogate_keys: maintenance_sql.DETERMINISTIC_IDS,
    maintenance.reload_change_report: maintenance_sql.RELOAD_CHANGES,
    maintenance.sync_external_database: maintenance_sql.MIRRORED_SEASONS,
    checks.audit_season_files: checks_sql.FILE_AUDIT,
    checks.preview_refusals: checks_sql.LOAD_VIOLATIONS,
    checks.check_primary_keys: checks_sql.PRIMARY_KEY_PROBLEMS,
    checks.check_unique_keys: checks_sql.CONFLICTING_NATURAL_KEYS,
    checks.check_required_values: checks_sql.MISSING_REQUIRED_VALUES,
    checks.check_hand_domain: checks_sql.INVALID_HANDS,
    checks.check_foreign_keys: checks_sql.UNMATCHED_FOREIGN_KEYS,
    checks.check_text_lengths: checks_sql.LENGTH_VIOLATIONS,
    checks.check_tournament_dates: checks_sql.TOURNAMENT_DATE_CHECKS,
    checks.check_stored_warehouse: checks_sql.STORED_INTEGRITY,
    checks.check_serve_statistics: checks_sql.INVALID_STATISTICS,
    checks.distinct_delivered_rows: checks_sql.DISTINCT_ROWS,
    checks.statistics_coverage: checks_sql.COVERAGE,
    checks.reconcile_player_register: checks_sql.REGISTER_RECONCILIATION,
    checks.duplicate_player_candidates: checks_sql.DUPLICATE_CANDIDATES,
    exploration.match_detail: exploration_sql.JOINED_MATCHES,
    exploration.sort_matches: exploration_sql.NUMBERED_MATCHES,
    exploration.match_sides: exploration_sql.PLAYER_SIDES,
    exploration.parse_set_scores: exploration_sql.SET_SCORES,
    exploration.profile_columns: exploration_sql.COLUMN_PROFILE,
    exploration.describe_numeric: exploration_sql.NUMERIC_SUMMARY,
    exploration.describe_categorical: exploration_sql.CATEGORICAL_SUMMARY,
    exploration.correlation_matrix: exploration_sql.CORRELATION_CELLS,
    exploration.correlation_square: exploration_sql.CORRELATION_SQUARE,
    exploration.analysis_report: exploration_sql.REPORT_CONTENTS,
    studies.height_vs_aces: studies_sql.HEIGHT_LINES,
    studies.height_aces_band: studies_sql.HEIGHT_BAND,
    studies.robust_height_aces: studies_sql.ROBUST_HEIGHT_LINES,
    studies.aces_above_height: studies_sql.ACES_VS_EXPECTED,
    studies.first_serve_effect: studies_sql.FIRST_SERVE_LINE,
    studies.first_serve_band: studies_sql.FIRST_SERVE_BAND,
    studies.first_serve_histograms: studies_sql.FIRST_SERVE_HISTOGRAMS,
    studies.first_serve_densities: studies_sql.FIRST_SERVE_DENSITIES,
    studies.scatter_points: studies_sql.WEIGHTED_POINTS,
    studies.season_correlations: studies_sql.CORRELATIONS_BY_SEASON,
    studies.first_serve_rates: studies_sql.SERVE_RATES,
    studies.ace_rate_by_height: studies_sql.ACE_RATES_BY_HEIGHT,
    studies.match_length_cube: studies_sql.MATCH_LENGTHS,
    studies.rank_by_age: studies_sql.RANKS_BY_AGE,
    studies.upsets_by_rank_gap: studies_sql.UPSETS,
    players.player_season_summary: players_sql.PLAYER_SEASONS,
    players.season_ace_leaders: players_sql.ACE_LEADERS,
    players.head_to_head: players_sql.RIVALRIES,
    players.rolling_serve_form: players_sql.ROLLING_FORM,
    players.longest_win_streaks: players_sql.WIN_STREAKS,
    players.ranks_as_of_tournament: players_sql.FILLED_RANKS,
    players.player_attribute_history: players_sql.ATTRIBUTE_HISTORY,
    players.birth_year_modes: players_sql.BIRTH_YEARS,
    players.win_graph_pagerank: players_sql.PAGERANK_SCORES,
    players.opponent_pools: players_sql.CONNECTED_COMPONENTS,
    players.player_strengths: players_sql.STRENGTHS,
    players.season_elo_ratings: players_sql.ELO_RATINGS,
    streams.stream_season_files: streams_sql.FILE_TOTALS,
    streams.stream_distinct_matches: streams_sql.DISTINCT_MATCHES,
    streams.stream_player_upsert: streams_sql.CURRENT_PLAYERS,
    streams.stream_match_enrichment: streams_sql.ENRICHED_MATCHES,
    streams.stream_first_serve_fit: streams_sql.FIRST_SERVE_FITS,
    streams.stream_ranking_conflicts: streams_sql.RANKING_CONFLICTS,
    streams.stream_surface_windows: streams_sql.SURFACE_WINDOWS,
}

GENERATED_IDS = {
    loads.load_rankings: "ranking_id",
    loads.load_matches: "match_id",
    loads.append_new_matches: "match_id",
}


def check(spark, data_dir, job):
    result = job(spark, data_dir)
    plan = get_executed_plan(result)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    if job in GENERATED_IDS:
        ids = [row[0] for row in result.select(GENERATED_IDS[job]).collect()]
        assert None not in ids and len(set(ids)) == len(ids)
        result = result.drop(GENERATED_IDS[job])
    assert_matches_sql(result, data_dir, STATEMENTS[job])


@pytest.fixture(scope="module")
def running_checks(request, spark):
    """Run all selected checks concurrently, since a job on small tables uses only one core."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    sessions = {"small": spark, "large": spark.newSession()}
    for name, value in LARGE_TABLE_CONF.items():
        sessions["large"].conf.set(name, value)
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["plan"], case["job"]): pool.submit(
            check,
            sessions[case["plan"]],
            request.getfixturevalue(case["data"]),
            case["job"],
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
@pytest.mark.parametrize(
    ("data", "plan"),
    [
        ("awkward_dir", "small"),
        ("awkward_dir", "large"),
        ("sample_dir", "small"),
        ("empty_dir", "small"),
    ],
)
def test_job_matches_sql(running_checks, data, plan, job):
    running_checks[data, plan, job].result()
