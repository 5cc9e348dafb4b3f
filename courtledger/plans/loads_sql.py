"""DuckDB reference queries for the load jobs. Surrogate keys are arbitrary, so they are omitted."""

from courtledger.plans.shared_sql import (
    VALIDATION_RULES,
    LINEAR_FIT_AGGREGATES,
    MATCH_FIELDS,
    MATCH_STATISTICS,
    SEASON_FILES_CTES,
    SIDES,
    STORED_PROJECTIONS,
    TOURNAMENT_FIELDS,
    IS_INVALID_DATE,
    VALID_RANKING_LISTS_CTE,
    batches,
    delivered_sides,
    first_violation_sql,
    union_all_sql,
    too_large,
    exceeds_length_sql,
)

_KEYS = {
    "tournaments": "tourney_id",
    "players": "player_id",
    "rankings": "season, tourney_id, player_id",
    "matches": "season, tourney_id, match_num",
}
_IDS = {"rankings": "ranking_id", "matches": "match_id"}


def _post_load_ctes(filled: bool) -> str:
    """Build one CTE per table, named after it, with its rows after loading ``accepted`` seasons."""
    dimension_ctes = (
        f"""{name} AS (
            SELECT * FROM (
                SELECT * EXCLUDE (season), season AS source_season FROM new_{name}
                WHERE season IN (FROM accepted)
                UNION ALL BY NAME SELECT * FROM stored_{name} WHERE {filled})
            QUALIFY row_number() OVER (
                PARTITION BY {_KEYS[name]} ORDER BY source_season DESC NULLS LAST) = 1)"""
        for name in ("tournaments", "players")
    )
    fact_ctes = (
        f"""{name} AS (
            SELECT * FROM new_{name} WHERE season IN (FROM accepted)
            UNION ALL BY NAME SELECT * EXCLUDE ({surrogate_key}) FROM stored_{name}
            WHERE {filled} AND season NOT IN (FROM accepted))"""
        for name, surrogate_key in _IDS.items()
    )
    return ", ".join([*dimension_ctes, *fact_ctes])


def _load_rows_sql(filled: bool, gate: str = "true") -> str:
    return f"""WITH {batches("season_rows")},
    accepted AS (SELECT season FROM season_rows EXCEPT SELECT season FROM refused WHERE {gate}),
    {_post_load_ctes(filled)}"""


def _load_files_sql(first_season: int, last_season: int, filled: bool) -> str:
    return f"""WITH {SEASON_FILES_CTES},
    delivered AS (
        SELECT * REPLACE (strftime(tourney_date, '%Y%m%d') AS tourney_date) FROM file_rows),
    {batches("delivered")},
    statuses AS (
        SELECT season::INT AS season, CASE
            WHEN season NOT IN (SELECT season FROM files WHERE season IS NOT NULL)
              OR season IN (SELECT season FROM data_lines WHERE malformed) THEN 'unreadable'
            WHEN season IN (SELECT season FROM refused) THEN 'refused' ELSE 'loaded' END AS status
        FROM generate_series({first_season}, {last_season}) AS wanted(season)),
    accepted AS (SELECT season FROM statuses WHERE status = 'loaded'),
    {_post_load_ctes(filled)}"""


def _load_table_sql(table: str) -> str:
    return (
        _load_rows_sql(filled=True, gate=f"table_name = '{table}'")
        + f" SELECT * FROM {table}"
    )


_TOTAL_ACES = """(SELECT coalesce(sum(winner_aces), 0) + coalesce(sum(loser_aces), 0)
                  FROM matches WHERE season = s.season)::BIGINT AS total_aces"""

TYPED_FILE_ROWS = f"WITH {SEASON_FILES_CTES} SELECT * FROM file_rows"

SEASON_CONTRIBUTIONS = f"""{_load_files_sql(1991, 2023, filled=False)}
    SELECT season, status,
        (SELECT count(*) FROM tournaments WHERE source_season = s.season) AS n_tournaments,
        (SELECT count(*) FROM players WHERE source_season = s.season) AS n_players,
        (SELECT count(*) FROM rankings WHERE season = s.season) AS n_rankings,
        (SELECT count(*) FROM matches WHERE season = s.season) AS n_matches,
        (SELECT max(birth_year) FROM players WHERE source_season = s.season) AS birth_year,
        coalesce((SELECT sum(height) FROM players WHERE source_season = s.season), 0) total_height,
        coalesce((SELECT sum(points) FROM rankings WHERE season = s.season), 0) AS total_points,
        {_TOTAL_ACES}
    FROM statuses s"""

SEASONS_AFTER_RELOAD = f"""{_load_files_sql(2015, 2021, filled=True)}
    SELECT s.season, coalesce(status, 'untouched') AS status,
        (SELECT count(*) FROM matches WHERE season = s.season) AS n_matches,
        (SELECT count(*) FROM rankings WHERE season = s.season) AS n_rankings,
        (SELECT count(DISTINCT player_id) FROM rankings WHERE season = s.season) AS n_players,
        {_TOTAL_ACES}
    FROM (SELECT season FROM statuses UNION SELECT season FROM stored_matches
          UNION SELECT season FROM stored_rankings) s
    LEFT JOIN statuses ON statuses.season = s.season"""

_STUDY_POINTS = union_all_sql(
    f"""SELECT 'height_aces' AS study, season, '{side}' AS type, height AS x, {side}_aces AS y
        FROM matches JOIN players ON player_id = {side}_id
        UNION ALL SELECT 'first_serve', 0, 'both', {side}_first_serve_in, {side}_first_serve_won
        FROM matches"""
    for side in SIDES
)

FINDINGS_FROM_FILES = f"""{_load_files_sql(1991, 2023, filled=False)},
    points AS (SELECT * FROM ({_STUDY_POINTS}) WHERE x IS NOT NULL AND y IS NOT NULL)
    SELECT study, season, type, {LINEAR_FIT_AGGREGATES} FROM points WHERE study = 'height_aces' GROUP BY 1, 2, 3
    UNION ALL SELECT 'first_serve', 0, 'both', {LINEAR_FIT_AGGREGATES} FROM points WHERE study = 'first_serve'"""

CHECKED_TOURNAMENTS, CHECKED_PLAYERS, CHECKED_RANKINGS, CHECKED_MATCHES = (
    f"""WITH {batches("season_rows")}
        SELECT {STORED_PROJECTIONS[name]},
               CASE WHEN count(*) OVER (PARTITION BY season, {key}) > 1 THEN 'unique'
                    ELSE {first_violation_sql(rules)} END AS broken_rule
        FROM {batch}""" for (name, batch, key), rules in VALIDATION_RULES.items()
)

TOURNAMENTS_AFTER_LOAD = _load_table_sql("tournaments")
PLAYERS_AFTER_LOAD = _load_table_sql("players")
RANKINGS_AFTER_LOAD = _load_table_sql("rankings")
MATCHES_AFTER_LOAD = _load_table_sql("matches")

PLAYERS_WITH_OWN_BIRTH_YEARS = f"""{_load_rows_sql(filled=True, gate="table_name = 'players'")}
    SELECT * REPLACE (CASE WHEN source_season IS NULL THEN birth_year ELSE (
        SELECT try_cast(season - floor(age) AS INT) AS estimate FROM delivered_sides d
        WHERE d.player_id = p.player_id AND season = p.source_season AND age IS NOT NULL
        GROUP BY estimate ORDER BY count(*) DESC, estimate LIMIT 1) END AS birth_year)
    FROM players p"""

REFRESH_COUNTS = _load_rows_sql(filled=True) + union_all_sql(
    f"""(WITH old AS (SELECT COLUMNS(lambda c: c <> '{_IDS.get(name)}') FROM stored_{name}),
              new AS (SELECT COLUMNS(lambda c: c <> 'source_season') FROM {name}),
              same AS (FROM old INTERSECT FROM new)
         SELECT '{name}' AS table_name,
            (SELECT count(*) FROM new ANTI JOIN old USING ({key})) AS n_added,
            (SELECT count(*) FROM old ANTI JOIN new USING ({key})) AS n_removed,
            (SELECT count(*) FROM old JOIN new USING ({key})) - (SELECT count(*) FROM same)
                AS n_changed,
            (SELECT count(*) FROM same) AS n_unchanged,
            (SELECT count(*) FROM new) AS n_after)"""
    for name, key in _KEYS.items()
)

CASCADING_RELOAD_COUNTS = f"""WITH reloaded AS (SELECT * FROM season_rows WHERE season = 2022),
    {batches("reloaded")},
    accepted AS (SELECT season FROM reloaded EXCEPT SELECT season FROM refused),
    t AS (SELECT tourney_id FROM new_tournaments SEMI JOIN accepted USING (season)),
    p AS (SELECT player_id FROM new_players SEMI JOIN accepted USING (season)),
    events AS (
        SELECT 'matches' AS table_name, season, true AS stored,
               season IN (FROM accepted) OR tourney_id IN (FROM t)
                   OR winner_id IN (FROM p) OR loser_id IN (FROM p) AS deleted
        FROM stored_matches
        UNION ALL SELECT 'rankings', season, true,
               season IN (FROM accepted) OR tourney_id IN (FROM t) OR player_id IN (FROM p)
        FROM stored_rankings
        UNION ALL SELECT 'matches', season, false, false FROM new_matches NATURAL JOIN accepted
        UNION ALL SELECT 'rankings', season, false, false FROM new_rankings NATURAL JOIN accepted)
    SELECT table_name, season, count(*) FILTER (stored) AS n_before,
           count(*) FILTER (deleted) AS n_deleted, count(*) FILTER (NOT stored) AS n_inserted,
           count(*) FILTER (NOT deleted) AS n_after
    FROM events GROUP BY 1, 2"""

TOURNAMENT_FACTS = f"""{_load_rows_sql(filled=False)}
    SELECT tourney_id, tourney_name,
        (SELECT count(*) FROM matches WHERE tourney_id = t.tourney_id) AS n_matches,
        (SELECT count(*) FROM rankings WHERE tourney_id = t.tourney_id) AS n_rankings,
        (SELECT count(DISTINCT ioc) FROM rankings JOIN players USING (player_id)
         WHERE tourney_id = t.tourney_id) AS n_countries
    FROM tournaments t"""

APPENDED_MATCHES = f"""WITH {batches("season_rows")},
    sound AS (
        SELECT * FROM raw_matches
        QUALIFY count(*) OVER (PARTITION BY season, tourney_id, match_num) = 1
            AND (winner_id IS NULL OR loser_id IS NULL
                 OR {exceeds_length_sql(tourney_id=255, winner_id=15, loser_id=15, score=255, round=50)}
                 OR {too_large("best_of", "minutes", *MATCH_STATISTICS)}) IS NOT TRUE)
    SELECT * FROM new_matches SEMI JOIN sound USING (season, tourney_id, match_num)
    ANTI JOIN stored_matches USING (season, tourney_id, match_num)"""

_SIDE_MAX_LENGTHS = {
    f"{side}_{name}": limit
    for side in SIDES
    for name, limit in dict(id=15, name=255, hand=5, ioc=5).items()
}

ROW_OUTCOMES = f"""WITH screened AS (
        SELECT *, CASE
            WHEN tourney_id || tourney_name || winner_id || winner_name || winner_ioc
                 || loser_id || loser_name || loser_ioc IS NULL THEN 'required'
            WHEN {exceeds_length_sql(tourney_id=255, tourney_name=255, tourney_level=255, surface=255)}
              OR {exceeds_length_sql(score=255, round=50, **_SIDE_MAX_LENGTHS)} THEN 'length'
            WHEN winner_hand NOT IN ('R', 'L', 'A', 'U')
              OR loser_hand NOT IN ('R', 'L', 'A', 'U') THEN 'hand'
            WHEN {IS_INVALID_DATE} THEN 'date' END AS fault
        FROM season_rows),
    passing AS (SELECT * FROM screened WHERE fault IS NULL),
    {delivered_sides("passing")},
    t AS (SELECT season, tourney_id FROM (SELECT DISTINCT season, {TOURNAMENT_FIELDS} FROM passing)
          GROUP BY ALL HAVING count(*) > 1),
    m AS (SELECT season, tourney_id, match_num FROM (SELECT DISTINCT {MATCH_FIELDS} FROM passing)
          GROUP BY ALL HAVING count(*) > 1),
    p AS (SELECT season, player_id FROM delivered_sides
          GROUP BY ALL HAVING count(DISTINCT (name, hand, height, ioc)) > 1),
    r AS (SELECT season, tourney_id, player_id FROM delivered_sides
          GROUP BY ALL HAVING count(DISTINCT (rank, points)) > 1),
    outcomes AS (
        SELECT season, tourney_id, CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN EXISTS (FROM t WHERE season = s.season AND tourney_id = s.tourney_id)
              OR EXISTS (FROM m WHERE season = s.season AND tourney_id = s.tourney_id
                         AND match_num = s.match_num)
              OR EXISTS (FROM p WHERE season = s.season AND player_id IN (winner_id, loser_id))
              OR EXISTS (FROM r WHERE season = s.season AND tourney_id = s.tourney_id
                         AND player_id IN (winner_id, loser_id)) THEN 'conflict'
            WHEN {too_large("draw_size", "best_of", "minutes")}
              OR {too_large(*MATCH_STATISTICS)} THEN 'range'
            ELSE 'loaded' END AS outcome
        FROM screened s)
    SELECT season, tourney_id, outcome, count(*) AS n_rows FROM outcomes GROUP BY ALL"""

SEASON_END_RANKS = f"""WITH {VALID_RANKING_LISTS_CTE}
    SELECT season, player_id, count(DISTINCT list_date) OVER player AS n_lists,
           min(ranking) OVER player AS best_rank, list_date AS last_date, ranking AS last_rank,
           ranking_points AS last_points
    FROM lists WINDOW player AS (PARTITION BY season, player_id)
    QUALIFY row_number() OVER (PARTITION BY season, player_id
        ORDER BY list_date DESC, ranking, ranking_points DESC NULLS LAST) = 1"""
