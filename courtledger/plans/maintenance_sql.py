"""DuckDB reference queries for the maintenance jobs."""

from courtledger.plans.shared_sql import (
    DELIVERED_SIDES_CTE,
    MATCH_STATISTICS,
    batches,
    union_all_sql,
    exceeds_length_sql,
)

_COLUMN_COUNTS = {"tournaments": 6, "players": 6, "matches": 28, "rankings": 6}

WAREHOUSE_STAGES = union_all_sql(
    f"""SELECT 'created' AS stage, '{name}' AS table_name, true AS table_exists,
               {n_columns} AS n_columns, 0::BIGINT AS n_rows
        UNION ALL SELECT 'filled', '{name}', true, {n_columns}, count(*) FROM stored_{name}
        UNION ALL SELECT 'created_again', '{name}', true, {n_columns}, count(*) FROM stored_{name}
        UNION ALL SELECT 'dropped', '{name}', false, NULL, NULL"""
    for name, n_columns in _COLUMN_COUNTS.items()
)

TITLES_BY_COUNTRY = """
    SELECT ioc, surface, count(*) AS n_titles, count(DISTINCT winner_id) AS n_champions,
           min(season) AS first_season, max(season) AS last_season
    FROM stored_matches JOIN stored_tournaments USING (tourney_id)
    JOIN stored_players ON player_id = winner_id
    WHERE round = 'F' GROUP BY ALL"""

SEASONS_AFTER_DELETION = union_all_sql(
    f"""SELECT '{name}' AS table_name, season, count(*) AS n_before,
               count(*) FILTER (season <> 2021) AS n_after,
               min({id_col}) FILTER (season <> 2021) AS min_id,
               max({id_col}) FILTER (season <> 2021) AS max_id
        FROM stored_{name} GROUP BY season"""
    for name, id_col in (("matches", "match_id"), ("rankings", "ranking_id"))
)

DELETED_ROWS = """
    WITH t AS (SELECT tourney_id FROM stored_tournaments
               INTERSECT SELECT removed_id FROM removal_keys WHERE kind = 'tournament'),
         p AS (SELECT player_id FROM stored_players
               INTERSECT SELECT removed_id FROM removal_keys WHERE kind = 'player')
    SELECT * FROM (
        SELECT 'tournaments' AS table_name, tourney_id AS row_id, 'listed' AS cause FROM t
        UNION ALL SELECT 'players', player_id, 'listed' FROM p
        UNION ALL SELECT 'matches', match_id::VARCHAR, CASE
            WHEN tourney_id IN (FROM t) THEN 'tourney_id'
            WHEN winner_id IN (FROM p) THEN 'winner_id'
            WHEN loser_id IN (FROM p) THEN 'loser_id' END FROM stored_matches
        UNION ALL SELECT 'rankings', ranking_id::VARCHAR, CASE
            WHEN tourney_id IN (FROM t) THEN 'tourney_id'
            WHEN player_id IN (FROM p) THEN 'player_id' END FROM stored_rankings)
    WHERE cause IS NOT NULL"""

DETERMINISTIC_IDS = f"""WITH {DELIVERED_SIDES_CTE},
    natural_keys AS (
        SELECT 'matches' AS table_name, season, tourney_id, match_num, NULL AS player_id
        FROM season_rows
        UNION SELECT 'rankings', season, tourney_id, NULL, player_id FROM delivered_sides
        WHERE player_id IS NOT NULL)
    SELECT table_name,
           season * 10000000000 + row_number() OVER (PARTITION BY table_name, season
               ORDER BY tourney_id, match_num, player_id) AS surrogate_id,
           season, tourney_id, match_num, player_id
    FROM natural_keys WHERE tourney_id IS NOT NULL"""

_MATCH_DETAILS = ["winner_id", "loser_id", "score", "best_of", "round", "minutes"]
_DIFFERENCES = ", ".join(
    f"CASE WHEN new.{name} IS DISTINCT FROM old.{name} THEN '{name}' END"
    for name in sorted([*_MATCH_DETAILS, *MATCH_STATISTICS.values()])
)

RELOAD_CHANGES = f"""WITH {batches("season_rows")},
    new AS (SELECT *, count(*) OVER (PARTITION BY season, tourney_id, match_num) AS versions
            FROM new_matches WHERE tourney_id IS NOT NULL),
    old AS (SELECT * FROM stored_matches WHERE season IN (SELECT season FROM season_rows)),
    paired AS (
        SELECT season, tourney_id, match_num, match_id,
               list_filter([{_DIFFERENCES}], lambda name: name IS NOT NULL) AS differing,
               CASE WHEN versions > 1 THEN 'conflict' WHEN match_id IS NULL THEN 'added'
                    WHEN versions IS NULL THEN 'removed' WHEN len(differing) > 0 THEN 'changed'
               END AS change
        FROM new FULL JOIN old USING (season, tourney_id, match_num))
    SELECT DISTINCT season, tourney_id, match_num, change, match_id,
           CASE WHEN change = 'changed' THEN differing ELSE [] END AS changed_columns
    FROM paired WHERE change IS NOT NULL"""

MIRRORED_SEASONS = """
    SELECT m.season, count(*) AS n_matches, count(rank) AS n_ranked_winners,
           min(tourney_date) AS first_date, max(height) AS tallest_winner,
           sum(winner_aces)::BIGINT AS winner_aces
    FROM stored_matches m JOIN stored_tournaments USING (tourney_id)
    JOIN stored_players p ON p.player_id = winner_id
    LEFT JOIN stored_rankings r
        ON r.season = m.season AND r.tourney_id = m.tourney_id AND r.player_id = winner_id
    GROUP BY m.season"""


def _repair_ctes(
    name: str, pk: str, natural_key: str, is_invalid: str, **foreign_keys: str
) -> str:
    dedup_columns = "*" if pk == natural_key else f"* EXCLUDE ({pk})"
    is_orphan = " OR ".join(
        f"{column} NOT IN (SELECT row_id FROM {parent_table} WHERE outcome = 'kept')"
        for column, parent_table in foreign_keys.items()
    )
    return f"""ranked_{name} AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY content ORDER BY {pk}) AS nth
        FROM (SELECT *, struct_pack(*COLUMNS({dedup_columns})) AS content
              FROM damaged_{name} WHERE ({is_invalid}) IS NOT TRUE)),
    {name} AS (
        SELECT {pk}::VARCHAR AS row_id, 'invalid' AS outcome FROM damaged_{name} WHERE {is_invalid}
        UNION ALL SELECT {pk}::VARCHAR, 'repeat' FROM ranked_{name} WHERE nth > 1
        UNION ALL SELECT {pk}::VARCHAR, CASE
            WHEN count(*) OVER (PARTITION BY {pk}) > 1
              OR count(*) OVER (PARTITION BY {natural_key}) > 1 THEN 'conflict'
            WHEN {is_orphan or "false"} THEN 'orphan' ELSE 'kept' END
        FROM ranked_{name} WHERE nth = 1)"""


_REPAIR_CTES = (
    _repair_ctes(
        "tournaments",
        "tourney_id",
        "tourney_id",
        "tourney_id || tourney_name IS NULL OR "
        + exceeds_length_sql(
            tourney_id=255, tourney_name=255, tourney_level=255, surface=255
        ),
    ),
    _repair_ctes(
        "players",
        "player_id",
        "player_id",
        "player_id || name || ioc IS NULL OR hand NOT IN ('R', 'L', 'A', 'U') OR "
        + exceeds_length_sql(player_id=15, name=255, ioc=5),
    ),
    _repair_ctes(
        "matches",
        "match_id",
        "season, tourney_id, match_num",
        "tourney_id || match_id || season || match_num || winner_id || loser_id IS NULL OR "
        + exceeds_length_sql(
            tourney_id=255, winner_id=15, loser_id=15, score=255, round=50
        ),
        tourney_id="tournaments",
        winner_id="players",
        loser_id="players",
    ),
    _repair_ctes(
        "rankings",
        "ranking_id",
        "season, tourney_id, player_id",
        "tourney_id || ranking_id || season || player_id IS NULL OR "
        + exceeds_length_sql(tourney_id=255, player_id=15),
        tourney_id="tournaments",
        player_id="players",
    ),
)

REPAIR_OUTCOMES = f"WITH {', '.join(_REPAIR_CTES)} " + union_all_sql(
    f"SELECT '{name}' AS table_name, row_id, outcome, count(*) AS n_rows FROM {name} GROUP BY ALL"
    for name in _COLUMN_COUNTS
)
