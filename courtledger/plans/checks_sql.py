"""DuckDB reference queries for the data quality jobs."""

from string import ascii_lowercase, ascii_uppercase

from courtledger.plans.shared_sql import (
    DELIVERED_SIDES_CTE,
    FILE_FIELDS,
    VALIDATION_RULES,
    MATCH_FIELDS,
    SEASON_FILES_CTES,
    SIDES,
    STATISTICS,
    STORED_SIDES_CTE,
    TOURNAMENT_FIELDS,
    batches,
    parse_date_sql,
    union_all_sql,
    exceeds_length_sql,
)

FILE_AUDIT = f"""WITH {SEASON_FILES_CTES}
    SELECT file_name, season,
        list_filter({sorted(FILE_FIELDS)}, lambda f: NOT list_contains(names, f)) AS lacking_fields,
        list_sort(list_distinct(
            list_filter(names, lambda f: NOT list_contains({list(FILE_FIELDS)}, f)))) extra_fields,
        coalesce(n_lines, 0) AS n_lines, coalesce(n_malformed, 0) AS n_malformed, first_malformed
    FROM files LEFT JOIN (
        SELECT file_name, count(*) AS n_lines, count(*) FILTER (malformed) AS n_malformed,
               min(line_no) FILTER (malformed) AS first_malformed
        FROM data_lines GROUP BY file_name) USING (file_name)"""

LOAD_VIOLATIONS = f"WITH {batches('season_rows')} " + union_all_sql(
    f"""SELECT '{name}' AS table_name, season, '{rule}' AS rule, count(*) AS n_rows
        FROM (SELECT season, {predicate} AS broken FROM {batch}) WHERE broken GROUP BY season"""
    for (name, batch, key), rules in VALIDATION_RULES.items()
    for rule, predicate in {
        **rules,
        "unique": f"count(*) OVER (PARTITION BY season, {key}) > 1",
    }.items()
)


def _unique_rule(*columns: str) -> dict[str, str]:
    return {
        f"unique:{','.join(columns)}": f"count(*) OVER (PARTITION BY {', '.join(columns)}) > 1"
    }


def _required_rules(*columns: str) -> dict[str, str]:
    return {f"required:{name}": f"{name} IS NULL" for name in columns}


def _foreign_key_rules(*columns: str) -> dict[str, str]:
    parents = {"tourney_id": "tourney_id FROM stored_tournaments"}
    return {
        f"foreign_key:{c}": f"{c} NOT IN (SELECT {parents.get(c, 'player_id FROM stored_players')})"
        for c in columns
    }


_KEY_RULES = {
    "tournaments": _unique_rule("tourney_id"),
    "players": _unique_rule("player_id"),
    "rankings": _unique_rule("ranking_id")
    | _unique_rule("season", "tourney_id", "player_id")
    | _required_rules("ranking_id", "season")
    | _foreign_key_rules("tourney_id", "player_id"),
    "matches": _unique_rule("match_id")
    | _unique_rule("season", "tourney_id", "match_num")
    | _required_rules("match_id", "season", "match_num")
    | _foreign_key_rules("tourney_id", "winner_id", "loser_id"),
}

STORED_INTEGRITY = union_all_sql(
    f"""SELECT '{name}' AS table_name, '{rule}' AS rule, count(*) FILTER (broken) AS n_rows
        FROM (SELECT {predicate} AS broken FROM stored_{name})"""
    for (name, _, _), rules in VALIDATION_RULES.items()
    for rule, predicate in (rules | _KEY_RULES[name]).items()
    if not rule.startswith("type:")
)

PRIMARY_KEY_PROBLEMS = f"""WITH {DELIVERED_SIDES_CTE}
    SELECT table_name, season, key_value,
           CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem,
           count(*) AS n_versions
    FROM (SELECT 'tournaments' AS table_name, season, tourney_id AS key_value
          FROM (SELECT DISTINCT season, {TOURNAMENT_FIELDS} FROM season_rows)
          UNION ALL SELECT 'players', season, player_id
          FROM (SELECT DISTINCT season, player_id, name, hand, height, ioc FROM delivered_sides))
    GROUP BY 1, 2, 3 HAVING key_value IS NULL OR count(*) > 1"""

CONFLICTING_NATURAL_KEYS = f"""WITH {DELIVERED_SIDES_CTE}
    SELECT table_name, season, tourney_id, match_num, player_id, count(*) AS n_versions
    FROM (SELECT 'matches' AS table_name, season, tourney_id, match_num, NULL AS player_id
          FROM (SELECT DISTINCT {MATCH_FIELDS} FROM season_rows)
          UNION ALL SELECT 'rankings', season, tourney_id, NULL, player_id
          FROM (SELECT DISTINCT season, tourney_id, player_id, rank, points FROM delivered_sides)
          WHERE player_id IS NOT NULL)
    WHERE tourney_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

_REQUIRED_FIELDS = ["tourney_id", "tourney_name"]
_REQUIRED_FIELDS += [
    f"{side}_{name}" for side in SIDES for name in ("id", "name", "ioc")
]

MISSING_REQUIRED_VALUES = union_all_sql(
    f"""SELECT season, '{name}' AS field_name, count(*) AS n_rows,
               count(*) - count({name}) AS n_null,
               min(match_num) FILTER ({name} IS NULL) AS first_match_num, n_null = 0 AS passed
        FROM season_rows GROUP BY season""" for name in _REQUIRED_FIELDS
)

INVALID_HANDS = f"""WITH {DELIVERED_SIDES_CTE}
    SELECT season, player_id, hand, count(*) AS n_sides FROM delivered_sides
    WHERE hand NOT IN ('R', 'L', 'A', 'U') GROUP BY ALL"""

UNMATCHED_FOREIGN_KEYS = f"""WITH {DELIVERED_SIDES_CTE},
    matches AS (
        SELECT DISTINCT season, tourney_id, match_num, winner_id, loser_id FROM season_rows),
    rankings AS (SELECT DISTINCT season, tourney_id, player_id FROM delivered_sides)
    """ + union_all_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
               count(*) AS n_rows, min(season) AS first_season
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent})
        GROUP BY {column}"""
    for table, column, parent in (
        ("matches", "tourney_id", "tourney_id FROM stored_tournaments"),
        ("matches", "winner_id", "player_id FROM stored_players"),
        ("matches", "loser_id", "player_id FROM stored_players"),
        ("rankings", "tourney_id", "tourney_id FROM stored_tournaments"),
        ("rankings", "player_id", "player_id FROM stored_players"),
    )
)

_MAX_LENGTHS = {
    **dict(
        tourney_id=255,
        tourney_name=255,
        tourney_level=255,
        surface=255,
        score=255,
        round=50,
    ),
    **dict(winner_id=15, winner_name=255, winner_hand=5, winner_ioc=5),
    **dict(loser_id=15, loser_name=255, loser_hand=5, loser_ioc=5),
}

LENGTH_VIOLATIONS = union_all_sql(
    f"""SELECT season, '{name}' AS field_name, {name} AS field_value,
               length(rtrim({name}, ' '))::INT AS actual_length, {limit} AS max_length,
               count(*) AS n_rows
        FROM season_rows WHERE {exceeds_length_sql(**{name: limit})} GROUP BY season, {name}"""
    for name, limit in _MAX_LENGTHS.items()
)

TOURNAMENT_DATE_CHECKS = f"""
    SELECT DISTINCT season, tourney_id, tourney_date AS date_text,
           {parse_date_sql("tourney_date")} AS start_date,
           CASE WHEN tourney_date IS NULL THEN 'missing' WHEN start_date IS NULL THEN 'invalid'
                WHEN year(start_date) <> season THEN 'other_year' ELSE 'ok' END AS status
    FROM season_rows"""

DISTINCT_ROWS = "SELECT *, count(*) AS n_copies FROM season_rows GROUP BY ALL"

INVALID_STATISTICS = f"WITH {STORED_SIDES_CTE} " + union_all_sql(
    f"SELECT match_id, type, '{rule}' AS rule_name, player_id FROM sides WHERE {predicate}"
    for rule, predicate in {
        "negative": " OR ".join(f"{name} < 0" for name in STATISTICS.values()),
        "first_in": "first_serve_in > serve_points",
        "first_won": "first_serve_won > first_serve_in",
        "second_won": "second_serve_won::BIGINT + first_serve_in > serve_points",
        "aces": "aces > serve_points",
        "break_points": "break_points_saved > break_points_faced",
    }.items()
)

COVERAGE = f"""WITH {STORED_SIDES_CTE}
    SELECT ['level', 'season', NULL, 'all'][grouping(season, tourney_level) + 1] AS scope,
           season, tourney_level, count(*) AS n_sides,
           count(0::BIGINT + {" + ".join(STATISTICS.values())}) AS n_complete,
           count(aces + height) AS n_height_aces,
           count(first_serve_in::BIGINT + first_serve_won) AS n_first_serve, count(rank) AS n_ranked
    FROM sides JOIN stored_tournaments USING (tourney_id) LEFT JOIN stored_players USING (player_id)
    LEFT JOIN stored_rankings USING (season, tourney_id, player_id)
    GROUP BY ROLLUP (season, tourney_level)"""

REGISTER_RECONCILIATION = f"""WITH register AS (
        SELECT *, count(*) OVER (PARTITION BY player_id) AS versions
        FROM (SELECT DISTINCT * FROM player_register WHERE player_id IS NOT NULL)),
    compared AS (
        SELECT player_id, list_filter([
                CASE WHEN abs(birth_year - year({parse_date_sql("birth_date")})) > 1
                     THEN 'birth_year' END,
                CASE WHEN p.hand <> r.hand THEN 'hand' END,
                CASE WHEN p.height <> r.height THEN 'height' END,
                CASE WHEN ioc <> country_code THEN 'ioc' END
            ], lambda c: c IS NOT NULL) AS differing,
            CASE WHEN name IS NULL THEN 'register_only' WHEN versions IS NULL THEN 'stored_only'
                 WHEN versions > 1 THEN 'ambiguous' WHEN len(differing) > 0 THEN 'differs'
                 ELSE 'agrees' END AS status
        FROM stored_players p FULL JOIN register r USING (player_id))
    SELECT DISTINCT player_id, status,
           CASE WHEN status = 'differs' THEN differing ELSE [] END AS differing_columns
    FROM compared"""

# DuckDB's levenshtein counts bytes, so each pair's code points are first mapped to single bytes.
DUPLICATE_CANDIDATES = f"""WITH people AS (
        SELECT player_id, birth_date, country_code, string_split(translate(
                   trim(first_name, ' ') || ' ' || trim(last_name, ' '),
                   '{ascii_uppercase}', '{ascii_lowercase}'), '') AS letters
        FROM player_register WHERE {parse_date_sql("birth_date")} IS NOT NULL),
    pairs AS (
        SELECT a.player_id AS player_a, b.player_id AS player_b, a.letters AS one,
               b.letters AS other, list_distinct(a.letters || b.letters) AS alphabet
        FROM people a JOIN people b USING (birth_date, country_code)
        WHERE a.player_id < b.player_id)
    SELECT player_a, player_b, min(levenshtein(
        array_to_string(list_transform(one, lambda c: chr(list_position(alphabet, c))), ''),
        array_to_string(list_transform(other, lambda c: chr(list_position(alphabet, c))), '')
        ))::INT AS distance
    FROM pairs GROUP BY ALL HAVING distance <= 2"""
