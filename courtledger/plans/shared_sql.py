"""DuckDB SQL fragments shared by the reference queries.

They are independent of the Spark code, so tests can cross-check the two implementations.
"""

SIDES = ("winner", "loser")

# Serve statistics: source header name -> stored column name.
STATISTICS = {
    "ace": "aces",
    "df": "double_faults",
    "svpt": "serve_points",
    "1stIn": "first_serve_in",
    "1stWon": "first_serve_won",
    "2ndWon": "second_serve_won",
    "SvGms": "service_games",
    "bpSaved": "break_points_saved",
    "bpFaced": "break_points_faced",
}
MATCH_STATISTICS = {
    f"{side[0]}_{source}": f"{side}_{name}"
    for side in SIDES
    for source, name in STATISTICS.items()
}
MATCH_FIELDS = (
    "season, tourney_id, match_num, winner_id, loser_id, score, best_of, round, minutes, "
    + ", ".join(MATCH_STATISTICS).lower()
)
TOURNAMENT_FIELDS = (
    "tourney_id, tourney_name, tourney_level, tourney_date, surface, draw_size"
)

# Season file fields: name -> 1 if numeric, otherwise 0.
_PLAYER_FIELDS = dict(id=0, seed=1, entry=0, name=0, hand=0, ht=1, ioc=0, age=1)
FILE_FIELDS = {
    **dict(tourney_id=0, tourney_name=0, surface=0, draw_size=1, tourney_level=0),
    **dict(tourney_date=0, match_num=1),
    **{
        f"{side}_{name}": numeric
        for side in SIDES
        for name, numeric in _PLAYER_FIELDS.items()
    },
    **dict(score=0, best_of=1, round=0, minutes=1),
    **dict.fromkeys(MATCH_STATISTICS, 1),
    **{f"{side}_{name}": 1 for side in SIDES for name in ("rank", "rank_points")},
}


def union_all_sql(selects) -> str:
    return "\nUNION ALL\n".join(selects)


def parse_date_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') AND {column} >= '0001'
               THEN try_strptime({column}, '%Y%m%d')::DATE END"""


def pearson_sql(x: str, y: str) -> str:
    valid = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = (
        f"min({x}) {valid} < max({x}) {valid} AND min({y}) {valid} < max({y}) {valid}"
    )
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


LINEAR_FIT_AGGREGATES = f"""count(*) AS n,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    {pearson_sql("x", "y")} AS r"""

STORED_SIDES_CTE = "sides AS ({})".format(
    union_all_sql(f"""SELECT match_id, '{side}' AS type, season, tourney_id,
                   {side}_id AS player_id, {opponent}_id AS opponent_id,
                   {", ".join(f"{side}_{name} AS {name}" for name in STATISTICS.values())}
            FROM stored_matches""" for side, opponent in (SIDES, SIDES[::-1]))
)


def delivered_sides(source_table: str) -> str:
    selects = (
        f"""SELECT season, tourney_id, {side}_id AS player_id, {side}_name AS name,
                   {side}_hand AS hand, {side}_ht AS height, {side}_ioc AS ioc, {side}_age AS age,
                   {side}_rank AS rank, {side}_rank_points AS points
            FROM {source_table}""" for side in SIDES
    )
    return f"delivered_sides AS ({union_all_sql(selects)})"


DELIVERED_SIDES_CTE = delivered_sides("season_rows")

VALID_RANKING_LISTS_CTE = f"""lists AS (
    SELECT *, {parse_date_sql("ranking_date")} AS list_date FROM ranking_lists
    WHERE player_id IS NOT NULL AND ranking IS NOT NULL AND list_date IS NOT NULL)"""


def exceeds_length_sql(**limits: int) -> str:
    return " OR ".join(
        f"length(rtrim({name}, ' ')) > {limit}" for name, limit in limits.items()
    )


def too_large(*columns: str) -> str:
    return " OR ".join(
        f"round({name}) NOT BETWEEN -2147483648 AND 2147483647" for name in columns
    )


IS_INVALID_DATE = (
    f"(tourney_date IS NOT NULL AND {parse_date_sql('tourney_date')} IS NULL)"
)


def _text_rules(name: str, max_length: int, required: bool = False) -> dict[str, str]:
    not_null_rule = {f"required:{name}": f"{name} IS NULL"} if required else {}
    return {**not_null_rule, f"length:{name}": exceeds_length_sql(**{name: max_length})}


# (table, batch CTE, unique key within a season) -> row validation rules in column order.
VALIDATION_RULES = {
    ("tournaments", "raw_tournaments", "tourney_id"): {
        **_text_rules("tourney_id", 255, required=True),
        **_text_rules("tourney_name", 255, required=True),
        **_text_rules("tourney_level", 255),
        "type:tourney_date": IS_INVALID_DATE,
        **_text_rules("surface", 255),
        "type:draw_size": too_large("draw_size"),
    },
    ("players", "new_players", "player_id"): {
        **_text_rules("player_id", 15, required=True),
        **_text_rules("name", 255, required=True),
        **_text_rules("hand", 5),
        "domain:hand": "hand NOT IN ('R', 'L', 'A', 'U')",
        **_text_rules("ioc", 5, required=True),
    },
    ("rankings", "new_rankings", "tourney_id, player_id"): {
        **_text_rules("tourney_id", 255, required=True),
        **_text_rules("player_id", 15, required=True),
    },
    ("matches", "raw_matches", "tourney_id, match_num"): {
        **_text_rules("tourney_id", 255, required=True),
        **_text_rules("winner_id", 15, required=True),
        **_text_rules("loser_id", 15, required=True),
        **_text_rules("score", 255),
        "type:best_of": too_large("best_of"),
        **_text_rules("round", 50),
        "type:minutes": too_large("minutes"),
        **{
            f"type:{target}": too_large(source)
            for source, target in MATCH_STATISTICS.items()
        },
    },
}


def first_violation_sql(rules: dict[str, str]) -> str:
    return (
        "CASE "
        + " ".join(f"WHEN {sql} THEN '{rule}'" for rule, sql in rules.items())
        + " END"
    )


_REJECTED_SEASONS = union_all_sql(
    f"""SELECT '{name}' AS table_name, season FROM {batch}
        QUALIFY count(*) OVER (PARTITION BY season, {key}) > 1
            OR {first_violation_sql(rules)} IS NOT NULL"""
    for (name, batch, key), rules in VALIDATION_RULES.items()
)

# Projections that rename and cast raw batch columns to the stored schema.
STORED_PROJECTIONS = {
    "tournaments": f"""* REPLACE ({parse_date_sql("tourney_date")} AS tourney_date,
                                  try_cast(round(draw_size) AS INT) AS draw_size)""",
    "players": "*",
    "rankings": "*",
    "matches": """season, tourney_id, match_num, winner_id, loser_id, score,
        try_cast(round(best_of) AS INT) AS best_of, round,
        try_cast(round(minutes) AS INT) AS minutes, """
    + ", ".join(
        f"try_cast(round({src}) AS INT) AS {dst}"
        for src, dst in MATCH_STATISTICS.items()
    ),
}


def batches(source_table: str) -> str:
    """Build CTEs for the four table batches (``new_<table>``) and rejected seasons (``refused``)."""
    return f"""{delivered_sides(source_table)},
    raw_tournaments AS (SELECT DISTINCT season, {TOURNAMENT_FIELDS} FROM {source_table}),
    raw_matches AS (SELECT DISTINCT {MATCH_FIELDS} FROM {source_table}),
    birth_years AS (
        SELECT season, try_cast(season - floor(age) AS INT) AS birth_year FROM delivered_sides
        WHERE age IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, birth_year) = 1),
    new_tournaments AS (SELECT {STORED_PROJECTIONS["tournaments"]} FROM raw_tournaments),
    new_players AS (
        SELECT DISTINCT season, player_id, name, hand, height, ioc, birth_year
        FROM delivered_sides LEFT JOIN birth_years USING (season)),
    new_rankings AS (
        SELECT DISTINCT season, tourney_id, player_id, rank, points FROM delivered_sides),
    new_matches AS (SELECT {STORED_PROJECTIONS["matches"]} FROM raw_matches),
    refused AS ({_REJECTED_SEASONS})"""


# Field values that are parsed as NULL.
_NULL_TOKENS = """['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']"""
_CELLS = """list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END)"""
_TEXT_COLUMNS = ", ".join(
    f"cells[list_position(names, '{f}')] AS {f.lower()}" for f in FILE_FIELDS
)
_HAS_INVALID_NUMBER = " OR ".join(
    rf"NOT regexp_full_match({name}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    for name, numeric in FILE_FIELDS.items()
    if numeric
)
_NUMERIC_CASTS = ", ".join(
    f"try_cast({name} AS {'BIGINT' if name == 'match_num' else 'DOUBLE'}) AS {name.lower()}"
    for name, numeric in FILE_FIELDS.items()
    if numeric
)

SEASON_FILES_CTES = rf"""files AS (
        SELECT file_name, {_CELLS} AS names,
               try_cast(regexp_extract(file_name, '(?:^|/)tour_matches_([0-9]{{4}})\.csv$', 1)
                        AS INT) AS season
        FROM season_lines WHERE line_no = 1),
    split_lines AS (
        SELECT *, list_transform({_CELLS}, lambda cell:
                      CASE WHEN NOT list_contains({_NULL_TOKENS}, cell) THEN cell END) AS cells
        FROM season_lines JOIN files USING (file_name) WHERE line_no > 1 AND line_text <> ''),
    bound_lines AS (
        SELECT file_name, season, line_no, {_TEXT_COLUMNS},
               NOT list_has_all(names, {list(FILE_FIELDS)}) OR len(cells) > len(names)
                   OR len(regexp_extract_all(line_text, '"')) & 1 = 1 AS misshapen
        FROM split_lines),
    data_lines AS MATERIALIZED (
        SELECT * EXCLUDE (misshapen),
               coalesce(misshapen OR {_HAS_INVALID_NUMBER} OR {IS_INVALID_DATE} OR match_num IS NULL
                        OR regexp_matches(match_num, '\.[0-9]*[1-9]'), false) AS malformed
        FROM bound_lines),
    file_rows AS (
        SELECT * EXCLUDE (line_no, malformed)
                 REPLACE ({parse_date_sql("tourney_date")} AS tourney_date, {_NUMERIC_CASTS})
        FROM data_lines WHERE NOT malformed AND season BETWEEN 1991 AND 2023)"""
