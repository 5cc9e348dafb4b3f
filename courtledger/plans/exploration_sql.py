"""DuckDB reference queries for the join and profiling jobs."""

from courtledger.plans.shared_sql import (
    MATCH_STATISTICS,
    SIDES,
    STORED_SIDES_CTE,
    pearson_sql,
    union_all_sql,
)
from courtledger.plans.studies_sql import FIRST_SERVE_LINE, HEIGHT_LINES

_PLAYER_TYPES = dict(
    name="string", hand="string", height="double", ioc="string", birth_year="int"
)
_TYPES = {
    **dict(
        tourney_name="string",
        tourney_level="string",
        tourney_date="date",
        surface="string",
    ),
    **dict(draw_size="int", season="int"),
    **{
        f"{side}_{name}": dtype
        for side in SIDES
        for name, dtype in _PLAYER_TYPES.items()
    },
    **dict(score="string", best_of="int", round="string", minutes="int"),
    **dict.fromkeys(MATCH_STATISTICS.values(), "int"),
    **{f"{side}_{name}": "double" for side in SIDES for name in ("rank", "points")},
}
_NUMERIC = [name for name, dtype in _TYPES.items() if dtype in ("int", "double")]

_SIDE_JOINS = " ".join(
    f"""JOIN (SELECT player_id AS {side}_id,
                     {", ".join(f"{name} AS {side}_{name}" for name in _PLAYER_TYPES)}
              FROM stored_players) USING ({side}_id)
        LEFT JOIN (SELECT season, tourney_id, player_id AS {side}_id, rank AS {side}_rank,
                          points AS {side}_points
                   FROM stored_rankings) USING (season, tourney_id, {side}_id)"""
    for side in SIDES
)

JOINED_MATCHES = f"""SELECT {", ".join(_TYPES)}
    FROM stored_matches JOIN stored_tournaments USING (tourney_id) {_SIDE_JOINS}
    ORDER BY tourney_date NULLS LAST, match_num, match_id"""

_WITH_DETAIL = f"WITH detail AS MATERIALIZED ({JOINED_MATCHES}) "

NUMBERED_MATCHES = """
    SELECT row_number() OVER (ORDER BY tourney_date NULLS LAST, match_num, tourney_id, season)
               AS position,
           match_id, tourney_date, match_num, tourney_id, season
    FROM stored_matches JOIN stored_tournaments USING (tourney_id)"""

PLAYER_SIDES = f"WITH {STORED_SIDES_CTE} SELECT * FROM sides"

SET_SCORES = r"""WITH pieces AS (
        SELECT match_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place,
               list_contains(string_split(lower(score), ' '), 'ret') AS retired
        FROM (SELECT match_id, score, string_split(score, ' ') AS parts FROM stored_matches))
    SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY place)::INT AS set_no,
           numbers[1]::INT AS winner_games, numbers[2]::INT AS loser_games,
           numbers[3]::INT AS tiebreak_points, retired
    FROM (SELECT *, regexp_extract_all(piece, '[0-9]+') AS numbers FROM pieces
          WHERE regexp_full_match(piece, '[0-9]{1,2}-[0-9]{1,2}(\([0-9]{1,2}\))?'))"""

COLUMN_PROFILE = _WITH_DETAIL + union_all_sql(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{dtype}' AS data_type,
               '{"numeric" if name in _NUMERIC else "categorical"}' AS kind,
               count(*) AS n_rows, count({name}) AS n_present FROM detail"""
    for position, (name, dtype) in enumerate(_TYPES.items())
)

NUMERIC_SUMMARY = _WITH_DETAIL + union_all_sql(
    f"""SELECT '{name}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
               min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
               quantile_cont(v, 0.75) AS q75, max(v) AS max_value
        FROM (SELECT {name}::DOUBLE AS v FROM detail)"""
    for name in _NUMERIC
)

CATEGORICAL_SUMMARY = _WITH_DETAIL + union_all_sql(
    f"""SELECT '{name}' AS column_name, coalesce(sum(times), 0)::BIGINT AS n,
               count(*) AS n_distinct, first(v ORDER BY times DESC, v) AS top_value,
               max(times) AS top_count
        FROM (SELECT {name}::VARCHAR AS v, count(*) AS times FROM detail
              WHERE {name} IS NOT NULL GROUP BY v)"""
    for name in _TYPES
    if name not in _NUMERIC
)

_CORRELATIONS = f"""{_WITH_DETAIL},
    vectors AS (SELECT [{", ".join(_NUMERIC)}]::DOUBLE[] AS cells FROM detail UNION ALL SELECT []),
    firsts AS (SELECT cells, unnest({_NUMERIC}) AS column_a, unnest(cells) AS x FROM vectors),
    pairs AS (SELECT column_a, x, unnest({_NUMERIC}) AS column_b, unnest(cells) AS y FROM firsts),
    correlations AS (
        SELECT column_a, column_b, count(x + y) AS n, {pearson_sql("x", "y")} AS r
        FROM pairs GROUP BY column_a, column_b)"""

CORRELATION_CELLS = f"""{_CORRELATIONS}
    SELECT *, (r - min(r) OVER ()) / nullif(max(r) OVER () - min(r) OVER (), 0) AS shade
    FROM correlations"""

CORRELATION_SQUARE = f"""{_CORRELATIONS}
    SELECT column_a AS column_name,
           {", ".join(f"max(r) FILTER (column_b = '{name}') AS {name}" for name in _NUMERIC)}
    FROM correlations GROUP BY column_a"""

REPORT_CONTENTS = union_all_sql(
    f"""SELECT '{name}' AS result_name, count(*) AS n_rows, {n_columns} AS n_columns,
               coalesce({value_count_sql}, 0)::BIGINT AS n_values FROM ({query})"""
    for name, query, n_columns, value_count_sql in (
        (
            "match_detail",
            JOINED_MATCHES,
            42,
            " + ".join(f"count({name})" for name in _TYPES),
        ),
        ("profile_columns", COLUMN_PROFILE, 6, "sum(n_present)"),
        ("describe_numeric", NUMERIC_SUMMARY, 9, "sum(n)"),
        ("describe_categorical", CATEGORICAL_SUMMARY, 5, "sum(n)"),
        ("correlation_matrix", CORRELATION_CELLS, 5, "sum(n)"),
        ("height_vs_aces", HEIGHT_LINES, 6, "sum(n)"),
        ("first_serve_effect", FIRST_SERVE_LINE, 4, "sum(n)"),
    )
)
