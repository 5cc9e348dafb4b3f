"""DuckDB reference queries for the serve studies and their follow-up analyses."""

from courtledger.plans.shared_sql import (
    DELIVERED_SIDES_CTE,
    LINEAR_FIT_AGGREGATES,
    STORED_SIDES_CTE,
    pearson_sql,
    union_all_sql,
)

_POINTS_CTES = f"""WITH {STORED_SIDES_CTE},
    height_points AS (
        SELECT match_id, player_id, season, type, height AS x, aces AS y
        FROM sides JOIN stored_players USING (player_id) WHERE x IS NOT NULL AND y IS NOT NULL),
    serve_points AS (
        SELECT 0 AS season, 'both' AS type, first_serve_in::DOUBLE AS x, first_serve_won AS y
        FROM sides WHERE x IS NOT NULL AND y IS NOT NULL)"""

HEIGHT_SIDES = f"""{_POINTS_CTES}
    SELECT match_id, type, season, x AS height, y AS aces FROM height_points"""

HEIGHT_LINES = f"""{_POINTS_CTES}
    SELECT * EXCLUDE (r), r * r AS r2
    FROM (SELECT season, type, {LINEAR_FIT_AGGREGATES} FROM height_points GROUP BY season, type)"""

FIRST_SERVE_LINE = f"{_POINTS_CTES} SELECT {LINEAR_FIT_AGGREGATES} FROM serve_points"


def _confidence_band_sql(points_cte: str, margin: float, keys: str) -> str:
    return f"""{_POINTS_CTES},
    fits AS (
        SELECT season, type, {LINEAR_FIT_AGGREGATES}, avg(x) AS m, regr_sxx(y, x) AS s, min(x) AS low,
               max(x) - min(x) AS span
        FROM {points_cte} GROUP BY season, type HAVING count(DISTINCT x) > 1),
    grid AS (
        SELECT *, low - {margin} * span + (1 + 2 * {margin}) * span * step / 99 AS x0
        FROM (SELECT *, unnest(range(100))::INT AS step FROM fits)),
    band AS (
        SELECT season, type, step, x0, any_value(intercept + slope * x0) AS fitted,
               CASE WHEN count(*) >= 3 THEN 1.959964 * sqrt(sum(pow(
                   (y - intercept - slope * x) * (1 / n + (x0 - m) * (x - m) / s), 2))) END AS reach
        FROM grid JOIN {points_cte} USING (season, type) GROUP BY season, type, step, x0)
    SELECT {keys} step, x0, fitted, fitted - reach AS lower, fitted + reach AS upper FROM band"""


HEIGHT_BAND = _confidence_band_sql("height_points", 0, "season, type,")
FIRST_SERVE_BAND = _confidence_band_sql("serve_points", 0.05, "")

_REFIT_ITERATIONS = ", ".join(f"""line{iteration + 1} AS MATERIALIZED (
        SELECT season, type, count(*) AS n,
               sum(w * (x - mx) * (y - my)) / sum(w * (x - mx) * (x - mx)) AS slope,
               any_value(my) - slope * any_value(mx) AS intercept
        FROM (SELECT *, sum(w * x) OVER panel / sum(w) OVER panel AS mx,
                     sum(w * y) OVER panel / sum(w) OVER panel AS my
              FROM (SELECT season, type, x, y, 5 / greatest(5, abs(y - intercept - slope * x)) AS w
                    FROM height_points JOIN line{iteration} USING (season, type))
              WINDOW panel AS (PARTITION BY season, type))
        GROUP BY season, type)""" for iteration in range(10))

ROBUST_HEIGHT_LINES = f"""{_POINTS_CTES},
    line0 AS (
        SELECT season, type, {LINEAR_FIT_AGGREGATES} FROM height_points GROUP BY 1, 2 HAVING slope IS NOT NULL),
    {_REFIT_ITERATIONS} SELECT * FROM line10"""

ACES_VS_EXPECTED = f"""{_POINTS_CTES},
    fits AS (SELECT season, type, {LINEAR_FIT_AGGREGATES}, avg(y) AS mean FROM height_points GROUP BY 1, 2)
    SELECT player_id, x AS height, count(*) AS n_sides, sum(y)::BIGINT AS total_aces,
           sum(coalesce(intercept + slope * x, mean)) AS expected_aces
    FROM height_points JOIN fits USING (season, type) GROUP BY 1, 2"""

_MARGINALS_CTES = f"""{_POINTS_CTES}, margins AS (
    SELECT 'first_serve_in' AS column_name, x AS v FROM serve_points
    UNION ALL SELECT 'first_serve_won', y FROM serve_points)"""

FIRST_SERVE_HISTOGRAMS = f"""{_MARGINALS_CTES},
    layout AS (
        SELECT column_name, min(v) AS low, max(v) - min(v) AS span,
               quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
               CASE WHEN span = 0 THEN 1 ELSE ceil(greatest(
                   log2(count(*)) + 1, span * cbrt(count(*)) / nullif(2 * iqr, 0))) END::INT AS k
        FROM margins GROUP BY column_name),
    bins AS (SELECT *, unnest(range(k))::INT AS bin FROM layout)
    SELECT column_name, bin, low + bin * span / k AS low_edge,
           low + (bin + 1) * span / k AS high_edge,
           (SELECT count(*) FROM margins m WHERE m.column_name = b.column_name
                AND (v - low) * k >= bin * span
                AND ((v - low) * k < (bin + 1) * span OR bin = k - 1)) AS n_sides
    FROM bins b"""

FIRST_SERVE_DENSITIES = f"""{_MARGINALS_CTES},
    grid AS (
        SELECT *, low + span * step / 199 AS x0 FROM (
            SELECT column_name, min(v) AS low, max(v) - min(v) AS span,
                   stddev_samp(v) * pow(count(*), -0.2) AS h, unnest(range(200))::INT AS step
            FROM margins GROUP BY column_name HAVING count(DISTINCT v) > 1)),
    curves AS (
        SELECT column_name, step, x0,
               avg(exp(-pow((x0 - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS estimate
        FROM grid JOIN margins USING (column_name) GROUP BY ALL)
    SELECT column_name, step, x0, CASE WHEN estimate < 1e-100 THEN 0 ELSE estimate END AS density
    FROM curves"""

WEIGHTED_POINTS = _POINTS_CTES + union_all_sql(
    f"SELECT '{study}' AS study, season, type, x, y, count(*) AS n_sides FROM {points_cte} GROUP BY ALL"
    for study, points_cte in (
        ("height_aces", "height_points"),
        ("first_serve", "serve_points"),
    )
)

CORRELATIONS_BY_SEASON = """WITH joined AS (
    SELECT *, height AS winner_height FROM stored_matches
    JOIN stored_tournaments USING (tourney_id) JOIN stored_players ON player_id = winner_id)
    """ + union_all_sql(
    f"""SELECT season, '{a}' AS column_a, '{b}' AS column_b, count({a}::DOUBLE + {b}) AS n,
               {pearson_sql(a, b)} AS r, (SELECT {pearson_sql(a, b)} FROM joined) AS r_overall
        FROM joined GROUP BY season"""
    for a, b in (
        ("draw_size", "minutes"),
        ("draw_size", "best_of"),
        ("winner_height", "winner_aces"),
        ("minutes", "winner_serve_points"),
        ("minutes", "winner_break_points_faced"),
        ("winner_first_serve_in", "winner_first_serve_won"),
        ("winner_serve_points", "winner_double_faults"),
    )
)

SERVE_RATES = f"""WITH {STORED_SIDES_CTE}
    SELECT season, type, count(*) AS n_sides,
           sum(first_serve_in) / nullif(sum(serve_points), 0) AS first_in_rate,
           sum(first_serve_won) / nullif(sum(first_serve_in), 0) AS first_won_rate,
           sum(second_serve_won) / nullif(sum(serve_points::BIGINT - first_serve_in), 0)
               AS second_won_rate
    FROM sides
    WHERE serve_points::BIGINT + first_serve_in + first_serve_won + second_serve_won IS NOT NULL
    GROUP BY season, type"""

ACE_RATES_BY_HEIGHT = f"""WITH {STORED_SIDES_CTE}
    SELECT surface, (floor(height / 5) * 5)::BIGINT AS height_band, count(*) AS n_sides,
           count(DISTINCT player_id) AS n_players, avg(aces) AS mean_aces,
           sum(aces) / sum(serve_points) AS ace_rate
    FROM sides JOIN stored_tournaments USING (tourney_id) JOIN stored_players USING (player_id)
    WHERE aces IS NOT NULL AND serve_points > 0 AND height IS NOT NULL GROUP BY 1, 2"""

MATCH_LENGTHS = """
    SELECT grouping(draw_size, best_of, surface)::INT AS rolled_up, draw_size, best_of, surface,
           count(*) AS n_matches, avg(minutes) AS mean_minutes,
           quantile_cont(minutes::DOUBLE, 0.5) AS median_minutes,
           quantile_cont(minutes::DOUBLE, 0.9) AS p90_minutes
    FROM stored_matches JOIN stored_tournaments USING (tourney_id) WHERE minutes IS NOT NULL
    GROUP BY CUBE (draw_size, best_of, surface) HAVING count(*) > 0"""

RANKS_BY_AGE = f"""WITH {DELIVERED_SIDES_CTE},
    entries AS (
        SELECT player_id, floor(min(age))::INT AS age_years, min(rank) AS best FROM delivered_sides
        WHERE tourney_id || player_id IS NOT NULL AND age + rank IS NOT NULL
        GROUP BY season, tourney_id, player_id)
    SELECT age_years, count(*) AS n_entries, count(DISTINCT player_id) AS n_players,
           min(best) AS best_rank, median(best) AS median_rank,
           avg((best <= 100)::INT) AS top_100_share
    FROM entries GROUP BY age_years"""

UPSETS = """WITH ranked AS (
        SELECT best_of, w.rank - l.rank AS difference FROM stored_matches m
        JOIN stored_rankings w
            ON w.season = m.season AND w.tourney_id = m.tourney_id AND w.player_id = winner_id
        JOIN stored_rankings l
            ON l.season = m.season AND l.tourney_id = m.tourney_id AND l.player_id = loser_id)
    SELECT best_of, list_max(list_filter([0, 10, 25, 50, 100, 250, 500, 1000],
                                         lambda gap: gap <= abs(difference))) AS gap_from,
           count(*) AS n_matches, count(*) FILTER (difference > 0) AS n_upsets,
           n_upsets / n_matches AS upset_rate
    FROM ranked WHERE difference <> 0 GROUP BY 1, 2"""
