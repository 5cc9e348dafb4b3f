"""DuckDB reference queries for the player-level jobs."""

from courtledger.plans.shared_sql import (
    DELIVERED_SIDES_CTE,
    STORED_SIDES_CTE,
    VALID_RANKING_LISTS_CTE,
)

_NON_NULL_COUNTS_FILTER = "FILTER (aces IS NOT NULL AND serve_points IS NOT NULL)"

PLAYER_SEASONS = f"""WITH {STORED_SIDES_CTE}
    SELECT season, player_id, count(*) FILTER (type = 'winner') AS wins,
           count(*) FILTER (type = 'loser') AS losses, count(DISTINCT tourney_id) AS n_tournaments,
           coalesce(sum(aces) {_NON_NULL_COUNTS_FILTER}, 0)::BIGINT AS aces,
           coalesce(sum(serve_points) {_NON_NULL_COUNTS_FILTER}, 0)::BIGINT AS serve_points,
           sum(aces) {_NON_NULL_COUNTS_FILTER} / nullif(sum(serve_points) {_NON_NULL_COUNTS_FILTER}, 0) AS ace_rate,
           (SELECT min(rank) FROM stored_rankings r
            WHERE r.season = s.season AND r.player_id = s.player_id) AS best_rank
    FROM sides s GROUP BY season, player_id"""

ACE_LEADERS = f"""WITH {STORED_SIDES_CTE},
    totals AS (SELECT season, player_id, sum(aces)::BIGINT AS total_aces, count(*) AS n_sides
               FROM sides WHERE aces IS NOT NULL GROUP BY ALL)
    SELECT season, player_id,
           rank() OVER (PARTITION BY season ORDER BY total_aces DESC)::INT AS place,
           name, height, total_aces, n_sides
    FROM totals LEFT JOIN stored_players USING (player_id) QUALIFY place <= 10"""

RIVALRIES = f"""WITH {STORED_SIDES_CTE}
    SELECT player_id AS player_a, opponent_id AS player_b,
           count(*) FILTER (type = 'winner') AS wins_a, count(*) FILTER (type = 'loser') AS wins_b,
           min(season) AS first_season, max(season) AS last_season,
           sum(minutes)::BIGINT AS total_minutes
    FROM sides JOIN stored_matches USING (match_id, season)
    WHERE player_id < opponent_id GROUP BY ALL"""

ROLLING_FORM = f"""WITH {STORED_SIDES_CTE},
    dated AS (SELECT * FROM sides JOIN stored_tournaments USING (tourney_id)
              WHERE tourney_date IS NOT NULL)
    SELECT d.player_id, d.tourney_date, count(type) AS n_sides,
           count(*) FILTER (type = 'winner') AS wins,
           sum(aces) {_NON_NULL_COUNTS_FILTER} / nullif(sum(serve_points) {_NON_NULL_COUNTS_FILTER}, 0) AS ace_rate
    FROM (SELECT DISTINCT player_id, tourney_date FROM dated) d
    LEFT JOIN dated e ON e.player_id = d.player_id
        AND e.tourney_date BETWEEN d.tourney_date - 364 AND d.tourney_date - 1
    GROUP BY 1, 2"""

WIN_STREAKS = f"""WITH {STORED_SIDES_CTE},
    timeline AS (
        SELECT player_id, match_id, type, row_number() OVER (
                   PARTITION BY player_id ORDER BY tourney_date, tourney_id, season, match_num
               ) AS nth
        FROM sides JOIN stored_matches USING (match_id, season, tourney_id)
        JOIN stored_tournaments USING (tourney_id)
        WHERE tourney_date IS NOT NULL AND player_id <> opponent_id),
    streaks AS (
        SELECT player_id, count(*) AS streak_length, arg_min(match_id, nth) AS first_match_id,
               arg_max(match_id, nth) AS last_match_id, min(nth) AS began
        FROM (SELECT *, nth - row_number() OVER (PARTITION BY player_id ORDER BY nth) AS run
              FROM timeline WHERE type = 'winner')
        GROUP BY player_id, run)
    SELECT * EXCLUDE (began), count(*) OVER (PARTITION BY player_id) AS n_streaks FROM streaks
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY streak_length DESC, began) = 1"""

FILLED_RANKS = f"""WITH {VALID_RANKING_LISTS_CTE}
    SELECT ranking_id, r.player_id, rank AS stored_rank, list_date, ranking AS list_rank,
           coalesce(rank, ranking) AS filled_rank
    FROM stored_rankings r LEFT JOIN stored_tournaments USING (tourney_id)
    LEFT JOIN lists ON lists.player_id = r.player_id AND list_date <= tourney_date
    QUALIFY row_number() OVER (PARTITION BY ranking_id ORDER BY list_date DESC, ranking) = 1"""

ATTRIBUTE_HISTORY = f"""WITH {DELIVERED_SIDES_CTE},
    yearly AS (
        SELECT player_id, season, name, hand, height, ioc FROM delivered_sides
        WHERE player_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
        QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY count(*) DESC,
            name NULLS FIRST, hand NULLS FIRST, height NULLS FIRST, ioc NULLS FIRST) = 1),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season) - row_number()
                  OVER (PARTITION BY player_id, name, hand, height, ioc ORDER BY season) AS run
        FROM yearly)
    SELECT player_id, min(season) AS from_season,
           lead(min(season)) OVER (PARTITION BY player_id ORDER BY min(season)) AS until_season,
           name, hand, height, ioc, count(*)::INT AS n_seasons
    FROM runs GROUP BY player_id, name, hand, height, ioc, run"""

BIRTH_YEARS = f"""WITH {DELIVERED_SIDES_CTE},
    estimates AS (
        SELECT *, count(born) OVER (PARTITION BY season, player_id, born) AS own_votes,
               count(born) OVER (PARTITION BY season, born) AS all_votes
        FROM (SELECT season, player_id, season - floor(age) AS born FROM delivered_sides)),
    seasons AS (
        SELECT season, first(born ORDER BY all_votes DESC, born)::INT AS season_birth_year
        FROM estimates GROUP BY season)
    SELECT season, player_id, count(born) AS n_estimates,
           first(born ORDER BY own_votes DESC, born)::INT AS player_birth_year, season_birth_year
    FROM estimates JOIN seasons USING (season) WHERE player_id IS NOT NULL GROUP BY ALL"""

_PAGERANK_ITERATIONS = ", ".join(f"""step{step + 1} AS MATERIALIZED (
        SELECT player_id, wins, losses, 0.15 / count(*) OVER () + 0.85 * (coalesce(inflow, 0)
               + sum(CASE WHEN losses = 0 THEN prestige ELSE 0 END) OVER () / count(*) OVER ())
                   AS prestige
        FROM step{step} LEFT JOIN (
            SELECT winner_id, sum(prestige / losses) AS inflow
            FROM stored_matches JOIN step{step} ON player_id = loser_id GROUP BY winner_id
        ) ON winner_id = player_id)""" for step in range(20))

PAGERANK_SCORES = f"""WITH {STORED_SIDES_CTE},
    step0 AS MATERIALIZED (
        SELECT player_id, count(*) FILTER (type = 'winner') AS wins,
               count(*) FILTER (type = 'loser') AS losses, 1 / count(*) OVER () AS prestige
        FROM sides GROUP BY player_id),
    {_PAGERANK_ITERATIONS} SELECT * FROM step20"""

_STRENGTH_ITERATIONS = ", ".join(
    f"""step{step + 1} AS MATERIALIZED (
        SELECT own.player_id, own.wins, own.n_matches, (own.wins + 1)
               / (2 / (own.strength + 1) + sum(1 / (own.strength + other.strength))) AS strength
        FROM played JOIN step{step} own ON own.player_id = played.player_id
        JOIN step{step} other ON other.player_id = opponent_id
        GROUP BY own.player_id, own.wins, own.n_matches, own.strength)"""
    for step in range(25)
)

STRENGTHS = f"""WITH {STORED_SIDES_CTE},
    played AS MATERIALIZED (SELECT * FROM sides WHERE player_id <> opponent_id),
    step0 AS MATERIALIZED (
        SELECT player_id, count(*) FILTER (type = 'winner') AS wins, count(*) AS n_matches,
               1::DOUBLE AS strength
        FROM played GROUP BY player_id),
    {_STRENGTH_ITERATIONS} SELECT * FROM step25"""

CONNECTED_COMPONENTS = f"""WITH RECURSIVE {STORED_SIDES_CTE},
    labels(player_id, pool_id) USING KEY (player_id) AS (
        SELECT player_id, player_id FROM stored_players
        UNION ALL
        SELECT opponent_id, min(changed.pool_id)
        FROM labels changed JOIN sides ON sides.player_id = changed.player_id
        JOIN recurring.labels known ON known.player_id = opponent_id
        WHERE changed.pool_id < known.pool_id GROUP BY opponent_id)
    SELECT player_id, pool_id, count(*) OVER (PARTITION BY pool_id) AS pool_size FROM labels"""

ELO_RATINGS = f"""WITH RECURSIVE {STORED_SIDES_CTE},
    played AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY season) AS turn FROM sides
        WHERE player_id <> opponent_id),
    ratings(turn, season, player_id, n_matches, rating_before, rating_after) AS (
        SELECT DISTINCT 0, 0, player_id, 0::BIGINT, 0::DOUBLE, 1500::DOUBLE FROM played
        UNION ALL
        SELECT own.turn + 1, max(p.season), own.player_id, count(type), own.rating_after,
               own.rating_after + coalesce(least(32, 320 / nullif(count(type), 0)) * sum(
                   (type = 'winner')::INT
                   - 1 / (1 + pow(10, (other.rating_after - own.rating_after) / 400))), 0)
        FROM ratings own
        LEFT JOIN played p ON p.turn = own.turn + 1 AND p.player_id = own.player_id
        LEFT JOIN ratings other ON other.player_id = p.opponent_id
        WHERE own.turn < (SELECT max(turn) FROM played)
        GROUP BY own.turn, own.player_id, own.rating_after)
    SELECT * EXCLUDE (turn) FROM ratings WHERE n_matches > 0"""
