"""DuckDB reference queries for the rows each model must score, with baseline features.

Predictions have no exact expected values, so tests measure their error on held-out rows.
"""

from courtledger.plans.shared_sql import STORED_SIDES_CTE

ACE_EXAMPLES = f"""WITH {STORED_SIDES_CTE}
    SELECT match_id, type, season, aces, serve_points, height
    FROM sides JOIN stored_players USING (player_id)
    WHERE height + aces + serve_points IS NOT NULL"""

LENGTH_EXAMPLES = """
    SELECT match_id, season, minutes, winner_serve_points::DOUBLE + loser_serve_points AS points
    FROM stored_matches WHERE points IS NOT NULL"""

OUTCOME_EXAMPLES = f"""WITH {STORED_SIDES_CTE}
    SELECT match_id, s.season, s.player_id AS player_a, opponent_id AS player_b,
           type = 'winner' AS a_won, ln(b.rank / a.rank) AS rank_edge
    FROM sides s JOIN stored_rankings a USING (season, tourney_id, player_id)
    JOIN stored_rankings b
        ON b.season = s.season AND b.tourney_id = s.tourney_id AND b.player_id = opponent_id
    WHERE s.player_id < opponent_id AND a.rank > 0 AND b.rank > 0"""

CAREER_SERVE_RATES = f"""WITH {STORED_SIDES_CTE}
    SELECT player_id, sum(serve_points)::BIGINT AS serve_points, any_value(height) AS height,
           sum(aces) / sum(serve_points) AS ace_rate,
           sum(double_faults) / sum(serve_points) AS fault_rate,
           sum(first_serve_in) / sum(serve_points) AS first_in_rate,
           sum(first_serve_won) / sum(first_serve_in) AS first_won_rate
    FROM sides LEFT JOIN stored_players USING (player_id)
    WHERE aces::BIGINT + double_faults + first_serve_in + first_serve_won + serve_points IS NOT NULL
    GROUP BY player_id HAVING sum(sides.serve_points) >= 500 AND sum(first_serve_in) > 0"""
