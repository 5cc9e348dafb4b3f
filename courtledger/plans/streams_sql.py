"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from courtledger.plans.shared_sql import (
    DELIVERED_SIDES_CTE,
    LINEAR_FIT_AGGREGATES,
    MATCH_FIELDS,
    SEASON_FILES_CTES,
    STORED_SIDES_CTE,
    parse_date_sql,
)

FILE_TOTALS = f"""WITH {SEASON_FILES_CTES}
    SELECT file_name, season, count(match_num) AS n_rows,
           (SELECT count(*) FROM data_lines d WHERE d.file_name = f.file_name AND malformed)
               AS n_malformed,
           count(DISTINCT tourney_id) AS n_tournaments, coalesce(sum(w_ace), 0) AS total_winner_aces
    FROM files f LEFT JOIN file_rows USING (file_name, season)
    WHERE season BETWEEN 1991 AND 2023 GROUP BY file_name, season"""

DISTINCT_MATCHES = f"SELECT DISTINCT {MATCH_FIELDS} FROM season_rows"

CURRENT_PLAYERS = f"""WITH {DELIVERED_SIDES_CTE}
    SELECT player_id, name, hand, height, ioc,
           min(season) OVER (PARTITION BY player_id) AS first_season, season AS last_season
    FROM delivered_sides WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY season DESC, name DESC NULLS LAST,
        hand DESC NULLS LAST, height DESC NULLS LAST, ioc DESC NULLS LAST) = 1"""

ENRICHED_MATCHES = """
    SELECT season, r.tourney_id, match_num, winner_id, loser_id, t.tourney_name, t.tourney_date,
           w.name AS winner_name, w.height AS winner_height,
           l.name AS loser_name, l.height AS loser_height,
           t.tourney_id || w.player_id || l.player_id IS NOT NULL AS resolved
    FROM season_rows r LEFT JOIN stored_tournaments t ON t.tourney_id = r.tourney_id
    LEFT JOIN stored_players w ON w.player_id = winner_id
    LEFT JOIN stored_players l ON l.player_id = loser_id"""

FIRST_SERVE_FITS = f"""WITH {STORED_SIDES_CTE}
    SELECT season, {LINEAR_FIT_AGGREGATES}
    FROM (SELECT season, first_serve_in AS x, first_serve_won AS y FROM sides)
    WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY season"""

RANKING_CONFLICTS = f"""WITH {DELIVERED_SIDES_CTE}
    SELECT season, tourney_id, player_id, count(DISTINCT (rank, points)) AS n_versions,
           min(rank) AS lowest_rank, max(rank) AS highest_rank
    FROM delivered_sides WHERE tourney_id IS NOT NULL AND player_id IS NOT NULL
    GROUP BY ALL HAVING n_versions > 1"""

SURFACE_WINDOWS = f"""WITH dated AS (
        SELECT surface, w_ace + l_ace AS aces, w_svpt + l_svpt AS points,
               {parse_date_sql("tourney_date")} AS first_day, unnest([0, 7, 14, 21]) AS days_back
        FROM season_rows)
    SELECT date_trunc('week', first_day)::DATE - days_back AS window_start, surface,
           count(*) AS n_rows, sum(aces) FILTER (points IS NOT NULL)
               / nullif(sum(points) FILTER (aces IS NOT NULL), 0) AS ace_rate
    FROM dated WHERE first_day IS NOT NULL GROUP BY 1, 2"""
