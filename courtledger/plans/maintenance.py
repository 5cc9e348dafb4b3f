"""Jobs that create, query, delete from and replicate a warehouse."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from courtledger.operators.frames import create_small_dataframe
from courtledger.parallel import run_in_parallel
from courtledger.plans.places import copy_to_new_warehouse, new_warehouse
from courtledger.schema import DIMENSIONS, FACTS, MATCHES, TABLES, TableSpec
from courtledger.scratch import materialize
from courtledger.sources.data_folder import DataFolder
from courtledger.sources.jdbc import ExternalDatabase, embedded_database, same_text
from courtledger.warehouse import changes, deleting, keys, repair, totals

JDBC_URL_SETTING = "spark.courtledger.jdbc.url"

TITLES_BY_COUNTRY = """
    SELECT p.ioc, t.surface,
           count(*) AS n_titles,
           count(DISTINCT m.winner_id) AS n_champions,
           min(m.season) AS first_season,
           max(m.season) AS last_season
    FROM matches m
    JOIN tournaments t ON t.tourney_id = m.tourney_id
    JOIN players p ON p.player_id = m.winner_id
    WHERE m.round = :final
    GROUP BY p.ioc, t.surface
"""

MIRRORED_SEASONS = f"""
    SELECT m."season",
           CAST(count(*) AS BIGINT) AS "n_matches",
           CAST(count(r."rank") AS BIGINT) AS "n_ranked_winners",
           min(t."tourney_date") AS "first_date",
           max(p."height") AS "tallest_winner",
           CAST(sum(CAST(m."winner_aces" AS BIGINT)) AS BIGINT) AS "winner_aces"
    FROM "matches" m
    JOIN "tournaments" t ON {same_text('t."tourney_id"', 'm."tourney_id"')}
    JOIN "players" p ON {same_text('p."player_id"', 'm."winner_id"')}
    LEFT JOIN "rankings" r ON r."season" = m."season"
        AND {same_text('r."tourney_id"', 'm."tourney_id"')}
        AND {same_text('r."player_id"', 'm."winner_id"')}
    GROUP BY m."season"
"""


def create_and_drop_warehouse(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Create and load a database, rerun create, then drop it, recording table state per stage."""
    warehouse = new_warehouse(spark, name, provenance=False)

    def get_table_state(spec: TableSpec) -> tuple:
        table = warehouse.table(spec)
        if not table.exists():
            return spec.name, False, None, None
        df = spark.table(table.name)
        return spec.name, True, len(df.columns), df.count()

    stages = {
        "created": warehouse.create,
        "filled": lambda: warehouse.fill_from(DataFolder(spark, data_dir)),
        "created_again": warehouse.create,
        "dropped": warehouse.drop,
    }
    states = []
    for stage, run_stage in stages.items():
        run_stage()
        states += [
            (stage, *state) for state in run_in_parallel(spark, get_table_state, TABLES)
        ]
    schema = "stage string, table_name string, table_exists boolean, n_columns int, n_rows bigint"
    return create_small_dataframe(spark, states, schema)


def warehouse_sql_query(
    spark: SparkSession, data_dir: str, final: str = "F"
) -> DataFrame:
    """Count titles by country and surface in SQL, binding the final's round code as a parameter."""
    data = DataFolder(spark, data_dir)
    return data.sql(TITLES_BY_COUNTRY, {"final": final}, specs=[*DIMENSIONS, MATCHES])


def delete_season(spark: SparkSession, data_dir: str, season: int = 2021) -> DataFrame:
    """Delete one season's matches and rankings, and return before/after row counts per season."""
    data = DataFolder(spark, data_dir)
    warehouse = copy_to_new_warehouse(data, FACTS)
    deleting.delete_season(warehouse, season)
    return totals.compare_fact_counts(data, warehouse)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the listed players and tournaments, cascade to facts, and report each deleted row."""
    data = DataFolder(spark, data_dir)
    return deleting.delete_listed(copy_to_new_warehouse(data), data.removal_keys)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the damaged tables to satisfy all constraints, and count rows by ID and outcome."""
    warehouse = new_warehouse(spark, provenance=False)
    repair.repair(DataFolder(spark, data_dir, prefix="damaged_"), warehouse)
    return repair.count_outcomes(warehouse)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign match and ranking surrogate keys that are stable across reloads of other seasons."""
    return keys.generate_deterministic_ids(DataFolder(spark, data_dir).season_rows)


def reload_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which matches a reload of the source data would insert, delete or update."""
    data = DataFolder(spark, data_dir)
    return changes.preview_reload(data.season_rows, data.matches)


def sync_external_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the stored tables to a relational database and read season totals back from it.

    Connects to the database configured by ``spark.courtledger.jdbc.url``. A local session without
    that setting uses a temporary embedded database.
    """
    data = DataFolder(spark, data_dir)
    url = spark.conf.get(JDBC_URL_SETTING, None)
    with (
        nullcontext(ExternalDatabase(spark, url)) if url else embedded_database(spark)
    ) as database:
        database.mirror(data)
        return materialize(database.query(MIRRORED_SEASONS), "mirrored-seasons")
