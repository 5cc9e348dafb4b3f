"""Helpers for counting shuffled rows and generating synthetic tables for shuffle tests."""

from pyspark.sql import DataFrame

from courtledger.schema import MATCHES, PLAYERS, RANKINGS, TOURNAMENTS
from courtledger.sources.data_folder import DataFolder

N_MATCHES = 6000


def count_shuffled_rows(df: DataFrame, column: str = "") -> int:
    """Run ``df`` and count shuffled rows, optionally only where the schema contains ``column``."""

    def count_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records(node.plan())
        child_total = sum(
            count_records(node.children().apply(n))
            for n in range(node.children().size())
        )
        if node.nodeName() == "Exchange" and column in node.schema().catalogString():
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan())


def create_synthetic_tables(
    spark, data_dir, tourney_expr: str = "id DIV 30"
) -> DataFolder:
    """Write valid tables (200 tournaments, 50 players). ``tourney_expr`` sets a match's tournament."""
    event_exprs = {"season": "2020", "tourney_id": "id DIV 40"}
    side_exprs = {
        "winner_id": "id % 50",
        "loser_id": "(id + 1 + id % 7) % 50",
        "winner_aces": "id % 9",
    }
    key_exprs = {"match_id": "id", "match_num": "id", "tourney_id": tourney_expr}
    tables = {
        TOURNAMENTS: (200, {"tourney_id": "id", "tourney_name": "concat('Open ', id)"}),
        PLAYERS: (
            50,
            {"player_id": "id", "name": "concat('Name ', id)", "ioc": "'N0'"},
        ),
        RANKINGS: (
            8000,
            {**event_exprs, "ranking_id": "id", "player_id": "id % 40", "rank": "id"},
        ),
        MATCHES: (N_MATCHES, {**event_exprs, **side_exprs, **key_exprs}),
    }
    for spec, (n_rows, exprs) in tables.items():
        columns = (
            f"CAST({exprs.get(f.name, 'NULL')} AS {f.dtype}) {f.name}"
            for f in spec.fields
        )
        spark.range(n_rows).selectExpr(*columns).write.parquet(
            f"{data_dir}/stored_{spec.name}.parquet"
        )
    return DataFolder(spark, str(data_dir))
