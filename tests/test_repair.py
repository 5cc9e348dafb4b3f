"""Check that warehouse repair shuffles only potentially invalid rows."""

from courtledger.scratch import Workspace
from courtledger.warehouse.repair import count_outcomes, repair
from tests.shuffles import N_MATCHES, create_synthetic_tables, count_shuffled_rows
from tests.support import assert_rows_equal


def test_repair_does_not_shuffle_valid_rows(
    spark, as_if_large, tmp_path, warehouse, monkeypatch
):
    data = create_synthetic_tables(spark, tmp_path)
    first, second, third = (
        row.asDict() for row in data.matches.orderBy("match_id").take(3)
    )
    # Synthetic invalid rows: a duplicate, a key conflict and an orphan.
    invalid_rows = [
        first | {"match_id": 9000},
        second | {"match_id": 9001, "minutes": 1},
        third | {"match_id": 9002, "match_num": 9002, "loser_id": "nobody"},
    ]
    invalid_df = spark.createDataFrame(invalid_rows, data.matches.schema)
    invalid_df.write.parquet(f"{tmp_path}/stored_matches.parquet", mode="append")
    shuffle_counts, original_save = [], Workspace.save

    def save_spy(workspace, df):
        shuffle_counts.append(count_shuffled_rows(df, "winner_aces"))
        return original_save(workspace, df)

    monkeypatch.setattr(Workspace, "save", save_spy)
    repair(data, warehouse)
    assert_rows_equal(
        count_outcomes(warehouse)
        .filter("outcome != 'kept'")
        .select("row_id", "outcome"),
        [
            ("9000", "repeat"),
            ("1", "conflict"),
            ("9001", "conflict"),
            ("9002", "orphan"),
        ],
    )
    assert warehouse.matches.count() == N_MATCHES - 1
    assert sum(shuffle_counts) < N_MATCHES / 10
