"""Test that streams emit in the correct micro-batch and are idempotent on replay or restart."""

import os
from datetime import date
from pathlib import Path

import pytest

from courtledger.operators.frames import create_small_dataframe
from courtledger.schema import MATCH_FILES
from courtledger.streaming import monitors, tables
from courtledger.streaming.ingest import SeasonIngest, match_file_totals
from courtledger.streaming.plumbing import file_reader
from tests import golden
from tests.awkward_data import HEADER, delivered
from tests.failures import REWRITE_STEPS, dying_rewrites
from tests.support import assert_rows_equal, remove_batch_commit, settings


class LandingFolder:
    """Input directory for streaming tests, holding one Parquet file per micro-batch."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = str(base_dir / "inbox")
        self.output = str(base_dir / "output")

    def deliver(self, *rows: dict) -> None:
        values = [
            [row.get(name.lower()) for name in ("season", *HEADER)] for row in rows
        ]
        batch_df = create_small_dataframe(
            self.spark, values, MATCH_FILES.delivery_schema
        ).coalesce(1)
        batch_df.write.mode("append").parquet(self.folder)

    def run(self, build_job):
        """Start the job from its checkpoint, process all available files and return its result."""
        reader = file_reader(self.spark, files_per_batch=1).schema(
            MATCH_FILES.delivery_schema
        )
        job = build_job(reader.parquet(self.folder), self.output)
        job.catch_up()
        return job.result()


@pytest.fixture
def inbox(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield LandingFolder(spark, tmp_path)


def test_drops_duplicates_after_crash_recovery(inbox):
    inbox.deliver(delivered(1991, 1), delivered(2023, 1))
    inbox.run(tables.distinct_matches)
    remove_batch_commit(inbox.output, 0)
    inbox.deliver(
        delivered(1991, 1, winner_entry="Q"), delivered(1991, 1, minutes=None)
    )
    actual_df = inbox.run(tables.distinct_matches).select("season", "minutes")
    assert_rows_equal(actual_df, [(1991, 80.5), (2023, 80.5), (1991, None)])


def test_late_arriving_older_season_does_not_overwrite_player(inbox, warehouse):
    def build_job(stream_df, output_dir):
        return tables.current_players(stream_df, warehouse, output_dir)

    inbox.deliver(delivered(2020, 1, winner_name="New", winner_ht=None, loser_id=None))
    inbox.run(build_job)
    remove_batch_commit(inbox.output, 0)
    inbox.deliver(delivered(1999, 1, winner_name="Old", loser_id=None))
    assert_rows_equal(inbox.run(build_job), [("7", "New", "L", None, "N0", 1999, 2020)])


def test_player_stream_recovers_from_compaction_failure(spark, inbox, warehouse):
    inbox.deliver(delivered(2020, 1, 1, 2))
    reader = file_reader(spark, files_per_batch=1).schema(MATCH_FILES.delivery_schema)
    job = tables.current_players(reader.parquet(inbox.folder), warehouse, inbox.output)
    for step in REWRITE_STEPS:
        with dying_rewrites(step), pytest.raises(Exception, match="died"):
            job.catch_up()
        assert job.result().count() == 2
    inbox.deliver(delivered(2020, 2, 3, 4))
    job.catch_up()
    assert_rows_equal(
        job.result().select("player_id"), [("7",), ("07",), ("10",), ("a",)]
    )


def test_small_player_batch_does_not_rewrite_existing_files(inbox, warehouse):
    def build_job(stream_df, output_dir):
        return tables.current_players(stream_df, warehouse, output_dir)

    inbox.deliver(
        *(delivered(2020, n, winner_id=f"w{n}", loser_id=None) for n in range(2000))
    )
    initial_files = set(inbox.run(build_job).inputFiles())
    inbox.deliver(delivered(2021, 1, winner_id="w5", winner_name="New", loser_id=None))
    updated_df = inbox.run(build_job)
    assert initial_files < set(updated_df.inputFiles()) and updated_df.count() == 2000
    assert_rows_equal(
        updated_df.filter("name = 'New'").select("player_id", "first_season"),
        [("w5", 2020)],
    )


def test_state_store_defaults_to_rocksdb(spark, inbox):
    inbox.deliver(delivered(2020, 1))
    reader = file_reader(spark, files_per_batch=1).schema(MATCH_FILES.delivery_schema)
    job = tables.distinct_matches(reader.parquet(inbox.folder), inbox.output)
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_hot_key_is_deduplicated_before_shuffle(spark, inbox):
    inbox.deliver(*(delivered(2020, 1) for _ in range(3000)), delivered(2020, 2))
    reader = file_reader(spark, files_per_batch=100).schema(MATCH_FILES.delivery_schema)
    job = tables.distinct_matches(reader.parquet(inbox.folder), inbox.output)
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 3001 and job.result().count() == 2
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 30
    )


def test_alert_is_written_by_batch_that_detects_conflict(spark, inbox):
    inbox.deliver(delivered(2020, 1), delivered(2020, 2))
    assert inbox.run(monitors.ranking_conflicts).isEmpty()
    inbox.deliver(delivered(2020, 3, winner_rank=None))
    inbox.run(monitors.ranking_conflicts)
    remove_batch_commit(inbox.output, 1)
    inbox.deliver(delivered(2020, 4))
    assert_rows_equal(
        inbox.run(monitors.ranking_conflicts), [(2020, "2020-1", "7", 2, 96.0, 96.0)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{inbox.output}/updates").select("batch_id"), [(1,)]
    )


def test_late_row_updates_its_event_time_windows(spark, inbox):
    serve_stats = dict(w_ace=3.0, l_ace=1.0, w_svpt=50.0, l_svpt=50.0)
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        inbox.deliver(delivered(2020, 1, **serve_stats), delivered(2023, 1))
        inbox.run(monitors.surface_windows)
        inbox.deliver(delivered(2020, 2, tourney_date="20200105", w_ace=None))
        actual_df = inbox.run(monitors.surface_windows).filter(
            "year(window_start) < 2021"
        )
        assert_rows_equal(
            actual_df.drop("surface"),
            [
                (date(2019, 12, 9), 1, None),
                *((date(2019, 12, day), 2, 0.04) for day in (16, 23, 30)),
                (date(2020, 1, 6), 1, 0.04),
            ],
        )


def test_each_file_is_ingested_once(spark, tmp_path):
    ingest = SeasonIngest(spark, str(tmp_path / "output"))
    input_dir = golden.write_season_files(
        tmp_path / "inbox", {2019: golden.SEASONS[2019], 1990: []}
    )
    ingest.watch(input_dir).catch_up()
    remove_batch_commit(ingest.folder, 0)
    # The last line is corrupted on purpose.
    golden.write_season_files(
        tmp_path / "inbox" / "late", {2020: [*golden.SEASONS[2020], '"'], 2021: []}
    )
    os.utime(tmp_path / "inbox" / "late" / "tour_matches_2020.csv", (0, 0))
    ingest.watch(input_dir).catch_up()
    assert_rows_equal(
        match_file_totals(ingest),
        [
            ("tour_matches_2019.csv", 2019, 4, 0, 1, 54.0),
            ("late/tour_matches_2020.csv", 2020, 3, 1, 2, 22.0),
            ("late/tour_matches_2021.csv", 2021, 0, 0, 0, 0.0),
        ],
    )
    assert_rows_equal(
        ingest.malformed.read().select("line_no", "line_text"), [(5, '"')]
    )
