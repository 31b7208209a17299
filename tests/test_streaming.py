"""Tests for streaming jobs under restarts, replays and out-of-order data."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketlake.definitions import build_sql_definition
from marketlake.operators.cleaning import clean
from marketlake.operators.indicators import to_silver
from marketlake.plans.silver import run_silver
from marketlake.schemas import BRONZE_BARS
from marketlake.sources.landing import TABLE_SCHEMAS, Landing
from marketlake.streaming.alerts import BandAlerts, RevisionAlerts
from marketlake.streaming.bars import BronzeIngest, LatestBars, LiveSilver
from marketlake.streaming.health import FeedHealth
from marketlake.streaming.intraday import IntradayCandles, PollingSessions
from marketlake.streaming.job import StreamJob
from marketlake.streaming.launch import STREAM_JOBS, run_stream, create_stream_job
from marketlake.streaming.replay import read_landing_stream, replay
from tests.builders import (
    april,
    make_arrow_table,
    list_data_files,
    make_dataframe,
    make_listings,
    make_quote,
    make_raw_bar,
    values,
)
from tests.compare import assert_same_rows, run_sql
from tests.crashes import SimulatedCrash, crash_while_overwriting

JOBS = {
    "stream_bronze_ingest": BronzeIngest,
    "stream_latest_bars": LatestBars,
    "stream_silver": LiveSilver,
    "stream_intraday_candles": IntradayCandles,
    "stream_feed_health": FeedHealth,
    "stream_polling_spells": PollingSessions,
    "stream_band_alerts": BandAlerts,
    "stream_revision_alerts": RevisionAlerts,
}


def land_and_process(job: StreamJob, *rows: dict, table: str = "quote_feed"):
    """Write ``rows`` to a new input file and run the job until the file is processed."""
    input_dir = Path(job.folder, "inbox")
    input_dir.mkdir(exist_ok=True)
    filename = f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[table]), input_dir / filename)
    return job.drain(read_landing_stream(job.spark, table, str(input_dir)))


@pytest.mark.parametrize("name", JOBS)
def test_micro_batch_replay_after_crash_is_idempotent(spark, odd_dir, tmp_path, name):
    job_cls = JOBS[name]
    landing = Landing(spark, odd_dir)
    static_inputs = {
        BronzeIngest: [landing.listings],
        BandAlerts: [to_silver(clean(landing.bronze_bars))],
    }
    job_args = (spark, str(tmp_path), *static_inputs.get(job_cls, []))
    stream = replay(
        landing, "bronze_bars" if job_cls is LiveSilver else "quote_feed", increments=2
    )
    original_store = job_cls.store
    stored_batch_ids = []

    def store_and_crash_once(job, rows, batch_id):
        original_store(job, rows, batch_id)
        stored_batch_ids.append(batch_id)
        if stored_batch_ids == [0, 1]:
            raise SimulatedCrash

    with patch.object(job_cls, "store", store_and_crash_once):
        with pytest.raises(StreamingQueryException):
            job_cls(*job_args).drain(stream)
        result_df = job_cls(*job_args).drain(stream)

    assert stored_batch_ids == [0, 1, 1]
    assert_same_rows(result_df, run_sql(build_sql_definition(name), odd_dir))


@pytest.mark.parametrize("name", ["stream_intraday_candles", "stream_polling_spells"])
def test_crash_during_compaction_preserves_earlier_micro_batches(
    spark, odd_dir, tmp_path, name
):
    stream = replay(Landing(spark, odd_dir), "quote_feed")
    with pytest.raises(StreamingQueryException), crash_while_overwriting(after=1):
        JOBS[name](spark, str(tmp_path), fold_every=1).drain(stream)
    result_df = JOBS[name](spark, str(tmp_path), fold_every=1).drain(stream)
    assert_same_rows(result_df, run_sql(build_sql_definition(name), odd_dir))


def test_micro_batch_writes_only_its_rows_and_compaction_only_affected_partitions(
    spark, tmp_path
):
    job = LatestBars(spark, str(tmp_path), fold_every=2)
    file_snapshots = []
    for n, day in enumerate([3, 4, 4, 4, 5]):
        latest_df = land_and_process(
            job, make_quote(n, "A.NS", f"2024-04-0{day}", "2024-04-09", n)
        )
        file_snapshots.append(list(list_data_files(job.table.settled.path).values()))
    assert file_snapshots[:2] == [[], []] and file_snapshots[3] == file_snapshots[2]
    assert [old == new for old, new in zip(file_snapshots[3], file_snapshots[4])] == [
        True,
        False,
    ]
    assert values(latest_df, "date", "close") == [
        (april(3), 0),
        (april(4), 3),
        (april(5), 4),
    ]


def test_multi_file_table_is_streamed_in_place(spark, odd_dir, tmp_path):
    landing = Landing(spark, str(tmp_path))
    feed_df = spark.read.parquet(f"{odd_dir}/quote_feed.parquet")
    feed_df.repartition(6).write.parquet(landing.path("quote_feed"))
    job = LatestBars(spark, str(tmp_path / "job"))
    query = job.start(replay(landing, "quote_feed"))
    query.awaitTermination()
    sources = [progress.sources[0].description for progress in query.recentProgress]
    assert len(sources) == 3 and all(
        landing.path("quote_feed") in source for source in sources
    )
    assert_same_rows(
        job.read(), run_sql(build_sql_definition("stream_latest_bars"), odd_dir)
    )


def test_every_job_can_be_started_by_name_on_one_lake(spark, tmp_path, lake):
    tables = {
        "listings": make_listings("A"),
        "bronze_bars": [
            make_raw_bar("2024-04-03", "A", 10.0),
            make_raw_bar("2024-04-04", "A", 11.0),
        ],
        "quote_feed": [
            make_quote(1, "A.NS", "2024-04-05 10:00", "2024-04-05 10:00", 20.0),
            make_quote(2, "A.NS", "2024-04-05", "2024-04-05 20:30", 21.0),
            make_quote(3, "A.NS", "2024-04-05", "2024-04-06 20:30", 22.0),
        ],
    }
    landing = Landing(spark, str(tmp_path / "landing"))
    for table, rows in tables.items():
        pq.write_to_dataset(
            make_arrow_table(rows, TABLE_SCHEMAS[table]), landing.path(table)
        )
    run_silver(lake, "backfill", bronze=landing.bronze_bars)

    for name in STREAM_JOBS:
        run_stream(landing, lake, name)

    assert {
        name: create_stream_job(landing, lake, name).read().count()
        for name in STREAM_JOBS
    } == {
        "bronze": 3,
        "latest-bars": 1,
        "silver": 2,
        "candles": 1,
        "feed-health": 12,
        "polling-spells": 1,
        "band-alerts": 1,
        "revision-alerts": 1,
    }


def test_feed_health_is_stateless_and_does_not_set_session_config(
    spark, odd_dir, tmp_path
):
    stream = replay(Landing(spark, odd_dir), "quote_feed", increments=1)
    with patch.object(type(spark.conf), "set", side_effect=AssertionError):
        query = FeedHealth(spark, str(tmp_path)).start(stream)
        query.awaitTermination()
    assert not query.lastProgress.stateOperators


def test_streamed_bronze_matches_daily_load_layout(spark, lake):
    job = BronzeIngest(
        spark,
        lake.root,
        make_dataframe(spark, make_listings("A", "A"), TABLE_SCHEMAS["listings"]),
    )
    Path(lake.root).mkdir()
    land_and_process(
        job, *[make_quote(1, "A.NS", "2024-04-05", "2024-04-05 20:30", 1.0)] * 2
    )
    assert list(list_data_files(lake.bronze.path)) == ["year=2024/month=04/day=05"]
    assert values(lake.raw_bars(), "symbol", "close") == [("A", 1.0)]


def test_late_poll_merges_two_sessions_across_month_boundary(spark, tmp_path):
    def make_poll(quote_id: int, fetched_at: str) -> dict:
        return make_quote(quote_id, "A.NS", "2024-03-28 10:00", fetched_at, 1.0)

    job = PollingSessions(spark, str(tmp_path))
    sessions_df = land_and_process(
        job,
        make_poll(1, "2024-03-31 23:40"),
        make_poll(3, "2024-04-01 00:40"),
    )
    assert values(sessions_df, "quotes") == [(1,), (1,)]
    assert values(
        land_and_process(job, make_poll(2, "2024-04-01 00:10")), "quotes"
    ) == [(3,)]
    assert values(
        land_and_process(job, make_poll(4, "2024-04-01 01:10:00.000001")), "quotes"
    ) == [(1,), (3,)]


def test_live_silver_matches_full_recompute_after_each_micro_batch(spark, tmp_path):
    job = LiveSilver(spark, str(tmp_path))
    ingested_rows = []
    for rows in (
        [
            make_raw_bar("2024-04-04", "A", 10.0, volume=5),
            make_raw_bar("2024-04-05", "A", 20.0, volume=5),
        ],
        [
            make_raw_bar("2024-04-01", "A", 90.0),
            make_raw_bar("2024-04-05", "A", 99.0, volume=4),
        ],
        [
            make_raw_bar("2024-04-04", "A", 11.0, volume=6),
            make_raw_bar("2024-04-05", "B", 1.0),
        ],
    ):
        ingested_rows += rows
        expected_df = to_silver(
            clean(make_dataframe(spark, ingested_rows, BRONZE_BARS))
        )
        assert_same_rows(land_and_process(job, *rows, table="bronze_bars"), expected_df)


def test_revision_alerts_avoid_quadratic_join_on_unchanged_redeliveries(
    spark, tmp_path
):
    """A self-join on the bar key alone would compare ten billion pairs of quotes."""
    original_quote = make_quote(0, "A.NS", "2024-04-01", "2024-04-01 20:30", 1.0)
    repeated_quotes = [original_quote | {"quote_id": n} for n in range(100_000)]
    revision = make_quote(-1, "A.NS", "2024-04-01", "2024-04-06 20:30", 2.0)
    late_revision = make_quote(-2, "A.NS", "2024-04-01", "2024-04-06 20:30:01", 2.0)
    pairs_df = land_and_process(
        RevisionAlerts(spark, str(tmp_path)), *repeated_quotes, revision, late_revision
    )
    assert values(pairs_df.groupBy("new_id").count(), "new_id", "count") == [
        (-1, 100_000)
    ]


def test_revision_alerts_skip_different_closes_with_same_fetch_time(spark, tmp_path):
    """Joining each quote to those with a different close would compare ten billion pairs."""
    quotes = [
        make_quote(n, "A.NS", "2024-04-01", "2024-04-01 20:30", n)
        for n in range(100_000)
    ]
    assert land_and_process(RevisionAlerts(spark, str(tmp_path)), *quotes).isEmpty()
