"""Tests that streaming matches batch results regardless of arrival order, micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from sponsorlens.plans.compaction import MAX_WRITE_FOLDERS, compact_small_writes
from sponsorlens.sources.warehouse import Warehouse
from sponsorlens.streaming import jobs
from tests.support.compare import to_multiset
from tests.support.tables import DEFAULT_ROWS, build_source, write_table


def write_feed_file(source, records):
    """Add a file to the feed atomically, since a running stream may list the directory at any time."""
    feed_dir = Path(source) / "performance_metrics.parquet"
    write_table(feed_dir / "_incoming", "performance_metrics", records)
    (feed_dir / "_incoming").rename(
        feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize(
    "job", [jobs.stream_kpi_daily_totals, jobs.stream_red_flag_alerts]
)
def test_out_of_order_unverified_record_retracts_previous_output(
    spark, tmp_path, output, job
):
    source = build_source(tmp_path)
    assert job(spark, source, output).count() == 1
    earlier_record = {
        "arrival_id": 2,
        "received_at": "2024-01-08 05:00",
        "is_verified": False,
    }
    write_feed_file(source, [DEFAULT_ROWS["performance_metrics"] | earlier_record])
    assert job(spark, source, output).collect() == []


def test_stream_compacts_small_writes_while_running(spark, tmp_path, output):
    source = build_source(tmp_path)
    for arrival_id in range(2, MAX_WRITE_FOLDERS + 3):
        write_feed_file(
            source, [DEFAULT_ROWS["performance_metrics"] | {"arrival_id": arrival_id}]
        )
    assert (
        jobs.stream_feed_quality(spark, source, output, max_files_per_batch=1)
        .first()
        .arrivals
        == MAX_WRITE_FOLDERS + 2
    )
    warehouse = Warehouse(spark, output)
    assert (
        max(len(warehouse.writes(name)) for name in warehouse.data_sets())
        <= MAX_WRITE_FOLDERS
    )


def test_compaction_bounds_folder_count_without_rewriting_historical_data(
    spark, output
):
    warehouse = Warehouse(spark, output)
    warehouse.publish({"numbers": spark.range(-100_000, 0)})
    [initial_write] = warehouse.writes("numbers")
    for batch_id in range(30):
        with warehouse.release() as release:
            release.write(
                "numbers",
                spark.range(batch_id, batch_id + 1, numPartitions=1),
                append=True,
            )
            if batch_id % 3 == 0:
                release.withdraw(
                    "numbers", spark.range(batch_id - 1, batch_id, numPartitions=1)
                )
        compact_small_writes(warehouse)
        assert (
            max(len(warehouse.writes(name)) for name in warehouse.data_sets())
            <= MAX_WRITE_FOLDERS
        )
    assert warehouse.writes("numbers")[0] == initial_write
    assert to_multiset(warehouse["numbers"].filter("id >= -2")) == to_multiset(
        (n,) for n in range(-2, 30) if n % 3 != 2 or n == 29
    )


def test_stream_handles_initially_empty_feed(spark, tmp_path, output):
    feed_dir = tmp_path / "feed"
    (feed_dir / "performance_metrics.parquet").mkdir(parents=True)
    source = [str(feed_dir), build_source(tmp_path)]
    assert jobs.stream_feed_quality(spark, source, output).collect() == []
    write_feed_file(feed_dir, [DEFAULT_ROWS["performance_metrics"]])
    assert jobs.stream_feed_quality(spark, source, output).first().arrivals == 1


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, tmp_path, output
):
    source = build_source(tmp_path)

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while Warehouse(spark, output).progress("stream/feed_quality") != batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_feed_quality, spark, source, output, interval="1 second"
        )
        try:
            wait_for_batch(0)
            write_feed_file(
                source, [DEFAULT_ROWS["performance_metrics"] | {"arrival_id": 2}]
            )
            wait_for_batch(1)
        finally:
            for stream in spark.streams.active:
                stream.processAllAvailable()
                stream.stop()
    assert future.result().first().arrivals == 2
