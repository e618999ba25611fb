"""Stream the metric feed and apply each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.operators.frames import create_literal_df
from sponsorlens.plans.compaction import compact_small_writes
from sponsorlens.schema import ARRIVALS
from sponsorlens.sources.files import SharedPath
from sponsorlens.sources.tables import Source, open_tables
from sponsorlens.sources.warehouse import Release, Warehouse

_NO_BATCH_ID = -1


def run_feed_stream(
    source: Source,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Release, DataFrame], None],
    interval: str | None = None,
    max_files_per_batch: int = 10_000,
) -> None:
    """Stream the source's metric files and publish the writes of `process_batch` as one release per batch.

    With an `interval` such as '5 minutes', the query runs until stopped; without one, it processes
    the available files and returns. Spark may replay the last batch after a restart.
    Each release records its batch ID, so a batch that was already published is skipped.
    Small writes are compacted between batches so that processing doesn't slow down over time.
    """
    progress_key = f"stream/{name}"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = warehouse.progress(progress_key)
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint of {name} is older than the tables in {warehouse.root}"
            )
        if batch_id != last_batch_id:
            with warehouse.release() as release:
                process_batch(release, batch.select(ARRIVALS.columns))
                release.mark(progress_key, batch_id)
        compact_small_writes(warehouse)

    [path] = open_tables(warehouse.spark, source).folders(ARRIVALS.name)
    if not SharedPath(warehouse.spark, path).is_folder():
        # The streaming file source only accepts a single file as a glob pattern.
        parent, _, filename = path.rpartition("/")
        path = f"{parent}/{{{filename}}}"
    feed = (
        warehouse.spark.readStream.schema(ARRIVALS.ddl)
        .option("maxFilesPerTrigger", max_files_per_batch)
        # By default, Spark ignores files more than a week older than the newest one.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        feed.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if warehouse.progress(progress_key) is None:
        publish_batch(
            create_literal_df(warehouse.spark, [], ARRIVALS.ddl), _NO_BATCH_ID
        )


def increment_counters(
    release: Release, table: str, deltas: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of `deltas` to a small table of per-key sums and return the updated sums."""
    if table in release.warehouse:
        deltas = deltas.unionByName(release.warehouse[table])
    sums = [
        F.sum(name).alias(name) for name in deltas.columns if name not in key_columns
    ]
    return release.write(table, deltas.groupBy(*key_columns).agg(*sums))
