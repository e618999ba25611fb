"""Structured Streaming jobs.

Each job reads `performance_metrics` as a stream and the other tables as of job start.
When restarted with the same `output`, it resumes from its checkpoint. On termination, it returns
the table it maintains. `schedule` forwards `interval` and `max_files_per_batch` to `run_feed_stream`.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.operators import constraints, kpi, metrics
from sponsorlens.plans.loading import METRIC_QUARANTINE, load_raw_stored_metrics
from sponsorlens.schema import ARRIVALS, METRICS
from sponsorlens.sources.insertions import open_with_output
from sponsorlens.sources.metric_store import mark_loaded
from sponsorlens.sources.scratch import materialized
from sponsorlens.sources.tables import Source
from sponsorlens.sources.warehouse import Release
from sponsorlens.streaming.alerts import ALERTS_TABLE, update_alerts
from sponsorlens.streaming.daily_totals import DAILY_TOTALS_TABLE, update_daily_totals
from sponsorlens.streaming.feed import run_feed_stream
from sponsorlens.streaming.feed_quality import FEED_QUALITY_TABLE, update_feed_quality
from sponsorlens.streaming.first_arrivals import ChangeSet, upsert_first_arrivals

_REPORT_KEY = ["arrival_id"]

# Placement columns required by the two KPI streams.
_CONTEXT_COLUMNS = [
    *kpi.PLACEMENT_KEY,
    "creator_id",
    "campaign_id",
    "platform_name",
    "campaign_goal",
    "start_date",
    "end_date",
    "budget",
    "payment_amount",
]


def stream_load_metrics(
    spark: SparkSession, source: Source, output: str | None = None, **schedule
) -> DataFrame:
    """Incrementally load the metric table, keeping the earliest valid report per key.

    Rejected reports are deduplicated and written to `quarantine/performance_metrics` with their
    rejection reasons.
    """
    tables, warehouse = open_with_output(spark, source, output)
    load_raw_stored_metrics(warehouse, tables)

    def load_batch(release: Release, batch: DataFrame) -> None:
        upsert_first_arrivals(
            release,
            METRICS.name,
            constraints.validate_and_deduplicate(batch, ARRIVALS, tables),
        )
        mark_loaded(release)
        with ExitStack() as stack:
            checked = constraints.with_rejection_reasons(
                batch,
                ARRIVALS,
                tables,
                store=lambda df: stack.enter_context(materialized(df)),
            )
            rejected = constraints.rejected(checked).dropDuplicates(_REPORT_KEY)
            rejected = warehouse.without_stored(
                METRIC_QUARANTINE, rejected, _REPORT_KEY
            )
            release.write(METRIC_QUARANTINE, rejected, append=True)

    run_feed_stream(source, warehouse, METRICS.name, load_batch, **schedule)
    return warehouse[METRICS.name].select(*METRICS.columns, "arrival_id")


def stream_kpi_daily_totals(
    spark: SparkSession, source: Source, output: str | None = None, **schedule
) -> DataFrame:
    """Maintain daily totals per platform and goal. Late reports update the totals for their metric date."""
    return _stream_kpi_changes(
        spark, source, output, DAILY_TOTALS_TABLE, update_daily_totals, schedule
    )


def stream_red_flag_alerts(
    spark: SparkSession, source: Source, output: str | None = None, **schedule
) -> DataFrame:
    """Maintain one current alert per collaboration with high-risk days."""
    alerts = _stream_kpi_changes(
        spark, source, output, ALERTS_TABLE, update_alerts, schedule
    )
    return alerts.drop("revision")


def stream_feed_quality(
    spark: SparkSession, source: Source, output: str | None = None, **schedule
) -> DataFrame:
    """Maintain counts of rejected, unverified, incomplete and late reports by received date and platform."""
    tables, warehouse = open_with_output(spark, source, output)
    run_feed_stream(
        source,
        warehouse,
        FEED_QUALITY_TABLE,
        partial(update_feed_quality, parents=tables),
        **schedule,
    )
    return warehouse[FEED_QUALITY_TABLE]


def _stream_kpi_changes(
    spark: SparkSession,
    source: Source,
    output: str | None,
    table: str,
    apply_changes: Callable[[Release, ChangeSet, DataFrame], None],
    schedule: dict,
) -> DataFrame:
    """Call `apply_changes` with each batch's change set and the placement context, which is materialized once."""
    tables, warehouse = open_with_output(spark, source, output)
    placements = kpi.build_placements_from_raw(tables).select(_CONTEXT_COLUMNS)
    with materialized(placements) as context:

        def process_batch(release: Release, batch: DataFrame) -> None:
            candidates = metrics.first_possible_arrivals(batch)
            apply_changes(
                release,
                upsert_first_arrivals(
                    release, f"state/{table}/{METRICS.name}", candidates
                ),
                context,
            )

        run_feed_stream(source, warehouse, table, process_batch, **schedule)
    return warehouse[table]
