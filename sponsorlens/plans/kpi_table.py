"""Jobs for building and refreshing the KPI table and scoring leads."""

from pyspark.sql import DataFrame, Observation, SparkSession

from sponsorlens.operators import kpi
from sponsorlens.operators.lead_scores import compute_lead_scores
from sponsorlens.plans.loading import BATCH_START, store_arrivals, take_batch
from sponsorlens.reports import table_health
from sponsorlens.schema import METRICS
from sponsorlens.sources import kpi_store
from sponsorlens.sources.insertions import open_with_output
from sponsorlens.sources.scratch import materialized
from sponsorlens.sources.tables import Source, open_tables
from sponsorlens.sources.warehouse import Warehouse


def kpi_summary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rebuild and overwrite the KPI table, and return the stored rows.

    Row counts per goal and in total are published alongside it as `reports/kpi_rows_by_goal`.
    """
    tables, warehouse = open_with_output(spark, source, output)
    observation = Observation()
    kpi_df = kpi.derive_kpi(tables).observe(
        observation, *table_health.build_goal_count_aggregates()
    )
    with warehouse.release() as release:
        stored = kpi_store.write_kpi(release, kpi_df)
        release.write(
            "reports/kpi_rows_by_goal",
            table_health.count_rows_by_goal(stored, counted=observation.get),
        )
    return stored


def refresh_kpi_for_new_metrics(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch_start: str = BATCH_START,
) -> DataFrame:
    """Incrementally refresh the KPI table with reports received from `batch_start` onward and return monthly growth.

    Stored metrics are immutable, so only those added since the last refresh, by any job, are processed
    and appended, which makes the refresh idempotent. The first run backfills the table from
    earlier reports. If any other table changes, run `full_refresh`.
    """
    tables, warehouse = open_with_output(spark, source, output)
    batch = take_batch(tables, warehouse, batch_start)
    if not kpi_store.can_refresh_incrementally(warehouse):
        _publish(
            warehouse,
            kpi.build_kpi_rows(
                warehouse[METRICS.name], kpi.build_placements_from_raw(tables)
            ),
        )

    existing_kpi = kpi_store.read_stored_kpi(warehouse)
    # Materialize the batch: loading makes several passes over it, and each would otherwise rescan the whole feed.
    with materialized(batch) as arrivals, warehouse.release() as release:
        store_arrivals(release, arrivals, tables)
    new_metrics = kpi_store.read_unprocessed_metrics(warehouse)
    new_rows = kpi.build_kpi_rows(
        new_metrics, kpi.build_placements_from_raw(tables, only_for=new_metrics)
    )
    return table_health.compute_monthly_growth(
        existing_kpi, _publish(warehouse, new_rows, append=True)
    )


def _publish(
    warehouse: Warehouse, kpi_df: DataFrame, append: bool = False
) -> DataFrame:
    with warehouse.release() as release:
        written = kpi_store.write_kpi(release, kpi_df, append)
        kpi_store.mark_up_to_date(release)
    return written


def score_lead_quality(
    spark: SparkSession, source: Source, adjustment: int = 0
) -> DataFrame:
    """Score each Lead Generation metric from the creator's fit with the industry and from engagement."""
    return compute_lead_scores(open_tables(spark, source), adjustment)
