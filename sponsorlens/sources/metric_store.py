"""Metric table storage: partitioned by month, with one schema shared by every job that writes it.

Each row retains the `arrival_id` and `received_at` of its original report, so all validation
checks for incoming reports also work on stored rows.
"""

from pyspark.sql import DataFrame

from sponsorlens.schema import METRIC_KEY, METRICS
from sponsorlens.sources.warehouse import Release, Warehouse

_IS_LOADED_KEY = f"{METRICS.name}/is_loaded"
_FROM_SOURCE_KEY = f"{METRICS.name}/from_source"


def mark_loaded(release: Release) -> None:
    """Record that the table contains validated reports deduplicated by key, rather than raw arrivals."""
    release.mark(_IS_LOADED_KEY, True)


def holds_loaded_metrics(warehouse: Warehouse) -> bool:
    """Return whether the metric table is marked as loaded."""
    return bool(warehouse.progress(_IS_LOADED_KEY))


def restore_appended_metrics(release: Release, replacement_df: DataFrame) -> None:
    """Restore rows appended by batches, uploads and streams after the table is overwritten from a source.

    On a key conflict, the replacement row takes precedence.
    """
    warehouse = release.warehouse
    release.mark(_FROM_SOURCE_KEY, release.writes(METRICS.name))
    source_writes = warehouse.progress(_FROM_SOURCE_KEY) or []
    if appended_writes := [
        write_id
        for write_id in warehouse.writes(METRICS.name)
        if write_id not in source_writes
    ]:
        retained_df = warehouse.rows_of(METRICS.name, appended_writes).join(
            replacement_df, list(METRIC_KEY), "left_anti"
        )
        release.write(
            METRICS.name, retained_df.select(replacement_df.columns), append=True
        )
