"""KPI table storage: the partition layout and tracking of processed metric writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sponsorlens.operators import kpi
from sponsorlens.operators.frames import Tables
from sponsorlens.schema import METRICS
from sponsorlens.sources.tables import Source, open_tables
from sponsorlens.sources.warehouse import Release, Warehouse, get_tombstone_table_name
from sponsorlens.vocabulary import GOALS

KPI_TABLE = "kpi_summary"

# Goals are free text, which makes a poor partition key. All but the five standard goals share one partition.
_OTHER_GOALS_PARTITION = "other"

# Progress key for the metric and tombstone writes that the table covers, if it was built from stored metrics.
_PROCESSED_WRITES_KEY = f"{KPI_TABLE}/measured_through"


def write_kpi(release: Release, kpi_df: DataFrame, append: bool = False) -> DataFrame:
    """Write KPI rows partitioned by goal.

    Every file spans all platforms and niches but is sorted by them, so filters on them can skip Parquet pages.
    """
    goal = col("campaign_goal")
    output_df = kpi_df.withColumn(
        "goal_folder", when(goal.isin(*GOALS), goal).otherwise(_OTHER_GOALS_PARTITION)
    )
    output_df = output_df.sortWithinPartitions("goal_folder", "platform_name", "niche")
    return _restore_kpi_schema(
        release.write(KPI_TABLE, output_df, append, partition_by=["goal_folder"])
    )


def mark_up_to_date(release: Release) -> None:
    """Record that, as of this release, the KPI table covers exactly the published metrics."""
    release.mark(_PROCESSED_WRITES_KEY, _get_metric_writes(release.warehouse))


def can_refresh_incrementally(warehouse: Warehouse) -> bool:
    """Return whether the KPI table was built from the stored metrics and any changes since were append-only."""
    processed = warehouse.progress(_PROCESSED_WRITES_KEY)
    current = _get_metric_writes(warehouse)
    return (
        bool(processed)
        and set(processed["rows"]) <= set(current["rows"])
        and processed["withdrawn"] == current["withdrawn"]
    )


def read_unprocessed_metrics(warehouse: Warehouse) -> DataFrame:
    """Read the metric rows appended since the last KPI refresh."""
    processed_writes = warehouse.progress(_PROCESSED_WRITES_KEY)["rows"]
    return warehouse.rows_of(
        METRICS.name,
        [
            write_id
            for write_id in warehouse.writes(METRICS.name)
            if write_id not in processed_writes
        ],
    )


def _get_metric_writes(warehouse: Warehouse) -> dict[str, list[str]]:
    return {
        "rows": warehouse.writes(METRICS.name),
        "withdrawn": warehouse.writes(get_tombstone_table_name(METRICS.name)),
    }


def _restore_kpi_schema(stored_df: DataFrame) -> DataFrame:
    """Select the 44 KPI columns, deriving the goal from the partition column to enable partition pruning."""
    is_other = col("goal_folder") == _OTHER_GOALS_PARTITION
    standard_goals_df = stored_df.filter(~is_other).withColumn(
        "campaign_goal", col("goal_folder")
    )
    return standard_goals_df.unionByName(stored_df.filter(is_other)).select(
        kpi.KPI_COLUMNS
    )


def read_stored_kpi(tables: Tables) -> DataFrame:
    """Read the published KPI table."""
    return _restore_kpi_schema(tables[KPI_TABLE])


def read_kpi(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source's stored KPI table, or derive the same rows from its raw tables if it has none."""
    tables = open_tables(spark, source)
    return read_stored_kpi(tables) if KPI_TABLE in tables else kpi.derive_kpi(tables)
