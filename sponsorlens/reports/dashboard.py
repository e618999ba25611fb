"""Dashboard summary metrics, overall and for every filter combination."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, grouping, inline, lit, struct, when

from sponsorlens.operators.frames import union_all
from sponsorlens.reports.measures import (
    aggregate_by_goal_with_total,
    distinct,
    partial_average,
    merged_average,
    total,
)
from sponsorlens.sources.scratch import materialize

# Maps each filter column to the flag indicating that all of its values are selected.
FILTERS = {
    "campaign_goal": "all_goals",
    "platform_name": "all_platforms",
    "niche": "all_niches",
}

# Distinct-count tasks expand each input row eightfold, once per grouping set.
CAMPAIGN_CREATOR_PAIRS_PER_TASK = 100_000

_FILTER_KEY = [*FILTERS.values(), *FILTERS]
_MEASURE_COLUMNS = [
    "metric_rows",
    "campaign_count",
    "creator_count",
    "avg_engagement_rate",
    "avg_ctr",
    "total_impressions",
]


def _aggregate_by_campaign_creator(
    kpi_df: DataFrame, *filter_columns: str
) -> DataFrame:
    """Pre-aggregate by campaign, creator and filter columns so grouping sets do not replicate daily rows."""
    return kpi_df.groupBy(*filter_columns, "campaign_id", "creator_id").agg(
        count("*").alias("metric_rows"),
        total("impressions", "impressions"),
        total("unique_reach", "unique_reach"),
        *partial_average("engagement_rate"),
        *partial_average("ctr"),
    )


def executive_overview(kpi_df: DataFrame) -> DataFrame:
    """Return campaign and creator counts, reach and average rates per goal and overall."""
    return aggregate_by_goal_with_total(
        _aggregate_by_campaign_creator(kpi_df, "campaign_goal"),
        distinct("campaign_id", "campaign_count"),
        distinct("creator_id", "creator_count"),
        total("impressions"),
        total("unique_reach"),
        merged_average("engagement_rate"),
        merged_average("ctr"),
    ).fillna(0, ["campaign_count", "creator_count"])


def filter_totals(kpi_df: DataFrame) -> DataFrame:
    """Compute metrics for each goal, platform and niche combination in the data, including "all" subtotals."""
    pairs_df = materialize(_aggregate_by_campaign_creator(kpi_df, *FILTERS))
    cube_df = pairs_df.cube(*FILTERS).agg(
        *[(grouping(column) == 1).alias(flag) for column, flag in FILTERS.items()],
        total("metric_rows", "metric_rows"),
        merged_average("engagement_rate"),
        merged_average("ctr"),
        total("impressions"),
    )
    num_partitions = max(
        pairs_df.count() // CAMPAIGN_CREATOR_PAIRS_PER_TASK + 1,
        kpi_df.sparkSession.sparkContext.defaultParallelism,
    )
    count_dfs = [
        _count_distinct_by_filters(
            pairs_df, f"{entity}_id", f"{entity}_count", num_partitions
        )
        for entity in ("campaign", "creator")
    ]
    return (
        union_all([cube_df, *count_dfs])
        .groupBy(_FILTER_KEY)
        .agg(*[F.max(name).alias(name) for name in _MEASURE_COLUMNS])
    )


def _count_distinct_by_filters(
    pairs_df: DataFrame, id_column: str, alias: str, num_partitions: int
) -> DataFrame:
    """Return exact distinct ID counts per filter combination. Partitioning by ID avoids shuffling exploded rows."""

    def build_filter_key(unfiltered_mask: tuple[bool, ...]) -> Column:
        flags = dict(zip(FILTERS, map(lit, unfiltered_mask)))
        values = [
            when(~is_unfiltered, col(column)).alias(column)
            for column, is_unfiltered in flags.items()
        ]
        return struct(
            *[
                is_unfiltered.alias(FILTERS[column])
                for column, is_unfiltered in flags.items()
            ],
            *values,
        )

    filter_keys = array(
        *map(build_filter_key, product((False, True), repeat=len(FILTERS)))
    )
    partitioned_df = (
        pairs_df.select(id_column, *FILTERS)
        .distinct()
        .repartition(num_partitions, id_column)
    )
    return (
        partitioned_df.select(id_column, inline(filter_keys))
        .distinct()
        .groupBy(_FILTER_KEY)
        .agg(count(id_column).alias(alias))
    )
