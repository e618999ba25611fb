"""Platform comparison reports. Platforms that share a name are grouped together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from sponsorlens.reports.measures import (
    ascending,
    descending,
    distinct,
    merged_average,
    mean_min_max,
    total,
)
from sponsorlens.reports.totals import from_totals, build_performance_aggregates


@from_totals
def platform_engagement(totals: DataFrame) -> DataFrame:
    """Rank platforms by average engagement rate and include their reach metrics."""
    return (
        totals.groupBy("platform_name")
        .agg(
            distinct("collaboration_id", "total_collaborations"),
            *build_performance_aggregates(),
            total("unique_reach"),
            merged_average("impressions_per_day"),
        )
        .orderBy(descending("avg_engagement_rate"))
    )


@from_totals
def platform_niche_fit(totals: DataFrame) -> DataFrame:
    """Rank niches by average engagement rate on each platform."""
    return (
        totals.groupBy("platform_name", "niche")
        .agg(distinct("creator_id", "creator_count"), *build_performance_aggregates())
        .orderBy(*ascending("platform_name"), descending("avg_engagement_rate"))
    )


@from_totals
def platform_ctr(totals: DataFrame) -> DataFrame:
    """Rank platforms by average click-through rate."""
    return (
        totals.groupBy("platform_name")
        .agg(
            merged_average("ctr"),
            F.min("ctr_min").alias("min_ctr"),
            F.max("ctr_max").alias("max_ctr"),
            distinct("collaboration_id", "total_collaborations"),
            total("clicks"),
            total("impressions"),
        )
        .orderBy(descending("avg_ctr"))
    )


def platform_cost_efficiency(kpi: DataFrame) -> DataFrame:
    """Rank platforms by cost per thousand impressions (CPM), defined only for the Awareness and Reach goals."""
    return (
        kpi.filter(isnotnull("cpm"))
        .groupBy("platform_name", "campaign_goal")
        .agg(
            distinct("collaboration_id", "collaborations"),
            *mean_min_max("cpm"),
            total("impressions"),
        )
        .orderBy("avg_cpm")
    )
