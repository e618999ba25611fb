"""Creator and niche performance reports. Reports grouped by name combine creators who share a name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    sort_array,
    when,
)

from sponsorlens.functions.tiers import (
    FIXED_THRESHOLDS,
    FOLLOWER_BOUNDS,
    RiskLimits,
    creator_tier,
    is_high_risk,
)
from sponsorlens.operators.frames import get_top_n_per_key
from sponsorlens.reports.measures import (
    ascending,
    average,
    descending,
    distinct,
    merged_average,
    total,
)
from sponsorlens.reports.totals import (
    from_totals,
    build_performance_aggregates,
    build_rate_aggregates,
)


@from_totals
def niche_effectiveness(totals: DataFrame, min_creators: int = 3) -> DataFrame:
    """Rank niches by engagement rate per industry and goal, requiring at least `min_creators` creators."""
    return (
        totals.groupBy("industry", "campaign_goal", "niche")
        .agg(distinct("creator_id", "creator_count"), *build_performance_aggregates())
        .filter(col("creator_count") >= min_creators)
        .orderBy(
            *ascending("industry", "campaign_goal"), descending("avg_engagement_rate")
        )
    )


@from_totals
def creator_versatility(totals: DataFrame, min_platforms: int = 2) -> DataFrame:
    """Return creators active on at least `min_platforms` platforms, most consistent engagement first.

    Despite its name, `engagement_variance` is the range (max - min) of daily engagement rates.
    """
    # Pre-aggregate by platform so that collect_list does not run over the daily rows.
    platform_totals_df = totals.groupBy("creator_name", "niche", "platform_name").agg(
        *[
            total(name, name)
            for name in (
                "engagement_rate_sum",
                "engagement_rate_count",
                "ctr_sum",
                "ctr_count",
            )
        ],
        F.max("engagement_rate_max").alias("best"),
        F.min("engagement_rate_min").alias("worst"),
    )
    return (
        platform_totals_df.groupBy("creator_name", "niche")
        .agg(
            count("platform_name").alias("platforms_active_on"),
            merged_average("engagement_rate"),
            merged_average("ctr"),
            (F.max("best") - F.min("worst"))
            .cast("decimal(18,2)")
            .alias("engagement_variance"),
            array_join(sort_array(collect_list("platform_name")), ", ").alias(
                "platforms"
            ),
        )
        .filter(col("platforms_active_on") >= min_platforms)
        .orderBy(
            *ascending("engagement_variance"),
            descending("avg_engagement_rate"),
            "creator_name",
        )
    )


@from_totals
def top_creators(totals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top creator-platform pairs by average engagement rate, with no minimum sample size."""
    keys = ("creator_name", "niche", "platform_name")
    ranked_df = (
        totals.groupBy(*keys)
        .agg(*build_rate_aggregates())
        .orderBy(descending("avg_engagement_rate"), *ascending(*keys))
    )
    return ranked_df.limit(limit)


@from_totals
def creator_tier_performance(
    totals: DataFrame, bounds: Sequence[int] = FOLLOWER_BOUNDS
) -> DataFrame:
    """Aggregate performance metrics by follower-count tier."""
    tier = creator_tier(col("follower_count"), bounds).alias("creator_tier")
    return totals.groupBy(tier).agg(
        distinct("creator_id", "creator_count"), *build_performance_aggregates()
    )


def creator_shortlist(
    kpi: DataFrame, limit: int = 10, limits: RiskLimits = FIXED_THRESHOLDS
) -> DataFrame:
    """Return the top creators by engagement per industry and goal, excluding those with any high-risk KPI row."""
    segment_keys = ["industry", "campaign_goal"]
    measured_collaboration_id = when(
        isnotnull("engagement_rate"), col("collaboration_id")
    )
    creator_stats_df = kpi.groupBy(
        *segment_keys, "creator_id", "creator_name", "niche"
    ).agg(
        count_distinct(measured_collaboration_id).alias("collaborations"),
        average("engagement_rate"),
        count_if(is_high_risk(limits)).alias("risky_days"),
    )
    # After aggregation, each creator has one row per industry and goal, so window partitions stay small.
    eligible_df = (
        creator_stats_df.withColumn(
            "risky_days", F.sum("risky_days").over(Window.partitionBy("creator_id"))
        )
        .filter(col("risky_days") == 0)
        .dropna(subset=[*segment_keys, "avg_engagement_rate"])
    )
    return get_top_n_per_key(
        eligible_df, segment_keys, [desc("avg_engagement_rate"), "creator_id"], limit
    ).select(
        *segment_keys,
        "place",
        "creator_id",
        "creator_name",
        "niche",
        "collaborations",
        "avg_engagement_rate",
    )
