"""Campaign performance and cost-efficiency reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, struct, when

from sponsorlens.functions.arithmetic import (
    correlation,
    decimal_ratio,
    positive_or_null,
    unrounded_mean,
)
from sponsorlens.functions.tiers import duration_tier
from sponsorlens.operators.kpi import INTERACTIONS
from sponsorlens.reports.measures import (
    ascending,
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
from sponsorlens.vocabulary import (
    AWARENESS,
    CONVERSION,
    ENGAGEMENT,
    LEAD_GENERATION,
    REACH,
)


@from_totals
def campaign_type_goal_alignment(totals: DataFrame) -> DataFrame:
    """Rank campaign types by average engagement rate within each goal."""
    return (
        totals.groupBy("campaign_goal", "campaign_type")
        .agg(
            distinct("campaign_id", "campaign_count"),
            *build_performance_aggregates(),
            merged_average("budget_utilisation_pct", "avg_budget_utilisation"),
        )
        .orderBy(*ascending("campaign_goal"), descending("avg_engagement_rate"))
    )


@from_totals
def duration_tier_performance(totals: DataFrame) -> DataFrame:
    """Aggregate performance metrics by campaign duration tier."""
    return (
        totals.groupBy(
            duration_tier(col("campaign_duration_days")).alias("duration_tier")
        )
        .agg(
            distinct("campaign_id", "campaign_count"),
            *build_rate_aggregates(),
            merged_average("impressions_per_day"),
            total("impressions"),
        )
        .orderBy("duration_tier")
    )


@from_totals
def budget_efficiency(totals: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top campaigns by impressions per budget dollar.

    Campaigns with a null or zero budget have a null ratio and appear at the top, as nulls sort first.
    """
    campaign_keys = ("campaign_name", "campaign_goal", "brand_name", "budget")
    engagement_per_1000_dollars = decimal_ratio(
        "sum(engagement_rate_sum)",
        "sum(engagement_rate_count) * budget",
        times=1000,
        precision=22,
        places=4,
    )
    return (
        totals.groupBy(*campaign_keys)
        .agg(
            total("impressions"),
            merged_average("engagement_rate"),
            decimal_ratio("sum(impressions)", "budget").alias("impressions_per_dollar"),
            engagement_per_1000_dollars.alias("engagement_per_1000_dollars"),
        )
        .orderBy(descending("impressions_per_dollar"), *ascending(*campaign_keys))
        .limit(limit)
    )


def campaign_scorecard(kpi_df: DataFrame) -> DataFrame:
    """Compute each campaign's totals and goal-specific KPI, counting each payment once."""
    campaign_keys = ("campaign_id", "campaign_goal", "budget")
    collaboration_totals_df = kpi_df.groupBy(
        *campaign_keys, "collaboration_id", "payment_amount"
    ).agg(
        *[total(name, name) for name in ("impressions", "leads", "revenue_generated")],
        F.sum(expr(INTERACTIONS)).alias("interactions"),
    )
    campaign_totals_df = collaboration_totals_df.groupBy(*campaign_keys).agg(
        count("*").alias("collaborations"),
        F.sum("payment_amount").cast("decimal(22,2)").alias("spend"),
        total("impressions"),
        total("leads"),
        F.sum("revenue_generated").cast("decimal(22,2)").alias("total_revenue"),
        total("interactions", "interactions"),
    )
    goal = col("campaign_goal")
    goal_kpi = (
        when(
            goal.isin(AWARENESS, REACH),
            _build_goal_kpi("cpm", "spend", "total_impressions", 1000),
        )
        .when(
            goal == ENGAGEMENT,
            _build_goal_kpi(
                "engagement_rate", "interactions", "total_impressions", 100
            ),
        )
        .when(goal == LEAD_GENERATION, _build_goal_kpi("cpl", "spend", "total_leads"))
        .when(goal == CONVERSION, _build_goal_kpi("roas", "total_revenue", "spend"))
    )
    return (
        campaign_totals_df.withColumn("verdict", goal_kpi)
        .select("*", "verdict.*")
        .drop("verdict", "interactions")
    )


def _build_goal_kpi(
    name: str, numerator: str, denominator: str, multiplier: int = 1
) -> Column:
    value = decimal_ratio(
        numerator, positive_or_null(denominator), multiplier, precision=22
    )
    return struct(lit(name).alias("goal_kpi"), value.alias("goal_kpi_value"))


def spend_performance_correlation(kpi_df: DataFrame) -> DataFrame:
    """Correlate budget with engagement and impressions per industry, using one observation per campaign."""
    return (
        kpi_df.filter(isnotnull("budget") & isnotnull("engagement_rate"))
        .groupBy("industry", "campaign_id", "budget")
        .agg(
            unrounded_mean("engagement_rate").alias("engagement"), total("impressions")
        )
        .groupBy("industry")
        .agg(
            count("*").alias("campaign_count"),
            correlation("budget", "engagement").alias("budget_engagement_corr"),
            correlation("budget", "total_impressions").alias("budget_impressions_corr"),
        )
    )
