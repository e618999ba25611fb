"""Campaign performance reports by industry, company and brand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, struct

from sponsorlens.functions.tiers import BUDGET_TIER_LABELS, budget_tier
from sponsorlens.operators.frames import count_rows_per_key
from sponsorlens.operators.hot_keys import join_key_aggregates
from sponsorlens.operators.ranking import with_running_total
from sponsorlens.reports.measures import (
    ascending,
    average,
    descending,
    distinct,
    partial_average,
    merged_average,
)
from sponsorlens.reports.totals import from_totals, build_performance_aggregates
from sponsorlens.sources.scratch import materialize


@from_totals
def industry_comparison(totals: DataFrame) -> DataFrame:
    """Rank industries by average engagement rate."""
    return (
        totals.groupBy("industry")
        .agg(
            distinct("brand_id", "brand_count"),
            distinct("campaign_id", "campaign_count"),
            *build_performance_aggregates(),
            merged_average("budget", "avg_campaign_budget"),
        )
        .orderBy(descending("avg_engagement_rate"))
    )


@from_totals
def company_portfolio(totals: DataFrame) -> DataFrame:
    """Rank each company's brands by average engagement rate.

    `total_budget_spent` counts a campaign's budget once per KPI row, so it greatly overstates
    spend. Use `campaign_scorecard` for actual spend.
    """
    return (
        totals.groupBy("company_name", "brand_name", "industry")
        .agg(
            distinct("campaign_id", "campaign_count"),
            *build_performance_aggregates(),
            F.sum("budget_sum").cast("decimal(22,2)").alias("total_budget_spent"),
        )
        .orderBy(
            *ascending("company_name"), descending("avg_engagement_rate"), "brand_name"
        )
    )


@from_totals
def budget_tier_patterns(totals: DataFrame) -> DataFrame:
    """Aggregate performance metrics by industry and budget tier."""
    return (
        totals.groupBy(
            "industry",
            budget_tier(col("budget"), BUDGET_TIER_LABELS).alias("budget_tier"),
        )
        .agg(
            distinct("campaign_id", "campaign_count"),
            merged_average("budget"),
            *build_performance_aggregates(),
        )
        .orderBy(*ascending("industry", "budget_tier"))
    )


def brand_industry_benchmark(kpi_df: DataFrame) -> DataFrame:
    """Benchmark and rank each brand's engagement rate within its industry. Ties share a rank.

    Ranks come from a running total of brand counts per rate, because a window partitioned by
    industry would sort a large industry in a single task.
    """
    brands_df = materialize(
        kpi_df.filter(isnotnull("engagement_rate"))
        .groupBy("brand_id", "brand_name", "industry")
        .agg(average("engagement_rate"), *partial_average("engagement_rate"))
    )
    # Wrap the industry in a struct to make the join key null-safe.
    brands_df = brands_df.withColumn("peers", struct("industry"))
    rate_keys = ["peers", "avg_engagement_rate"]
    industries_df = brands_df.groupBy("peers").agg(
        merged_average("engagement_rate", "industry_engagement_rate")
    )
    rates_df = with_running_total(
        count_rows_per_key(brands_df, rate_keys),
        ["peers"],
        [desc("avg_engagement_rate")],
        col("row_count"),
    )
    return join_key_aggregates(
        brands_df, join_key_aggregates(rates_df, industries_df, ["peers"]), rate_keys
    ).select(
        "brand_id",
        "brand_name",
        "industry",
        "avg_engagement_rate",
        "industry_engagement_rate",
        (col("avg_engagement_rate") - col("industry_engagement_rate"))
        .cast("decimal(18,2)")
        .alias("engagement_gap"),
        (col("weight_before") + 1).alias("industry_rank"),
        col("group_weight").alias("industry_brands"),
    )
