"""Sanity-check reports for the KPI table after a build or refresh."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnull, lit, trunc

from sponsorlens.operators.frames import (
    get_top_n_per_key,
    create_literal_df,
    count_rows_per_key,
)
from sponsorlens.reports.measures import average, aggregate_by_goal_with_total, total
from sponsorlens.vocabulary import GOALS

PREVIEW_COLUMNS = [
    "campaign_goal",
    "collaboration_id",
    "metric_date",
    "creator_name",
    "platform_name",
    "brand_name",
    "engagement_rate",
    "ctr",
    "cpm",
    "cpl",
    "cpa",
    "roas",
    "conversion_rate",
    "lead_conversion_rate",
    "unique_reach_rate",
    "budget_utilisation_pct",
]


def preview_by_goal(kpi: DataFrame, limit: int = 2) -> DataFrame:
    """Return the first `limit` rows per standard goal, sorted by all preview columns for deterministic output."""
    preview_df = kpi.filter(col("campaign_goal").isin(*GOALS)).select(PREVIEW_COLUMNS)
    return get_top_n_per_key(
        preview_df, ["campaign_goal"], PREVIEW_COLUMNS[1:], limit
    ).drop("place")


def build_goal_count_aggregates() -> list[Column]:
    """Build a row count per standard goal, aliased by goal name and usable with `observe` during a write."""
    return [count_if(col("campaign_goal") == goal).alias(goal) for goal in GOALS]


def count_rows_by_goal(
    kpi: DataFrame, counted: Mapping[str, int] | None = None
) -> DataFrame:
    """Count rows overall and per goal, largest first. Goals with precomputed counts in `counted` are not scanned."""
    goal_counts_df = count_rows_per_key(kpi, ["campaign_goal"])
    if counted:
        precomputed_rows = [
            {"campaign_goal": goal, "row_count": count}
            for goal, count in counted.items()
            if count
        ]
        remaining_df = goal_counts_df.filter(
            isnull("campaign_goal") | ~col("campaign_goal").isin(*counted)
        )
        goal_counts_df = remaining_df.unionByName(
            create_literal_df(
                kpi.sparkSession,
                precomputed_rows,
                "campaign_goal string, row_count bigint",
            )
        )
    summary_df = aggregate_by_goal_with_total(
        goal_counts_df, total("row_count", "row_count")
    )
    return summary_df.fillna(0, "row_count").orderBy(
        desc("is_total"), desc("row_count")
    )


def compute_monthly_growth(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return row counts before and after a refresh, with the updated metrics, per goal and month."""
    is_new = col("is_new")
    refreshed_df = existing_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    return refreshed_df.groupBy(
        "campaign_goal", trunc("metric_date", "month").alias("metric_month")
    ).agg(
        count_if(~is_new).alias("rows_before"),
        count_if(is_new).alias("rows_added"),
        F.count("*").alias("rows_after"),
        total("impressions"),
        average("engagement_rate"),
    )
