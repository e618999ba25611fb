"""Cost and return reports for Lead Generation and Conversion campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from sponsorlens.functions.tiers import roas_tier
from sponsorlens.reports.measures import (
    average,
    descending,
    distinct,
    mean_min_max,
    total,
)
from sponsorlens.vocabulary import CONVERSION, LEAD_GENERATION


def _filter_goal_metrics(kpi: DataFrame, goal: str, column: str) -> DataFrame:
    return kpi.filter((col("campaign_goal") == goal) & isnotnull(column))


def lead_quality_by_niche(kpi: DataFrame) -> DataFrame:
    """Rank niche-industry pairs by average brand-assigned lead quality score."""
    return (
        _filter_goal_metrics(kpi, LEAD_GENERATION, "lead_quality_score")
        .groupBy("niche", "industry")
        .agg(
            distinct("collaboration_id", "collaborations"),
            average("lead_quality_score", "avg_lead_quality"),
            average("cpl"),
            average("lead_conversion_rate"),
            total("leads"),
        )
        .orderBy(descending("avg_lead_quality"))
    )


def cpl_benchmark(kpi: DataFrame) -> DataFrame:
    """Rank platform-niche pairs by average cost per lead, lowest first."""
    return (
        _filter_goal_metrics(kpi, LEAD_GENERATION, "cpl")
        .groupBy("platform_name", "niche")
        .agg(
            distinct("collaboration_id", "collaborations"),
            *mean_min_max("cpl"),
            average("lead_quality_score", "avg_lead_quality"),
        )
        .orderBy("avg_cpl")
    )


def cpa_analysis(kpi: DataFrame) -> DataFrame:
    """Rank platform, niche and campaign type combinations by average cost per acquisition, lowest first."""
    return (
        _filter_goal_metrics(kpi, CONVERSION, "cpa")
        .groupBy("platform_name", "niche", "campaign_type")
        .agg(
            distinct("collaboration_id", "collaborations"),
            *mean_min_max("cpa"),
            average("roas"),
            average("conversion_rate"),
        )
        .orderBy("avg_cpa")
    )


def roas_distribution(kpi: DataFrame) -> DataFrame:
    """Aggregate daily KPI rows by return on ad spend (ROAS) tier. Creators who share a name are counted once."""
    return (
        kpi.filter(isnotnull("roas"))
        .groupBy(roas_tier(col("roas")).alias("roas_tier"))
        .agg(
            count("*").alias("row_count"),
            *mean_min_max("roas"),
            distinct("creator_name", "creators_in_tier"),
        )
        .orderBy("roas_tier")
    )
