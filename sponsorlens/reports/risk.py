"""Red-flag reports for deals with high budget utilisation and low engagement."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sponsorlens.functions.arithmetic import decimal_ratio
from sponsorlens.functions.tiers import (
    FIXED_THRESHOLDS,
    RiskLimits,
    is_high_risk,
    risk_tier,
)
from sponsorlens.operators.percentiles import compute_distributions, percentile
from sponsorlens.reports.measures import (
    ascending,
    descending,
    distinct,
    merged_average,
    total,
)
from sponsorlens.reports.totals import from_totals, build_performance_aggregates
from sponsorlens.sources.scratch import materialize

RISK_MEASURES = ["budget_utilisation_pct", "engagement_rate"]


@from_totals
def red_flag_scores(
    totals: DataFrame,
    min_utilisation: int = 20,
    max_engagement: int = 10,
    limit: int = 20,
) -> DataFrame:
    """Return the highest-risk deals, scored as budget utilisation divided by mean engagement rate.

    Both the score and the `max_engagement` filter use the unrounded mean. Deals with zero
    engagement have a null score and sort first.
    """
    dimensions = ("creator_name", "niche", "brand_name", "campaign_name")
    utilisation = col("budget_utilisation_pct")
    engagement_sum = col("engagement_rate_sum")
    engagement_count = col("engagement_rate_count")
    score = decimal_ratio(
        "budget_utilisation_pct * engagement_rate_count", "engagement_rate_sum"
    )
    return (
        totals.groupBy(*dimensions, "payment_amount")
        .agg(
            F.max(utilisation).alias("budget_utilisation_pct"),
            *build_performance_aggregates(),
            *[
                total(name, name)
                for name in ("engagement_rate_sum", "engagement_rate_count")
            ],
        )
        .filter(
            (utilisation > min_utilisation)
            & (engagement_sum < engagement_count * max_engagement)
        )
        .select(
            *dimensions,
            utilisation,
            "avg_engagement_rate",
            "avg_ctr",
            "total_impressions",
            "payment_amount",
            score.alias("red_flag_score"),
        )
        .orderBy(
            descending("red_flag_score"), *ascending(*dimensions, "payment_amount")
        )
        .limit(limit)
    )


@from_totals
def red_flag_creators(
    totals: DataFrame, limits: RiskLimits = FIXED_THRESHOLDS
) -> DataFrame:
    """Average budget utilisation and engagement per creator and campaign, using only high-risk rows.

    Rollups precompute `is_high_risk` with the fixed thresholds. Custom thresholds require daily rows.
    """
    return (
        totals.filter(
            col("is_high_risk") if limits == FIXED_THRESHOLDS else is_high_risk(limits)
        )
        .groupBy("creator_name", "campaign_name")
        .agg(
            merged_average("budget_utilisation_pct", "avg_budget_utilisation"),
            merged_average("engagement_rate"),
        )
        .orderBy(descending("avg_budget_utilisation"), "creator_name", "campaign_name")
    )


def red_flag_tiers(kpi: DataFrame, limits: RiskLimits = FIXED_THRESHOLDS) -> DataFrame:
    """Assign a `risk_tier` to each KPI row."""
    return kpi.select(
        "collaboration_id",
        "creator_id",
        "campaign_id",
        "platform_name",
        "metric_date",
        *RISK_MEASURES,
        risk_tier(limits).alias("risk_tier"),
    )


def red_flag_thresholds(kpi: DataFrame) -> DataFrame:
    """Derive the four thresholds from the data distribution, as one row in `RiskLimits` field order."""
    utilisation_column, engagement_column = RISK_MEASURES
    weight_sql = f"if(measure = '{engagement_column}', row_count, NULL)"
    return compute_distributions(kpi, RISK_MEASURES).agg(
        percentile(utilisation_column, Decimal("0.90"))
        .cast("decimal(20,4)")
        .alias("utilisation_p90"),
        percentile(utilisation_column, Decimal("0.75"))
        .cast("decimal(20,4)")
        .alias("utilisation_p75"),
        percentile(engagement_column, Decimal("0.25"))
        .cast("decimal(20,4)")
        .alias("engagement_p25"),
        decimal_ratio(f"sum(value * {weight_sql})", f"sum({weight_sql})").alias(
            "engagement_mean"
        ),
    )


def red_flag_recalibration(kpi: DataFrame) -> DataFrame:
    """Count rows and collaborations per risk tier transition when derived thresholds replace the fixed ones."""
    measures_df = materialize(kpi.select("collaboration_id", *RISK_MEASURES))
    derived_thresholds = RiskLimits(*red_flag_thresholds(measures_df).first())
    transitions = measures_df.groupBy(
        risk_tier().alias("fixed_tier"),
        risk_tier(derived_thresholds).alias("recalibrated_tier"),
    )
    return transitions.agg(
        count("*").alias("row_count"), distinct("collaboration_id", "collaborations")
    )
