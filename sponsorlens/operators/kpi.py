"""Build the wide KPI table: verified daily metrics with their dimensions and eleven goal-aware KPIs.

Dimensions are joined first, per placement (a collaboration on one platform), so the much
larger metric table goes through a single join.
"""

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr

from sponsorlens.functions.arithmetic import to_cents, integer_ratio
from sponsorlens.functions.tiers import budget_tier
from sponsorlens.operators.frames import Tables
from sponsorlens.operators.metrics import MEASURES, get_deduplicated_metrics
from sponsorlens.operators.repairs import (
    impute_payments,
    compute_tier_mean_payments,
    title_case_tables,
)
from sponsorlens.vocabulary import AWARENESS, CONVERSION, LEAD_GENERATION, REACH

PLACEMENT_KEY = ["collaboration_id", "platform_id"]

CONTEXT_COLUMNS = [
    "collaboration_id",
    "creator_id",
    "campaign_id",
    "brand_id",
    "company_id",
    "creator_name",
    "niche",
    "follower_count",
    "platform_name",
    "brand_name",
    "industry",
    "company_name",
    "campaign_name",
    "campaign_type",
    "campaign_goal",
    "start_date",
    "end_date",
    "budget",
    "campaign_duration_days",
    "content_type",
    "payment_amount",
]

KPI_NAMES = [
    "engagement_rate",
    "ctr",
    "unique_reach_rate",
    "cpm",
    "cpl",
    "cpa",
    "roas",
    "conversion_rate",
    "lead_conversion_rate",
    "impressions_per_day",
    "budget_utilisation_pct",
]

KPI_COLUMNS = [*CONTEXT_COLUMNS, "metric_date", *MEASURES, *KPI_NAMES]

# SQL expression for the sum of likes, comments and shares, treating nulls as zero.
INTERACTIONS = "(coalesce(likes, 0L) + coalesce(comments, 0L) + coalesce(shares, 0L))"


def has_complete_creator() -> Column:
    """Return whether the row's creator has both a name and a niche."""
    return col("creator_name").isNotNull() & col("niche").isNotNull()


def enrich_collaborations(tables: Tables) -> DataFrame:
    """Inner join collaborations to their campaign, brand, company and creator."""
    campaigns = (
        tables["parent_companies"]
        .join(tables["brands"], "company_id")
        .join(tables["campaigns"], "brand_id")
    )
    # Join campaigns last because their rows are the widest.
    return (
        tables["collaborations"]
        .join(tables["creators"], "creator_id")
        .join(campaigns, "campaign_id")
    )


def build_placements(cleaned_tables: Tables) -> DataFrame:
    """Return one row per KPI-eligible placement, with its dimension columns."""
    return _join_placement_tables(cleaned_tables).filter(has_complete_creator())


def build_placements_from_raw(
    tables: Tables, only_for: DataFrame | None = None
) -> DataFrame:
    """Build placements like `build_placements`, but from raw tables, applying the repairs inline.

    If a batch of metrics is passed as `only_for`, only its collaborations are joined.
    """
    # Title-casing preserves nulls, so filtering first gives the same result and allows predicate pushdown.
    filtered_tables = ChainMap(
        {"creators": tables["creators"].filter(has_complete_creator())}, tables
    )
    placements = _join_placement_tables(title_case_tables(filtered_tables), only_for)
    placements_with_tier = placements.withColumn(
        "budget_tier", budget_tier(col("budget"))
    )
    return impute_payments(placements_with_tier, compute_tier_mean_payments(tables))


def _join_placement_tables(
    tables: Tables, only_for: DataFrame | None = None
) -> DataFrame:
    collaborations = tables["collaborations"]
    platform_links = tables["collaboration_platforms"].distinct()
    if only_for is not None:
        collaborations = collaborations.join(only_for, "collaboration_id", "left_semi")
        platform_links = platform_links.join(only_for, PLACEMENT_KEY, "left_semi")
    enriched_collaborations = enrich_collaborations(
        ChainMap({"collaborations": collaborations}, tables)
    )
    return enriched_collaborations.join(
        platform_links.join(tables["platforms"], "platform_id"), "collaboration_id"
    )


def build_kpi_rows(metrics: DataFrame, placements: DataFrame) -> DataFrame:
    """Build KPI table rows from stored metrics and their placements."""
    # Both sides grow with the data. Without the hint, Spark overestimates the joined placements and
    # broadcasts the metrics instead whenever their compressed files look small.
    return with_kpis(metrics, placements.hint("merge")).select(KPI_COLUMNS)


def with_kpis(metrics: DataFrame, placements: DataFrame) -> DataFrame:
    """Join verified metrics to their placements and add the eleven KPIs, keeping all columns of both."""
    payment_cents = to_cents("payment_amount")
    placements = placements.withColumns(
        {
            "campaign_duration_days": datediff("end_date", "start_date"),
            "payment_cents": expr(payment_cents),
            "budget_utilisation_pct": integer_ratio(
                payment_cents, to_cents("budget"), times=100
            ),
        }
    )
    # Both sides are already partitioned by collaboration. An equality on the platform would trigger another shuffle.
    joined_df = metrics.filter("is_verified").join(
        placements.withColumnRenamed("platform_id", "_placed"), "collaboration_id"
    )
    is_same_platform = col("platform_id").between(col("_placed"), col("_placed"))
    return (
        joined_df.filter(is_same_platform)
        .drop("_placed")
        .withColumns(_build_daily_kpi_columns())
    )


def _build_daily_kpi_columns() -> dict[str, Column]:
    """Build the KPI columns that depend on daily metrics. Goal-specific KPIs are null for other goals.

    Cost and return KPIs compare the collaboration's full payment with one day on one platform.
    """
    is_reach_goal = f"campaign_goal IN ('{AWARENESS}', '{REACH}')"
    is_lead_goal = f"campaign_goal = '{LEAD_GENERATION}'"
    is_conversion_goal = f"campaign_goal = '{CONVERSION}'"
    return {
        "engagement_rate": integer_ratio(INTERACTIONS, "impressions", times=100),
        "ctr": integer_ratio("clicks", "impressions", times=100),
        "impressions_per_day": integer_ratio("impressions", "campaign_duration_days"),
        "unique_reach_rate": integer_ratio(
            "unique_reach", "impressions", times=100, only_if=is_reach_goal
        ),
        "cpm": _cost_per_unit("impressions", times=1000, only_if=is_reach_goal),
        "cpl": _cost_per_unit("leads", only_if=is_lead_goal),
        "lead_conversion_rate": integer_ratio(
            "leads", "clicks", times=100, only_if=is_lead_goal
        ),
        "cpa": _cost_per_unit("conversions", only_if=is_conversion_goal),
        "roas": integer_ratio(
            to_cents("revenue_generated"), "payment_cents", only_if=is_conversion_goal
        ),
        "conversion_rate": integer_ratio(
            "conversions", "clicks", times=100, only_if=is_conversion_goal
        ),
    }


def _cost_per_unit(units_column: str, only_if: str, times: int = 1) -> Column:
    return integer_ratio("payment_cents", f"100L * {units_column}", times, only_if)


def derive_kpi(tables: Tables) -> DataFrame:
    """Build the KPI table directly from raw tables, without persisting intermediate results."""
    return build_kpi_rows(
        get_deduplicated_metrics(tables), build_placements_from_raw(tables)
    )
