"""Data quality checks for business rules that schema constraints do not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, isnull, lit, when

from sponsorlens.functions.text import is_allowed_for_key, title_case
from sponsorlens.operators.frames import Tables, count_rows_per_key, union_all
from sponsorlens.operators.kpi import PLACEMENT_KEY
from sponsorlens.operators.repairs import title_case_table
from sponsorlens.operators.rules import Rule, count_rules
from sponsorlens.vocabulary import (
    CAMPAIGN_TYPES_BY_GOAL,
    CONTENT_TYPES_BY_GOAL,
    CONVERSION,
    LEAD_GENERATION,
)

# Minimum and maximum duration in days, for Brand Ambassador campaigns and for all others.
AMBASSADOR_DURATION_RANGE_DAYS = (90, 1095)
STANDARD_DURATION_RANGE_DAYS = (14, 90)

# Minimum and maximum percentage of a campaign's budget paid to creators.
PAYMENT_SHARE_RANGE_PCT = (60, 85)


def find_goal_mismatches(tables: Tables) -> DataFrame:
    """Return campaign types and content types not allowed for the campaign's goal, with counts."""
    campaigns = tables["campaigns"]
    content_type_counts = count_rows_per_key(
        tables["collaborations"], ["campaign_id", "content_type"]
    )
    return union_all(
        [
            _count_disallowed_values(
                campaigns.withColumn("row_count", lit(1)),
                "campaign_type",
                CAMPAIGN_TYPES_BY_GOAL,
            ),
            _count_disallowed_values(
                content_type_counts.join(campaigns, "campaign_id"),
                "content_type",
                CONTENT_TYPES_BY_GOAL,
            ),
        ]
    )


def _count_disallowed_values(
    counts_df: DataFrame, column: str, allowed_by_goal: dict[str, tuple[str, ...]]
) -> DataFrame:
    # Aggregate by raw value first to title-case a few hundred labels instead of every row.
    raw_value_counts = counts_df.groupBy("campaign_goal", column).agg(
        F.sum("row_count").alias("row_count")
    )
    return (
        raw_value_counts.groupBy(
            lit(column).alias("rule"),
            title_case("campaign_goal").alias("campaign_goal"),
            title_case(column).alias("value"),
        )
        .agg(F.sum("row_count").alias("violations"))
        .filter(
            ~is_allowed_for_key(col("campaign_goal"), col("value"), allowed_by_goal)
        )
    )


def count_business_rule_violations(tables: Tables) -> DataFrame:
    """Count the rows that violate each business rule."""
    campaigns = title_case_table(tables, "campaigns")
    active_brands = tables["brands"].join(
        campaigns.select("brand_id").distinct(), "brand_id"
    )
    companies_without_campaign = tables["parent_companies"].join(
        active_brands.select("company_id").distinct(), "company_id", "left_anti"
    )
    collaborations_without_platform = tables["collaborations"].join(
        tables["collaboration_platforms"].select("collaboration_id").distinct(),
        "collaboration_id",
        "left_anti",
    )
    return union_all(
        [
            _count_campaign_violations(campaigns, tables),
            _count_metric_violations(campaigns, tables),
            count_rules(
                companies_without_campaign,
                _build_rules("parent_companies", company_without_campaign=lit(True)),
            ),
            count_rules(
                collaborations_without_platform,
                _build_rules(
                    "collaborations", collaboration_without_platform=lit(True)
                ),
            ),
        ]
    ).select("rule", "violations")


def _build_rules(table_name: str, **violation_conditions: Column) -> list[Rule]:
    return [
        Rule("business_rules", table_name, None, name, condition)
        for name, condition in violation_conditions.items()
    ]


def _count_campaign_violations(campaigns: DataFrame, tables: Tables) -> DataFrame:
    hire_totals = (
        tables["collaborations"]
        .groupBy("campaign_id")
        .agg(count("*").alias("hires"), F.sum("payment_amount").alias("paid"))
    )
    product_brands = tables["products"].select(
        "product_id", col("brand_id").alias("maker_id")
    )
    duration_days = datediff("end_date", "start_date")
    budget = col("budget")
    is_ambassador = col("campaign_type") == "Brand Ambassador"
    lower_bound, upper_bound = (budget * percent for percent in PAYMENT_SHARE_RANGE_PCT)
    rules = _build_rules(
        "campaigns",
        duration=~when(
            is_ambassador, duration_days.between(*AMBASSADOR_DURATION_RANGE_DAYS)
        ).otherwise(duration_days.between(*STANDARD_DURATION_RANGE_DAYS)),
        payment_share=(budget > 0)
        & ~(100 * col("paid")).between(lower_bound, upper_bound),
        foreign_product=col("maker_id") != col("brand_id"),
        campaign_without_creator=isnull("hires"),
    )
    return count_rules(
        campaigns.join(hire_totals, "campaign_id", "left").join(
            product_brands, "product_id", "left"
        ),
        rules,
    )


def _count_metric_violations(campaigns: DataFrame, tables: Tables) -> DataFrame:
    """Count metric rows on an unlinked platform, and rows with measures that belong to another goal."""
    has_leads = isnotnull("leads") | isnotnull("lead_quality_score")
    has_sales = isnotnull("conversions") | isnotnull("revenue_generated")
    metric_counts = count_rows_per_key(
        tables["performance_metrics"].filter(isnotnull("collaboration_id")),
        [*PLACEMENT_KEY, has_leads.alias("has_leads"), has_sales.alias("has_sales")],
    )
    platform_links = (
        tables["collaboration_platforms"].distinct().withColumn("is_linked", lit(True))
    )
    collaboration_goals = tables["collaborations"].join(campaigns, "campaign_id")
    goal = col("campaign_goal")
    has_unexpected_leads = col("has_leads") & (goal != LEAD_GENERATION)
    has_unexpected_sales = col("has_sales") & (goal != CONVERSION)
    rules = _build_rules(
        "performance_metrics",
        unlinked_metric=isnotnull("platform_id") & isnull("is_linked"),
        metric_outside_goal=has_unexpected_leads | has_unexpected_sales,
    )
    enriched_counts = metric_counts.join(platform_links, PLACEMENT_KEY, "left").join(
        collaboration_goals, "collaboration_id", "left"
    )
    return count_rules(enriched_counts, rules, weight=col("row_count"))
