"""Reporting tiers for budget, duration, ROAS, audience size and risk.

Conditions are evaluated in order and the first match applies. Unless noted, nulls fall into the last tier.
"""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when

BUDGET_TIER_NAMES = ("small", "medium", "large")
BUDGET_TIER_LABELS = ("1. Small (<$10K)", "2. Medium ($10K-$50K)", "3. Large (>$50K)")

# Minimum follower counts for the Micro, Macro and Mega tiers.
FOLLOWER_BOUNDS = (10_000, 100_000, 1_000_000)


class RiskLimits(NamedTuple):
    """Thresholds for flagging a deal as costly (budget utilisation above) or weak (engagement rate below)."""

    very_costly: Decimal | None = Decimal("40")
    costly: Decimal | None = Decimal("28")
    very_weak: Decimal | None = Decimal("9.75")
    weak: Decimal | None = Decimal("14.59")


FIXED_THRESHOLDS = RiskLimits()


def budget_tier(budget: Column, labels: Sequence[str] = BUDGET_TIER_NAMES) -> Column:
    """Classify a budget as small (under $10,000), medium (up to and including $50,000) or large."""
    small, medium, large = labels
    return when(budget < 10_000, small).when(budget <= 50_000, medium).otherwise(large)


def duration_tier(days: Column) -> Column:
    """Classify a duration using inclusive upper bounds of 30, 90, 180 and 365 days."""
    return (
        when(days <= 30, "1. Short (≤30 days)")
        .when(days <= 90, "2. Medium (31-90 days)")
        .when(days <= 180, "3. Long (91-180 days)")
        .when(days <= 365, "4. Extended (181-365 days)")
        .otherwise("5. Multi-Year (365+ days)")
    )


def roas_tier(roas: Column) -> Column:
    """Classify return on ad spend (ROAS), the ratio of revenue to payment."""
    return (
        when(roas < 1, "1. Loss (<1x)")
        .when(roas < 2, "2. Break Even (1x-2x)")
        .when(roas < 5, "3. Good (2x-5x)")
        .when(roas < 10, "4. Strong (5x-10x)")
        .otherwise("5. Exceptional (10x+)")
    )


def campaign_phase(days_elapsed: Column, duration_days: Column) -> Column:
    """Classify progress as early, mid or late. Cutoffs are 0.33 and 0.66, so exactly one third counts as mid."""
    progress = try_divide(days_elapsed, duration_days)
    return (
        when(progress <= 0.33, "1. Early (first third)")
        .when(progress <= 0.66, "2. Mid (second third)")
        .otherwise("3. Late (final third)")
    )


def creator_tier(followers: Column, bounds: Sequence[int] = FOLLOWER_BOUNDS) -> Column:
    """Classify a creator by follower count, returning 'Unknown' if the count is null."""
    micro, macro, mega = bounds
    return (
        when(followers.isNull(), "Unknown")
        .when(followers < micro, "Nano")
        .when(followers < macro, "Micro")
        .when(followers < mega, "Macro")
        .otherwise("Mega")
    )


def is_high_risk(thresholds: RiskLimits = FIXED_THRESHOLDS) -> Column:
    """Return whether a KPI row breaches both the `very_costly` and `very_weak` thresholds."""
    very_costly, _, very_weak, _ = thresholds
    return _breaches_thresholds(very_costly, very_weak)


def risk_tier(thresholds: RiskLimits = FIXED_THRESHOLDS) -> Column:
    """Classify a KPI row by risk. A null metric or threshold never triggers a flag."""
    _, costly, very_weak, weak = thresholds
    return (
        when(is_high_risk(thresholds), "High Risk")
        .when(_breaches_thresholds(costly, very_weak), "Medium Risk")
        .when(_breaches_thresholds(costly, weak), "Low Risk")
        .otherwise("No Flag")
    )


def _breaches_thresholds(
    max_utilisation: Decimal | None, min_engagement: Decimal | None
) -> Column:
    return (col("budget_utilisation_pct") > max_utilisation) & (
        col("engagement_rate") < min_engagement
    )
