"""Tests for report publishing, sort order and options, and for the accuracy of approximate reports."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from sponsorlens.reports import jobs
from tests.support.tables import build_source

# Sort columns for each report; a leading minus means descending.
REPORT_SORT_KEYS = {
    "niche_effectiveness": "industry campaign_goal -avg_engagement_rate",
    "creator_versatility": "engagement_variance -avg_engagement_rate",
    "top_creators": "-avg_engagement_rate creator_name niche platform_name",
    "campaign_type_goal_alignment": "campaign_goal -avg_engagement_rate",
    "duration_tier_performance": "duration_tier",
    "budget_efficiency": "-impressions_per_dollar campaign_name campaign_goal brand_name budget",
    "industry_comparison": "-avg_engagement_rate",
    "company_portfolio": "company_name -avg_engagement_rate",
    "budget_tier_patterns": "industry budget_tier",
    "platform_engagement": "-avg_engagement_rate",
    "platform_niche_fit": "platform_name -avg_engagement_rate",
    "platform_ctr": "-avg_ctr",
    "platform_cost_efficiency": "avg_cpm",
    "lead_quality_by_niche": "-avg_lead_quality",
    "cpl_benchmark": "avg_cpl",
    "cpa_analysis": "avg_cpa",
    "roas_distribution": "roas_tier",
    "campaign_phase_trend": "campaign_goal campaign_phase",
    "weekday_performance": "day_number",
    "yearly_performance": "year",
    "red_flag_scores": "-red_flag_score creator_name niche brand_name campaign_name payment_amount",
    "red_flag_creators": "-avg_budget_utilisation",
}


def test_red_flag_scores_use_unrounded_mean(spark, tmp_path):
    likes_by_collab = {1: [0], 2: [999, 1000, 1000], 3: [1000]}
    source = build_source(
        tmp_path,
        creators=[{"creator_name": name} for name in ("Silent", "Borderline", "Fine")],
        collaborations=[
            {"creator_id": collab_id, "payment_amount": "250.00"}
            for collab_id in likes_by_collab
        ],
        collaboration_platforms=[{}, {}, {}],
        performance_metrics=[
            {
                "collaboration_id": collab_id,
                "metric_date": f"2024-01-0{day}",
                "impressions": 10_000,
                "likes": likes,
            }
            for collab_id, daily_likes in likes_by_collab.items()
            for day, likes in enumerate(daily_likes, 1)
        ],
    )
    scores_df = jobs.red_flag_scores(spark, source)
    scores_df = scores_df.select(
        "creator_name", "avg_engagement_rate", "red_flag_score"
    )
    assert scores_df.collect() == [
        ("Silent", 0, None),
        ("Borderline", 10, Decimal("2.50")),
    ]


def assert_near_percentile(estimate, values, quantile):
    """Assert that the estimate's rank error among non-null values is at most 1% plus one row."""
    values = sorted(value for value in values if value is not None)
    if not values:
        assert estimate is None
        return
    assert values[0] <= estimate <= values[-1]
    assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
    assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1


@pytest.fixture(params=["large_sample", "hostile", "empty"])
def source(request):
    return request.getfixturevalue(request.param)
