"""Tests for KPI formulas against hand-computed values and for the stored KPI table's lifecycle."""

from decimal import Decimal

import pytest

from sponsorlens.operators.kpi import KPI_NAMES
from sponsorlens.plans import kpi_table
from sponsorlens.sources.kpi_store import read_kpi
from tests.support.tables import build_source

BASE_DAILY_METRICS = {
    "impressions": 160,
    "unique_reach": 100,
    "clicks": 23,
    "likes": None,
    "comments": 5,
    "shares": 3,
}
BASE_CONVERSION_METRICS = {"leads": 3, "conversions": 6, "revenue_generated": "999.00"}
COMMON_KPIS = {
    "engagement_rate": "5",
    "ctr": "14.38",
    "impressions_per_day": "5.33",
    "budget_utilisation_pct": "70",
}


def compute_non_null_kpis(spark, source):
    [row] = read_kpi(spark, source).collect()
    return {name: row[name] for name in KPI_NAMES if row[name] is not None}


@pytest.mark.parametrize(
    "goal, own",
    [
        ("REACH", {"unique_reach_rate": "62.5", "cpm": "4375"}),
        ("lead generation", {"cpl": "233.33", "lead_conversion_rate": "13.04"}),
        ("Conversion", {"cpa": "116.67", "roas": "1.43", "conversion_rate": "26.09"}),
        ("Conversion ", {}),
        (None, {}),
    ],
)
def test_computes_goal_specific_kpis(spark, tmp_path, goal, own):
    source = build_source(
        tmp_path,
        campaigns=[{"campaign_goal": goal}],
        performance_metrics=[BASE_DAILY_METRICS | BASE_CONVERSION_METRICS],
    )
    assert compute_non_null_kpis(spark, source) == {
        name: Decimal(value) for name, value in (COMMON_KPIS | own).items()
    }


def test_zero_numerator_yields_zero_and_zero_divisor_yields_null(spark, tmp_path):
    source = build_source(
        tmp_path,
        campaigns=[
            {"campaign_goal": "Conversion", "end_date": "2024-01-01", "budget": "0.00"}
        ],
        collaborations=[{"payment_amount": "0.00"}],
        performance_metrics=[{"impressions": 0, **BASE_CONVERSION_METRICS}],
    )
    assert compute_non_null_kpis(spark, source) == {"cpa": 0}


def test_verified_restatement_does_not_replace_unverified_first_record(spark, tmp_path):
    source = build_source(tmp_path, performance_metrics=[{"is_verified": False}, {}])
    assert read_kpi(spark, source).collect() == []


@pytest.mark.parametrize("adjustment, score", [(0, 55), (60, 100)])
def test_lead_score_sums_match_points_engagement_points_and_adjustment(
    spark, tmp_path, adjustment, score
):
    source = build_source(
        tmp_path,
        campaigns=[{"campaign_goal": "Lead Generation"}],
        performance_metrics=[{"likes": 129}],
    )
    [row] = kpi_table.score_lead_quality(spark, source, adjustment).collect()
    assert (row.match_points, row.engagement_points, row.score) == (30, 25, score)
