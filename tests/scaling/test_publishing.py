"""Test that the standard reports share KPI table scans and return the same rows as when run individually."""

from decimal import Decimal

from sponsorlens.functions.tiers import RiskLimits
from sponsorlens.plans.kpi_table import kpi_summary
from sponsorlens.reports import jobs, risk
from sponsorlens.reports.totals import rollup
from sponsorlens.session import run_concurrently
from sponsorlens.sources.kpi_store import read_kpi
from sponsorlens.sources.warehouse import Warehouse
from tests.support.compare import to_multiset
from tests.support.movement import count_scanned_rows, steps_of_writes
from tests.support.tables import build_source

# A low-engagement day reported twice, a high-engagement day, and days with an undefined engagement rate.
DAILY_METRICS = [
    {"metric_date": "2024-01-02", "likes": 10},
    {"metric_date": "2024-01-02", "likes": 20},
    {"metric_date": "2024-01-09", "likes": 300},
    {"metric_date": "2024-01-16", "impressions": None},
    {"metric_date": "2024-01-31", "impressions": 0},
]
BLANK_CAMPAIGN = dict.fromkeys(
    [
        "campaign_name",
        "campaign_type",
        "campaign_goal",
        "start_date",
        "end_date",
        "budget",
    ]
)


def test_reports_share_scans_and_match_standalone_results(spark, tmp_path, output):
    source = build_source(
        tmp_path,
        campaigns=[{}, {}, BLANK_CAMPAIGN],
        collaborations=[{"campaign_id": 1 + i % 3} for i in range(12)],
        collaboration_platforms=[{}] * 12,
        performance_metrics=[
            metrics | {"collaboration_id": 1 + i}
            for i in range(12)
            for metrics in DAILY_METRICS
        ],
    )
    kpi_df = kpi_summary(spark, source, output)
    with steps_of_writes() as operators:
        jobs.publish_reports(spark, output, output)
    assert count_scanned_rows(operators, "engagement_rate") == 2 * kpi_df.count()
    # Only the campaign rollup and yearly report read campaigns from the rollup. Five others scan one row per campaign.
    assert (
        count_scanned_rows(operators, "campaign_id")
        == kpi_df.count() + 2 * rollup(kpi_df).count() + 5 * 3
    )

    warehouse = Warehouse(spark, output)
    expected = run_concurrently(
        spark, lambda report: to_multiset(report(kpi_df)), jobs.STANDARD_REPORTS
    )
    assert {
        report: to_multiset(warehouse[f"reports/{report.__name__}"])
        for report in expected
    } == expected


def test_red_flag_creators_aggregates_only_high_risk_days_for_any_threshold(
    spark, tmp_path
):
    kpi_df = read_kpi(spark, build_source(tmp_path, performance_metrics=DAILY_METRICS))
    assert to_multiset(risk.red_flag_creators.of_totals(rollup(kpi_df))) == to_multiset(
        [("Robin", "Launch", 70, 1)]
    )
    strict_thresholds = RiskLimits(very_weak=Decimal("50"))
    assert to_multiset(
        risk.red_flag_creators(kpi_df, strict_thresholds)
    ) == to_multiset([("Robin", "Launch", 70, Decimal("15.5"))])
