"""Tests for audit edge cases and cleaning job output."""

from decimal import Decimal

from sponsorlens.plans import checks
from tests.support.tables import build_source


def test_range_audit_includes_imputed_payments(spark, tmp_path):
    source = build_source(
        tmp_path, collaborations=[{"payment_amount": "-5.00"}, {"payment_amount": None}]
    )
    violations_df = checks.audit_numeric_ranges(spark, source).filter("violations > 0")
    assert violations_df.collect() == [
        ("collaborations", "payment_amount", "not_positive", 2)
    ]


def test_completeness_audit_counts_missing_name_and_platform_separately(
    spark, tmp_path
):
    source = build_source(
        tmp_path, creators=[{"creator_name": None}], creator_platforms=[]
    )
    assert checks.audit_creator_completeness(spark, source).collect() == [
        (1, 0, 0, 1, 2)
    ]


def test_verification_audit_ignores_null_flags(spark, tmp_path):
    metrics = [{"is_verified": flag} for flag in (True, True, False, None)]
    audit_df = checks.audit_verification_status(
        spark, build_source(tmp_path, performance_metrics=metrics)
    )
    assert audit_df.collect() == [(2, 1, Decimal("33.33"))]


def test_date_audit_accepts_custom_reporting_period(spark, tmp_path):
    audit_df = checks.audit_dates(
        spark, build_source(tmp_path), first_day="2024-01-02", last_day="2024-01-06"
    )
    violated_rules = {row.rule for row in audit_df.collect() if row.violations}
    assert violated_rules == {"start_too_early", "end_too_late", "metric_too_late"}
