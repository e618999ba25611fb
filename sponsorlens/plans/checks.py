"""Read-only data quality checks on the source tables. Rows are not deduplicated before counting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.operators import (
    audits,
    business_rules,
    constraints,
    metrics,
    reconciliation,
)
from sponsorlens.operators.frames import count_table_rows
from sponsorlens.schema import SCHEMA_TABLES
from sponsorlens.sources.tables import Source, open_tables


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each of the ten schema tables."""
    tables = open_tables(spark, source)
    return count_table_rows({name: tables[name] for name in SCHEMA_TABLES})


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations of each primary key and unique constraint."""
    return constraints.count_key_violations(open_tables(spark, source))


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphan rows for each foreign key."""
    return constraints.count_orphan_rows(open_tables(spark, source))


def audit_nulls(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in required and optional columns."""
    return audits.null_counts(open_tables(spark, source))


def audit_creator_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Count creators with a missing name, niche or platform."""
    return audits.creator_completeness(open_tables(spark, source))


def audit_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate platform names and duplicate platform links."""
    return audits.duplicate_keys(open_tables(spark, source))


def audit_numeric_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Count out-of-range values, such as negative counts or more clicks than impressions."""
    return audits.range_violations(open_tables(spark, source))


def audit_dates(
    spark: SparkSession,
    source: Source,
    first_day: date | str = audits.FIRST_DAY,
    last_day: date | str = audits.LAST_DAY,
) -> DataFrame:
    """Count dates outside the reporting period and metrics outside their campaign's date range."""
    return audits.date_violations(open_tables(spark, source), first_day, last_day)


def audit_verification_status(spark: SparkSession, source: Source) -> DataFrame:
    """Report how much of the metric data is unverified."""
    return audits.verification_status(open_tables(spark, source)["performance_metrics"])


def audit_goal_compatibility(spark: SparkSession, source: Source) -> DataFrame:
    """Find campaign types and content types that are incompatible with the campaign's goal."""
    return business_rules.find_goal_mismatches(open_tables(spark, source))


def audit_business_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Count business rule violations for durations, payments, products, links and measures."""
    return business_rules.count_business_rule_violations(open_tables(spark, source))


def join_chain_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return each metric report that joins to a company, a creator and a platform, with their names."""
    return reconciliation.connected_arrivals(open_tables(spark, source))


def kpi_exclusion_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile metric reports with the KPI table, showing what is retained and what each step excludes."""
    return reconciliation.exclusion_funnel(open_tables(spark, source))


def ignored_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """List stored metrics with later restatements, which are ignored because loading keeps only the first report."""
    tables = open_tables(spark, source)
    return metrics.find_restated_metrics(tables["performance_metrics"], tables)


def audit_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Count the agreed platforms with verified results for each paid collaboration."""
    return reconciliation.deliveries(open_tables(spark, source))
