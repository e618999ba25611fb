"""The reports as jobs on a folder.

Given a folder with a stored KPI table, a job reads only the columns and goals that it needs.
Given raw tables, it derives those columns on the fly. `options` go to the report function.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sponsorlens.operators.frames import create_literal_df
from sponsorlens.plans.exports import write_exports
from sponsorlens.reports import (
    brands,
    campaigns,
    creators,
    dashboard,
    estimates,
    goals,
    platforms,
    risk,
    table_health,
    trends,
)
from sponsorlens.reports.totals import (
    build_calendar_rollup,
    build_campaign_rollup,
    rollup,
)
from sponsorlens.session import run_concurrently
from sponsorlens.sources.kpi_store import KPI_TABLE, read_kpi, write_kpi
from sponsorlens.sources.scratch import materialized
from sponsorlens.sources.tables import Source, open_tables
from sponsorlens.sources.warehouse import Release, Warehouse

STANDARD_REPORTS = (
    creators.niche_effectiveness,
    creators.creator_versatility,
    creators.top_creators,
    campaigns.campaign_type_goal_alignment,
    campaigns.duration_tier_performance,
    campaigns.budget_efficiency,
    brands.industry_comparison,
    brands.company_portfolio,
    brands.budget_tier_patterns,
    platforms.platform_engagement,
    platforms.platform_niche_fit,
    platforms.platform_ctr,
    platforms.platform_cost_efficiency,
    goals.lead_quality_by_niche,
    goals.cpl_benchmark,
    goals.cpa_analysis,
    goals.roas_distribution,
    trends.campaign_phase_trend,
    trends.weekday_performance,
    trends.yearly_performance,
    risk.red_flag_scores,
    risk.red_flag_creators,
)

# The standard reports by the coarsest rows that they can be answered from.
_CAMPAIGN_ROLLUP_REPORTS = (
    campaigns.campaign_type_goal_alignment,
    campaigns.duration_tier_performance,
    campaigns.budget_efficiency,
    brands.industry_comparison,
    brands.company_portfolio,
    brands.budget_tier_patterns,
)
_CALENDAR_ROLLUP_REPORTS = (trends.campaign_phase_trend, trends.weekday_performance)
_DAILY_GRAIN_REPORTS = tuple(
    report for report in STANDARD_REPORTS if not hasattr(report, "of_totals")
)
_BASE_ROLLUP_REPORTS = tuple(
    each
    for each in STANDARD_REPORTS
    if each
    not in _CAMPAIGN_ROLLUP_REPORTS + _CALENDAR_ROLLUP_REPORTS + _DAILY_GRAIN_REPORTS
)


def publish_reports(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the 22 standard reports together as `reports/<name>`, and count the rows of each.

    All read one stored KPI table: the source's, or else one that is built and published with them.
    Those that need no single day share rollups of it, and the others read only the folders of their goals.
    """
    kpi = read_kpi(spark, source)
    with Warehouse(spark, output).release() as release:
        if KPI_TABLE not in open_tables(spark, source):
            kpi = write_kpi(release, kpi)

        def publish(
            reports: Sequence[Callable], rows: DataFrame
        ) -> dict[Callable, int]:
            return run_concurrently(
                spark,
                lambda report: _write_and_count(release, report.__name__, report(rows)),
                reports,
            )

        def from_days() -> dict[Callable, int]:
            return publish(_DAILY_GRAIN_REPORTS, kpi)

        def from_calendar() -> dict[Callable, int]:
            with materialized(build_calendar_rollup(kpi)) as totals:
                return publish(
                    [report.of_totals for report in _CALENDAR_ROLLUP_REPORTS], totals
                )

        def from_rollup() -> dict[Callable, int]:
            with materialized(rollup(kpi)) as totals, materialized(
                build_campaign_rollup(totals)
            ) as per_campaign:
                written = publish(
                    [report.of_totals for report in _BASE_ROLLUP_REPORTS], totals
                )
                return written | publish(
                    [report.of_totals for report in _CAMPAIGN_ROLLUP_REPORTS],
                    per_campaign,
                )

        parts = run_concurrently(
            spark, lambda part: part(), [from_days, from_calendar, from_rollup]
        ).values()
    counts = [
        {"report_name": report.__name__, "row_count": count}
        for part in parts
        for report, count in part.items()
    ]
    return create_literal_df(spark, counts, "report_name string, row_count bigint")


def _write_and_count(release: Release, name: str, report: DataFrame) -> int:
    written = Observation()
    release.write(
        f"reports/{name}", report.observe(written, F.count("*").alias("rows"))
    )
    return written.get["rows"]


def dashboard_filter_totals(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Precompute the dashboard's figures for every choice of its filters, and export them as CSV."""
    name = "dashboard_filter_totals"
    with Warehouse(spark, output).release() as release:
        totals = release.write(
            f"reports/{name}", dashboard.filter_totals(read_kpi(spark, source))
        )
        write_exports(release, {name: totals})
    return totals


def niche_effectiveness(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Show which creator niche works best for each industry and campaign goal."""
    return creators.niche_effectiveness(read_kpi(spark, source), **options)


def creator_versatility(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Show how evenly creators perform across several platforms."""
    return creators.creator_versatility(read_kpi(spark, source), **options)


def top_creators(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Rank the ten most engaging pairs of creator and platform."""
    return creators.top_creators(read_kpi(spark, source), **options)


def creator_tier_performance(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Compare small and large creators."""
    return creators.creator_tier_performance(read_kpi(spark, source), **options)


def creator_shortlist(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Shortlist ten engaging creators without a high-risk record for each industry and goal."""
    return creators.creator_shortlist(read_kpi(spark, source), **options)


def campaign_type_goal_alignment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare campaign types within each goal."""
    return campaigns.campaign_type_goal_alignment(read_kpi(spark, source))


def duration_tier_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Show whether longer campaigns outperform shorter ones."""
    return campaigns.duration_tier_performance(read_kpi(spark, source))


def budget_efficiency(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Rank the twenty campaigns with the most impressions per budget dollar."""
    return campaigns.budget_efficiency(read_kpi(spark, source), **options)


def campaign_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Judge each whole campaign by its goal's own KPI."""
    return campaigns.campaign_scorecard(read_kpi(spark, source))


def spend_performance_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Measure, per industry, whether bigger budgets bring more engagement and impressions."""
    return campaigns.spend_performance_correlation(read_kpi(spark, source))


def industry_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare what industries get from creator campaigns."""
    return brands.industry_comparison(read_kpi(spark, source))


def company_portfolio(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the brands within each parent company."""
    return brands.company_portfolio(read_kpi(spark, source))


def budget_tier_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Show how each industry's campaigns perform by size of budget."""
    return brands.budget_tier_patterns(read_kpi(spark, source))


def brand_industry_benchmark(spark: SparkSession, source: Source) -> DataFrame:
    """Set every brand's engagement against its industry's."""
    return brands.brand_industry_benchmark(read_kpi(spark, source))


def platform_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare engagement and reach across platforms."""
    return platforms.platform_engagement(read_kpi(spark, source))


def platform_niche_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Show which niches perform best on each platform."""
    return platforms.platform_niche_fit(read_kpi(spark, source))


def platform_ctr(spark: SparkSession, source: Source) -> DataFrame:
    """Compare click-through rates across platforms."""
    return platforms.platform_ctr(read_kpi(spark, source))


def platform_cost_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Find where a thousand impressions cost Awareness and Reach campaigns the least."""
    return platforms.platform_cost_efficiency(read_kpi(spark, source))


def lead_quality_by_niche(spark: SparkSession, source: Source) -> DataFrame:
    """Show which niches bring the best leads in each industry."""
    return goals.lead_quality_by_niche(read_kpi(spark, source))


def cpl_benchmark(spark: SparkSession, source: Source) -> DataFrame:
    """Benchmark the cost per lead by platform and niche."""
    return goals.cpl_benchmark(read_kpi(spark, source))


def cpa_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Find the mixes of platform, niche and campaign type that win customers most cheaply."""
    return goals.cpa_analysis(read_kpi(spark, source))


def roas_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Show how returns on ad spend are spread in Conversion campaigns."""
    return goals.roas_distribution(read_kpi(spark, source))


def campaign_phase_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Show how engagement changes from a campaign's early days to its late ones."""
    return trends.campaign_phase_trend(read_kpi(spark, source))


def weekday_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Show which day of the week performs best."""
    return trends.weekday_performance(read_kpi(spark, source))


def yearly_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare activity and performance year by year."""
    return trends.yearly_performance(read_kpi(spark, source))


def year_over_year_change(spark: SparkSession, source: Source) -> DataFrame:
    """Show how each platform's impressions and engagement changed against the year before."""
    return trends.year_over_year_change(read_kpi(spark, source))


def red_flag_scores(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Rank the twenty deals that paid the most for the least engagement."""
    return risk.red_flag_scores(read_kpi(spark, source), **options)


def red_flag_creators(spark: SparkSession, source: Source, **options) -> DataFrame:
    """List the creators and campaigns that have high-risk days."""
    return risk.red_flag_creators(read_kpi(spark, source), **options)


def red_flag_tiers(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Give every KPI row a risk tier from its budget share and engagement."""
    return risk.red_flag_tiers(read_kpi(spark, source), **options)


def red_flag_thresholds(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the four red-flag limits exactly from the current data."""
    return risk.red_flag_thresholds(read_kpi(spark, source))


def red_flag_recalibration(spark: SparkSession, source: Source) -> DataFrame:
    """Show how risk tiers would shift under limits derived from the current data."""
    return risk.red_flag_recalibration(read_kpi(spark, source))


def approx_red_flag_thresholds(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Estimate each industry's red-flag limits in one cheap pass."""
    return estimates.industry_thresholds(read_kpi(spark, source), **options)


def approx_cost_benchmarks(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Estimate good, typical and poor costs by platform and niche."""
    return estimates.cost_quartiles(read_kpi(spark, source), **options)


def approx_active_creators(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Estimate the active creators and campaigns per platform, by month and by year."""
    return estimates.active_creators(read_kpi(spark, source), **options)


def kpi_preview_by_goal(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Preview two KPI rows for each campaign goal."""
    return table_health.preview_by_goal(read_kpi(spark, source), **options)


def kpi_rows_by_goal(spark: SparkSession, source: Source) -> DataFrame:
    """Count the KPI table's rows per goal and in total."""
    return table_health.count_rows_by_goal(read_kpi(spark, source))


def executive_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Give the dashboard's headline figures per goal and overall."""
    return dashboard.executive_overview(read_kpi(spark, source))
