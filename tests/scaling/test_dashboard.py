"""Test that dashboard distinct counts are exact without shuffling a row per ID and filter combination."""

from sponsorlens.reports.dashboard import FILTERS, filter_totals
from tests.support.compare import to_multiset
from tests.support.movement import collect_plan_operators, steps_of_writes


def test_ids_are_not_shuffled_per_filter_combination(spark):
    kpi_df = spark.range(6000).selectExpr(
        "nullif(string(id div 4 % 3), '0') AS campaign_goal",
        "string(id % 2) AS platform_name",
        "string(id % 5) AS niche",
        "id div 4 AS campaign_id",
        "id % 2505 AS creator_id",
        *[
            f"id AS {name}"
            for name in ("impressions", "unique_reach", "engagement_rate", "ctr")
        ],
    )
    with steps_of_writes() as operators:
        totals_df = filter_totals(kpi_df)
    expected_df = spark.sql(
        """SELECT grouping(campaign_goal) = 1, grouping(platform_name) = 1, grouping(niche) = 1,
                  campaign_goal, platform_name, niche, count(DISTINCT campaign_id), count(DISTINCT creator_id)
           FROM {kpi} GROUP BY CUBE (campaign_goal, platform_name, niche)""",
        kpi=kpi_df,
    )
    assert to_multiset(
        totals_df.select(*FILTERS.values(), *FILTERS, "campaign_count", "creator_count")
    ) == to_multiset(expected_df)
    assert (
        max(
            op.rows
            for op in operators + collect_plan_operators(totals_df)
            if op.name == "Exchange"
        )
        <= kpi_df.count()
    )
