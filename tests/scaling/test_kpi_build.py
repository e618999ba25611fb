"""Test that deriving the KPI table shuffles reports once and minimizes shuffles of wide dimension data."""

from sponsorlens.operators.kpi import derive_kpi
from sponsorlens.sources.tables import open_tables
from tests.support.movement import count_shuffled_rows, collect_plan_operators


def test_reports_and_campaign_details_are_not_reshuffled(large, sample):
    tables = open_tables(large, sample)
    operators = collect_plan_operators(derive_kpi(tables))
    assert (
        count_shuffled_rows(operators, "clicks") < tables["performance_metrics"].count()
    )
    # Each campaign is shuffled for the brand join, for the collaboration join, and then once per collaboration.
    assert (
        count_shuffled_rows(operators, "campaign_name")
        <= 2 * tables["campaigns"].count() + tables["collaborations"].count()
    )
