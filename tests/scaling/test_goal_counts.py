"""Test that a build counts standard goals during the write and rescans only rows with nonstandard goals."""

import pytest

from sponsorlens.plans.kpi_table import kpi_summary
from sponsorlens.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_definition, to_multiset
from tests.support.movement import count_scanned_rows, steps_of_writes
from tests.support.tables import build_source, write_tables

GOAL_COUNTS_TABLE = "reports/kpi_rows_by_goal"


def test_goal_counts_scan_only_rows_with_nonstandard_goals(spark, tmp_path, output):
    standard_goals = ["Reach", "REACH", "lead generation"]
    nonstandard_goals = [None, None, "", "other", "Reach "]
    ids = range(1, len(standard_goals + nonstandard_goals) + 1)
    source = build_source(
        tmp_path,
        campaigns=[
            {"campaign_goal": goal} for goal in standard_goals + nonstandard_goals
        ],
        collaborations=[{"campaign_id": i} for i in ids],
        collaboration_platforms=[{"collaboration_id": i} for i in ids] * 2,
        performance_metrics=[{"arrival_id": i, "collaboration_id": i} for i in ids] * 2,
    )
    kpi_summary(spark, source, output)
    assert_matches_definition(
        Warehouse(spark, output)[GOAL_COUNTS_TABLE], "kpi_rows_by_goal", source
    )

    with steps_of_writes() as operators:
        kpi_summary(spark, source, output)
    assert count_scanned_rows(operators, "goal_folder") == len(nonstandard_goals)


@pytest.mark.parametrize("has_reports", [False, True])
def test_empty_table_produces_only_a_zero_total_row(
    spark, tmp_path, output, has_reports
):
    unverified = [{"is_verified": False}]
    source = (
        build_source(tmp_path, performance_metrics=unverified)
        if has_reports
        else write_tables(tmp_path, {})
    )
    assert kpi_summary(spark, source, output).isEmpty()
    assert to_multiset(
        Warehouse(spark, output)[GOAL_COUNTS_TABLE].select("is_total", "row_count")
    ) == to_multiset([(True, 0)])
