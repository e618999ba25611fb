"""Tests that physical plans scale to large data: pruning, pushdown, join strategy and skew handling."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from sponsorlens.models import niches, recommendations, solver
from sponsorlens.models.recommendations import label_hires_by_cutoff
from sponsorlens.operators import constraints
from sponsorlens.operators.hot_keys import salted_join
from sponsorlens.plans.kpi_table import kpi_summary
from sponsorlens.reports import jobs as reports
from sponsorlens.schema import ARRIVALS
from sponsorlens.session import create_child_session
from sponsorlens.sources.kpi_store import read_kpi
from sponsorlens.sources.scratch import materialize
from sponsorlens.sources.tables import open_tables

# Simulate large data: disable automatic broadcast joins and lower the skewed partition threshold to 1 KB.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def plan(df) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def large(spark):
    return create_child_session(spark, LARGE_DATA_CONF)


def test_report_on_raw_tables_prunes_columns_and_pushes_down_filters(large, sample):
    plan_text = plan(reports.platform_ctr(large, sample))
    columns = " ".join(re.findall(r"ReadSchema: (.*)", plan_text))
    assert "clicks" in columns
    assert not any(
        name in columns
        for name in ("revenue_generated", "payment_amount", "campaign_name")
    )
    assert "IsNotNull(creator_name)" in plan_text and "IsNotNull(niche)" in plan_text


def test_metrics_are_partially_deduplicated_before_shuffle(large, sample):
    assert re.search(r"row_number\(\), 1, Partial", plan(read_kpi(large, sample)))


def test_standard_reports_broadcast_only_tier_means_and_avoid_unscalable_operators(
    large, sample
):
    kpi_df = read_kpi(large, sample)
    for report in reports.STANDARD_REPORTS:
        plan_text = plan(report(kpi_df))
        assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan_text)
        broadcasts = re.findall(r"\) BroadcastExchange\nInput (.*)", plan_text)
        assert all("tier_mean" in columns for columns in broadcasts)


def test_stored_kpi_table_supports_partition_pruning_and_predicate_pushdown(
    spark, sample, output
):
    kpi_summary(spark, sample, output)
    predicate = (
        "campaign_goal = 'Reach' AND platform_name = 'Clipper' AND niche = 'Food'"
    )
    plan_text = plan(read_kpi(spark, output).filter(predicate).select("ctr"))
    assert re.findall(
        r"PartitionFilters: .*, \(goal_folder#\d+ = (\w+)\)", plan_text
    ) == ["Reach", "other"]
    assert (
        plan_text.count("EqualTo(platform_name,Clipper)")
        == plan_text.count("EqualTo(niche,Food)")
        == 2
    )


def test_salted_join_balances_hot_key_without_aqe(spark):
    no_aqe_spark = create_child_session(spark, {"spark.sql.adaptive.enabled": "false"})
    skewed_df = no_aqe_spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 5000, 1)) AS deal"
    )
    lookup_df = no_aqe_spark.range(4000).selectExpr("id AS deal", "string(id) AS name")
    joined_df = salted_join(skewed_df, lookup_df, "deal", spread_by="id")
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "deal").collect()
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_foreign_key_check_does_not_shuffle_raw_metrics(spark, large_sample):
    tables = open_tables(
        create_child_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}),
        large_sample,
    )
    rejected_df = constraints.rejected(
        constraints.with_rejection_reasons(
            tables["performance_metrics"], ARRIVALS, tables
        )
    )
    assert "BroadcastHashJoin" in plan(rejected_df) and "hashpartitioning" not in plan(
        rejected_df
    )


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with AQE disabled, so the code under test must handle skew itself."""
    return create_child_session(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "30k",
        },
    )


def test_candidate_generation_avoids_skew_when_all_brands_share_one_group(unaided):
    members_df = unaided.range(4000).selectExpr(
        "id AS brand_id", "0L AS circle", "id % 9 AS hires"
    )
    ranked_creators_df = unaided.range(500).selectExpr(
        "0L AS circle", "id AS creator_id", "id + 1 AS rank"
    )
    assert (
        get_max_partition_fraction(
            recommendations._offers(members_df, ranked_creators_df, count=10)
        )
        < 0.25
    )


def test_niche_voting_avoids_skew_on_common_features(unaided):
    columns = (
        "id AS creator_id",
        "'platform' AS kind",
        "'1' AS clue",
        "1 AS weight",
        "string(id % 7) AS known_niche",
    )
    assert (
        get_max_partition_fraction(
            niches._compute_votes(
                materialize(unaided.range(0, 40_000, 1, 8).selectExpr(*columns))
            )
        )
        < 0.3
    )


def test_hub_edges_are_balanced_across_partitions(unaided):
    nodes_df = unaided.range(20_000).selectExpr(
        "string(id) AS node", "id", "1 AS slices"
    )
    edges_df = unaided.range(1, 20_000).select(
        solver.explode_node_pairs(col("id").cast("string"), lit("0"))
    )
    assert (
        get_max_partition_fraction(
            solver._join_node_ids(edges_df, nodes_df, nodes_df, hubs=["0"])
        )
        < 0.25
    )
