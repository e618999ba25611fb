"""Test that deduplicating same-name creators does not broadcast tables that grow with the number of duplicates."""

from sponsorlens.operators import merging
from tests.support.compare import to_multiset
from tests.support.movement import collect_plan_operators, steps_of_writes


def test_creator_deduplication_does_not_broadcast(spark):
    profile_cols = (
        "string(id div 2) AS creator_name",
        "'Food' AS niche",
        "9000 + id AS follower_count",
        "50 AS post_count",
    )
    creators_df = spark.range(2000).selectExpr("id AS creator_id", *profile_cols)
    with steps_of_writes() as operators:
        decisions_df = merging.resolve_duplicate_creators(
            creators_df, creators_df.select("creator_id")
        )
    assert to_multiset(decisions_df.select("row_id", "surviving_id")) == to_multiset(
        (i, i - i % 2) for i in range(2000)
    )
    assert [
        op
        for op in operators + collect_plan_operators(decisions_df)
        if op.name == "BroadcastExchange"
    ] == []
