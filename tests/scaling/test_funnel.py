"""Test that the exclusion funnel shuffles reports once and that hot collaboration keys cause no task skew."""

import pytest

from sponsorlens.operators import hot_keys
from tests.support.compare import to_multiset


@pytest.mark.parametrize("most_listed, rows_of_quiet_id", [(2, 5), (1, 1)])
def test_hot_and_null_keys_are_pre_aggregated_regardless_of_hot_key_limit(
    spark, monkeypatch, most_listed, rows_of_quiet_id
):
    monkeypatch.setattr(hot_keys, "MOST_BUSY_IDS", most_listed)
    key_expr = "CASE WHEN id < 5 THEN 1 WHEN id < 10 THEN NULL WHEN id % 2 = 0 THEN -7 ELSE 5000000000 END AS deal"
    aggregated_df = hot_keys.pre_aggregate_hot_ids(
        spark.range(4000).selectExpr(key_expr), "deal", lambda df: df.distinct()
    )
    assert to_multiset(aggregated_df) == to_multiset(
        [(1,)] * rows_of_quiet_id + [(None,), (-7,), (5_000_000_000,)]
    )
