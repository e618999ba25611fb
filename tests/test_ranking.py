"""Tests for consecutive IDs, running totals and percentiles across many partitions."""

from decimal import Decimal
from random import Random
from statistics import quantiles

import pytest

from sponsorlens.operators.percentiles import compute_distributions, percentile
from sponsorlens.session import create_child_session


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session with partition coalescing disabled to simulate large data."""
    return create_child_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.mark.parametrize("size", [2, 11, 1500])
def test_percentiles_interpolate_exactly(scattered, size):
    rng = Random(size)
    values = [
        Decimal(rng.choice([700, rng.randint(-(10**17), 10**17)])) / 100
        for _ in range(size)
    ]
    df = scattered.createDataFrame(
        [(value,) for value in [*values, None]], "cost decimal(18,2)"
    )
    percentiles = (25, 75, 90)
    actual_df = compute_distributions(df, ["cost"]).agg(
        *[percentile("cost", Decimal(p) / 100) for p in percentiles]
    )
    expected = quantiles(values, n=100, method="inclusive")
    assert list(actual_df.first()) == [expected[p - 1] for p in percentiles]
