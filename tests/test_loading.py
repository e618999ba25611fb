"""Tests for the rows that load jobs write and quarantine, including after interruptions and reruns."""

import pytest

from sponsorlens.operators.constraints import conform_to_schema
from sponsorlens.plans import checks
from sponsorlens.schema import CREATORS, METRICS


def test_default_applies_to_missing_column_but_not_explicit_null(spark):
    assert (
        conform_to_schema(spark.sql("SELECT 5 AS clicks"), METRICS).first().is_verified
        is True
    )
    assert (
        conform_to_schema(spark.sql("SELECT NULL AS is_verified"), METRICS)
        .first()
        .is_verified
        is None
    )


def test_drops_deprecated_columns_and_rejects_unknown_columns(spark):
    conformed_df = conform_to_schema(
        spark.sql("SELECT '@kit' AS creator_handle, 'Kit' AS creator_name"), CREATORS
    )
    assert conformed_df.collect() == [(None, "Kit", None, None, None)]
    with pytest.raises(ValueError, match="nickname"):
        conform_to_schema(spark.sql("SELECT 'Kit' AS nickname"), CREATORS)
