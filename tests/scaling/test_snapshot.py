"""Test that a snapshot restore does not shuffle metrics and profiles them without shuffling a row per value."""

from pyspark.sql.functions import col, explode, lit

from sponsorlens.operators.profiling import profile_columns
from tests.support.compare import to_multiset
from tests.support.movement import count_shuffled_rows, collect_plan_operators


def test_consecutive_ids_amounts_and_timestamps_share_shuffle_rows(spark):
    visits_df = spark.range(-32_000, 32_000, numPartitions=2).selectExpr(
        "id",
        "CAST(id * 0.01 AS decimal(12,2)) AS amount",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS seen_at",
    )
    profiles_df = profile_columns({"visits": visits_df})
    assert to_multiset(profiles_df) == to_multiset(
        [("visits", column, 64_000, 0, 64_000, None) for column in visits_df.columns]
    )
    assert count_shuffled_rows(collect_plan_operators(profiles_df), "place") < 3100


def test_extreme_and_nearly_equal_values_are_counted_as_distinct(spark):
    values_by_type = {
        "bigint": [
            -(2**63),
            1 - 2**63,
            -65,
            -64,
            -63,
            -1,
            0,
            1,
            63,
            64,
            2**63 - 2,
            2**63 - 1,
        ],
        "decimal(18,2)": [
            "-9999999999999999.99",
            "-0.01",
            "0",
            "0.01",
            "9999999999999999.98",
            "9999999999999999.99",
        ],
        "decimal(18,18)": [
            "0",
            "0.000000000000000001",
            "0.999999999999999998",
            "0.999999999999999999",
        ],
        "decimal(38,0)": [0, 2**64, 10**38 - 1],
        "timestamp_ntz": [
            *[
                "0001-01-01 00:00:00",
                "9999-12-31 23:59:59.999998",
                "9999-12-31 23:59:59.999999",
            ],
            *[
                "1969-12-31 23:59:59",
                "1969-12-31 23:59:59.5",
                "1970-01-01 00:00:00",
                "1970-01-01 00:00:00.5",
            ],
            # In the session time zone, the first value falls in a DST gap and would resolve to the second.
            *["2024-09-29 02:30:00", "2024-09-29 03:30:00"],
        ],
    }
    tables = {
        data_type: spark.range(2)
        .select(explode(lit([*map(str, values), None])).alias("value"))
        .select(col("value").cast(data_type))
        for data_type, values in values_by_type.items()
    }
    expected = [
        (data_type, "value", 2 * len(values) + 2, 2, len(values), None)
        for data_type, values in values_by_type.items()
    ]
    assert to_multiset(profile_columns(tables)) == to_multiset(expected)
