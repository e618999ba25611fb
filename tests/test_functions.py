"""Tests for column expressions against hand-computed values and pure Python references."""

from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col

from sponsorlens.functions import tiers
from sponsorlens.functions.arithmetic import (
    correlation,
    decimal_ratio,
    exact_mean,
    integer_ratio,
)
from sponsorlens.functions.text import title_case


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def round_half_away_from_zero(value: Fraction, places: int = 2) -> Decimal:
    unscaled = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value > 0 else -unscaled).scaleb(-places)


def test_integer_ratio_is_exact(spark):
    rng = Random(0)
    pairs = [(23, 160), (-23, 160), (1, 20_000), (1, 20_001), (3 * (2**31 - 1), 1)]
    pairs += [
        (rng.randint(-(2**31), 2**31), rng.choice([8, 160, 4000, 2**31 - 1]))
        for _ in range(500)
    ]
    actual = evaluate(
        spark, integer_ratio("n", "d", times=100), "n bigint, d int", pairs
    )
    assert actual[0] == Decimal("14.38")
    assert actual == [round_half_away_from_zero(Fraction(100 * n, d)) for n, d in pairs]


def test_integer_ratio_is_null_for_non_positive_divisor_or_null_input(spark):
    pairs = [(1, 0), (1, -1), (1, None), (None, 1)]
    assert evaluate(spark, integer_ratio("n", "d"), "n int, d int", pairs) == [None] * 4


@pytest.mark.parametrize("places", [2, 4])
def test_decimal_ratio_is_exact_for_very_large_totals(spark, places):
    halfway = Decimal(10**15) / 2 / 10**places
    pairs = [
        (sign * (base + halfway + Decimal(offset)), divisor)
        for sign in (1, -1)
        for base in (0, 10**25)
        for offset in ("-0.01", "0", "0.01")
        for divisor in (10**15, -(10**15))
    ]
    actual = evaluate(
        spark,
        decimal_ratio("n", "d", places=places),
        "n decimal(28,2), d bigint",
        pairs,
    )
    assert actual == [
        round_half_away_from_zero(Fraction(n) / d, places) for n, d in pairs
    ]


def test_decimal_ratio_is_null_for_zero_divisor_or_overflow(spark):
    actual = evaluate(
        spark,
        decimal_ratio("n", "d", precision=4),
        "n int, d int",
        [(1, 0), (100, 1), (99, 1)],
    )
    assert actual == [None, None, 99]


def test_mean_is_rounded_only_once(spark):
    rates_df = spark.range(20_001).selectExpr(
        "if(id < 10000, 0.01, 0.00)::decimal(18,2) AS rate"
    )
    assert rates_df.agg(exact_mean("rate")).first()[0] == 0


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(5).selectExpr("id AS x", "-0.1D * id AS y", "0.1D AS level")
    actual = df.agg(correlation("x", "y"), correlation("x", "level")).first()
    assert actual[0] == pytest.approx(-1) and actual[0] >= -1
    assert actual[1] is None


TITLE_CASE_EXAMPLES = {
    "sign-up DRIVE": "Sign-Up Drive",
    "3D art": "3d Art",
    "éco (home_office)": "Éco (Home_Office)",
    "ClipPer": "Clipper",
    "children's  books ": "Children'S  Books ",
    "настольные ИГРЫ": "Настольные Игры",
    "a😀b\nc": "A😀B\nC",
    "𐐨𐐀": "𐐀𐐨",
    "ⓐⒷ": "ⓐⒷ",
    "ßA KİT": "ßa Kit",
    "": "",
    None: None,
}


def test_title_case(spark):
    assert evaluate(
        spark, title_case("label"), "label string", TITLE_CASE_EXAMPLES
    ) == list(TITLE_CASE_EXAMPLES.values())


def test_title_case_is_idempotent_and_preserves_length_for_all_cased_characters(spark):
    cased_letters = [
        letter
        for letter in map(chr, range(0x20000))
        if letter.lower() != letter.upper()
    ]
    labels_df = spark.createDataFrame(
        [(f"{letter}a a{letter}a a{letter}",) for letter in cased_letters],
        "label string",
    )
    title_cased_df = labels_df.withColumn("once", title_case("label")).withColumn(
        "twice", title_case("once")
    )
    assert (
        title_cased_df.filter(
            "once <> twice OR length(once) <> length(label)"
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "tier, bands",
    [
        (tiers.duration_tier, {"-1": "1", "30": "1", "31": "2", "180": "3"}),
        (tiers.duration_tier, {"365": "4", "366": "5", None: "5"}),
        (
            tiers.budget_tier,
            {"9999.99": "s", "10000": "m", "50000": "m", "50000.01": "l", None: "l"},
        ),
        (
            tiers.roas_tier,
            {"-1": "1", "0.99": "1", "1": "2", "2": "3", "9.99": "4", "10": "5"},
        ),
        (tiers.creator_tier, {"-1": "Nano", "10000": "Micro", "100000": "Macro"}),
        (tiers.creator_tier, {"1000000": "Mega", None: "Unknown"}),
    ],
)
def test_tier_bounds(spark, tier, bands):
    labels = evaluate(
        spark, tier(col("value").cast("decimal(12,2)")), "value string", bands
    )
    assert [
        label[: len(prefix)] for label, prefix in zip(labels, bands.values())
    ] == list(bands.values())


def test_campaign_phases(spark):
    phases = {
        (33, 100): "1",
        (-1, 30): "1",
        (5, -10): "1",
        (10, 30): "2",
        (20, 30): "3",
        (0, 0): "3",
    }
    labels = evaluate(
        spark,
        tiers.campaign_phase(col("day"), col("days")),
        "day int, days int",
        phases,
    )
    assert [label[0] for label in labels] == list(phases.values())


def test_risk_thresholds_are_exclusive(spark):
    expected = {
        (Decimal("40.01"), Decimal("9.74")): "High Risk",
        (Decimal("40"), Decimal("9.74")): "Medium Risk",
        (Decimal("41"), Decimal("9.75")): "Low Risk",
        (Decimal("28"), Decimal("1")): "No Flag",
        (Decimal("99"), None): "No Flag",
    }
    schema = "budget_utilisation_pct decimal(18,2), engagement_rate decimal(18,2)"
    assert evaluate(spark, tiers.risk_tier(), schema, expected) == list(
        expected.values()
    )
