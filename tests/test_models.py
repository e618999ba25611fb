"""Tests that compare the models with direct solutions and baselines, and check for target leakage."""

from collections import Counter
from pathlib import Path
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col

from sponsorlens.models import jobs, recommendations, segments, solver
from sponsorlens.models.outcomes import ENGAGEMENT, OutcomeModel
from sponsorlens.operators.kpi import build_placements_from_raw
from sponsorlens.sources.tables import open_tables
from sponsorlens.sources.warehouse import Warehouse
from tests.support.compare import connect, query
from tests.support.tables import build_source

COLLABORATION_JOIN_SQL = """collaborations JOIN campaigns USING (campaign_id) JOIN brands USING (brand_id)
           JOIN creators USING (creator_id)"""
LEAD_QUALITY_SQL = "if(campaign_goal = 'Lead Generation', lead_quality_score, NULL)"


@pytest.fixture
def small_slices(monkeypatch):
    """Lower the slice size so that nodes with only a few edges are treated as hubs."""
    monkeypatch.setattr(solver, "LINKS_PER_SLICE", 3)


def replace_source_columns(source, folder: Path, table, replacements):
    """Write a copy of a table with columns replaced and return paths that overlay it on the source."""
    with connect(source) as connection:
        select_sql = f"SELECT * REPLACE ({replacements}) FROM {table}"
        connection.execute(f"COPY ({select_sql}) TO '{folder}/{table}.parquet'")
    return [str(folder), source]


@pytest.mark.parametrize(
    "job",
    [
        jobs.creator_adjusted_engagement,
        jobs.creator_network_rank,
        jobs.predict_lead_quality,
        jobs.predict_red_flag,
        jobs.estimate_payments,
        jobs.infer_creator_niche,
        jobs.segment_creators,
        jobs.recommend_creators,
    ],
)
def test_empty_input_returns_empty_result(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize(
    "job, name, value",
    [
        (jobs.predict_engagement, "engagement", "engagement_rate"),
        (jobs.predict_lead_quality, "lead_quality", LEAD_QUALITY_SQL),
    ],
)
def test_predictions_beat_historical_mean_baseline_on_holdout(
    spark, large_sample, output, job, name, value
):
    rows = job(spark, large_sample, output).collect()
    holdout_sql = f"FROM kpi_summary WHERE start_date >= '2025-01-01' AND {value} IS NOT NULL GROUP BY ALL"
    actuals = dict(
        query(large_sample, f"SELECT collaboration_id, avg({value}) {holdout_sql}")
    )
    history_sql = "FROM kpi_summary WHERE metric_date < '2025-01-01'"
    [(historical_mean,)] = query(large_sample, f"SELECT avg({value}) {history_sql}")

    assert {
        collaboration_id: actual for collaboration_id, actual, _ in rows
    } == pytest.approx(actuals)
    mae = mean(abs(actual - predicted) for _, actual, predicted in rows)
    baseline_mae = mean(abs(actual - historical_mean) for actual in actuals.values())
    assert mae <= 0.7 * baseline_mae
    report = Warehouse(spark, output)[f"quality/{name}"].first()
    assert tuple(report) == pytest.approx((len(rows), mae, baseline_mae))


def test_holdout_metrics_do_not_leak_into_predictions(spark, sample, tmp_path, output):
    is_holdout = f"""metric_date >= '2025-01-01'
        OR collaboration_id IN (SELECT collaboration_id FROM {COLLABORATION_JOIN_SQL} WHERE start_date >= '2025-01-01')"""
    replacements = f"""if({is_holdout}, 7, shares) AS shares,
        is_verified AND (({is_holdout}) AND platform_id = 1) IS NOT TRUE AS is_verified"""
    original_rows = (
        jobs.predict_engagement(spark, sample, output)
        .drop("actual_engagement")
        .collect()
    )
    perturbed_df = jobs.predict_engagement(
        spark,
        replace_source_columns(sample, tmp_path, "performance_metrics", replacements),
    )
    assert (
        set()
        < set(perturbed_df.drop("actual_engagement").collect())
        < set(original_rows)
    )

    stored_model = OutcomeModel.load(Warehouse(spark, output), ENGAGEMENT)
    assert set(original_rows) < set(
        stored_model.predict(
            build_placements_from_raw(open_tables(spark, sample))
        ).collect()
    )


def test_prediction_falls_back_to_typical_value_without_history(spark, tmp_path):
    source = build_source(tmp_path, campaigns=[{"start_date": "2025-01-01"}])
    assert jobs.predict_engagement(spark, source).collect() == [
        (1, 0, ENGAGEMENT.typical)
    ]


def test_risk_scores_have_high_auc_and_sum_to_flagged_count(
    spark, large_sample, output
):
    rows = jobs.predict_red_flag(spark, large_sample, output).collect()
    expected_flags = query(
        large_sample,
        """SELECT collaboration_id, sum(engagement_rate) < 9.75 * count(*) FROM kpi_summary
           WHERE start_date >= '2025-01-01' AND budget_utilisation_pct > 28 AND engagement_rate IS NOT NULL
           GROUP BY ALL""",
    )
    assert sorted(row[:2] for row in rows) == sorted(expected_flags)
    positive_scores, negative_scores = (
        [row.risk for row in rows if row.is_red_flag is flag] for flag in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc >= 0.85
    assert sum(positive_scores + negative_scores) == pytest.approx(
        len(positive_scores), rel=0.25
    )
    assert Warehouse(spark, output)[
        "quality/red_flag"
    ].first().area_under_roc == pytest.approx(auc)


@pytest.mark.parametrize("payment, listed", [("NULL", 0), ("99999999.99", 1)])
def test_payment_does_not_leak_into_its_own_estimate(
    spark, sample, tmp_path, output, payment, listed
):
    target_id, _, estimate = (
        jobs.estimate_payments(spark, sample).filter("payment_amount > 1000").first()
    )
    replacement = f"if(collaboration_id = {target_id}, {payment}, payment_amount)::DECIMAL(10, 2) AS payment_amount"
    perturbed_df = jobs.estimate_payments(
        spark,
        replace_source_columns(sample, tmp_path, "collaborations", replacement),
        output,
    )
    is_target = col("collaboration_id") == target_id
    assert perturbed_df.filter(is_target).first().estimated_payment == estimate
    assert (
        Warehouse(spark, output)["reports/overpayments"].filter(is_target).count()
        == listed
    )


def test_inferred_niches_beat_majority_class_baseline(spark, sample, output):
    rows = jobs.infer_creator_niche(spark, sample, output).collect()
    statement = """SELECT creator_id, titled FROM creators
                   SEMI JOIN collaborations USING (creator_id) LEFT JOIN title_cases ON label = niche"""
    assert sorted(row[:2] for row in rows) == sorted(
        query(sample, statement, "title_cases")
    )
    assert all(row.predicted_niche is not None for row in rows)

    labeled_rows = [row for row in rows if row.known_niche is not None]
    accuracy = mean(row.known_niche == row.predicted_niche for row in labeled_rows)
    baseline = max(Counter(row.known_niche for row in labeled_rows).values()) / len(
        labeled_rows
    )
    assert accuracy >= baseline + 0.4
    report = Warehouse(spark, output)["quality/niches"].first()
    assert tuple(report) == pytest.approx((len(labeled_rows), accuracy, baseline))


@pytest.mark.parametrize(
    "niches, hired, predicted",
    [
        (["Food", None], [1, 2], [None, "Food"]),
        (["Food", "tech"], [1, 2], ["Tech", "Food"]),
        (["Food", "Food", "Tech", "Tech"], [1], ["Tech"]),
        (["Tech", "Food", "Tech", "Tech"], [1], ["Tech"]),
    ],
)
def test_niche_inference_excludes_creators_own_label(
    spark, tmp_path, niches, hired, predicted
):
    source = build_source(
        tmp_path,
        creators=[{"niche": niche} for niche in niches],
        collaborations=[{"creator_id": creator_id} for creator_id in hired],
    )
    rows = sorted(jobs.infer_creator_niche(spark, source).collect())
    assert [row.predicted_niche for row in rows] == predicted


def test_fill_gaps_imputes_nulls_and_preserves_existing_values(spark, tmp_path, output):
    source = build_source(
        tmp_path,
        creators=[{"niche": "gaming"}, {"niche": None}, {"niche": None}],
        collaborations=[
            {"payment_amount": "300.00"},
            {"creator_id": 2, "payment_amount": None},
        ],
    )
    jobs.infer_creator_niche(spark, source, output, fill_gaps=True)
    jobs.estimate_payments(spark, source, output, fill_gaps=True)
    warehouse = Warehouse(spark, output)
    assert [row.niche for row in sorted(warehouse["creators"].collect())] == [
        "gaming",
        "Gaming",
        None,
    ]
    assert [
        row.payment_amount for row in sorted(warehouse["collaborations"].collect())
    ] == [300, 362.5]


def test_segmentation_converges_to_compact_clusters(spark, sample, output):
    rows = np.array(sorted(jobs.segment_creators(spark, sample, output).collect()))
    statement = """SELECT creator_id, ln(follower_count), avg(engagement_rate), avg(ctr) FROM kpi_summary
                   WHERE follower_count > 0 AND engagement_rate IS NOT NULL AND ctr IS NOT NULL
                   GROUP BY ALL"""
    assert rows[:, :4] == pytest.approx(np.array(sorted(query(sample, statement))))

    features = rows[:, 1:4]
    labels = rows[:, 4].astype(int)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()
    segments_df = Warehouse(spark, output)["models/segments"]
    assert dict(segments_df.select("segment", "creators").collect()) == Counter(
        labels.tolist()
    )


def test_segmentation_raises_when_not_converged(spark, sample, monkeypatch):
    monkeypatch.setattr(segments, "MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="not settled"):
        jobs.segment_creators(spark, sample)


def test_niche_inference_uses_features_with_sixty_balanced_classes(spark, tmp_path):
    hired_creators = [{"niche": f"Niche {i % 60}"} for i in range(120)]
    source = build_source(
        tmp_path,
        creators=hired_creators + [{"niche": "Unhired"}] * 5,
        collaborations=[{"creator_id": i + 1} for i in range(120)],
    )
    assert all(
        row.predicted_niche.startswith("Niche")
        for row in jobs.infer_creator_niche(spark, source).collect()
    )


def test_segmentation_handles_fewer_creators_than_segments(spark, tmp_path):
    source = build_source(
        tmp_path,
        creators=[{}, {"follower_count": 5}],
        collaborations=[{}, {"creator_id": 2}],
        collaboration_platforms=[{}, {}],
        performance_metrics=[{}, {"collaboration_id": 2}],
    )
    assert sorted(
        row.segment for row in jobs.segment_creators(spark, source).collect()
    ) == [0, 1]


def test_recommends_remaining_creators_when_brand_has_hired_nearly_all(spark):
    pairs = [(1, creator_id) for creator_id in range(200)] + [
        (2, creator_id) for creator_id in range(150, 203)
    ]
    recommendations_df = recommendations.recommend(
        spark.createDataFrame(pairs, recommendations.PAIR_KEYS)
    ).learned
    assert sorted(recommendations_df.filter("brand_id = 1").collect()) == [
        (1, 1, 200),
        (1, 2, 201),
        (1, 3, 202),
    ]
