"""Test model accuracy on held-out data and check for target leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import functions as F

from clicktally.defaults import FORECAST_DAYS, SCORING_START
from clicktally.models import clicks, forecast, publishers, reports
from clicktally.sources.inputs import read_tables
from tests.builders import make_df
from tests.comparison import assert_matches_sql, run_sql

CONVERTED_SQL = """
    SELECT click_id, EXISTS (
        FROM txn_lines l
        WHERE l.click_id = c.click_id AND channel_id = 6 AND txn_date - day BETWEEN 0 AND 7
    ) AS converted
    FROM (SELECT click_id, min(click_date) AS day FROM ad_clicks GROUP BY ALL) c
    WHERE click_id NOTNULL AND day >= '2018-01-01'"""

INVALID_SQL = """
    SELECT click_id, bool_or(reason_code <> 0) AS invalid FROM ad_clicks
    WHERE click_id NOTNULL AND click_date NOTNULL
    GROUP BY ALL HAVING min(click_date) >= '2018-01-01'"""

KNOWN_MODELS_SQL = """
    SELECT publisher_id, (
        SELECT nullif(lower(trim(business_model, ' ')), '') FROM business_models m
        WHERE m.publisher_id = p.publisher_id
        ORDER BY updated_at DESC NULLS LAST, business_model DESC NULLS LAST LIMIT 1) AS known_model
    FROM publishers p SEMI JOIN (FROM ad_clicks WHERE reason_code = 0) USING (publisher_id)"""

TRAITS_SQL = """
    SELECT publisher_id, count(*) AS click_count,
           count(*) FILTER (traffic_source IN (1, 2, 3)) / count(*) AS mobile_share,
           count(*) FILTER (reason_code IS DISTINCT FROM 0) / count(*) AS rejected_share,
           count(*) FILTER (click_id IN (SELECT click_id FROM txn_lines WHERE channel_id = 6))
               / count(*) AS converted_share
    FROM ad_clicks JOIN publishers USING (publisher_id) GROUP BY publisher_id"""

FOUR_WEEK_MEAN_SQL = """
    SELECT coalesce(program_id, -999) AS program_id, count(*) / 28 AS naive FROM ad_clicks
    WHERE reason_code = 0 AND click_date BETWEEN '2018-04-16' AND '2018-05-13' GROUP BY ALL"""


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_conversion_model_meets_auc_threshold_and_matches_observed_rate(
    spark, large_sample_dir
):
    scored_pdf = (
        reports.click_conversion_model(spark, large_sample_dir).toArrow().to_pandas()
    )
    assert compute_roc_auc(scored_pdf.converted, scored_pdf.probability) >= 0.70
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.converted.mean(), abs=0.02
    )


def test_invalid_click_model_meets_auc_threshold(spark, large_sample_dir):
    scored_pdf = (
        reports.invalid_click_model(spark, large_sample_dir)
        .dropna()
        .toArrow()
        .to_pandas()
    )
    assert compute_roc_auc(scored_pdf.invalid, scored_pdf.probability) >= 0.80


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
@pytest.mark.parametrize(
    "report, labels",
    [
        (reports.click_conversion_model, CONVERTED_SQL),
        (reports.invalid_click_model, INVALID_SQL),
    ],
    ids=["conversion", "invalid"],
)
def test_every_click_in_scoring_period_has_label_and_probability(
    spark, request, tables, report, labels
):
    data_dir = request.getfixturevalue(tables)
    scored_df = report(spark, data_dir).where(F.col("probability").between(0, 1))
    assert_matches_sql(scored_df.drop("probability"), labels, data_dir)


def test_reason_codes_do_not_leak_into_invalid_click_scores(messy_inputs, tmp_path):
    clicks_df = messy_inputs["ad_clicks"]
    model_dir = str(tmp_path / "model")
    scored_df = clicks.INVALID_CLICK_MODEL.score_from(
        clicks.build_invalid_click_examples(clicks_df), SCORING_START, model_dir
    )
    unlabelled_df = clicks.build_invalid_click_examples(
        clicks_df.withColumn("reason_code", F.lit(None).cast("int"))
    )
    unlabelled_scores = dict(
        clicks.INVALID_CLICK_MODEL.score(unlabelled_df, model_dir)
        .drop("invalid")
        .collect()
    )
    assert (
        dict(scored_df.drop("invalid").collect()).items() <= unlabelled_scores.items()
    )


@pytest.fixture
def fits(monkeypatch):
    """Record the estimator, training DataFrame and model of each LogisticRegression.fit call."""
    calls, original_fit = [], LogisticRegression.fit

    def spy_fit(estimator, train_df):
        calls.append((estimator, train_df, original_fit(estimator, train_df)))
        return calls[-1][-1]

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    return calls


def test_dropping_unused_hash_buckets_preserves_conversion_scores(
    spark, fits, tmp_path
):
    click_rows = [
        {
            "click_id": n,
            "click_date": SCORING_START,
            "publisher_id": n // 4,
            "tool_id": str(n % 7),
        }
        for n in range(400)
    ]
    line_rows = [
        {"click_id": n, "channel_id": 6, "txn_date": SCORING_START}
        for n in range(0, 400, 3)
    ]
    examples_df = clicks.build_conversion_examples(
        make_df(spark, "ad_clicks", click_rows),
        make_df(spark, "txn_lines", line_rows),
        make_df(spark, "tools", []),
    )
    model_dir = str(tmp_path / "model")
    clicks.CONVERSION_MODEL.fit(examples_df.where("click_id < 200"), model_dir)
    ((estimator, train_df, model),) = fits
    assert model.numFeatures <= 1 + 50 + 7

    hasher = FeatureHasher.load(model_dir).setOutputCol("features")
    full_model = estimator.fit(hasher.transform(train_df.drop("features")))
    expected = full_model.transform(hasher.transform(examples_df)).collect()
    scores = dict(
        clicks.CONVERSION_MODEL.score(examples_df, model_dir)
        .drop("converted")
        .collect()
    )
    assert scores == pytest.approx(
        {row.click_id: row.probability[1] for row in expected}
    )


def test_invalid_click_model_size_is_bounded_by_feature_cardinality(
    spark, fits, tmp_path
):
    train_date = SCORING_START - timedelta(1)
    click_rows = [
        {
            "click_id": n,
            "click_date": train_date,
            "publisher_id": n % 100,
            "reason_code": n % 2,
        }
        for n in range(500)
    ]
    click_rows += [
        {"click_id": 500 + n, "click_date": SCORING_START, "publisher_id": publisher_id}
        for n, publisher_id in enumerate((0, None, 1))
    ]
    examples_df = clicks.build_invalid_click_examples(
        make_df(spark, "ad_clicks", click_rows)
    )
    scored_df = clicks.INVALID_CLICK_MODEL.score_from(
        examples_df, SCORING_START, str(tmp_path / "model")
    )
    valid_score, unknown_score, invalid_score = (
        row.probability for row in scored_df.sort("click_id").collect()
    )
    assert valid_score < unknown_score < invalid_score
    ((_, _, model),) = fits
    assert model.numFeatures <= 1 + 100


def test_business_model_classifier_beats_majority_class_baseline(
    spark, large_sample_dir
):
    predictions_df = reports.business_model_classifier(spark, large_sample_dir)
    assert_matches_sql(
        predictions_df.select(predictions_df.columns[:2]),
        KNOWN_MODELS_SQL,
        large_sample_dir,
    )
    predictions_pdf = predictions_df.toArrow().to_pandas()
    labelled_pdf = predictions_pdf.dropna(subset="known_model")
    assert predictions_pdf.predicted_model.isin(labelled_pdf.known_model).all()
    assert predictions_pdf.confidence.between(0, 1).all()
    baseline_accuracy = labelled_pdf.known_model.value_counts(normalize=True).max()
    assert (
        labelled_pdf.predicted_model == labelled_pdf.known_model
    ).mean() >= baseline_accuracy + 0.15


def test_publisher_label_does_not_leak_into_its_own_prediction(spark, sample_dir):
    table_names = ("ad_clicks", "tools", "publishers", "business_models")
    *input_dfs, business_models_df = read_tables(spark, sample_dir, *table_names)
    before = (
        publishers.predict_business_models(*input_dfs, business_models_df)
        .dropna()
        .first()
    )
    is_target_publisher = F.col("publisher_id") == before.publisher_id
    new_label = F.when(is_target_publisher, "unheard of").otherwise(
        F.col("business_model")
    )
    relabelled_df = business_models_df.withColumn("business_model", new_label)
    after = (
        publishers.predict_business_models(*input_dfs, relabelled_df)
        .where(is_target_publisher)
        .first()
    )
    assert after.known_model == "unheard of"
    assert after.predicted_model == before.predicted_model
    assert after.confidence == pytest.approx(before.confidence)


def test_ten_labelled_publishers_are_enough_to_predict_for_all(spark):
    labelled_publishers = [
        {"publisher_id": n} for n in (9, 12, 13, 19, 20, 30, 35, 49, 57, 62)
    ]
    all_publishers = [*labelled_publishers, {"publisher_id": 1}]
    predictions_df = publishers.predict_business_models(
        make_df(
            spark, "ad_clicks", [row | {"reason_code": 0} for row in all_publishers]
        ),
        make_df(spark, "tools", []),
        make_df(spark, "publishers", all_publishers),
        make_df(
            spark,
            "business_models",
            [row | {"business_model": "Blog"} for row in labelled_publishers],
        ),
    )
    assert [row.predicted_model for row in predictions_df.collect()] == ["blog"] * 11


def test_click_profile_has_one_feature_for_each_of_100_categories(spark):
    tools_df = make_df(
        spark, "tools", [{"tool_id": str(n), "category_code": n} for n in range(100)]
    )
    click_rows = [
        {"reason_code": 0, "tool_id": tool_id, "traffic_source": 3}
        for tool_id in ("99", "0", "0", "?")
    ]
    (profile,) = publishers.build_click_profiles(
        make_df(spark, "ad_clicks", click_rows), tools_df
    ).collect()
    shares = {index: value**2 for index, value in enumerate(profile.features) if value}
    assert shares == pytest.approx({0: 0.25, 1: 0.5, 100: 0.25, 104: 1})


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
def test_publishers_are_returned_when_training_data_is_insufficient(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    predictions_df = reports.business_model_classifier(spark, data_dir)
    assert_matches_sql(
        predictions_df.select(predictions_df.columns[:2]), KNOWN_MODELS_SQL, data_dir
    )
    segments_df = reports.publisher_segments(spark, data_dir).where(
        "segment BETWEEN 0 AND 5"
    )
    assert_matches_sql(segments_df.drop("segment"), TRAITS_SQL, data_dir)


def test_segments_explain_at_least_half_of_variance(spark, large_sample_dir):
    segments_pdf = (
        reports.publisher_segments(spark, large_sample_dir).toArrow().to_pandas()
    )
    features = segments_pdf.filter(like="_share").assign(
        volume=np.log(segments_pdf.click_count)
    )
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(segments_pdf.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.5 * (scaled**2).sum().sum()


def test_forecast_beats_four_week_mean_baseline(spark, large_sample_dir):
    forecast_pdf = (
        reports.program_click_forecast(spark, large_sample_dir).toArrow().to_pandas()
    )
    forecast_pdf = forecast_pdf.merge(
        run_sql(FOUR_WEEK_MEAN_SQL, large_sample_dir).to_pandas()
    )
    total_abs_error = (
        (forecast_pdf.forecast_clicks - forecast_pdf.actual_clicks).abs().sum()
    )
    assert (
        total_abs_error
        <= 0.8 * (forecast_pdf.naive - forecast_pdf.actual_clicks).abs().sum()
    )


def test_network_profile_ignores_promotion_and_outage_outliers():
    expected = np.tile([9, 8, 7, 7, 6, 5, 10], 14) * 100 * 1.005 ** np.arange(98)
    observed = expected[:84].copy()
    observed[[70, 80]] = 0, 3 * observed[80]
    profile, inlier_mask = forecast.fit_network_profile(observed, horizon=14)
    assert list(np.flatnonzero(~inlier_mask)) == [70, 80]
    assert profile == pytest.approx(expected)


def test_forecast_covers_historical_programs_without_future_leakage(spark):
    def make_valid_clicks(program_id, click_date, count):
        return [
            {"program_id": program_id, "click_date": click_date, "reason_code": 0}
        ] * count

    forecast_start = FORECAST_DAYS.first
    past_clicks = make_valid_clicks(None, date(2015, 1, 1), 1) + make_valid_clicks(
        1, forecast_start - timedelta(1), 5
    )
    future_clicks = make_valid_clicks(1, forecast_start, 500) + make_valid_clicks(
        2, forecast_start, 3
    )
    without_future, with_future = (
        sorted(
            forecast.forecast_clicks(
                make_df(spark, "ad_clicks", click_rows), FORECAST_DAYS
            ).collect()
        )
        for click_rows in (past_clicks, past_clicks + future_clicks)
    )
    assert [row.program_id for row in with_future] == [-999] * 14 + [1] * 14
    assert [row.actual_clicks for row in with_future] == [0] * 14 + [500] + [0] * 13
    assert [row.forecast_clicks for row in with_future] == [
        row.forecast_clicks for row in without_future
    ]
    assert all(0 <= row.forecast_clicks <= 5 for row in with_future)
