"""Entry points that fit and apply each model on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clicktally.defaults import FORECAST_DAYS, SCORING_START
from clicktally.models import clicks, forecast, publishers
from clicktally.periods import Days
from clicktally.sources.inputs import InputSource, read_tables
from clicktally.sources.scratch import new_scratch_path


def click_conversion_model(
    spark: SparkSession,
    data_dir: InputSource,
    first_day: date = SCORING_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict 7-day conversion probability for recent clicks, to value traffic before sales settle."""
    tables = read_tables(spark, data_dir, "ad_clicks", "txn_lines", "tools")
    model_path = model_dir or new_scratch_path(spark, "conversion-model")
    return clicks.CONVERSION_MODEL.score_from(
        clicks.build_conversion_examples(*tables), first_day, model_path
    )


def invalid_click_model(
    spark: SparkSession,
    data_dir: InputSource,
    first_day: date = SCORING_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each recent click is invalid, training on earlier reason codes."""
    examples = clicks.build_invalid_click_examples(
        *read_tables(spark, data_dir, "ad_clicks")
    )
    model_path = model_dir or new_scratch_path(spark, "invalid-click-model")
    return clicks.INVALID_CLICK_MODEL.score_from(examples, first_day, model_path)


def business_model_classifier(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Predict each active publisher's business model, to fill missing labels and find wrong ones."""
    tables = read_tables(
        spark, data_dir, "ad_clicks", "tools", "publishers", "business_models"
    )
    return publishers.predict_business_models(*tables)


def publisher_segments(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Cluster publishers by volume, mobile share, traffic quality and conversion rate."""
    tables = read_tables(spark, data_dir, "ad_clicks", "txn_lines", "publishers")
    return publishers.with_segments(publishers.build_traffic_features(*tables))


def program_click_forecast(
    spark: SparkSession,
    data_dir: InputSource,
    days: Days = FORECAST_DAYS,
    weeks: int = forecast.SEASONALITY_WEEKS,
) -> DataFrame:
    """Forecast daily valid clicks per program from ``weeks`` weeks of history, alongside actuals."""
    return forecast.forecast_clicks(
        *read_tables(spark, data_dir, "ad_clicks"), days, weeks
    )
