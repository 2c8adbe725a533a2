"""Classify and segment publishers by click behaviour."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.amounts import coalesce_zero, safe_divide, total
from clicktally.functions.codes import (
    DESKTOP_SOURCE,
    MOBILE_SOURCES,
    is_mobile_traffic,
    is_rejected,
    is_valid,
)
from clicktally.operators.attribution import filter_converted_clicks
from clicktally.operators.combine import union_by_name
from clicktally.operators.labels import current_entries, normalize_label, with_tool
from clicktally.operators.ranking import with_running_total
from clicktally.session import run_concurrently
from clicktally.sources.scratch import materialize

NUM_FOLDS = 4
NUM_SEGMENTS = 6
SEED = 1


def build_click_profiles(clicks: DataFrame, tools: DataFrame) -> DataFrame:
    """Build each publisher's ``features`` from its valid-click shares by tool category and source."""
    sources = (DESKTOP_SOURCE, *MOBILE_SOURCES)
    categories = (
        tools.select("category_code", F.lit(1).alias("one")).dropna().distinct()
    )
    category_indices = with_running_total(categories, [F.col("category_code")], "one")
    # Index 0 is for uncategorized clicks, categories start at 1, and traffic sources come last.
    num_categories = categories.count() + 1
    source_index = F.nullif(
        F.array_position(F.lit(list(sources)), F.col("traffic_source")), F.lit(0)
    )
    feature_indices = F.array_compact(
        F.array(F.coalesce("position", F.lit(0)), source_index + (num_categories - 1))
    )
    counts = (
        with_tool(clicks.filter(is_valid()), tools)
        .groupBy("publisher_id", "category_code", "traffic_source")
        .count()
        .join(category_indices, "category_code", "left")
        .withColumn("trait", F.explode(feature_indices))
        .groupBy("publisher_id", "trait")
        .agg(F.sum("count").alias("count"))
        .groupBy("publisher_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trait", "count"))).alias(
                "counts"
            ),
            total("count", F.col("trait") < num_categories).alias("clicks"),
        )
    )
    # The square root transform stabilizes variance across small and large shares.
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(num_categories + len(sources) - 1)),
        lambda index: F.sqrt(
            coalesce_zero(F.try_element_at("counts", index)) / F.col("clicks")
        ),
    )
    return counts.select("publisher_id", array_to_vector(shares).alias("features"))


def _fit_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit on ``train_df`` and add ``predicted_model`` and ``confidence`` to ``test_df``."""
    indexer = StringIndexer(inputCol="known_model", outputCol="label").fit(train_df)
    labels = indexer.labels
    if len(labels) < 2:
        prediction, confidence = (labels[0], 1.0) if labels else (None, None)
        return test_df.withColumns(
            {
                "predicted_model": F.lit(prediction).cast("string"),
                "confidence": F.lit(confidence).cast("double"),
            }
        )
    model = LogisticRegression(regParam=0.01, maxIter=15).fit(
        indexer.transform(train_df)
    )
    return model.transform(test_df).withColumns(
        {
            "predicted_model": F.get(F.lit(labels), F.col("prediction").cast("int")),
            "confidence": F.array_max(vector_to_array(F.col("probability"))),
        }
    )


def predict_business_models(
    clicks: DataFrame,
    tools: DataFrame,
    publishers: DataFrame,
    business_models: DataFrame,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return the predicted and recorded business model of each listed publisher with valid clicks.

    Predictions are out-of-fold. Publishers are assigned to folds round-robin, labelled ones first
    so that they spread evenly, and each fold is predicted by a model trained on the others. A
    publisher's own label therefore never leaks into its prediction, and a high-confidence mismatch
    suggests that the recorded label is wrong.
    """
    known_labels = current_entries(business_models).select(
        "publisher_id",
        normalize_label("business_model", missing=None).alias("known_model"),
    )
    listed_profiles = materialize(
        build_click_profiles(clicks, tools)
        .join(publishers, "publisher_id", "semi")
        .join(known_labels, "publisher_id", "left")
        .withColumn("one", F.lit(1))
    )
    fold_order = [F.isnull("known_model"), F.col("publisher_id")]
    profiles = materialize(with_running_total(listed_profiles, fold_order, "one"))

    def predict_fold(fold: int) -> DataFrame:
        is_held_out = F.col("position") % num_folds == fold
        train_df = profiles.filter(~is_held_out & F.isnotnull("known_model"))
        return _fit_predict(train_df, profiles.filter(is_held_out)).select(
            "publisher_id", "known_model", "predicted_model", "confidence"
        )

    return union_by_name(
        run_concurrently(clicks.sparkSession, predict_fold, range(num_folds))
    )


def build_traffic_features(
    clicks: DataFrame, lines: DataFrame, publishers: DataFrame
) -> DataFrame:
    """Compute each listed publisher's click count and its mobile, rejected and converted shares."""
    counts = clicks.groupBy("publisher_id").agg(
        F.count("*").alias("clicks"),
        F.count_if(is_mobile_traffic()).alias("mobile"),
        F.count_if(is_rejected()).alias("rejected"),
    )
    conversions = (
        filter_converted_clicks(clicks.select("click_id", "publisher_id"), lines)
        .groupBy("publisher_id")
        .agg(F.count("*").alias("converted"))
    )

    def click_share(column: str) -> Column:
        return safe_divide(total(column), total("clicks")).alias(f"{column}_share")

    return (
        union_by_name([counts, conversions])
        .groupBy("publisher_id")
        .agg(
            total("clicks").alias("click_count"),
            *map(click_share, ("mobile", "rejected", "converted")),
        )
        .join(publishers, "publisher_id", "semi")
    )


def with_segments(
    features_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add a k-means ``segment`` based on standardized log click volume and click shares."""
    feature_array = F.array(
        F.log("click_count"), "mobile_share", "rejected_share", "converted_share"
    )
    features_df = materialize(features_df)
    if len(features_df.select(feature_array).distinct().take(2)) < 2:
        return features_df.withColumn("segment", F.lit(0))
    vectors_df = features_df.withColumn("point", array_to_vector(feature_array))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", seed=SEED, tol=0.02, solver="row"
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(vectors_df)
    return model.transform(vectors_df).select(*features_df.columns, "segment")
