"""Click-level classifiers for conversion prediction and invalid click detection.

Both use logistic regression on hashed categorical features. Model size is bounded regardless of
the number of publishers, and null or unseen values do not contribute to the prediction.

Most hash buckets are empty, but every training iteration collects a value for each coefficient.
Feature vectors are therefore compacted to the buckets used by the training data, which does not
affect predictions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.codes import in_channel, is_valid
from clicktally.functions.dates import to_calendar_date
from clicktally.functions.ordering import nulls_last_key
from clicktally.operators.combine import salted_join, union_by_name
from clicktally.operators.labels import with_tool
from clicktally.sources.scratch import materialize

CONVERSION_WINDOW_DAYS = 7
SLOT_MINUTES = 10
SLOTS_PER_DAY = 24 * 60 // SLOT_MINUTES

# Oversize the feature space to reduce hash collisions between category values.
WEIGHTS_PER_VALUE = 8
MAX_WEIGHTS = 2**21


def _aggregate_by_click_id(
    clicks: DataFrame, columns: Sequence[str], *label_aggs: Column
) -> DataFrame:
    """Group dated clicks by id, returning the earliest row's ``columns`` and ``label_aggs``."""
    return (
        clicks.filter(F.isnotnull("click_id") & F.isnotnull("click_date"))
        .groupBy("click_id")
        .agg(
            F.min(nulls_last_key("click_date", *columns)).alias("earliest"), *label_aggs
        )
        .withColumns(
            {name: F.col("earliest")[name] for name in ("click_date", *columns)}
        )
        .drop("earliest")
    )


def build_conversion_examples(
    clicks: DataFrame, lines: DataFrame, tools: DataFrame
) -> DataFrame:
    """Build one example per click id, ``converted`` if an affiliate sale followed within a week."""
    feature_columns = (
        "program_id",
        "publisher_id",
        "tool_id",
        "traffic_source",
        "reason_code",
    )
    # The collected set is bounded by the number of distinct dates, even for a hot click id.
    sale_days = (
        lines.filter(in_channel() & F.isnotnull("click_id"))
        .groupBy("click_id")
        .agg(F.collect_set("txn_date").alias("sale_days"))
    )
    has_sale_in_window = F.exists(
        "sale_days",
        lambda day: F.datediff(day, "click_date").between(0, CONVERSION_WINDOW_DAYS),
    )
    return (
        with_tool(
            _aggregate_by_click_id(clicks, feature_columns).join(
                sale_days, "click_id", "left"
            ),
            tools,
        )
        .withColumn("converted", has_sale_in_window.eqNullSafe(True))
        .drop("sale_days", "tool_name")
    )


def build_invalid_click_examples(clicks: DataFrame) -> DataFrame:
    """Build one example per click id, labelled ``invalid`` if any of its rows is invalid.

    The label is null if none of the rows has a reason code.

    Bots click in bursts. ``burst`` scores the volume in the click's ten-minute slot relative to the
    rest of the publisher's day, so that high-volume publishers are not mistaken for bots.
    """
    day = to_calendar_date("click_ts")
    slot_of_day = F.floor(
        (F.hour("click_ts") * 60 + F.minute("click_ts")) / SLOT_MINUTES
    )
    slot_key = F.xxhash64("publisher_id", day, slot_of_day)
    daily_count = F.sum("count").over(Window.partitionBy("publisher_id", "day"))
    baseline = (daily_count - F.col("count")) / (SLOTS_PER_DAY - 1)
    bursts = (
        clicks.filter(F.isnotnull("click_ts"))
        .groupBy("publisher_id", day.alias("day"), slot_key.alias("slot"))
        .count()
        .select(
            "slot",
            F.round(2 * F.log2(F.col("count") / (1 + 2 * baseline))).alias("burst"),
        )
        .filter(F.col("burst") > 0)
        .groupBy("slot")
        .agg(F.max("burst").alias("burst"))
    )
    feature_columns = ("click_ts", "program_id", "publisher_id", "traffic_source")
    examples = _aggregate_by_click_id(
        clicks, feature_columns, F.bool_or(~is_valid()).alias("invalid")
    )
    with_slot = examples.withColumns(
        {"hour": F.hour("click_ts"), "slot": slot_key}
    ).drop("click_ts")
    # Force a sort-merge join: the bursts table grows with click volume, so never broadcast it.
    return salted_join(with_slot, bursts.hint("merge"), "slot", "left").drop("slot")


def _get_active_feature_indices(hashed_df: DataFrame) -> DataFrame:
    """Return the distinct indices used by the ``hashed`` vectors, in a ``slot`` column.

    Index 0 is always included because fitting requires at least one feature.
    """
    indices = F.array_append(F.unwrap_udt("hashed")["indices"], 0)
    return hashed_df.select(F.explode(indices).alias("slot")).distinct()


def _with_compact_features(hashed_df: DataFrame, indices_df: DataFrame) -> DataFrame:
    """Add ``features``: the sparse ``hashed`` vector restricted to ``indices_df`` and reindexed."""
    active_indices = np.sort(indices_df.toArrow()["slot"].to_numpy())

    @F.arrow_udf(VectorUDT())
    def compact_vectors(vectors: pa.Array) -> pa.Array:
        indices = vectors.field("indices")
        values = vectors.field("values")
        flat_indices = indices.flatten().to_numpy()
        new_indices = np.searchsorted(active_indices, flat_indices).astype(np.int32)
        is_active = active_indices.take(new_indices, mode="clip") == flat_indices
        offsets = indices.offsets.to_numpy()
        new_offsets = np.append(0, is_active.cumsum())[offsets - offsets[0]].astype(
            np.int32
        )
        field_arrays = (
            vectors.field("type"),
            pa.array(np.full(len(vectors), len(active_indices), np.int32)),
            pa.ListArray.from_arrays(new_offsets, new_indices[is_active], indices.type),
            pa.ListArray.from_arrays(
                new_offsets, values.flatten().filter(is_active), values.type
            ),
        )
        return pa.StructArray.from_arrays(field_arrays, fields=list(vectors.type))

    return hashed_df.withColumn("features", compact_vectors(F.unwrap_udt("hashed")))


@dataclass(frozen=True)
class ClickClassifier:
    """A binary classifier for clicks.

    Attributes:
        label: Boolean label column. Examples with a null label are excluded from training.
        features: Feature columns, all treated as categorical.
        prior_precision: L2 regularization strength, independent of the number of examples.
        iterations: Maximum number of training iterations.
    """

    label: str
    features: tuple[str, ...]
    prior_precision: float = 4.0
    iterations: int = 25

    def fit(self, examples: DataFrame, model_dir: str) -> None:
        """Fit the model and save it to ``model_dir``, which must not already exist.

        Identical examples are aggregated into one weighted row. One pseudo-example per class keeps
        the fit well defined when the training data is empty or contains a single class.
        """
        label = F.col(self.label).cast("double").alias("label")
        observed = (
            examples.filter(F.isnotnull(self.label))
            .groupBy(*self.features, label)
            .count()
        )
        pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
            F.col("id").cast("double").alias("label"), F.lit(1).alias("count")
        )
        weighted_df = materialize(union_by_name([observed, pseudo_examples]))
        example_count, *cardinalities = weighted_df.agg(
            F.sum("count"), *map(F.approx_count_distinct, self.features)
        ).first()
        hasher = FeatureHasher(
            inputCols=self.features,
            categoricalCols=self.features,
            outputCol="hashed",
            numFeatures=min(WEIGHTS_PER_VALUE * (1 + sum(cardinalities)), MAX_WEIGHTS),
        )
        regression = LogisticRegression(
            weightCol="count",
            standardization=False,
            regParam=self.prior_precision / example_count,
            maxIter=self.iterations,
        )
        hashed_df = hasher.transform(weighted_df)
        hasher.save(model_dir)
        _get_active_feature_indices(hashed_df).write.parquet(f"{model_dir}/slots")
        indices_df = examples.sparkSession.read.parquet(f"{model_dir}/slots")
        regression.fit(_with_compact_features(hashed_df, indices_df)).save(
            f"{model_dir}/regression"
        )

    def score(self, examples: DataFrame, model_dir: str) -> DataFrame:
        """Return each example's label and ``probability``, using the model in ``model_dir``."""
        hashed_df = FeatureHasher.load(model_dir).transform(examples)
        indices_df = examples.sparkSession.read.parquet(f"{model_dir}/slots")
        model = LogisticRegressionModel.load(f"{model_dir}/regression")
        scored_df = model.transform(
            _with_compact_features(hashed_df, indices_df), {model.rawPredictionCol: ""}
        )
        probability = vector_to_array(F.col("probability"))[1]
        return scored_df.select(
            "click_id", self.label, probability.alias("probability")
        )

    def score_from(
        self, examples: DataFrame, first_day: date, model_dir: str
    ) -> DataFrame:
        """Train on the clicks before ``first_day`` and score the rest with the saved model."""
        examples = materialize(examples)
        is_training = F.col("click_date") < F.lit(first_day)
        self.fit(examples.filter(is_training), model_dir)
        return self.score(examples.filter(~is_training), model_dir)


CONVERSION_MODEL = ClickClassifier(
    "converted",
    (
        "program_id",
        "publisher_id",
        "tool_id",
        "category_code",
        "traffic_source",
        "reason_code",
    ),
)
INVALID_CLICK_MODEL = ClickClassifier(
    "invalid",
    ("program_id", "publisher_id", "traffic_source", "hour", "burst"),
    prior_precision=1.0,
)
