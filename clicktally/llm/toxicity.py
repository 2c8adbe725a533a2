"""Toxic passage detection using maximum-scoring segment search.

* **Token scores.** Spark counts words and their stems (prefixes) in toxic and clean documents. A
  Dirichlet prior shrinks the log-odds of rare features toward zero. A token's score is its highest
  feature log-odds minus a margin; tokens that do not exceed the margin incur a small gap penalty.
* **Search.** A single linear scan finds all maximal segments, so a short toxic passage is detected
  regardless of document length.
* **Calibration.** In ``n`` clean tokens, the expected number of segments scoring at least ``S`` is
  ``K * n * exp(-lambda * S)`` (Karlin and Altschul, 1990). ``K`` and ``lambda`` are fitted on
  out-of-fold scores of clean documents. A segment's surprisal is ``-ln`` of that expectation, and
  logistic regression maps a document's maximum and total surprisal to a probability.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.batches import make_document_udf
from clicktally.llm.columns import (
    join_lookup,
    bind_once,
    to_valid_text,
    with_struct_fields,
)
from clicktally.llm.segments import find_maximal_segments
from clicktally.operators.sieve import selective_join
from clicktally.sources.scratch import materialize, eager_shuffle_cleanup

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
STEM_LENGTHS = range(3, 10)
MINHASH_SHINGLE_SIZE = 5
NUM_FOLDS = 5
# The smoothing pseudocount is the larger of PRIOR_COUNT and PRIOR_SHARE of the total toxic count.
PRIOR_COUNT, PRIOR_SHARE = 0.75, 1e-6
LOG_ODDS_MARGIN = 2.0
GAP_PENALTY = 0.02
SIGNIFICANCE_LEVEL = 0.05
RIDGE_PENALTY = 0.01
TOKEN_CACHE_SIZE = 2**18
SCAN_RESULT_SCHEMA = "struct<n_tokens: long, segments: array<struct<start: int, end: int, score: double>>>"

# Maps a word or hyphen-suffixed stem to its scores: one per held-out fold, then one for all folds.
Lexicon = dict[str, list[float]]


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters for toxicity scoring.

    Attributes:
        lexicon: The words and stems with a positive score.
        segment_rate: ``K``, the expected number of chance segments per clean token.
        decay: ``lambda``, the exponential decay rate of chance segment frequency with score.
        floor: The fraction of toxic documents among those with no positive-surprisal segment.
        curve: The logistic regression intercept and weights for maximum and total surprisal.
    """

    lexicon: Lexicon
    segment_rate: float
    decay: float
    floor: float
    curve: tuple[float, float, float]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> ToxicityModel:
    """Fit a model on the documents with a ``toxic`` label (1 or 0) in ``labels``, joined by ID.

    Null IDs and labels are ignored, and a document with conflicting labels is treated as toxic.
    Documents with the same MinHash (duplicates and most near duplicates) share a total weight of
    one and the same fold. With no toxic examples, the lexicon is empty and all texts score clean.

    Unlabeled texts are filtered out during the scan, even if the labels are too large to
    broadcast, so training scans the corpus once without shuffling it.
    """
    grouped_labels = labels.filter(F.col("toxic").isin(0, 1)).groupBy(
        F.col(doc_id).alias("doc_id")
    )
    doc_labels_df = materialize(
        grouped_labels.agg((F.max("toxic") == 1).alias("toxic"))
    )
    texts_df = docs.select(
        F.col(doc_id).alias("doc_id"), to_valid_text(text).alias("text")
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        train_df = materialize(
            selective_join(texts_df, doc_labels_df, "doc_id")
            .select(
                "toxic", "text", bind_once(_words("text"), _minhash).alias("family")
            )
            .withColumn("fold", F.pmod("family", F.lit(NUM_FOLDS)).cast("int"))
        )
        lexicon = _fit_lexicon(train_df)
    scan_result = _make_scan_udf(docs.sparkSession, lexicon)("text", "fold")
    scanned_df = materialize(
        with_struct_fields(train_df, scan_result).select(
            "toxic", "n_tokens", "segments"
        )
    )

    sum_exprs = map(
        F.sum, ("n_tokens", F.size("segments"), _array_sum(F.col("segments.score")))
    )
    clean_totals = scanned_df.filter(~F.col("toxic")).agg(*sum_exprs).first()
    n_tokens, n_segments, total_score = (1 + (value or 0) for value in clean_totals)
    rate = n_segments / n_tokens
    decay = n_segments / total_score

    features = _surprisal_features(F.col("segments"), F.col("n_tokens"), rate, decay)
    # Binning limits each log-scaled feature to a few hundred values, regardless of corpus size.
    bin_counts = (
        scanned_df.groupBy(
            *(F.ceil(feature * 50) / 50 for feature in features), "toxic"
        )
        .count()
        .collect()
    )
    return ToxicityModel(
        lexicon, rate, decay, *_fit_calibration_curve(sorted(map(tuple, bin_counts)))
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    significance: float = SIGNIFICANCE_LEVEL,
    text: str = "text",
) -> DataFrame:
    """Add each text's toxicity probability (``score``) and its significant ``passages``.

    A passage has ``start`` and ``end`` offsets in code points, a ``score``, and an ``e_value``: the
    expected number of passages scoring at least as high in a clean text of the same length. Only
    the text column is used, without truncation. Null and empty texts get no passages and the
    minimum score. Duplicate rows get the same score, and empty input gives empty output.
    """
    return with_struct_fields(
        docs, _score_text(docs.sparkSession, model, significance, text)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``, unchanged."""
    return docs.filter(
        _score_text(docs.sparkSession, model, SIGNIFICANCE_LEVEL, text)["score"]
        < threshold
    )


def _score_text(
    spark: SparkSession, model: ToxicityModel, significance: float, text: str
) -> Column:
    def score_scan_result(scan_result: Column) -> Column:
        surprisal_args = (scan_result["n_tokens"], model.segment_rate, model.decay)
        passages = F.transform(
            scan_result["segments"],
            lambda seg: seg.withField(
                "e_value", F.exp(-_segment_surprisal(seg, *surprisal_args))
            ),
        )
        max_surprisal, total_surprisal = _surprisal_features(
            scan_result["segments"], *surprisal_args
        )
        logit = (
            model.curve[0]
            + model.curve[1] * max_surprisal
            + model.curve[2] * total_surprisal
        )
        probability = F.when(max_surprisal > 0, 1 / (1 + F.exp(-logit))).otherwise(0.0)
        return F.struct(
            (1 - (1 - model.floor) * (1 - probability)).alias("score"),
            F.filter(
                passages, lambda passage: passage["e_value"] <= significance
            ).alias("passages"),
        )

    return bind_once(
        _make_scan_udf(spark, model.lexicon)(to_valid_text(text), F.lit(NUM_FOLDS)),
        score_scan_result,
    )


def _segment_surprisal(
    segment: Column, n_tokens: Column, rate: float, decay: float
) -> Column:
    return decay * segment["score"] - F.log(rate * n_tokens)


def _surprisal_features(
    segments: Column, n_tokens: Column, rate: float, decay: float
) -> list[Column]:
    """Return the maximum and the sum of the positive surprisals, both log1p-transformed."""
    surprisals = F.transform(
        segments, lambda seg: _segment_surprisal(seg, n_tokens, rate, decay)
    )
    positive = F.filter(surprisals, lambda x: x > 0)
    max_surprisal = F.coalesce(F.array_max(positive), F.lit(0.0))
    return [F.log1p(max_surprisal), F.log1p(_array_sum(positive))]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def _minhash(words: Column) -> Column:
    def hash_shingle(_: Column, i: Column) -> Column:
        return F.xxhash64(F.slice(words, i + 1, MINHASH_SHINGLE_SIZE))

    starts = F.slice(
        words, 1, F.greatest(F.size(words) - (MINHASH_SHINGLE_SIZE - 1), F.lit(1))
    )
    return F.coalesce(F.array_min(F.transform(starts, hash_shingle)), F.lit(0))


def _fit_lexicon(train_df: DataFrame) -> Lexicon:
    """Return the words and stems whose log-odds exceed the margin, with their scores.

    This requires a toxic count above six times the prior, i.e. above 6e-6 of the total toxic
    count. The lexicon is therefore bounded at 160,000 words and as many stems of each length.
    """
    weights_df = train_df.groupBy("family").agg((1 / F.count("*")).alias("vote"))
    weighted_df = join_lookup(
        train_df, materialize(weights_df.filter(F.col("vote") < 1)), ["family"]
    )
    counts_df = materialize(
        weighted_df.select(
            "toxic", "fold", "vote", F.explode(F.array_distinct(_words("text")))
        )
        .groupBy(F.col("col").alias("word"), "toxic", "fold")
        .agg(F.sum(F.coalesce("vote", F.lit(1.0))).alias("votes"))
    )
    totals = dict(counts_df.groupBy("toxic").agg(F.sum("votes")).collect())
    if len(totals) < 2:
        return {}
    prior = max(PRIOR_COUNT, PRIOR_SHARE * totals[True])

    def score_excluding_fold(fold: int) -> Column:
        toxic_count, clean_count = (
            F.sum(
                F.when(
                    (F.col("toxic") == label) & (F.col("fold") != fold), F.col("votes")
                )
            )
            for label in (True, False)
        )
        expected_count = F.coalesce(clean_count, F.lit(0.0)) * (
            totals[True] / totals[False]
        )
        return F.greatest(
            F.log((toxic_count + prior) / (expected_count + prior)) - LOG_ODDS_MARGIN,
            F.lit(0.0),
        )

    stems = (
        F.when(
            F.length("word") > length,
            F.concat(F.left("word", F.lit(length)), F.lit("-")),
        )
        for length in STEM_LENGTHS
    )
    scores_df = (
        counts_df.withColumn(
            "feature", F.explode(F.array_compact(F.array("word", *stems)))
        )
        .groupBy("feature")
        .agg(F.array(*map(score_excluding_fold, range(NUM_FOLDS + 1))).alias("scores"))
    )
    return dict(scores_df.filter(F.array_max("scores") > 0).collect())


def _make_scan_udf(spark: SparkSession, lexicon: Lexicon) -> Callable[..., Column]:
    """Build a UDF that maps a text and a held-out fold to the text's token count and segments."""
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)
    token_regex = regex.compile(TOKEN_PATTERN)
    cached_scorer = []

    def score_token(word: str) -> tuple[float, ...]:
        word = word.lower()
        features = [
            word,
            *(f"{word[:length]}-" for length in STEM_LENGTHS if length < len(word)),
        ]
        return tuple(
            map(max, zip(*filter(None, map(broadcast_lexicon.value.get, features))))
        )

    def scan(text: str, fold: int) -> tuple[int, list]:
        if not cached_scorer:
            cached_scorer.append(lru_cache(TOKEN_CACHE_SIZE)(score_token))
        scores = [*map(cached_scorer[0], token_regex.findall(text))]
        if not any(scores):
            return len(scores), []
        hits = (
            (i, by_fold[fold])
            for i, by_fold in enumerate(scores)
            if by_fold and by_fold[fold] > 0
        )
        spans = [match.span() for match in token_regex.finditer(text)]
        segments = find_maximal_segments(hits, GAP_PENALTY)
        return len(scores), [
            (spans[first][0], spans[last][1], score) for first, last, score in segments
        ]

    return make_document_udf(scan, SCAN_RESULT_SCHEMA)


def _fit_calibration_curve(
    bin_counts: list[tuple[float, float, bool, int]],
) -> tuple[float, tuple]:
    """Fit the score floor and logistic weights from document counts by feature bin and label.

    One clean pseudo-document with zero surprisal and a small ridge penalty keep both well defined
    for any input.
    """
    max_surprisal, total_surprisal, label, count = np.array(
        [(0, 0, False, 1), *bin_counts], float
    ).T
    floor = np.average(label, weights=count * (max_surprisal == 0))
    count = count * (max_surprisal > 0)
    design = np.column_stack([np.ones_like(label), max_surprisal, total_surprisal])
    weights = np.zeros(3)
    for _ in range(50):
        prob = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (count * (label - prob)) - RIDGE_PENALTY * weights
        hessian = (
            design.T * count * prob * (1 - prob)
        ) @ design + RIDGE_PENALTY * np.eye(3)
        weights += np.linalg.solve(hessian, gradient)
    return float(floor), tuple(weights.tolist())
