"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector scores each text, and ordered thresholds convert the score into a tail
probability for each grade: ``P(grade >= k) = sigmoid(score - threshold[k])``. The hashed features
encode the presence of words and stems, the distance between repeated words, and the frequency of
shape n-grams (short patterns of letter case, digits and punctuation).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, isnull, lit, when

from chalkline.llm.arrays import run_start_mask, to_bytes, find_true_runs
from chalkline.llm.documents import (
    pack_metadata_columns,
    restore_document_columns,
    sample_rows,
    text_bytes,
)
from chalkline.llm.linear import (
    FEATURES,
    Example,
    Ftrl,
    SparseVector,
    count_buckets,
    ngram_buckets,
    shuffled_epochs,
    sigmoid,
    build_training_examples,
    normalize_counts,
)
from chalkline.llm.tasks import Columns, map_values
from chalkline.llm.words import hash_words

# Maximum size of the training sample, split evenly across grades.
MAX_TRAINING_ROWS = 9000
MIN_PROBABILITY = 0.5
STEM_BYTES = (4, 6, 8)

# The first buckets hold structural features (repetition gaps and shapes). Word features are binary: 1 if present.
_GAP_BUCKETS = 32
_SHAPE_BITS = 14
_STRUCTURAL_BUCKETS = _GAP_BUCKETS + 2**_SHAPE_BITS
_STRUCTURAL_WEIGHT = 30.0

# Additive smoothing: the pseudocount for each word on both sides of every threshold.
_PRIOR_COUNT = 4

_SHAPE_TABLE = bytes.maketrans(
    bytes(
        [
            *range(0x30, 0x3A),
            *range(0x41, 0x5B),
            *range(0x61, 0x7B),
            *range(0x80, 0x100),
        ]
    ),
    b"0" * 10 + b"A" * 26 + b"a" * (26 + 0x80),
)
_IS_WORD_BYTE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
_GRADING_SCHEMA = "expected_grade double, tail_probability double"


@dataclass(frozen=True)
class QualityModel:
    """An ordinal regression model. ``thresholds`` is ascending, with one entry per grade except the lowest."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "QualityModel":
        """Train on a bounded sample of ``(doc_id, grade)`` ratings. Grades are integers; higher is better.

        Ratings are sampled before the join with the documents to avoid shuffling text. Blank texts are ignored.
        """
        labels = ratings.selectExpr("doc_id", "try_cast(grade AS long) AS label")
        sampled_labels = broadcast(sample_rows(labels, "doc_id", max_training_rows))
        training_docs = (
            docs.filter(col("text").rlike(r"\S"))
            .select("doc_id", text_bytes())
            .join(sampled_labels, "doc_id")
        )
        examples = build_training_examples(
            training_docs.orderBy("draw", "label", "text").limit(max_training_rows),
            _extract_features,
        )
        grades = sorted({example.label for example in examples})
        if len(grades) < 2:
            return cls(
                np.array(grades, np.int64), np.zeros(FEATURES, np.float32), np.empty(0)
            )

        mean_weight = np.mean([example.weight for example in examples])
        scales = _compute_feature_scales(examples, grades)
        # Most words carry no quality signal. The L1 penalty zeroes their weights so noise does not dominate long texts.
        weight_optimizer = Ftrl(FEATURES, rate=0.5, l1=6.0)
        threshold_optimizer = Ftrl(len(grades) - 1, rate=0.3)
        for grade, sample_weight, buckets, values in shuffled_epochs(
            examples, min_epochs=4, min_steps=20_000
        ):
            weights = weight_optimizer.weights(buckets)
            threshold_params = threshold_optimizer.weights()
            values = values * scales[buckets]
            score_grad, param_grads = _compute_gradients(
                values @ weights, threshold_params, grades.index(grade)
            )
            weight_optimizer.step(
                buckets,
                weights,
                np.float32(sample_weight / mean_weight * score_grad) * values,
            )
            threshold_optimizer.step(
                slice(None), threshold_params, sample_weight / mean_weight * param_grads
            )
        return cls(
            np.array(grades),
            weight_optimizer.weights() * scales,
            _compute_thresholds(threshold_optimizer.weights()),
        )

    def predict(self, texts: pa.Array, min_grade: int) -> Columns:
        """Return the expected grade and ``P(grade >= min_grade)`` for each UTF-8 text."""
        if not len(self.grades):
            return pa.nulls(len(texts)), pa.nulls(len(texts))
        vectors = map(_extract_features, to_bytes(texts))
        scores = np.array(
            [
                values @ self.weights[buckets] if len(values) else -np.inf
                for buckets, values in vectors
            ]
        )
        tail_probs = sigmoid(scores[:, None] - self.thresholds)
        padded_probs = np.pad(tail_probs, ((0, 0), (1, 1)), constant_values=(1, 0))
        return (
            self.grades[0] + tail_probs @ np.diff(self.grades),
            padded_probs[:, np.searchsorted(self.grades, min_grade)],
        )


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Score each row's full text without a shuffle, returning ``(doc_id, expected_grade, tail_probability, keep)``.

    ``keep`` is true when ``P(grade >= min_grade)`` is at least ``min_probability``. Null or blank text gets
    the lowest grade with probability 1. A model trained on no ratings predicts nulls and keeps every row.
    """
    predict_fn = partial(
        _predict_grades,
        model=docs.sparkSession.sparkContext.broadcast(model),
        min_grade=min_grade,
    )
    graded = map_values(
        docs.select("doc_id", text_bytes()), "text", predict_fn, _GRADING_SCHEMA
    )
    return graded.withColumn(
        "keep", coalesce(col("tail_probability") >= min_probability, lit(True))
    )


def keep_good(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows that ``grade_documents`` marks as ``keep``, unchanged."""
    predict_fn = partial(
        _predict_grades,
        model=docs.sparkSession.sparkContext.broadcast(model),
        min_grade=min_grade,
    )
    rows = docs.select(
        pack_metadata_columns(docs), isnull("text").alias("missing"), text_bytes()
    )
    graded = map_values(
        rows,
        "text",
        lambda texts: [texts, *predict_fn(texts)],
        f"text binary, {_GRADING_SCHEMA}",
    )
    filtered = graded.filter(
        coalesce(col("tail_probability") >= min_probability, lit(True))
    )
    return restore_document_columns(
        filtered, docs, when(~col("missing"), col("text").cast("string"))
    )


def _predict_grades(texts: pa.Array, model: Broadcast, min_grade: int) -> Columns:
    return model.value.predict(texts, min_grade)


def _extract_features(text: bytes) -> SparseVector:
    text = text.strip()
    shapes, shape_counts = count_buckets(text, _shape_buckets)
    buckets, counts = count_buckets(text, _word_buckets)
    is_gap = buckets < _GAP_BUCKETS
    structural_values = [
        _STRUCTURAL_WEIGHT * normalize_counts(group_counts)
        for group_counts in (shape_counts, counts[is_gap])
    ]
    return np.concatenate([shapes, buckets]), np.concatenate(
        [*structural_values, np.ones(np.sum(~is_gap), np.float32)]
    )


def _shape_buckets(text: bytes) -> np.ndarray:
    return (
        ngram_buckets(text.translate(_SHAPE_TABLE), (2, 4), _SHAPE_BITS) + _GAP_BUCKETS
    )


def _word_buckets(text: bytes) -> np.ndarray:
    """Return buckets for all words and stems, and each word's distance to its previous occurrence (0 if none is nearby)."""
    starts, ends = find_true_runs(
        np.frombuffer(text.translate(_IS_WORD_BYTE), bool), np.zeros(1, np.int64)
    )
    stem_spans = [
        starts[ends - starts > size] + np.array([[0], [size]]) for size in STEM_BYTES
    ]
    hashes = hash_words(
        np.frombuffer(text.lower(), np.uint8), *np.hstack([[starts, ends], *stem_spans])
    )
    hash_order = np.argsort(hashes[: len(starts)], kind="stable")
    gaps = np.diff(hash_order, prepend=0)
    gaps[run_start_mask(hashes[hash_order]) | (gaps >= _GAP_BUCKETS)] = 0
    return np.concatenate(
        [
            gaps,
            hashes.view(np.int64) % (FEATURES - _STRUCTURAL_BUCKETS)
            + _STRUCTURAL_BUCKETS,
        ]
    )


def _compute_feature_scales(examples: list[Example], grades: list[int]) -> np.ndarray:
    """Return each word's scale: its maximum absolute log-count ratio over all thresholds (Wang and Manning, 2012)."""
    labels = np.array([example.label for example in examples])
    total_counts = np.bincount(
        np.concatenate([example.buckets for example in examples]), minlength=FEATURES
    )
    lower_counts = np.zeros(FEATURES)
    scales = np.zeros(FEATURES, np.float32)
    for grade in grades[:-1]:
        for index in np.flatnonzero(labels == grade):
            lower_counts[examples[index].buckets] += 1
        lower_fraction = np.mean(labels <= grade)
        ratios = (lower_counts / lower_fraction + _PRIOR_COUNT) / (
            (total_counts - lower_counts) / (1 - lower_fraction) + _PRIOR_COUNT
        )
        np.maximum(scales, np.abs(np.log(ratios)), out=scales)
    scales[:_STRUCTURAL_BUCKETS] = 1
    return scales


def _compute_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Compute thresholds from the first threshold followed by log increments, which guarantees ascending order."""
    return np.cumsum(
        [threshold_params[0], *np.exp(threshold_params[1:], dtype=np.float64)]
    )


def _compute_gradients(
    score: float, threshold_params: np.ndarray, grade_index: int
) -> tuple[float, np.ndarray]:
    """Return one example's negative log-likelihood gradients with respect to its score and the threshold parameters."""
    lower, upper = [-np.inf, *_compute_thresholds(threshold_params), np.inf][
        grade_index : grade_index + 2
    ]
    prob_at_least = sigmoid(score - lower)
    prob_above = sigmoid(score - upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    threshold_grads = np.zeros(len(threshold_params) + 2)
    threshold_grads[grade_index : grade_index + 2] = (
        1 - prob_at_least + gap_term,
        -prob_above - gap_term,
    )
    gap_grads = np.cumsum(threshold_grads[-2:0:-1])[::-1]
    return prob_at_least + prob_above - 1, gap_grads * [
        1,
        *np.exp(threshold_params[1:]),
    ]
