"""Linear models over hashed text features, fitted on a bounded sample and then applied to every document."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.llm.arrays import to_bytes, pack_byte_windows
from chalkline.llm.tasks import Columns, map_values
from chalkline.llm.words import iter_text_chunks

FEATURE_BITS = 18
FEATURES = 2**FEATURE_BITS

SparseVector = tuple[np.ndarray, np.ndarray]


class Example(NamedTuple):
    """A training example: a label, a sample weight, and the text's distinct feature buckets and their values."""

    label: str | int
    weight: float
    buckets: np.ndarray
    values: np.ndarray


class Ftrl:
    """FTRL-Proximal online optimizer with sparse updates and per-coordinate learning rates (McMahan et al., 2013)."""

    def __init__(
        self,
        shape: int | tuple[int, int],
        rate: float,
        l1: float = 0.0,
        smoothing: float = 1.0,
    ):
        self._rate = rate
        self._l1 = l1
        self._smoothing = smoothing
        self._pull = np.zeros(shape, np.float32)
        self._squares = np.zeros(shape, np.float32)

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the current weights at the given row indices."""
        linear_term = self._pull[indices]
        thresholded = np.clip(linear_term, -self._l1, self._l1) - linear_term
        return (
            thresholded
            * self._rate
            / (self._smoothing + np.sqrt(self._squares[indices]))
        )

    def step(
        self, indices: np.ndarray | slice, weights: np.ndarray, gradient: np.ndarray
    ) -> None:
        """Apply one update using the gradient at the current ``weights``. The row indices must be distinct."""
        old_sum_squares = self._squares[indices]
        new_sum_squares = old_sum_squares + gradient**2
        self._pull[indices] += (
            gradient
            - (np.sqrt(new_sum_squares) - np.sqrt(old_sum_squares))
            / self._rate
            * weights
        )
        self._squares[indices] = new_sum_squares


def build_training_examples(
    sample_df: DataFrame, featurize: Callable[[bytes], SparseVector]
) -> list[Example]:
    """Featurize the full texts of a bounded ``(label, weight, text)`` sample on the executors and collect them."""
    features_df = map_values(
        sample_df,
        "text",
        partial(_featurize_batch, featurize=featurize),
        "buckets binary, values binary",
    )
    return [
        Example(
            row.label,
            row.weight,
            np.frombuffer(row.buckets, np.int32),
            np.frombuffer(row["values"], np.float32),
        )
        for row in features_df.collect()
    ]


def shuffled_epochs(
    examples: list[Example], min_epochs: int, min_steps: int
) -> Iterator[Example]:
    """Yield the examples once per epoch, reshuffling deterministically each time."""
    rng = np.random.default_rng(0)
    for _ in range(max(min_epochs, min_steps // max(len(examples), 1))):
        yield from (examples[index] for index in rng.permutation(len(examples)))


def count_buckets(
    text: bytes, hash_features: Callable[[bytes], np.ndarray]
) -> SparseVector:
    """Return the distinct buckets from ``hash_features`` and their counts, chunking the text to bound memory use."""
    chunk_buckets = map(hash_features, iter_text_chunks(text))
    first = next(chunk_buckets, np.empty(0, np.uint32))
    second = next(chunk_buckets, None)
    if second is None:
        return np.unique(first, return_counts=True)
    counts = np.bincount(np.concatenate([first, second]), minlength=FEATURES)
    for buckets in chunk_buckets:
        counts += np.bincount(buckets, minlength=FEATURES)
    return np.flatnonzero(counts), counts[counts > 0]


def ngram_buckets(
    text: bytes, orders: tuple[int, ...], bits: int = FEATURE_BITS
) -> np.ndarray:
    """Hash every byte n-gram of the given orders to a feature bucket. The maximum order is four."""
    windows = pack_byte_windows(np.frombuffer(text, np.uint8), 4)
    ngrams = np.concatenate(
        [windows & np.uint32(2 ** (8 * order) - 1) for order in orders]
    )
    return ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)


def normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Return the square roots of the relative frequencies, which gives unit L2 norm and dampens frequent features."""
    return np.sqrt(counts / max(counts.sum(), 1), dtype=np.float32)


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * scores)


def _featurize_batch(
    texts: pa.Array, featurize: Callable[[bytes], SparseVector]
) -> Columns:
    vectors = map(featurize, to_bytes(texts))
    return list(
        zip(
            *(
                (buckets.astype(np.int32).tobytes(), values.tobytes())
                for buckets, values in vectors
            )
        )
    )
