"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and one logistic classifier over hashed byte n-grams predicts each bit.
Decoding picks the codeword with the lowest loss, weighting each bit by how reliably it is predicted
for that language (Escalera et al., 2008). A text is ambiguous if its top two scores are close.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chalkline.llm.arrays import to_bytes
from chalkline.llm.documents import (
    pack_metadata_columns,
    restore_document_columns,
    sample_texts,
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

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)

# Maximum number of labelled training texts, split evenly across languages.
MAX_TRAINING_ROWS = 4000

# A text is ambiguous if its top two language scores differ by less than this margin.
MIN_MARGIN = 0.1

_MAX_EXHAUSTIVE_LANGUAGES = 5
_LETTER = regex.compile(r"\p{L}")
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``codes`` and ``trust`` have shape (languages, bits); ``weights`` is (features, bits)."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
    ) -> "LanguageModel":
        """Train on a bounded sample of the rows with a non-null ``lang`` and at least one letter in ``text``."""
        labelled_df = docs.filter(col("text").rlike(_LETTER.pattern)).selectExpr(
            "string(lang) AS label", "text"
        )
        examples = build_training_examples(
            sample_texts(labelled_df, max_training_rows), _extract_features
        )
        languages = sorted({example.label for example in examples})
        codes = build_codewords(len(languages))
        target_bits = dict(zip(languages, codes > 0))
        optimizer = Ftrl((FEATURES, codes.shape[1]), rate=0.5, smoothing=0.01)
        for label, _, buckets, values in shuffled_epochs(
            examples, min_epochs=1, min_steps=2000
        ):
            weights = optimizer.weights(buckets)
            optimizer.step(
                buckets,
                weights,
                np.outer(values, sigmoid(values @ weights) - target_bits[label]),
            )
        weights = optimizer.weights()
        return cls(
            languages,
            codes,
            weights,
            _compute_bit_reliability(examples, languages, codes, weights),
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins to per-language scores that sum to one."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.codes > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.codes < 0)).T
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> Columns:
        """Return the predicted language, score and ambiguity flag for each UTF-8 text."""
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        texts = to_bytes(texts)
        scores = self.decode(
            np.array(
                [
                    values @ self.weights[buckets]
                    for buckets, values in map(_extract_features, texts)
                ]
            )
        )
        second_best, best = np.sort(np.pad(scores, ((0, 0), (1, 0))))[:, -2:].T
        has_letter = np.array(
            [
                _LETTER.search(text.decode(errors="replace")) is not None
                for text in texts
            ]
        )
        languages = np.where(
            has_letter,
            np.array(self.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        return (
            languages,
            best * has_letter,
            (best - second_best < MIN_MARGIN) | ~has_letter,
        )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for few languages, else the best of many random codes."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_codes = np.tile(
        np.resize([1, -1], num_languages)[:, None],
        5 * math.ceil(math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_codes, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T)[np.triu_indices(num_languages, 1)].max(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, ambiguous)`` for every row, using only its full text and no shuffle.

    Null texts and texts without letters are labelled ``und``, marked ambiguous and scored 0, as are
    all texts if the model has no languages. Ties are broken alphabetically by language.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts_df = docs.select("doc_id", text_bytes())
    return map_values(
        texts_df,
        "text",
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, languages: list[str] | None = None
) -> DataFrame:
    """Return, unchanged, the rows whose predicted language is unambiguous and in ``languages``, if given.

    A model with no languages rejects only texts without letters, unless ``languages`` is given.
    """
    if not model.languages and languages is None:
        return docs.filter(col("text").rlike(_LETTER.pattern))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    packed_df = docs.select(pack_metadata_columns(docs), text_bytes())
    schema = f"text binary, {_PREDICTION_SCHEMA}"
    predictions_df = map_values(
        packed_df,
        "text",
        lambda texts: [texts, *broadcast_model.value.predict(texts)],
        schema,
    )
    is_allowed = lit(True) if languages is None else col("lang_pred").isin(languages)
    return restore_document_columns(
        predictions_df.filter(is_allowed & ~col("ambiguous")),
        docs,
        col("text").cast("string"),
    )


def _extract_features(text: bytes) -> SparseVector:
    buckets, counts = count_buckets(text, _hash_letter_ngrams)
    return buckets, normalize_counts(counts)


def _hash_letter_ngrams(text: bytes) -> np.ndarray:
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_NON_LETTERS_TO_SPACES)
        .split()
    )
    return ngram_buckets(b" ".join([b"", *words, b""]), NGRAM_ORDERS)


def _compute_bit_reliability(
    examples: list[Example],
    languages: list[str],
    codes: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute each bit's training accuracy per language, normalized to a mean of one within each language."""
    language_index = {language: index for index, language in enumerate(languages)}
    correct_counts = np.ones(codes.shape)
    for label, _, buckets, values in examples:
        correct_counts[language_index[label]] += (
            values @ weights[buckets] * codes[language_index[label]] > 0
        )
    return correct_counts * codes.shape[1] / correct_counts.sum(axis=1, keepdims=True)
