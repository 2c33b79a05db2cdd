"""Word weight lookups as column expressions, so that each review is scored within its own row.

Weights range from -100 to 100. Words with weight 0 are *stop words*; all other entries are *opinion words*.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from chalkline.functions.keys import fingerprint
from chalkline.functions.lookup import Lookup, build_constant_lookup
from chalkline.functions.text import words
from chalkline.operators.joins import skew_safe_join

MAX_WEIGHT = 100
MAX_INLINE_WORDS = 20_000


@dataclass(frozen=True)
class Lexicon:
    """Sentiment lexicon lookups that return column expressions."""

    weight_of: Lookup
    is_opinion: Lookup
    is_stop_word: Lookup

    def opinion_weights(self, tokens: Column | str) -> Column:
        """Return the weights of the opinion words in an array of tokens."""
        return transform(F.filter(tokens, self.is_opinion), self.weight_of)

    def without_stop_words(self, tokens: Column | str) -> Column:
        """Remove stop words from an array of tokens."""
        return F.filter(tokens, lambda word: ~self.is_stop_word(word))


def with_lexicon(
    rows: DataFrame, text: str, lexicon_df: DataFrame
) -> tuple[DataFrame, Lexicon]:
    """Return the rows and a lexicon covering the words in the column named by ``text``.

    A lexicon of up to ``MAX_INLINE_WORDS`` entries is inlined in the query plan, which avoids a shuffle.
    A larger one is joined, and each row gets only the entries for its own words.
    """
    entries = lexicon_df.select("word", "weight").take(MAX_INLINE_WORDS + 1)
    if len(entries) <= MAX_INLINE_WORDS:
        return rows, _build_literal_lexicon(dict(entries))
    return _join_lexicon_entries(rows, text, lexicon_df), _lexicon_from_map_column(
        "_entries"
    )


def total(weights: Column | str) -> Column:
    """Sum an array of weights."""
    return aggregate(weights, lit(0).cast("long"), lambda acc, weight: acc + weight)


def _build_literal_lexicon(weights: dict[str, int]) -> Lexicon:
    opinion_weights = {word: weight for word, weight in weights.items() if weight}
    return Lexicon(
        weight_of=build_constant_lookup(opinion_weights),
        is_opinion=lambda word: word.isin(sorted(opinion_weights)),
        is_stop_word=lambda word: word.isin(
            sorted(weights.keys() - opinion_weights.keys())
        ),
    )


def _lexicon_from_map_column(map_column: str) -> Lexicon:
    return Lexicon(
        weight_of=lambda word: try_element_at(map_column, word),
        is_opinion=lambda word: try_element_at(map_column, word) != 0,
        is_stop_word=lambda word: try_element_at(map_column, word).eqNullSafe(0),
    )


def _join_lexicon_entries(
    rows: DataFrame, text: str, lexicon_df: DataFrame
) -> DataFrame:
    rows = rows.withColumn("_text", fingerprint(text))
    text_words = rows.select("_text", explode(words(text)).alias("word")).distinct()
    weight_map = map_from_entries(collect_list(struct("word", "weight"))).alias(
        "_entries"
    )
    weights_by_text = (
        skew_safe_join(text_words, lexicon_df, ["word"])
        .groupBy("_text")
        .agg(weight_map)
    )
    return skew_safe_join(rows, weights_by_text, ["_text"], "left").drop("_text")
