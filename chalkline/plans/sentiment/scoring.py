"""Lexicon-based review scoring: polarity, subjectivity, sentiment and highlights.

Negation is ignored; the trained models in ``chalkline.plans.learning`` take it into account.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    flatten,
    transform,
    when,
    zip_with,
)

from chalkline.functions.keys import SCHOOL
from chalkline.functions.sentiments import weight_to_sentiment
from chalkline.functions.text import empty_to_null, split_sentences, strip, words
from chalkline.plans.sentiment.lexicon import MAX_WEIGHT, total, with_lexicon
from chalkline.sources.csv_files import export_csv
from chalkline.sources.tables import read_repartitioned, read_table
from chalkline.sources.warehouse import Warehouse

SCORE_COLUMNS = ["polarity", "subjectivity", "sentiment"]


def with_sentiment_scores(reviews: DataFrame, lexicon_table: DataFrame) -> DataFrame:
    """Add ``polarity``, ``subjectivity`` and ``sentiment`` columns computed from ``review``."""
    df, lexicon = with_lexicon(reviews, "review", lexicon_table)
    weighted = df.withColumn("_words", words("review")).withColumn(
        "_weights", lexicon.opinion_weights("_words")
    )
    return _compute_scores(weighted).select(*reviews.columns, *SCORE_COLUMNS)


def build_review_source(raw_reviews: DataFrame, lexicon_table: DataFrame) -> DataFrame:
    """Convert raw reviews to the ``reviews_sentiment`` schema: scores, text without stop words, and highlights.

    A highlight is a sentence with a nonzero total weight. Each review is tokenized once, by sentence.
    """
    df, lexicon = with_lexicon(
        raw_reviews.selectExpr(*SCHOOL, "review_text AS review"),
        "review",
        lexicon_table,
    )
    highlights = zip_with(
        "_sentences",
        "_sums",
        lambda sentence, weight: when(weight != 0, strip(sentence)),
    )
    weighted = (
        df.withColumn("_sentences", split_sentences("review"))
        .withColumn("_sentence_words", transform("_sentences", words))
        .withColumn(
            "_sentence_weights", transform("_sentence_words", lexicon.opinion_weights)
        )
        .withColumns(
            {
                "_words": flatten("_sentence_words"),
                "_weights": flatten("_sentence_weights"),
            }
        )
        .withColumn("_sums", transform("_sentence_weights", total))
        .withColumn("_highlights", highlights)
    )
    return _compute_scores(weighted).select(
        *SCHOOL,
        "review",
        empty_to_null(array_join(lexicon.without_stop_words("_words"), " ")).alias(
            "processed_review"
        ),
        *SCORE_COLUMNS,
        _concat_highlights(lambda weight: weight != 0).alias("highlights"),
        _concat_highlights(lambda weight: weight > 0).alias("positive_highlights"),
        _concat_highlights(lambda weight: weight < 0).alias("negative_highlights"),
    )


def compute_scorer_agreement(reviews: DataFrame, lexicon_table: DataFrame) -> DataFrame:
    """Cross-tabulate supplied and lexicon sentiment, with the mean absolute difference in polarity."""
    supplied = reviews.filter("review IS NOT NULL").selectExpr(
        "review",
        "lower(trim(sentiment)) AS supplied_sentiment",
        "polarity AS supplied_polarity",
    )
    return (
        with_sentiment_scores(supplied, lexicon_table)
        .groupBy("supplied_sentiment", col("sentiment").alias("lexicon_sentiment"))
        .agg(
            count("*").alias("reviews"),
            expr("avg(abs(polarity - supplied_polarity)) AS mean_abs_gap"),
        )
    )


def review_sentiment_analysis(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score the raw reviews and write them as CSV files for the review feed."""
    reviews = read_repartitioned(spark, data_dir, "raw_school_review")
    scored = build_review_source(
        reviews, read_table(spark, data_dir, "sentiment_lexicon")
    )
    return export_csv(
        scored,
        f"{(warehouse or Warehouse.scratch(spark)).new_folder('exports')}/reviews",
    )


def sentiment_scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the lexicon agrees with the supplier's labels."""
    reviews = read_repartitioned(spark, data_dir, "reviews_sentiment")
    return compute_scorer_agreement(
        reviews, read_table(spark, data_dir, "sentiment_lexicon")
    )


def _compute_scores(df: DataFrame) -> DataFrame:
    """Add polarity (normalized mean of ``_weights``), subjectivity (opinion-word share of ``_words``) and sentiment."""
    return df.withColumn("_sum", total("_weights")).withColumns(
        {
            "polarity": expr(f"_sum / greatest(size(_weights), 1) / {MAX_WEIGHT}"),
            "subjectivity": expr("size(_weights) / greatest(size(_words), 1)"),
            "sentiment": weight_to_sentiment("_sum"),
        }
    )


def _concat_highlights(predicate: Callable[[Column], Column]) -> Column:
    selected = zip_with(
        "_highlights",
        "_sums",
        lambda sentence, weight: when(predicate(weight), sentence),
    )
    return empty_to_null(array_join(selected, ". "))
