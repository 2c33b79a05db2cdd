"""Top positive and negative review sentences and opinion words for each school."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, desc, explode

from chalkline.functions.keys import SCHOOL
from chalkline.functions.sentiments import weight_to_sentiment
from chalkline.functions.text import split_sentences, strip, words
from chalkline.operators.lineage import pushdown_barrier
from chalkline.operators.ranking import top_k_per_group
from chalkline.plans.sentiment.lexicon import total, with_lexicon
from chalkline.sources.tables import read_repartitioned, read_table


def get_top_sentences(
    raw_reviews: DataFrame, lexicon_df: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` distinct sentences per school and tone, ranked by absolute total word weight."""
    sentences = (
        raw_reviews.filter("address IS NOT NULL")
        .select(*SCHOOL, explode(split_sentences("review_text")).alias("sentence"))
        .withColumn("sentence", strip("sentence"))
        .distinct()
    )
    df, lexicon = with_lexicon(sentences, "sentence", lexicon_df)
    score = pushdown_barrier(score=total(lexicon.opinion_weights(words("sentence"))))
    scored = (
        df.select(*SCHOOL, "sentence", score)
        .filter("score != 0")
        .withColumn("tone", weight_to_sentiment("score"))
    )
    ranked = top_k_per_group(
        scored,
        [*SCHOOL, "tone"],
        [F.abs("score").desc(), "sentence"],
        k,
        "highlight_rank",
    )
    return ranked.select(*SCHOOL, "tone", "highlight_rank", "sentence", "score")


def get_top_opinion_words(
    raw_reviews: DataFrame, lexicon_df: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` opinion words per school and tone, ranked by how many distinct reviews contain them."""
    distinct_reviews = (
        raw_reviews.filter("address IS NOT NULL")
        .select(*SCHOOL, "review_text")
        .distinct()
    )
    df, lexicon = with_lexicon(distinct_reviews, "review_text", lexicon_df)
    word_counts = (
        df.withColumn(
            "word",
            explode(array_distinct(F.filter(words("review_text"), lexicon.is_opinion))),
        )
        .withColumn("weight", lexicon.weight_of(col("word")))
        .groupBy(*SCHOOL, weight_to_sentiment("weight").alias("tone"), "word")
        .agg(count("*").alias("reviews"))
    )
    ranked = top_k_per_group(
        word_counts, [*SCHOOL, "tone"], [desc("reviews"), "word"], k, "term_rank"
    )
    return ranked.select(*SCHOOL, "tone", "term_rank", "word", "reviews")


def school_top_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most positive and three most negative sentences for each school."""
    reviews = read_repartitioned(spark, data_dir, "raw_school_review")
    return get_top_sentences(reviews, read_table(spark, data_dir, "sentiment_lexicon"))


def school_opinion_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent positive and five most frequent negative words for each school."""
    reviews = read_table(spark, data_dir, "raw_school_review")
    return get_top_opinion_words(
        reviews, read_table(spark, data_dir, "sentiment_lexicon")
    )
