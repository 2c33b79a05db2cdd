"""Unsupervised topic discovery from review text, with per-school sentiment for each topic.

No predefined topics or stop word list are needed, and every word of every review is considered:

1. Topic words tend to be bursty, so the candidate terms are the words that recur within a review
   far more often than expected by chance (Church and Gale, "Poisson mixtures", 1995).
2. Candidates that often co-occur in different sentences of a review are linked and clustered by label propagation.
3. Opinion words also form communities, but they apply to every topic and so share sentences with
   many other communities. These communities are excluded.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    posexplode,
    size,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from chalkline.functions.keys import SCHOOL, fingerprint
from chalkline.functions.sentiments import SENTIMENTS, sentiment_counts
from chalkline.functions.text import split_sentences, words
from chalkline.operators.communities import detect_communities
from chalkline.operators.joins import skew_safe_join
from chalkline.operators.lineage import materialize
from chalkline.operators.numbering import add_ordered_row_index
from chalkline.operators.ranking import top_k_per_group
from chalkline.sources.tables import read_repartitioned
from chalkline.sources.warehouse import Warehouse

TOPIC_TERMS = "dim.review_topic_terms"

LABEL_TERMS = 8

# Minimum recurrence count and lift (observed / expected) for a candidate term.
MIN_RECURRENCES = 3
MIN_LIFT = 2.0

# Minimum z-score and lift of a word pair's co-occurrence count to create an edge.
MIN_LINK_DEVIATIONS = 3.0
MIN_LINK_LIFT = 1.5

# Excludes ambiguous words such as "program", whose edges span several communities and identify none of them.
MIN_LOYALTY = 0.7

# A community is not a topic if it averages more co-occurring communities per sentence, excluding the most frequent.
MAX_COMPANIONS = 0.55


def topic_terms(reviews: DataFrame) -> DataFrame:
    """Return ``(term, topic, topic_terms)`` for each topic word. Topic 1 is the most frequently mentioned."""
    mentions = materialize(_find_recurrent_mentions(reviews))
    communities = detect_communities(_build_word_edges(mentions)).filter(
        col("loyalty") >= MIN_LOYALTY
    )
    clustered = skew_safe_join(
        mentions, communities.selectExpr("node AS word", "community"), ["word"]
    )
    terms = (
        clustered.groupBy("community", "word")
        .count()
        .join(_find_opinion_groups(clustered), "community", "anti")
    )
    terms = materialize(terms)

    top_terms = top_k_per_group(
        terms, ["community"], [desc("count"), "word"], LABEL_TERMS
    )
    label = expr(
        "listagg(word, ', ') WITHIN GROUP (ORDER BY count DESC, word) AS topic_terms"
    )
    labels = top_terms.groupBy("community").agg(
        label, F.sum("count").alias("mentions"), count("*").alias("terms")
    )
    topics = add_ordered_row_index(
        labels.filter("terms > 1"), [desc("mentions"), "community"], "topic"
    )
    return terms.join(topics, "community").selectExpr(
        "word AS term", "int(topic) AS topic", "topic_terms"
    )


def summarize_sentiment_by_topic(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Discover and store the topics, then return one row per school and topic mentioned in its reviews.

    A review counts toward every topic it mentions. ``praised`` and ``criticized`` count the reviews that
    mention the topic in a positive or negative highlight, which attributes the sentiment to the topic itself.
    """
    terms = warehouse.replace(TOPIC_TERMS, topic_terms(reviews))
    text_columns = {
        "mentioned": "review",
        "praised": "positive_highlights",
        "criticized": "negative_highlights",
    }
    keyed = reviews.dropna(subset=[*SCHOOL, "review"]).withColumn(
        "key", fingerprint(*SCHOOL, *text_columns.values())
    )

    token_arrays = array(
        [array_distinct(words(column)) for column in text_columns.values()]
    )
    tokenized = keyed.select("key", posexplode(token_arrays).alias("text_no", "terms"))
    matches = skew_safe_join(
        tokenized.select("key", "text_no", explode("terms").alias("term")),
        terms,
        ["term"],
    )
    flags = [
        bool_or(col("text_no") == index).alias(flag)
        for index, flag in enumerate(text_columns)
    ]
    topics = (
        matches.groupBy("key", "topic", "topic_terms").agg(*flags).filter("mentioned")
    )

    totals = [
        count("*").alias("copies"),
        count("polarity").alias("scored"),
        F.sum("polarity").alias("polarity"),
    ]
    return (
        keyed.groupBy("key", *SCHOOL)
        .agg(*totals, *sentiment_counts())
        .join(topics, "key")
        .groupBy(*SCHOOL, "topic", "topic_terms")
        .agg(
            F.sum("copies").alias("reviews"),
            expr("try_divide(sum(polarity), sum(scored)) AS mean_polarity"),
            *[F.sum(label).alias(label) for label in SENTIMENTS],
            *[
                expr(f"sum(if({flag}, copies, 0)) AS {flag}")
                for flag in ("praised", "criticized")
            ],
        )
    )


def review_topics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Discover review topics and return each school's sentiment by topic."""
    return summarize_sentiment_by_topic(
        warehouse or Warehouse.scratch(spark),
        read_repartitioned(spark, data_dir, "reviews_sentiment"),
    )


def _find_recurrent_mentions(reviews: DataFrame) -> DataFrame:
    """Return ``(text_id, sentence_no, word)`` for the candidate terms in each distinct review text.

    Each additional sentence of a review that contains a word adds 1 / (sentence count - 1) to its recurrence score.
    """
    distinct_sentences = array_distinct(
        transform(split_sentences("review"), lambda sentence: trim(sentence))
    )
    sentence_tokens = transform(
        distinct_sentences, lambda sentence: array_distinct(words(sentence))
    )
    texts = materialize(
        reviews.select(
            xxhash64("review").alias("text_id"), sentence_tokens.alias("sentences")
        )
    )

    multi_sentence_texts = texts.filter("size(sentences) > 1")
    total_sentences = multi_sentence_texts.select(F.sum(size("sentences"))).scalar()
    candidates = (
        multi_sentence_texts.selectExpr(
            "size(sentences) - 1 AS others", "sort_array(flatten(sentences)) AS words"
        )
        .selectExpr(
            "others",
            "inline(arrays_zip(words, array_prepend(words, NULL))) AS (word, previous)",
        )
        .groupBy("word")
        .agg(
            count("*").alias("sentences"),
            expr("sum(1 / others) FILTER (WHERE word = previous) AS recurrence"),
            expr("count_if(word = previous) AS recurrences"),
        )
        .filter(col("recurrences") >= MIN_RECURRENCES)
        .filter(
            col("recurrence") >= MIN_LIFT * F.pow("sentences", 2) / total_sentences / 2
        )
    )
    sentences = texts.select(
        "text_id", posexplode("sentences").alias("sentence_no", "words")
    )
    mentions = sentences.select(
        "text_id", "sentence_no", explode("words").alias("word")
    )
    return skew_safe_join(
        mentions, materialize(candidates.select("word")), ["word"], "semi"
    ).distinct()


def _count_cooccurrences(mentions: DataFrame, *group_columns: str) -> DataFrame:
    """Count the mention pairs of every two words in each group, returning ``(a, b, count)`` in both directions."""
    word_counts = mentions.groupBy(*group_columns, "word").count()
    return (
        word_counts.groupBy(*group_columns)
        .agg(collect_list(struct("word", "count")).alias("words"))
        .selectExpr("inline(words) AS (a, of_a)", "words")
        .selectExpr("a", "of_a", "inline(words) AS (b, of_b)")
        .filter("a != b")
        .selectExpr("a", "b", "of_a * of_b AS count")
    )


def _build_word_edges(mentions: DataFrame) -> DataFrame:
    """Return ``(a, b, weight)`` edges in both directions for words that co-occur in different sentences of a text.

    Subtracting same-sentence pair counts from same-text pair counts avoids enumerating every pair of mentions.
    """
    negated_counts = _count_cooccurrences(
        mentions, "text_id", "sentence_no"
    ).withColumn("count", -col("count"))
    counts = _count_cooccurrences(mentions, "text_id").unionByName(negated_counts)
    pairs = materialize(
        counts.groupBy("a", "b").agg(F.sum("count").alias("count")).filter("count > 0")
    )
    marginals = pairs.groupBy("a").agg(F.sum("count"))
    total = pairs.select(F.sum("count")).scalar()
    for endpoint in ("a", "b"):
        pairs = skew_safe_join(
            pairs, marginals.toDF(endpoint, f"pairs_of_{endpoint}"), [endpoint]
        )
    return (
        pairs.withColumn("chance", col("pairs_of_a") / total * col("pairs_of_b"))
        .filter(f"count >= greatest({MIN_RECURRENCES}, {MIN_LINK_LIFT} * chance)")
        .filter(f"count - chance >= {MIN_LINK_DEVIATIONS} * sqrt(chance)")
        .selectExpr("a", "b", "ceil(count - chance) AS weight")
    )


def _find_opinion_groups(mentions: DataFrame) -> DataFrame:
    """Return the communities whose words often share a sentence with those of many other communities."""
    sentence_window = Window.partitionBy("text_id", "sentence_no")
    cooccurrences = (
        mentions.select("text_id", "sentence_no", "community")
        .distinct()
        .withColumn("beside", collect_list("community").over(sentence_window))
        .select("community", explode("beside").alias("companion"))
        .groupBy("community", "companion")
        .count()
    )
    cross_count = when(col("companion") != col("community"), col("count"))
    cooccurrence_rate = (
        (F.sum(cross_count) - F.max(cross_count)) / F.max("count")
    ).alias("companions")
    return (
        cooccurrences.groupBy("community")
        .agg(cooccurrence_rate)
        .filter(col("companions") > MAX_COMPANIONS)
    )
