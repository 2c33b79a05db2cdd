"""Predict the supplier's sentiment labels and polarity scores from review text alone.

Both models are linear in a review's term counts. The train/test split uses a hash of the text, so
that duplicate reviews cannot leak between the two sets.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    md5,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from chalkline.functions.sentiments import NEUTRAL, SENTIMENTS, sentiment_counts
from chalkline.functions.text import sql_array, sql_literal
from chalkline.operators.lineage import materialize
from chalkline.plans.learning.registry import (
    Evaluation,
    make_column_transformer,
    is_held_out,
    save_model,
)
from chalkline.sources.tables import read_repartitioned, read_table
from chalkline.sources.warehouse import Warehouse

SENTIMENT_MODEL = "review_sentiment"
POLARITY_MODEL = "review_polarity"

# Tokenize a negation and the following word as one term, so that "not good" is weighted separately from "good".
TERM_PATTERN = r"(?:not |never |no |['’]t )?+\p{L}+"

# Number of hash buckets. Every term is hashed, however rare, and the models fit a weight for every bucket.
TERM_BUCKETS = 2**17


def classify_reviews(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Train, evaluate and save the sentiment classifier, and return a prediction for every distinct review text.

    Each distinct text is tokenized once and weighted by its row count for each label.
    """
    vectorizer = _build_term_vectorizer()
    review_counts = (
        reviews.filter("review != ''").groupBy("review").agg(*sentiment_counts())
    )
    review_counts = review_counts.withColumn("held_out", is_held_out(md5("review")))
    features = materialize(vectorizer.transform(review_counts).drop("terms", "counts"))
    training_set = features.filter("NOT held_out")
    label_counts = dict(
        zip(
            SENTIMENTS,
            training_set.select(
                [zeroifnull(F.sum(label)) for label in SENTIMENTS]
            ).first(),
        )
    )
    if any(label_counts.values()):
        estimator = LogisticRegression(weightCol="weight", regParam=0.003, maxIter=15)
        label_decoder = make_column_transformer(
            f"{sql_array(SENTIMENTS)}[int(prediction)]", "predicted_sentiment"
        )
        classifier = PipelineModel(
            [estimator.fit(_build_labelled_examples(training_set)), label_decoder]
        )
    else:
        classifier = PipelineModel(
            [make_column_transformer(sql_literal(NEUTRAL), "predicted_sentiment")]
        )

    predictions = classifier.transform(features)
    evaluation = _evaluate_accuracy(
        predictions.filter("held_out"), commonest=max(SENTIMENTS, key=label_counts.get)
    )
    save_model(
        warehouse,
        SENTIMENT_MODEL,
        PipelineModel([*vectorizer.stages, *classifier.stages]),
        evaluation,
    )
    return predictions.select("review", "held_out", "predicted_sentiment")


def train_polarity_model(warehouse: Warehouse, reviews: DataFrame) -> PipelineModel:
    """Train, evaluate and save a model that adds ``predicted_polarity`` to rows with a ``review``."""
    vectorizer = _build_term_vectorizer()
    labelled_reviews = build_polarity_labels(reviews)
    training_set = materialize(
        vectorizer.transform(labelled_reviews.filter("NOT held_out")).select(
            "features", "polarity"
        )
    )
    (mean_polarity,) = training_set.select(avg("polarity")).first()
    if mean_polarity is not None:
        estimator = LinearRegression(
            labelCol="polarity",
            solver="l-bfgs",
            regParam=0.003,
            elasticNetParam=0.8,
            maxIter=15,
        )
        clamp_stage = make_column_transformer(
            "greatest(-1D, least(1D, prediction))", "predicted_polarity"
        )
        regressor = PipelineModel([estimator.fit(training_set), clamp_stage])
    else:
        regressor = PipelineModel([make_column_transformer("0D", "predicted_polarity")])

    model = PipelineModel([*vectorizer.stages, *regressor.stages])
    prediction_exprs = (col("predicted_polarity"), lit(mean_polarity))
    mae_exprs = [
        avg(F.abs(col("polarity") - prediction)) for prediction in prediction_exprs
    ]
    mae, baseline_mae = (
        model.transform(labelled_reviews.filter("held_out")).select(mae_exprs).first()
    )
    save_model(
        warehouse,
        POLARITY_MODEL,
        model,
        Evaluation("mean_absolute_error", mae, baseline_mae),
    )
    return model


def build_polarity_labels(reviews: DataFrame) -> DataFrame:
    """Return ``(review, polarity, held_out)`` for non-empty reviews with a polarity in [-1, 1]."""
    valid_reviews = reviews.filter("review != '' AND polarity BETWEEN -1 AND 1")
    return valid_reviews.select(
        "review", "polarity", is_held_out(md5("review")).alias("held_out")
    )


def sentiment_classifier(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a classifier on the supplier's sentiment labels, and use it to classify every review text."""
    return classify_reviews(
        warehouse or Warehouse.scratch(spark),
        read_table(spark, data_dir, "reviews_sentiment"),
    )


def review_polarity_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a model on the supplier's polarity scores, and use it to score the held-out and raw review texts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    model = train_polarity_model(
        warehouse, read_repartitioned(spark, data_dir, "reviews_sentiment")
    )
    labelled_reviews = build_polarity_labels(
        read_table(spark, data_dir, "reviews_sentiment")
    )
    held_out_reviews = labelled_reviews.filter("held_out").selectExpr(
        "'held_out' AS origin", "review"
    )
    raw_reviews = read_table(spark, data_dir, "raw_school_review").selectExpr(
        "'raw' AS origin", "review_text AS review"
    )
    return model.transform(held_out_reviews.union(raw_reviews).distinct()).select(
        "origin", "review", "predicted_polarity"
    )


def _build_term_vectorizer() -> PipelineModel:
    """Build a pipeline that converts ``review`` to L2-normalized term counts in ``features``. It needs no fitting."""
    tokenizer = make_column_transformer(
        f"regexp_extract_all(lower(review), {sql_literal(TERM_PATTERN)}, 0)", "terms"
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=TERM_BUCKETS
    )
    return PipelineModel(
        [tokenizer, hashing_tf, Normalizer(inputCol="counts", outputCol="features")]
    )


def _build_labelled_examples(training_set: DataFrame) -> DataFrame:
    """Return one weighted example per text and observed label. The metadata always declares all three classes."""
    return (
        training_set.select(
            "features", posexplode(array(*SENTIMENTS)).alias("label", "weight")
        )
        .filter("weight > 0")
        .withMetadata("label", {"ml_attr": {"type": "nominal", "vals": SENTIMENTS}})
    )


def _evaluate_accuracy(predictions: DataFrame, commonest: str) -> Evaluation:
    correct_count = coalesce(
        *[when(col("predicted_sentiment") == label, col(label)) for label in SENTIMENTS]
    )
    total_count = F.sum(sum(col(label) for label in SENTIMENTS))
    accuracy, baseline_accuracy = predictions.select(
        [try_divide(F.sum(count), total_count) for count in (correct_count, commonest)]
    ).first()
    return Evaluation("accuracy", accuracy, baseline_accuracy)
