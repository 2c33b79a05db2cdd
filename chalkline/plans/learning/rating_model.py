"""Predict the site rating of schools that only have subscores."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt, when

from chalkline.functions.keys import SCHOOL, school_id
from chalkline.functions.ratings import (
    HIGHEST_RATING,
    LOWEST_RATING,
    SUBSCORES,
    mean_ignore_nulls_sql,
)
from chalkline.operators.lineage import materialize
from chalkline.plans.learning.registry import (
    Evaluation,
    make_column_transformer,
    is_held_out,
    save_model,
)
from chalkline.sources.tables import read_table
from chalkline.sources.warehouse import Warehouse

RATING_MODEL = "site_rating"


def build_school_features(schools: DataFrame) -> DataFrame:
    """Return the maximum scores and ``role`` ('train', 'test' or 'unrated') for each school with a subscore."""
    rating = col("gso_rating")
    valid_rating = when(rating.between(LOWEST_RATING, HIGHEST_RATING), rating)
    role = (
        when(rating.isNull(), "unrated")
        .when(is_held_out(school_id()), "test")
        .otherwise("train")
    )
    return (
        schools.dropna(subset=SCHOOL)
        .groupBy(*SCHOOL)
        .agg(
            F.max(valid_rating).alias("gso_rating"),
            *[F.max(score).alias(score) for score in SUBSCORES],
        )
        .dropna(how="all", subset=SUBSCORES)
        .withColumn("role", role)
    )


def predict_ratings(warehouse: Warehouse, schools: DataFrame) -> DataFrame:
    """Train, evaluate and save the rating model, and return a prediction for every school with a subscore."""
    features = materialize(build_school_features(schools))
    training_set = features.filter("role = 'train'")
    (mean_rating,) = training_set.select(avg("gso_rating")).first()
    if mean_rating is None:
        model = PipelineModel(
            [
                make_column_transformer(
                    f"{(LOWEST_RATING + HIGHEST_RATING) / 2}D", "predicted_rating"
                )
            ]
        )
    else:
        model = _build_regression_pipeline().fit(training_set)

    predictions = model.transform(features).select(
        *SCHOOL, "role", "gso_rating", "predicted_rating"
    )
    prediction_exprs = (col("predicted_rating"), lit(mean_rating))
    rmse_exprs = [
        sqrt(avg((col("gso_rating") - prediction) ** 2))
        for prediction in prediction_exprs
    ]
    rmse, baseline_rmse = predictions.filter("role = 'test'").select(rmse_exprs).first()
    save_model(
        warehouse,
        RATING_MODEL,
        model,
        Evaluation("root_mean_squared_error", rmse, baseline_rmse),
    )
    return predictions


def missing_rating_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a site rating model on the subscores, and use it to predict each school's rating."""
    return predict_ratings(
        warehouse or Warehouse.scratch(spark),
        read_table(spark, data_dir, "geoencoded_schools"),
    )


def _build_regression_pipeline() -> Pipeline:
    """Build the regression pipeline. Subscores are correlated, so nulls are imputed with the school's mean subscore."""
    row_mean_sql = mean_ignore_nulls_sql(*SUBSCORES)
    imputed_scores = {
        f"filled_{score}": _clamp_rating_sql(f"coalesce({score}, {row_mean_sql})")
        for score in SUBSCORES
    }
    columns_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in imputed_scores.items()
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {columns_sql} FROM __THIS__"),
            VectorAssembler(inputCols=list(imputed_scores), outputCol="features"),
            LinearRegression(labelCol="gso_rating", solver="normal"),
            make_column_transformer(
                _clamp_rating_sql("prediction"), "predicted_rating"
            ),
        ]
    )


def _clamp_rating_sql(rating: str) -> str:
    return f"greatest({LOWEST_RATING}D, least({HIGHEST_RATING}D, {rating}))"
