"""Estimate the supplier's composite score formula with linear regression."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, sqrt

from chalkline.sources.tables import read_table

# Maps each fitted weight to the score column it multiplies.
WEIGHTS = {
    "weight_test": "normalized_test_scores",
    "weight_progress": "normalized_academic_progress",
    "weight_equity": "normalized_equity_scores",
}

# Features are considered collinear if their correlation matrix is singular within this rounding tolerance.
_RANK_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame, feature_columns: list[str], target_column: str
) -> list[float] | None:
    """Return the least squares intercept and one weight per feature, or None if there is no unique solution.

    The fit needs only the means and covariances, which are computed in a single aggregation.
    """
    columns = [*feature_columns, target_column]
    means, covariances = df.select(
        array([avg(column) for column in columns]),
        array([covar_pop(*pair) for pair in combinations_with_replacement(columns, 2)]),
    ).first()
    if None in means:
        return None
    upper_cov = np.zeros((len(columns), len(columns)))
    upper_cov[np.triu_indices(len(columns))] = covariances
    feature_cov = (upper_cov + np.triu(upper_cov, 1).T)[:-1, :-1]
    target_cov = upper_cov[:-1, -1]

    stddevs = np.sqrt(feature_cov.diagonal())
    if (
        not stddevs.all()
        or np.linalg.eigvalsh(feature_cov / np.outer(stddevs, stddevs)).min()
        < _RANK_TOLERANCE
    ):
        return None
    weights = np.linalg.solve(feature_cov, target_cov)
    return [float(means[-1] - weights @ means[:-1]), *weights.tolist()]


def fit_composite_formula(schools: DataFrame) -> DataFrame:
    """Fit the composite score formula and return one row with the row count, intercept, weights and RMSE."""
    score_columns = list(WEIGHTS.values())
    complete_rows = schools.select(*score_columns, "composite_score").dropna()
    coefficients = fit_least_squares(
        complete_rows, score_columns, "composite_score"
    ) or [None] * (len(score_columns) + 1)
    intercept, *weights = (lit(value).cast("double") for value in coefficients)
    prediction = sum(
        (weight * col(score) for weight, score in zip(weights, score_columns)),
        intercept,
    )
    return complete_rows.select(
        count("*").alias("rows_used"),
        intercept.alias("intercept"),
        *[weight.alias(name) for weight, name in zip(weights, WEIGHTS)],
        sqrt(avg((col("composite_score") - prediction) ** 2)).alias("rmse"),
    )


def composite_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the supplier's composite score as a weighted sum of the three normalized scores."""
    return fit_composite_formula(read_table(spark, data_dir, "geoencoded_schools"))
