"""Fit linear models with Spark ML and score them as plain column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log1p, when

from feederlake.functions.basics import fill_null

# Floating-point sums in features and training depend on task completion order. Rounding well above
# that error keeps results reproducible across runs.
_WEIGHT_PLACES = 6
_PROBABILITY_PLACES = 8
# Features are rates, ages and logarithms. Values this large, or NaN, are corrupt; treat as missing.
_MAX_FEATURE_MAGNITUDE = 1e9


@dataclass(frozen=True)
class LinearModel:
    """Fitted intercept and feature weights, with training means for imputing missing values."""

    intercept: float
    weights: Mapping[str, float]
    means: Mapping[str, float]

    def score(self) -> Column:
        """Return the linear predictor, which is always finite and non-null."""
        terms = (
            fill_null(_sanitize_feature(name), self.means[name]) * w
            for name, w in self.weights.items()
        )
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Return the predicted probability for a model from `fit_logistic`."""
        return F.round(1 / (1 + exp(-self.score())), _PROBABILITY_PLACES)


def one_hot(name: str, categories: Sequence[str]) -> dict[str, Column]:
    """One-hot encode a column. All indicators are false for values outside `categories`."""
    return {
        f"{name}_{category}": col(name).eqNullSafe(category) for category in categories
    }


def safe_log1p(value: Column | str) -> Column:
    """Return log(1 + value) for a count or measurement, or null if it is negative."""
    column = col(value) if isinstance(value, str) else value
    return when(column >= 0, log1p(column))


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> LinearModel:
    """Fit logistic regression to a boolean label. With only one class, predict the smoothed rate."""
    num_rows, positive_rate, feature_means = _compute_training_stats(
        train_df, feature_cols, label
    )
    if not 0 < positive_rate < 1:
        return LinearModel(
            math.log(
                (positive_rate * num_rows + 1) / ((1 - positive_rate) * num_rows + 1)
            ),
            {},
            {},
        )
    estimator = LogisticRegression(
        regParam=_regularization_strength(num_rows), maxIter=30, tol=1e-4
    )
    return _fit(estimator, train_df, feature_means, label)


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> LinearModel:
    """Fit ridge regression. With fewer than two rows, predict the label mean, or 0 if empty."""
    num_rows, label_mean, feature_means = _compute_training_stats(
        train_df, feature_cols, label
    )
    if num_rows < 2:
        return LinearModel(label_mean, {}, {})
    return _fit(
        LinearRegression(regParam=_regularization_strength(num_rows), solver="normal"),
        train_df,
        feature_means,
        label,
    )


def _regularization_strength(num_rows: int) -> float:
    """Return an L2 penalty that is strong for small training sets and weak for large ones."""
    return 0.001 + 10 / num_rows


def _sanitize_feature(name: str) -> Column:
    value = col(name).cast("double")
    return when(F.abs(value) < _MAX_FEATURE_MAGNITUDE, value)


def _compute_training_stats(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> tuple[int, float, dict[str, float]]:
    """Return the row count, the label mean, and the mean of each feature."""
    mean_exprs = (
        fill_null(avg(c), 0.0)
        for c in (label.cast("double"), *map(_sanitize_feature, feature_cols))
    )
    num_rows, label_mean, *feature_means = train_df.agg(count("*"), *mean_exprs).first()
    return (
        num_rows,
        label_mean,
        {
            n: round(mean, _WEIGHT_PLACES)
            for n, mean in zip(feature_cols, feature_means)
        },
    )


def _fit(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    feature_means: Mapping[str, float],
    label: Column,
) -> LinearModel:
    imputed_cols = (
        fill_null(_sanitize_feature(name), mean).alias(name)
        for name, mean in feature_means.items()
    )
    assembler = VectorAssembler(inputCols=list(feature_means), outputCol="features")
    imputed_df = train_df.select(label.cast("double").alias("label"), *imputed_cols)
    model = estimator.fit(assembler.transform(imputed_df))
    weights = model.coefficients.toArray().round(_WEIGHT_PLACES).tolist()
    return LinearModel(
        round(model.intercept, _WEIGHT_PLACES),
        dict(zip(feature_means, weights)),
        feature_means,
    )
