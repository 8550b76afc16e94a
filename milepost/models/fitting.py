"""Linear models fitted with MLlib and returned as plain Column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.expressions import Expression, as_column, alias_columns
from milepost.road import DAY

# The built-in queries train on the feed's first three days.
DEFAULT_CUTOFF = 3 * DAY


def assemble_features(features: Sequence[Expression]) -> Column:
    """Assemble the expressions, which must not be null, into MLlib's ``features`` vector column."""
    values = F.array(*(as_column(feature).cast("double") for feature in features))
    return array_to_vector(values).alias("features")


def round_for_reproducibility(value: float) -> float:
    """Round a fitted value to six significant digits; the rest depend on task completion order."""
    return float(f"{value:.6g}")


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a ridge regression and return its prediction Column, or null if ``train_df`` is empty.

    ``train_df`` is scanned several times, so it should be cheap to read.
    """
    data, min_label, max_label = _prepare_training_data(train_df, features, label)
    if min_label == max_label:
        return F.lit(min_label).cast("double")
    model = LinearRegression(solver="normal", regParam=0.001).fit(data)
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression for the boolean ``label`` and return its probability Column.

    The probability is 0.5 if ``train_df`` is empty.
    """
    data, min_label, max_label = _prepare_training_data(train_df, features, label)
    if min_label == max_label:
        return F.lit(0.5 if min_label is None else min_label)
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(data)
    return 1 / (
        1 + F.exp(-_weighted_sum(features, model.coefficients, model.intercept))
    )


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``, since linear model predictions are unbounded."""
    return F.greatest(F.lit(float(lower)), F.least(F.lit(float(upper)), value))


def _prepare_training_data(
    train_df: DataFrame, features: Sequence[str], label: str
) -> tuple[DataFrame, float | None, float | None]:
    """Return the training data in MLlib format, along with its minimum and maximum label."""
    data = train_df.select(
        assemble_features(features), *alias_columns(label=f"double({label})")
    )
    min_label, max_label = data.selectExpr("min(label)", "max(label)").first()
    return data, min_label, max_label


def _weighted_sum(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        F.expr(feature) * round_for_reproducibility(weight)
        for feature, weight in zip(features, weights)
    )
    return sum(terms, F.lit(round_for_reproducibility(intercept)))
