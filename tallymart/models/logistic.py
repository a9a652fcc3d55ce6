"""Logistic regression fitted on aggregated counts and scored with native column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, log

from tallymart.sources.scratch import materialize

# A small L2 penalty keeps the coefficients finite when a feature perfectly separates the classes.
RIDGE_PENALTY = 1e-4


def fit_log_odds(
    examples: DataFrame,
    features: Sequence[Column],
    label_col: str,
    weight: Column | None = None,
) -> Column | None:
    """Return the fitted log-odds of a boolean label, or None unless both classes are present.

    Examples with identical features and label are pre-aggregated, so each optimizer iteration
    scans the counts instead of the full dataset.
    """
    feature_array = array(*(feature.cast("double") for feature in features)).alias(
        "point"
    )
    counts = examples.groupBy(
        feature_array, col(label_col).cast("double").alias("label")
    ).agg(F.sum(lit(1) if weight is None else weight).alias("weight"))
    counts = materialize(counts.sortWithinPartitions("point", "label"))
    if not counts.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    regression = LogisticRegression(weightCol="weight", regParam=RIDGE_PENALTY)
    model = regression.fit(counts.withColumn("features", array_to_vector("point")))
    terms = (
        feature.cast("double") * float(b)
        for feature, b in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def logit(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds."""
    return log(probability / (1 - probability))
