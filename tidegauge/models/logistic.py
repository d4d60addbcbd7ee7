"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.numbers import sum_if
from tidegauge.scratch import Snapshot

# Round coefficients so that scores do not depend on the order in which tasks sum gradients.
_DECIMAL_PLACES = 4


def fit_probability(
    examples: DataFrame, features: Sequence[Column], label: Column, penalty: float
) -> Column:
    """Fit a logistic regression and return the probability of ``label`` as a column expression.

    The expression works on any DataFrame with the feature columns. Duplicate examples are
    aggregated into weights, so the optimizer only processes distinct rows. If either class is
    missing, no model is fitted and every row gets the smoothed base rate.
    """
    feature_array = F.array(*(feature.cast("double") for feature in features))
    weighted_examples = Snapshot(
        examples.groupBy(feature_array.alias("point"), label.alias("label")).agg(
            F.count("*").alias("n")
        ),
        yes=sum_if("label", "n"),
        no=sum_if("NOT label", "n"),
    )
    try:
        n_positive = weighted_examples.stats["yes"]
        n_negative = weighted_examples.stats["no"]
        if not (n_positive and n_negative):
            return F.lit((n_positive + 1) / (n_positive + n_negative + 2))
        train_df = weighted_examples.rows.select(
            array_to_vector("point").alias("features"),
            F.col("label").cast("double"),
            "n",
        )
        model = LogisticRegression(weightCol="n", regParam=penalty, tol=1e-5).fit(
            train_df
        )
    finally:
        weighted_examples.discard()

    weights = (
        round(float(weight), _DECIMAL_PLACES) for weight in model.coefficients.toArray()
    )
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, features, strict=True)),
        start=F.lit(round(model.intercept, _DECIMAL_PLACES)),
    )
    return 1 / (1 + F.exp(-log_odds))
