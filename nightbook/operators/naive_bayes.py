"""Gaussian naive Bayes whose result does not depend on how rows are partitioned.

MLlib sums floating-point numbers per partition, so a rerun on another cluster can change a
prediction. Here the fit is one aggregate of fixed-point sums, and only the model is collected.
Features must be double columns of small magnitude, such as proportions between 0 and 1.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.functions.amounts import deterministic_means
from nightbook.functions.constants import array_literal

MAX_CLASSES = 10_000
# Variance smoothing: without it, a feature that is constant within a class gives any other value zero likelihood.
_VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class GaussianClass:
    """Parameters of one naive Bayes class. ``log_scale`` combines its log prior and normalization term."""

    label: str
    log_scale: float
    means: list[float]
    variances: list[float]


def fit_naive_bayes(
    df: DataFrame, label_column: str, features: Sequence[str]
) -> list[GaussianClass]:
    """Estimate each class's prior and the mean and variance of its features, in one pass."""
    feature_cols = [F.col(name) for name in features]
    moments = df.groupBy(label_column).agg(
        F.count("*"),
        deterministic_means(feature_cols),
        deterministic_means([col * col for col in feature_cols]),
    )
    class_stats = moments.take(MAX_CLASSES + 1)
    if len(class_stats) > MAX_CLASSES:
        raise ValueError(
            f"{label_column} has more than {MAX_CLASSES} values and is not a category"
        )
    model = []
    for label, count, means, mean_squares in sorted(class_stats):
        variances = [
            max(mean_sq - mean**2, 0) + _VARIANCE_FLOOR
            for mean, mean_sq in zip(means, mean_squares)
        ]
        log_scale = math.log(count) - sum(map(math.log, variances)) / 2
        model.append(GaussianClass(label, log_scale, means, variances))
    return model


def predict_class(
    df: DataFrame, features: Sequence[str], model: Sequence[GaussianClass], output: str
) -> DataFrame:
    """Add the most probable label as ``output`` and its posterior probability as ``confidence``.

    Both are null if the model has no classes.
    """
    classes = array_literal(
        [asdict(class_params) for class_params in model],
        "array<struct<label string, log_scale double, means array<double>, variances array<double>>>",
    )

    def score_class(class_params: Column) -> Column:
        squared_z_scores = (
            F.pow(F.col(name) - class_params["means"][i], 2)
            / class_params["variances"][i]
            for i, name in enumerate(features)
        )
        score = class_params["log_scale"] - reduce(add, squared_z_scores) / 2
        return F.struct(score.alias("score"), class_params["label"].alias("label"))

    softmax_denominator = F.aggregate(
        "_scores",
        F.lit(0.0),
        lambda acc, x: acc + F.exp(x["score"] - F.col("_best.score")),
    )
    return (
        df.withColumn("_scores", F.transform(classes, score_class))
        .withColumn("_best", F.array_max("_scores"))
        .withColumn(output, F.col("_best.label"))
        .withColumn("confidence", F.try_divide(F.lit(1.0), softmax_denominator))
        .drop("_scores", "_best")
    )
