"""Train a binary classifier and evaluate it on held-out rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from zonetrail.sources.scratch import materialize_with_metric

logger = logging.getLogger(__name__)

# Partitions are summed in nondeterministic order. Rounding off the floating-point noise keeps scores reproducible.
COEFFICIENT_DECIMALS = 5
SCORE_DECIMALS = 8


@dataclass(frozen=True)
class ScoringResult:
    """A model's scores and its held-out ROC AUC, which is None unless the held-out rows contain both classes."""

    scores: DataFrame
    held_out_auc: float | None


def fit_logistic_scorer(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight: str | None = None,
    l2: float = 0.05,
) -> Column:
    """Fit a logistic regression and return the positive-class probability as an expression over the features.

    If the examples do not contain both classes, no model is fitted and every score is 0.5.
    """
    train_df = examples.select(
        *feature_cols,
        col(label_col).cast("double").alias("label"),
        (col(weight) if weight else lit(1)).alias("weight"),
    )
    train_df, has_both_classes = materialize_with_metric(
        train_df, "training", _has_both_classes(col("label"))
    )
    if not has_both_classes:
        return lit(0.5)
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=l2, weightCol="weight", maxIter=50).fit(vectors)
    params = [model.intercept, *model.coefficients.toArray().tolist()]
    intercept, *coefficients = (round(param, COEFFICIENT_DECIMALS) for param in params)
    log_odds = sum(
        (col(name) * coef for name, coef in zip(feature_cols, coefficients)),
        lit(intercept),
    )
    return F.round(1 / (1 + exp(-log_odds)), SCORE_DECIMALS)


def evaluate(
    scores: DataFrame, held_out_label: Column, model_name: str
) -> ScoringResult:
    """Materialize the scores and log their ROC AUC. ``held_out_label`` is null for rows that are not held out."""
    label = held_out_label.cast("double")
    scores, has_both_classes = materialize_with_metric(
        scores, "scores", _has_both_classes(label)
    )
    auc = None
    if has_both_classes:
        held_out = scores.select("score", label.alias("label")).dropna()
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="score", numBins=0
        ).evaluate(held_out)
    logger.info("%s: held-out area under the ROC curve: %s", model_name, auc)
    return ScoringResult(scores, auc)


def _has_both_classes(label: Column) -> Column:
    return F.min(label) < F.max(label)
