"""Out-of-sample churn risk scoring.

Customers are assigned to folds by hashing their ID, and each fold is scored by a logistic
regression trained on the other folds. Feature encoding is stateless, so a customer's data cannot
leak into the model that scores that customer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.concurrency import run_concurrently
from tallyglass.functions.columns import alias_columns
from tallyglass.operators.frequencies import value_counts
from tallyglass.operators.ranking import with_running_weight
from tallyglass.operators.staging import checkpoint, stage
from tallyglass.plans.churn.profile import DISCRETE_FEATURES

# Bin widths for continuous features. Binning lets the model capture non-monotonic effects.
_BAND_WIDTHS = {"age": 5, "score": 100, "balance": 50_000, "estimated_salary": 50_000}
_FEATURES = [*DISCRETE_FEATURES, *_BAND_WIDTHS]

_NUM_HASH_FEATURES = 2**14
_RIDGE_PENALTY = 0.01
_DEFAULT_RISK = 0.5


def score_out_of_sample(customers: DataFrame, folds: int = 3) -> DataFrame:
    """Return ``userid``, ``churn`` and ``risk`` for each row, training on rows with churn 0 or 1.

    Rows with the same fold, label and features are first aggregated into weighted samples. Training
    iterates over these samples, whose count is bounded regardless of table size.
    """
    encoded = checkpoint(_feature_levels(customers, folds))
    weighted_samples = value_counts(
        _filter_labelled(encoded), ["fold", "churn", *_FEATURES], "weight"
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    training = hasher.transform(stage(weighted_samples).gathered())
    fold = F.col("fold")

    def score_fold(fold_index: int) -> DataFrame:
        held_out = hasher.transform(encoded.filter(fold == fold_index))
        return _fit_and_score(training.filter(fold != fold_index), held_out)

    scored_folds = run_concurrently(customers.sparkSession, score_fold, range(folds))
    return reduce(DataFrame.unionByName, scored_folds.values())


def evaluate_risk_scores(scored: DataFrame) -> DataFrame:
    """Return one row with the count, churn rate, mean risk and exact ``auc`` of the labelled rows.

    ROC AUC is the probability that a churned customer has a higher risk score than a retained
    customer, with ties counted as 0.5.
    """
    churned, retained = F.col("left"), F.col("stayed")
    counts_by_risk = (
        _filter_labelled(scored)
        .groupBy("risk")
        .agg(F.sum("churn").alias("left"), F.sum(1 - F.col("churn")).alias("stayed"))
    )
    retained_below = F.col("running_weight") - retained / 2
    labelled_count = F.sum(churned + retained)
    pair_count = F.sum(churned) * F.sum(retained).cast("double")
    return with_running_weight(stage(counts_by_risk), ["risk"], retained).agg(
        F.zeroifnull(labelled_count).alias("labelled"),
        F.try_divide(F.sum(churned), labelled_count).alias("churn_rate"),
        F.try_divide(F.sum(F.col("risk") * (churned + retained)), labelled_count).alias(
            "mean_risk"
        ),
        F.try_divide(F.sum(churned * retained_below), pair_count).alias("auc"),
    )


def _filter_labelled(customers: DataFrame) -> DataFrame:
    return customers.filter(F.col("churn").isin(0, 1))


def _feature_levels(customers: DataFrame, folds: int) -> DataFrame:
    """Assign folds and encode features as categorical strings, with null as its own category."""
    levels = {name: F.col(name) for name in DISCRETE_FEATURES}
    levels |= {
        name: F.floor(F.col(name) / width) for name, width in _BAND_WIDTHS.items()
    }
    string_levels = {
        name: F.coalesce(level.cast("string"), F.lit(""))
        for name, level in levels.items()
    }
    fold = F.pmod(F.xxhash64("userid"), F.lit(folds)).alias("fold")
    return customers.select("userid", "churn", fold, *alias_columns(string_levels))


def _fit_and_score(training: DataFrame, held_out: DataFrame) -> DataFrame:
    if training.isEmpty():
        return held_out.select("userid", "churn", F.lit(_DEFAULT_RISK).alias("risk"))
    regression = LogisticRegression(
        labelCol="churn",
        weightCol="weight",
        family="binomial",
        regParam=_RIDGE_PENALTY,
        tol=1e-4,
    )
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return regression.fit(training).transform(held_out).select("userid", "churn", risk)
