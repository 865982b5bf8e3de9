"""Attribute inference risk: how well the released columns predict a withheld column."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from veilframe.functions.columns import column, columns
from veilframe.operators.skew import lookup_join
from veilframe.sources.scratch import materialize

_MIN_SMOOTHING = 0.5


@dataclass(frozen=True)
class InferenceResult:
    """`guesses` is the input plus `guess` and `confidence`; `accuracy` is one row of metrics."""

    guesses: DataFrame
    accuracy: DataFrame


def infer_attribute(
    df: DataFrame, feature_cols: Sequence[str], target_col: str, holdout_col: str
) -> InferenceResult:
    """Simulate an inference attack: train on non-holdout rows and predict `target_col` for all.

    The model is naive Bayes, stored as count tables to support high-cardinality features and
    targets. `accuracy` reports the number of `held_out_rows` with a non-null target, the accuracy
    of the `model` on them, and that of a `baseline` that predicts the most frequent target for the
    first feature's value.
    """
    features = [
        struct(lit(index).alias("feature"), column(name).cast("string").alias("value"))
        for index, name in enumerate(feature_cols)
    ]
    features_df = df.withColumn("_clues", array(*features))
    grouped = features_df.groupBy(
        "_clues", column(target_col).alias("label"), column(holdout_col).alias("held")
    )
    counts_df = materialize(grouped.count(), "counts")

    labelled_df = counts_df.where("label IS NOT NULL")
    train_df = labelled_df.where("NOT held")
    test_df = labelled_df.where("held")
    priors_df = materialize(_compute_priors(train_df), "priors")
    lifts_df = materialize(_compute_feature_lifts(train_df, priors_df), "evidence")
    predictions_df = materialize(
        _predict_labels(counts_df.select("_clues").distinct(), priors_df, lifts_df),
        "guesses",
    )

    scored_df = lookup_join(features_df, predictions_df, ["_clues"], "left")
    return InferenceResult(
        scored_df.select(*columns(df.columns), "guess", "confidence"),
        _compute_accuracy(test_df, predictions_df, lifts_df),
    )


def _compute_priors(train_df: DataFrame) -> DataFrame:
    label_counts_df = train_df.groupBy("label").agg(F.sum("count").alias("rows"))
    prior = col("rows") / train_df.agg(F.sum("count")).scalar()
    return label_counts_df.select("label", prior.alias("prior"))


def _compute_feature_lifts(train_df: DataFrame, priors_df: DataFrame) -> DataFrame:
    """Compute the `lift` for each observed pair of feature value (`clue`) and `label`.

    Each feature value's label distribution is shrunk towards the prior. The shrinkage is estimated
    per feature from how far its chi-square statistic exceeds the value expected by chance, so an
    uninformative feature adds no noise.
    """
    exploded_df = train_df.select(explode("_clues").alias("clue"), "label", "count")
    joint_df = exploded_df.groupBy("clue", "label").agg(
        F.sum("count").cast("double").alias("rows")
    )
    marginal_df = exploded_df.groupBy("clue").agg(
        F.sum("count").cast("double").alias("clue_rows")
    )
    contingency_df = joint_df.join(priors_df, "label").join(marginal_df, "clue")
    contingency_df = contingency_df.withColumn("feature", col("clue.feature"))

    stats_df = contingency_df.groupBy("feature").agg(
        expr("sum(rows * rows / (clue_rows * prior)) - sum(rows)").alias("chi_square"),
        expr("sum(rows / clue_rows) - 1").alias("free_clues"),
        expr("sum(rows) - sum(rows * clue_rows) / sum(rows)").alias("reach"),
    )
    scaled_chi_square = try_divide(
        col("chi_square"), priors_df.agg(count("*")).scalar() - 1
    )
    weight = try_divide(
        scaled_chi_square - col("free_clues"), expr("reach - free_clues")
    )
    weight = least(greatest(weight, lit(0.0)), lit(_MIN_SMOOTHING))

    # The weights have one row per feature, so they are small enough to broadcast.
    weighted_df = contingency_df.join(
        broadcast(stats_df.select("feature", weight.alias("trust"))), "feature"
    )
    lift = expr("1 + rows / prior * trust / (1 - trust)")
    return weighted_df.select("clue", "label", "rows", "prior", lift.alias("lift"))


def _predict_labels(
    features_df: DataFrame, priors_df: DataFrame, lifts_df: DataFrame
) -> DataFrame:
    """Predict the most likely label for each combination of feature values.

    A label never observed with any of the values keeps its prior as its score. Only the most
    frequent such label can rank first, which avoids a cross join of combinations and labels.
    """
    exploded_df = features_df.withColumn("clue", explode("_clues"))
    scores_df = (
        lookup_join(exploded_df, lifts_df, ["clue"], "left")
        .groupBy("_clues", "label", "prior")
        .agg((col("prior") * product("lift")).alias("score"))
    )
    top_scores_df = scores_df.groupBy("_clues").agg(
        F.min(_label_sort_key("score")).alias("best"),
        (1 + coalesce(F.sum(col("score") - col("prior")), lit(0.0))).alias("total"),
    )
    best = least(col("best"), priors_df.agg(F.min(_label_sort_key("prior"))).scalar())
    confidence = -best["minus"] / greatest("total", -best["minus"])
    return top_scores_df.select(
        "_clues", best["label"].alias("guess"), confidence.alias("confidence")
    )


def _compute_accuracy(
    test_df: DataFrame, predictions_df: DataFrame, lifts_df: DataFrame
) -> DataFrame:
    by_first_feature = lifts_df.where("clue.feature = 0").groupBy("clue")
    baseline_df = by_first_feature.agg(
        F.min(_label_sort_key("rows"))["label"].alias("commonest")
    )
    scored_df = test_df.join(predictions_df, "_clues").withColumn(
        "clue", col("_clues")[0]
    )

    def build_accuracy_expr(prediction_col: str) -> Column:
        correct_count = when(
            col(prediction_col) == col("label"), col("count")
        ).otherwise(0)
        return F.sum(correct_count) / F.sum("count")

    return scored_df.join(baseline_df, "clue", "left").agg(
        coalesce(F.sum("count"), lit(0)).alias("held_out_rows"),
        build_accuracy_expr("guess").alias("model"),
        build_accuracy_expr("commonest").alias("baseline"),
    )


def _label_sort_key(metric_col: str) -> Column:
    """Build a sort key that orders by `metric_col` descending, then by label ascending."""
    sort_key = struct((-col(metric_col)).alias("minus"), col("label"))
    return when(col("label").isNotNull(), sort_key)
