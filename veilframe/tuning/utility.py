"""Measure a template's utility loss by comparing models trained on raw and de-identified data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    exp,
    explode,
    expr,
    lit,
    nanvl,
    percentile_approx,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DataType, DateType

from veilframe.functions.columns import column, columns
from veilframe.keys import Keyring
from veilframe.operators.deidentify import filter_releasable_rows, build_release_columns
from veilframe.plans.template import Template
from veilframe.sources.scratch import materialize

_NUM_QUANTILE_BINS = 16
_REGULARISATION_STRENGTH = 10.0
_MAX_ITERATIONS = 30
_SCORE_LEVELS = 100_000


@dataclass(frozen=True)
class UtilityResult:
    """Predictions and metrics from a utility evaluation.

    Attributes:
        scores: The releasable rows with `raw_score` and `released_score` columns added.
        quality: One row per model with its AUC on the held-out rows.
    """

    scores: DataFrame
    quality: DataFrame


def evaluate_utility(
    df: DataFrame,
    template: Template,
    keys: Keyring,
    feature_cols: Sequence[str],
    label_col: str,
    holdout_col: str,
) -> UtilityResult:
    """Train and evaluate one classifier on raw features and another on de-identified features.

    Features must be numeric or temporal, and `label_col` must be BOOLEAN. Both models are trained
    on the rows where `holdout_col` is false. `quality` reports each model's area under the ROC
    curve (`auc`) on the held-out rows.
    """
    releasable_df = filter_releasable_rows(df, template)
    release_columns = build_release_columns(df, template, keys)
    train_df = releasable_df.where(~column(holdout_col) & column(label_col).isNotNull())

    features_by_model = {
        model_name: [
            _to_numeric(get_column(name), df.schema[name].dataType)
            for name in feature_cols
        ]
        for model_name, get_column in {
            "raw_score": column,
            "released_score": release_columns.get,
        }.items()
    }
    score_exprs = _fit_models(train_df, features_by_model, column(label_col))
    scored_df = releasable_df.withColumns(score_exprs)
    return UtilityResult(
        scored_df,
        area_under_roc(
            scored_df.where(column(holdout_col)), list(score_exprs), label_col
        ),
    )


def area_under_roc(
    df: DataFrame, score_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the area under the ROC curve (AUC) for each score column.

    AUC is the probability that a positive row scores above a negative row, counting ties as half.
    """
    labelled_df = df.where(column(label_col).isNotNull())
    unpivoted_df = labelled_df.unpivot(
        column(label_col), columns(score_cols), "model", "score"
    )
    histogram_df = unpivoted_df.groupBy(
        "model", F.round(col("score") * _SCORE_LEVELS).alias("level")
    ).agg(
        count_if(column(label_col)).cast("double").alias("trues"),
        count_if(~column(label_col)).cast("double").alias("falses"),
    )
    cumulative_negatives = F.sum("falses").over(
        Window.partitionBy("model").orderBy("level")
    )
    ranked_df = histogram_df.withColumn(
        "beaten", cumulative_negatives - col("falses") / 2
    )
    auc = expr("try_divide(sum(trues * beaten), sum(trues) * sum(falses))")
    return ranked_df.groupBy("model").agg(auc.alias("auc"))


def _to_numeric(value: Column, dtype: DataType) -> Column:
    number = (unix_date(value) if isinstance(dtype, DateType) else value).cast("double")
    return nanvl(number, lit(None))


def _fit_models(
    train_df: DataFrame,
    features_by_model: Mapping[str, Sequence[Column]],
    label: Column,
) -> dict[str, Column]:
    """Fit a logistic regression per feature set and return positive-class probability columns.

    Features are binned by quantile, so outliers and nulls need no cleaning. Rows with the same bins
    and label are aggregated into counts first, so the training data is scanned twice regardless of
    the number of models or solver iterations.
    """
    probabilities = [i / _NUM_QUANTILE_BINS for i in range(_NUM_QUANTILE_BINS + 1)]
    stats_exprs = (
        array(
            *(
                struct(count(c), percentile_approx(c, probabilities, 1000))
                for c in features
            )
        )
        for features in features_by_model.values()
    )
    row_count, positive_count, *model_stats = train_df.agg(
        count("*"), count_if(label), *stats_exprs
    ).first()

    bin_edges, bin_indices = {}, {}
    for (model_name, features), feature_stats in zip(
        features_by_model.items(), model_stats
    ):
        # A leading -inf edge gives nulls their own bin. No edge is needed at the minimum value.
        bin_edges[model_name] = [
            ([-math.inf] if 0 < non_null_count < row_count else [])
            + sorted(set(quantiles or ()))[1:]
            for non_null_count, quantiles in feature_stats
        ]
        bin_indices[model_name] = list(map(_bin_index, features, bin_edges[model_name]))
    map_args = (
        arg
        for name in features_by_model
        for arg in (lit(name), array(*bin_indices[name]))
    )
    exploded_bins = explode(create_map(*map_args)).alias("model", "levels")
    binned_df = train_df.select(exploded_bins, label.cast("double").alias("label"))
    binned_df = materialize(
        binned_df.groupBy("model", "levels", "label").count(), "cells"
    )

    score_exprs = dict.fromkeys(
        features_by_model, lit((positive_count + 0.5) / (row_count + 1))
    )
    for model_name in features_by_model:
        if any(bin_edges[model_name]) and 0 < positive_count < row_count:
            counts_df = binned_df.where(col("model") == model_name)
            score_exprs[model_name] = _fit_logistic_regression(
                counts_df, bin_edges[model_name], bin_indices[model_name], row_count
            )
    return score_exprs


def _fit_logistic_regression(
    counts_df: DataFrame,
    steps: Sequence[Sequence[float]],
    bin_indices: Sequence[Column],
    row_count: int,
) -> Column:
    indicators = [
        f"double(levels[{feature_index}] > {edge_index})"
        for feature_index, edges in enumerate(steps)
        for edge_index in range(len(edges))
    ]
    model = LogisticRegression(
        weightCol="count",
        regParam=_REGULARISATION_STRENGTH / row_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(
        counts_df.withColumn(
            "features", array_to_vector(expr(f"array({', '.join(indicators)})"))
        )
    )

    feature_coefs = np.split(
        model.coefficients.toArray(), np.cumsum([*map(len, steps)])[:-1]
    )
    logit_terms = [
        lit([0.0, *coefs.cumsum().tolist()])[index]
        for coefs, index in zip(feature_coefs, bin_indices)
    ]
    return 1 / (1 + exp(-reduce(add, logit_terms, lit(model.intercept))))


def _bin_index(number: Column, steps: Sequence[float]) -> Column:
    bin_expr = when(number.isNull(), 0)
    for index, edge in enumerate(steps):
        bin_expr = bin_expr.when(number < edge, index)
    return bin_expr.otherwise(len(steps))
