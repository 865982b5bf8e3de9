"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from veilframe.errors import raise_if_invalid
from veilframe.functions.logistic import sigmoid
from veilframe.llm.corpus import with_doc_key
from veilframe.plans.settings import min_value_errors

FOLDS = 5


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return `doc_id`, `label`, `fold` and `text` for a seeded sample of up to `max_rows` documents.

    `labels` has a `doc_id` and a `label` of 0 or 1. Null labels, conflicting labels and labels
    with no matching document are ignored. Documents are deduplicated by `doc_id`.
    """
    raise_if_invalid("training sample", min_value_errors(1, max_training_rows=max_rows))
    label = col("label").cast("int")
    sample_hash = xxhash64(lit(seed), "doc_id")
    texts_df = with_doc_key(docs).select("doc_id", "text")
    sampled_labels_df = (
        labels.where(label.isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(
            F.min(label).alias("label"), (F.min(label) == F.max(label)).alias("agreed")
        )
        .where("agreed")
        .join(texts_df.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(sample_hash, "doc_id")
        .limit(max_rows)
    )
    sample_df = texts_df.join(broadcast(sampled_labels_df), "doc_id")
    fold = pmod(sample_hash, lit(FOLDS)).cast("int").alias("fold")
    return sample_df.groupBy("doc_id", "label", fold).agg(F.max("text").alias("text"))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: maps a model's margin to the probability of label 1 (Platt, 1999)."""

    slope: float = 0.0
    offset: float = 0.0

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on the margins of held-out rows. Empty input gives a constant probability of 0.5."""
        order = np.lexsort([labels, margins])
        features = np.column_stack([margins[order], np.ones(len(order))])
        n_pos = labels.sum()
        # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
        targets = np.where(
            labels[order], (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
        )

        def loss(coef: np.ndarray) -> float:
            return np.sum(
                np.logaddexp(0, features @ coef) - targets * (features @ coef)
            )

        coef = np.zeros(2)
        for _ in range(50):
            probs = sigmoid(features @ coef)
            hessian = features.T * (probs * (1 - probs)) @ features + 1e-9 * np.eye(2)
            step = np.linalg.lstsq(hessian, features.T @ (probs - targets))[0]
            candidates = (coef - step / 2**halvings for halvings in range(20))
            if (
                next_coef := next((c for c in candidates if loss(c) < loss(coef)), None)
            ) is None:
                break
            coef = next_coef
        return cls(*coef.tolist())

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.offset)
