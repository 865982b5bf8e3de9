"""Quality scores from gradient-boosted trees over document statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from veilframe.llm.boosting import BoostingParams, Forest
from veilframe.llm.corpus import with_doc_key, map_slices, steps
from veilframe.llm.text_statistics import TokenizedBatch
from veilframe.llm.texts import Texts
from veilframe.llm.training import sample_labelled_texts


@dataclass(frozen=True)
class QualityClassifier:
    """A gradient-boosted classifier over the features from `compute_document_statistics`."""

    forest: Forest

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that its text is high quality.

        Rows are scored independently, regardless of id. Null or empty text has all-zero features.
        """
        texts = with_doc_key(docs).select("doc_id", "text")
        return map_slices(texts, self._score, "doc_id long, score double")

    def _score(self, rows: pa.RecordBatch) -> dict:
        features = np.column_stack(
            list(_compute_batch_statistics(rows["text"]).values())
        )
        return {"doc_id": rows["doc_id"], "score": self.forest.probabilities(features)}


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    boosting: BoostingParams = BoostingParams(),
    seed: int = 0,
) -> QualityClassifier:
    """Train on at most `max_training_rows` documents whose `label` is 1 (high quality) or 0.

    Features are computed on the executors, so the driver collects only 20 per document. With a
    single class in the training data, all texts get the same score; with no data, they score 0.5.
    """
    with steps(docs.sparkSession):
        sample = sample_labelled_texts(docs, labels, max_training_rows, seed)
        train_data = (
            _measure(sample, {"doc_id": "long", "label": "int"})
            .toArrow()
            .sort_by("doc_id")
        )
    _, targets, *features = (column.to_numpy() for column in train_data)
    return QualityClassifier(Forest.fit(np.column_stack(features), targets, boosting))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the size and ratio features used by the classifier."""
    return _measure(with_doc_key(docs), {"doc_id": "long"})


def _measure(df: DataFrame, passthrough: dict[str, str]) -> DataFrame:
    def extract_features(rows: pa.RecordBatch) -> dict:
        return {name: rows[name] for name in passthrough} | _compute_batch_statistics(
            rows["text"]
        )

    types = passthrough | dict.fromkeys(
        _compute_batch_statistics(pa.array([""])), "double"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in types.items())
    return map_slices(df.select(*passthrough, "text"), extract_features, schema)


def _compute_batch_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    statistics = TokenizedBatch(Texts.of(column)).statistics()
    return {name: values.astype(np.float64) for name, values in statistics.items()}
