"""Document quality learned from labelled examples.

Boosted trees read only statistics of the text (see ``statistics.FEATURES``).
They are fitted on a bounded sample of labelled documents, whose statistics
Spark computes, and then score every document where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.boosted_trees import Forest, fit_forest
from campaignlens.llm.statistics import FEATURES, features
from campaignlens.llm.tables import from_text, labelled_sample, per_batch
from campaignlens.llm.words import text_blocks

#: Labelled documents that a model is fitted on, at most (give or take a few per cent).
SAMPLE_ROWS = 20_000
KEEP_FROM = 0.3


def _features(texts: pa.Array) -> np.ndarray:
    rows = [features(data, bounds) for _, _, data, bounds in text_blocks(texts)]
    return np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Fit on ``labels`` (``doc_id, quality``); rows with a NULL in either, and
    labels without a document, are left out."""
    known = labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int")).dropna()
    chosen = F.broadcast(labelled_sample(known, "_id", sample_rows))
    texts = docs.select("doc_id", F.col("text").cast("string")).join(
        chosen, F.col("doc_id") == F.col("_id")).select("_id", "quality", "text")

    def measure(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = pa.array(list(_features(batch.column("text"))), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), rows],
                                         names=["_id", "quality", "features"])

    found = per_batch(texts, measure, "_id long, quality int, features array<double>").toPandas()
    found = found.sort_values(["_id", "quality"])
    rows = np.array(found["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_forest(rows, found["quality"].to_numpy(float))


def score_quality(docs: DataFrame, forest: Forest, key: str = "doc_id") -> DataFrame:
    """``key`` and ``score``: the chance, 0 to 1, that a reader would call the text
    good. NULL and empty texts are scored like any other, from zero statistics;
    repeated rows get a row each."""
    return from_text(docs, key, lambda texts: [pa.array(forest.score(_features(texts)))],
                     "score double")
