"""Document quality classification using gradient-boosted trees trained only on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.llm.arrays import to_list_array, from_list_array
from creditgrove.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from creditgrove.llm.documents import Columns, make_batched_udf, with_struct_fields
from creditgrove.llm.storage import materialize
from creditgrove.llm.text_statistics import text_statistics
from creditgrove.llm.texts import Texts

ACCEPTED_FROM = 0.7


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train a classifier on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_training_rows`` documents are sampled by id hash, so the model is independent of partitioning. The
    limit bounds both the broadcast ids and the features collected to the driver. Null ids and null labels are ignored.
    Ids are deduplicated, and conflicting labels resolve to 0. With no labelled documents, the model scores every
    text 0.5.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id"), "labels"
    )
    training_docs = docs.select("doc_id", "text").join(
        F.broadcast(_sample_by_id_hash(matched_labels, max_training_rows)), "doc_id"
    )

    def featurize_batch(texts: pa.Array) -> Columns:
        matrix = _extract_features(texts)
        return {
            "values": to_list_array(
                matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
            )
        }

    features = make_batched_udf(featurize_batch, "values array<float>")(F.col("text"))[
        "values"
    ]
    features_by_doc = training_docs.withColumn("features", features).groupBy(
        "doc_id", "label"
    )
    examples = (
        features_by_doc.agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    values, _ = from_list_array(examples["features"].combine_chunks())
    return fit_boosted_trees(
        values.reshape(max(len(examples), 1), -1),
        examples["label"].to_numpy(),
        settings,
    )


def score_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = ACCEPTED_FROM
) -> DataFrame:
    """Add ``score``, the probability of high quality, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Scores depend only on the full text, so duplicate rows score the same; null text is scored as an empty string.
    Input columns are preserved unless an output column has the same name. Empty input produces empty output.
    No shuffle is required.
    """
    return with_struct_fields(docs, _predict_quality(model, threshold))


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = ACCEPTED_FROM
) -> DataFrame:
    """Keep the rows for which ``score_quality`` predicts 1, leaving the schema unchanged."""
    return docs.where(_predict_quality(model, threshold)["predicted"] == 1)


def _predict_quality(model: BoostedTrees, threshold: float) -> Column:
    def predict_batch(texts: pa.Array) -> Columns:
        scores = model.probabilities(_extract_features(texts))
        return {"score": scores, "predicted": scores >= threshold}

    return make_batched_udf(predict_batch, "score double, predicted int")(F.col("text"))


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(Texts.of(texts)).values())).astype(
        np.float32
    )


def _sample_by_id_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the smallest id hashes. Prefilter to about twice that to keep the sort small."""
    scaled_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        df.where(scaled_hash <= 2 * limit / max(df.count(), 1))
        .orderBy(scaled_hash, "doc_id")
        .limit(limit)
    )
