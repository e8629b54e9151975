"""Holdout splits and training data sampling for the text classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from linkloom.llm.batches import sanitize_text
from linkloom.operators.skew import repartition_for_fan_out


def is_held_out(num_folds: int, holdout_fold: int) -> Column:
    """Return whether ``crc32(str(doc_id)) % num_folds`` equals ``holdout_fold``; false for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(holdout_fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct texts with their binary ``label``.

    ``labels`` has columns (doc_id, label). The ids with the lowest hashes are selected, so the
    sample is deterministic and small enough to broadcast. Rows containing nulls are ignored.
    Conflicting labels for an id or a text are resolved by majority vote, with ties going to 1.
    """
    majority_label = (avg("label") >= 0.5).cast("int").alias("label")
    valid_labels = labels.select("doc_id", col("label").cast("int")).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(majority_label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    labelled_texts = texts.join(broadcast(sampled_labels), "doc_id")
    deduped_docs = labelled_texts.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    return repartition_for_fan_out(
        deduped_docs.groupBy("text").agg(majority_label), xxhash64("text")
    )
