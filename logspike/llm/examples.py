"""Sample and split labelled examples for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from logspike.llm.columns import sanitize_text
from logspike.operators.joins import broadcast_if_small
from logspike.operators.ordered import top_n_per_group
from logspike.workspace import materialize


def is_held_out(fold_count: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``fold_count`` is ``fold``. False for null."""
    return (crc32(col("doc_id").cast("string")) % fold_count).eqNullSafe(fold)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts, returning ``doc_id``, ``text``, ``label`` and ``lot``.

    ``lot`` is a text hash used as a random sort key. Labels other than 0 and 1, null ids and ids
    with conflicting labels are dropped. Null text is treated as empty. One text is kept per id,
    and duplicate texts keep the label of the lowest id.
    """
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("greatest"),
        )
        .filter(col("label") == col("greatest"))
        .select("doc_id", "label", (xxhash64("doc_id") / 2.0**64 + 0.5).alias("draw"))
    )
    label_count = valid_labels.count()
    # Downsample first so that the single task applying the limit does not read every label.
    candidates = valid_labels.filter(col("draw") * label_count <= 2 * limit + 100)
    sample_size = min(label_count, limit)
    sample = broadcast_if_small(
        candidates.orderBy("draw", "doc_id").limit(limit).drop("draw"), sample_size
    )
    examples = docs.select("doc_id", "text").join(sample, "doc_id")
    examples = examples.withColumn("text", sanitize_text("text")).withColumn(
        "lot", xxhash64("text")
    )
    deduped_by_id = materialize(
        top_n_per_group(examples, ["doc_id"], ["lot"], 1).drop("position")
    )
    min_id_per_text = materialize(
        deduped_by_id.groupBy("lot").agg(F.min("doc_id").alias("doc_id")).drop("lot")
    )
    return deduped_by_id.join(
        broadcast_if_small(min_id_per_text, sample_size), "doc_id", "semi"
    )
