"""Bounded, stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import sanitize_utf8

MAX_LABELS = 1000


def stratified_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample distinct, untruncated texts and their ``label``, up to ``max_rows`` and ``max_bytes``.

    Both limits are split evenly across labels. Rows are sampled by id hash before any text is read,
    so only sampled texts are shuffled and the result is independent of partitioning. Rows with a
    null id or label are excluded, as are texts that are empty or exceed the per-label byte limit.

    Args:
        labels: Rows with a ``doc_id`` and a ``label``.
    """
    labels = labels.select("doc_id", "label").dropna()
    counts = dict(labels.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(counts) > min(MAX_LABELS, max_rows):
        raise ValueError(
            f"there are more than {min(MAX_LABELS, max_rows)} different labels"
        )
    row_quota, byte_quota = (
        limit // max(len(counts), 1) for limit in (max_rows, max_bytes)
    )

    # Downsample to about twice the quota so even the most common label's window stays small.
    id_hash = F.xxhash64("doc_id")
    if counts:
        rates = [2 * row_quota / count for count in counts.values()]
        rate = F.map_from_arrays(F.lit(list(counts)), F.lit(rates))[F.col("label")]
        labels = labels.where(id_hash / 2.0**64 + 0.5 <= rate)
    rank = F.row_number().over(Window.partitionBy("label").orderBy(id_hash))
    sampled_ids = (
        labels.distinct().withColumn("rank", rank).where(F.col("rank") <= row_quota)
    )

    size = F.octet_length("text")
    texts = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id")
        .withColumn("text", sanitize_utf8("text"))
        .where(size.between(1, byte_quota))
        .groupBy("label", "text")
        .agg(F.min("rank").alias("rank"))
        .withColumn(
            "bytes",
            F.sum(size).over(Window.partitionBy("label").orderBy("rank", "text")),
        )
        .where(F.col("bytes") <= byte_quota)
    )
    sort_keys = [(name, "ascending") for name in ("rank", "label", "bytes")]
    return texts.toArrow().sort_by(sort_keys).select(["text", "label"])
