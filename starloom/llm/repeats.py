"""Exact substring deduplication using suffix arrays over shards of the corpus.

A window is a substring of ``min_length`` bytes. Spark co-locates all its copies in one shard:

1. Each run of windows gets a content-defined anchor. Windows whose anchor occurs only once in the
   corpus cannot be duplicates and are filtered out.
2. Each remaining anchor gets a partition key, ``home``, identifying one of the text blocks that
   contain it. The anchors of a copied passage share this key, so the passage is shuffled intact.
3. Passages are shuffled by ``home``. Within each shard, the suffix array and longest common prefix
   (LCP) array group identical windows. All but the earliest in each group are duplicates.

An oversized partition is split across several shards. Its windows that are not yet marked as
duplicates are compared in another round, with each window as its own anchor. Hashes are used only
for partitioning; duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.anchors import find_anchor_runs
from starloom.llm.batches import batched_udf, make_struct_array
from starloom.llm.bwt import build_lcp_array, build_suffix_array
from starloom.llm.ragged import (
    RaggedArray,
    run_start_mask,
    find_true_runs,
    ranges,
    slice_by_size,
)
from starloom.llm.rows import nest_columns, unnest_columns
from starloom.llm.staging import with_join_hint, working_folder
from starloom.operators.lookup import join_lookup
from starloom.sources.paths import ManagedFolder, StoragePath
from starloom.sources.scratch import create_scratch_folder, stage, stage_with_metrics

_MAX_DOC_ID = 2**63 - 1
_DOCUMENT_KEY_COLUMNS = ["doc_id", "version"]
_TEXT_SCHEMA = "doc_id long, version long, start long, bytes binary"
_ANCHOR_SCHEMA = "text_key long, first int, windows int, anchor long, sightings int"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_duplicate_spans(
    documents: DataFrame,
    min_length: int = 100,
    *,
    whole_characters: bool = False,
    shard_bytes: int = 2**19,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Substrings may overlap,
    never cross documents, and are matched against the original input. Every row is returned with two
    added columns, replacing any of the same name: ``kept``, the remaining UTF-8 bytes, and
    ``removed``, the maximal runs of removed bytes as ``(start, end)``.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result; different texts with the same id are ordered by hash.

    Args:
        whole_characters: Expand removed spans to character boundaries, so that ``kept`` remains
            valid UTF-8.
        shard_bytes: Approximate bytes of text per suffix array, which needs on the order of 100
            times that much memory. Longer texts span several shards. Does not affect the result.
    """
    if not 3 <= min_length <= shard_bytes // 2:
        raise ValueError("min_length must be between 3 and half of shard_bytes")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    nested_df = nest_columns(documents, doc_id=doc_id, version=F.xxhash64("text"))
    data = F.coalesce("given.text", F.lit("")).cast("binary")
    texts_df = nested_df.select(
        *_DOCUMENT_KEY_COLUMNS,
        F.lit(0).cast("long").alias("start"),
        data.alias("bytes"),
    )

    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    duplicates_df, count = _find_duplicate_spans(texts_df, min_length, shard_bytes)
    duplicates_df = duplicates_df.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    remove_spans_udf = batched_udf(
        partial(_remove_spans, whole_characters), f"kept binary, removed {_SPANS_TYPE}"
    )
    nested_df = join_lookup(
        nested_df,
        with_join_hint(duplicates_df, count),
        _DOCUMENT_KEY_COLUMNS,
        ["spans"],
    )
    nested_df = nested_df.withColumn(
        "cut", remove_spans_udf(F.when(F.isnotnull("spans"), data), "spans")
    )
    remaining_bytes = F.when(F.isnull("spans"), data).otherwise(F.col("cut.kept"))
    return unnest_columns(nested_df, kept=remaining_bytes, removed=F.col("cut.removed"))


def deduplicate_substrings(documents: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove duplicate substrings from ``text`` and drop documents left with only whitespace.

    Rows without duplicates are returned unchanged, even if their text is null or blank.
    """
    nested_df = nest_columns(documents, doc_id=F.col("doc_id"), text=F.col("text"))
    nested_df = remove_duplicate_spans(nested_df, min_length, whole_characters=True)
    is_unchanged = F.size("removed") == 0
    remaining_text = F.col("kept").cast("string")
    text = F.when(is_unchanged, F.col("text")).otherwise(remaining_text)
    return unnest_columns(
        nested_df.where(is_unchanged | remaining_text.rlike(r"\S")), text=text
    )


def _find_duplicate_spans(
    texts_df: DataFrame, window: int, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return the ``(start, length)`` spans that exactly cover the duplicates, and their count."""
    spark = texts_df.sparkSession
    # Once windows are their own anchors, a partition has at most this many distinct windows. Each
    # shard then passes at most half of its input to the next round, so few rounds are needed.
    block = shard_bytes // (2 * window)
    results_folder = create_scratch_folder(spark)
    span_dfs = []
    count = 0
    anchor = window // 3
    while True:
        with working_folder(spark) as folder:
            passages, total = _find_candidate_passages(
                texts_df, window, anchor, block, folder
            )
            shards = _in_shards(passages, total, shard_bytes, folder).groupBy("shard")
            results_df, metrics = stage_with_metrics(
                shards.applyInArrow(
                    lambda shard: _find_shard_duplicates(shard, window),
                    f"{_TEXT_SCHEMA}, length long",
                ),
                results_folder,
                spans=F.count_if(F.isnull("bytes")),
                undecided=F.count("bytes"),
            )
        span_dfs.append(results_df.where(F.isnull("bytes")))
        count += metrics["spans"]
        if not metrics["undecided"]:
            return reduce(DataFrame.union, span_dfs), count
        texts_df = results_df.where(F.isnotnull("bytes")).drop("length")
        anchor = window


def _find_candidate_passages(
    texts_df: DataFrame, window: int, anchor: int, block: int, folder: StoragePath
) -> tuple[DataFrame, int]:
    """Return passages with repeated anchors, keyed by ``home``, and their total size in bytes."""
    texts_df = texts_df.withColumn(
        "text_key", F.xxhash64(*_DOCUMENT_KEY_COLUMNS, "start")
    )
    find_anchors = partial(_generate_anchor_rows, window, anchor, block)
    with ManagedFolder(folder, "anchors") as anchors_folder:
        anchors_df = texts_df.select("text_key", "bytes").mapInArrow(
            find_anchors, _ANCHOR_SCHEMA
        )
        anchors_df = stage(anchors_df, anchors_folder)
        block_key = F.xxhash64("text_key", F.floor(F.col("first") / block))
        partition_keys_df = (
            anchors_df.groupBy("anchor")
            .agg(F.sum("sightings").alias("sightings"), F.min(block_key).alias("home"))
            .where("sightings > 1")
        )
        partition_keys_df = stage(partition_keys_df.drop("sightings"), anchors_folder)
        candidates_df = (
            join_lookup(
                anchors_df,
                partition_keys_df,
                ["anchor"],
                ["home"],
                "inner",
                origin=anchors_df,
            )
            .groupBy("text_key")
            .agg(
                F.sort_array(F.collect_set(F.struct("first", "windows", "home"))).alias(
                    "runs"
                )
            )
        )
        candidates_df = stage(candidates_df, folder)
    passages = join_lookup(
        texts_df, candidates_df, ["text_key"], ["runs"], "inner"
    ).mapInArrow(
        partial(_generate_passage_rows, window, block),
        f"{_TEXT_SCHEMA}, length long, home long",
    )
    passages, metrics = stage_with_metrics(
        passages, folder, total=F.zeroifnull(F.sum("length"))
    )
    return passages, metrics["total"]


def _in_shards(
    passages: DataFrame, total: int, shard_bytes: int, folder: StoragePath
) -> DataFrame:
    """Add a ``shard`` column, bucketing small ``home`` partitions and salting skewed ones."""
    num_splits = F.floor(F.sum("length") / shard_bytes).alias("parts")
    skewed_df = stage(
        passages.groupBy("home").agg(num_splits).where("parts > 1"), folder
    )
    is_split = F.isnotnull("parts")
    salted_key = F.xxhash64(
        "home", _hash_bucket(F.col("parts"), *_DOCUMENT_KEY_COLUMNS, "start")
    )
    shard = F.when(is_split, salted_key).otherwise(
        _hash_bucket(F.lit(total // shard_bytes + 1), "home")
    )
    passages = join_lookup(passages, skewed_df, ["home"], ["parts"], origin=passages)
    return passages.withColumns({"shard": shard, "is_split": is_split}).drop("parts")


def _hash_bucket(count: Column, *keys: str) -> Column:
    return F.pmod(F.xxhash64(count, *keys), count)


def _generate_anchor_rows(
    window: int, anchor: int, block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["text_key"].to_numpy()
        for runs in find_anchor_runs(
            RaggedArray.of_bytes(batch["bytes"]), window, anchor, block
        ):
            yield pa.record_batch(
                {
                    "text_key": keys[runs.row],
                    "first": runs.first.astype(np.int32),
                    "windows": runs.windows.astype(np.int32),
                    "anchor": runs.anchor,
                    "sightings": runs.sightings.astype(np.int32),
                }
            )


def _generate_passage_rows(
    window: int, block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs with the same block and partition key into passage rows."""
    for batch in batches:
        texts, runs = RaggedArray.of_bytes(batch["bytes"]), batch["runs"].flatten()
        run_starts, window_counts, partition_keys = (
            column.to_numpy() for column in runs.flatten()
        )
        starts = (
            texts.starts[RaggedArray.of_lists(batch["runs"], "first").rows()]
            + run_starts
        )
        is_start = (
            run_start_mask(partition_keys)
            | (run_starts % block == 0)
            | (starts != np.roll(starts + window_counts, 1))
        )
        lengths = (
            RaggedArray(window_counts, np.flatnonzero(np.append(is_start, True))).sums()
            + window
            - 1
        )
        starts = starts[is_start]
        partition_keys = partition_keys[is_start]
        for chunk in slice_by_size(lengths, 2**20):
            passages = _build_span_batch(
                batch, texts, starts[chunk], lengths[chunk], with_bytes=True
            )
            yield passages.append_column("home", pa.array(partition_keys[chunk]))


def _find_shard_duplicates(shard: pa.Table, window: int) -> pa.Table:
    """Return a shard's duplicate spans, plus unresolved spans with their bytes for the next round."""
    sort_keys = [
        (name, "ascending") for name in ("home", *_DOCUMENT_KEY_COLUMNS, "start")
    ]
    (passages,) = shard.sort_by(sort_keys).combine_chunks().to_batches()
    partition_offsets = np.flatnonzero(
        np.append(run_start_mask(passages["home"].to_numpy()), True)
    )
    partitions = RaggedArray(passages["length"].to_numpy(), partition_offsets)
    # Identical windows share a partition key, so partitions can be indexed independently. Smaller
    # arrays sort faster.
    chunks = [
        slice(*partitions.offsets[[chunk.start, chunk.stop]])
        for chunk in slice_by_size(partitions.sums(), 2**17)
    ]
    return pa.Table.from_batches(
        [
            result
            for chunk in chunks
            for result in _find_passage_duplicates(passages[chunk], window)
        ]
    )


def _find_passage_duplicates(
    passages: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans, then unresolved spans. Passages must be in corpus order per ``home``."""
    texts = RaggedArray.of_bytes(passages["bytes"])
    row_indices = texts.rows()
    suffixes = build_suffix_array(texts.values, window)
    group_ids = np.cumsum(build_lcp_array(texts.values, suffixes, window) < window)

    inside_passage = suffixes + window <= texts.ends[row_indices[suffixes]]
    is_group_start = np.append(run_start_mask(group_ids[inside_passage]), True)
    occurrences = RaggedArray(suffixes[inside_passage], np.flatnonzero(is_group_start))
    earliest = np.minimum.reduceat(occurrences.values, occurrences.starts)

    # Duplicate input rows count as one document and must not match each other.
    doc_ids, versions, starts = (
        passages[name].to_numpy() for name in (*_DOCUMENT_KEY_COLUMNS, "start")
    )
    base_offsets = (
        (np.cumsum(run_start_mask(doc_ids) | run_start_mask(versions)) << 32)
        + starts
        - texts.starts
    )
    positions = base_offsets[row_indices] + np.arange(len(row_indices))
    duplicates = occurrences.values[
        positions[occurrences.values]
        > np.repeat(positions[earliest], occurrences.lengths)
    ]
    unresolved = earliest[
        passages["is_split"].to_numpy(zero_copy_only=False)[row_indices[earliest]]
    ]

    for window_starts, with_bytes in ((duplicates, False), (unresolved, True)):
        mask = np.zeros(len(row_indices), bool)
        mask[window_starts] = True
        run_starts, run_ends = find_true_runs(mask)
        yield _build_span_batch(
            passages, texts, run_starts, run_ends - run_starts + window - 1, with_bytes
        )


def _build_span_batch(
    batch: pa.RecordBatch,
    texts: RaggedArray,
    starts: np.ndarray,
    lengths: np.ndarray,
    with_bytes: bool,
) -> pa.RecordBatch:
    """Convert spans of a batch's concatenated bytes to rows with document-relative offsets."""
    row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    data = pa.nulls(len(row_indices), pa.binary())
    if with_bytes:
        data = RaggedArray.of_lengths(
            texts.values[ranges(starts, lengths)], lengths
        ).to_binary()
    key_columns = {
        name: batch[name].take(row_indices) for name in _DOCUMENT_KEY_COLUMNS
    }
    doc_offsets = (
        batch["start"].to_numpy()[row_indices] + starts - texts.starts[row_indices]
    )
    data = data.cast(batch["bytes"].type)
    return pa.record_batch(
        {**key_columns, "start": doc_offsets, "bytes": data, "length": lengths}
    )


def _remove_spans(whole_characters: bool, data: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's remaining bytes and removed spans, merging adjacent or overlapping spans."""
    texts = RaggedArray.of_bytes(data)
    row_indices = RaggedArray.of_lists(spans, "start").rows()
    starts, ends = (
        bound.to_numpy() + texts.starts[row_indices]
        for bound in spans.flatten().flatten()
    )
    if whole_characters:
        is_continuation = np.append(texts.values & 0xC0 == 0x80, False)
        is_continuation[texts.starts] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    ends = np.maximum.accumulate(ends)
    is_start = run_start_mask(row_indices) | (starts > np.roll(ends, 1))
    row_indices, starts, ends = (
        row_indices[is_start],
        starts[is_start],
        ends[np.roll(is_start, -1)],
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.values)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_lengths = RaggedArray(
        ends - starts, np.searchsorted(row_indices, np.arange(len(texts) + 1))
    )
    remaining_bytes = RaggedArray.of_lengths(
        texts.values[keep_mask], texts.lengths - span_lengths.sums()
    )
    merged_spans = make_struct_array(
        start=starts - texts.starts[row_indices], end=ends - texts.starts[row_indices]
    )
    return make_struct_array(
        kept=remaining_bytes.to_binary(),
        removed=RaggedArray(merged_spans, span_lengths.offsets).to_lists(),
    )
