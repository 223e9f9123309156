"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

The result matches a single best-fit-decreasing bin packing of the whole corpus, so no space is
wasted at partition boundaries. Spark counts and ranks the chunks of each length in parallel. A
packing plan, whose size depends only on the capacity, then maps ranks to sequences and offsets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import batched_udf, sanitize_utf8
from starloom.llm.best_fit import Placement, best_fit_decreasing
from starloom.llm.ragged import RaggedArray, ranges
from starloom.llm.rows import nest_columns, unnest_columns
from starloom.llm.staging import with_join_hint
from starloom.llm.tokens import BATCH_BYTES, ByteTokenizer
from starloom.operators.keys import with_dense_keys
from starloom.sources.scratch import create_scratch_folder, stage_with_metrics

_ID_TYPE = np.dtype("<u4")
MAX_CAPACITY = 2**18


def chunk_documents(
    documents: DataFrame,
    tokenizer: ByteTokenizer,
    capacity: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks of ``capacity`` tokens.

    A document's first chunk may be shorter. Each chunk has a ``doc_id``, its index ``piece``, its
    token offset ``start``, its ``length``, and its ``ids`` as little-endian unsigned 32-bit
    integers. A null or empty text produces one chunk containing only the EOS token. Rows with null
    ids and duplicate rows are chunked like any other row.
    """

    def tokenize_and_chunk(texts: pa.Array) -> pa.Array:
        tokens = tokenizer.encode(texts)
        ids = np.insert(tokens.values, tokens.ends, eos_id).astype(_ID_TYPE)
        with_eos = RaggedArray.of_lengths(ids, tokens.lengths + 1)
        n_full_chunks = with_eos.lengths // capacity
        is_start = np.zeros(len(ids), bool)
        is_start[
            np.repeat(with_eos.ends, n_full_chunks)
            - capacity * ranges(np.ones_like(n_full_chunks), n_full_chunks)
        ] = True
        chunks, chunk_offsets = with_eos.split(is_start)
        return RaggedArray(chunks.to_binary(), chunk_offsets).to_lists()

    chunks = batched_udf(tokenize_and_chunk, "array<binary>", BATCH_BYTES)(
        sanitize_utf8("text")
    )
    return (
        documents.select("doc_id", chunks.alias("pieces"))
        .withColumn(
            "first_length", F.expr(f"length(pieces[0]) DIV {_ID_TYPE.itemsize}")
        )
        .select("doc_id", "first_length", F.posexplode("pieces").alias("piece", "ids"))
        .selectExpr(
            "doc_id",
            "piece",
            f"if(piece = 0, 0, first_length + (piece - 1L) * {capacity}) AS start",
            f"length(ids) DIV {_ID_TYPE.itemsize} AS length",
            "ids",
        )
    )


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    ``chunks`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns
    are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Chunks
    of equal length are packed in id order, nulls first, and duplicate rows are packed separately.
    Empty input produces an empty result.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"the capacity must be between 1 and {MAX_CAPACITY}")
    spark = chunks.sparkSession
    length = F.col("length")
    scratch = create_scratch_folder(spark)
    sort_keys = {
        "room": capacity - length,
        "doc_id": F.col("doc_id"),
        "piece": F.col("piece"),
    }
    sort_keys["row"] = F.monotonically_increasing_id()
    invalid_count = F.count_if(length.isNull() | ~length.between(1, capacity))
    staged_df, metrics = stage_with_metrics(
        nest_columns(chunks, length=length.cast("long"), **sort_keys),
        scratch,
        misfits=invalid_count,
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} piece(s) have no length from 1 to {capacity}"
        )

    length_counts = dict(staged_df.groupBy("length").count().collect())
    plan = list(best_fit_decreasing(length_counts, capacity))
    plan_columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    plan = spark.createDataFrame(pa.table(list(plan_columns), Placement._fields))
    assignments = (
        with_dense_keys(
            staged_df.select("length", *sort_keys), list(sort_keys), "item", -1, scratch
        )
        .join(F.broadcast(plan), "length")
        .where("item >= first_item AND item < first_item + items")
        .selectExpr(
            "row",
            "first_bin + (item - first_item) DIV per_bin AS sequence_id",
            "filled + (item - first_item) % per_bin * length AS offset",
        )
    )
    packed_df = staged_df.join(
        with_join_hint(assignments, sum(length_counts.values())), "row"
    )
    return unnest_columns(
        packed_df, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the chunks' ``doc_ids`` and ``lengths``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
