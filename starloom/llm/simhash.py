"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts differ in few hash bits."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.batches import batched_udf
from starloom.llm.hamming import find_hamming_edges
from starloom.llm.ragged import RaggedArray, ranges, find_word_spans
from starloom.llm.rows import nest_columns, unnest_columns
from starloom.llm.staging import working_folder
from starloom.operators.graph import connected_components
from starloom.operators.lookup import join_lookup
from starloom.sources.scratch import create_scratch_folder, stage, stage_with_metrics

_SEED = 42
_WHITESPACE = b" \t\n\v\f\r"
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(_WHITESPACE))
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    Words are split on ASCII whitespace, with A to Z lowercased. Each run of ``shingle_words`` words
    (or all words, if there are fewer) is joined with spaces and hashed with XXH64. A bit is set if
    it is set in more than half of the shingle hashes. Null texts and texts without words give zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return batched_udf(partial(_compute_fingerprints, shingle_words), "long", 2**19)(
        text
    )


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, ignoring other columns.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    each connected component is identified by its smallest id. Fingerprints are deduplicated first,
    so a large group of copies costs no more than a single text. Duplicate input rows give duplicate
    output rows, and texts with the same id share a component. A row with a null id adds no edges;
    it gets the component of a matching fingerprint, or null if there is none.
    """
    spark = documents.sparkSession
    output_folder = create_scratch_folder(spark)
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    with working_folder(spark) as folder:
        hashed_df = stage(
            documents.select(F.col("doc_id").cast("long"), fingerprint), output_folder
        )
        nodes = (
            hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).dropna()
        )
        nodes, metrics = stage_with_metrics(nodes, folder, count=F.count("*"))
        edges = find_hamming_edges(nodes, metrics["count"], max_distance)
        nodes = join_lookup(
            nodes, connected_components(edges, folder), ["node"], ["least"]
        )
        component = F.coalesce("least", "node").alias("component_id")
        components = stage(nodes.select("fingerprint", component), output_folder)
    return join_lookup(
        hashed_df, components, ["fingerprint"], ["component_id"], origin=hashed_df
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns.

    Rows with a null id are dropped. Ties on id are broken by keeping a row whose text sorts first.
    """
    clusters = cluster_near_duplicates(documents, shingle_words, max_distance)
    canonical_ids = clusters.where("doc_id = component_id").select("doc_id").distinct()
    nested_df = nest_columns(documents, doc_id=F.col("doc_id").cast("long"))
    first_row = F.min_by("given", F.coalesce("given.text", F.lit(""))).alias("given")
    # Unlike a semi join, an inner join is not pushed below the aggregate, so it reuses its shuffle.
    return unnest_columns(
        nested_df.groupBy("doc_id").agg(first_row).join(canonical_ids, "doc_id")
    )


def _compute_fingerprints(shingle_words: int, column: pa.Array) -> pa.Array:
    hashes = _shingle_hashes(RaggedArray.of_bytes(column), shingle_words)
    bin_offsets = hashes.rows() * 256
    fingerprint_bytes = []
    for byte in hashes.values.view(np.uint8).reshape(-1, 8).T:
        counts = np.bincount(bin_offsets + byte, minlength=256 * len(hashes)).reshape(
            -1, 256
        )
        is_set = 2 * (counts @ _BYTE_TO_BITS) > hashes.lengths[:, None]
        fingerprint_bytes.append(np.packbits(is_set, axis=1, bitorder="little"))
    return pa.array(np.hstack(fingerprint_bytes).view("<i8").ravel())


def _shingle_hashes(texts: RaggedArray, shingle_words: int) -> RaggedArray:
    starts, lengths, word_offsets = find_word_spans(texts, _IS_WORD_BYTE[texts.values])
    # Append one space to every word so that each shingle is a slice of the same buffer.
    buffer = texts.values.take(ranges(starts, lengths + 1), mode="clip")
    words = RaggedArray.of_lengths(buffer, lengths + 1)
    buffer[words.ends - 1] = ord(" ")

    word_counts = np.diff(word_offsets)
    widths = np.minimum(word_counts, shingle_words)
    counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    start_idx = ranges(word_offsets[:-1], counts)
    begins = words.offsets[start_idx]
    ends = words.offsets[start_idx + np.repeat(widths, counts)] - 1
    shingles = map(
        buffer.tobytes().lower().__getitem__, map(slice, begins.data, ends.data)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(start_idx)
    )
    return RaggedArray.of_lengths(hashes, counts)
