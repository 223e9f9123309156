import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import jobs
from starloom.llm.best_fit import best_fit_decreasing
from starloom.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tests.compare import in_order, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    with_extra_columns,
)


def reference_bin_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def contiguous_bin_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


def reference_chunks(doc_id, ids, capacity):
    ends = range(len(ids) % capacity + 1, len(ids) + 2, capacity)
    for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, chunk_index, start, end - start, np.array(
            [*ids, 0][start:end], "<u4"
        ).tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 16), max_size=80), st.integers(16, 40))
def test_packing_plan_matches_reference_best_fit(lengths, capacity):
    placements = [
        (
            step.first_bin + item // step.per_bin,
            step.filled + item % step.per_bin * length,
            length,
        )
        for step in best_fit_decreasing(Counter(lengths), capacity)
        for item, length in enumerate([step.length] * step.items)
    ]
    assert contiguous_bin_loads(placements) == reference_bin_loads(lengths, capacity)


def test_packing_plan_stays_small_for_trillions_of_chunks():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**10, 2048).tolist(), 1)
    )
    plan = list(best_fit_decreasing(counts, 2048))
    assert sum(step.items for step in plan) == sum(counts.values())
    assert len(plan) < 2048 * 11


@pytest.mark.usefixtures("without_broadcasts")
def test_chunks_and_packs_edge_case_null_and_duplicate_documents(
    spark, tokenizer, true_ids
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 2000), " a" * 31, " a" * 32, " a" * 63]
    rows = [*enumerate(texts), (None, "no id"), (99, "twice"), (99, "twice")]
    chunks_df = chunk_documents(
        with_extra_columns(documents(spark, rows), "length", "ids"), tokenizer, 32
    )
    packed_df = pack_chunks(with_extra_columns(chunks_df, "row", "item", "offset"), 32)

    expected = in_order(
        chunk
        for doc_id, text in rows
        for chunk in reference_chunks(doc_id, true_ids(text), 32)
    )
    actual = packed_df.collect()
    assert in_order(row[:7] for row in actual) == [
        (*chunk, "row", "item") for chunk in expected
    ]
    loads = contiguous_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert loads == reference_bin_loads([chunk[3] for chunk in expected], 32)

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_empty_input_returns_no_chunks(spark, tokenizer):
    assert pack_chunks(chunk_documents(documents(spark, []), tokenizer)).count() == 0


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None)], "doc_id int, piece int, length int"
    )
    with pytest.raises(ValueError, match="2 piece"):
        pack_chunks(chunks_df, 8)


def test_report_matches_reference_tokenization_and_packing(spark, samples, true_ids):
    texts = sorted(stored(samples / "sf0.001", "documents", "text").items())
    chunks = [
        chunk
        for doc_id, text in texts
        for chunk in reference_chunks(doc_id, true_ids(text), 2048)
    ]
    actual = collect_sorted_rows(jobs.packed_pieces(spark, str(samples / "sf0.001")))
    assert [row[:5] for row in actual] == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    ]
    loads = contiguous_bin_loads((*row[5:], row[3]) for row in actual)
    assert loads == reference_bin_loads([chunk[3] for chunk in chunks], 2048)
