import os
import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import jobs, repeats
from starloom.llm.bwt import build_lcp_array, build_suffix_array
from starloom.llm.repeats import remove_duplicate_spans, deduplicate_substrings
from tests.compare import assert_matches_sql, in_order, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    random_texts,
    with_extra_columns,
)


def brute_force_remove_repeats(rows, min_length):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                deduplicated,
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
            )
        )
    return results


def collect_removals(result_df):
    rows = result_df.collect()
    return in_order(
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed))) for row in rows
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=120),
    st.integers(1, 90),
)
def test_lcp_array_matches_brute_force(values, limit):
    text = np.array(values, np.uint8)
    cyclic_text = bytes(values) * (limit + 1)
    suffix_array = build_suffix_array(text, limit)
    prefixes = [cyclic_text[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes) and sorted(suffix_array) == list(
        range(len(values))
    )
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(text, suffix_array, limit).tolist() == [0, *lcp_lengths]


def test_suffix_array_is_sorted_when_ranks_leave_no_bits_for_positions():
    text = np.random.default_rng(0).integers(0, 256, 2**21 + 9, dtype=np.uint8)
    cyclic_text = text.tobytes() * 2
    prefixes = [
        cyclic_text[start : start + 10] for start in build_suffix_array(text, 10)[:5000]
    ]
    assert prefixes == sorted(prefixes)


def test_span_removal_matches_brute_force_on_injected_duplicates_and_edge_cases(spark):
    shared_text = generate_text(1, 60)
    long_text = generate_text(2, 20_000)
    at_threshold = f"<{generate_text(6, 40, 'ABCDEF')[:98]}>"
    below_threshold = f"({generate_text(7, 40, 'GHIJKL')[:97]})"
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(3, 30)} {shared_text} {generate_text(4, 30)}",
        f"{shared_text}|{generate_text(5, 9)}|{shared_text}",
        long_text,
        long_text[30_000:90_000] + "!" + long_text[:500],
        f"A{at_threshold}A{below_threshold}A",
        f"B{at_threshold}B{below_threshold}B",
        at_threshold[:50],
        at_threshold[50:],
    ]
    rows = [(7 * index - 20, text) for index, text in enumerate(texts)][::-1]
    assert collect_removals(
        remove_duplicate_spans(documents(spark, rows))
    ) == brute_force_remove_repeats(rows, 100)


def test_dense_overlapping_duplicates_match_brute_force_with_small_shards(spark):
    rows = list(enumerate(random_texts("abé", count=120, longest=90)))
    result_df = remove_duplicate_spans(documents(spark, rows), 12, shard_bytes=1200)
    assert collect_removals(result_df) == brute_force_remove_repeats(rows, 12)


def test_shard_size_is_bounded_when_all_documents_share_a_passage(spark, monkeypatch):
    shard_sizes = []
    original_in_shards = repeats._in_shards

    def in_shards_spy(*args):
        passages_df = original_in_shards(*args)
        shard_sizes.append(
            [size for _, size in passages_df.groupBy("shard").sum("length").collect()]
        )
        return passages_df

    monkeypatch.setattr(repeats, "_in_shards", in_shards_spy)
    rows = [
        (
            n,
            generate_text(n % 150, 6)
            + generate_text(0, 25, "XYZ")
            + generate_text(n % 77, 6),
        )
        for n in range(600)
    ]
    result_df = remove_duplicate_spans(documents(spark, rows), 30, shard_bytes=4000)
    assert collect_removals(result_df) == brute_force_remove_repeats(rows, 30)
    assert len(shard_sizes) > 1 and sum(shard_sizes[0]) > 100_000
    assert max(map(max, shard_sizes)) < 6 * 4000


@pytest.mark.usefixtures("without_broadcasts")
def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    docs_df = documents(
        spark, [(None, text_a), (5, text_a), (5, text_a), (None, text_b), (None, None)]
    )
    extra_columns = ["bytes", "version", "spans", "given", "a.b", "Kept"]
    result_df = remove_duplicate_spans(with_extra_columns(docs_df, *extra_columns))
    assert result_df.columns == ["doc_id", "text", *extra_columns, "removed"]
    actual = in_order(
        (row.doc_id, bytes(row.Kept), *row[2:7]) for row in result_df.collect()
    )
    expected = [(5, text_a), (5, text_a), (None, ""), (None, ""), (None, text_b)]
    assert actual == [
        (doc_id, text.encode(), *extra_columns[:5]) for doc_id, text in expected
    ]


def test_deduplication_preserves_utf8_boundaries_and_unaffected_rows(spark):
    shared_text = generate_text(1, 40)
    rows = [
        (1, f"aä{shared_text}éa"),
        (2, f"bŤ{shared_text}èb"),
        (3, f" {shared_text}\n"),
        (4, None),
        (5, " "),
    ]
    result_df = deduplicate_substrings(
        with_extra_columns(documents(spark, rows), "kept")
    )
    assert collect_sorted_rows(result_df) == [
        (*row, "kept") for row in (rows[0], (2, "bb"), *rows[3:])
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).count() == 0


def test_rejects_min_length_too_large_for_shard_size(spark):
    with pytest.raises(ValueError, match="min_length"):
        remove_duplicate_spans(documents(spark, []), 100, shard_bytes=150)


def test_report_matches_reference_sql(spark, samples):
    query = Path(jobs.__file__).with_name("repeated_passages.sql").read_text("utf-8")
    data_dir = samples / "sf0.001"
    assert_matches_sql(jobs.repeated_passages(spark, str(data_dir)), query, data_dir)
