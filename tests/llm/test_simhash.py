import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from starloom.llm import jobs
from starloom.llm.hamming import find_hamming_edges
from starloom.llm.simhash import drop_near_duplicates, cluster_near_duplicates, simhash
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    random_texts,
    stored,
    with_extra_columns,
)
from tests.support import evaluate


def reference_simhash(text, width=4):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + width]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, radius):
    pairs = combinations(sorted(fingerprints.items()), 2)
    return [
        (a, b)
        for (a, hash_a), (b, hash_b) in pairs
        if (hash_a ^ hash_b).bit_count() <= radius
    ]


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("width", [1, 4])
def test_simhash_matches_reference(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        *random_texts("aAÉ \t\n ", 200, 30),
    ]
    actual = evaluate(spark, simhash("value", width), texts)
    assert [value % 2**64 for value in actual] == [
        reference_simhash(text, width) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_hamming_edges_are_unique_and_preserve_connected_components(spark, radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(10)] + [0, 2**64 - 1]
    for _ in range(300):
        flipped_bits = rng.sample(range(rng.choice([10, 64])), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    nodes = dict(
        enumerate(rng.sample(sorted(set(fingerprints)), len(set(fingerprints))))
    )
    rows = [(node, value - (value >> 63 << 64)) for node, value in nodes.items()]
    df = spark.createDataFrame(rows, "node long, fingerprint long")

    edges = collect_sorted_rows(
        find_hamming_edges(df, len(nodes), radius, cell_variants=2**14)
    )
    pairs = find_near_duplicate_pairs(nodes, radius)
    assert len(set(edges)) == len(edges) and set(edges) <= set(pairs)
    assert connected_components(nodes, edges) == connected_components(nodes, pairs)


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    fingerprints = [1 << i | 1 << j for i, j in combinations(range(40), 2)]
    df = spark.createDataFrame(
        list(enumerate(fingerprints)), "node long, fingerprint long"
    )
    edges = collect_sorted_rows(find_hamming_edges(df, len(fingerprints), 4))
    assert set(connected_components(range(len(fingerprints)), edges).values()) == {0}
    assert len(edges) < len(fingerprints) ** 2 / 4


def test_clustering_handles_nulls_blank_texts_and_duplicate_rows(spark):
    text_a = generate_text(1, 300)
    text_b = generate_text(2, 300)
    docs = [
        (9, None),
        (8, " "),
        (3, text_a),
        (3, text_a),
        (2, text_a.replace(" ", "\n")),
        (None, text_a),
    ]
    docs = with_extra_columns(
        documents(spark, [*docs, (None, text_b)]), "fingerprint", "given"
    )
    clusters = collect_sorted_rows(
        cluster_near_duplicates(docs), "doc_id", "component_id"
    )
    assert clusters == [(2, 2), (3, 2), (3, 2), (8, 8), (9, 8), (None, 2), (None, None)]


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text_a = generate_text(1, 3000)
    text_b = generate_text(2, 300)
    rows = [
        (4, text_a + " more"),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (7, text_b),
        (8, None),
        (9, ""),
    ]
    result_df = drop_near_duplicates(
        with_extra_columns(documents(spark, rows), "component_id", "given")
    )
    expected = [(3, text_a), (7, text_b), (8, None)]
    assert collect_sorted_rows(result_df) == [
        (*row, "component_id", "given") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_report_matches_all_pairs_comparison(spark, samples):
    texts = stored(samples / "sf0.001", "documents", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    component_ids = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert (
        collect_sorted_rows(jobs.near_duplicates(spark, str(samples / "sf0.001")))
        == expected
    )
