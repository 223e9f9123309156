from itertools import product
from os.path import commonprefix

from starloom.llm.fingerprints import (
    longest_common_extension,
    compare_texts,
    fingerprint,
    span_hashes,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, random_texts
from tests.support import evaluate


def test_fingerprints_match_iff_texts_are_equal(spark):
    # Two complementary Thue-Morse strings, which collide under any base modulo 2^64.
    thue_morse_texts = [
        "".join(alphabet[n.bit_count() % 2] for n in range(4096))
        for alphabet in ("ab", "ba")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *thue_morse_texts,
        *random_texts("\0ab", 500, 6),
        *reversed(EDGE_CASE_TEXTS),
    ]
    pairs = set(
        zip(
            [text or "" for text in texts], evaluate(spark, fingerprint("value"), texts)
        )
    )
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
    )


def test_compare_texts_matches_character_level_comparison(spark):
    long_text = generate_text(1, 200_000)
    pairs = [
        *product([*EDGE_CASE_TEXTS, *random_texts("a🙂", 15, 7)], repeat=2),
        (long_text, long_text[:777_777] + "!" + long_text[777_780:]),
    ]
    df = spark.createDataFrame(pairs, "one string, other string")
    actual = df.select(compare_texts("one", "other"), fingerprint("other")).collect()
    for (left, right), (comparison, right_fingerprint) in zip(
        pairs, actual, strict=True
    ):
        left, right = left or "", right or ""
        prefix_len = len(commonprefix([left, right]))
        suffix_len = len(
            commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]])
        )
        similarity = (
            1
            if left == right
            else (prefix_len + suffix_len) / max(len(left), len(right))
        )
        assert comparison[1:] == (right_fingerprint, prefix_len, suffix_len, similarity)


def test_longest_common_extension_handles_arbitrary_offsets(spark):
    left = "abé🙂abé🙂ab"
    right = "é🙂abé🙂!"
    rows = [(left, a, right, b) for a, b in product([None, *range(-1, 12)], repeat=2)]
    df = spark.createDataFrame(
        [*rows, (None, 0, right, 0)], "t string, a int, u string, b int"
    )
    actual = [
        row[0]
        for row in df.select(longest_common_extension("t", "a", "u", "b")).collect()
    ]
    expected = [
        0 if {a, b} & {None, -1} else len(commonprefix([left[a:], right[b:]]))
        for _, a, _, b in rows
    ]
    assert actual == [*expected, 0]


def test_span_hashes_match_iff_substrings_are_equal(spark):
    spans = [*product(range(10), repeat=2), (None, 3), (2, None)]
    texts = [None, "abab🙂aba", "bab🙂", "\0\0a"]
    rows = [*[(text, spans) for text in texts], ("no spans", None)]
    df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    *hashes_per_text, null_spans_result = [
        row[0] for row in df.select(span_hashes("text", "spans")).collect()
    ]
    pairs = {
        ((text or "")[start or 0 : end or 0], digest)
        for text, hashes in zip(texts, hashes_per_text)
        for (start, end), digest in zip(spans, hashes, strict=True)
    }
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert null_spans_result == []
