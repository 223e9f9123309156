"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import re

import pytest

from starloom.llm import bootstrap, jobs, pii
from starloom.llm.bootstrap import BootstrapConfig
from starloom.llm.pii import find_pii, redact_pii
from starloom.sources import scratch
from tests.compare import in_order, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    random_texts,
    stored,
    with_extra_columns,
)
from tests.support import get_physical_plan

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def by_rule(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detected_identifiers(result_df):
    spans = [(row.text, span) for row in result_df.collect() for span in row.pii]
    return sorted(
        text[span.start : span.end] for text, span in spans if span.kind == "identifier"
    )


@pytest.fixture
def cued(spark):
    """Documents where emails bootstrap one context cue, whose member IDs bootstrap a second."""
    member_ids = [f"MB-{n}04711" for n in range(4)]
    phrases = [
        *[f"Reach me at user{n}@example.org" for n in range(8)],
        *[
            f"{cue} {member_id}"
            for member_id in member_ids
            for cue in ("reach me at", "Badge no:")
        ],
        "badge no: 77 1234 X9",
        f"é🙂 {member_ids[0]}",
        *[
            f"the other{n}@example.org the order 5550{n} the end of the day"
            for n in range(8)
        ],
    ]
    texts = [
        f"{generate_text(n, 9)} {phrase}. {generate_text(n + 99, 9)}"
        for n, phrase in enumerate(phrases)
    ]
    return documents(spark, enumerate(texts))


def test_rule_based_detection_matches_reference_patterns(spark):
    fragments = [
        *"a.@_+- ()é🙂\n0",
        "1.",
        "25",
        "256",
        "@b.c",
        "4242 ",
        "0000",
        "+1 ",
        "1.2.3.4",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "0001.2.3.0255.6",
        *random_texts(fragments, 3000, 20),
    ]
    rows = find_pii(
        documents(spark, enumerate(texts)), settings=BootstrapConfig(rounds=0)
    ).collect()
    assert {span.kind for row in rows for span in row.pii} == set(REFERENCE_PATTERNS)
    assert len(rows) == len(texts)
    assert [list(map(tuple, row.pii)) for row in rows] == [
        by_rule(row.text) for row in rows
    ]


def test_detects_pii_after_very_long_words_numbers_and_lists(spark):
    prefixes = [
        "x" * 300_000,
        "7" * 300_000,
        "1 " * 150_000,
        "a." * 150_000,
        "é a@b.c " * 10_000,
    ]
    rows = collect_sorted_rows(
        find_pii(
            documents(
                spark, enumerate(f"{prefix}; z@example.org" for prefix in prefixes)
            )
        )
    )
    assert [len(spans) for _, _, spans in rows] == [1, 1, 1, 1, 10_001]
    assert all(text[spans[-1].start :] == "z@example.org" for _, text, spans in rows)


@pytest.mark.parametrize("max_broadcast_phrases", [0, 1000])
def test_confidence_propagates_through_two_cues_but_not_common_words(
    cued, max_broadcast_phrases
):
    result_df = find_pii(
        cued, settings=BootstrapConfig(max_broadcast_phrases=max_broadcast_phrases)
    )
    member_ids = [f"MB-{n}04711" for n in (0, *range(4), *range(4))]
    assert detected_identifiers(result_df) == sorted(["77 1234", *member_ids])


def test_single_bootstrap_round_learns_only_first_cue(cued):
    identifiers = detected_identifiers(
        find_pii(cued, settings=BootstrapConfig(rounds=1))
    )
    assert len(identifiers) == 9 and "77 1234" not in identifiers


def test_known_identifiers_seed_bootstrap_without_python_udfs(spark, monkeypatch):
    plans, original_stage = [], scratch.stage

    def stage_spy(df, folder):
        plans.append(get_physical_plan(df))
        return original_stage(df, folder)

    for module in (scratch, pii, bootstrap):
        monkeypatch.setattr(module, "stage", stage_spy)
    customer_ids = [f"K{n}99887" for n in range(5)]
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(n, 5)} customer={k}")
            for n, k in enumerate(customer_ids)
        ],
    )
    result_df = find_pii(docs_df, known=customer_ids[:4])
    assert detected_identifiers(result_df) == customer_ids
    assert not re.search(
        "Python|Pandas|InArrow", "".join([*plans, get_physical_plan(result_df)])
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_redacts_overlapping_spans_and_preserves_other_data(spark):
    cases = [
        (1, "é a@example.org, 10.0.0.1 🙂", "é <EMAIL>, <IP> 🙂"),
        (1, "é a@example.org, 10.0.0.1 🙂", "é <EMAIL>, <IP> 🙂"),
        (1, "same id, clean text", "same id, clean text"),
        (None, "4242 4242 4242 4242", "<CARD>"),
        (2, "x@10.0.0.1.example +1 (555) 010-0199!", "<EMAIL> <PHONE>!"),
        (3, None, None),
        (4, "", ""),
    ]
    docs_df = with_extra_columns(
        documents(spark, [case[:2] for case in cases]), "spans", "pii", "given"
    )
    expected = [(doc_id, text, "spans", "pii", "given") for doc_id, _, text in cases]
    assert collect_sorted_rows(redact_pii(docs_df)) == in_order(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_pii(documents(spark, [])).count() == 0


def test_report_lists_pii_spans_for_every_document(spark, samples):
    expected = []
    for doc_id, text in sorted(stored(samples / "sf0.01", "documents", "text").items()):
        kinds = [span[0] for span in by_rule(text)]
        serialized_spans = ",".join(":".join(map(str, span)) for span in by_rule(text))
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (doc_id, *map(kinds.count, REFERENCE_PATTERNS), digest, serialized_spans, 0)
        )
    assert (
        collect_sorted_rows(jobs.personal_data(spark, str(samples / "sf0.01")))
        == expected
    )
