"""PII detection and redaction using fixed rules and context-based identifier discovery.

E-mail addresses, IP addresses, card numbers and phone numbers are matched and validated. They also
seed ``bootstrap``, which classifies all other identifier-like tokens by their context. No step runs
Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import sanitize_utf8
from starloom.llm.bootstrap import BootstrapConfig, discover_instances
from starloom.llm.rows import nest_columns, unnest_columns
from starloom.llm.spans import sql_let, matches, replace_spans
from starloom.llm.staging import with_join_hint, working_folder
from starloom.operators.lookup import join_lookup
from starloom.sources.scratch import create_scratch_folder, stage, stage_with_metrics

DISCOVERED_KIND = "identifier"
_ROW_KEY_COLUMNS = ["id_hash", "text_hash"]


class PiiRule(NamedTuple):
    """A regex ``pattern`` and a SQL predicate ``valid`` on each match's ``value`` and ``digits``.

    ``hint`` is a cheaper regex used as a prefilter: texts that do not match it are skipped.
    """

    kind: str
    hint: str
    pattern: str
    valid: str = "true"


_IS_IP_ADDRESS = r"value RLIKE r'\A(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|\z)){4}\z'"
_LUHN_SUM = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> CAST(digit AS INT) * (place % 2 + 1)),
    0,
    (total, term) -> total + if(term > 9, term - 9, term))"""
_IS_CARD = (
    f"if(length(digits) < 12 OR length(digits) > 19, false, {_LUHN_SUM} % 10 = 0)"
)
_IS_PHONE = "length(digits) >= 9 AND length(digits) <= 15"

# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid stack overflows on very long words and numbers.
RULES = (
    PiiRule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PiiRule(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _IS_IP_ADDRESS,
    ),
    PiiRule("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _IS_CARD),
    PiiRule("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _IS_PHONE),
)

# Matches a word containing a digit or "@", plus any following groups that start with a digit.
_CANDIDATE_RULE = PiiRule(
    DISCOVERED_KIND,
    "[0-9@]",
    r"(?<![\p{L}0-9._%+@/-])(?=[\p{L}._%+/-]*+[0-9@])[\p{L}0-9._%+@/-]*[\p{L}0-9]"
    r"(?:\)? \(?[0-9](?:[A-Z0-9-]*[A-Z0-9])?)*+",
    "length(value) >= 5",
)
PII_KINDS = tuple(rule.kind for rule in (*RULES, _CANDIDATE_RULE))


def find_pii(
    documents: DataFrame,
    known: Sequence[str] = (),
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a ``pii`` column of detected spans, replacing any existing column of that name.

    Each span has a ``kind``, and a ``start`` and exclusive ``end`` in code points. Spans are sorted
    by start, then in ``PII_KINDS`` order. Spans from different rules may overlap; a discovered
    identifier never overlaps another span and is flagged at every occurrence. Null or empty text
    has no spans. Rows with a null id are processed normally, and duplicate rows get the same spans.

    Args:
        known: Additional seed identifiers known to be PII, such as customer numbers.
    """
    spans = F.transform(
        "spans", lambda span: F.struct(span["kind"], span["start"], span["end"])
    )
    spans = spans.cast("array<struct<kind: string, start: int, end: int>>")
    return unnest_columns(_with_spans(documents, known, settings), pii=spans)


def redact_pii(
    documents: DataFrame,
    known: Sequence[str] = (),
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace the spans that ``find_pii`` detects in ``text`` with tags such as ``<EMAIL>``.

    Text without spans, including null text, is left unchanged.
    """
    tag_sql = "concat('<', upper(span.kind), '>')"
    redacted = F.expr(replace_spans("make_valid_utf8(given.text)", "spans", tag_sql))
    text = F.when(F.size("spans") > 0, redacted).otherwise(F.col("given.text"))
    return unnest_columns(_with_spans(documents, known, settings), text=text)


def _with_spans(
    documents: DataFrame, known: Sequence[str], settings: BootstrapConfig
) -> DataFrame:
    spark = documents.sparkSession
    nested_df = nest_columns(
        documents, id_hash=F.xxhash64("doc_id"), text_hash=F.xxhash64("text")
    )
    texts_df = nested_df.select(
        *_ROW_KEY_COLUMNS, sanitize_utf8("given.text").alias("text")
    )
    kind_order = F.array_position(F.lit(list(PII_KINDS)), F.col("kind"))
    span = F.struct(
        "start", kind_order.alias("order"), "kind", "end", "byte_start", "byte_end"
    )
    with working_folder(spark) as folder:
        mentions_df = stage(_extract_mentions(texts_df, known), folder)
        discovered_df = discover_instances(mentions_df, texts_df, settings, folder)
        spans_df = (
            join_lookup(
                mentions_df, discovered_df, ["instance"], ["trust"], origin=mentions_df
            )
            .where(F.col("is_seed") | F.isnotnull("trust"))
            .groupBy(*_ROW_KEY_COLUMNS)
            .agg(F.sort_array(F.collect_set(span)).alias("spans"))
        )
        span_count = F.zeroifnull(F.sum(F.size("spans")))
        spans_df, metrics = stage_with_metrics(
            spans_df, create_scratch_folder(spark), count=span_count
        )
    spans_df = with_join_hint(spans_df, metrics["count"])
    return join_lookup(nested_df, spans_df, _ROW_KEY_COLUMNS, ["spans"]).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _extract_mentions(texts_df: DataFrame, known: Sequence[str]) -> DataFrame:
    """Return one row per rule match and one per candidate identifier outside those matches."""
    rule_spans_sql = f"sort_array(concat({', '.join(_build_spans_sql('text', rule) for rule in RULES)}))"
    masked_sql = replace_spans("text", "by_rule", "repeat('*', further)")
    spans_sql = sql_let(
        f"concat(by_rule, {_build_spans_sql('rest', _CANDIDATE_RULE)})",
        by_rule=rule_spans_sql,
        rest=masked_sql,
    )
    is_seed = (F.col("kind") != DISCOVERED_KIND) | F.col("value").isin(list(known))
    return (
        texts_df.where(F.col("text").rlike(_CANDIDATE_RULE.hint))
        .selectExpr(*_ROW_KEY_COLUMNS, f"inline({spans_sql})")
        .withColumns({"instance": F.xxhash64("value"), "is_seed": is_seed})
        .drop("value")
    )


def _build_spans_sql(text: str, rule: PiiRule) -> str:
    predicate_sql = sql_let(
        rule.valid, value="span.value", digits="regexp_replace(value, '[^0-9]', '')"
    )
    spans_sql = (
        f"filter({matches(text, rule.pattern, rule.kind)}, span -> {predicate_sql})"
    )
    return f"if({text} RLIKE r'{rule.hint}', {spans_sql}, array())"
