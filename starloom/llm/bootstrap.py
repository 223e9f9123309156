"""Bootstrapped entity extraction: learn context patterns from seeds and use them to find entities.

A pattern is the one to three words immediately before or after an entity. Confidence is propagated
iteratively over a graph of patterns and instances (Agichtein and Gravano, 2000). A pattern's
confidence is its trust-weighted mention count divided by its total occurrences in the corpus, so
"the" scores near zero however many seeds follow it, while "account no :" scores high. An instance's
trust score is the probability that at least one of its high-confidence patterns is correct. Trusted
instances then contribute to pattern confidence in the next round.

The implementation uses only built-in functions, joins and aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import join_lookup
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import stage, stage_with_metrics

_WORD_PATTERN = r"\p{L}+|[:=#]"
_CONTEXT_WIDTHS = (1, 2, 3)
_PATTERN_COLUMNS = ["is_before", "phrase"]


@dataclass(frozen=True)
class BootstrapConfig:
    """Limits and thresholds for confidence propagation.

    Attributes:
        rounds: Maximum number of bootstrapping iterations.
        min_support: Minimum number of distinct trusted instances per pattern.
        min_confidence: Minimum confidence required to accept a pattern.
        max_broadcast_phrases: Maximum number of 8-byte phrase hashes to broadcast when counting
            occurrences. Above this, all phrases are counted and then joined, with the same result.
    """

    rounds: int = 4
    min_support: int = 3
    min_confidence: float = 0.5
    max_broadcast_phrases: int = 2_000_000


def discover_instances(
    mentions: DataFrame,
    texts: DataFrame,
    settings: BootstrapConfig,
    scratch: StoragePath,
) -> DataFrame:
    """Return each non-seed ``instance`` matched by a high-confidence pattern, with its ``trust``.

    Args:
        mentions: One row per occurrence of a seed or candidate, with its ``instance``, an
            ``is_seed`` flag, and the context ``before`` and ``after`` it.
        texts: The full corpus, with a ``text`` column.
    """
    graph = _build_pattern_graph(mentions, texts, settings, scratch)
    candidates = graph.where(~F.col("is_seed"))
    found = candidates.select("instance", F.lit(0.0).alias("trust")).limit(0)
    previous_count = 0
    for _ in range(settings.rounds):
        patterns = stage(_find_confident_patterns(graph, found, settings), scratch)
        error_probability = F.exp(
            F.sum(F.log1p(-F.col("confidence")).cast("decimal(20, 12)"))
        )
        found = (
            join_lookup(
                candidates,
                patterns,
                _PATTERN_COLUMNS,
                ["confidence"],
                "inner",
                origin=graph,
            )
            .groupBy("instance")
            .agg((1 - error_probability).alias("trust"))
        )
        found, metrics = stage_with_metrics(found, scratch, count=F.count("*"))
        if metrics["count"] == previous_count:
            break
        previous_count = metrics["count"]
    return found


def _find_confident_patterns(
    graph: DataFrame, found: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    # Decimal sums are order-independent, so a task retry cannot push a pattern over the threshold.
    trust = F.when(F.col("is_seed"), 1).otherwise(F.col("trust")).cast("decimal(10, 9)")
    occurrences = F.greatest(F.max("occurrences"), F.sum("mentions"))
    confidence = F.sum(trust * F.col("mentions")).cast("double") / (occurrences + 1)
    return (
        join_lookup(graph, found, ["instance"], ["trust"], origin=graph)
        .groupBy(*_PATTERN_COLUMNS)
        .agg(confidence.alias("confidence"), F.count(trust).alias("support"))
        .where(F.col("support") >= settings.min_support)
        .where(F.col("confidence") >= settings.min_confidence)
    )


def _build_pattern_graph(
    mentions: DataFrame,
    texts: DataFrame,
    settings: BootstrapConfig,
    scratch: StoragePath,
) -> DataFrame:
    """Return one row per pattern-instance edge, with its ``mentions`` and phrase ``occurrences``."""
    words = {side: _tokenize(F.col(side)) for side in ("before", "after")}
    patterns = [
        F.struct(
            F.lit(side == "before").alias("is_before"),
            _hash_phrase(
                [F.try_element_at(side, F.lit(pos)) for pos in positions]
            ).alias("phrase"),
        )
        for width in _CONTEXT_WIDTHS
        for side, positions in (
            ("before", range(-width, 0)),
            ("after", range(1, width + 1)),
        )
    ]
    edges = (
        mentions.withColumns(words)
        .select("instance", "is_seed", F.inline(F.array(*patterns)))
        .where(F.isnotnull("phrase"))
        .groupBy(*_PATTERN_COLUMNS, "instance", "is_seed")
        .agg(F.count("*").alias("mentions"))
    )
    edges = stage(edges, scratch)
    supported = (
        edges.groupBy(*_PATTERN_COLUMNS)
        .count()
        .where(F.col("count") >= settings.min_support)
    )
    phrases, metrics = stage_with_metrics(
        supported.select("phrase").distinct(), scratch, count=F.count("*")
    )
    can_broadcast = metrics["count"] <= settings.max_broadcast_phrases
    occurrences = stage(_count_occurrences(texts, phrases, can_broadcast), scratch)
    return stage(
        join_lookup(edges, occurrences, ["phrase"], ["occurrences"], "inner", edges),
        scratch,
    )


def _count_occurrences(
    texts: DataFrame, phrases: DataFrame, broadcast: bool
) -> DataFrame:
    """Count the occurrences of each given phrase across the corpus."""
    shifted = [
        F.slice("words", pos, F.size("words")).alias(f"word_{pos}")
        for pos in _CONTEXT_WIDTHS
    ]
    words = [F.col(f"word_{pos}") for pos in _CONTEXT_WIDTHS]
    ngrams = (
        texts.select(_tokenize(F.col("text")).alias("words"))
        .select(F.inline(F.arrays_zip(*shifted)))
        .select(
            F.explode(
                F.array(*[_hash_phrase(words[:width]) for width in _CONTEXT_WIDTHS])
            ).alias("phrase")
        )
    )
    total = F.count("*").alias("occurrences")
    if broadcast:
        return ngrams.join(F.broadcast(phrases), "phrase").groupBy("phrase").agg(total)
    return ngrams.groupBy("phrase").agg(total).join(phrases, "phrase")


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _hash_phrase(words: list[Column]) -> Column:
    """Hash a word n-gram, returning null if the text has too few words."""
    return F.when(words[0].isNotNull() & words[-1].isNotNull(), F.xxhash64(*words))
