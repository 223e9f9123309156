"""Build training sequences from raw documents: filter, deduplicate, redact and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.stages import (
    filter_languages,
    pack_sequences,
    redact_personal_data,
    remove_near_duplicates,
    remove_repeated_passages,
    run_stages,
)

STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of what all stages keep of the folder's ``documents.parquet``."""
    return run_stages(spark, sf_dir, STAGES)
