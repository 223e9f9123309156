"""Pipeline stages that turn raw documents into packed training sequences, and their runner.

A stage takes a session, the previous stage's output and the corpus folder. Every stage except the
last preserves its input columns, updating ``n_chars`` to match the new text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.jobs import BYTE_VOCABULARY, read_table
from starloom.llm.language import filter_known_languages, train_language_model
from starloom.llm.packing import chunk_documents, pack_chunks
from starloom.llm.pii import redact_pii
from starloom.llm.repeats import deduplicate_substrings
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.staging import releasing_shuffles
from starloom.llm.tokens import ByteTokenizer, resolve_tokenizer_path
from starloom.sources.scratch import create_scratch_folder, stage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    return filter_known_languages(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster, using a maximum Hamming distance of 4."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more, dropping documents with no other content."""
    return _update_char_counts(deduplicate_substrings(docs, min_length=100))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Replace PII with placeholder tags."""
    return _update_char_counts(redact_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return all document chunks with their token ids and positions in 2,048-token sequences."""
    chunks = chunk_documents(
        docs, ByteTokenizer(resolve_tokenizer_path(BYTE_VOCABULARY))
    )
    packed = pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")))
    return packed.select(*[name for name in packed.columns if name != "ids"], "ids")


def run_stages(
    spark: SparkSession, folder: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages in order on the documents in ``folder``.

    Intermediate results are checkpointed to the shared scratch folder, so losing an executor does
    not recompute earlier stages. Each checkpoint is removed once the next one is written.
    """
    docs = read_table(spark, folder, "documents")
    previous_checkpoint = None
    for _, stage_fn in stages[:-1]:
        checkpoint = create_scratch_folder(spark)
        with releasing_shuffles(spark):
            docs = stage(stage_fn(spark, docs, folder), checkpoint)
        if previous_checkpoint is not None:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return stages[-1][1](spark, docs, folder)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))
