"""Reporting jobs that apply each operator to a whole corpus.

Each job takes a Spark session and a folder containing ``documents.parquet``, ``labels.parquet`` or
``embeddings.parquet``. Vocabularies are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.language import identify_language, train_language_model
from starloom.llm.neighbours import find_nearest_neighbours
from starloom.llm.packing import chunk_documents, pack_chunks
from starloom.llm.pieces import PieceModel, encode_and_decode
from starloom.llm.pii import DISCOVERED_KIND, RULES, find_pii
from starloom.llm.repeats import remove_duplicate_spans
from starloom.llm.simhash import cluster_near_duplicates
from starloom.llm.tokens import ByteTokenizer, token_count, resolve_tokenizer_path
from starloom.llm.toxicity import toxicity_score, train_toxicity_model
from starloom.operators.skew import estimated_bytes
from starloom.sources.paths import StoragePath

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024

_MIN_BYTES_PER_TASK = 2**20
_ROW_GROUP_BYTES = 2**27


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table. A single mid-sized file is often one row group, so repartition it."""
    df = spark.read.parquet((StoragePath(spark, folder) / f"{name}.parquet").pattern)
    n_partitions = estimated_bytes(df) // _MIN_BYTES_PER_TASK
    if (
        1 < n_partitions <= _ROW_GROUP_BYTES // _MIN_BYTES_PER_TASK
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(min(n_partitions, spark.sparkContext.defaultParallelism))
    return df


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's removed duplicate spans (100+ bytes) and hash the remaining text."""
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    n_removed = F.aggregate(span_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return remove_duplicate_spans(_read_texts(spark, folder), min_length=100).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its near-duplicate cluster.

    Clusters are connected components of fingerprints within Hamming distance 4.
    """
    clusters = cluster_near_duplicates(
        _read_texts(spark, folder), shingle_words=4, max_distance=4
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = train_language_model(documents.where(~held_out))
    predictions = documents.select(
        "doc_id", identify_language("text", model).alias("found")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and report their positions and checksums."""
    chunks = chunk_documents(
        _read_texts(spark, folder),
        ByteTokenizer(resolve_tokenizer_path(BYTE_VOCABULARY)),
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 1,024 tokens."""
    counts = _read_texts(spark, folder).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        token_count(
            "text", ByteTokenizer(resolve_tokenizer_path(BYTE_VOCABULARY))
        ).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0"), k=20
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    documents = _read_texts(spark, folder)
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        documents, read_table(spark, folder, "labels").where(~held_out)
    )
    scores = documents.select(
        "doc_id",
        held_out.alias("held_out"),
        toxicity_score("text", model).alias("score"),
    )
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, counts by kind, and a hash of the rule-based spans."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("pii", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    rule_spans = F.filter("pii", lambda span: span["kind"] != DISCOVERED_KIND)
    return find_pii(_read_texts(spark, folder)).select(
        "doc_id",
        *[count_spans(rule.kind) for rule in RULES],
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SentencePiece ids, decoded text hash, and whether it round-trips."""
    model = PieceModel(resolve_tokenizer_path(PIECE_VOCABULARY))
    encoded_df = _read_texts(spark, folder).select(
        "doc_id",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
        encode_and_decode("text", model).alias("pieces"),
    )
    return encoded_df.withColumn(
        "decoded_sha256", F.sha2("pieces.decoded", 256)
    ).select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_pieces"),
        "pieces.ids",
        "decoded_sha256",
        (F.col("decoded_sha256") == F.col("text_sha256")).alias("round_trip"),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
