"""Read CSV files from landing directories, where each file has its own header.

Spark's CSV reader assigns fields by position, so it misreads a file whose header is reordered.
The files are therefore read as plain text. Spark splits large files into blocks across tasks, and
a summary with one row per block gives each task its file header and line number offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.times import from_epoch_micros
from starloom.operators.ranges import range_offset
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import stage_with_metrics
from starloom.sources.tables import FILE_STREAM_OPTIONS

BLOCK_KEYS = ["file", "block"]


def read_line_stream(
    landing_dir: StoragePath, max_batch_files: int | None = None
) -> DataFrame:
    """Stream lines from new landing files, including compressed files and subdirectories.

    Each row has the ``line_text``, its ``file``, the ``modified`` time and the ``block`` offset.
    """
    reader = landing_dir.spark.readStream.options(**FILE_STREAM_OPTIONS)
    if max_batch_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_batch_files)
    return _with_file_metadata(reader.text(landing_dir.pattern))


def read_headers(landing_dir: StoragePath) -> DataFrame:
    """Return the ``header_text`` of each non-empty ``file`` currently in the directory."""
    lines_df = _with_file_metadata(
        landing_dir.spark.read.text(landing_dir.pattern, recursiveFileLookup=True)
    )
    first_blocks_df = with_row_index(lines_df.where(F.col("block") == 0))
    return first_blocks_df.groupBy("file").agg(
        F.min_by("line_text", "row").alias("header_text")
    )


def with_row_index(batch_df: DataFrame) -> DataFrame:
    """Add a ``row`` index that is consecutive within a block and stable across scans of a batch."""
    return batch_df.withColumn("row", F.monotonically_increasing_id())


def summarise_blocks(
    lines_df: DataFrame, scratch: StoragePath
) -> tuple[DataFrame, int]:
    """Return one summary row per block, and the total line count.

    A block has its file's ``header_text`` and ``modified_at`` in UTC, and its ``header_row``, if
    any. A line's ``row`` plus the block's ``shift`` is its zero-based index in the batch, in file
    order. Each range partition is numbered independently, then offset by the preceding line count.
    """
    blocks_df = (
        lines_df.groupBy(*BLOCK_KEYS, "modified")
        .agg(
            F.count("*").alias("lines"),
            F.min("row").alias("first_row"),
            F.min_by("line_text", "row").alias("first_line"),
        )
        .repartitionByRange("file")
        .withColumn("range", F.spark_partition_id())
    )
    window = Window.partitionBy("range").orderBy(*BLOCK_KEYS)
    is_first_block = F.col("block") == 0
    header = F.last(F.when(is_first_block, F.col("first_line")), ignorenulls=True)
    cumulative_lines = F.sum("lines").over(window)
    blocks_df = blocks_df.select(
        *BLOCK_KEYS,
        "range",
        from_epoch_micros(F.col("modified")).alias("modified_at"),
        header.over(window).alias("header_text"),
        F.when(is_first_block, F.col("first_row")).alias("header_row"),
        (cumulative_lines - F.col("lines") - F.col("first_row")).alias("shift"),
        F.when(F.lead("file").over(window).isNull(), cumulative_lines).alias(
            "range_lines"
        ),
    )
    range_total = F.when(
        F.isnotnull("range_lines"), F.concat_ws(":", "range", "range_lines")
    )
    blocks_df, metrics = stage_with_metrics(
        blocks_df, scratch, totals=F.collect_list(range_total)
    )
    sizes = dict(map(int, range_total.split(":")) for range_total in metrics["totals"])
    blocks_df = blocks_df.withColumn(
        "shift", F.col("shift") + range_offset(F.col("range"), sizes)
    )
    return blocks_df.drop("range", "range_lines"), sum(sizes.values())


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.unix_micros("_metadata.file_modification_time").alias("modified"),
        F.col("value").alias("line_text"),
    )
