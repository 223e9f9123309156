"""Row addresses that identify stored rows by file and row index.

Given the addresses of the rows to delete from a file, the remaining rows can be copied without a
shuffle by broadcasting a deletion bitmask with one bit per row.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import broadcast_limit
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import stage_with_metrics
from starloom.sources.tables import TableManifest

# An address packs the row index into the low bits and the file name checksum into the high bits.
_ROW_BITS = 32
# A mask is two longs: the base address of a 64-row block, and a bitmap of those rows.
_MASK_ROWS = 64
_MASK_BYTES = 16


def file_checksum() -> Column:
    """Return the CRC32 of a row's file name. A collision only causes an unnecessary rewrite."""
    return F.crc32(F.col("_metadata.file_name"))


def row_address() -> Column:
    """Return the address of a row being read from a table's files."""
    return F.shiftleft(file_checksum(), _ROW_BITS).bitwiseOR(
        F.col("_metadata.row_index")
    )


def extract_file_checksum(address: str) -> Column:
    """Extract the ``file_checksum`` from an address column."""
    return F.shiftrightunsigned(address, _ROW_BITS)


def find_files_by_checksum(
    checksums: Collection[int], manifest: TableManifest
) -> list[str]:
    return [file for file in manifest.files() if _file_name_checksum(file) in checksums]


def can_mask(manifest: TableManifest, files: Sequence[str]) -> bool:
    """Return whether the file name checksums are unique and the session allows broadcasts."""
    return (
        len(set(map(_file_name_checksum, files))) == len(files)
        and broadcast_limit(manifest.path.spark) > 0
    )


def exclude_rows_by_address(
    manifest: TableManifest,
    files: Sequence[str],
    deleted_df: DataFrame,
    scratch: StoragePath,
) -> list[DataFrame]:
    """Read ``files``, excluding rows whose ``_address`` appears in ``deleted_df``.

    The files must satisfy ``can_mask``. Rows are returned in batches of whole files, so that each
    batch's masks roughly fit the session's broadcast limit. Write the batches sequentially.
    """
    base_address = F.col("_address").bitwiseAND(-_MASK_ROWS)
    row_bit = F.expr(f"shiftleft(1L, int(_address & {_MASK_ROWS - 1}))")
    masks = deleted_df.groupBy(base_address.alias("_first")).agg(
        F.bit_or(row_bit).alias("_bits")
    )
    masks, metrics = stage_with_metrics(masks, scratch, masks=F.count("*"))
    required_batches = ceil(
        metrics["masks"] * _MASK_BYTES / broadcast_limit(manifest.path.spark)
    )
    num_batches = min(max(required_batches, 1), len(files))
    is_deleted = (base_address == F.col("_first")) & (
        row_bit.bitwiseAND(F.col("_bits")) != 0
    )

    def read_batch(batch: Sequence[str]) -> DataFrame:
        batch_masks = masks.where(
            extract_file_checksum("_first").isin(
                [_file_name_checksum(file) for file in batch]
            )
        )
        df = manifest.read(batch).withColumn("_address", row_address())
        return df.join(F.broadcast(batch_masks), is_deleted, "left_anti").drop(
            "_address"
        )

    return [read_batch(files[index::num_batches]) for index in range(num_batches)]


def _file_name_checksum(file: str) -> int:
    return zlib.crc32(file.rpartition("/")[2].encode())
