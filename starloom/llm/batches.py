"""Arrow UDF helpers for running NumPy code on Spark columns in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.ragged import slice_by_size

# Added to each row's size so that batches of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 64


def sanitize_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def batched_udf(
    func: Callable[..., pa.Array], return_type: str, batch_size: int = 2**20
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on whole rows, about ``batch_size`` bytes at a time.

    Working memory scales with the batch size or the largest row rather than the partition size.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        batches = slice_by_size(
            sum(map(_value_lengths, columns), _ROW_OVERHEAD_BYTES), batch_size
        )
        result = pa.concat_arrays(
            [func(*[column[batch] for column in columns]) for batch in batches]
        )
        pa.default_memory_pool().release_unused()
        return result

    # The UDF is deterministic. The flag only stops Spark from re-evaluating it for a filter.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _value_lengths(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.zeros(len(column), np.int64)
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy().astype(np.int64)
