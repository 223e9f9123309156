from random import Random

import pytest

from starloom.operators.keys import with_dense_keys
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("ranges", ["1", "7", "64"])
def test_dense_keys_follow_id_byte_order_for_any_partition_count(
    spark, folder, configure, ranges
):
    configure({"spark.sql.shuffle.partitions": ranges})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = [
        "",
        "Z",
        "a",
        "\uff5e",
        "\U0001f600",
        *map(str, Random(4).sample(range(9999), 45)),
    ]
    members_df = spark.createDataFrame([(member_id,) for member_id in ids], "id string")
    keyed_df = with_dense_keys(members_df, ["id"], "key", 2**40, folder)
    assert collect_sorted_rows(keyed_df) == list(
        enumerate(sorted(ids, key=str.encode), 2**40 + 1)
    )


def test_empty_input_returns_empty_dataframe_with_key_column(spark, folder):
    keyed_df = with_dense_keys(spark.range(0), ["id"], "key", 0, folder)
    assert keyed_df.dtypes == [("key", "bigint"), ("id", "bigint")]
    assert keyed_df.isEmpty()
