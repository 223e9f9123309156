"""A star schema for supply order lines, with integer IDs and a two-column merge key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.watermark import split_by_time
from starloom.plans.dimension import DimensionSpec
from starloom.plans.fact import FactSpec, Link, with_dimension_attributes
from starloom.plans.lakehouse import Model
from starloom.plans.silver import with_ingestion_timestamp
from starloom.ticketing.snapshot import FINAL_RUN_CLOCK, Snapshot

DIM_ORDERS = DimensionSpec("dim_orders", "orders", ("o_orderkey",), "dim_order_key")
DIM_PARTS = DimensionSpec("dim_parts", "part", ("p_partkey",), "dim_part_key")
DIM_SUPPLIERS = DimensionSpec(
    "dim_suppliers", "supplier", ("s_suppkey",), "dim_supplier_key"
)
FACT_ORDER_LINES = FactSpec(
    "fact_order_lines",
    source="lineitem",
    keys=("l_orderkey", "l_linenumber"),
    columns=(
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "l_suppkey",
        "l_extendedprice",
        "l_shipdate",
    ),
    links=(
        Link(DIM_ORDERS, ids=("l_orderkey",)),
        Link(DIM_PARTS, ids=("l_partkey",)),
        Link(DIM_SUPPLIERS, ids=("l_suppkey",)),
    ),
    stamp="l_shipdate",
    tie_break=("l_extendedprice", "l_partkey", "l_suppkey"),
)
ORDER_STAR = Model(
    dimensions=(DIM_ORDERS, DIM_PARTS, DIM_SUPPLIERS), facts=(FACT_ORDER_LINES,)
)
SECOND_ORDER_RUN = datetime(2000, 1, 1)


def star_load_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order star schema with the same loaders as bookings, loading facts in two runs."""
    snapshot = Snapshot(spark, folder)
    lakehouse = snapshot.lakehouse(model=ORDER_STAR)
    dimension_sources = {
        spec.source: with_ingestion_timestamp(
            snapshot.table(spec.source), FINAL_RUN_CLOCK
        )
        for spec in ORDER_STAR.dimensions
    }
    unique_by = {spec.source: spec.keys for spec in ORDER_STAR.dimensions}
    lakehouse.load_gold_from(dimension_sources, FINAL_RUN_CLOCK, unique_by=unique_by)

    order_lines = snapshot.table("lineitem").dropna(subset=list(FACT_ORDER_LINES.keys))
    for batch_df in split_by_time(
        order_lines, FACT_ORDER_LINES.stamp, [SECOND_ORDER_RUN]
    ):
        lakehouse.load_gold_from({FACT_ORDER_LINES.source: batch_df})
    facts = lakehouse.gold(FACT_ORDER_LINES.name).read()
    attributes = ["o_custkey", "p_name", "s_name"]
    return with_dimension_attributes(
        facts, lakehouse.dimensions(), FACT_ORDER_LINES, attributes
    )
