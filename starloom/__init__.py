"""Medallion architecture on Spark: load CSV files into bronze, silver and a gold star schema."""

from starloom.operators.merge_rule import MergeRule, Replace
from starloom.operators.quality import RuleViolation
from starloom.operators.upsert import MergeResult, upsert
from starloom.plans.bronze import SourceSpec, ingest
from starloom.plans.business import BusinessSpec
from starloom.plans.dimension import DimensionSpec, load_dimension, widen_dimension
from starloom.plans.fact import FactSpec, Link, load_fact
from starloom.plans.lakehouse import Lakehouse, Model
from starloom.plans.quarantine import Corrections
from starloom.plans.silver import (
    AS_LANDED,
    SilverSpec,
    append_to_silver,
    upsert_into_silver,
)
from starloom.session import get_session
from starloom.sources.paths import StoragePath
from starloom.sources.tables import AppendTable, MergeTable
from starloom.streaming.runner import ProgressLost

__all__ = [
    "AS_LANDED",
    "AppendTable",
    "BusinessSpec",
    "Corrections",
    "DimensionSpec",
    "FactSpec",
    "Lakehouse",
    "Link",
    "MergeResult",
    "MergeRule",
    "MergeTable",
    "Model",
    "ProgressLost",
    "Replace",
    "RuleViolation",
    "SilverSpec",
    "SourceSpec",
    "StoragePath",
    "append_to_silver",
    "get_session",
    "ingest",
    "load_dimension",
    "load_fact",
    "upsert",
    "upsert_into_silver",
    "widen_dimension",
]
