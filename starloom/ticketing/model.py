"""Table definitions for the ticketing lakehouse."""

from __future__ import annotations

from starloom.columns import ARRIVAL_ORDER, INGESTED_AT_SILVER
from starloom.plans.bronze import SourceSpec
from starloom.plans.business import BusinessSpec
from starloom.plans.dimension import DimensionSpec
from starloom.plans.fact import FactSpec, Link
from starloom.plans.lakehouse import Model
from starloom.plans.silver import SilverSpec

# Expected columns for each source. The first is the natural key.
COLUMNS = {
    "bookings": (
        "booking_id",
        "passenger_id",
        "flight_id",
        "airport_id",
        "amount",
        "booking_date",
    ),
    "flights": ("flight_id", "airline", "origin", "destination", "flight_date"),
    "passengers": (
        "passenger_id",
        "full_name",
        "gender",
        "nationality",
        "email",
        "phone",
    ),
    "airports": ("airport_id", "airport_name", "city", "country"),
}
ID_COLUMNS = {source: columns[0] for source, columns in COLUMNS.items()}
ATTRIBUTES = {source: columns[1:] for source, columns in COLUMNS.items()}

# Sources for the dimensions that a booking references.
DIMENSION_SOURCES = ("flights", "passengers", "airports")


def _members(source: str, **column_types: str) -> SilverSpec:
    key = ID_COLUMNS[source]
    return SilverSpec(
        source, (key,), column_types, fail_unless={f"valid_{key}": f"{key} IS NOT NULL"}
    )


def _build_dimension_spec(source: str, surrogate_key: str) -> DimensionSpec:
    return DimensionSpec(
        f"dim_{source}",
        source,
        (ID_COLUMNS[source],),
        surrogate_key,
        tie_break=ARRIVAL_ORDER,
    )


SILVER = {
    "bookings": SilverSpec(
        "bookings",
        types={"amount": "double", "booking_date": "date"},
        drop_unless={
            "rule1": "booking_id IS NOT NULL",
            "rule2": "passenger_id IS NOT NULL",
        },
    ),
    "flights": _members("flights", flight_date="date"),
    "passengers": _members("passengers"),
    "airports": _members("airports"),
}

BUSINESS = BusinessSpec(
    "business", "bookings", {name: (ID_COLUMNS[name],) for name in DIMENSION_SOURCES}
)

DIM_FLIGHTS = _build_dimension_spec("flights", "dim_flight_key")
DIM_PASSENGERS = _build_dimension_spec("passengers", "dim_passenger_key")
DIM_AIRPORTS = _build_dimension_spec("airports", "dim_airport_key")
DIMENSIONS = (DIM_PASSENGERS, DIM_FLIGHTS, DIM_AIRPORTS)

# Human-readable label column for each dimension.
LABEL_COLUMNS = {
    "dim_passengers": "full_name",
    "dim_flights": "airline",
    "dim_airports": "airport_name",
}

FACT_BOOKINGS = FactSpec(
    "fact_bookings",
    source="bookings",
    keys=("booking_id",),
    columns=(
        "booking_id",
        "amount",
        "booking_date",
        INGESTED_AT_SILVER,
        "airport_id",
        "flight_id",
        "passenger_id",
    ),
    links=tuple(Link(dimension) for dimension in DIMENSIONS),
    tie_break=ARRIVAL_ORDER,
)

TICKETING = Model(
    sources=tuple(SourceSpec(source, columns) for source, columns in COLUMNS.items()),
    silver=tuple(SILVER.values()),
    business=(BUSINESS,),
    dimensions=DIMENSIONS,
    facts=(FACT_BOOKINGS,),
)
