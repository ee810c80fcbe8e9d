"""Area names and shapes, and attaching them to reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microsurvey.functions.recode import remove_first_match
from microsurvey.operators.joins import MAX_BROADCAST_AREAS, bounded_broadcast

# Coordinate system of the boundary shapes: NAD83 in degrees.
NAD83 = "EPSG:4269"

# Boundary columns and the report names they take.
BOUNDARY_RENAMES = {
    "STATEFP20": "STATE",
    "PUMACE20": "PUMA",
    "ST_NAME20": "STATE_NAME",
    "NAMELSAD20": "PUMA_NAME",
}

# The suffix removed from area names for display.
AREA_SUFFIX = " PUMA"


def area_names(boundaries: DataFrame) -> DataFrame:
    """``STATE, PUMA, STATE_NAME, PUMA_NAME`` for every boundary row.

    ``PUMA_NAME`` drops only the first ``" PUMA"`` of the area name.
    """
    named = boundaries.withColumnsRenamed(BOUNDARY_RENAMES)
    return named.select(
        "STATE", "PUMA", "STATE_NAME", remove_first_match("PUMA_NAME", AREA_SUFFIX).alias("PUMA_NAME")
    )


def area_shapes(boundaries: DataFrame) -> DataFrame:
    """``STATE, PUMA, geometry`` for every boundary row."""
    return boundaries.select(
        F.col("STATEFP20").alias("STATE"), F.col("PUMACE20").alias("PUMA"), F.col("geometry")
    )


def state_names(boundaries: DataFrame) -> DataFrame:
    """One ``STATE, STATE_NAME`` per state that has a boundary."""
    return boundaries.groupBy(F.col("STATEFP20").alias("STATE")).agg(F.min("ST_NAME20").alias("STATE_NAME"))


def attach_names(df: DataFrame, names: DataFrame, on: Sequence[str] = ("STATE", "PUMA")) -> DataFrame:
    """Left-join area names; rows without a boundary keep null names.

    The names table is bounded by the number of areas, so it is broadcast
    after a size check and the microdata side never shuffles for it.
    """
    return df.join(bounded_broadcast(names, MAX_BROADCAST_AREAS), list(on), "left")


def attach_geometry(df: DataFrame, shapes: DataFrame, on: Sequence[str] = ("STATE", "PUMA")) -> DataFrame:
    """Left-join each row's shape; shapes can be large, so no broadcast hint."""
    return df.join(shapes, list(on), "left")


def as_spatial(df: DataFrame, column: str = "geometry", crs: str = NAD83) -> DataFrame:
    """Mark ``column`` as a well-known-binary geometry in coordinate system ``crs``.

    Fails when the column is missing or not binary. The coordinate system is
    stored as column metadata and travels with the written table.
    """
    if column not in df.columns:
        raise ValueError(f"no geometry column {column!r}")
    dtype = df.schema[column].dataType
    if not isinstance(dtype, T.BinaryType):
        raise TypeError(f"geometry column {column!r} must be binary, not {dtype.simpleString()}")
    return df.withMetadata(column, {"crs": crs, "encoding": "WKB"})


def crs_of(df: DataFrame, column: str = "geometry") -> str | None:
    """Coordinate system recorded on a geometry column, if any."""
    return df.schema[column].metadata.get("crs")
