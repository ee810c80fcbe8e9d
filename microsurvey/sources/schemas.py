"""Declared schemas of the stored tables.

Codes are text so that leading zeros and not-applicable codes such as ``b``
survive every reader; amounts and weights are 64-bit integers so that weighted
sums are exact.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()

# Person microdata: one row per person and delivery.
PERSONS = T.StructType(
    [
        T.StructField("SERIALNO", _S),
        T.StructField("SPORDER", _L),
        T.StructField("survey", _S),
        T.StructField("year", _I),
        T.StructField("STATE", _S),
        T.StructField("PUMA", _S),
        T.StructField("RT", _S),
        T.StructField("TYPEHUGQ", _S),
        T.StructField("WGTP", _L),
        T.StructField("PWGTP", _L),
        T.StructField("ADJHSG", _S),
        T.StructField("TEN", _S),
        T.StructField("BLD", _S),
        T.StructField("HFL", _S),
        T.StructField("HHT", _S),
        T.StructField("HUPAC", _S),
        T.StructField("VALP", _L),
        T.StructField("INSP", _L),
        T.StructField("TAXAMT", _L),
        T.StructField("ELEP", _L),
        T.StructField("GASP", _L),
        T.StructField("WATP", _L),
        T.StructField("FULP", _L),
        T.StructField("CONP", _L),
        T.StructField("SMOCP", _L),
        T.StructField("OCPIP", _L),
        T.StructField("GRNTP", _L),
        T.StructField("GRPIP", _L),
        T.StructField("HINCP", _L),
        T.StructField("HHLDRAGEP", _L),
        T.StructField("AGEP", _L),
        T.StructField("SCH", _S),
        T.StructField("SCHG", _S),
        T.StructField("RELSHIPP", _S),
        T.StructField("PINCP", _L),
        T.StructField("batch_id", _L),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

# Variable catalogue: several rows per variable for each survey and year.
DICTIONARY = T.StructType(
    [
        T.StructField("survey", _S),
        T.StructField("year", _I),
        T.StructField("var_code", _S),
        T.StructField("var_label", _S),
        T.StructField("data_type", _S),
        T.StructField("level", _S),
        T.StructField("val_min", _S),
        T.StructField("val_max", _S),
        T.StructField("val_label", _S),
        T.StructField("recode", T.BooleanType()),
        T.StructField("val_length", _I),
        T.StructField("val_na", _S),
        T.StructField("row_id", _L),
    ]
)

# Area boundaries: one row per (state, area) with a well-known-binary shape.
BOUNDARIES = T.StructType(
    [
        T.StructField("GEOID20", _S),
        T.StructField("STATEFP20", _S),
        T.StructField("PUMACE20", _S),
        T.StructField("ST_NAME20", _S),
        T.StructField("NAMELSAD20", _S),
        T.StructField("geometry", T.BinaryType()),
    ]
)

# Delivery manifest: one row per delivered batch.
DELIVERIES = T.StructType(
    [
        T.StructField("batch_id", _L),
        T.StructField("survey", _S),
        T.StructField("year", _I),
        T.StructField("STATE", _S),
        T.StructField("kind", _S),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("declared_rows", _L),
        T.StructField("source_path", _S),
    ]
)

# Housing replicate weights: one row per household and release.
REPLICATES = T.StructType(
    [
        T.StructField("SERIALNO", _S),
        T.StructField("survey", _S),
        T.StructField("year", _I),
        T.StructField("WGTP_REP", T.ArrayType(_L)),
    ]
)

# Person replicate weights: one row per person and release.
PERSON_REPLICATES = T.StructType(
    [
        T.StructField("SERIALNO", _S),
        T.StructField("SPORDER", _L),
        T.StructField("survey", _S),
        T.StructField("year", _I),
        T.StructField("PWGTP_REP", T.ArrayType(_L)),
    ]
)

SCHEMAS = {
    "acs_persons": PERSONS,
    "var_dictionary": DICTIONARY,
    "area_boundaries": BOUNDARIES,
    "deliveries": DELIVERIES,
    "housing_replicates": REPLICATES,
    "person_replicates": PERSON_REPLICATES,
}

# Key of one person version, and of one household.
PERSON_KEY = ("survey", "year", "SERIALNO", "SPORDER")
HOUSEHOLD_KEY = ("survey", "year", "SERIALNO")
RELEASE = ("survey", "year")
AREA = ("STATE", "PUMA")

# Columns every microdata extract keeps, requested or not.
ALWAYS_KEPT = ("SERIALNO", "SPORDER", "STATE", "PUMA", "WGTP", "PWGTP")

# Household-level fields, repeated on every member of a household.
HOUSEHOLD_FIELDS = (
    "STATE",
    "PUMA",
    "TYPEHUGQ",
    "WGTP",
    "TEN",
    "BLD",
    "VALP",
    "INSP",
    "TAXAMT",
    "ELEP",
    "GASP",
    "WATP",
    "FULP",
    "CONP",
    "HHLDRAGEP",
)

# Category variables decoded by the catalogue.
CATEGORY_VARIABLES = ("TYPEHUGQ", "TEN", "BLD", "HFL", "HHT", "HUPAC", "SCH", "SCHG", "RELSHIPP")

# Number of replicate weights per household.
REPLICATE_COUNT = 80
