"""Data-quality audits of deliveries, person versions, codes and areas.

Every audit is an aggregation keyed by what it reports on, with partial
aggregation before the shuffle, so a delivery, state or household holding a
large share of the rows is reduced map-side. Small reference tables
(catalogue codes, boundary keys, the delivery manifest) meet the aggregated
side, never the raw microdata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.functions.wkb import wkb_summary
from microsurvey.operators.current import current_rows
from microsurvey.operators.joins import MAX_BROADCAST_CODES, bounded_broadcast
from microsurvey.session import materialize
from microsurvey.sources.schemas import CATEGORY_VARIABLES, HOUSEHOLD_FIELDS, HOUSEHOLD_KEY, PERSON_KEY
from microsurvey.sources.tables import read_boundaries, read_deliveries, read_dictionary, read_persons

# Delivery status against the manifest.
UNDECLARED, OK, MISSING_ROWS, EXTRA_ROWS = "undeclared", "ok", "missing_rows", "extra_rows"

# Area coverage status.
MATCHED, NO_BOUNDARY, NO_DATA = "matched", "no_boundary", "no_data"

# Columns that change between versions of a person by design.
VERSION_COLUMNS = ("batch_id", "delivered_at")


def delivery_counts(persons: DataFrame) -> DataFrame:
    """Rows received and distinct rows per ``batch_id``.

    Rows equal in person key and batch are copies, so distinct rows are the
    distinct ``(survey, year, SERIALNO, SPORDER)`` of a batch. Two partial
    aggregations: first per row key, then per batch.
    """
    per_row = persons.groupBy("batch_id", *PERSON_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("batch_id").agg(
        F.sum("copies").alias("received_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )


def reconcile(deliveries: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per manifest row with received counts and a status."""
    joined = deliveries.join(counts, ["batch_id"], "left").withColumns(
        {
            "received_rows": F.coalesce(F.col("received_rows"), F.lit(0).cast("bigint")),
            "distinct_rows": F.coalesce(F.col("distinct_rows"), F.lit(0).cast("bigint")),
        }
    )
    declared, received = F.col("declared_rows"), F.col("received_rows")
    status = (
        F.when(declared.isNull(), F.lit(UNDECLARED))
        .when(declared == received, F.lit(OK))
        .when(declared > received, F.lit(MISSING_ROWS))
        .otherwise(F.lit(EXTRA_ROWS))
    )
    return joined.select(
        "batch_id", "survey", "year", "STATE", "kind", "declared_rows", "received_rows", "distinct_rows",
        status.alias("status"),
    )


def duplicate_rows(persons: DataFrame) -> DataFrame:
    """Persons with more than one row in a delivery; rows equal in person key and batch are copies."""
    return persons.groupBy(*PERSON_KEY, "batch_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def revised_keys(persons: DataFrame) -> DataFrame:
    """Person keys delivered in more than one batch.

    A narrow aggregation (key and ``batch_id`` only, hash-aggregated on both
    sides of the shuffle): a key has several batches exactly when its lowest
    and highest ``batch_id`` differ.
    """
    batches = persons.groupBy(*PERSON_KEY).agg(F.min("batch_id").alias("__lo"), F.max("batch_id").alias("__hi"))
    return batches.where(F.col("__lo") != F.col("__hi")).select(*PERSON_KEY)


def revisions(persons: DataFrame) -> DataFrame:
    """Persons delivered in more than one batch, with first and last delivery.

    ``changed`` compares the smallest and largest row of the person (every
    column but the version columns) with null-safe equality, so nulls count
    as equal and no pairwise comparison is needed.

    Only a small share of persons is ever re-sent, so the revised keys are
    found first from the narrow key and batch columns and kept once; the
    whole-row comparison, which must sort its rows, then runs on the rows of
    those keys alone. The keys are broadcast when their count is proven
    bounded, so the wide rows are not shuffled to find them.
    """
    keys = bounded_broadcast(materialize(revised_keys(persons)), MAX_BROADCAST_CODES)
    revised = persons.join(keys, list(PERSON_KEY), "left_semi")
    content = F.struct(*[c for c in persons.columns if c not in (*PERSON_KEY, *VERSION_COLUMNS)])
    per_key = revised.groupBy(*PERSON_KEY).agg(
        F.count_distinct("batch_id").alias("versions"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.min(content).alias("__lo"),
        F.max(content).alias("__hi"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        *PERSON_KEY, "versions", "first_delivered_at", "last_delivered_at",
        (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("changed"),
    )


def inconsistent_households(current: DataFrame, fields=HOUSEHOLD_FIELDS) -> DataFrame:
    """Households whose members disagree on a household field.

    A field differs when its non-null values are not all equal, or when some
    members have it and others do not. ``differing`` lists such fields in
    ascending name order.
    """
    aggs = [F.count(F.lit(1)).alias("members")]
    for f in fields:
        aggs += [F.min(f).alias(f"__min_{f}"), F.max(f).alias(f"__max_{f}"), F.count(f).alias(f"__n_{f}")]
    per_hh = current.groupBy(*HOUSEHOLD_KEY).agg(*aggs)

    def differs(f: str):
        n, members = F.col(f"__n_{f}"), F.col("members")
        return (F.col(f"__min_{f}") != F.col(f"__max_{f}")) | ((n > 0) & (n < members))

    names = F.array_compact(F.array(*[F.when(differs(f), F.lit(f)) for f in sorted(fields)]))
    out = per_hh.select(*HOUSEHOLD_KEY, "members", F.array_sort(names).alias("differing"))
    return out.where(F.size("differing") > 0)


def code_counts(current: DataFrame, variables=CATEGORY_VARIABLES) -> DataFrame:
    """Rows and weight per ``(survey, year, var_code, code)``, nulls included.

    The variables are unpivoted inside the scan pipeline and immediately
    partially aggregated, so only distinct codes are shuffled.
    """
    long = current.select(
        "survey", "year", "PWGTP",
        F.explode(F.array(*[F.struct(F.lit(v).alias("var_code"), F.col(v).alias("code")) for v in variables])).alias("vc"),
    ).select("survey", "year", "PWGTP", "vc.var_code", "vc.code")
    return long.groupBy("survey", "year", "var_code", "code").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("PWGTP"), F.lit(0).cast("bigint")).alias("weight")
    )


def unknown_codes(current: DataFrame, dictionary: DataFrame, variables=CATEGORY_VARIABLES) -> DataFrame:
    """Codes no catalogue row of their release describes (null codes included)."""
    known = dictionary.where(F.col("var_code").isin(list(variables))).select(
        "survey", "year", "var_code", F.col("val_min").alias("code")
    ).distinct()
    counts = code_counts(current, variables)
    cond = [counts[k] == known[k] for k in ("survey", "year", "var_code", "code")]
    return counts.join(known, cond, "left_anti").select("survey", "year", "var_code", "code", "rows", "weight")


def area_coverage(current: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Areas in the microdata and/or the boundaries, with person counts and status."""
    persons = current.groupBy("STATE", "PUMA").agg(F.count(F.lit(1)).alias("persons"))
    areas = boundaries.select(F.col("STATEFP20").alias("STATE"), F.col("PUMACE20").alias("PUMA")).distinct()
    both = persons.withColumn("__p", F.lit(True)).join(areas.withColumn("__b", F.lit(True)), ["STATE", "PUMA"], "full")
    status = (
        F.when(F.col("__p") & F.col("__b"), F.lit(MATCHED))
        .when(F.col("__p"), F.lit(NO_BOUNDARY))
        .otherwise(F.lit(NO_DATA))
    )
    return both.select(
        "STATE", "PUMA", F.coalesce(F.col("persons"), F.lit(0).cast("bigint")).alias("persons"), status.alias("status")
    )


# Jobs over a folder of stored tables.


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against received row counts of every delivery."""
    return reconcile(read_deliveries(spark, data_dir), delivery_counts(read_persons(spark, data_dir)))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows delivered more than once within one delivery."""
    return duplicate_rows(read_persons(spark, data_dir))


def revised_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons re-sent in later deliveries, with version count and whether content changed."""
    return revisions(read_persons(spark, data_dir))


def household_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households whose current members disagree on household fields."""
    persons = read_persons(spark, data_dir).select(*PERSON_KEY, *HOUSEHOLD_FIELDS, *VERSION_COLUMNS)
    return inconsistent_households(current_rows(persons))


def unknown_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes that the catalogue of their release does not describe."""
    persons = read_persons(spark, data_dir).select(*PERSON_KEY, "PWGTP", *CATEGORY_VARIABLES, *VERSION_COLUMNS)
    return unknown_codes(current_rows(persons), read_dictionary(spark, data_dir))


def boundary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of the current microdata matched against the boundary table both ways."""
    persons = read_persons(spark, data_dir).select(*PERSON_KEY, "STATE", "PUMA", *VERSION_COLUMNS)
    return area_coverage(current_rows(persons), read_boundaries(spark, data_dir))



def geometry_check(boundaries: DataFrame) -> DataFrame:
    """Per boundary: parsed WKB type, polygon and vertex counts, and ring validity."""
    summary = wkb_summary("geometry")
    return boundaries.select("GEOID20", summary.alias("s")).select(
        "GEOID20", "s.geometry_type", "s.polygons", "s.vertices", "s.valid"
    )


def boundary_geometry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every boundary shape before it is exported."""
    return geometry_check(read_boundaries(spark, data_dir))
