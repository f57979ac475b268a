"""Conflict resolution between stored and delivered rows.

Every rule takes a maximum over a total order, so applying deliveries is idempotent and
order-independent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from gridtally.functions.cells import parse_timestamp
from gridtally.operators.reshape import union_all
from gridtally.sources.layouts import Domain
from gridtally.vocabulary import ZONE_COL

# The latest delivery takes precedence; ties are broken by highest file id, then by last line.
PRECEDENCE_COLUMNS = ("received_at", "file_id", "position")

_CORRECTION_COLUMNS = (*PRECEDENCE_COLUMNS, "value")


def get_latest_corrections(corrections_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the highest-precedence correction for each key."""
    latest = F.max(struct(*_CORRECTION_COLUMNS)).alias("winner")
    return corrections_df.groupBy(*key).agg(latest).select(*key, "winner.*")


def with_correction_columns(values_df: DataFrame) -> DataFrame:
    """Add the columns that `apply_corrections` maintains to the stored values."""
    return values_df.withColumns(
        {
            "loaded_value": col("value"),
            "received_at": lit(None).cast("timestamp"),
            "file_id": lit(None).cast("long"),
            "position": lit(None).cast("long"),
        }
    )


def apply_corrections(
    stored_df: DataFrame, corrections_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert one correction per key into the stored rows, tracking each value's provenance."""
    existing_df = stored_df.select(
        *key, "loaded_value", struct(*_CORRECTION_COLUMNS).alias("held")
    )
    incoming_df = corrections_df.select(
        *key, struct(*_CORRECTION_COLUMNS).alias("offered")
    )
    return (
        existing_df.join(incoming_df, list(key), "full")
        .withColumn("winner", greatest("held", "offered"))
        .select(*key, "loaded_value", "winner.*")
    )


def outcome(old_col: str, new_col: str) -> Column:
    """Classify writing `new_col` over `old_col` as `inserted`, `unchanged` or `updated`."""
    return (
        when(col(old_col).isNull(), "inserted")
        .when(col(old_col) == col(new_col), "unchanged")
        .otherwise("updated")
    )


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the `insert`, `update` and `delete` rows that turn `old_df` into `new_df`."""
    old_value = col("old_value")
    new_value = col("new_value")
    change_type = (
        when(old_value.isNull(), "insert")
        .when(new_value.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old_df.select(*key, col("value").alias("old_value"))
        .join(new_df.select(*key, col("value").alias("new_value")), list(key), "full")
        .filter(~old_value.eqNullSafe(new_value))
        .select(*key, change_type.alias("change"), old_value, new_value)
    )


def union_catalog_candidates(
    stored_df: DataFrame, delivered_df: DataFrame, domain: Domain
) -> DataFrame:
    """Union a stored catalog with its delivered records, including export time and provenance."""
    exported_at = (
        parse_timestamp("timestamp") if "timestamp" in stored_df.columns else lit(None)
    )
    domain_records_df = delivered_df.filter(
        (col("domain") == domain.name) & col("id").isNotNull()
    )
    return union_all(
        [
            domain_records_df.select(
                *domain.catalog.columns, "exported_at", *PRECEDENCE_COLUMNS
            ).withColumn("is_new", lit(True)),
            stored_df.withColumns(
                {"exported_at": exported_at.cast("timestamp"), "is_new": lit(False)}
            ),
        ]
    )


def latest_catalog_rows(candidates: DataFrame) -> DataFrame:
    """Deduplicate to one whole row per id, preferring the latest export, then delivered rows.

    `is_new` is true if the id is not in the stored catalog.
    """
    ordering_cols = ["exported_at", *PRECEDENCE_COLUMNS, "source_id", "name", ZONE_COL]
    other_cols = sorted(set(candidates.columns) - {"id", "is_new", *ordering_cols})
    return (
        candidates.groupBy("id")
        .agg(
            F.max(struct(*ordering_cols, *other_cols)).alias("row"),
            F.min("is_new").alias("is_new"),
        )
        .select("id", "row.*", "is_new")
        .select(*candidates.columns)
    )
