"""Individual ingestion steps as queries, for tracing a stored value back to its source line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gridtally.functions import identity
from gridtally.functions.cells import parse_date
from gridtally.operators import reshape, revisions
from gridtally.operators.skew import join_lookup
from gridtally.plans.views import Views
from gridtally.sources.inputs import read_table
from gridtally.sources.layouts import EXTRACTS, MARKET
from gridtally.vocabulary import (
    ALL_MEASURES,
    CURRENT,
    DAY_COL,
    REVISIONS,
    SYSTEM_IMBALANCE,
    TIME_COL,
    ZONE_COL,
    ZONE_HOUR_KEY,
)

_LINE_KEY = (*revisions.FILE_KEY, "line_no")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the line key and the three extract columns required for ingestion."""
    return read_table(spark, data_dir, EXTRACTS).select(*_LINE_KEY, *EXTRACTS.header)


def parse_local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw day field and the parsed date for each extract line."""
    return read_table(spark, data_dir, EXTRACTS).select(
        *_LINE_KEY, "den", parse_date("den").alias(DAY_COL)
    )


def extract_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's earliest day and row count, which determine the hours it covers."""
    return (
        parse_local_date(spark, data_dir)
        .groupBy(*revisions.FILE_KEY)
        .agg(F.min(DAY_COL).alias("first_day"), count("*").alias("n_rows"))
    )


def revision_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each extract file with the revision derived from its file name."""
    files = read_table(spark, data_dir, EXTRACTS).select(*revisions.FILE_KEY).distinct()
    return files.withColumn("revision", identity.revision_label("file_name"))


def unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all measure columns to long format, dropping null and non-numeric values."""
    parsed = revisions.parse_measures(
        read_table(spark, data_dir, EXTRACTS), ALL_MEASURES
    )
    columns = [measure.source_id for measure in ALL_MEASURES]
    return reshape.unpivot_non_null(
        parsed, [ZONE_COL, "revision", TIME_COL], columns, "source_id"
    )


def measure_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the series name and unit to the unpivoted measure values."""
    labels = identity.measure_labels("source_id", ALL_MEASURES)
    return unpivot_measures(spark, data_dir).withColumns(labels)


def series_id_md5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series ids for all measures, along with the fields hashed to produce them."""
    catalog = revisions.build_catalog(
        read_table(spark, data_dir, EXTRACTS), ALL_MEASURES
    )
    return catalog.select("id", *identity.ID_FIELDS)


def join_series_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the unpivoted measure values to the catalog to look up their series ids."""
    join_keys = [ZONE_COL, "source_id", "type"]
    catalog = revisions.build_catalog(
        read_table(spark, data_dir, EXTRACTS), ALL_MEASURES
    )
    values = unpivot_measures(spark, data_dir).withColumnRenamed("revision", "type")
    joined = join_lookup(
        values,
        catalog.select(*join_keys, "id"),
        join_keys,
        spread_by=TIME_COL,
        how="left",
    )
    return joined.select("id", TIME_COL, "value")


def normalize_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision's values in long format, with all catalog fields of their series."""
    values = unpivot_measures(spark, data_dir).withColumnRenamed("revision", "type")
    enriched = revisions.with_catalog_fields(values, ALL_MEASURES)
    return enriched.select(*MARKET.catalog.columns, TIME_COL, "value")


def join_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the system imbalance to one column per revision, keeping hours from any revision."""
    return revisions.pivot_revisions(read_table(spark, data_dir, EXTRACTS)).drop(
        "source_id"
    )


def coalesce_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest system imbalance for each hour, or null if no revision has a value."""
    hours = revisions.with_current_revision(join_revisions(spark, data_dir))
    return hours.select(*ZONE_HOUR_KEY, "value_current")


def union_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all revisions and the current series in long format, as ingestion would store them."""
    return revisions.to_observations(
        revisions.reconcile_revisions(read_table(spark, data_dir, EXTRACTS))
    )


def sort_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all revisions and the current series, sorted by delivery time."""
    return union_revisions(spark, data_dir).orderBy(TIME_COL, ZONE_COL, "type")


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stored system imbalance by type and lowercase the column names."""
    views = Views(spark, data_dir)
    labelled = views.labelled(
        MARKET, [ZONE_COL, "type"], views.series(MARKET, {"name": [SYSTEM_IMBALANCE]})
    )
    pivoted = reshape.pivot_max(labelled, ZONE_HOUR_KEY, "type", [*REVISIONS, CURRENT])
    return reshape.lowercase_columns(pivoted)
