"""Queries that detect data quality issues in the inputs and their impact on settlement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridtally.functions.local_time import Instant
from gridtally.operators import extract_checks, meters, series_checks, sketches
from gridtally.operators.reshape import union_all
from gridtally.operators.revisions import index_hours
from gridtally.plans.views import DEFAULT_AS_OF, Views
from gridtally.session import new_scratch_path
from gridtally.sources.inputs import read_table
from gridtally.sources.layouts import DOMAINS, EXTRACTS, PRICES, VOLUMES
from gridtally.sources.tables import Table
from gridtally.vocabulary import PORTFOLIO_KEY, REVISIONS

# Tenor of price series with one value per day.
DAILY_TENOR = "P1D"


def _load_meter_values(
    spark: SparkSession, data_dir: str, as_of: Instant | None
) -> DataFrame:
    return meters.unpivot_meter_values(
        Views(spark, data_dir, as_of).volume_hours(meters.METER_ROLES)
    )


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract file's extent, invalid values and row alignment with the stated days."""
    return extract_checks.summarize_files(
        index_hours(read_table(spark, data_dir, EXTRACTS))
    )


def extract_drift_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of extract rows shifted to wrong hours by missing, duplicate or swapped lines."""
    return extract_checks.find_shifted_runs(
        index_hours(read_table(spark, data_dir, EXTRACTS))
    )


def quarantine_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid and suspect rows to `quarantined_observations`, partitioned by reason."""
    output_dir = output_dir or new_scratch_path(spark, "quarantine")
    views = Views(spark, data_dir)
    catalog_ids = union_all(
        views.table(domain.catalog).select(lit(domain.name).alias("domain"), "id")
        for domain in DOMAINS
    )
    suspect_rows = series_checks.find_suspect_rows(views.cells(*DOMAINS), catalog_ids)
    return (
        Table(spark, output_dir, "quarantined_observations", ["reason"])
        .replace(suspect_rows)
        .read()
    )


def validate_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each portfolio's eleven required series for absence, ambiguity and unexpected units."""
    views = Views(spark, data_dir)
    series = union_all(views.series(domain) for domain in DOMAINS)
    return series_checks.compute_role_coverage(views.table(VOLUMES.catalog), series)


def stale_current_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours where a portfolio's current series differs from its latest revision."""
    views = Views(spark, data_dir)
    catalog_filter = {
        "commodity": ["EE"],
        "type": [*REVISIONS, series_checks.CURRENT_VOLUME_TYPE],
    }
    series = series_checks.filter_series_with_revisions(
        views.series(VOLUMES, catalog_filter)
    )
    labelled = views.labelled(VOLUMES, [*PORTFOLIO_KEY, "name", "type"], series)
    return series_checks.find_stale_current_values(labelled)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours where a portfolio series has conflicting values."""
    return series_checks.find_value_conflicts(Views(spark, data_dir).readings(VOLUMES))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing hours within each series, excluding daily price series."""
    views = Views(spark, data_dir)
    daily_series = views.table(PRICES.catalog).filter(col("tenor") == DAILY_TENOR)
    return series_checks.find_gaps(views.readings(*DOMAINS)).join(
        daily_series.withColumn("domain", lit(PRICES.name)),
        ["domain", "id"],
        "left_anti",
    )


def daily_completeness(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Compare actual and expected hour counts for each portfolio and day."""
    views = Views(spark, data_dir, as_of)
    return series_checks.compute_daily_completeness(
        views.volume_hours(), views.series(VOLUMES)
    )


def settlement_coverage(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Report, per month, the hours settlement drops and the volumes it settles against zero."""
    views = Views(spark, data_dir, as_of)
    return series_checks.coverage(views.volume_hours(), views.zone_hours(views.window))


def meter_flatlines(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Find meters that report the same non-zero volume for four or more consecutive hours."""
    return meters.detect_flatlines(_load_meter_values(spark, data_dir, as_of))


def meter_outliers(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Find metered volumes that are outliers for their meter and time of day."""
    return meters.detect_outliers(_load_meter_values(spark, data_dir, as_of))


def fill_meter_gaps(
    spark: SparkSession, data_dir: str, as_of: Instant | None = DEFAULT_AS_OF
) -> DataFrame:
    """Interpolate short meter gaps, which settlement would otherwise treat as zero volume."""
    return meters.interpolate_gaps(_load_meter_values(spark, data_dir, as_of))


def approx_series_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct series and series-hour counts from sketches written to `daily_arrivals`."""
    daily_sketches = sketches.daily_arrivals(Views(spark, data_dir).readings(VOLUMES))
    table = Table(
        spark, output_dir or new_scratch_path(spark, "arrivals"), "daily_arrivals"
    )
    return sketches.estimate_distinct_arrivals(table.replace(daily_sketches).read())


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: series that account for more than 1% of a month's observations."""
    return sketches.find_heavy_hitter_series(
        read_table(spark, data_dir, VOLUMES.observations)
    )
