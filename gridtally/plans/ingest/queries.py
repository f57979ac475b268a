"""Ingestion of the revision extracts and queries over the revisions."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtally.functions.identity import measure_labels
from gridtally.operators import revisions
from gridtally.operators.skew import join_lookup
from gridtally.session import checkpoint, new_scratch_path, run_concurrently
from gridtally.sources.csv_tables import (
    csv_path,
    read_csv,
    read_series_csv,
    write_csv,
    write_series_csv,
)
from gridtally.sources.inputs import read_table
from gridtally.sources.layouts import EXTRACTS, MARKET
from gridtally.vocabulary import (
    ALL_MEASURES,
    CURRENT,
    DAY_COL,
    REVISION_FILES,
    SYSTEM_MEASURE,
    TIME_COL,
    ZONE_COL,
    Measure,
)


def hourly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract row with its revision, stated day and position-derived delivery hour."""
    indexed = revisions.index_hours(read_table(spark, data_dir, EXTRACTS))
    return indexed.select(
        *revisions.FILE_KEY, "line_no", "revision", DAY_COL, "position", TIME_COL
    )


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog of system imbalance series from the extracts."""
    return revisions.build_catalog(read_table(spark, data_dir, EXTRACTS))


def current_revision(
    spark: SparkSession, data_dir: str, files: Mapping[str, str] = REVISION_FILES
) -> DataFrame:
    """Return all system imbalance revisions and the latest value for each zone and hour.

    `files` maps file names to revision labels, oldest first.
    """
    return revisions.reconcile_revisions(
        read_table(spark, data_dir, EXTRACTS), files=files
    ).drop("source_id")


def current_all_measures(
    spark: SparkSession, data_dir: str, measures: Sequence[Measure] = ALL_MEASURES
) -> DataFrame:
    """Return the latest value of each measure.

    Measures for the same hour may come from different revisions.
    """
    return (
        revisions.reconcile_revisions(read_table(spark, data_dir, EXTRACTS), measures)
        .filter(col("revision").isNotNull())
        .withColumns(
            {**measure_labels("source_id", measures), "value": col("value_current")}
        )
        .select(*revisions.MEASURE_HOUR_KEY, "name", "unit", "value", "revision")
    )


def revision_drift(
    spark: SparkSession, data_dir: str, files: Mapping[str, str] = REVISION_FILES
) -> DataFrame:
    """Compute system imbalance drift and count sign flips between each pair of revisions."""
    revision_pairs = list(combinations(files.values(), 2))
    return revisions.compute_revision_drift(
        current_revision(spark, data_dir, files), revision_pairs
    )


def write_market_tables(
    extracts: DataFrame,
    folder: str,
    measures: Sequence[Measure] = (SYSTEM_MEASURE,),
    files: Mapping[str, str] = REVISION_FILES,
    compression: str = "none",
) -> None:
    """Write the market catalog and observations as the CSV tables that settlement reads.

    The first revision overwrites existing output and the rest are appended, so an interrupted
    run can be recovered by rerunning it. `compression` applies only to the observations.
    """
    first_revision, *later_revisions = files.values()
    types_by_mode = {
        "overwrite": [first_revision],
        "append": [*later_revisions, CURRENT],
    }

    def write_catalog() -> None:
        catalog = checkpoint(revisions.build_catalog(extracts, measures, files))
        for mode, types in types_by_mode.items():
            series = catalog.filter(col("type").isin(types))
            write_csv(series, csv_path(folder, MARKET.catalog), MARKET.catalog, mode)

    def write_observations() -> None:
        reconciled = checkpoint(
            revisions.reconcile_revisions(extracts, measures, files)
        )
        path = csv_path(folder, MARKET.observations)
        for mode, types in types_by_mode.items():
            observations = revisions.to_observations(reconciled, measures, types)
            write_series_csv(
                observations, path, MARKET, mode, repeats=False, compression=compression
            )

    run_concurrently(write_catalog, write_observations)


def read_market_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the two tables written by `write_market_tables`, keyed by table name."""
    layout = MARKET.observations
    observations = read_csv(spark, csv_path(folder, layout), layout, multi_line=False)
    return {
        MARKET.catalog.name: _read_catalog(spark, folder),
        layout.name: observations,
    }


def _read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read the market catalog.

    Every series has a zone, so a blank zone field represents an empty string rather than null.
    """
    return read_csv(spark, csv_path(folder, MARKET.catalog), MARKET.catalog).fillna(
        "", ZONE_COL
    )


def ingest_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measures: Sequence[Measure] = (SYSTEM_MEASURE,),
    files: Mapping[str, str] = REVISION_FILES,
) -> DataFrame:
    """Write all revisions and the current series, then read back the stored observations."""
    output_dir = output_dir or new_scratch_path(spark, "market")
    write_market_tables(
        read_table(spark, data_dir, EXTRACTS), output_dir, measures, files
    )
    catalog = _read_catalog(spark, output_dir)
    values = read_series_csv(spark, csv_path(output_dir, MARKET.observations), MARKET)
    joined = join_lookup(
        values, catalog.select("id", ZONE_COL, "type"), ["id"], spread_by=TIME_COL
    )
    return joined.select(ZONE_COL, "type", TIME_COL, "id", "value")
