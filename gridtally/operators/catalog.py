"""Select series from a catalog and enrich readings with their catalog labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from gridtally.functions.cells import time_range_prefilter
from gridtally.functions.identity import role_from_name
from gridtally.functions.local_time import TimeRange
from gridtally.operators.readings import (
    pack_daily_arrays,
    to_readings,
    explode_daily_arrays,
)
from gridtally.operators.skew import fits_broadcast, join_lookup
from gridtally.sources.layouts import Domain
from gridtally.vocabulary import PORTFOLIO_KEY, TIME_COL, ZONE_COL

CatalogFilter = Mapping[str, Sequence[str]]

SERIES_COLUMNS = ("domain", "id", "portfolio_id", ZONE_COL, "name", "role")


def filter_catalog(catalog: DataFrame, allowed: CatalogFilter) -> DataFrame:
    """Keep rows that have one of the allowed values in every named column.

    Values must match exactly. An empty filter keeps every row; an empty value list keeps none.
    """
    condition = lit(True)
    for column, values in allowed.items():
        condition &= col(column).isin(list(values))
    return catalog.filter(condition)


def assign_roles(
    catalog: DataFrame, domain: Domain, allowed: CatalogFilter
) -> DataFrame:
    """Add `domain` and `role` to the catalog rows that pass the filter and have a zone."""
    new_columns = {"domain": lit(domain.name), "role": role_from_name()}
    if "portfolio_id" not in domain.catalog.columns:
        new_columns["portfolio_id"] = lit(None).cast("long")
    return (
        filter_catalog(catalog, allowed)
        .filter(col(ZONE_COL).isNotNull())
        .withColumns(new_columns)
    )


def join_labelled_readings(
    observations: DataFrame,
    domain: Domain,
    series: DataFrame,
    labels: Sequence[str],
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Return the readings of the given series, once per distinct combination of their `labels`.

    The catalog is joined first, so raw values of other series are never parsed.
    """
    if time_range:
        observations = observations.filter(
            time_range_prefilter(domain.time_column, time_range)
        )
    joined = join_lookup(
        observations, _build_label_lookup(series, labels), ["id"], domain.time_column
    )
    return to_readings(joined, domain, time_range)


def is_broadcastable(series: DataFrame, labels: Sequence[str]) -> bool:
    """Return whether the lookup of series ids and `labels` is small enough to broadcast."""
    return fits_broadcast(_build_label_lookup(series, labels))


def join_labelled_days(
    observations: DataFrame,
    domain: Domain,
    series: DataFrame,
    labels: Sequence[str],
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Return the `pack_daily_arrays` rows of the given series, joined to their `labels`.

    Readings are aggregated before any shuffle, which also reduces skew from high-volume series.
    """
    days = pack_daily_arrays(to_readings(observations, domain, time_range), ["id"])
    return days.join(_build_label_lookup(series, labels), "id")


def join_labelled_values(
    observations: DataFrame,
    domain: Domain,
    series: DataFrame,
    labels: Sequence[str],
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Return `labels`, timestamp and value, for callers that then take the maximum value.

    Smaller readings for the same series and timestamp may already be dropped. This allows a cheaper
    plan when the catalog is too large to broadcast: it is joined to daily arrays instead. These are
    repartitioned by portfolio and day before being exploded, so the downstream pivot can aggregate
    them within each partition.
    """
    if is_broadcastable(series, labels):
        joined = observations.join(broadcast(_build_label_lookup(series, labels)), "id")
        values = to_readings(joined, domain, time_range)
    else:
        days = join_labelled_days(observations, domain, series, labels, time_range)
        partition_keys = [name for name in PORTFOLIO_KEY if name in labels]
        values = explode_daily_arrays(days.repartition(*partition_keys, "day_start"))
    return values.select(*labels, TIME_COL, "value")


def _build_label_lookup(series: DataFrame, labels: Sequence[str]) -> DataFrame:
    return series.select("id", *labels).distinct()
