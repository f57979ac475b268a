"""Data quality checks for catalog and observation issues that settlement does not report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    getbit,
    isnull,
    lag,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    translate,
    when,
)

from gridtally.functions.literals import map_lookup
from gridtally.functions.local_time import (
    epoch_hour,
    from_epoch_hour,
    hours_in_day,
    local_day,
    month_end,
    is_full_hour,
)
from gridtally.operators.readings import find_duplicate_candidates, rejection_reason
from gridtally.operators.reshape import pivot_max, sum_or_zero
from gridtally.operators.revisions import value_column, with_current_revision
from gridtally.operators.settlement import can_settle, fill_calendar, has_price
from gridtally.operators.sieve import split_by_candidate_keys
from gridtally.operators.skew import join_lookup
from gridtally.vocabulary import (
    CURRENT,
    DAY_COL,
    MONTH_COL,
    PORTFOLIO_KEY,
    REVISIONS,
    SEGMENTS,
    SYSTEM_IMBALANCE,
    TIME_COL,
    VOLUME_ROLES,
    ZONE_COL,
    ZONE_HOUR_KEY,
    ZONE_ROLES,
)

# The catalog type of a portfolio's current measured series.
CURRENT_VOLUME_TYPE = "Aktualni"

_WORD_BITS = 64


def find_suspect_rows(parsed_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct invalid or suspect parsed rows, each with the first matching reason.

    `catalog` lists the `domain` and `id` of every known series.
    """
    keys = ["domain", "id"]
    known_series = catalog.select(*keys).distinct().withColumn("known", lit(True))
    warning_reason = when(col("known").isNull(), "unknown_series").when(
        ~is_full_hour(), "off_hour"
    )
    return (
        join_lookup(parsed_rows, known_series, keys, spread_by="time_text", how="left")
        .withColumn("reason", coalesce(rejection_reason(), warning_reason))
        .filter(col("reason").isNotNull())
        .groupBy(*keys, "time_text", "value_text", "reason")
        .agg(count("*").alias("copies"))
    )


def compute_role_coverage(portfolio_catalog: DataFrame, series: DataFrame) -> DataFrame:
    """Count series ids and unexpected units for each portfolio and each of the eleven roles."""
    is_mwh = translate("unit", "MWH", "mwh") == "mwh"
    has_expected_unit = when(
        col("domain") == "prices", col("currency") == "CZK"
    ).otherwise(is_mwh)
    counts = (
        series.groupBy(*PORTFOLIO_KEY, "role", "id")
        .agg(F.max(~coalesce(has_expected_unit, lit(False))).alias("odd"))
        .groupBy(*PORTFOLIO_KEY, "role")
        .agg(count("*").alias("n_ids"), count_if("odd").alias("odd_unit_ids"))
    )
    portfolios = portfolio_catalog.select(*PORTFOLIO_KEY).dropna().distinct()

    def explode_roles(roles: tuple[str, ...]) -> DataFrame:
        return portfolios.withColumn("role", explode(lit(list(roles))))

    volume_coverage = explode_roles(VOLUME_ROLES).join(
        counts, [*PORTFOLIO_KEY, "role"], "left"
    )
    zone_counts = counts.filter(col("portfolio_id").isNull()).drop("portfolio_id")
    zone_coverage = join_lookup(
        explode_roles(ZONE_ROLES),
        zone_counts,
        [ZONE_COL, "role"],
        "portfolio_id",
        "left",
    )
    n_ids = col("n_ids")
    status = when(n_ids == 0, "absent").when(n_ids == 1, "ok").otherwise("ambiguous")
    return (
        volume_coverage.unionByName(zone_coverage)
        .fillna(0, ["n_ids", "odd_unit_ids"])
        .select(*PORTFOLIO_KEY, "role", n_ids, status.alias("status"), "odd_unit_ids")
    )


def filter_series_with_revisions(series: DataFrame) -> DataFrame:
    """Keep the catalog rows whose portfolio and series name have at least one revision."""
    keys = [*PORTFOLIO_KEY, "name"]
    revised_keys = series.filter(col("type").isin(*REVISIONS)).select(*keys).distinct()
    return series.join(revised_keys, keys, "left_semi")


def find_stale_current_values(labelled_readings: DataFrame) -> DataFrame:
    """Find hours where a portfolio's current value is missing or differs from the latest revision."""
    keys = [*PORTFOLIO_KEY, "name", TIME_COL]
    revision_cols = {revision: value_column(revision) for revision in REVISIONS}
    pivoted = pivot_max(
        labelled_readings,
        keys,
        "type",
        {**revision_cols, CURRENT_VOLUME_TYPE: "current_value"},
    )
    newest_value = col("newest_value")
    current_value = col("current_value")
    return (
        with_current_revision(pivoted)
        .withColumnRenamed(value_column(CURRENT), "newest_value")
        .filter(newest_value.isNotNull() & ~newest_value.eqNullSafe(current_value))
        .select(*keys, "revision", newest_value, current_value)
        .withColumn(
            "finding", when(current_value.isNull(), "absent").otherwise("differs")
        )
    )


def find_value_conflicts(readings: DataFrame) -> DataFrame:
    """Find series hours with conflicting values, and flag those whose maximum is not the latest.

    A first pass finds candidate duplicates, so that the remaining readings are never shuffled.
    """
    keys = ["id", TIME_COL]
    candidates, _ = split_by_candidate_keys(
        readings, find_duplicate_candidates(readings)
    )
    value_counts = candidates.groupBy(*keys, "value").agg(
        count("*").alias("readings"), F.max("loaded_at").alias("loaded_at")
    )
    return (
        value_counts.groupBy(*keys)
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max(struct("loaded_at", "value"))["value"].alias("latest_value"),
        )
        .filter(col("distinct_values") > 1)
        .withColumn("max_is_stale", col("max_value") > col("latest_value"))
    )


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find the ranges of missing full hours between each series' first and last reading.

    Hours are packed into 64-bit bitmaps before the shuffle, and only the hours at the start or
    end of a consecutive run are unpacked and sorted.
    """
    keys = ["domain", "id"]
    bitmaps = (
        readings.filter(is_full_hour())
        .select(*keys, epoch_hour().alias("hour"))
        .groupBy(*keys, floor(col("hour") / _WORD_BITS).alias("word"))
        .agg(expr(f"bit_or(shiftleft(1L, int(hour % {_WORD_BITS})))").alias("present"))
    )
    present_mask, bit = col("present"), col("bit")
    is_run_start = getbit(shiftleft(present_mask, 1), bit) == 0
    is_run_end = getbit(shiftrightunsigned(present_mask, 1), bit) == 0
    run_boundaries = (
        bitmaps.withColumn("bit", explode(sequence(lit(0), lit(_WORD_BITS - 1))))
        .filter((getbit(present_mask, bit) == 1) & (is_run_start | is_run_end))
        .select(
            *keys,
            (col("word") * _WORD_BITS + bit).alias("hour"),
            is_run_start.alias("opens"),
        )
    )
    hour, prev_hour = col("hour"), col("before")
    return (
        run_boundaries.withColumn(
            "before", lag(hour).over(Window.partitionBy(*keys).orderBy(hour))
        )
        .filter(col("opens") & (hour - prev_hour > 1))
        .select(
            *keys,
            from_epoch_hour(prev_hour + 1).alias("gap_start"),
            from_epoch_hour(hour - 1).alias("gap_end"),
            (hour - prev_hour - 1).alias("missing_hours"),
        )
    )


def compute_daily_completeness(volumes: DataFrame, series: DataFrame) -> DataFrame:
    """Compare each portfolio day's hour counts with the expected 23, 24 or 25 hours.

    `full_hours` counts the hours that have a value for every role in the portfolio's catalog.
    """
    role_bits = {role: 1 << index for index, role in enumerate(VOLUME_ROLES)}
    expected_masks = series.groupBy(*PORTFOLIO_KEY).agg(
        bit_or(map_lookup("role", role_bits, "int")).alias("listed")
    )
    present_mask = sum(
        col(role).isNotNull().cast("int") * bit for role, bit in role_bits.items()
    )
    has_all_roles = col("present") == col("listed")
    daily_counts = (
        volumes.filter(is_full_hour())
        .groupBy(
            *PORTFOLIO_KEY, local_day().alias(DAY_COL), present_mask.alias("present")
        )
        .count()
        .join(expected_masks, list(PORTFOLIO_KEY))
        .groupBy(*PORTFOLIO_KEY, DAY_COL)
        .agg(
            F.sum("count").alias("present_hours"),
            F.sum(when(has_all_roles, col("count")).otherwise(0)).alias("full_hours"),
        )
    )
    return fill_calendar(
        daily_counts, DAY_COL, "day", ["present_hours", "full_hours"]
    ).select(
        *PORTFOLIO_KEY,
        DAY_COL,
        hours_in_day(DAY_COL).alias("expected_hours"),
        "present_hours",
        "full_hours",
        (col("full_hours") == hours_in_day(DAY_COL)).alias("is_complete"),
    )


def coverage(volumes: DataFrame, zones: DataFrame) -> DataFrame:
    """Report dropped hours and volume settled against a zero-filled value, per portfolio month."""
    is_market_missing = col(SYSTEM_IMBALANCE).isNull()
    is_any_price_missing = col("imbalance").isNull() | col("counter_imbalance").isNull()

    def sum_unmatched_volume(present_prefix: str, missing_prefix: str):
        unmatched_volume = sum(
            coalesce(
                when(
                    isnull(f"{missing_prefix}_{segment}"),
                    col(f"{present_prefix}_{segment}"),
                ),
                lit(0.0),
            )
            for segment in SEGMENTS
        )
        return sum_or_zero(when(can_settle(), unmatched_volume))

    return (
        volumes.join(zones, list(ZONE_HOUR_KEY), "left")
        .groupBy(*PORTFOLIO_KEY, month_end().alias(MONTH_COL))
        .agg(
            count("*").alias("portfolio_hours"),
            count_if(is_market_missing).alias("no_market_hours"),
            count_if(~is_market_missing & ~has_price()).alias("no_price_hours"),
            count_if(can_settle()).alias("settled_hours"),
            count_if(can_settle() & is_any_price_missing).alias("one_price_hours"),
            sum_unmatched_volume("vspot", "metering").alias("unmetered_mwh"),
            sum_unmatched_volume("metering", "vspot").alias("unforecast_mwh"),
        )
    )
