"""Settle the same hours against different versions of the input data and compare the results."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from gridtally.functions.literals import map_lookup
from gridtally.functions.local_time import local_midnight, month_end
from gridtally.functions.pricing import portfolio_amount, segments_amount
from gridtally.operators.reshape import pivot_max, stack, sum_or_zero, sums
from gridtally.operators.settlement import settle
from gridtally.vocabulary import (
    AMOUNT_DECIMALS,
    LONG_LEG,
    MONTH_COL,
    PNL_COLUMNS,
    PORTFOLIO_KEY,
    PORTFOLIO_HOUR_KEY,
    PORTFOLIO_MONTH_KEY,
    PORTFOLIO_PNL,
    REVISIONS,
    SEGMENT_PNL_COLUMNS,
    SERIES_FILTERS,
    SHORT_LEG,
    SYSTEM_IMBALANCE,
    VOLUME_ROLES,
    ZONE_HOUR_KEY,
    ZONE_ROLES,
)

# The catalog type of forecasts, which are the same under every revision.
FORECAST_TYPE = "prediction"


def revision_filters(revisions: Sequence[str] = REVISIONS) -> dict:
    """Return catalog filters that select the revised series instead of the current ones."""
    return {
        "market": {**SERIES_FILTERS["market"], "type": list(revisions)},
        "prices": {
            **SERIES_FILTERS["prices"],
            "name": list(_revised_price_name_map(revisions)),
        },
        "portfolio": {
            **SERIES_FILTERS["portfolio"],
            "type": [*revisions, FORECAST_TYPE],
        },
    }


def _revised_price_name_map(revisions: Sequence[str]) -> dict[str, tuple[str, str]]:
    """Map each price series name, which has a revision suffix, to its role and revision."""
    roles = SERIES_FILTERS["prices"]["name"]
    return {
        f"{role}_{revision}": (role, revision)
        for role in roles
        for revision in revisions
    }


def label_revised_price_series(
    series: DataFrame, revisions: Sequence[str] = REVISIONS
) -> DataFrame:
    """Add `revision` and the unsuffixed `role` to the price series selected by `revision_filters`."""
    name_parts = map_lookup("name", _revised_price_name_map(revisions), "array<string>")
    return series.withColumns({"role": name_parts[0], "revision": name_parts[1]})


def label_revised_volume_series(series: DataFrame) -> DataFrame:
    """Label measured series with their revision, and replicate forecasts for each revision of the portfolio."""
    id_cols = ["id", *PORTFOLIO_KEY, "role"]
    measured = series.filter(col("type") != FORECAST_TYPE).select(
        *id_cols, col("type").alias("revision"), lit(True).alias("measured")
    )
    forecasts = (
        series.filter(col("type") == FORECAST_TYPE)
        .select(*id_cols, lit(False).alias("measured"))
        .join(
            measured.select(*PORTFOLIO_KEY, "revision").distinct(), list(PORTFOLIO_KEY)
        )
    )
    return measured.unionByName(forecasts)


def revised_hours(volume_readings: DataFrame, zone_readings: DataFrame) -> DataFrame:
    """Compute the hourly settlement independently for each `revision`.

    An hour is included only if the portfolio has a measured reading for it in that revision.
    """
    value = col("value")
    volumes = (
        volume_readings.groupBy(*PORTFOLIO_HOUR_KEY, "revision")
        .agg(
            *[
                F.max(when(col("role") == role, value)).alias(role)
                for role in VOLUME_ROLES
            ],
            F.max("measured").alias("measured"),
        )
        .filter("measured")
    )
    zones = pivot_max(zone_readings, [*ZONE_HOUR_KEY, "revision"], "role", ZONE_ROLES)
    return settle(volumes, zones, extra_keys=["revision"])


def compute_true_ups(
    hourly: DataFrame, revisions: Sequence[str] = REVISIONS
) -> DataFrame:
    """Aggregate `revised_hours` to monthly PnL and add `true_up`, the change from the previous revision."""
    revision_index = map_lookup(
        "revision", {revision: index for index, revision in enumerate(revisions)}, "int"
    )
    previous_window = (
        Window.partitionBy(*PORTFOLIO_MONTH_KEY)
        .orderBy(revision_index)
        .rangeBetween(-1, -1)
    )
    return (
        hourly.groupBy(*PORTFOLIO_KEY, month_end().alias(MONTH_COL), "revision")
        .agg(count("*").alias("hours"), *sums(PNL_COLUMNS))
        .withColumn(
            "true_up", col(PORTFOLIO_PNL) - F.max(PORTFOLIO_PNL).over(previous_window)
        )
    )


def attribute_true_ups(
    hourly: DataFrame, revisions: Sequence[str] = REVISIONS
) -> DataFrame:
    """Decompose each true-up into volume, direction and price effects.

    The later revision's inputs are substituted in order: legs, system imbalance, then prices.
    Hours settled in only one of the two revisions are attributed to `coverage_effect`.
    """
    effect_inputs = {
        "volume_effect": (LONG_LEG, SHORT_LEG),
        "direction_effect": (SYSTEM_IMBALANCE,),
        "price_effect": ("imbalance", "counter_imbalance"),
    }
    input_cols = [name for names in effect_inputs.values() for name in names]

    def max_for_revision(revision: str, name: str) -> Column:
        return F.max(when(col("revision") == revision, col(name))).alias(
            f"{revision}_{name}"
        )

    pivoted = hourly.groupBy(*PORTFOLIO_HOUR_KEY).agg(
        *[
            max_for_revision(revision, name)
            for revision in revisions
            for name in input_cols
        ]
    )
    steps = {
        f"{earlier}_{later}": {name: f"{earlier}_{name}" for name in input_cols}
        | {f"later_{name}": f"{later}_{name}" for name in input_cols}
        for earlier, later in pairwise(revisions)
    }
    stacked = stack(
        pivoted, [*PORTFOLIO_KEY, month_end().alias(MONTH_COL)], "step", steps
    )
    stacked = stacked.withColumns(
        {"earlier": portfolio_amount(), "amount": portfolio_amount()}
    )
    for effect, names in effect_inputs.items():
        stacked = stacked.withColumns(
            {name: col(f"later_{name}") for name in names}
        ).withColumns(
            {effect: portfolio_amount() - col("amount"), "amount": portfolio_amount()}
        )
    is_shared = isnotnull("earlier") & isnotnull("amount")
    delta = zeroifnull("amount") - zeroifnull("earlier")
    return (
        stacked.groupBy(*PORTFOLIO_MONTH_KEY, "step")
        .agg(
            count_if(is_shared).alias("shared_hours"),
            *[
                sum_or_zero(when(is_shared, col(name))).alias(name)
                for name in effect_inputs
            ],
            sum_or_zero(when(~is_shared, delta)).alias("coverage_effect"),
            F.sum(delta).alias("true_up"),
            ((count("earlier") > 0) & (count("amount") > 0)).alias("has_both"),
        )
        .filter("has_both")
        .drop("has_both")
    )


def compare_booked_to_final(
    volume_readings: DataFrame, zones: DataFrame, closing_day: int = 3
) -> DataFrame:
    """Compare monthly PnL from readings loaded before month close (booked) and from all readings (final).

    A month closes at the start of day `closing_day` of the next month. Both views are computed
    in the same aggregation, so the readings are shuffled once.
    """
    loaded_before_close = col("loaded_at") < local_midnight(
        date_add(month_end(), closing_day)
    )
    views = {"final": col("value"), "booked": col("booked_value")}
    pivoted = (
        volume_readings.withColumn(
            "booked_value", when(loaded_before_close, col("value"))
        )
        .groupBy(*PORTFOLIO_HOUR_KEY)
        .agg(
            *[
                F.max(when(col("role") == role, value)).alias(f"{view}_{role}")
                for view, value in views.items()
                for role in VOLUME_ROLES
            ]
        )
    )
    cases = {view: {role: f"{view}_{role}" for role in VOLUME_ROLES} for view in views}
    volumes = stack(pivoted, PORTFOLIO_HOUR_KEY, "view", cases).dropna(
        "all", subset=VOLUME_ROLES
    )
    is_booked = col("view") == "booked"
    return (
        settle(volumes, zones)
        .groupBy(*PORTFOLIO_KEY, month_end().alias(MONTH_COL))
        .agg(
            count_if(is_booked).alias("hours_booked"),
            count_if(~is_booked).alias("hours_final"),
            sum_or_zero(when(is_booked, col(PORTFOLIO_PNL))).alias("pnl_booked"),
            sum_or_zero(when(~is_booked, col(PORTFOLIO_PNL))).alias("pnl_final"),
            sum_or_zero(when(is_booked, segments_amount())).alias("segments_booked"),
            sum_or_zero(when(~is_booked, segments_amount())).alias("segments_final"),
        )
    )


def compute_resettlement_deltas(stored: DataFrame, resettled: DataFrame) -> DataFrame:
    """Compare each portfolio's monthly totals before and after upserting `resettled` hours into `stored`."""

    def select_pnl_struct(hourly: DataFrame, name: str) -> DataFrame:
        return hourly.select(*PORTFOLIO_HOUR_KEY, struct(*PNL_COLUMNS).alias(name))

    before = col("before")
    after = coalesce("resettled", "before")
    max_abs_delta = greatest(
        *[F.abs(after[name] - before[name]) for name in PNL_COLUMNS]
    )
    is_changed = before.isNull() | (max_abs_delta > 10**-AMOUNT_DECIMALS)
    return (
        select_pnl_struct(stored, "before")
        .join(
            select_pnl_struct(resettled, "resettled"), list(PORTFOLIO_HOUR_KEY), "full"
        )
        .groupBy(*PORTFOLIO_KEY, month_end().alias(MONTH_COL))
        .agg(
            count(before).alias("hours_before"),
            count("*").alias("hours_after"),
            count_if(is_changed).alias("changed_hours"),
            sum_or_zero(before[PORTFOLIO_PNL]).alias("pnl_before"),
            sum_or_zero(after[PORTFOLIO_PNL]).alias("pnl_after"),
            sum_or_zero(sum(before[name] for name in SEGMENT_PNL_COLUMNS)).alias(
                "segments_before"
            ),
            sum_or_zero(sum(after[name] for name in SEGMENT_PNL_COLUMNS)).alias(
                "segments_after"
            ),
        )
    )
