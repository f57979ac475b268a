"""Chart-ready tables that need no further transformation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
)

from gridtally.functions.local_time import TimeRange, local_day
from gridtally.functions.pricing import round_for_comparison
from gridtally.operators.reshape import stack
from gridtally.vocabulary import (
    MONTH_COL,
    PNL_COLUMNS,
    PORTFOLIO_KEY,
    PORTFOLIO_HOUR_KEY,
    PORTFOLIO_MONTH_KEY,
    QUANTITY_COLUMN_BY_SEGMENT,
    SYSTEM_IMBALANCE,
    TIME_COL,
)

# Each panel shows P&L, the underlying quantity and the market series, in PANEL_UNITS order.
PANELS = {
    preset: (
        f"pnl_balancing_{preset}",
        quantity,
        SYSTEM_IMBALANCE,
        "imbalance",
        "counter_imbalance",
    )
    for preset, quantity in QUANTITY_COLUMN_BY_SEGMENT.items()
}
PANEL_UNITS = ("[CZK]", "[MWh]", "[MWh]", "[CZK/MWH]", "[CZK/MWH]")


def hourly_panels(
    hourly_df: DataFrame,
    time_range: TimeRange,
    panels: Mapping[str, Sequence[str]] = PANELS,
    units: Sequence[str] = PANEL_UNITS,
) -> DataFrame:
    """Unpivot the settled hours in `time_range` to one row per panel series, with its unit."""
    for preset, columns in panels.items():
        if len(columns) != len(units):
            raise ValueError(
                f"Panel {preset} has {len(columns)} series but {len(units)} units"
            )
    point_structs = [
        struct(
            lit(preset).alias("preset"),
            lit(column).alias("series"),
            lit(unit).alias("unit"),
            col(column).alias("value"),
        )
        for preset, columns in panels.items()
        for column, unit in zip(columns, units)
    ]
    return (
        hourly_df.filter(time_range.contains())
        .select(*PORTFOLIO_HOUR_KEY, inline(array(*point_structs)))
        .select(*PORTFOLIO_KEY, "preset", TIME_COL, "series", "unit", "value")
    )


def monthly_bars(monthly_df: DataFrame, column: str) -> DataFrame:
    """Select one of the four monthly P&L columns, labelled by year and month."""
    if column not in PNL_COLUMNS:
        raise ValueError(
            f"Cannot chart {column!r}; choose one of {', '.join(PNL_COLUMNS)}"
        )
    return monthly_df.select(
        *PORTFOLIO_MONTH_KEY,
        date_format(MONTH_COL, "yyyy-MM").alias("month_label"),
        lit(column).alias("series"),
        col(column).alias("value"),
    )


def weekly_extremes(
    hourly_df: DataFrame, columns: Sequence[str] = PANELS["portfolio"]
) -> DataFrame:
    """Downsample each series to its weekly first, last, min and max values for a line chart.

    The series are aggregated in wide format before unpivoting, so hourly rows are sorted only once.
    """
    agg_exprs = {}
    for column in columns:
        point_fields = (TIME_COL, col(column).alias("value"))
        agg_exprs[f"open_{column}"] = min_by(column, TIME_COL)
        agg_exprs[f"close_{column}"] = max_by(column, TIME_COL)
        agg_exprs[f"low_{column}"] = F.min(struct(f"level_{column}", *point_fields))
        agg_exprs[f"high_{column}"] = F.min(
            struct(-col(f"level_{column}"), *point_fields)
        )
    weekly_df = (
        hourly_df.withColumns(
            {f"level_{column}": round_for_comparison(column) for column in columns}
        )
        .groupBy(*PORTFOLIO_KEY, trunc(local_day(), "week").alias("week_start"))
        .agg(
            count("*").alias("hours"),
            *[expr.alias(name) for name, expr in agg_exprs.items()],
        )
    )
    columns_by_series = {
        column: {
            "week_start": "week_start",
            "points": "hours",
            "open_value": f"open_{column}",
            "close_value": f"close_{column}",
            "min_value": f"low_{column}.value",
            "max_value": f"high_{column}.value",
            "min_at": f"low_{column}.{TIME_COL}",
            "max_at": f"high_{column}.{TIME_COL}",
        }
        for column in columns
    }
    return stack(weekly_df, PORTFOLIO_KEY, "series", columns_by_series)
