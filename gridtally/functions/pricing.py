"""Dual-price settlement expressions for rows with the system imbalance and both prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, when

from gridtally.functions.literals import as_column
from gridtally.vocabulary import (
    AMOUNT_DECIMALS,
    LONG_LEG,
    SEGMENT_PNL_COLUMNS,
    SHORT_LEG,
    SYSTEM_IMBALANCE,
)


def dual_price(quantity: Column | str) -> Column:
    """Return the imbalance price if the quantity's sign matches the system's, else the counter price.

    Zero counts as a separate sign: in a balanced system every deviation gets the counter price.
    """
    matches_system_sign = signum(quantity) == signum(SYSTEM_IMBALANCE)
    return when(matches_system_sign, col("imbalance")).otherwise(
        col("counter_imbalance")
    )


def settled_amount(quantity: Column | str) -> Column:
    """Multiply a signed quantity by its dual price, normalizing negative zero."""
    return as_column(quantity) * dual_price(quantity) + 0.0


def deviation(segment: str) -> Column:
    """Return forecast minus metered volume, for production and consumption alike."""
    return col(f"vspot_{segment}") - col(f"metering_{segment}")


def signed_short_leg() -> Column:
    """Negate the short leg, which is stored unsigned but settles as a negative quantity."""
    return 0.0 - col(SHORT_LEG)


def net_imbalance() -> Column:
    """Return the long leg plus the signed short leg."""
    return col(LONG_LEG) + col(SHORT_LEG)


def portfolio_amount() -> Column:
    """Sum the separately priced legs; this is not the net imbalance times a single price."""
    return settled_amount(LONG_LEG) + settled_amount(SHORT_LEG)


def segments_amount() -> Column:
    """Sum the P&L of the three segments."""
    return sum(col(name) for name in SEGMENT_PNL_COLUMNS)


def imbalance_side(quantity: Column | str) -> Column:
    """Classify a quantity as `long` (positive), `short` (negative) or `balanced` (zero)."""
    quantity = as_column(quantity)
    return (
        when(quantity > 0, "long")
        .when(quantity < 0, "short")
        .when(quantity == 0, "balanced")
    )


def round_for_comparison(amount: Column | str) -> Column:
    """Round off floating-point noise. Use only for ordering and threshold checks."""
    return F.round(amount, AMOUNT_DECIMALS)
