"""Column names, keys and constants of the settlement domain.

Czech identifiers match the spelling in the source systems; see the glossary in the README.
"""

from typing import NamedTuple

# All balance zones use this time zone for local days, months and hours.
TIME_ZONE = "Europe/Prague"

TIME_COL = "delivery_start"
DAY_COL = "delivery_day"
MONTH_COL = "month_end"
ZONE_COL = "balance_zone"

# A portfolio that trades in two zones is settled separately in each.
PORTFOLIO_KEY = ("portfolio_id", ZONE_COL)
PORTFOLIO_HOUR_KEY = (*PORTFOLIO_KEY, TIME_COL)
PORTFOLIO_MONTH_KEY = (*PORTFOLIO_KEY, MONTH_COL)
PORTFOLIO_SEGMENT_KEY = (*PORTFOLIO_KEY, "segment")
ZONE_HOUR_KEY = (ZONE_COL, TIME_COL)
SERIES_HOUR_KEY = ("domain", "id", TIME_COL)

SEGMENTS = ("b2b", "b2c", "prod")

SYSTEM_IMBALANCE = "system_imbalance"
LONG_LEG = "kladna_odchylka_mnozstvi"
SHORT_LEG = "zaporna_odchylka_mnozstvi"
NET_IMBALANCE = "odchylka_mnozstvi"

# The eleven settlement inputs, in the column order of the hourly result.
ZONE_ROLES = (SYSTEM_IMBALANCE, "counter_imbalance", "imbalance")
VOLUME_ROLES = (
    LONG_LEG,
    "metering_b2b",
    "metering_b2c",
    "vspot_b2b",
    "vspot_prod",
    "vspot_b2c",
    "metering_prod",
    SHORT_LEG,
)

PORTFOLIO_PNL = "pnl_balancing_portfolio"
SEGMENT_PNL_COLUMNS = tuple(f"pnl_balancing_{segment}" for segment in SEGMENTS)
PNL_COLUMNS = (*SEGMENT_PNL_COLUMNS, PORTFOLIO_PNL)

# Quantity column for each P&L result: a segment's deviation, or the portfolio's net imbalance.
QUANTITY_COLUMN_BY_SEGMENT = {
    **{segment: f"deviation_{segment}" for segment in SEGMENTS},
    "portfolio": NET_IMBALANCE,
}

# Catalog filters that select the series used in settlement: allowed values by domain and column.
SERIES_FILTERS = {
    "market": {"type": ["current"], "name": [SYSTEM_IMBALANCE]},
    "prices": {"commodity": ["EE"], "name": ["imbalance", "counter_imbalance"]},
    "portfolio": {
        "commodity": ["EE"],
        "type": ["Aktualni", "prediction"],
        "name": [
            "spotreba_a+b+ztraty",
            "vspot_b2b",
            "spotreba_c",
            "vspot_b2c",
            "vyroba_a+b+c",
            "vspot_b2b_prod",
            LONG_LEG,
            SHORT_LEG,
        ],
    },
}

# Series whose role in settlement differs from their catalog name.
ROLE_BY_SERIES_NAME = {
    "spotreba_a+b+ztraty": "metering_b2b",
    "spotreba_c": "metering_b2c",
    "vyroba_a+b+c": "metering_prod",
    "vspot_b2b_prod": "vspot_prod",
}

# The market operator's extract files and their revision labels, oldest first.
REVISION_FILES = {
    "odchylky_v0.csv": "V0",
    "odchylky_v1.csv": "V1",
    "odchylky_v2.csv": "V2",
}
REVISIONS = tuple(REVISION_FILES.values())
CURRENT = "current"


class Measure(NamedTuple):
    """Maps a numeric extract column to its output series."""

    source_id: str
    name: str
    unit: str


SYSTEM_MEASURE = Measure("systemova_odchylka_mwh", SYSTEM_IMBALANCE, "Mwh")
ALL_MEASURES = (
    SYSTEM_MEASURE,
    Measure("regulace_plus_mwh", "regulation_up", "Mwh"),
    Measure("regulace_minus_mwh", "regulation_down", "Mwh"),
)

# Decimal places used when comparing amounts. Amounts in results are never rounded.
AMOUNT_DECIMALS = 6
