"""Schemas and CSV dialects for all input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and CSV dialect. Columns are strings unless overridden in `types`.

    `required` lists the columns that must be present. `bookkeeping` lists the columns that are
    not expected in a delivered file.
    """

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    types: Mapping[str, DataType] = field(default_factory=dict)
    bookkeeping: tuple[str, ...] = ()
    separator: str = ","
    decimal_mark: str = ","

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, self.types.get(name, StringType()))
                for name in self.columns
            ]
        )

    @property
    def header(self) -> tuple[str, ...]:
        """The columns required in the header of a delivered file with this layout."""
        return tuple(name for name in self.columns if name not in self.bookkeeping)


@dataclass(frozen=True)
class Domain:
    """A series catalog table and its observations table, joined on `id`."""

    name: str
    catalog: TableLayout
    observations: TableLayout
    time_column: str = "delivery_start"


def _split_column_names(header: str) -> tuple[str, ...]:
    return tuple(header.split())


EXTRACTS = TableLayout(
    "imbalance_extracts",
    columns=_split_column_names(
        "balance_zone file_name line_no den hodina systemova_odchylka_mwh "
        "regulace_plus_mwh regulace_minus_mwh poznamka"
    ),
    required=_split_column_names(
        "balance_zone file_name line_no den hodina systemova_odchylka_mwh"
    ),
    types={"line_no": LongType(), "hodina": IntegerType()},
    bookkeeping=_split_column_names(
        "balance_zone file_name line_no regulace_plus_mwh regulace_minus_mwh poznamka"
    ),
    separator=";",
)

INBOX = TableLayout(
    "inbox_files",
    columns=_split_column_names("file_id kind file_name received_at content"),
    required=_split_column_names("file_id kind file_name received_at content"),
    types={"file_id": LongType(), "received_at": TimestampType()},
)

MARKET = Domain(
    "market",
    catalog=TableLayout(
        "market_data_head",
        columns=_split_column_names(
            "id source_id name balance_zone subzone class type source unit granularity"
        ),
        required=_split_column_names("id name balance_zone type"),
    ),
    observations=TableLayout(
        "market_data_ts",
        columns=_split_column_names("id delivery_start value"),
        required=_split_column_names("id delivery_start value"),
    ),
)

PRICES = Domain(
    "prices",
    catalog=TableLayout(
        "market_prices_head",
        columns=_split_column_names(
            "id source_id name balance_zone source timestamp id_side commodity product_type "
            "tenor currency"
        ),
        required=_split_column_names("id name balance_zone commodity"),
    ),
    observations=TableLayout(
        "market_prices_ts",
        columns=_split_column_names("id delivery_start value"),
        required=_split_column_names("id delivery_start value"),
        decimal_mark=".",
    ),
)

VOLUMES = Domain(
    "portfolio",
    catalog=TableLayout(
        "portfolio_data_head",
        columns=_split_column_names(
            "id source_id name commodity balance_zone distribution_zone type timestamp "
            "granularity unit portfolio_id"
        ),
        required=_split_column_names(
            "id name commodity balance_zone type portfolio_id"
        ),
        types={"portfolio_id": LongType()},
    ),
    observations=TableLayout(
        "portfolio_data_ts",
        columns=_split_column_names("id delivery_datetime value loaded_at"),
        required=_split_column_names("id delivery_datetime value"),
        types={"loaded_at": TimestampType()},
        bookkeeping=("loaded_at",),
        separator=";",
    ),
    time_column="delivery_datetime",
)

DOMAINS = (MARKET, PRICES, VOLUMES)

# The six input tables used for settlement.
SERIES_LAYOUTS = tuple(
    layout for domain in DOMAINS for layout in (domain.catalog, domain.observations)
)

# Supported layouts for delivered files. A file's `kind` is the name of its layout.
DELIVERED_LAYOUTS = (EXTRACTS, *SERIES_LAYOUTS)
