"""Helpers for building small test datasets row by row and inspecting the output."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gridtally.sources.layouts import (
    DELIVERED_LAYOUTS,
    EXTRACTS,
    INBOX,
    MARKET,
    PRICES,
    VOLUMES,
    Domain,
    TableLayout,
)
from gridtally.vocabulary import (
    LONG_LEG,
    ROLE_BY_SERIES_NAME,
    SHORT_LEG,
    SYSTEM_IMBALANCE,
)

PRAGUE = ZoneInfo("Europe/Prague")
HOUR = timedelta(hours=1)

_SERIES_NAME_BY_ROLE = {
    **{role: name for name, role in ROLE_BY_SERIES_NAME.items()},
    "system": SYSTEM_IMBALANCE,
    "counter": "counter_imbalance",
    "long": LONG_LEG,
    "short": SHORT_LEG,
}


def at(text: str) -> datetime:
    """Parse an ISO timestamp into a UTC datetime, assuming Prague time if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return (parsed if parsed.tzinfo else parsed.replace(tzinfo=PRAGUE)).astimezone(UTC)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with timestamps converted to UTC."""
    table = df.select(*columns).orderBy(*columns).toArrow()
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    ]


def snapshot_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def read_rows_written_since(directory: str, snapshot: dict[Path, int]) -> list[dict]:
    """Read the rows of the Parquet files written since `snapshot_file_mtimes` returned `snapshot`."""
    changed_paths = sorted(
        path for path, _ in snapshot_file_mtimes(directory).items() - snapshot.items()
    )
    tables = [
        pq.ParquetFile(path).read()
        for path in changed_paths
        if path.suffix == ".parquet"
    ]
    return [row for table in tables for row in table.to_pylist()]


class Inputs:
    """Builder for the eight input tables, each held as a list of rows."""

    def __init__(self):
        self.rows = {layout.name: [] for layout in (*DELIVERED_LAYOUTS, INBOX)}
        self._listed = set()

    def add(self, layout: TableLayout, **fields) -> "Inputs":
        self.rows[layout.name].append(fields)
        return self

    def series(
        self, domain: Domain, series_id: str, name: str, zone="Z", **overrides
    ) -> "Inputs":
        """Add a catalog row whose defaults pass the settlement filters, unless overridden."""
        series_type = "prediction" if str(name).startswith("vspot") else "Aktualni"
        defaults = {
            "type": "current" if domain is MARKET else series_type,
            "commodity": "EE",
            "portfolio_id": 1,
            "unit": "MWh",
            "currency": "CZK",
        }
        return self.add(
            domain.catalog,
            id=series_id,
            name=name,
            balance_zone=zone,
            **defaults | overrides,
        )

    def observe(
        self, domain: Domain, series_id, time, value, loaded_at=None
    ) -> "Inputs":
        """Add an observation. Datetimes and numbers use the source format; strings are kept as is."""
        if isinstance(time, datetime):
            loaded_at = loaded_at or time
            time = time.astimezone(PRAGUE).isoformat(" ")
        if isinstance(value, int | float):
            value = f"{value:.7f}".replace(".", domain.observations.decimal_mark)
        fields = {domain.time_column: time, "loaded_at": loaded_at or at("2023-01-01")}
        return self.add(domain.observations, id=series_id, value=value, **fields)

    def hour(self, time, zone="Z", portfolio=1, loaded_at=None, **values) -> "Inputs":
        """Add one reading per role at `time`, adding each series to the catalog on first use."""
        time = at(time) if isinstance(time, str) else time
        for role, value in values.items():
            name = _SERIES_NAME_BY_ROLE.get(role, role)
            is_price = name in (
                "imbalance",
                "counter_imbalance",
                "spot_auction",
                "eur_czk",
            )
            domain = (
                MARKET if name == SYSTEM_IMBALANCE else PRICES if is_price else VOLUMES
            )
            series_id = f"{zone}/{portfolio if domain is VOLUMES else ''}/{name}"
            if series_id not in self._listed:
                self._listed.add(series_id)
                overrides = {
                    "portfolio_id": portfolio,
                    "commodity": "FX" if "eur" in name else "EE",
                }
                self.series(domain, series_id, name, zone, **overrides)
            self.observe(domain, series_id, time, value, loaded_at)
        return self

    def extract(self, revision: int, lines: list[tuple], zone="Z") -> "Inputs":
        """Add an extract file from (day, hour, system imbalance) tuples."""
        file_metadata = {"balance_zone": zone, "file_name": f"odchylky_v{revision}.csv"}
        for line_no, fields in enumerate(lines, start=2):
            self.add(
                EXTRACTS,
                **file_metadata,
                line_no=line_no,
                **dict(zip(EXTRACTS.header, fields)),
            )
        return self

    def deliver(
        self, kind: str, content, received_at="2023-05-01", name="delivery.csv"
    ) -> "Inputs":
        """Add an inbox file. File IDs are sequential, starting at 1."""
        file_metadata = {"file_id": len(self.rows[INBOX.name]) + 1, "file_name": name}
        return self.add(
            INBOX,
            **file_metadata,
            kind=kind,
            received_at=at(received_at),
            content=content,
        )

    def write(self, directory: Path) -> str:
        directory.mkdir(parents=True, exist_ok=True)
        for layout in (*DELIVERED_LAYOUTS, INBOX):
            self.write_table(layout, directory / f"{layout.name}.parquet")
        return str(directory)

    def write_table(self, layout: TableLayout, path: Path) -> None:
        schema = to_arrow_schema(layout.schema)
        pq.write_table(pa.Table.from_pylist(self.rows[layout.name], schema), path)
