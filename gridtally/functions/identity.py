"""Column expressions that derive series labels and ids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, md5

from gridtally.functions.literals import map_lookup
from gridtally.vocabulary import REVISION_FILES, ROLE_BY_SERIES_NAME, Measure

# The catalog fields that identify a market series, in hashing order.
ID_FIELDS = (
    "name",
    "balance_zone",
    "subzone",
    "class",
    "type",
    "source",
    "granularity",
)


def series_id() -> Column:
    """Return a deterministic hash of `ID_FIELDS`. Empty and null fields hash identically."""
    return md5(concat_ws("", *ID_FIELDS))


def revision_label(
    file_name: Column | str, revision_by_file: Mapping[str, str] = REVISION_FILES
) -> Column:
    """Map an extract file name to its revision; unknown names pass through unchanged."""
    return coalesce(map_lookup(file_name, revision_by_file), file_name)


def measure_labels(
    source_id: Column | str, measures: Sequence[Measure]
) -> dict[str, Column]:
    """Look up the series `name` and `unit` for an extract column."""
    return {
        "name": map_lookup(
            source_id, {measure.source_id: measure.name for measure in measures}
        ),
        "unit": map_lookup(
            source_id, {measure.source_id: measure.unit for measure in measures}
        ),
    }


def role_from_name(name: Column | str = "name") -> Column:
    """Map a series name to its settlement input role; unknown names pass through unchanged."""
    return coalesce(map_lookup(name, ROLE_BY_SERIES_NAME), name)
