"""Convert the market operator's revision extracts into catalogued series.

Every line of an extract has a day and an hour, but its timestamp is derived from row position: the
n-th row is delivered n-1 elapsed hours after midnight on the first day. This handles 23- and 25-hour
DST days correctly, but also means that one missing line shifts all subsequent timestamps.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    signum,
    struct,
    when,
)

from gridtally.functions.cells import parse_date, parse_number
from gridtally.functions.identity import measure_labels, revision_label, series_id
from gridtally.functions.local_time import add_hours, local_midnight, month_end
from gridtally.operators.reshape import with_columns_no_inline, stack
from gridtally.operators.skew import with_row_number
from gridtally.sources.layouts import MARKET
from gridtally.vocabulary import (
    CURRENT,
    DAY_COL,
    MONTH_COL,
    REVISION_FILES,
    REVISIONS,
    SYSTEM_MEASURE,
    TIME_COL,
    ZONE_COL,
    Measure,
)

FILE_KEY = (ZONE_COL, "file_name")
MEASURE_HOUR_KEY = (ZONE_COL, "source_id", TIME_COL)


def hour_at_position(first_day: Column | str, position_col: str = "position") -> Column:
    """Return a row's delivery timestamp from its 1-based position in the file."""
    return add_hours(local_midnight(first_day), col(position_col) - 1)


def index_hours(
    extracts: DataFrame, files: Mapping[str, str] = REVISION_FILES
) -> DataFrame:
    """Add each row's `revision`, reported `delivery_day`, `position` and `delivery_start`.

    Rows with an invalid day or value still get a timestamp. If a file has no parseable day, all
    its timestamps are null.
    """
    with_day = extracts.withColumn(DAY_COL, parse_date("den"))
    return with_row_number(
        with_day, FILE_KEY, "line_no", minima={"first_day": DAY_COL}
    ).withColumns(
        {
            "revision": revision_label("file_name", files),
            TIME_COL: hour_at_position("first_day"),
        }
    )


def parse_measures(
    extracts: DataFrame,
    measures: Sequence[Measure] = (SYSTEM_MEASURE,),
    files: Mapping[str, str] = REVISION_FILES,
) -> DataFrame:
    """Parse each measure as a number, keeping only rows from `files` that have a timestamp."""
    indexed = index_hours(extracts.filter(col("file_name").isin(*files)), files)
    parsed_cols = {
        measure.source_id: parse_number(measure.source_id) for measure in measures
    }
    timestamped = indexed.filter(col(TIME_COL).isNotNull()).select(
        ZONE_COL, "revision", TIME_COL, *parsed_cols
    )
    return with_columns_no_inline(timestamped, parsed_cols)


def value_column(revision: str) -> str:
    """Return the name of a revision's value column in the output of `pivot_revisions`."""
    return f"value_{revision.lower()}"


def pivot_revisions(
    extracts: DataFrame,
    measures: Sequence[Measure] = (SYSTEM_MEASURE,),
    files: Mapping[str, str] = REVISION_FILES,
) -> DataFrame:
    """Pivot to one row per zone, measure and hour present in any file, with a column per revision.

    This is equivalent to a full outer join of the revisions, but needs one shuffle regardless of
    their number. All measures of an hour are aggregated in one group, then exploded into rows.
    """

    def build_revision_struct(source_id: str) -> Column:
        values = [
            F.max(when(col("revision") == label, col(source_id))).alias(
                value_column(label)
            )
            for label in files.values()
        ]
        return struct(lit(source_id).alias("source_id"), *values)

    return (
        parse_measures(extracts, measures, files)
        .groupBy(ZONE_COL, TIME_COL)
        .agg(
            array(
                *[build_revision_struct(measure.source_id) for measure in measures]
            ).alias("measures")
        )
        .select(ZONE_COL, TIME_COL, inline("measures"))
        .select(*MEASURE_HOUR_KEY, *map(value_column, files.values()))
    )


def with_current_revision(
    pivoted: DataFrame, revisions: Sequence[str] = REVISIONS
) -> DataFrame:
    """Add `value_current`, the latest non-null value, and the `revision` it comes from."""
    newest_first = {label: col(value_column(label)) for label in reversed(revisions)}
    candidate_labels = [
        when(value.isNotNull(), label) for label, value in newest_first.items()
    ]
    return pivoted.withColumns(
        {
            value_column(CURRENT): coalesce(*newest_first.values()),
            "revision": coalesce(*candidate_labels),
        }
    )


def reconcile_revisions(
    extracts: DataFrame,
    measures: Sequence[Measure] = (SYSTEM_MEASURE,),
    files: Mapping[str, str] = REVISION_FILES,
) -> DataFrame:
    """Pivot all revisions and add the current value. `files` maps file names to labels, oldest first."""
    return with_current_revision(
        pivot_revisions(extracts, measures, files), list(files.values())
    )


def with_catalog_fields(
    df: DataFrame, measures: Sequence[Measure] = (SYSTEM_MEASURE,)
) -> DataFrame:
    """Add all catalog fields to rows that have a zone, a `source_id` and a `type`.

    The series id is derived from these fields, so observations need no join to the catalog.
    """
    fields = {
        **measure_labels("source_id", measures),
        "subzone": col(ZONE_COL),
        "class": lit(""),
        "source": col(ZONE_COL),
        "granularity": lit("H"),
    }
    return df.withColumns(fields).withColumn("id", series_id())


def build_catalog(
    extracts: DataFrame,
    measures: Sequence[Measure] = (SYSTEM_MEASURE,),
    files: Mapping[str, str] = REVISION_FILES,
) -> DataFrame:
    """Build a catalog row per zone, measure and revision with a non-empty file, plus one for `current`."""
    series = (
        extracts.filter(col("file_name").isin(*files))
        .withColumn(
            "type", explode(array(revision_label("file_name", files), lit(CURRENT)))
        )
        .select(ZONE_COL, "type")
        .distinct()
        .withColumn(
            "source_id", explode(lit([measure.source_id for measure in measures]))
        )
    )
    return with_catalog_fields(series, measures).select(*MARKET.catalog.columns)


def to_observations(
    reconciled: DataFrame,
    measures: Sequence[Measure] = (SYSTEM_MEASURE,),
    types: Sequence[str] = (*REVISIONS, CURRENT),
) -> DataFrame:
    """Unpivot the output of `reconcile_revisions` to one row per series and hour with a non-null value."""
    cases = {label: {"value": value_column(label)} for label in types}
    unpivoted = stack(reconciled, MEASURE_HOUR_KEY, "type", cases).filter(
        col("value").isNotNull()
    )
    return with_catalog_fields(unpivoted, measures).select(
        ZONE_COL, "type", TIME_COL, "id", "value"
    )


def compute_revision_drift(
    reconciled: DataFrame,
    revision_pairs: Sequence[tuple[str, str]],
    keys: Sequence[str] = (ZONE_COL,),
) -> DataFrame:
    """Summarize value changes between each (earlier, later) revision pair, per key and month."""
    cases = {
        f"{earlier}_{later}": {
            "earlier": value_column(earlier),
            "later": value_column(later),
        }
        for earlier, later in revision_pairs
    }
    change = col("later") - col("earlier")
    return (
        stack(reconciled, [*keys, month_end().alias(MONTH_COL)], "step", cases)
        .filter(change.isNotNull())
        .groupBy(*keys, MONTH_COL, "step")
        .agg(
            count("*").alias("hours"),
            count_if(change != 0).alias("changed_hours"),
            count_if(signum("earlier") != signum("later")).alias("sign_flips"),
            avg(change).alias("mean_change"),
            avg(F.abs(change)).alias("mean_abs_change"),
            F.max(F.abs(change)).alias("max_abs_change"),
        )
    )
