"""Split CSV text stored in a column into lines and fields.

`from_csv` requires the same column order for all rows and silently repairs malformed quoting.
Delivered files each have their own header, and malformed lines must be reported, not repaired.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from gridtally.functions.literals import as_column

SEPARATORS = (",", ";")


def split_lines(content: Column | str) -> Column:
    """Split file content into non-empty lines, stripping the byte-order mark and line endings."""
    text = as_column(content)
    text = when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def split_fields(line: Column, separator: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    return coalesce(
        *[when(separator == sep, _split_on_separator(line, sep)) for sep in SEPARATORS]
    )


def _split_on_separator(line: Column, separator: str) -> Column:
    # Matches one RFC 4180 field. Possessive quantifiers prevent backtracking on very long lines.
    field = f'(?:"(?:[^"]++|"")*+"|[^"{separator}]*+)'
    is_well_formed = line.rlike(rf"\A{field}(?:{separator}{field})*+\z")
    fields = regexp_extract_all(
        concat(line, lit(separator)), lit(f"({field}){separator}")
    )
    unquoted = transform(fields, _unquote)
    return when(~line.contains('"'), split(line, separator)).when(
        is_well_formed, unquoted
    )


def _unquote(field: Column) -> Column:
    inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), inner).otherwise(field)
