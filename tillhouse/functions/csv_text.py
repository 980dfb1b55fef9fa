"""Column expressions for splitting a CSV line into fields.

Spark's CSV parser requires one schema for all rows and is lenient about malformed quoting.
Deliveries have a header per file and their malformed lines must be identified, so they are parsed
here. All regex quantifiers are possessive, so matching takes linear time and constant stack space
on lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import null_if_missing

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# ASCII whitespace trimmed from column names on every ingestion path.
NAME_PADDING = " \t\n\x0b\f\r"


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def strip_carriage_return(col_name: str) -> Column:
    """The line in that column without the carriage return of a CRLF ending."""
    line = F.col(col_name)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    A field must either contain no double quotes or be fully quoted, with inner quotes doubled.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), F.transform(fields, _unquote)
    )


def header_names(header: Column) -> Column:
    """Return a header's trimmed, lowercase column names, or null if its quoting is malformed."""
    fields = split_fields(F.regexp_replace(header, r"\A\x{FEFF}", ""))
    return F.transform(fields, lambda name: F.lower(F.btrim(name, F.lit(NAME_PADDING))))


def header_width(names: Column) -> Column:
    """Return the column count, or null if the header has malformed quoting or duplicate names."""
    return F.when(
        F.array_size(F.array_distinct(names)) == F.array_size(names),
        F.array_size(names),
    )


def reject_reason(n_columns: Column, fields: Column) -> Column:
    """Return a line's rejection reason (``header``, ``quoting`` or ``extra_fields``), or null."""
    return (
        F.when(n_columns.isNull(), "header")
        .when(fields.isNull(), "quoting")
        .when(F.size(fields) > n_columns, "extra_fields")
    )


def find_column_index(names: Column | str, name: Column | str) -> Column:
    """Return the zero-based index of ``name`` in ``names``, or -1 if not found."""
    return F.array_position(names, name).cast("int") - 1


def field_at(fields: Column | str, index: Column) -> Column:
    """Return the field at ``index``, or null if it is out of bounds or a missing-value token."""
    return null_if_missing(F.get(fields, index))
