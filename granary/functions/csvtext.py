"""Parsing CSV text held in columns, with native regular expressions.

Upload batches arrive as one header string and one data-line string per row, each
upload with its own column order. A field is either double-quoted (commas and doubled
quotes allowed inside) or runs to the next comma; the look-behind anchors every field
after the first at the comma that precedes it, so empty fields are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = '(?:^|(?<=,))("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, F.regexp_replace(
        F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Array of the fields of one CSV line (quotes removed, trailing CR dropped)."""
    clean = F.regexp_replace(line, "\r$", "")
    return F.transform(F.regexp_extract_all(clean, F.lit(_FIELD), 1), _unquote)


def csv_header(header: Column) -> Column:
    """Array of trimmed column names of a header, byte-order mark removed."""
    clean = F.regexp_replace(F.regexp_replace(header, "^\\x{FEFF}", ""), "\r$", "")
    return F.transform(csv_fields(clean), lambda c: F.trim(c))


def field(names: Column, values: Column, name: str | Column) -> Column:
    """The value of column ``name`` in a parsed line; NULL when the header lacks it
    or the line is short."""
    pos = F.array_position(names, F.lit(name) if isinstance(name, str) else name)
    return F.when(pos > 0, F.try_element_at(values, pos.cast("int")))


def has_field(names: Column, name: str | Column) -> Column:
    return F.array_contains(names, F.lit(name) if isinstance(name, str) else name)
