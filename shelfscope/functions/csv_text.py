"""Parse CSV files stored in a column, each with its own header.

``from_csv`` parses a single record against a fixed schema, so it cannot handle a table of whole files.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    get,
    lit,
    regexp_replace,
    transform,
    when,
)

from shelfscope.functions.binding import ColumnOrName, bind
from shelfscope.functions.matching import constant
from shelfscope.functions.text import (
    extract_all,
    null_if_empty,
    replace,
    trim_whitespace,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'


def csv_records(content: ColumnOrName) -> Column:
    """Split a file into records, header first. Skip empty lines and preserve line breaks inside quotes."""
    return extract_all(
        content, rf"(?:\A\uFEFF)?+(?!\r?\n|\z)({_CELL}(?:,{_CELL})*+)", 1
    )


def csv_cells(record: ColumnOrName) -> Column:
    """Split a record into raw cells for use with :func:`cell_value`."""
    return extract_all(concat(lit(","), record), f",({_CELL})", 1)


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, rf'\A"({_QUOTED_CONTENT})"?', "$1")
    return when(cell.startswith('"'), replace(unquoted, '""', '"')).otherwise(cell)


def column_positions(header: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the zero-based index of each column name in the header, or -1 if it is missing."""

    def find_positions(columns: Column) -> Column:
        requested_names = constant(list(names), "array<string>")
        return transform(
            requested_names,
            lambda name: (array_position(columns, name) - 1).cast("int"),
        )

    return bind(
        coalesce(transform(csv_cells(header), _unquote), array()), find_positions
    )


def cell_value(cells: ColumnOrName, position: Column) -> Column:
    """Return the unquoted, trimmed value at an index from :func:`column_positions`, or null if blank or missing."""
    return when(
        position >= 0, null_if_empty(trim_whitespace(_unquote(get(cells, position))))
    )
