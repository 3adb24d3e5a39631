"""Column expressions that parse the full text of a CSV file into records and cells.

Spark's CSV reader maps columns by position and validates each row independently. Whole-file
parsing is needed when schemas differ between files and one malformed row invalidates its file.
The regexes use possessive quantifiers, so matching takes linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
# An opening quote is only recognized at the start of a cell. If unclosed, it consumes the rest of the file.
_QUOTED = rf'"{_QUOTED_CONTENT}"?+'
_RECORD = rf'(?:{_QUOTED})?+(?:[^"\r\n]++|(?<=,){_QUOTED}|"|\r(?!\n))*+'
_CELL = rf"(?:{_QUOTED})?+[^,]*+"
_CLOSED_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'

_QUOTED_CONTENT_NON_POSSESSIVE = r'(?:[^"]|"")*'
_AFTER_QUOTES = r'(?:[^",][^,]*)?'
_UNCLOSED_RECORD = rf'(?:(?:"{_QUOTED_CONTENT_NON_POSSESSIVE}")?{_AFTER_QUOTES},)*"{_QUOTED_CONTENT_NON_POSSESSIVE}'
# The same grammar for Arrow's regex engine. Both patterns match a line that ends inside quotes:
# the first if it starts outside quotes, the second if it starts inside them.
UNCLOSED_QUOTE_PATTERNS = (
    rf"\A{_UNCLOSED_RECORD}\z",
    rf'\A{_QUOTED_CONTENT_NON_POSSESSIVE}(?:"{_AFTER_QUOTES},{_UNCLOSED_RECORD})?\z',
)


def split_records(text: Column) -> Column:
    """Split CSV text into records, header first, skipping blank lines and preserving quoted line breaks."""
    return F.regexp_extract_all(text, F.lit(rf"(?!\r?\n|\z){_RECORD}"), 0)


def first_record(text: Column) -> Column:
    """Return the first record of :func:`split_records`, or null, without parsing the rest."""
    return F.regexp_substr(text, F.lit(rf"(?!\r?\n|\z){_RECORD}"))


def max_cell_count(text: Column | str) -> Column:
    """Return the maximum cell count of any record. Counting delimiters is cheaper than splitting into cells."""
    delimiters = F.regexp_replace(text, rf"(?<![^,\n]){_QUOTED}|[^,\n]++", "")
    return F.length(F.array_max(F.split(delimiters, "\n"))) + 1


def has_unclosed_quote(records: Column) -> Column:
    """Return whether the file ends inside quotes. Only the last record can have an unclosed quote."""
    last_record = F.coalesce(F.try_element_at(records, F.lit(-1)), F.lit(""))
    return ~last_record.rlike(rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z")


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_CELL}),"), 1
    )


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled ones. Text after the closing quote is preserved."""
    quoted_pattern = rf'\A"({_QUOTED_CONTENT})"'
    unescaped = F.replace(
        F.regexp_extract(cell, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    # Few cells are quoted and fewer contain an escaped quote, so the fast paths usually avoid the regexes.
    return (
        F.when(~cell.startswith('"'), cell)
        .when(F.locate('"', cell, 2) == F.length(cell), F.btrim(cell, F.lit('"')))
        .otherwise(F.concat(unescaped, F.regexp_replace(cell, quoted_pattern, "")))
    )
