"""Parse and serialize CSV text in a column without the schema that `from_csv` and `to_csv` need."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# An opening quote only counts at the start of a field, and an unclosed one extends to the end of
# the text. Possessive quantifiers keep matching linear and avoid JVM stack overflows.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\A\uFEFF|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_OPEN_QUOTE = rf'\A(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES}\z'


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, skipping a byte-order mark and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def leaves_quote_open(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, making it multiline."""
    return line.contains('"') & line.rlike(_OPEN_QUOTE)


def split_fields(record: Column) -> Column:
    """Split a record into fields, unquoting them but preserving whitespace."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    unquoted = transform(fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def needs_quotes(text: Column) -> Column:
    """Check whether `text` contains a comma, a quote or a line break."""
    return reduce(or_, map(text.contains, ',"\n\r'))


def csv_field(cell: Column) -> Column:
    """Serialize a cell as a CSV field, quoting only if needed. Null becomes an empty string."""
    quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(cell.isNull(), "").when(needs_quotes(cell), quoted).otherwise(cell)


def csv_record(cells: Column) -> Column:
    """Serialize cells as one CSV record, without a line terminator."""
    return array_join(transform(cells, csv_field), ",")


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    trailing = regexp_extract(field, pattern, 2)
    return when(field.startswith('"'), concat(unescaped, trailing)).otherwise(field)
