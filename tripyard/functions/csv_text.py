"""CSV field parsing with RFC 4180 quoting.

A quote is special only at the start of a field, so ``5" nail`` is literal text. Backslashes are
never escape characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,]*+'
_ENDS_INSIDE_QUOTES = rf"^(?:{_FIELD},)*+{_OPEN_QUOTED_FIELD}\z"
_FIELD_AND_COMMA = rf'\G((?:{_OPEN_QUOTED_FIELD}")?+[^,]*+),'


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends in an unterminated quoted field."""
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Records without quotes take a fast path."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.regexp_replace(field, r'(?s)^"(.*)"', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_field_values(record: Column) -> Column:
    """Parse a record into unquoted field values.

    Spark evaluates lambdas without code generation, so only records with quotes use ``transform``.
    """
    values = F.transform(split_fields(record), unquoted)
    return F.when(record.contains('"'), values).otherwise(F.split(record, ","))
