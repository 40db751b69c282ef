"""Column expressions for parsing and serializing CSV records (RFC 4180).

Spark's CSV functions require a schema and cannot distinguish missing fields from empty ones, and
its writer rewrites line breaks inside fields. These expressions preserve both field counts and
line breaks.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_TERMINATOR = "\r\n"

# A field is quoted only if it starts with a quote; quotes in an unquoted field are literal.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"[^,]*+|(?!")[^,]*+)'
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_FIELD_AFTER_COMMA = rf',(?:"({_QUOTED_TEXT})"?)?([^,]*+)'


def ends_inside_quotes(text: Column) -> Column:
    """Return whether the text, parsed as the start of a record, has an unclosed quoted field."""
    return text.contains('"') & ~text.rlike(_CLOSED_RECORD)


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted strings."""
    prefixed = F.concat(F.lit(","), record)
    pattern = F.lit(_FIELD_AFTER_COMMA)
    fields = F.zip_with(
        F.regexp_extract_all(prefixed, pattern, 1),
        F.regexp_extract_all(prefixed, pattern, 2),
        lambda quoted, unquoted: F.concat(
            F.replace(quoted, F.lit('""'), F.lit('"')), unquoted
        ),
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def count_fields(record: Column) -> Column:
    """Count the fields ``split_fields`` would return, without splitting quote-free records."""
    match_count = F.regexp_count(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA)
    )
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), match_count).otherwise(comma_count + 1)


def quote_field(text: Column) -> Column:
    """Quote and escape a CSV field only if it contains a comma, quote or line break."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    needs_quoting = (
        text.contains(",")
        | text.contains('"')
        | text.contains("\r")
        | text.contains("\n")
    )
    return F.when(needs_quoting, quoted).otherwise(text)


def join_fields(fields: Iterable[Column]) -> Column:
    """Join already quoted fields into a CSV record, writing nulls as empty fields."""
    return F.concat_ws(",", *(F.coalesce(field, F.lit("")) for field in fields))
