"""Column expressions for splitting CSV text into records and fields and parsing typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Accepted formats for each type. A plain cast is more permissive: it trims
# whitespace and accepts "NaN", "1d" or a date without a time.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
# Common representations of a missing value, in addition to an empty field.
NULL_MARKERS = ("NA", "N/A", "NaN", "NULL", "null")

# Possessive quantifiers keep matching linear in the length of the line.
_QUOTED_FIELD_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)"'


def split_records(content: Column) -> Column:
    """Split file content into records, dropping line terminators. Quoted fields may contain line breaks."""
    field_pattern = rf"(?:{_QUOTED_FIELD_PATTERN}(?=,|\r?\n)|(?:[^,\r\n]++|\r(?!\n))*+)"
    return regexp_extract_all(
        concat(content, lit("\n")),
        lit(rf"\G({field_pattern}(?:,{field_pattern})*+)\r?\n"),
    )


def quote_field(text: Column) -> Column:
    """Format a string as a CSV field, quoting it if needed. Null becomes an empty string."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, removing enclosing quotes and preserving whitespace.

    Quotes that do not enclose a whole field are treated as literal characters.
    """
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    anchored_pattern = rf"\A{_QUOTED_FIELD_PATTERN}\z"
    unquoted = replace(regexp_extract(field, anchored_pattern, 1), lit('""'), lit('"'))
    return when(field.rlike(anchored_pattern), unquoted).otherwise(field)


def parse_strictly(text: Column, type_name: str) -> Column:
    """Parse ``text`` as the given type, returning null unless it is a valid value in the accepted format."""
    if type_name == "string":
        return text
    return when(
        text.rlike(rf"\A{TYPE_PATTERNS[type_name]}\z"), text.try_cast(type_name)
    )


def parse_leniently(text: Column, type_name: str) -> Column:
    """Cast ``text`` to the given type, returning null on failure. Integers may be written as ``7.0``."""
    if type_name in ("int", "bigint"):
        text = regexp_replace(text, r"\.0*\z", "")
    return text.try_cast(type_name)
