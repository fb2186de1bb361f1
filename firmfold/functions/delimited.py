"""Parse delimited text stored in a column, such as an uploaded file or a line of a markdown table.

Spark's CSV reader uses a single encoding, delimiter and header for an entire scan; here they vary from
row to row.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# All quantifiers are possessive to avoid backtracking and stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+'

# Windows-1252 differs from Latin-1 only in these bytes; those it leaves undefined map to ''.
_LATIN1_TO_CP1252 = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") for byte in range(0x80, 0xA0)
}


def detect_encoding(content: Column) -> Column:
    """Return the first of 'utf-8', 'cp1252' and 'latin-1' that can decode all of the bytes."""
    undefined_bytes = "".join(
        byte for byte, char in _LATIN1_TO_CP1252.items() if not char
    )
    return (
        F.when(F.is_valid_utf8(content.cast("string")), "utf-8")
        .when(F.decode(content, "ISO-8859-1").rlike(f"[{undefined_bytes}]"), "latin-1")
        .otherwise("cp1252")
    )


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip a leading byte order mark. Return null for invalid UTF-8."""
    return F.regexp_replace(
        F.try_validate_utf8(content.cast("string")), rf"\A{BYTE_ORDER_MARK}", ""
    )


def decode_bytes(content: Column, encoding: Column) -> Column:
    """Decode bytes using the encoding returned by ``detect_encoding``."""
    latin1_text = F.decode(content, "ISO-8859-1")
    char_map = {byte: char for byte, char in _LATIN1_TO_CP1252.items() if char}
    cp1252_text = F.translate(
        latin1_text, "".join(char_map), "".join(char_map.values())
    )
    return (
        F.when(encoding == "utf-8", decode_utf8(content))
        .when(encoding == "cp1252", cp1252_text)
        .otherwise(latin1_text)
    )


def records(text: Column, delimiter: str) -> Column:
    """Split a file's text into raw records. Quoted fields may span lines; an empty line yields ''."""
    sep = re.escape(delimiter)
    field_pattern = rf"{_QUOTED_FIELD_PATTERN}[^{sep}\r\n]*+"
    return F.regexp_extract_all(
        text, F.lit(rf"({field_pattern}(?:{sep}{field_pattern})*+)(?:\r\n?|\n|\z)"), 1
    )


def _unquote_field(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
    content = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(content, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def fields(record: Column, delimiter: str) -> Column:
    """Split a record into fields. A field that starts with a double quote may contain the delimiter."""
    sep = re.escape(delimiter)
    prefixed = F.concat(F.lit(delimiter), record)
    unquoted_fields = F.transform(
        F.regexp_extract_all(
            prefixed, F.lit(rf"{sep}({_QUOTED_FIELD_PATTERN}[^{sep}]*+)"), 1
        ),
        _unquote_field,
    )
    return F.when(prefixed.contains(delimiter + '"'), unquoted_fields).otherwise(
        F.split(record, sep)
    )


def has_unclosed_quote(line: Column, delimiter: str) -> Column:
    """Check whether a record's first line ends inside a quoted field, so the record continues on the next line."""
    sep = re.escape(delimiter)
    closed_field_pattern = (
        rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{sep}\r]*+[{sep}\r]'
    )
    return line.rlike(rf'\A(?:{closed_field_pattern})*+"{_QUOTED_CONTENT_PATTERN}\z')
