"""Text helpers and the definition of a word shared by all operators.

A word is a run of characters other than ASCII whitespace, matching the behavior of Python's ``bytes.split()``.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Make the text safe to pass to Python by replacing invalid UTF-8 bytes and treating null as empty."""
    return F.make_valid_utf8(null_to_empty(text))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast the text to binary, treating null as empty."""
    return null_to_empty(text).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words in the text."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
