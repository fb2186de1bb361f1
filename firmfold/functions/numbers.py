"""Extract numbers, years and amounts from free text."""

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmfold.functions.literals import typed_literal, sql_name, sql_string_literal

NUMBER_PATTERN = r"[-+]?[0-9][0-9,]*+(?:\.[0-9]++)?"
FULL_INTEGER_PATTERN = r"\A-?[0-9]+\z"
FULL_NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

# Multipliers for monetary amounts, keyed by lowercase unit.
UNIT_MULTIPLIERS = {
    "k": 1e3,
    "thousand": 1e3,
    "m": 1e6,
    "million": 1e6,
    "b": 1e9,
    "billion": 1e9,
    "t": 1e12,
    "trillion": 1e12,
}


def extract_first_number(name: str) -> Column:
    """Extract the first signed number from the named column, allowing comma separators; null if there is none."""
    return F.expr(
        f"double(replace(regexp_substr({sql_name(name)}, {sql_string_literal(NUMBER_PATTERN)}), ','))"
    )


def extract_numbers(name: str) -> Column:
    """Extract all signed numbers from the named column, in order. Note that '60-40' yields 60 and -40."""
    tokens = (
        f"regexp_extract_all({sql_name(name)}, {sql_string_literal(NUMBER_PATTERN)}, 0)"
    )
    return F.expr(f"transform({tokens}, token -> double(replace(token, ',')))")


def extract_years(text: Column | str) -> Column:
    """Extract all runs of exactly four digits from 1800 to 2199, in order."""
    return F.regexp_extract_all(
        text, F.lit(r"(?<![0-9])(?:1[89]|2[01])[0-9]{2}(?![0-9])"), 0
    ).cast("array<int>")


def parse_unscaled_number(text: Column | str) -> Column:
    """Parse a number after stripping symbols and unit letters, without scaling it: '$2.45 B' yields 2.45."""
    ignored_chars = r"\s$,+%<>KMBTkmbt"
    number = F.regexp_substr(
        F.regexp_replace(text, f"(?U)[{ignored_chars}]+", ""),
        F.lit(FULL_NUMBER_PATTERN),
    )
    return F.when(
        F.rlike(text, F.lit(rf"(?U)\A[{ignored_chars}0-9.-]++\z")),
        number.cast("double"),
    )


def _parse_plain_number(text: Column) -> Column:
    return F.regexp_substr(text, F.lit(r"\A[-+]?[0-9]++(?:\.[0-9]++)?\z")).cast(
        "double"
    )


def parse_rating(text: Column | str) -> Column:
    """Parse a number after stripping whitespace, '$', ',', '%' and unit letters; null if the rest isn't numeric."""
    return _parse_plain_number(F.regexp_replace(text, r"(?U)[\s$,%KMBTkmbt]+", ""))


def is_rating_between(
    text: Column | str, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Check whether the ``parse_rating`` result is within the inclusive bounds; false if it is null."""
    return F.coalesce(
        parse_rating(text).between(lower_bound, upper_bound), F.lit(False)
    )


def _clean_size_text(text: Column | str) -> Column:
    return F.rtrim(
        F.regexp_replace(text, r"(?U)[\s$,+%<>KMBTkmbt]+", ""), F.lit(ascii_letters)
    )


def parse_size(text: Column | str) -> Column:
    """Parse a number like ``parse_unscaled_number``, but allow a trailing word: '>18 months' yields 18."""
    return _parse_plain_number(_clean_size_text(text))


def parse_range_start(text: Column | str) -> Column:
    """Apply ``parse_size`` to the text before the first hyphen or en dash: '$10-20M' yields 10. Null without either."""
    return _parse_plain_number(
        F.regexp_extract(_clean_size_text(text), r"\A([^–-]*+)[–-]", 1)
    )


def extract_unit_multiplier(text: Column | str) -> Column:
    """Return the multiplier for the word right after the first number, or 1 if it isn't a known unit."""
    unit = F.lower(F.regexp_extract(text, rf"(?U){NUMBER_PATTERN}\s*+([A-Za-z]*)", 1))
    return F.coalesce(
        typed_literal(UNIT_MULTIPLIERS, "map<string,double>")[unit], F.lit(1.0)
    )
