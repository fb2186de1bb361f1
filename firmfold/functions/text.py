"""String helpers for detecting blank, missing and populated values, parsing IDs and lists, and naming files."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmfold.functions.literals import sql_array, sql_name, sql_string_literal

# Unicode White_Space characters. Python's isspace() also accepts four ASCII separators that Unicode excludes.
WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)

# Lowercased placeholders that providers return when they have no answer.
MISSING_VALUE_TOKENS = ("", "not found", "n/a", "na", "unknown", "null", "none", "-")

# Uppercased placeholders that spreadsheet tools write for an empty cell. "Not Found" is not one of them.
EMPTY_CELL_TOKENS = ("", "NULL", "NONE", "NAN")

_LIST_ITEM_PATTERN = r"(?U)[^;\s](?:[^;]*[^;\s])?"


def _starts_with_visible_ascii_sql(name: str) -> str:
    return f"{name} >= '!' AND {name} < '~'"


def _last_byte_between_sql(name: str, min_char: str, max_char: str) -> str:
    last_byte = f"substring(CAST({name} AS BINARY), -1, 1)"
    return f"{last_byte} >= X'{ord(min_char):02X}' AND {last_byte} <= X'{ord(max_char):02X}'"


def trim_sql(name: str) -> str:
    """Build a SQL expression that trims Unicode whitespace from a column or lambda variable.

    Most strings start and end with a visible ASCII character. Checking that first is about ten times
    faster than trimming by a character set, which scans the whole string.
    """
    return (
        f"CASE WHEN {_starts_with_visible_ascii_sql(name)} AND {_last_byte_between_sql(name, '!', '~')}"
        f" THEN {name} ELSE btrim({name}, {sql_string_literal(WHITE_SPACE)}) END"
    )


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Pass a column name where possible, as it is faster."""
    if isinstance(text, str):
        return F.expr(trim_sql(sql_name(text)))
    return F.btrim(text, F.lit(WHITE_SPACE))


def _trim_columns_sql(columns: Iterable[str]) -> str:
    return f"transform({sql_array(columns)}, cell -> {trim_sql('cell')})"


def trim_columns(columns: Iterable[str]) -> Column:
    """Return an array of the trimmed values of the named columns."""
    return F.expr(_trim_columns_sql(columns))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(name: str) -> Column:
    """Check whether the named column is null, empty or only whitespace."""
    col_sql = sql_name(name)
    return F.expr(
        f"coalesce(NOT ({_starts_with_visible_ascii_sql(col_sql)}) AND btrim({col_sql}, {sql_string_literal(WHITE_SPACE)}) = '', true)"
    )


def _is_null_or_in_sql(name: str, case_func: str, tokens: tuple[str, ...]) -> str:
    max_bytes = 3 * max(map(len, tokens))
    return f"coalesce(octet_length({name}) <= {max_bytes} AND {case_func}({name}) IN {tokens}, true)"


def _is_null_or_in(
    text: Column | str, case_func: str, tokens: tuple[str, ...]
) -> Column:
    """Check whether a value is null or in ``tokens`` after ``case_func``. Named columns skip converting long values."""
    if isinstance(text, str):
        return F.expr(_is_null_or_in_sql(sql_name(text), case_func, tokens))
    return F.call_function(case_func, null_to_empty(text)).isin(*tokens)


def is_missing(trimmed_text: Column | str) -> Column:
    """Check whether a trimmed value is null or one of ``MISSING_VALUE_TOKENS`` (case-insensitive)."""
    return _is_null_or_in(trimmed_text, "lower", MISSING_VALUE_TOKENS)


def is_populated(trimmed_text: Column | str) -> Column:
    """Check whether a trimmed sheet cell has a value. 'Not Found' counts as populated."""
    return ~_is_null_or_in(trimmed_text, "upper", EMPTY_CELL_TOKENS)


def populated_flags(columns: Iterable[str]) -> Column:
    """Return an array with an ``is_populated`` flag for each named column."""
    is_empty_sql = _is_null_or_in_sql("text", "upper", EMPTY_CELL_TOKENS)
    return F.expr(
        f"transform({_trim_columns_sql(columns)}, text -> NOT {is_empty_sql})"
    )


def parse_id(text: Column | str) -> Column:
    """Parse an ID of 1 to 18 ASCII digits as a bigint (' 007 ' becomes 7), or return null if it is invalid.

    If a named column's value starts and ends with a digit, the cast alone validates it, so the regex is skipped.
    """
    regex_parsed = F.regexp_extract(text, r"(?U)\A\s*+([0-9]{1,18})\s*+\z", 1).try_cast(
        "bigint"
    )
    if not isinstance(text, str):
        return regex_parsed
    name = sql_name(text)
    can_cast_sql = f"{name} >= '0' AND {name} < ':' AND {_last_byte_between_sql(name, '0', '9')} AND octet_length({name}) <= 18"
    return F.when(
        F.expr(can_cast_sql), F.expr(f"try_cast({name} AS BIGINT)")
    ).otherwise(regex_parsed)


def items(text: Column | str) -> Column:
    """Split a semicolon-delimited string into trimmed, non-blank items."""
    return F.regexp_extract_all(text, F.lit(_LIST_ITEM_PATTERN), 0)


def count_items(trimmed_text: Column) -> Column:
    """Count the ``items`` in a trimmed string."""
    return F.when(trimmed_text.contains(";"), F.size(items(trimmed_text))).otherwise(
        (trimmed_text != "").cast("int")
    )


def file_name(text: Column | str) -> Column:
    """Build a JSON file name, replacing any character other than a letter, number, '-' or '_' with '_'."""
    sanitized = F.regexp_replace(text, r"[^\p{L}\p{N}_-]", "_")
    return F.concat(F.btrim(sanitized, F.lit("_")), F.lit(".json"))


def strip_code_fence(name: str, *languages: str) -> Column:
    """Trim a reply and, if it is fenced, remove the code fence and the first occurrence of each language tag."""
    text = trim_whitespace(name)
    content = F.btrim(text, F.lit("`"))
    for language in languages:
        content = F.array_join(F.split(content, language, 2), "")
    return F.when(text.startswith("```"), trim_whitespace(content)).otherwise(text)
