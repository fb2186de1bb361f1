"""Parse external JSON with strict syntax checks and lenient value types.

Documents are parsed one level at a time, with every value read as a string, so a value of an unexpected
type doesn't affect its siblings. For duplicate keys, the last value is used.

Spark's parser limits the length of strings, numbers and keys, as well as the nesting depth. The string limit
is lifted. A valid document that exceeds another limit is *escaped* to fit: oversized keys and numbers, and
containers that are nested too deeply, become string values. No reader accesses such keys, numbers or depths,
and ``unescape_json`` restores the original. Escaping runs in the JVM, and only for documents the parser rejects.
"""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmfold.functions.literals import sql_name

_END_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAX_LIMIT_OPTIONS = dict.fromkeys(["maxStringLen", "maxNestingDepth"], str(2**31 - 1))

# The limits on key length and on the depth of a value read as a string are not configurable. The number length
# limit is raised but not removed, because parsing a number takes time quadratic in its length.
_MAX_KEY_BYTES = 50_000
_MAX_DEPTH = 990
_MAX_DIGITS = 50_000

# Start and end markers for escaped parts. They begin with Unicode noncharacters, which are reserved for internal use.
_ESCAPED_KEY_MARKERS = '"\ufdd0key":', ',"\ufdd1key"'
_ESCAPED_VALUE_MARKERS = '"\ufdd0value', '\ufdd1value"'

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = (
    rf'"(?:({_STRING_CONTENT_PATTERN})"(?=\s*+:)|{_STRING_CONTENT_PATTERN}")'
)
_SEGMENT_PATTERN = rf'(?s)"{_STRING_CONTENT_PATTERN}"(?:\s*+:)?|[^"]++|".*+'
_LONG_NUMBER_PATTERN = rf"(?<![\w.+-])(?=[\d.eE+-]{{{_MAX_DIGITS}}})-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?!\s*+:)"
_NEXT_BRACKET_PATTERN = (
    rf'(?:[^"\[\]{{}}]++|"{_STRING_CONTENT_PATTERN}")*+(?:[\[\]{{}}]|\z)'
)
_CONTAINER_LIKE_STRING_PATTERN = r'"(?:[\[{]|\\u00[57][bB])'

_ISO_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
_ISO_OFFSET_PATTERN = r"(?<=\d:\d\d|\.\d{1,18})(?:Z|[+-]\d\d(?::?\d\d)?)\z"


def from_json(text: Column, data_type: str) -> Column:
    """Call Spark's ``from_json`` with strict JSON syntax and no limit on string length."""
    return F.from_json(
        text,
        data_type,
        _STRICT_JSON_OPTIONS | _MAX_LIMIT_OPTIONS | {"maxNumLen": str(_MAX_DIGITS)},
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _extract_single_value(text: Column) -> Column:
    """Return the text's JSON if it is exactly one value within the parser's limits, otherwise null.

    Spark stops reading after the first JSON value and ignores trailing content. To detect that, the text is
    wrapped in an array followed by a sentinel: it was exactly one value if the sentinel is the second element.
    """
    values = from_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')), "array<string>"
    )
    return _evaluate_once(
        values,
        lambda parsed: F.when(F.get(parsed, 1) == _END_SENTINEL, F.get(parsed, 0)),
    )


def _has_valid_syntax(text: Column) -> Column:
    """Check whether the parser can skip over the text. Skipped values are syntax-checked to any depth."""
    sentinel_struct = from_json(
        F.concat(F.lit('{"":'), text, F.lit(f',"{_END_SENTINEL}":1}}')),
        string_struct_type([_END_SENTINEL]),
    )
    return _evaluate_once(
        sentinel_struct, lambda parsed: parsed[_END_SENTINEL].isNotNull()
    )


def _transform_alternate_parts(
    parts: Column, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the parts at odd indexes (0-based), then concatenate all parts."""
    return F.array_join(
        F.transform(
            parts, lambda part, i: F.when(i % 2 == 1, func(part)).otherwise(part)
        ),
        "",
    )


def _escape_long_tokens(text: Column) -> Column:
    def escape_token(token: Column) -> Column:
        escaped_key = F.concat(
            F.lit(_ESCAPED_KEY_MARKERS[0]),
            F.rtrim(token, F.lit(":")),
            F.lit(_ESCAPED_KEY_MARKERS[1] + ":"),
        )
        return (
            F.when(
                ~token.startswith('"'),
                F.regexp_replace(
                    token, _LONG_NUMBER_PATTERN, "$0".join(_ESCAPED_VALUE_MARKERS)
                ),
            )
            .when(
                (F.octet_length(token) > _MAX_KEY_BYTES) & token.endswith(":"),
                escaped_key,
            )
            .otherwise(token)
        )

    tokens = F.transform(
        F.regexp_extract_all(text, F.lit(_SEGMENT_PATTERN), 0), escape_token
    )
    return F.when(
        F.octet_length(text) > min(_MAX_KEY_BYTES, _MAX_DIGITS),
        F.array_join(tokens, ""),
    ).otherwise(text)


def _escape_deep_nesting(text: Column) -> Column:
    """Replace each object or array nested deeper than ``_MAX_DEPTH`` with a marked string. Expects valid JSON.

    A bracket's depth is derived from its index among all brackets and its rank among the opening or closing
    ones, so no running count is needed. Boundaries are marked with NUL, which can't occur in valid JSON.
    """

    def is_opening(segment: Column) -> Column:
        return segment["text"].endswith("[") | segment["text"].endswith("{")

    def mark_boundary(segment: Column, outer_depth: Column, replacement: str) -> Column:
        marked = F.when(
            outer_depth == _MAX_DEPTH,
            F.regexp_replace(segment["text"], r".\z", replacement),
        )
        return F.struct(
            segment["number"].alias("number"),
            marked.otherwise(segment["text"]).alias("text"),
        )

    def join_with_boundaries(segments: Column) -> Column:
        opening = F.filter(segments, is_opening)
        closing = F.filter(segments, lambda seg: ~is_opening(seg))
        opening = F.transform(
            opening,
            lambda seg, rank: mark_boundary(seg, 2 * rank - seg["number"], "\0$0"),
        )
        closing = F.transform(
            closing,
            lambda seg, rank: mark_boundary(seg, seg["number"] - 2 * rank - 1, "$0\0"),
        )
        return F.array_join(F.sort_array(F.concat(opening, closing))["text"], "")

    def escape_as_string(part: Column) -> Column:
        escaped = F.regexp_replace(
            F.regexp_replace(part, r"[\t\n\r]", ""), r'["\\]', r"\\$0"
        )
        return F.concat(
            F.lit(_ESCAPED_VALUE_MARKERS[0]), escaped, F.lit(_ESCAPED_VALUE_MARKERS[1])
        )

    matches = F.regexp_extract_all(text, F.lit(_NEXT_BRACKET_PATTERN), 0)
    indexed_segments = F.transform(
        matches, lambda seg, i: F.struct(i.alias("number"), seg.alias("text"))
    )
    return _transform_alternate_parts(
        F.split(_evaluate_once(indexed_segments, join_with_boundaries), r"\x00"),
        escape_as_string,
    )


def parse_document(text: Column) -> Column:
    """Parse text as one JSON object or array, escaping it if needed. Null for other input or multiple values."""
    escaped = _evaluate_once(
        _escape_long_tokens(text),
        lambda doc: F.when(_has_valid_syntax(doc), _escape_deep_nesting(doc)),
    )
    return F.when(
        text.rlike(r"\A\s*+[\[{]"),
        F.coalesce(_extract_single_value(text), _extract_single_value(escaped)),
    )


def unescape_json(value: Column) -> Column:
    """Restore the original JSON of part of a parsed document by reversing any escaping."""
    parts = F.split(value, "|".join(_ESCAPED_VALUE_MARKERS))
    unescaped = _transform_alternate_parts(
        parts, lambda part: F.regexp_replace(part, r'\\(["\\])', "$1")
    )
    return F.when(
        value.contains("\ufdd0"),
        F.regexp_replace(unescaped, "|".join(_ESCAPED_KEY_MARKERS), ""),
    ).otherwise(value)


def string_struct_type(field_names: Iterable[str]) -> str:
    """Return the DDL type of a struct whose fields are all strings."""
    return (
        "struct<" + ", ".join(f"{sql_name(name)}: string" for name in field_names) + ">"
    )


def extract_json_fields(value: Column, field_names: Iterable[str]) -> Column:
    """Extract the named fields of an object: strings as their content, other values as JSON. Null for an array."""
    return F.when(
        value.startswith("{"), from_json(value, string_struct_type(field_names))
    )


def _blank_string_values(value: Column) -> Column:
    """Empty all string values in the JSON, so that none can be mistaken for an object or array."""
    return F.regexp_replace(value, _KEY_OR_STRING_PATTERN, '"$1"')


def extract_json_container(value: Column, name: str, field_value: Column) -> Column:
    """Return a field from ``extract_json_fields`` only if it is an object or array, not a string containing one."""
    has_container_like_strings = value.rlike(_CONTAINER_LIKE_STRING_PATTERN)
    shape = F.when(
        has_container_like_strings,
        extract_json_fields(_blank_string_values(value), [name])[name],
    ).otherwise(field_value)
    return F.when(F.substring(shape, 1, 1).isin("[", "{"), field_value)


def is_key_absent(value: Column, name: str) -> Column:
    """Check whether an object lacks the key. A key with a null value counts as present. Null for an array."""
    keys = F.map_keys(from_json(value, "map<string, string>"))
    return F.when(value.startswith("{"), ~F.array_contains(keys, name))


def parse_json_objects(value: Column, element_type: str) -> Column:
    """Parse an array's objects as structs or maps of strings; other elements become null. Null for an object."""
    texts, shapes = (
        from_json(json_array, "array<string>")
        for json_array in (value, _blank_string_values(value))
    )
    per_element = F.zip_with(
        texts,
        shapes,
        lambda text, shape: F.when(
            shape.startswith("{"), from_json(text, element_type)
        ),
    )
    return F.when(
        value.startswith("["),
        F.coalesce(from_json(value, f"array<{element_type}>"), per_element),
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string to a UTC ``timestamp_ntz``, regardless of the session time zone; null if invalid."""
    local_ts = F.regexp_replace(text, _ISO_OFFSET_PATTERN, "").try_cast("timestamp_ntz")
    offset = F.coalesce(F.regexp_substr(text, F.lit(_ISO_OFFSET_PATTERN)), F.lit("Z"))
    seconds_behind_utc = F.unix_seconds(
        F.concat(F.lit("1970-01-01T00:00:00"), offset).try_cast("timestamp")
    )
    return F.when(
        text.rlike(_ISO_DATETIME_PATTERN),
        F.timestamp_add("SECOND", seconds_behind_utc, local_ts),
    )


def format_iso_timestamp(utc_ts: Column | str) -> Column:
    """Format a UTC ``timestamp_ntz`` as ISO 8601 with an explicit offset."""
    text = (F.col(utc_ts) if isinstance(utc_ts, str) else utc_ts).cast("string")
    return F.concat(F.replace(text, F.lit(" "), F.lit("T")), F.lit("+00:00"))
