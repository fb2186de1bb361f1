"""Compile and evaluate user-supplied regular expressions from attribute sheets and rule tables.

Stored patterns are Perl-style and may be malformed. A malformed pattern would abort a Spark job, so
each is compiled once up front, by the engine that will run it, and added to the plan as a literal.

Every pattern must run in linear time without growing the stack, for any input. Three engines are used:

- Java's, for patterns with provably bounded backtracking. Each repetition of a group uses stack space, so
  repeated groups are excluded, except for the common delimited-list pattern, which is rewritten to use none.
- RE2, through Arrow, for all other regular patterns. It never backtracks, so even ``(a+)+$`` is safe.
- ``regex``, for backreferences, lookarounds and similar features. Their run time has no static bound, so such
  a pattern must pass a timed trial on the actual values it will check, or the rule is treated as invalid.
"""

import hashlib
import re
import time
from collections.abc import Callable, Iterator
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.functions.literals import sql_string_literal
from firmfold.functions.pattern_shape import (
    Alternation,
    to_re2_pattern,
    backtracks_linearly,
    parse_regex,
)

Anchor = Literal["anywhere", "start", "whole"]

# Make \w, \d and \s Unicode-aware, and treat only a line feed as a line terminator.
_FLAGS = "(?Ud)"
_ANCHOR_TEMPLATES = {"anywhere": "(?:{})", "start": r"\A(?:{})", "whole": r"\A(?:{})\z"}

# Reasons for rejecting a rule's pattern.
MALFORMED, TOO_SLOW = "malformed", "too slow"

# Compilation unrolls counted repetitions. A pattern that would exceed this size is treated as malformed.
_MAX_UNROLLED_SIZE = 200_000

# CPU time budget per task in a trial: a base amount, plus an allowance per string and per character.
TRIAL_SECONDS = 2.0
_SECONDS_PER_TEXT = 1e-4
_SECONDS_PER_CHARACTER = 1e-5

_TOKEN = re.compile(
    r"(?P<escape>\\[pPxN]\{[^}]*\}|\\.)"
    r"|\[(?P<members>\^?\]?(?:\\.|[^\]\\])*)\]"
    r"|(?P<repeat>\{\d+(?:,\d*)?\})"
    r"|\{,(?P<up_to>\d+)\}"
    r"|(?P<brace>\{)"
    r"|\(\?P?<(?P<group>[A-Za-z_]\w*)>"
    r"|\(\?P=(?P<back>\w+)\)",
    re.DOTALL,
)

# Detects a pattern ending in a repeated separator-and-item group, where the item has only single-character atoms.
_CHARACTER = r"\[\^?\]?(?:\\.|[^\]\\\[])*\]|\\[wWsSdDtrn\W]|[^\\\[(){|?*+^$]"
_TRAILING_LIST_PATTERN = re.compile(
    rf"(?P<head>.*)(?<!\\)\((?:\?:)?(?P<mark>[,;/])(?P<item>(?:(?:{_CHARACTER})[?*+]?)*)\)(?P<repeat>[*+])",
    re.DOTALL,
)


def _translate_token_to_java(token: re.Match) -> str:
    """Translate the few constructs that Java interprets differently or does not support."""
    text = token[token.lastgroup]
    match token.lastgroup:
        case "members":
            return (
                "["
                + re.sub(r"(\\.)|([\[&])", lambda m: m[1] or "\\" + m[2], text)
                + "]"
            )
        case "up_to":
            return "{0," + text + "}"
        case "brace":
            return r"\{"
        case "group":
            return f"(?<g{text.encode().hex()}>"
        case "back":
            return rf"\k<g{text.encode().hex()}>"
        case _:
            return text


def to_rlike_pattern(
    pattern: str, anchor: Anchor = "whole", ignore_case: bool = False
) -> str:
    """Add flags and anchors to a valid pattern so ``rlike`` matches anywhere, at the start or in full."""
    return (
        _FLAGS
        + ("(?i)" if ignore_case else "")
        + _ANCHOR_TEMPLATES[anchor].format(pattern)
    )


class CompiledPattern(NamedTuple):
    """A valid pattern in the syntax of its engine. It runs in the JVM or as the registered UDF ``function``.

    The match methods build SQL predicates that are null for null input. Their results apply only to rows
    that satisfy ``condition``; values from other rows never leave the JVM.
    """

    spelling: str
    function: str | None = None
    needs_trial: bool = False

    @property
    def on_heap(self) -> bool:
        """Whether the pattern runs outside the JVM."""
        return self.function is not None

    def matches(self, text: str, condition: str = "true") -> str:
        """Build a SQL predicate that checks whether a string matches."""
        if self.on_heap:
            return self.match_all(
                f"array({text})", f"{condition} AND {text} IS NOT NULL"
            )
        return f"{text} RLIKE {sql_string_literal(self.spelling)}"

    def match_all(self, texts: str, condition: str = "true") -> str:
        """Build a SQL predicate that checks whether every string in an array matches."""
        if self.on_heap:
            return f"{self.function}(IF({condition}, transform({texts}, tested -> make_valid_utf8(tested)), NULL))"
        return f"forall({texts}, tested -> {self.matches('tested')})"

    def keeps_time(self, texts: Callable[[], DataFrame]) -> bool:
        """Check that searching a single-column DataFrame takes linear time. It is read only if a trial is needed."""
        if not self.needs_trial:
            return True
        pattern = self.spelling

        def detect_timeout(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            search = regex.compile(pattern).search
            budget = TRIAL_SECONDS
            for batch in batches:
                for text in batch[0].to_pylist() if budget > 0 else ():
                    budget = (
                        budget + _SECONDS_PER_TEXT + _SECONDS_PER_CHARACTER * len(text)
                    )
                    start = time.process_time()
                    try:
                        search(text, timeout=budget)
                        budget -= time.process_time() - start
                    except (TimeoutError, MemoryError):
                        budget = 0
                    if budget <= 0:
                        yield pa.record_batch({"overran": [True]})
                        break

        texts_df = texts().toDF("text").dropna().select(F.make_valid_utf8("text"))
        return not texts_df.mapInArrow(detect_timeout, "overran boolean").count()


# The default when no pattern is given.
MATCH_ALL = CompiledPattern("")


def _register_pattern_udf(
    spark: SparkSession, pattern: str, by_automaton: bool
) -> CompiledPattern:
    def all_match(lists: pa.Array) -> pa.Array:
        if by_automaton:
            matched = pc.match_substring_regex(lists.flatten(), pattern).to_numpy(
                zero_copy_only=False
            )
        else:
            matched = np.fromiter(
                map(
                    bool,
                    map(regex.compile(pattern).search, lists.flatten().to_pylist()),
                ),
                bool,
            )
        row_indices = np.repeat(
            np.arange(len(lists)), pc.list_value_length(lists).fill_null(0)
        )
        return pa.array(
            np.bincount(row_indices[~matched], minlength=len(lists)) == 0,
            mask=lists.is_null().to_numpy(False),
        )

    udf_name = f"firmfold_match_{hashlib.sha256(f'{by_automaton}{pattern}'.encode()).hexdigest()[:32]}"
    if not spark.catalog.functionExists(udf_name):
        spark.udf.register(udf_name, F.arrow_udf(all_match, "boolean"))
    return CompiledPattern(pattern, udf_name, needs_trial=not by_automaton)


def _has_repeated_group(pattern: str) -> bool:
    simplified = _TOKEN.sub(
        lambda token: "*" if token.lastgroup in ("repeat", "up_to") else "_", pattern
    )
    return bool(re.search(r"\)\s*[*+]", simplified))


def _unrolled_size(pattern: str) -> int:
    """Estimate the number of characters and classes after unrolling each repetition to its minimum count."""
    simplified = _TOKEN.sub(
        lambda token: {"repeat": token[0], "group": "("}.get(token.lastgroup, "_"),
        pattern,
    )
    group_sizes, last_size = [0], 0
    for token in re.finditer(r"\{(\d+)[^}]*\}|.", simplified, re.DOTALL):
        if token[0] == "(":
            group_sizes.append(0)
        elif token[1]:
            group_sizes[-1] += last_size * max(int(token[1]) - 1, 0)
        else:
            last_size = (
                group_sizes.pop() if token[0] == ")" and len(group_sizes) > 1 else 1
            )
            group_sizes[-1] += last_size
    return sum(group_sizes)


def _make_possessive(pattern: str) -> str | None:
    """Rewrite a list pattern such as ``a+(,a+)*`` with a possessive quantifier; return None for other patterns.

    An item that cannot contain the separator must extend to the next one, so full matches are unchanged.
    """
    list_match = _TRAILING_LIST_PATTERN.fullmatch(pattern)
    if not list_match or _has_repeated_group(list_match["head"]):
        return None
    if any(
        regex.match(atom, list_match["mark"])
        for atom in re.findall(_CHARACTER, list_match["item"])
    ):
        return None
    return r"{head}(?:{mark}{item}(?={mark}|\z)){repeat}+".format_map(
        list_match.groupdict()
    )


def _compile_for_jvm(
    spark: SparkSession,
    pattern: str,
    tree: Alternation,
    anchor: Anchor,
    ignore_case: bool,
) -> CompiledPattern | None:
    possessive = _make_possessive(pattern) if anchor == "whole" else None
    grows_stack = _has_repeated_group(pattern) and not possessive
    if grows_stack or not backtracks_linearly(
        tree, anchor != "anywhere", anchor == "whole"
    ):
        return None
    java_pattern = to_rlike_pattern(
        _TOKEN.sub(_translate_token_to_java, possessive or pattern), anchor, ignore_case
    )
    try:
        getattr(spark.sparkContext._jvm, "java.util.regex.Pattern").compile(
            java_pattern
        )
    except IllegalArgumentException:
        return None
    return CompiledPattern(java_pattern)


def _compile_for_re2(
    spark: SparkSession, tree: Alternation, anchor: Anchor
) -> CompiledPattern | None:
    try:
        re2_pattern = _ANCHOR_TEMPLATES[anchor].format(
            to_re2_pattern(tree, r"\z" if anchor == "whole" else r"\n?\z")
        )
        pc.match_substring_regex(pa.array([""]), re2_pattern)
    except ValueError:
        return None
    return _register_pattern_udf(spark, re2_pattern, by_automaton=True)


def compile_pattern(
    spark: SparkSession, pattern: str, anchor: Anchor, ignore_case: bool = False
) -> CompiledPattern | None:
    """Compile a user-supplied pattern for values of any length, or return None if it is malformed."""
    anchored = to_rlike_pattern(pattern, anchor, ignore_case).removeprefix(_FLAGS)
    try:
        if _unrolled_size(pattern) > _MAX_UNROLLED_SIZE:
            return None
        for variant in (pattern, anchored):
            regex.compile(variant)
        tree = parse_regex(pattern, ignore_case)
        compiled = tree and (
            _compile_for_jvm(spark, pattern, tree, anchor, ignore_case)
            or _compile_for_re2(spark, tree, anchor)
        )
    except (regex.error, ValueError, KeyError, RecursionError):
        return None
    return compiled or _register_pattern_udf(spark, anchored, by_automaton=False)


def escape_regex(text: str) -> str:
    """Return a pattern that matches ``text`` literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
