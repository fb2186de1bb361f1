"""Static analysis of a regex's syntax tree to bound its matching time.

A pattern without backreferences, lookarounds and similar features is *regular*: an automaton matches it in
time linear in the input. A backtracking engine is also linear if no input lets more than a few paths reach
the same NFA state at once. This module checks that by simulating the NFA over all possible inputs.
"""

import re
import sys
from bisect import bisect_right
from collections import Counter
from functools import cache, lru_cache, reduce
from typing import NamedTuple

import numpy as np
import regex

# Limits on the paths that may reach one state before a pattern is too ambiguous, and on total analysis steps.
_MAX_PATHS = 16
_MAX_STEPS = 50_000
# Bounded quantifiers above this limit are analyzed as if they were unbounded.
_MAX_UNROLLED = 32

_TOKEN = re.compile(
    r"(?P<repeat>[*+?]|\{\d+(?:,\d*)?\}|\{,\d+\})\??(?!\+)"
    r"|(?P<open>\((?:\?:|\?P?<[A-Za-z_]\w*>|(?![?*])))"
    r"|(?P<close>\))|(?P<bar>\|)|(?P<edge>[$^]|\\[Az])"
    r"|(?P<letters>\[\^?+\]?+(?:\\.|[^\]\\])*\]|\\[pP]\{[^}]*\}|\\x\w\w|\\u\w{4}"
    r"|\\[dDsSwWtnrf\W]|[^\\(\[*+?{]|\{(?![\d,]))"
    r"|(?P<other>.)",
    re.DOTALL,
)


class CharClass(NamedTuple):
    """A character class. ``borders`` holds the alternating starts and exclusive ends of its code point ranges."""

    borders: tuple[int, ...]


class TextBoundary(NamedTuple):
    """A start or end anchor, as written in the pattern."""

    mark: str


class Repeat(NamedTuple):
    """A node repeated from ``least`` to ``most`` times. ``most`` is None if unbounded."""

    item: "Shape"
    least: int
    most: int | None


class Alternation(NamedTuple):
    """A choice between branches, each of which is a sequence of nodes."""

    rows: list[list["Shape"]]


RegexNode = CharClass | TextBoundary | Repeat | Alternation

_ANY_TEXT = Repeat(CharClass((0, sys.maxunicode + 1)), 0, None)


@cache
def _all_characters() -> str:
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


@lru_cache(4096)
def _letters(atom: str, flags: str) -> CharClass:
    if "i" not in flags and re.fullmatch(r"[^.]|\\\W", atom):
        return CharClass((ord(atom[-1]), ord(atom[-1]) + 1))
    runs = regex.finditer(f"(?{flags}:{atom})+", _all_characters())
    return CharClass(tuple(bound for run in runs for bound in run.span()))


def parse_regex(pattern: str, ignore_case: bool = False) -> Alternation | None:
    """Parse a valid pattern into a syntax tree, or return None unless it is clearly regular."""
    inline_flags = re.match(r"(?:\(\?([is]+)\))?", pattern)
    flags = "".join(sorted({*(inline_flags[1] or ""), *"i" * ignore_case}))
    group_stack = [Alternation([[]])]
    for token in _TOKEN.finditer(pattern, inline_flags.end()):
        text = token[token.lastgroup]
        branch = group_stack[-1].rows[-1]
        match token.lastgroup:
            case "letters" if "[:" not in text:
                branch.append(_letters(text, flags))
            case "edge":
                branch.append(TextBoundary(text))
            case "repeat" if branch:
                lower, comma, upper = (
                    {"*": "0,", "+": "1,", "?": "0,1"}
                    .get(text, text[1:-1])
                    .partition(",")
                )
                branch[-1] = Repeat(
                    branch[-1],
                    int(lower or 0),
                    None if comma and not upper else int(upper or lower),
                )
            case "open":
                group_stack.append(Alternation([[]]))
                branch.append(group_stack[-1])
            case "close" if len(group_stack) > 1:
                group_stack.pop()
            case "bar":
                group_stack[-1].rows.append([])
            case _:
                return None
    return group_stack[0]


class _PathGraph:
    """The NFA of a syntax tree that repeats no nullable node. States are integers, and 0 is the final state."""

    def __init__(self, node: RegexNode):
        self.places: list[tuple[CharClass | TextBoundary | None, list[int]]] = [
            (CharClass(()), [])
        ]
        self.reached = cache(self._reached)
        self.start = self._add(node, 0)

    def _place(self, matcher: CharClass | TextBoundary | None, *successors: int) -> int:
        self.places.append((matcher, list(successors)))
        return len(self.places) - 1

    def _add(self, node: RegexNode, next_state: int) -> int:
        if isinstance(node, Alternation):
            entries = [
                reduce(lambda acc, x: self._add(x, acc), reversed(branch), next_state)
                for branch in node.rows
            ]
            return self._place(None, *entries)
        if not isinstance(node, Repeat):
            return self._place(node, next_state)
        entry = next_state
        if node.most is None or node.most > _MAX_UNROLLED:
            entry = self._place(None, next_state)
            self.places[entry][1].append(self._add(node.item, entry))
        else:
            for _ in range(node.least, node.most):
                entry = self._place(None, self._add(node.item, entry), next_state)
        for _ in range(min(node.least, _MAX_UNROLLED)):
            entry = self._add(node.item, entry)
        return entry

    def _reached(self, state: int, at_start: bool) -> Counter:
        """Count the epsilon paths from ``state`` to each state that consumes a character."""
        matcher, successors = self.places[state]
        if isinstance(matcher, CharClass):
            return Counter([state])
        if matcher in (TextBoundary("^"), TextBoundary(r"\A")) and not at_start:
            return Counter([0])
        return sum(
            (self.reached(successor, at_start) for successor in successors), Counter()
        )

    def after_any_character(self, path_counts: Counter) -> list[Counter]:
        """Return every set of per-state path counts that can result from consuming one character."""
        classes = list({self.places[state][0] for state in path_counts})
        code_points = {bound for char_class in classes for bound in char_class.borders}
        outcomes = []
        for accepts in {
            tuple(bisect_right(cc.borders, point) % 2 for cc in classes)
            for point in code_points
        }:
            outcomes.append(next_counts := Counter())
            for state, count in path_counts.items():
                char_class, successors = self.places[state]
                if accepts[classes.index(char_class)]:
                    next_counts.update(
                        {
                            target: count * n
                            for target, n in self.reached(successors[0], False).items()
                        }
                    )
        return outcomes


def backtracks_linearly(
    tree: Alternation, anchored_start: bool, anchored_end: bool
) -> bool:
    """Return whether a backtracking search is guaranteed to be linear. ``tree`` must repeat no nullable node."""

    def cap_trailing_repeat(branch: list[RegexNode]) -> list[RegexNode]:
        """Cap a trailing repeated character class at its minimum count, after which it cannot fail."""
        if (
            branch
            and isinstance(last := branch[-1], Repeat)
            and isinstance(last.item, CharClass)
            and not anchored_end
        ):
            return [*branch[:-1], last._replace(most=last.least)]
        return branch

    graph = _PathGraph(
        Alternation(
            [
                [
                    *([] if anchored_start else [_ANY_TEXT]),
                    Alternation(list(map(cap_trailing_repeat, tree.rows))),
                ]
            ]
        )
    )
    visited = set()
    stack = [graph.reached(graph.start, True)]
    steps = 0
    while stack:
        if (
            configuration := frozenset((path_counts := stack.pop()).items())
        ) not in visited:
            visited.add(configuration)
            if steps > _MAX_STEPS or max(path_counts.values(), default=0) > _MAX_PATHS:
                return False
            stack += (outcomes := graph.after_any_character(path_counts))
            steps += len(path_counts) * len(outcomes)
    return True


def to_re2_pattern(node: RegexNode, end_anchor: str | None = r"\n?\z") -> str:
    """Render a syntax tree for RE2, using explicit ranges because its built-in classes are ASCII-only.

    ``end_anchor`` replaces a trailing ``$``. A ``$`` that more of the pattern can follow raises ValueError.
    """
    match node:
        case CharClass(bounds):
            ranges = (
                rf"\x{{{start:x}}}-\x{{{end - 1:x}}}"
                for start, end in zip(bounds[::2], bounds[1::2])
            )
            return f"[{''.join(ranges)}]" if bounds else r"[^\s\S]"
        case TextBoundary("$") if end_anchor is None:
            raise ValueError("an automaton can't look ahead for a last line feed")
        case TextBoundary(anchor):
            return end_anchor if anchor == "$" else anchor
        case Repeat(item, lower, upper):
            item_pattern = to_re2_pattern(item, end_anchor if upper == 1 else None)
            return f"(?:{item_pattern}){{{lower},{'' if upper is None else upper}}}"
    branches = (
        "".join(
            to_re2_pattern(item, end_anchor if i == len(branch) else None)
            for i, item in enumerate(branch, 1)
        )
        for branch in node.rows
    )
    return f"(?:{'|'.join(branches)})"
