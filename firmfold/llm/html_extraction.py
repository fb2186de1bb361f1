"""Extract a page's main text by maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

Words get positive scores and tags negative ones. The magnitude depends on the probability that the token is content,
estimated by a logistic regression trained on labelled pages. The features are the token type, its position relative to
the title and the densest prose, the nearest class keyword, and whether its container starts with a signature line.
A linear scan then finds the contiguous region with the highest sum, and every block it overlaps is kept in full.

A declared ``<article>`` is used to derive training labels. Being inside one is not a model feature.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.llm.frames import nest_columns, unnest_columns
from firmfold.llm.html_tokens import (
    BLOCK_TAGS,
    AMBIGUOUS_KEYWORDS,
    BOILERPLATE_KEYWORDS,
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    Page,
    Token,
)
from firmfold.llm.tasks import apply_row_udf, iter_rows
from firmfold.llm.text import sanitize_utf8

SAMPLE_PAGES = 2000

# Each feature's prior contribution to the log odds of being content, before fitting on labelled pages.
PRIOR_WEIGHTS = {
    "word in paragraph": 1.0,
    "word in heading": 1.0,
    "word in container": 0.0,
    "word in link": -1.0,
    "word in furniture": -12.0,
    "tag of text block": 0.0,
    "tag of container": -1.0,
    "tag of link": -1.0,
    "tag within text": 0.0,
    "tag in furniture": -1.0,
    "tag in unmarked menu": -8.0,
    "between title and prose": 14.0,
    "amid the densest prose": 6.0,
    "after the densest prose": -1.0,
    "elsewhere": -4.0,
    "after a signature": -4.0,
    **{f"class word {keyword}": -5.0 for keyword in sorted(BOILERPLATE_KEYWORDS)},
    **{f"class word {keyword}": -1.0 for keyword in sorted(AMBIGUOUS_KEYWORDS)},
}

# Maximum penalty for a non-content tag, relative to a maximum score of 1 for a content word.
TAG_COST = 4.0

# Strength of the regularization towards the prior weights, in tokens.
_PRIOR_PSEUDOCOUNT = 50
_NEWTON_ITERATIONS = 60
# Maximum number of words between a title and the densest prose: enough for a byline and a lead.
_WORDS_AFTER_TITLE = 60
# Maximum number of words in a signature line, such as a name or a date.
_SIGNATURE_WORDS = 8
# Weight of prose under a boilerplate class keyword when selecting the densest container.
_HINTED_SHARE = 0.25
# Containers that subdivide a text rather than a page, and containers that span the whole page.
_TEXT_SECTION_TAGS = frozenset(
    [
        "section",
        "details",
        "table",
        "caption",
        "thead",
        "tbody",
        "tfoot",
        "tr",
        "td",
        "th",
    ]
)
_ROOT_TAGS = ("", "html", "body")


def find_best_region(scores: Sequence[float]) -> range:
    """Return the contiguous range with the highest positive sum, preferring the first and shortest on ties."""
    best_region = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = range(start, position + 1)
            best_sum = running_sum
    return best_region


def _classify_token(token: Token) -> str:
    element = token.element
    if element.furniture:
        return "tag in furniture" if token.tag else "word in furniture"
    if element.in_menu:
        return "tag in unmarked menu" if token.tag else "word in furniture"
    if token.tag in TEXT_BLOCK_TAGS:
        return "tag of text block"
    if token.tag == "a":
        return "tag of link"
    if token.tag:
        return "tag of container" if element is element.container else "tag within text"
    if element.in_link:
        return "word in link"
    if element.block.name in HEADING_TAGS:
        return "word in heading"
    return (
        "word in container"
        if element.block is element.container
        else "word in paragraph"
    )


def _count_prose_words(token: Token) -> int:
    return 0 if token.element.furniture or token.element.in_link else token.n_words


def _find_declared_article(page: Page) -> range | None:
    """Return the token range of the declared article with the most prose, falling back to the main element."""
    prefix_sums = list(accumulate(map(_count_prose_words, page.tokens), initial=0))
    word_counts = {
        elem: prefix_sums[elem.end] - prefix_sums[elem.start]
        for elem in page.elements
        if elem.in_article and elem.is_article
    }
    # Exclude teasers next to unmarked main text: they are also marked as articles, but have no title and few words.
    candidates = [
        elem
        for elem, count in word_counts.items()
        if count and (elem.holds_title or 4 * count >= prefix_sums[-1])
    ]
    best = max(
        candidates,
        key=lambda elem: (elem.holds_title, elem.name == "article", word_counts[elem]),
        default=None,
    )
    return best and range(best.start, best.end)


def _sibling_group_key(container: Element) -> tuple:
    return container.parent, container.name, container.attributes.get("class")


def _propagate_hints(
    page: Page, excluded: Sequence[Element] = ()
) -> dict[Element, str]:
    """Map each element to its own hint or its nearest ancestor's. ``excluded`` elements get an empty hint."""
    hints = dict.fromkeys([None, *excluded], "")
    for element in page.elements:
        hints.setdefault(element, element.hint or hints[element.parent])
    return hints


def _find_densest_containers(page: Page, comment_divs: set[Element]) -> list[Element]:
    """Return the container that directly holds the most prose, and its siblings with the same tag and class.

    Sibling divs with bare text act as paragraphs, so their words are counted together. Sibling divs without
    a class are added only if they fall under a shared title and are not in ``comment_divs``.
    """
    word_counts = Counter()
    members = {}
    hints = _propagate_hints(page)
    for token in filter(_count_prose_words, page.tokens):
        container = token.element.container
        is_paragraph = container.name == "div" and token.element.block is container
        group_key = _sibling_group_key(container) if is_paragraph else container
        hint_weight = _HINTED_SHARE if hints[container] in BOILERPLATE_KEYWORDS else 1
        word_counts[group_key] += token.n_words * (
            2 if container.holds_title else hint_weight
        )
        members.setdefault(group_key, {})[container] = None
    densest = (
        list(members[max(word_counts, key=word_counts.get)])
        if word_counts
        else page.elements[:1]
    )
    parent, name, classes = sibling_key = _sibling_group_key(densest[0])
    siblings = [
        elem for elem in page.elements if _sibling_group_key(elem) == sibling_key
    ]
    if name == "section" or classes:
        return siblings
    if (
        name == "div"
        and parent.holds_title
        and parent.name not in _ROOT_TAGS
        and not densest[0].holds_title
    ):
        excluded = {
            elem for elem in siblings if elem in comment_divs or elem.hint
        } - set(densest)
        return [
            elem
            for elem in siblings
            if elem not in excluded and elem.start >= densest[0].start
        ]
    return densest


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_title(page: Page, first: int, last: int) -> Element | None:
    """Find the title of the prose between two token positions: an h1 if possible, else the nearest preceding heading."""
    headings = [
        elem
        for elem in page.elements
        if elem.name in HEADING_TAGS and not elem.furniture and elem.start < last
    ]
    preceding = [elem for elem in headings if elem.start < first]
    candidates = [elem for elem in preceding if elem.name == "h1"][-1:] + preceding[-1:]
    # An h1 separated from a later heading by a menu is the site name, so try the later heading first.
    if candidates and not all(
        map(
            _is_content_candidate, page.tokens[candidates[0].end : candidates[-1].start]
        )
    ):
        candidates.reverse()
    for heading in candidates:
        scope = (
            heading.container.parent
            if heading.container.name in ("header", "hgroup")
            else heading.container
        )
        is_near = (
            sum(map(_count_prose_words, page.tokens[heading.end : first]))
            <= _WORDS_AFTER_TITLE
        )
        encloses_prose = last < scope.end and scope.name not in _ROOT_TAGS
        if encloses_prose or (is_near and (heading.name == "h1" or last < scope.end)):
            return heading
    return None


def _classify_token_positions(page: Page, densest: list[Element]) -> list[str]:
    """Return each token's position feature. Sections and tables of the element with the title also count as prose."""
    text_runs = [
        (i, token.element)
        for i, token in enumerate(page.tokens)
        if token.n_words and _is_content_candidate(token)
    ]
    in_body = dict.fromkeys(densest, True)
    prose_indices = [i for i, element in text_runs if element.container in in_body]
    if not prose_indices:
        return ["elsewhere"] * len(page.tokens)
    title = _find_title(page, prose_indices[0], prose_indices[-1])
    start = title.start if title else densest[0].start
    scope = next(
        elem
        for elem in _iter_self_and_ancestors(densest[0])
        if elem.start <= start and prose_indices[-1] < elem.end
    )
    if scope.name not in _ROOT_TAGS:
        in_body[scope] = True
    for elem in page.elements:
        if (
            elem.name in _TEXT_SECTION_TAGS
            and elem.hint not in BOILERPLATE_KEYWORDS
            and elem.parent.container in in_body
        ):
            in_body[elem] = True
    body_runs = [
        (i, element)
        for i, element in text_runs
        if i >= start and element.container in in_body
    ]
    start, end = next(i for i, _ in text_runs if i >= start), body_runs[-1][0] + 1
    prose_start = next(
        (i for i, element in body_runs if element.block.name not in HEADING_TAGS), start
    )
    features = ["elsewhere"] * start + ["between title and prose"] * (
        prose_start - start
    )
    features += ["amid the densest prose"] * (end - prose_start)
    features += ["after the densest prose"] * (
        (scope if scope in in_body else densest[-1]).end - end
    )
    return features + ["elsewhere"] * (len(page.tokens) - len(features))


def _find_comment_like_divs(page: Page) -> set[Element]:
    """Return the divs that look like user comments: a short signature line followed by more text."""
    block_sizes = [
        (span.start, len(text.split())) for span, text in _iter_text_blocks(page.tokens)
    ]
    comment_divs, next_block = set(), 0
    for element in page.elements:
        while (
            next_block < len(block_sizes)
            and block_sizes[next_block][0] <= element.start
        ):
            next_block += 1
        first_line_words = (
            block_sizes[next_block][1] if next_block < len(block_sizes) else 0
        )
        is_plain_div = element.name == "div" and not element.heading_words
        if (
            is_plain_div
            and first_line_words <= _SIGNATURE_WORDS
            and first_line_words < element.n_words
        ):
            comment_divs.add(element)
    return comment_divs


def extract_token_features(page: Page) -> list[tuple[str, ...]]:
    """Return each token's features. Elements enclosing the densest prose are page wrappers, so their hints are ignored."""
    comment_elements = _find_comment_like_divs(page)
    densest = _find_densest_containers(page, comment_elements)
    wrappers = [*densest, *_iter_self_and_ancestors(densest[0])]
    hints = _propagate_hints(page, wrappers)
    comment_elements = comment_elements - set(wrappers)
    for element in page.elements:
        if element.parent in comment_elements:
            comment_elements.add(element)
    features = []
    for token, position_feature in zip(
        page.tokens, _classify_token_positions(page, densest), strict=True
    ):
        token_features = (_classify_token(token), position_feature)
        if (hint := hints[token.element]) and not token.element.furniture:
            token_features += (f"class word {hint}",)
        features.append(
            (*token_features, "after a signature")
            if token.element in comment_elements
            else token_features
        )
    return features


def score_tokens(page: Page, weights: Mapping[str, float]) -> list[float]:
    """Score each token: ``p`` per word and ``-TAG_COST * (1 - p)`` per tag, where ``p`` is its content probability."""

    @cache
    def compute_scores(features: tuple[str, ...]) -> tuple[float, float]:
        odds = math.exp(sum(weights[feature] for feature in features))
        return odds / (1 + odds), -TAG_COST / (1 + odds)

    scored_tokens = zip(
        page.tokens, map(compute_scores, extract_token_features(page)), strict=True
    )
    return [
        tag_score if token.tag else token.n_words * word_score
        for token, (word_score, tag_score) in scored_tokens
    ]


def _is_content_candidate(token: Token) -> bool:
    return not (token.element.furniture or token.element.in_menu)


def _iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[range, str]]:
    """Yield the token range and text of each non-empty block, excluding boilerplate."""
    boundaries = [
        position for position, token in enumerate(tokens) if token.tag in BLOCK_TAGS
    ]
    for start, end in zip(
        [0, *(boundary + 1 for boundary in boundaries)],
        [*boundaries, len(tokens)],
        strict=True,
    ):
        if words := "".join(
            [token.text for token in tokens[start:end] if _is_content_candidate(token)]
        ).split():
            yield range(start, end), " ".join(words)


def _extract_page_text(markup: str, weights: Mapping[str, float]) -> str:
    page = Page(markup)
    region = find_best_region(score_tokens(page, weights))
    lines = (
        text
        for block, text in _iter_text_blocks(page.tokens)
        if block.start < region.stop and region.start < block.stop
    )
    return "\n".join(lines)


def _find_labelled_region(page: Page, main_text: str) -> range:
    """Return the token range that best matches the labelled main text, which has one block per line."""
    expected_lines = {" ".join(line.split()) for line in main_text.split("\n")}
    blocks = list(_iter_text_blocks(page.tokens))
    matched = find_best_region(
        [len(text) if text in expected_lines else -len(text) for _, text in blocks]
    )
    return (
        range(blocks[matched[0]][0].start, blocks[matched[-1]][0].stop)
        if matched
        else matched
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for markup, main_text in iter_rows(batches):
        page = Page(markup)
        if region := (
            _find_declared_article(page)
            if main_text is None
            else _find_labelled_region(page, main_text)
        ):
            text_indices = [
                i
                for i in region
                if page.tokens[i].n_words and _is_content_candidate(page.tokens[i])
            ]
            for i, (token, features) in enumerate(
                zip(page.tokens, extract_token_features(page), strict=True)
            ):
                counts[features, text_indices[0] <= i <= text_indices[-1]] += (
                    1 if token.tag else token.n_words
                )
    if counts:
        yield pa.RecordBatch.from_pylist(
            [{"features": f, "content": c, "n": n} for (f, c), n in counts.items()]
        )


def _fit_logistic_regression(
    examples: Sequence[tuple[list[str], bool, int]],
) -> dict[str, float]:
    """Fit MAP weights under a Gaussian prior centred on ``PRIOR_WEIGHTS``, using Newton's method with bounded steps."""
    priors = np.array(list(PRIOR_WEIGHTS.values()))
    design_matrix = np.array(
        [[name in features for name in PRIOR_WEIGHTS] for features, _, _ in examples],
        float,
    )
    design_matrix = design_matrix.reshape(-1, len(priors))
    weights = priors.copy()
    labels, counts = (
        np.array([example[column] for example in examples], float) for column in (1, 2)
    )
    for _ in range(_NEWTON_ITERATIONS):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (
            counts * (labels - probs)
        ) - _PRIOR_PSEUDOCOUNT * (weights - priors)
        neg_hessian = (
            design_matrix.T * counts * probs * (1 - probs)
        ) @ design_matrix + _PRIOR_PSEUDOCOUNT * np.eye(len(priors))
        step = np.linalg.solve(neg_hessian, gradient)
        weights += step / max(np.abs(step).max(), 1)
    return dict(zip(PRIOR_WEIGHTS, weights.tolist(), strict=True))


def fit_weights(
    pages: DataFrame, label_col: str | None = None, sample_pages: int = SAMPLE_PAGES
) -> dict[str, float]:
    """Fit the feature weights on a deterministic sample of at most ``sample_pages`` pages.

    ``label_col`` names a column with the known main text. Pages without a label use the article declared
    in their markup, and are skipped if there is none. Only the token count per feature combination is
    collected to the driver, which is at most a few thousand rows.
    """
    label = F.col(label_col) if label_col else F.lit(None)
    input_df = pages.select(
        sanitize_utf8("html").alias("html"), label.cast("string").alias("main_text")
    )
    row_hash = F.xxhash64("html", "main_text")
    candidates_df = input_df.filter(
        F.pmod(row_hash, F.lit(max(pages.count(), 1))) < sample_pages
    ).distinct()
    sample_df = candidates_df.orderBy(row_hash).limit(sample_pages)
    counts_df = sample_df.mapInArrow(
        _count_features, "features array<string>, content boolean, n bigint"
    )
    return _fit_logistic_regression(
        sorted(counts_df.groupBy("features", "content").sum("n").collect())
    )


def extract_text(
    pages: DataFrame, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Extract the main content from each page's full ``html``, adding ``text`` and ``n_chars`` columns.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. Menus and elements whose tag or role marks them as boilerplate are dropped even inside the selected
    region; a class keyword such as 'ad' drops a block only if it also lacks prose. Null, empty or wordless markup
    yields an empty string, and malformed markup is parsed on a best-effort basis. ``weights`` are fitted on ``pages``
    if not provided. Rows are processed independently, without a shuffle, so duplicate rows get the same result.
    """
    extract_fn = partial(
        _extract_page_text,
        weights=dict(fit_weights(pages) if weights is None else weights),
    )
    extracted_df = nest_columns(
        pages, text=apply_row_udf(extract_fn, "string", sanitize_utf8("html"))
    )
    return unnest_columns(
        extracted_df.withColumn("n_chars", F.length("text").cast("bigint")),
        "text",
        "n_chars",
    )
